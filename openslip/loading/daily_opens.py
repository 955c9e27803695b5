"""Current opens, partitioned by day so that a merge rewrites only the affected partitions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.datasets import OPENS
from openslip.functions.columns import total
from openslip.functions.timestamps import day_of
from openslip.loading.cleaning import bad_dates, validate_dates, drop_bad_dates
from openslip.loading.merging import STORED_FIRST, DeliveryLedger, select_upserts
from openslip.operators.frames import union_by_name
from openslip.operators.joins import null_safe_join, prefilter_by_batch_keys
from openslip.session import get_listing_parallelism_conf, preferring, run_concurrently
from openslip.sinks.incremental import BatchLog
from openslip.sinks.namespace import Namespace
from openslip.sinks.partitioned import PartitionedTable
from openslip.workspace import Scratch


class DailyOpens:
    """Maintains a namespace's ``open_events`` table, partitioned by ``day``. Null dates share one partition.

    Partition swaps are not atomic, so a merge first stages the new contents of the affected
    partitions and records their days and staging folder in a write-ahead journal. If a merge finds
    a journal entry from an interrupted attempt, it replays that swap first.
    """

    def __init__(self, namespace: Namespace):
        self._spark = namespace.spark
        self._table = PartitionedTable(namespace, OPENS.name, "day", "date")
        self._ledger = DeliveryLedger(namespace, OPENS.name)
        self.quarantine = BatchLog(namespace, f"{OPENS.name}_quarantine")
        self.journal = BatchLog(namespace, f"{OPENS.name}_journal")

    def start_from(self, opens: DataFrame) -> None:
        """Initialize the table from the output of a previous load."""
        staging_dir = self._table.stage(_with_day(opens))
        self._table.create(opens)
        self._table.swap(self._table.partitions(), staging_dir)

    def read(self) -> DataFrame:
        """Return the current opens."""
        return self._table.read()

    def merge(self, raw_opens: DataFrame) -> int:
        """Merge a delivery and return its batch ID. Merging the same rows again is a no-op."""
        validated = validate_dates(raw_opens)

        def apply_batch(batch_id: int) -> None:
            run_concurrently(
                self._spark,
                partial(self.quarantine.write, bad_dates(validated), batch_id),
                partial(self._upsert, drop_bad_dates(validated), raw_opens, batch_id),
            )

        with preferring(self._spark, get_listing_parallelism_conf(self._spark)):
            return self._ledger.apply_once([raw_opens], apply_batch)

    def day_report(self, opens_before: DataFrame, batch_id: int) -> DataFrame:
        """Return per-day counts of rows before a merge, rows it removed and added, and current rows and receipts."""
        counts_before = (
            _with_day(opens_before)
            .groupBy("day")
            .agg(F.count("*").alias("rows_before"))
        )
        counts_after = (
            self.read()
            .groupBy("day")
            .agg(
                F.count("*").alias("rows_after"),
                F.count_distinct("receipt_id").alias("receipts_after"),
            )
        )
        count_columns = (
            "rows_before",
            "rows_removed",
            "rows_added",
            "rows_after",
            "receipts_after",
        )
        return _sum_by_day(
            [counts_before, self.journal.batch(batch_id), counts_after], *count_columns
        )

    def _upsert(
        self, versions: DataFrame, batch_keys: DataFrame, batch_id: int
    ) -> None:
        deltas = self._finish_interrupted(batch_id)
        stored = self.read()
        with Scratch(self._spark, "merge") as scratch:
            candidate_matches = prefilter_by_batch_keys(
                stored.select("id", "date", "day"), batch_keys, "id"
            )
            upserts = scratch.keep(
                select_upserts(
                    _with_day(versions), candidate_matches, STORED_FIRST, "day"
                )
            )
            superseded = upserts.where(F.isnotnull("replaced")).select(
                "id", "replaced.day"
            )
            deltas += [
                upserts.selectExpr("day", "1 AS rows_added"),
                superseded.selectExpr("day", "1 AS rows_removed"),
            ]
            journal_entry = scratch.keep(
                _sum_by_day(deltas, "rows_removed", "rows_added")
            )

            days = _get_journal_days(journal_entry)
            in_affected_partition = F.col("day").isin(*days - {None}) | (
                F.isnull("day") & F.lit(None in days)
            )
            unchanged = null_safe_join(
                stored.where(in_affected_partition),
                superseded.select("id"),
                ["id"],
                "anti",
            )
            staging_dir = self._table.stage(
                unchanged.unionByName(upserts.select(stored.columns))
            )
            self.journal.write(
                journal_entry.withColumn("folder", F.lit(staging_dir)), batch_id
            )
        self._table.swap(days, staging_dir)

    def _finish_interrupted(self, batch_id: int) -> list[DataFrame]:
        """Replay the partition swap journaled by a previous attempt at this batch, if any, and return its entry."""
        if self.journal.last_batch() < batch_id:
            return []
        journal_entry = self.journal.batch(batch_id)
        if days := _get_journal_days(journal_entry):
            self._table.swap(days, journal_entry.first().folder)
        return [journal_entry]


def _with_day(opens: DataFrame) -> DataFrame:
    return opens.withColumn("day", day_of("date"))


def _sum_by_day(dfs: list[DataFrame], *count_columns: str) -> DataFrame:
    return (
        union_by_name(*dfs)
        .groupBy("day")
        .agg(*[total(name).alias(name) for name in count_columns])
    )


def _get_journal_days(journal_entry: DataFrame) -> set[str | None]:
    """Collect a journal entry's days to the driver. The result is bounded by the catalog's partition count."""
    return {
        row.day for row in journal_entry.select(F.col("day").cast("string")).collect()
    }
