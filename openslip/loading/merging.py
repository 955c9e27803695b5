"""Incrementally merge a new delivery into existing tables without a full reload.

The record with the latest date is kept for each id. On a tie, the stored row takes precedence.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.datasets import FILE_LINEAGE_COLUMNS, Dataset
from openslip.errors import DeliveryError, SettingsError
from openslip.functions.columns import total
from openslip.functions.timestamps import BAD
from openslip.loading.cleaning import bad_dates, validate_dates, drop_bad_dates
from openslip.operators.frames import cached, fingerprint, union_by_name
from openslip.operators.joins import null_safe_join, prefilter_by_batch_keys
from openslip.operators.skew import find_hot_keys
from openslip.operators.versions import (
    get_current_rows,
    history_rows,
    latest_versions,
    rank_versions,
)
from openslip.session import run_concurrently
from openslip.sinks.incremental import BatchLog, UpsertTable
from openslip.sinks.namespace import Namespace
from openslip.sinks.store import current_column_exprs
from openslip.workspace import Scratch

# Temporary flag column used during ranking: true for incoming rows, false for stored rows.
IS_INCOMING = "_arrived"
STORED_FIRST = (IS_INCOMING, *FILE_LINEAGE_COLUMNS)

_log = logging.getLogger(__name__)


class DeliveryLedger:
    """Track the deliveries applied to a table by content fingerprint and batch id."""

    def __init__(self, namespace: Namespace, table_name: str):
        self._table_name = table_name
        self._applied = BatchLog(namespace, f"{table_name}_deliveries")

    def apply_once(
        self, delivery_dfs: Sequence[DataFrame], apply_batch: Callable[[int], None]
    ) -> int:
        """Call ``apply_batch`` with the next batch id, unless this delivery has already been applied.

        Returns the delivery's batch id. Ids start at 1, following the initial load.
        A failed batch is not recorded, so the next attempt reuses its id.
        """
        spark = self._applied.namespace.spark
        batch_log = self._applied
        digest = " ".join(
            run_concurrently(spark, *[partial(fingerprint, df) for df in delivery_dfs])
        )
        existing = (
            batch_log.read().where(F.col("fingerprint") == digest).first()
            if batch_log.exists()
            else None
        )
        if existing is not None:
            _log.info(
                "%s already has this delivery, as batch %d.",
                self._table_name,
                existing.batch_id,
            )
            return existing.batch_id
        batch_id = max(batch_log.last_batch(), 0) + 1
        apply_batch(batch_id)
        batch_log.write(
            spark.range(0, 1, numPartitions=1).select(
                F.lit(digest).alias("fingerprint")
            ),
            batch_id,
        )
        _log.info("Merged batch %d into %s.", batch_id, self._table_name)
        return batch_id


class VersionedTable:
    """A dataset's current table, maintained by upserts, and its history log of superseded rows.

    ``was_current`` distinguishes history rows that were once current from those already superseded at ingestion.
    Both tables are prefixed with the ``stem`` of the full load they extend, so the next full load starts fresh.
    """

    def __init__(self, namespace: Namespace, dataset: Dataset):
        self._namespace = namespace
        self._dataset = dataset
        self._loaded = namespace.contents_of(dataset.versions_name)
        self.stem = self._loaded or dataset.name
        self.current = UpsertTable(namespace, f"{self.stem}_current", ["id"])
        self.history = BatchLog(namespace, f"{self.stem}_superseded")
        if (
            not self._loaded
            and namespace.has(dataset.name)
            and not self.current.changes.exists()
        ):
            raise SettingsError(
                f"{namespace.name}.{dataset.name} belongs to another job. Use another namespace."
            )

    def loaded(self) -> DataFrame | None:
        """Return the ranked rows of the full load, or None if there was no full load."""
        return self._namespace.table(self._loaded) if self._loaded else None

    def start_from(self, ranked_df: DataFrame) -> None:
        """Initialise batch 0 from ranked rows, copying them once into the layout required for lookups."""
        self.history.write(
            history_rows(ranked_df)
            .drop("row_num")
            .withColumn("was_current", F.lit(False)),
            0,
        )
        self.current.upsert(get_current_rows(ranked_df), 0)

    def publish(
        self, tie_break: Sequence[str], extra_columns: Sequence[str] = ()
    ) -> None:
        """Publish the dataset's current and history views with the same columns as a full load."""
        columns = ", ".join(
            current_column_exprs(self._superseded().columns, extra_columns)
        )
        row_num = f"row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, {', '.join(tie_break)})"
        history_sql = f"SELECT {columns}, bigint({row_num}) AS row_num FROM {self.history.identifier}"
        current_sql = (
            f"SELECT {columns} FROM {self._namespace.identifier(self.current.name)}"
        )
        self._namespace.show(self._dataset.history_name, history_sql)
        self._namespace.show(self._dataset.name, current_sql)

    def all_versions(self) -> DataFrame:
        """Return the current and superseded rows as stored, without ranks."""
        if self.current.changes.last_batch() < 0:
            return self.loaded().drop("row_num")
        return self.current.read().unionByName(self._superseded())

    def merge(
        self,
        versions: DataFrame,
        ids_df: DataFrame,
        batch_id: int,
        tie_break: Sequence[str],
    ) -> None:
        """Rank cleaned versions against stored rows, upsert the latest per id and write the rest to history.

        ``ids_df`` should be cheap to read and have one row per version, such as the raw records.
        ``tie_break`` may include ``IS_INCOMING``, which is false for stored rows, to prefer them on ties.
        """
        candidates_df = _union_incoming_and_stored(
            versions, self.current.stored_for(ids_df, batch_id)
        )
        with (
            Scratch(versions.sparkSession, "merge") as scratch,
            cached(
                rank_versions(
                    candidates_df, tie_break, find_hot_keys(ids_df, ["id"]), scratch
                )
            ) as ranked_df,
        ):
            superseded_df = history_rows(ranked_df).withColumn(
                "was_current", ~F.col(IS_INCOMING)
            )
            self.history.write(superseded_df.drop("row_num", IS_INCOMING), batch_id)
            # Write the current table last, because updating it invalidates the cached ranking.
            self.current.upsert(
                get_current_rows(ranked_df).where(IS_INCOMING).drop(IS_INCOMING),
                batch_id,
            )

    def numbered(self, tie_break: Sequence[str]) -> DataFrame:
        """Return all stored rows with ``row_num``. Unlike the history view, this spreads skewed ids across tasks.

        Row numbers change as new versions arrive, so they are not persisted.
        """
        history_df = rank_versions(self._superseded(), tie_break).withColumn(
            "row_num", F.col("row_num") + 1
        )
        return (
            self.current.read().withColumn("row_num", F.lit(0)).unionByName(history_df)
        )

    def outcome(self, batch_id: int) -> DataFrame:
        """Return the table as of a recent batch, with each id's merge ``action`` and ``superseded`` row count."""
        history_stats_df = (
            self.history.before(batch_id + 1)
            .groupBy("id")
            .agg(
                F.count("*").alias("superseded"),
                F.some("was_current").alias("was_stored"),
            )
        )
        action = F.when(F.col("changed_in") < batch_id, "kept").when(
            F.col("was_stored"), "updated"
        )
        return (
            null_safe_join(
                self.current.as_of(batch_id), history_stats_df, ["id"], "left"
            )
            .withColumns(
                {
                    "action": action.otherwise("inserted"),
                    "superseded": F.zeroifnull("superseded"),
                }
            )
            .drop("changed_in", "was_stored")
        )

    def _superseded(self) -> DataFrame:
        return self.history.before(self.current.changes.last_batch() + 1).drop(
            "batch_id", "was_current"
        )


class MergeTarget:
    """The current, history and quarantine tables that a dataset's raw deliveries are merged into."""

    def __init__(self, namespace: Namespace, dataset: Dataset):
        self.dataset = dataset
        self.versions = VersionedTable(namespace, dataset)
        self.quarantine = BatchLog(namespace, f"{self.versions.stem}_quarantine")
        self._ledger = DeliveryLedger(namespace, self.versions.stem)

    def start_from(self, stored_df: DataFrame) -> None:
        """Seed the current table from existing rows. By default it starts from the namespace's full load, or empty."""
        self.versions.current.upsert(
            stored_df.withColumn("source_file", F.lit(None).cast("string")), 0
        )

    def merge(self, raw_df: DataFrame) -> int:
        """Merge a delivery and return its batch id. Merging the same rows again is a no-op."""
        validated_df = validate_dates(raw_df)
        cleaned_df = self.dataset.clean_values(drop_bad_dates(validated_df))
        loaded_df = self.versions.loaded()
        if loaded_df is not None and set(loaded_df.drop("row_num").dtypes) != set(
            cleaned_df.dtypes
        ):
            raise DeliveryError(
                f"The delivery's columns differ from those loaded into {self.dataset.name}."
            )
        if self.versions.current.changes.last_batch() < 0:
            self.versions.start_from(
                cleaned_df.limit(0).withColumn("row_num", F.lit(0))
                if loaded_df is None
                else loaded_df
            )

        def apply_batch(batch_id: int) -> None:
            run_concurrently(
                raw_df.sparkSession,
                partial(self.quarantine.write, bad_dates(validated_df), batch_id),
                partial(
                    self.versions.merge, cleaned_df, raw_df, batch_id, STORED_FIRST
                ),
            )
            if batch_id == 1:
                self.versions.publish(FILE_LINEAGE_COLUMNS)

        return self._ledger.apply_once([raw_df], apply_batch)

    def outcome(self, batch_id: int) -> DataFrame:
        """Return the table after a merge, with each id's merge action and history row count."""
        return self.versions.outcome(batch_id)


def preview_merge(raw_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return a one-row dry-run summary of a merge. Each incoming row is counted in exactly one column.

    An id's latest row counts as ``inserted`` or ``updating``, or as ``tied`` or ``outdated`` if the stored
    row is retained. Its other rows are ``superseded``, and rows with an invalid date are ``quarantined``.
    """
    is_bad_date = F.col("date_status") == BAD
    id_stats_df = (
        validate_dates(raw_df)
        .groupBy("id")
        .agg(
            F.count_if(is_bad_date).alias("bad"),
            F.count_if(~is_bad_date).alias("usable"),
            F.max("parsed_date").alias("newest"),
        )
    )
    existing_df = prefilter_by_batch_keys(stored_df, raw_df, "id").select(
        "id", "date", F.lit(True).alias("is_stored")
    )
    action = (
        F.when(F.col("usable") == 0, None)
        .when(F.isnull("is_stored"), "inserted")
        .when(F.col("newest").eqNullSafe(F.col("date")), "tied")
        .when(F.isnull("date") | (F.col("newest") > F.col("date")), "updating")
        .otherwise("outdated")
    )
    return null_safe_join(id_stats_df, existing_df, ["id"], "left").agg(
        *[
            F.count_if(action == name).alias(name)
            for name in ("inserted", "updating", "tied", "outdated")
        ],
        (total("usable") - F.count(action)).alias("superseded"),
        total("bad").alias("quarantined"),
    )


def select_upserts(
    versions: DataFrame,
    stored_df: DataFrame,
    tie_break: Sequence[str],
    *tracked_columns: str,
) -> DataFrame:
    """Return the latest incoming version of each id, if the id is new or that version supersedes the stored row.

    The ``replaced`` struct holds the ``tracked_columns`` of the superseded row, and is null for a new id.
    """
    replaced = F.first(
        F.when(~F.col(IS_INCOMING), F.struct(*tracked_columns)), ignorenulls=True
    )
    return (
        latest_versions(
            _union_incoming_and_stored(versions, stored_df),
            tie_break,
            replaced=replaced,
        )
        .where(IS_INCOMING)
        .drop(IS_INCOMING)
    )


def get_open_deltas(upserts_df: DataFrame) -> DataFrame:
    """Emit a ``change`` of +1 for each upserted open's receipt, and -1 for the receipt of the open it ``replaced``."""
    return upserts_df.selectExpr(
        "stack(2, receipt_id, 1, replaced.receipt_id, -1) AS (receipt_id, change)"
    ).dropna()


def aggregate_open_deltas(deltas_df: DataFrame) -> DataFrame:
    """Return the net ``change`` in open count per receipt, omitting receipts whose deltas sum to zero."""
    return (
        deltas_df.groupBy("receipt_id")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )


def _union_incoming_and_stored(versions: DataFrame, stored_df: DataFrame) -> DataFrame:
    return union_by_name(
        versions.withColumn(IS_INCOMING, F.lit(True)),
        stored_df.withColumn(IS_INCOMING, F.lit(False)),
    )
