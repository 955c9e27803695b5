"""Streaming ingestion jobs for archives, CSV files and raw receipts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from openslip.datasets import FILE_LINEAGE_COLUMNS, KNOWN_COLUMNS, OPENS, RECEIPTS
from openslip.functions.timestamps import day_of, seconds_between
from openslip.loading.archive_updates import merge_archives
from openslip.loading.cleaning import (
    bad_dates,
    clean_dates,
    validate_dates,
    drop_bad_dates,
)
from openslip.operators.frames import cached, union_by_name
from openslip.operators.versions import latest_versions
from openslip.session import run_concurrently
from openslip.sinks.incremental import BatchLog, KeyedLog, RunningTotals, UpsertTable
from openslip.sinks.namespace import Namespace
from openslip.sources.csv_blocks import malformed_records, extract_valid_records
from openslip.sources.csv_files import bodies_to_file_rows, read_file_blocks
from openslip.streaming.runner import start_job

DISTINCT_OPENS = "distinct_opens"
LATE_RECORDS = "late_records"
DAILY_LATENESS = "daily_lateness"

LATE_AFTER_SECONDS = 86_400


def load_archives(
    archives: DataFrame,
    namespace: Namespace,
    every: str | None = None,
    job: str = "load_archives",
) -> StreamingQuery:
    """Merge a stream of archives into the current and history tables of both datasets.

    Each batch runs ``merge_archives``, so the stream can start after a full load or earlier merges, and a bad archive
    does not fail it. Streams from different sources need distinct ``job`` names and must not run concurrently.
    """
    return start_job(
        archives,
        namespace,
        job,
        lambda batch_df, _: merge_archives(batch_df, namespace),
        every,
    )


def upsert_receipts(
    raw_receipts: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest cleaned version of each id into ``receipt_events``, with a count of ``versions`` seen.

    Rows with an invalid date are written to ``receipt_events_quarantine``.
    """
    current_table = UpsertTable(namespace, RECEIPTS.name, ["id"])
    quarantine = BatchLog(namespace, f"{RECEIPTS.name}_quarantine")
    deduplicate = partial(
        latest_versions, tie_break=FILE_LINEAGE_COLUMNS, versions=F.sum("versions")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_dates(batch_df)
        updates = RECEIPTS.clean_values(drop_bad_dates(validated)).withColumn(
            "versions", F.lit(1).cast("long")
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(quarantine.write, bad_dates(validated), batch_id),
            partial(current_table.merge, updates, batch_id, deduplicate, keys=batch_df),
        )

    return start_job(raw_receipts, namespace, "upsert_receipts", process_batch, every)


def append_distinct_opens(
    files: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Append opens from a stream of CSV files to ``distinct_opens``, deduplicated by id, receipt id and date.

    Malformed records and records with an invalid date are written to ``distinct_opens_quarantine``.
    """
    key_columns = ["id", "receipt_id", "date"]
    opens_log = KeyedLog(namespace, DISTINCT_OPENS, key_columns)
    empty_df = namespace.spark.createDataFrame(
        [], "id string, receipt_id string, date timestamp_ntz"
    )
    opens_log.create(opens_log.in_buckets(empty_df))
    quarantine = BatchLog(namespace, f"{DISTINCT_OPENS}_quarantine")

    def process_batch(blocks: DataFrame, batch_id: int) -> None:
        with cached(blocks) as blocks:
            validated = validate_dates(extract_valid_records(blocks, key_columns))
            run_concurrently(
                blocks.sparkSession,
                partial(
                    quarantine.write,
                    union_by_name(malformed_records(blocks), bad_dates(validated)),
                    batch_id,
                ),
                partial(opens_log.append_new_keys, drop_bad_dates(validated), batch_id),
            )

    open_blocks = read_file_blocks(files.where(OPENS.claims("path"))).where(
        F.col("dataset") == OPENS.name
    )
    return start_job(
        open_blocks, namespace, "append_distinct_opens", process_batch, every
    )


def monitor_lateness(
    csv_files: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Count on-time and late records per day in ``daily_lateness``, and copy the late ones to ``late_records``.

    A record is late if its file was delivered more than a day after the record's date.
    """
    group_columns = ["dataset", "day"]
    daily_totals = RunningTotals(namespace, DAILY_LATENESS)
    late_log = BatchLog(namespace, LATE_RECORDS)
    is_late = F.col("lag_seconds") > LATE_AFTER_SECONDS

    def aggregate_metrics(metrics: DataFrame) -> DataFrame:
        return metrics.groupBy(group_columns).agg(
            F.sum("on_time").alias("on_time"),
            F.sum("late").alias("late"),
            F.max("max_lag_seconds").alias("max_lag_seconds"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each late record forms its own group, so one small aggregate can feed both tables.
        late_record = F.when(is_late, F.struct(*batch_df.columns)).alias("record")
        batch_metrics = batch_df.groupBy(
            "dataset", day_of("date").alias("day"), late_record
        ).agg(
            F.count_if(~is_late).alias("on_time"),
            F.count_if(is_late).alias("late"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
        with cached(batch_metrics) as batch_metrics:
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    late_log.write,
                    batch_metrics.where("late > 0").select("record.*"),
                    batch_id,
                ),
                partial(
                    daily_totals.add,
                    batch_metrics.drop("record"),
                    batch_id,
                    aggregate_metrics,
                ),
            )

    records_with_lag = (
        clean_dates(
            extract_valid_records(
                read_file_blocks(bodies_to_file_rows(csv_files)), KNOWN_COLUMNS
            )
        )
        .dropna(subset="date")
        .withColumn(
            "lag_seconds", seconds_between("date", "delivered_at").cast("double")
        )
    )
    return start_job(
        records_with_lag, namespace, "monitor_lateness", process_batch, every
    )
