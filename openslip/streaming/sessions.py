"""Sessionize opens per receipt, starting a new session after a gap of more than 30 minutes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from openslip.functions.timestamps import seconds_interval, time_bucket
from openslip.sinks.incremental import UpsertTable
from openslip.sinks.namespace import Namespace
from openslip.streaming.runner import start_job

OPEN_SESSIONS = "open_sessions"
SESSION_GAP_SECONDS = 1800


def track_open_sessions(
    opens: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per session in ``open_sessions``. A late-arriving open may extend or merge sessions.

    Opens in the same 30-minute bucket always share a session, so they are pre-aggregated into one row.
    That leaves at most 48 rows per receipt per day to sort, however often a probe opens the receipt.
    """
    sessions_table = UpsertTable(namespace, OPEN_SESSIONS, ["receipt_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intervals = batch_df.selectExpr(
            "receipt_id",
            "date AS session_start",
            "date AS session_end",
            "1L AS open_count",
        )
        fragments = _aggregate_session_fragments(
            intervals, time_bucket("session_start", SESSION_GAP_SECONDS)
        )
        sessions_table.merge(fragments, batch_id, _merge_sessions, keys=batch_df)

    return start_job(
        opens.select("receipt_id", "date").dropna(),
        namespace,
        "open_sessions",
        process_batch,
        every,
    )


def _merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge existing sessions and new session fragments that overlap or fall within the session gap."""
    window = Window.partitionBy("receipt_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("session_start") <= max_previous_end + seconds_interval(
        SESSION_GAP_SECONDS
    )
    with_boundaries = pieces.withColumn(
        "fresh_start", F.when(is_same_session, None).otherwise(F.col("session_start"))
    )
    return _aggregate_session_fragments(
        with_boundaries.withColumn("session", F.max("fresh_start").over(window)),
        F.col("session"),
    )


def _aggregate_session_fragments(pieces: DataFrame, group_key: Column) -> DataFrame:
    aggregated = pieces.groupBy("receipt_id", group_key.alias("group")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("open_count").alias("open_count"),
    )
    return aggregated.drop("group")
