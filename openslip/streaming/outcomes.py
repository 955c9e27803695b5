"""Join a stream of receipts with a stream of opens, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from openslip.analytics.activity import is_timely
from openslip.functions.columns import total
from openslip.operators.frames import cached, union_with_label, union_by_name
from openslip.operators.joins import (
    prefilter_by_batch_keys,
    salted_join,
    anti_join_keys,
)
from openslip.session import run_concurrently
from openslip.sinks.incremental import BatchLog, UpsertTable
from openslip.sinks.namespace import Namespace
from openslip.streaming.runner import start_job

RECEIPT_OUTCOMES = "receipt_outcomes"
EARLY_OPENS = "early_opens"

_RECEIPT_COLUMNS = ["receipt_id", "brand_id", "sent_at"]
_OPEN_COLUMNS = ["open_id", "receipt_id", "opened_at"]


def track_receipt_outcomes(
    receipts: DataFrame,
    opens: DataFrame,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per dated receipt in ``receipt_outcomes``, recording whether it was opened within three days.

    A receipt stays ``unopened`` until an open within that window arrives. Opens that arrive before
    their receipt are buffered in ``early_opens`` and pruned one batch after the receipt arrives.
    Each receipt must arrive only once.
    """
    outcomes_table = UpsertTable(namespace, RECEIPT_OUTCOMES, ["receipt_id"])
    early_opens = BatchLog(namespace, EARLY_OPENS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_receipts = batch_df.where("event = 'receipt'").select(
            *_RECEIPT_COLUMNS, F.lit(True).alias("receipt_is_new")
        )
        candidates = batch_df.where("event = 'open'").select(
            *_OPEN_COLUMNS, F.lit(True).alias("open_is_new")
        )
        if batch_id > 0:
            _prune_matched_opens(
                early_opens, outcomes_table.changed_in(batch_id - 1), batch_id
            )
            buffered = prefilter_by_batch_keys(
                early_opens.before(batch_id).select(_OPEN_COLUMNS),
                new_receipts,
                "receipt_id",
            )
            candidates = union_by_name(candidates, buffered)
        with cached(
            union_by_name(new_receipts, outcomes_table.stored_for(batch_df, batch_id))
        ) as known_receipts:
            receipt_details = known_receipts.select(*_RECEIPT_COLUMNS, "receipt_is_new")
            joined = salted_join(
                candidates,
                receipt_details,
                ["receipt_id"],
                spread_by=["open_id"],
                how="left",
            )
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    early_opens.write,
                    joined.where("open_is_new AND sent_at IS NULL").select(
                        _OPEN_COLUMNS
                    ),
                    batch_id,
                ),
                partial(
                    outcomes_table.upsert,
                    _aggregate_outcomes(
                        known_receipts, joined.where("open_is_new OR receipt_is_new")
                    ),
                    batch_id,
                ),
            )

    streams = {
        "receipt": receipts.selectExpr(
            "id AS receipt_id", "brand_id", "date AS sent_at"
        ),
        "open": opens.selectExpr("id AS open_id", "receipt_id", "date AS opened_at"),
    }
    valid_events = union_with_label("event", streams).where(
        "receipt_id IS NOT NULL AND coalesce(sent_at, opened_at) IS NOT NULL"
    )
    return start_job(valid_events, namespace, "receipt_outcomes", process_batch, every)


def _prune_matched_opens(
    early_opens: BatchLog, known_receipts: DataFrame, batch_id: int
) -> None:
    """Remove buffered opens already counted by a completed batch, rewriting only the affected log partitions."""
    receipt_ids = known_receipts.select("receipt_id")
    matched = prefilter_by_batch_keys(
        early_opens.before(batch_id), receipt_ids, "receipt_id"
    ).join(receipt_ids, "receipt_id", "semi")
    if partitions := {
        row.batch_id for row in matched.select("batch_id").distinct().collect()
    }:
        unmatched = anti_join_keys(
            early_opens.read().where(F.col("batch_id").isin(partitions)),
            receipt_ids,
            "receipt_id",
            ["open_id"],
        )
        early_opens.shrink(set(map(str, partitions)), unmatched)


def _aggregate_outcomes(
    known_receipts: DataFrame, joined_opens: DataFrame
) -> DataFrame:
    timely_opens = joined_opens.where(is_timely("opened_at", "sent_at")).selectExpr(
        *_RECEIPT_COLUMNS, "1L AS timely_opens", "opened_at AS first_opened_at"
    )
    return (
        union_by_name(known_receipts, timely_opens)
        .groupBy(_RECEIPT_COLUMNS)
        .agg(
            total("timely_opens").alias("timely_opens"),
            F.min("first_opened_at").alias("first_opened_at"),
        )
        .withColumn(
            "outcome", F.when(F.col("timely_opens") > 0, "opened").otherwise("unopened")
        )
    )
