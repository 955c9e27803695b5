"""Open counts per brand, updated incrementally from each delivery's deltas."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.analytics.engagement import EngagementMetrics
from openslip.datasets import FILE_LINEAGE_COLUMNS
from openslip.functions.columns import total
from openslip.loading.cleaning import clean_dates
from openslip.loading.merging import (
    STORED_FIRST,
    DeliveryLedger,
    aggregate_open_deltas,
    get_open_deltas,
    select_upserts,
)
from openslip.operators.frames import union_by_name
from openslip.operators.joins import prefilter_by_batch_keys
from openslip.session import run_concurrently
from openslip.sinks.incremental import RunningTotals
from openslip.sinks.namespace import Namespace
from openslip.workspace import Scratch


class BrandTotals:
    """Maintains a namespace's ``brand_opens`` table."""

    def __init__(self, namespace: Namespace):
        self.table = RunningTotals(namespace, "brand_opens")
        self._ledger = DeliveryLedger(namespace, self.table.name)

    def start_from(self, receipts: DataFrame, opens: DataFrame) -> None:
        """Initialize the totals with a full count of the stored opens."""
        self.table.add(
            EngagementMetrics(receipts, opens).open_counts_by("brand_id"),
            0,
            _sum_opens_by_brand,
        )

    def refresh(
        self,
        receipts: DataFrame,
        opens: DataFrame,
        raw_receipts: DataFrame,
        raw_opens: DataFrame,
    ) -> int:
        """Apply a delivery's deltas to the totals and return its batch ID.

        ``receipts`` and ``opens`` must be the event tables from before the delivery. The refresh is idempotent.
        """

        def apply_batch(batch_id: int) -> None:
            with Scratch(receipts.sparkSession, "refresh") as scratch:
                brand_changes, open_deltas = run_concurrently(
                    receipts.sparkSession,
                    partial(_get_brand_changes, receipts, raw_receipts, scratch),
                    partial(_get_open_count_deltas, opens, raw_opens, scratch),
                )
                deltas = union_by_name(
                    _deltas_from_brand_changes(brand_changes, opens),
                    _deltas_from_opens(open_deltas, receipts, brand_changes),
                )
                self.table.add(deltas, batch_id, _sum_opens_by_brand)

        return self._ledger.apply_once([raw_receipts, raw_opens], apply_batch)

    def comparison(self, batch_id: int) -> DataFrame:
        """Compare totals before and after the latest delivery, for brands with opens at either point."""
        snapshots = union_by_name(
            self.table.as_of(batch_id - 1).withColumnRenamed("open_count", "before"),
            self.table.as_of(batch_id),
        )
        return (
            snapshots.groupBy("brand_id")
            .agg(
                total("before").alias("opens_before"),
                total("open_count").alias("opens_after"),
            )
            .where("opens_before > 0 OR opens_after > 0")
            .withColumn("opens_change", F.col("opens_after") - F.col("opens_before"))
        )


def _get_brand_changes(
    receipts: DataFrame, raw_receipts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the incoming receipts that are new or change a stored receipt's brand."""
    upserts = _get_delivery_upserts(receipts, raw_receipts, "brand_id")
    changed = upserts.where(
        "replaced IS NULL OR brand_id IS DISTINCT FROM replaced.brand_id"
    )
    return scratch.keep(
        changed.selectExpr(
            "id AS receipt_id", "struct(brand_id) AS delivered", "replaced"
        )
    )


def _get_open_count_deltas(
    opens: DataFrame, raw_opens: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the delivery's net change in open count per receipt."""
    return scratch.keep(
        aggregate_open_deltas(
            get_open_deltas(_get_delivery_upserts(opens, raw_opens, "receipt_id"))
        )
    )


def _get_delivery_upserts(stored: DataFrame, raw: DataFrame, column: str) -> DataFrame:
    candidate_matches = prefilter_by_batch_keys(
        stored.select("id", "date", column), raw, "id"
    )
    return select_upserts(
        clean_dates(raw.select("id", "date", column, *FILE_LINEAGE_COLUMNS)),
        candidate_matches,
        STORED_FIRST,
        column,
    )


def _deltas_from_brand_changes(brand_changes: DataFrame, opens: DataFrame) -> DataFrame:
    """Return deltas that reassign each changed receipt's stored opens from its old brand, if any, to the new one."""
    counts = (
        prefilter_by_batch_keys(opens, brand_changes, "receipt_id")
        .groupBy("receipt_id")
        .count()
    )
    deltas = brand_changes.join(counts, "receipt_id").selectExpr(
        "stack(2, delivered.brand_id, count, replaced.brand_id, if(replaced IS NULL, 0, -count))"
        " AS (brand_id, open_count)"
    )
    return deltas.where("open_count != 0")


def _deltas_from_opens(
    open_deltas: DataFrame, receipts: DataFrame, brand_changes: DataFrame
) -> DataFrame:
    """Attribute each receipt's open count delta to its post-delivery brand."""
    stored_brands = receipts.select(
        F.col("id").alias("receipt_id"), F.struct("brand_id").alias("stored")
    )
    current_receipt = F.coalesce("delivered", "stored")
    return (
        open_deltas.join(
            prefilter_by_batch_keys(stored_brands, open_deltas, "receipt_id"),
            "receipt_id",
            "left",
        )
        .join(brand_changes, "receipt_id", "left")
        .where(current_receipt.isNotNull())
        .select(
            current_receipt["brand_id"].alias("brand_id"),
            F.col("change").alias("open_count"),
        )
    )


def _sum_opens_by_brand(counts: DataFrame) -> DataFrame:
    return counts.groupBy("brand_id").agg(F.sum("open_count").alias("open_count"))
