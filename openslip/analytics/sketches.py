"""Approximate analytics using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.analytics.activity import (
    aggregate_opens_by_receipt,
    with_open_metrics,
    with_recipient,
)
from openslip.functions.timestamps import month_of
from openslip.operators.heavy_hitters import heavy_hitters

# The rank error is at most 0.1% of a group's row count.
_QUANTILE_ACCURACY = 1000
# At most 16 KiB per sketch, for a standard error below 1%.
_REACH_LG_CONFIG_K = 14


def estimate_amount_quantiles(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts by brand and open status."""
    return (
        with_open_metrics(receipts.where(F.isnotnull("trans_amt")), opens)
        .groupBy("brand_id", "opened")
        .agg(
            F.count("*").alias("receipts"),
            F.percentile_approx(
                "trans_amt", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr(
            "brand_id",
            "opened",
            "receipts",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def reach_sketches(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Return the open count and a HyperLogLog sketch of the recipients who opened, per brand and open month."""
    monthly_opens = opens.dropna(subset="date").groupBy(
        F.col("receipt_id").alias("id"), month_of("date").alias("month")
    )
    recipient_receipts = (
        with_recipient(receipts)
        .dropna(subset="recipient")
        .select("id", "brand_id", "recipient")
    )
    return (
        monthly_opens.count()
        .join(recipient_receipts, "id")
        .groupBy("brand_id", "month")
        .agg(
            F.sum("count").alias("opens"),
            F.hll_sketch_agg("recipient", _REACH_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_brand_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct recipients per brand and month. All-time totals have a null month."""
    return sketches.groupingSets(
        [["brand_id", "month"], ["brand_id"]], "brand_id", "month"
    ).agg(
        F.sum("opens").alias("opens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
    )


def find_heavy_hitters(
    receipts: DataFrame, opens: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find receipts and recipient domains that account for approximately ``min_share`` or more of all opens.

    Receipt IDs are sketched directly from the scan. Domains require a join anyway, and their
    cardinality is low enough for exact aggregation.
    """
    receipt_items = opens.selectExpr(
        "'receipt' AS kind", "receipt_id AS item", "1L AS weight"
    )
    joined = aggregate_opens_by_receipt(opens).join(
        receipts.selectExpr("id AS receipt_id", "email_address"), "receipt_id"
    )
    domain_counts = (
        with_recipient(joined)
        .dropna(subset="domain")
        .groupBy("domain")
        .agg(F.sum("opens").alias("opens"))
    )
    total_opens = domain_counts.agg(F.sum("opens")).scalar()
    top_domains = domain_counts.where(F.col("opens") >= min_share * total_opens).select(
        F.lit("domain"), "domain", "opens", total_opens
    )
    top_receipts = heavy_hitters(receipt_items, min_share).withColumn(
        "item", F.col("item").cast("string")
    )
    return top_receipts.union(top_domains).toDF(
        "kind", "item", "estimated_opens", "total_opens"
    )
