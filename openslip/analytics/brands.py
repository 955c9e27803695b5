"""Engagement metrics by brand, domain, month and email header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openslip.analytics.activity import with_open_metrics, with_recipient
from openslip.analytics.engagement import filter_opened_receipts
from openslip.functions.columns import total
from openslip.functions.headers import get_header_value
from openslip.functions.timestamps import month_of
from openslip.operators.cooccurrence import compute_cooccurrence
from openslip.operators.joins import null_safe_join
from openslip.operators.quantiles import mean_and_quantiles
from openslip.workspace import Scratch

_METRIC_COLUMNS = ("receipts", "opened", "opens")
_Z_SCORE_95 = 1.96


def _activity_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("receipts"),
        F.count_if("opened").alias("opened"),
        F.sum("opens").alias("opens"),
    ]


def _metric_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _METRIC_COLUMNS]


def brand_scorecard(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute each brand's open rate, opens per receipt, and mean and median amounts by open status."""
    per_amount = Scratch(receipts.sparkSession, "scorecard").keep(
        with_open_metrics(receipts, opens)
        .groupBy("brand_id", "trans_amt", F.col("opened").alias("is_opened"))
        .agg(*_activity_agg_exprs())
    )
    rates = (
        per_amount.groupBy("brand_id")
        .agg(*_metric_sum_exprs())
        .selectExpr(
            "*",
            "opened / receipts AS open_rate",
            "opens / receipts AS opens_per_receipt",
        )
    )
    status_conditions = {"opened": F.col("is_opened"), "unopened": ~F.col("is_opened")}
    amount_stats = (
        mean_and_quantiles(
            per_amount,
            ["brand_id", "is_opened"],
            "trans_amt",
            "avg",
            {"median": 0.5},
            "receipts",
        )
        .groupBy("brand_id")
        .agg(
            *[
                F.max(F.when(condition, F.col(stat))).alias(f"{status}_{stat}")
                for status, condition in status_conditions.items()
                for stat in ("avg", "median")
            ]
        )
    )
    return null_safe_join(rates, amount_stats, ["brand_id"], "left")


def top_domains_per_brand(
    receipts: DataFrame, opens: DataFrame, places: int = 5
) -> DataFrame:
    """Return each brand's top recipient domains by open count, with their share of the brand's opens."""
    counts = (
        with_recipient(with_open_metrics(receipts, opens).where("opened"))
        .dropna(subset=["brand_id", "recipient"])
        .groupBy("brand_id", "domain")
        .agg(F.sum("opens").alias("open_count"))
    )
    # Spark applies the top-N limit before the shuffle, so no task receives all of a brand's domains.
    rank = F.row_number().over(
        Window.partitionBy("brand_id").orderBy(F.desc("open_count"), "domain")
    )
    top_domains = counts.withColumn("place", rank).where(F.col("place") <= places)
    brand_totals = counts.groupBy("brand_id").agg(
        F.sum("open_count").alias("brand_opens")
    )
    return top_domains.join(brand_totals, "brand_id").selectExpr(
        "brand_id", "place", "domain", "open_count", "open_count / brand_opens AS share"
    )


def engagement_cube(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Aggregate receipts, opens, exact distinct recipients and amounts over a cube of brand, domain and month."""
    activity = with_recipient(with_open_metrics(receipts, opens)).withColumn(
        "month", month_of("date")
    )
    base_keys = ["domain", "recipient"]
    per_recipient = activity.groupingSets(
        [
            [*base_keys, "brand_id", "month"],
            [*base_keys, "brand_id"],
            [*base_keys, "month"],
            base_keys,
        ],
        *base_keys,
        "brand_id",
        "month",
    ).agg(
        (F.grouping("brand_id") == 0).alias("by_brand"),
        (F.grouping("month") == 0).alias("by_month"),
        *_activity_agg_exprs(),
        F.sum("trans_amt").alias("amount"),
    )
    # Each recipient has one domain, so distinct recipient counts are additive across domains.
    # Only four of the eight grouping sets need a recipient-level shuffle.
    group_keys = ["by_brand", "by_month", "brand_id", "month"]
    return (
        per_recipient.groupingSets(
            [[*group_keys, "domain"], group_keys], *group_keys, "domain"
        )
        .agg(
            (F.grouping("domain") == 0).alias("by_domain"),
            *_metric_sum_exprs(),
            F.count("recipient").alias("recipients"),
            total("amount").alias("amount"),
        )
        .select(
            "by_brand",
            "by_domain",
            "by_month",
            "brand_id",
            "domain",
            "month",
            *_METRIC_COLUMNS,
            "recipients",
            "amount",
        )
    )


def open_rate_by_header(
    receipts: DataFrame, opens: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compute the open rate and its 95% Wilson score interval for each ``value`` of the given email headers.

    The value is null if the header is missing or is not a string.
    """
    entries = [
        F.struct(
            F.lit(name).alias("header"),
            get_header_value("headers", name).alias("value"),
        )
        for name in names
    ]
    rate = F.col("open_rate")
    sample_size = F.col("receipts")
    z_sq_over_n = _Z_SCORE_95**2 / sample_size
    centre = (rate + z_sq_over_n / 2) / (1 + z_sq_over_n)
    margin = F.sqrt(z_sq_over_n * (rate * (1 - rate) + z_sq_over_n / 4)) / (
        1 + z_sq_over_n
    )
    return (
        with_open_metrics(receipts.select("id", F.inline(F.array(*entries))), opens)
        .groupBy("header", "value")
        .agg(F.count("*").alias("receipts"), F.count_if("opened").alias("opened"))
        .withColumn("open_rate", F.col("opened") / sample_size)
        .withColumns({"rate_low": centre - margin, "rate_high": centre + margin})
    )


def audience_overlap(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Return brand pairs whose receipts were opened by the same recipients, with their Jaccard similarity."""
    audiences = with_recipient(filter_opened_receipts(receipts, opens)).dropna(
        subset=["brand_id", "recipient"]
    )
    baskets = audiences.groupBy("recipient").agg(
        F.collect_set("brand_id").alias("items")
    )
    pairs = Scratch(receipts.sparkSession, "overlap").keep(
        compute_cooccurrence(baskets).selectExpr(
            "item_a AS brand_a", "item_b AS brand_b", "CAST(weight AS LONG) AS shared"
        )
    )
    audience_sizes = pairs.where("brand_a = brand_b").select("brand_a", "shared")
    return (
        pairs.where("brand_a < brand_b")
        .join(audience_sizes.toDF("brand_a", "audience_a"), "brand_a")
        .join(audience_sizes.toDF("brand_b", "audience_b"), "brand_b")
        .select("brand_a", "brand_b", "audience_a", "audience_b", "shared")
        .withColumn("overlap", F.expr("shared / (audience_a + audience_b - shared)"))
    )
