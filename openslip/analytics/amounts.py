"""Transaction amount analytics: open rates by amount and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.analytics.activity import with_open_metrics
from openslip.operators.joins import salted_join
from openslip.operators.quantiles import mean_and_quantiles, with_cumulative_weight
from openslip.workspace import Scratch

# Amounts more than this many interquartile ranges above the upper quartile, on a log scale, are outliers.
OUTLIER_IQR_MULTIPLIER = 1.5


def open_rate_by_amount_decile(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute the open rate per exact amount decile. Equal amounts fall in the same decile."""
    return (
        _rank_amounts(receipts, opens)
        .groupBy(
            F.expr("CAST(1 + 10 * rows_below DIV group_rows AS INT)").alias("decile")
        )
        .agg(
            F.min("trans_amt").alias("min_amount"),
            F.max("trans_amt").alias("max_amount"),
            F.sum("receipts").alias("receipts"),
            F.sum("opened").alias("opened"),
        )
        .withColumn("open_rate", F.col("opened") / F.col("receipts"))
    )


def compare_amounts_by_brand(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test of opened vs. unopened amounts per brand, using rank sums instead of pairs.

    ``opened_is_larger`` is the probability that a random opened receipt has a larger amount than a random
    unopened one, with ties counted as 0.5. An absolute ``z_score`` above 2 is statistically significant.
    """
    mean_rank = F.col("rows_below") + (F.col("receipts") + 1) / 2
    per_brand = (
        _rank_amounts(receipts, opens, "brand_id")
        .groupBy("brand_id")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum(F.col("receipts") - F.col("opened")).alias("unopened"),
            F.sum(F.col("opened") * mean_rank).alias("rank_sum"),
            F.when(F.count("*") > 1, F.sum(F.pow("receipts", 3))).alias("cubed_ties"),
        )
    )
    n_opened = F.col("opened").cast("double")
    n_unopened = F.col("unopened").cast("double")
    n_pairs = n_opened * n_unopened
    n_total = n_opened + n_unopened
    u_statistic = F.col("rank_sum") - n_opened * (n_opened + 1) / 2
    variance = F.try_divide(
        n_pairs * (F.pow(n_total, 3) - F.col("cubed_ties")),
        12 * n_total * (n_total - 1),
    )
    return per_brand.select(
        "brand_id",
        "opened",
        "unopened",
        F.try_divide(u_statistic, n_pairs).alias("opened_is_larger"),
        F.try_divide(u_statistic - n_pairs / 2, F.sqrt(variance)).alias("z_score"),
    )


def find_amount_outliers(receipts: DataFrame) -> DataFrame:
    """Return receipts whose amount exceeds their brand's upper IQR ``fence``. A few outliers can skew the mean."""
    amounts = receipts.select("id", "brand_id", "trans_amt").dropna(
        subset=["brand_id", "trans_amt"]
    )
    probabilities = {"low": 0.25, "median": 0.5, "high": 0.75}
    quartiles = mean_and_quantiles(
        amounts, ["brand_id"], "trans_amt", "mean", probabilities
    )
    q1, q3 = F.col("low"), F.col("high")
    upper_fence = q3 + (1 + q3) * (
        F.pow((1 + q3) / (1 + q1), OUTLIER_IQR_MULTIPLIER) - 1
    )
    brand_fences = quartiles.select(
        "brand_id", F.col("median").alias("brand_median"), upper_fence.alias("fence")
    )
    joined = salted_join(amounts, brand_fences, ["brand_id"], spread_by=["id"])
    return joined.where("trans_amt > fence").select(
        *amounts.columns, "brand_median", "fence"
    )


def _rank_amounts(receipts: DataFrame, opens: DataFrame, *keys: str) -> DataFrame:
    """Return ``receipts`` and ``opened`` counts per group and amount, with the cumulative count ``rows_below``."""
    per_amount = (
        with_open_metrics(receipts.where(F.isnotnull("trans_amt")), opens)
        .groupBy(*keys, "trans_amt")
        .agg(F.count("*").alias("receipts"), F.count_if("opened").alias("opened"))
    )
    return with_cumulative_weight(
        Scratch(receipts.sparkSession, "amounts").keep(per_amount),
        keys,
        "trans_amt",
        "receipts",
    )
