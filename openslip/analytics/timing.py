"""Timing metrics and trends for receipt sends and opens."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openslip.analytics.activity import (
    with_open_metrics,
    with_first_open,
    with_recipient,
)
from openslip.functions.columns import with_pushdown_barrier, total
from openslip.functions.headers import get_header_value, extract_mail_client
from openslip.functions.timestamps import (
    day_of,
    timestamp_ntz_literal,
    month_of,
    seconds_between,
)
from openslip.operators.frames import union_by_name
from openslip.operators.joins import null_safe_join
from openslip.operators.quantiles import mean_and_quantiles
from openslip.workspace import Scratch

# Each week is compared with a trailing baseline, provided both meet the minimum receipt count.
BASELINE_WEEKS = 8
MIN_RECEIPT_SAMPLE_SIZE = 20


def daily_brand_opens(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Count opens by brand and open date, excluding those with a null date or no matching receipt."""
    opens_per_receipt = (
        opens.dropna(subset="date")
        .groupBy("receipt_id", day_of("date").alias("day"))
        .count()
    )
    return (
        opens_per_receipt.join(
            receipts.selectExpr("id AS receipt_id", "brand_id"), "receipt_id"
        )
        .groupBy("brand_id", "day")
        .agg(F.sum("count").alias("opens"))
    )


def daily_brand_trend(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute daily receipt and open counts per brand, with rolling 7-calendar-day totals and cumulative opens."""
    sent = receipts.dropna(subset="date").select(
        "brand_id", day_of("date").alias("day"), F.lit(1).alias("receipts")
    )
    cumulative_window = Window.partitionBy("brand_id").orderBy(F.unix_date("day"))
    rolling_window = cumulative_window.rangeBetween(-6, 0)
    return (
        union_by_name(sent, daily_brand_opens(receipts, opens))
        .groupBy("brand_id", "day")
        .agg(total("receipts").alias("receipts"), total("opens").alias("opens"))
        .withColumns(
            {
                "receipts_7d": F.sum("receipts").over(rolling_window),
                "opens_7d": F.sum("opens").over(rolling_window),
                "opens_to_date": F.sum("opens").over(cumulative_window),
            }
        )
    )


def time_to_first_open(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of seconds to first open for each brand."""
    delay, count = F.col("delay"), F.col("count")
    delay_histogram = Scratch(receipts.sparkSession, "delays").keep(
        with_first_open(receipts, opens)
        .groupBy(
            "brand_id",
            seconds_between("date", "responded_at").cast("double").alias("delay"),
        )
        .count()
    )
    counts = delay_histogram.groupBy("brand_id").agg(
        total(count).alias("receipts"),
        total(F.when(delay.isNotNull(), count)).alias("opened"),
        total(F.when(delay <= 3600, count)).alias("within_hour"),
        total(F.when(delay <= 86400, count)).alias("within_day"),
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    delay_stats = mean_and_quantiles(
        delay_histogram,
        ["brand_id"],
        "delay",
        "mean_seconds",
        quantiles,
        weight="count",
    )
    return null_safe_join(counts, delay_stats, ["brand_id"], "left")


def open_survival_curve(
    receipts: DataFrame, opens: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of receipts still unopened, by brand and age in days.

    Receipts not opened before the cutoff are right-censored: they are at risk only for the days observed.
    """
    is_observed = F.col("date") < timestamp_ntz_literal(cutoff)
    age_seconds = seconds_between(
        "date", F.coalesce("responded_at", timestamp_ntz_literal(cutoff))
    )
    counts_by_age = (
        with_first_open(receipts.where(is_observed), opens.where(is_observed))
        .groupBy("brand_id", F.floor(age_seconds / 86400).cast("int").alias("age_days"))
        .agg(F.count("*").alias("ended"), F.count("responded_at").alias("opened"))
    )
    age_asc_window = Window.partitionBy("brand_id").orderBy("age_days")
    age_desc_window = Window.partitionBy("brand_id").orderBy(F.desc("age_days"))
    return (
        counts_by_age.select(
            "brand_id",
            "age_days",
            F.sum("ended").over(age_desc_window).alias("at_risk"),
            "opened",
        )
        .where("opened > 0")
        .withColumn(
            "still_unopened",
            F.product(1 - F.col("opened") / F.col("at_risk")).over(age_asc_window),
        )
    )


def engagement_by_hour_of_week(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute receipts sent, receipts opened, open rate and open events for all 168 hours of the week."""
    bucket_cols = [
        (F.weekday("date") + 1).alias("weekday"),
        F.hour("date").alias("hour"),
    ]
    activity = with_open_metrics(receipts.dropna(subset="date"), opens)
    hour_spine = receipts.sparkSession.range(0, 7 * 24, numPartitions=1)
    combined = union_by_name(
        hour_spine.selectExpr(
            "CAST(id DIV 24 + 1 AS INT) AS weekday", "CAST(id % 24 AS INT) AS hour"
        ),
        activity.select(*bucket_cols, "opened"),
        opens.dropna(subset="date").select(*bucket_cols, F.lit(True).alias("is_open")),
    )
    return combined.groupBy("weekday", "hour").agg(
        F.count("opened").alias("receipts"),
        F.count_if("opened").alias("opened"),
        F.avg(F.col("opened").cast("int")).alias("open_rate"),
        F.count("is_open").alias("opens"),
    )


def opens_by_mail_client(opens: DataFrame) -> DataFrame:
    """Compute each mail client's monthly opens, distinct receipts and share of the month's opens."""
    per_client = Scratch(opens.sparkSession, "clients").keep(
        opens.withColumn(
            "agent", with_pushdown_barrier(get_header_value("headers", "user-agent"))
        )
        .groupBy(
            month_of("date").alias("month"),
            extract_mail_client("agent").alias("client"),
        )
        .agg(
            F.count("*").alias("opens"),
            F.count_distinct("receipt_id").alias("receipts"),
        )
    )
    return (
        null_safe_join(
            per_client,
            per_client.groupBy("month").agg(F.sum("opens").alias("count")),
            ["month"],
        )
        .withColumn("share", F.col("opens") / F.col("count"))
        .drop("count")
    )


def domain_open_rate_drops(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute each domain's weekly rate of timely opens and flag weeks below half the trailing baseline rate."""
    week_start = F.date_sub(day_of("date"), F.weekday("date"))
    weekly_counts = (
        with_recipient(with_first_open(receipts, opens))
        .dropna(subset="recipient")
        .groupBy("domain", week_start.alias("week"))
        .agg(F.count("*").alias("receipts"), F.count_if("opened").alias("opened"))
    )
    baseline_window = (
        Window.partitionBy("domain")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    meets_min_sample_size = (
        F.least("receipts", "base_receipts") >= MIN_RECEIPT_SAMPLE_SIZE
    )
    return weekly_counts.withColumns(
        {
            "open_rate": F.col("opened") / F.col("receipts"),
            "base_receipts": F.coalesce(
                F.sum("receipts").over(baseline_window), F.lit(0)
            ),
            "base_rate": F.sum("opened").over(baseline_window)
            / F.sum("receipts").over(baseline_window),
        }
    ).withColumn(
        "dropped", meets_min_sample_size & (F.col("open_rate") < F.col("base_rate") / 2)
    )
