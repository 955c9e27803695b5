"""Recipient analytics: identity resolution, engagement and retention.

Receipts can be heavily skewed towards a placeholder address, so this module never
collects a recipient's receipts into a single window partition or list.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openslip.analytics.activity import (
    OPEN_WINDOW_HOURS,
    with_open_metrics,
    with_first_open,
    with_recipient,
)
from openslip.datasets import RECEIPTS
from openslip.functions.addresses import display_name_of, extract_local_part
from openslip.functions.columns import total
from openslip.functions.timestamps import hours_interval, month_of, time_bucket
from openslip.operators.components import connected_components
from openslip.operators.joins import salted_join
from openslip.operators.skew import find_hot_keys
from openslip.workspace import Scratch

REPEAT_WINDOW_HOURS = 720


def parse_addresses(receipts: DataFrame) -> DataFrame:
    """Parse each receipt's address into display name, normalised recipient, local part and domain."""
    return with_recipient(receipts).select(
        "id",
        display_name_of("email_address").alias("display_name"),
        "recipient",
        extract_local_part("recipient").alias("local_part"),
        "domain",
    )


def recipient_profiles(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Aggregate receipts, spend and opens per recipient, with their current streak of unopened receipts."""
    recipient_receipts = with_recipient(receipts).where(F.isnotnull("recipient"))
    profiles = (
        with_open_metrics(recipient_receipts, opens)
        .groupBy("recipient")
        .agg(
            F.count("*").alias("receipts"),
            F.count_distinct("brand_id").alias("brands"),
            F.count_if("opened").alias("opened"),
            F.sum("opens").alias("opens"),
            total("trans_amt").alias("amount"),
            F.max("date").alias("last_sent_at"),
            F.max("last_opened_at").alias("last_opened_at"),
            F.max(F.when(F.col("opened"), F.col("date"))).alias("streak_after"),
        )
    )
    in_streak = F.isnotnull("date") & (
        F.isnull("streak_after") | (F.col("date") > F.col("streak_after"))
    )
    hot_keys = find_hot_keys(receipts, ["recipient"], with_recipient)
    return (
        salted_join(
            recipient_receipts.select("recipient", "id", "date"),
            profiles,
            ["recipient"],
            spread_by=["id"],
            hot=hot_keys,
        )
        .groupBy(profiles.columns)
        .agg(F.count_if(in_streak).alias("unopened_streak"))
        .drop("streak_after")
    )


def compute_cohort_retention(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Count the recipients who receive and open receipts each month, by cohort (month of first receipt)."""
    monthly_activity = (
        with_recipient(with_open_metrics(receipts, opens))
        .dropna(subset=["recipient", "date"])
        .groupBy("recipient", month_of("date").alias("month"))
        .agg(F.some("opened").alias("engaged"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("recipient")))
    )
    cohort_size = F.first("active").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return (
        monthly_activity.groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active"), F.count_if("engaged").alias("engaged"))
        .select(
            "cohort",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active",
            "engaged",
        )
        .withColumn("engaged_share", F.col("engaged") / F.col("cohort_size"))
    )


def repeat_purchase_after_open(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Compute the 3- to 30-day repeat purchase rate by brand and whether the receipt was opened within 72 hours.

    Time buckets are as long as the repeat window, so each window spans the end of one bucket and the start of
    the next. Only the last purchase in the first bucket and the first purchase in the next need to be checked.
    """
    bucket_seconds = (REPEAT_WINDOW_HOURS - OPEN_WINDOW_HOURS) * 3600
    window_start = F.col("date") + hours_interval(OPEN_WINDOW_HOURS)
    window_end = F.col("date") + hours_interval(REPEAT_WINDOW_HOURS)
    join_keys = ["recipient", "brand_id", "slot"]

    def bucket_purchases(df: DataFrame) -> DataFrame:
        valid_rows = with_recipient(df).dropna(subset=["recipient", "brand_id", "date"])
        return valid_rows.withColumn("slot", time_bucket(window_start, bucket_seconds))

    bucket_bounds = (
        bucket_purchases(receipts)
        .withColumn("slots_back", F.explode(F.lit([0, 1])))
        .withColumn("slot", time_bucket("date", bucket_seconds) - F.col("slots_back"))
        .groupBy(join_keys)
        .agg(
            F.max(F.when(F.col("slots_back") == 0, F.col("date"))).alias(
                "last_in_slot"
            ),
            F.min(F.when(F.col("slots_back") == 1, F.col("date"))).alias(
                "first_in_next"
            ),
        )
    )
    hot_keys = find_hot_keys(receipts, join_keys, bucket_purchases)
    has_repeat_purchase = (F.col("last_in_slot") > window_start) | (
        F.col("first_in_next") <= window_end
    )
    return (
        salted_join(
            bucket_purchases(with_first_open(receipts, opens)),
            bucket_bounds,
            join_keys,
            ["id"],
            "left",
            hot_keys,
        )
        .groupBy("brand_id", "opened")
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(has_repeat_purchase).alias("repeated"),
        )
        .withColumn("repeat_rate", F.col("repeated") / F.col("receipts"))
    )


def cluster_recipients(raw_receipts: DataFrame) -> DataFrame:
    """Cluster recipients into connected components, linking those that appear on versions of the same receipt."""
    cleaned = with_recipient(
        RECEIPTS.clean_values(raw_receipts.select("id", "email_address"))
    )
    id_recipient_pairs = Scratch(raw_receipts.sparkSession, "sightings").keep(
        cleaned.select("id", "recipient").dropna(subset="recipient").distinct()
    )
    # Linking each recipient to the receipt's minimum recipient gives the same components as linking all pairs.
    valid_pairs = id_recipient_pairs.dropna(subset="id")
    min_recipients = valid_pairs.groupBy("id").agg(
        F.min("recipient").alias("first"), F.count("*").alias("recipients")
    )
    edges = salted_join(
        valid_pairs,
        min_recipients.where("recipients > 1"),
        ["id"],
        spread_by=["recipient"],
    )
    clusters = connected_components(edges.select("recipient", "first")).toDF(
        "recipient", "cluster_id", "cluster_size"
    )
    return (
        id_recipient_pairs.select("recipient")
        .distinct()
        .join(clusters, "recipient", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "recipient"))
        .fillna({"cluster_size": 1})
    )
