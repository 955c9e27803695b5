"""Approximate and model-based jobs, validated by error metrics instead of reference SQL."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openslip.analytics import sketches
from openslip.functions.timestamps import timestamp_ntz_literal
from openslip.models import (
    effects,
    forecast,
    machine_opens,
    propensity,
    recommendations,
    segments,
)
from openslip.sinks.namespace import Namespace
from openslip.sources.tables import read_table, read_stored_events

TRAINING_END = datetime(2023, 10, 1)
FORECAST_START = date(2023, 12, 4)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the amount for each brand's opened and unopened receipts.

    Counts are exact. The rank error of each estimate is at most 0.1% of the group size.
    """
    return sketches.estimate_amount_quantiles(*read_stored_events(spark, data_dir))


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compact sketch per brand and month, and use the sketches to estimate monthly and all-time reach.

    Reach is the number of distinct recipients with at least one open, with a standard error below 1%. The
    all-time row has a null month. Sketches for any set of months can be merged without rescanning the
    events.
    """
    monthly_sketches = sketches.reach_sketches(*read_stored_events(spark, data_dir))
    return sketches.estimate_brand_reach(
        Namespace.configured(spark, "reach").replace("reach_sketches", monthly_sketches)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the receipts and email domains that each account for roughly 1% or more of all opens.

    There are no false negatives. Estimates never overcount, and undercount by at most 0.1% of all
    opens.
    """
    return sketches.find_heavy_hitters(*read_stored_events(spark, data_dir))


def brand_domain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate brand open rates adjusted for domain mix, and domain open rates adjusted for brand mix.

    ``adjusted_rate`` is the overall rate plus the item's ridge regression effect, which shrinks items
    with few receipts towards the mean.
    """
    return effects.estimate_brand_domain_effects(*read_stored_events(spark, data_dir))


def open_propensity(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train and save a propensity model, then predict each holdout receipt's probability of an open within 72 hours.

    Receipts sent before ``training_end`` form the training set, and those sent on or after it form the holdout
    set. The true label is returned in ``opened`` so the scores can be evaluated.
    """
    labelled_df = propensity.label_receipts(*read_stored_events(spark, data_dir))
    is_training = F.col("date") < timestamp_ntz_literal(training_end)
    namespace = Namespace.configured(spark, "propensity")
    propensity.train(labelled_df.where(is_training), namespace)
    return propensity.score(labelled_df.where(~is_training), namespace)


def recipient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recipients into five segments by purchase frequency, spend and open rate.

    Segment numbers are arbitrary k-means cluster labels.
    """
    return segments.segment_recipients(*read_stored_events(spark, data_dir))


def daily_opens_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each brand's daily opens over a four-week horizon and return them with the actuals.

    The forecast distributes the brand's recent weekly volume by its day-of-week seasonality. It uses
    only data dated before ``start``.
    """
    return forecast.forecast_daily_opens(*read_stored_events(spark, data_dir), start)


def brand_recommendations(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Recommend five brands per recipient, excluding brands they have already bought from.

    Candidates are scored by recipient overlap with the brands in the recipient's purchase history. Only
    receipts sent before ``training_end`` are used.
    """
    receipts = read_table(spark, data_dir, "receipt_events")
    return recommendations.recommend_brands(
        receipts.where(F.col("date") < timestamp_ntz_literal(training_end))
    )


def machine_open_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each open as human, probe, relay or scanner, and return the supporting evidence.

    A probe reopens the same receipt on a large number of days. A relay is a client whose opens mostly occur
    right after sending. Other immediate opens and user agents that identify as bots are also flagged.
    """
    return machine_opens.classify_opens(*read_stored_events(spark, data_dir))


def human_opens_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by human opens and report the excluded machine opens separately.

    Opens are classified as in ``machine_open_detection``. The two counts sum to the counts in
    ``opens_by_brand``.
    """
    receipts, opens = read_stored_events(spark, data_dir)
    return machine_opens.rank_brands_by_human_opens(
        receipts, machine_opens.classify_opens(receipts, opens)
    )
