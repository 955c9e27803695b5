"""Cluster recipients into segments by purchase frequency, spend and open rate."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.analytics.activity import with_open_metrics, with_recipient
from openslip.workspace import Scratch

_SPREAD_EPSILON = 1e-12
_MAX_ITERATIONS = 20

_log = logging.getLogger(__name__)


def segment_recipients(
    receipts: DataFrame, opens: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Assign each recipient a ``segment`` by k-means on standardised log receipt count, open rate and log amount."""
    recipients_df = Scratch(receipts.sparkSession, "segments").keep(
        with_recipient(with_open_metrics(receipts, opens))
        .dropna(subset="recipient")
        .groupBy("recipient")
        .agg(
            F.count("*").alias("receipts"),
            F.avg(F.col("opened").cast("int")).alias("open_rate"),
            F.zeroifnull(F.avg("trans_amt")).alias("mean_amount"),
        )
    )
    features = [F.log1p("receipts"), F.col("open_rate"), F.log1p("mean_amount")]
    count, *moments = recipients_df.agg(
        F.count("*"),
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    if count == 0:
        return recipients_df.withColumn("segment", F.lit(0))
    standardised = [
        (feature - mean) / stddev if stddev > _SPREAD_EPSILON else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]
    features_df = recipients_df.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(
        k=num_segments,
        seed=1,
        maxIter=_MAX_ITERATIONS,
        tol=0.02,
        predictionCol="segment",
    ).fit(features_df)
    if model.summary.numIter >= _MAX_ITERATIONS:
        _log.warning(
            "The segments had not settled after %d passes, and are given as they stood.",
            _MAX_ITERATIONS,
        )
    return model.transform(features_df).drop("features")
