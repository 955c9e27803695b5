"""Predict the probability that a receipt is opened within three days.

The model is a logistic regression on the amount and the target-encoded brand, domain and recipient
(their historical open rates). Training uses out-of-fold encodings to prevent target leakage:
otherwise a receipt's features would include its own label.
"""

from math import log

import logging
import sys

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.analytics.activity import with_first_open, with_recipient
from openslip.functions.columns import total
from openslip.operators.joins import salted_join
from openslip.sinks.namespace import Namespace
from openslip.workspace import Scratch

RATES_TABLE = "propensity_rates"
WEIGHTS_TABLE = "propensity_weights"

# Pseudo-count of receipts per categorical feature, used to smooth its open rates towards the global mean.
_SMOOTHING = {"brand_id": 20, "domain": 20, "recipient": 3}
_FEATURES = (*_SMOOTHING, "log_amount", "no_amount")
_NUM_FOLDS = 5
_MAX_ITERATIONS = 50

_log = logging.getLogger(__name__)


def label_receipts(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Return receipts that have an id and a date, labelled with whether they were ``opened`` within the window."""
    return with_first_open(receipts.dropna(subset="id"), opens)


def train(labelled_df: DataFrame, namespace: Namespace) -> None:
    """Fit the model on labelled receipts and overwrite its rates and weights tables in the namespace."""
    spark = namespace.spark
    with Scratch(spark, "propensity") as scratch:
        examples_df = scratch.keep(_build_examples(labelled_df))
        encodings_df = namespace.replace(
            RATES_TABLE, _compute_target_encodings(examples_df)
        )
        features_df = _build_features(
            examples_df, encodings_df, F.get("effect_without_fold", _fold_id())
        )
        # One all-zero example per class acts as a weak prior that keeps the fit well defined on any input.
        prior_df = spark.range(0, 2, numPartitions=1).select(
            F.col("id") == 1, F.array_repeat(F.lit(0.0), len(_FEATURES))
        )
        training_df = scratch.keep(
            features_df.select("opened", F.array(*_FEATURES).alias("values")).union(
                prior_df
            )
        )
        model = LogisticRegression(
            regParam=1e-4, tol=1e-4, maxIter=_MAX_ITERATIONS
        ).fit(
            training_df.select(
                F.col("opened").cast("double").alias("label"),
                array_to_vector("values").alias("features"),
            )
        )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        _log.warning(
            "The propensity model had not settled after %d passes, and is stored as it stood.",
            _MAX_ITERATIONS,
        )
    weights = pa.table(
        {
            "feature": ["intercept", *_FEATURES],
            "weight": [model.intercept, *model.coefficients],
        }
    )
    namespace.replace(WEIGHTS_TABLE, spark.createDataFrame(weights).coalesce(1))


def score(receipts: DataFrame, namespace: Namespace) -> DataFrame:
    """Predict each receipt's ``probability`` with the stored model. Null and unseen categories use the global mean.

    An ``opened`` label column, if present, is passed through and does not affect the score.
    """
    weights = dict(namespace.table(WEIGHTS_TABLE).collect())
    log_odds = sum(
        (weights[name] * F.col(name) for name in _FEATURES), F.lit(weights["intercept"])
    )
    features_df = _build_features(
        _build_examples(receipts), namespace.table(RATES_TABLE), F.col("effect")
    )
    return features_df.withColumn("probability", 1 / (1 + F.exp(-log_odds))).drop(
        "trans_amt", *_FEATURES
    )


def _build_examples(receipts: DataFrame) -> DataFrame:
    label_columns = ["opened"] if "opened" in receipts.columns else []
    categorical_columns = [F.col(name).cast("string") for name in _SMOOTHING]
    return with_recipient(receipts).select(
        "id", *label_columns, "trans_amt", *categorical_columns
    )


def _unpivot_categoricals(examples_df: DataFrame) -> DataFrame:
    return examples_df.unpivot(
        examples_df.drop(*_SMOOTHING).columns, None, "trait", "value"
    )


def _fold_id() -> Column:
    return F.pmod(F.hash("id"), _NUM_FOLDS)


def _compute_target_encodings(examples_df: DataFrame) -> DataFrame:
    """Encode each category as the log-odds of its smoothed open rate minus the log-odds of the global rate."""
    receipt_count, opened_count = examples_df.agg(
        F.count("*"), F.count_if("opened")
    ).first()
    global_rate = (opened_count + 1) / (receipt_count + 2)
    smoothing = F.create_map(
        *[F.lit(item) for pair in _SMOOTHING.items() for item in pair]
    )[F.col("trait")]

    def encode(condition: Column) -> Column:
        opened = F.count_if(condition & F.col("opened")) + smoothing * global_rate
        unopened = F.count_if(condition & ~F.col("opened")) + smoothing * (
            1 - global_rate
        )
        return F.log(opened / unopened) - log(global_rate / (1 - global_rate))

    return (
        _unpivot_categoricals(examples_df.withColumn("fold", _fold_id()))
        .dropna(subset="value")
        .groupBy("trait", "value")
        .agg(
            encode(F.lit(True)).alias("effect"),
            F.array(
                *[encode(F.col("fold") != fold) for fold in range(_NUM_FOLDS)]
            ).alias("effect_without_fold"),
        )
    )


def _build_features(
    examples_df: DataFrame, encodings_df: DataFrame, encoding: Column
) -> DataFrame:
    amount = F.when(
        F.col("trans_amt").between(0, sys.float_info.max), F.col("trans_amt")
    )
    return (
        salted_join(
            _unpivot_categoricals(examples_df),
            encodings_df,
            ["trait", "value"],
            spread_by=["id"],
            how="left",
        )
        .groupBy(examples_df.drop(*_SMOOTHING).columns)
        .agg(
            *[
                total(F.when(F.col("trait") == name, encoding)).alias(name)
                for name in _SMOOTHING
            ]
        )
        .withColumns(
            {
                "log_amount": F.log1p(F.zeroifnull(amount)),
                "no_amount": amount.isNull().cast("double"),
            }
        )
    )
