"""Document quality filtering with two heuristic rules and isolation forest anomaly detection on text statistics."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.llm.corpus import Workspace, filter_texts
from openslip.llm.isolation_forest import IsolationForest
from openslip.llm.text_statistics import (
    COUNT_COLUMNS,
    Counts,
    clip_min,
    count_texts,
    deduplicate_labels,
    compute_ratios,
    compute_text_statistics,
)

# Candidate thresholds are multiples of 1 / _SCORE_STEPS.
_SCORE_STEPS = 1000
# Lower bound for repetition ratios. Good texts rarely repeat, so mild repetition would otherwise look anomalous.
_REPETITION_FLOOR = 0.3


@dataclass(frozen=True)
class QualityRules:
    """Settings for the heuristic rules, the isolation forest and threshold calibration.

    An isolation forest trains on small subsamples by design: ``trees * points_per_tree`` documents, sampled by hash
    from those that pass the heuristic rules. A small sample per tree stops clusters of similar low-quality documents
    from looking normal. Scoring still covers every document, and calibration does not sample the labels.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    trees: int = 300
    points_per_tree: int = 64
    max_good_rejected: float = 0.01
    threshold_without_labels: float = 0.65
    seed: int = 0

    def are_broken(self, counts: Counts) -> Column | np.ndarray:
        """Return whether a text with these counts is too short or too repetitive."""
        too_repetitive = (
            100 * counts["n_repeat_words"]
            > self.max_repeated_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | too_repetitive


@dataclass(frozen=True)
class QualityModel:
    """Heuristic rules, a fitted isolation forest and an anomaly threshold for classifying texts by their counts."""

    rules: QualityRules
    forest: IsolationForest
    threshold: float

    def judge(self, counts: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Return ``base_failed``, ``anomaly_score`` and ``kept`` for a batch of texts."""
        failed = self.rules.are_broken(counts)
        scores = self.forest.scores(np.column_stack(_build_features(counts)))
        return {
            "base_failed": failed,
            "anomaly_score": scores,
            "kept": ~failed & (scores < self.threshold),
        }

    def apply(self, statistics: DataFrame) -> DataFrame:
        """Append the prediction columns to a DataFrame that contains ``COUNT_COLUMNS``."""

        def add_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                predictions = self.judge(
                    {name: batch[name].to_numpy() for name in COUNT_COLUMNS}
                )
                yield pa.record_batch(
                    [*batch.columns, *predictions.values()],
                    [*batch.schema.names, *predictions],
                )

        schema = (
            statistics.schema.toNullable()
            .add("base_failed", "boolean")
            .add("anomaly_score", "double")
        )
        return statistics.mapInArrow(add_predictions, schema.add("kept", "boolean"))


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the count columns, ``base_failed``, ``anomaly_score`` and ``kept`` for each row.

    ``base_failed`` flags texts that are too short (including empty and null) or too repetitive. The rest are kept if
    they score below the threshold that misclassifies the fewest rows of ``labels`` (``doc_id``, ``quality``) while
    rejecting at most ``max_good_rejected`` of the good ones. Duplicate rows get identical results, and empty input
    gives empty output.
    """
    statistics = Workspace(docs.sparkSession, "statistics").keep(
        compute_text_statistics(docs)
    )
    return fit_quality_model(statistics, labels, rules).apply(
        statistics.select("key.doc_id", *COUNT_COLUMNS)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns.

    Statistics are computed twice, but the texts are never shuffled.
    """
    with Workspace(docs.sparkSession, "statistics") as workspace:
        model = fit_quality_model(
            workspace.keep(compute_text_statistics(docs)), labels, rules
        )
    return filter_texts(docs, lambda texts: model.judge(count_texts(texts))["kept"])


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, rules: QualityRules
) -> QualityModel:
    """Fit and calibrate an isolation forest on the ``compute_text_statistics`` rows that pass the heuristic rules."""
    counts = F.struct(*COUNT_COLUMNS)
    passing = statistics.where(~rules.are_broken(counts))
    features = passing.select(
        F.xxhash64("key", F.lit(rules.seed)).alias("lot"), *_build_features(counts)
    )
    sample = (
        features.orderBy("lot")
        .limit(rules.trees * rules.points_per_tree)
        .toArrow()
        .sort_by("lot")
    )
    forest = IsolationForest.fit(
        np.column_stack(sample.columns[1:]),
        rules.trees,
        rules.points_per_tree,
        rules.seed,
    )
    labelled = passing.select("key.doc_id", *COUNT_COLUMNS).join(
        deduplicate_labels(labels), "doc_id"
    )
    model = QualityModel(rules, forest, rules.threshold_without_labels)
    return replace(model, threshold=calibrate_threshold(model.apply(labelled), rules))


def calibrate_threshold(labelled: DataFrame, rules: QualityRules) -> float:
    """Return the ``anomaly_score`` threshold that best separates rows by ``is_good``, taking the middle one on ties.

    With no bad rows, return ``threshold_without_labels``, raised as needed to satisfy ``max_good_rejected``.
    """
    histogram = np.zeros((2, _SCORE_STEPS + 2))
    bin_counts = labelled.groupBy(
        F.col("is_good").cast("int"), F.floor(F.col("anomaly_score") * _SCORE_STEPS)
    ).count()
    for is_good, score_bin, row_count in bin_counts.collect():
        histogram[is_good, score_bin] = row_count
    bad_rejected, good_rejected = np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1]
    allowed_bins = np.flatnonzero(
        good_rejected <= rules.max_good_rejected * good_rejected[0]
    )
    if not bad_rejected[0]:
        return max(rules.threshold_without_labels, int(allowed_bins[0]) / _SCORE_STEPS)
    gains = (bad_rejected - good_rejected)[allowed_bins]
    best_bins = allowed_bins[gains == gains.max()]
    return (
        int(best_bins[len(best_bins) // 2] if good_rejected[0] else best_bins[-1])
        / _SCORE_STEPS
    )


def _build_features(counts: Counts) -> list[Column | np.ndarray]:
    return [
        clip_min(value, _REPETITION_FLOOR) if name.startswith("repeated") else value
        for name, value in compute_ratios(counts).items()
    ]
