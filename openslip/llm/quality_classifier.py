"""Document quality scoring with a small learned rule ensemble that runs as native Spark expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.llm.corpus import Workspace
from openslip.llm.rule_ensemble import RuleEnsemble
from openslip.llm.text_statistics import (
    COUNT_COLUMNS,
    deduplicate_labels,
    compute_ratios,
    compute_text_statistics,
)


@dataclass(frozen=True)
class ClassifierTrainingConfig:
    """Training settings for the rule ensemble. Labelled rows are downsampled by hash to at most ``max_rows``."""

    max_rows: int = 100_000
    trees: int = 60
    depth: int = 3
    penalty: float = 3e-4
    seed: int = 0


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: ClassifierTrainingConfig = ClassifierTrainingConfig(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and return ``doc_id`` and ``score`` for each row.

    The score is the probability of quality 1 and depends only on the text. Empty and null texts are scored with all
    counts at 0, and duplicate rows get the same score. Without usable labels every score is 0.5. Texts are read once.
    """
    statistics = Workspace(docs.sparkSession, "statistics").keep(
        compute_text_statistics(docs)
    )
    return apply_rules(statistics, fit_rule_ensemble(statistics, labels, config))


def fit_rule_ensemble(
    statistics: DataFrame,
    labels: DataFrame,
    config: ClassifierTrainingConfig = ClassifierTrainingConfig(),
) -> RuleEnsemble:
    """Fit an ensemble to the labelled rows from ``compute_text_statistics``. Print the result to inspect its rules."""
    features = _feature_columns()
    features_df = statistics.select(
        "key.doc_id", F.xxhash64("key").alias("lot"), *_alias_columns(features)
    )
    sample_df = (
        features_df.join(deduplicate_labels(labels), "doc_id")
        .orderBy("lot")
        .limit(config.max_rows)
    )
    sample_table = sample_df.toArrow().sort_by("lot")
    feature_values = {name: sample_table[name].to_numpy() for name in features}
    is_good = sample_table["is_good"].to_numpy().astype(float)
    return RuleEnsemble.fit(
        feature_values, is_good, config.trees, config.depth, config.penalty, config.seed
    )


def apply_rules(statistics: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row from ``compute_text_statistics``, with no shuffle or Python UDF."""
    features = _feature_columns()
    score = ensemble.probability({name: F.col(name) for name in features})
    return statistics.select("key.doc_id", *_alias_columns(features)).select(
        "doc_id", score.alias("score")
    )


def _feature_columns() -> dict[str, Column]:
    return compute_ratios(F.struct(*COUNT_COLUMNS)) | {
        "words": F.col("n_words").cast("double"),
        "words_per_line": F.col("n_words") / F.greatest("n_lines", F.lit(1)),
        "digit_share": F.col("n_digits") / F.greatest("word_chars", F.lit(1)),
    }


def _alias_columns(features: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in features.items()]
