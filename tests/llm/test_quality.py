"""Tests for the quality rules, their isolation forest, and the rule ensemble classifier."""

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from openslip.llm import queries
from openslip.llm.isolation_forest import IsolationForest
from openslip.llm.quality_classifier import (
    ClassifierTrainingConfig,
    apply_rules,
    classify_quality,
    fit_rule_ensemble,
)
from openslip.llm.quality_rules import (
    QualityRules,
    calibrate_threshold,
    drop_low_quality,
)
from openslip.llm.rule_ensemble import RuleEnsemble, holds, fit_lasso_logistic, sigmoid
from openslip.llm.text_statistics import compute_text_statistics
from openslip.workspace import Scratch
from tests.llm import made_up
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

MIXED_QUALITY_ROWS = [
    (doc_id, (made_up.junk if doc_id % 12 == 0 else made_up.prose)(doc_id))
    for doc_id in range(300)
]


def test_statistics_match_sql_and_verdicts_match_labels(spark, corpus_dir):
    verdicts = queries.quality_verdicts(spark, corpus_dir)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.sql(queries.RULE_STATISTICS_SQL)
        assert_same_rows(verdicts.select(*expected.columns), expected.fetchall())
    assert verdicts.where("base_failed AND kept").isEmpty()
    labels = dict(made_up.read_stored_rows(corpus_dir, "labels", ("doc_id", "quality")))
    predictions = collect_rows(
        verdicts.where("NOT base_failed").select("doc_id", "kept")
    )
    assert (
        np.mean(
            [kept == labels[doc_id] for doc_id, kept in predictions if doc_id in labels]
        )
        > 0.99
    )


@pytest.mark.parametrize("labelled", [0, 100])
def test_drops_unlabelled_low_quality_documents_and_keeps_prose(spark, labelled):
    docs = made_up.documents(spark, MIXED_QUALITY_ROWS)
    filtered_df = drop_low_quality(
        docs, made_up.labels(spark, [(n, int(n % 12 > 0)) for n in range(labelled)])
    )
    assert filtered_df.columns == docs.columns
    ids = {row[0] for row in collect_rows(filtered_df)}
    assert not any(doc_id % 12 == 0 for doc_id in ids) and len(ids) >= 272


def test_threshold_limits_false_rejections_at_the_cost_of_accuracy(spark):
    rows = (
        [(0.4, True)] * 90
        + [(0.6, True)] * 10
        + [(0.55, False)] * 50
        + [(0.8, False)] * 5
    )
    labelled_df = spark.createDataFrame(rows, "anomaly_score double, is_good boolean")
    assert 0.6 < calibrate_threshold(labelled_df, QualityRules()) < 0.8
    assert (
        0.4
        < calibrate_threshold(labelled_df, QualityRules(max_good_rejected=0.2))
        < 0.55
    )


def test_isolation_forest_ranks_outlier_highest_and_is_neutral_on_degenerate_data():
    points = np.vstack([np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 9]]])
    scores = IsolationForest.fit(points, 100, 256).scores(points)
    assert scores.argmax() == 500 and np.median(scores) < 0.5
    for identical_points in (np.ones((50, 3)), np.ones((1, 3)), np.ones((0, 3))):
        assert IsolationForest.fit(identical_points, 10, 16).scores(
            points
        ) == pytest.approx(0.5)


def test_held_out_documents_are_classified_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = dict(made_up.read_stored_rows(corpus_dir, "labels", ("doc_id", "quality")))
    scores = collect_rows(queries.quality_scores(spark, corpus_dir))
    assert len(scores) == len(made_up.read_stored_rows(corpus_dir))
    for doc_id, held_out, score, predicted in scores:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    assert (
        np.mean(
            [row[3] == labels[row[0]] for row in scores if row[1] and row[0] in labels]
        )
        > 0.95
    )

    flipped_labels = [
        (doc_id, int(not label) if is_held_out(doc_id) else label)
        for doc_id, label in labels.items()
    ]
    flipped_dir = made_up.write_corpus(
        tmp_path, made_up.read_stored_rows(corpus_dir), flipped_labels
    )
    assert_same_rows(queries.quality_scores(spark, flipped_dir), scores)


def test_rule_ensemble_is_sparse_and_runs_without_python_udfs(spark):
    statistics = Scratch(spark, "test").keep(
        compute_text_statistics(made_up.documents(spark, MIXED_QUALITY_ROWS))
    )
    labels = made_up.labels(
        spark, [(doc_id, int(doc_id % 12 > 0)) for doc_id in range(300)]
    )
    ensemble = fit_rule_ensemble(
        statistics, labels, ClassifierTrainingConfig(max_rows=200)
    )
    assert 0 < len(ensemble.weights) < 20 and " if " in str(ensemble)
    scored = apply_rules(statistics, ensemble)
    assert not any(
        operator in get_physical_plan(scored)
        for operator in ("Arrow", "Python", "Exchange")
    )
    assert all(
        (score > 0.5) == (doc_id % 12 > 0) for doc_id, score in collect_rows(scored)
    )


def test_scores_default_to_one_half_without_labels(spark):
    scored = classify_quality(
        made_up.documents(spark, made_up.make_edge_case_rows()),
        made_up.labels(spark, []),
    )
    assert_same_rows(
        scored, [(doc_id, 0.5) for doc_id, _ in made_up.make_edge_case_rows()]
    )


def test_ensemble_learns_conjunction_and_compiled_rules_match_fitted_rules(spark):
    features = dict(zip("ab", np.random.default_rng(1).random((2, 600)), strict=True))
    labels = ((features["a"] > 0.4) & (features["b"] < 0.7)).astype(float)
    ensemble = RuleEnsemble.fit(features | {"c": features["a"]}, labels, 30, 2, 1e-3, 0)
    features["c"] = features["a"]
    expected = sigmoid(
        ensemble.intercept
        + sum(w * holds(rule, features) for rule, w in ensemble.weights.items())
    )
    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    actual_df = features_df.select(
        ensemble.probability({name: F.col(name) for name in features})
    )
    assert [row[0] for row in collect_rows(actual_df)] == pytest.approx(expected)
    assert np.mean((expected > 0.5) == labels) > 0.98


def test_lasso_satisfies_kkt_conditions():
    rng = np.random.default_rng(2)
    design_matrix = np.column_stack([np.ones(2000, bool), rng.random((2000, 12)) < 0.4])
    labels = (
        rng.random(2000)
        < sigmoid(2.0 * design_matrix[:, 1] - 1.5 * design_matrix[:, 2])
    ).astype(float)
    weights = fit_lasso_logistic(design_matrix, labels, 0.02)
    gradient = design_matrix.T @ (sigmoid(design_matrix @ weights) - labels) / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-5)
        and np.abs(gradient[3:]).max() <= 0.02
    )
