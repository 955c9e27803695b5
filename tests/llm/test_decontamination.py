"""Tests for BM25 retrieval against exhaustive scoring, and for detection of injected benchmark leaks."""

import re
from math import log

import numpy as np
import pytest

from openslip.llm import queries
from openslip.llm.bm25 import InvertedIndex, compute_term_weights
from openslip.llm.decontamination import MatchingConfig, drop_contaminated, find_leaks
from tests.llm import made_up
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("threshold", [0.15, 0.4, 0.7, 1.0])
def test_wand_retrieval_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 201)
    weights = (rng.random((101, 200)) < term_probs) * rng.random((101, 200))
    query_mask = rng.random((3000, 200)) < 3 * term_probs
    items, terms = np.nonzero(weights)
    index = InvertedIndex.build(101, items, terms, weights[items, terms])
    query_ids, terms = np.nonzero(query_mask & weights.any(axis=0))
    hits = index.search(query_ids, index.terms.get_indexer(terms), threshold)
    scores = query_mask @ (weights / weights.sum(axis=1, keepdims=True)).T
    assert sorted(zip(*hits[:2], strict=True)) == list(
        zip(*np.nonzero(scores >= threshold - 1e-9), strict=True)
    )
    assert len(hits[2]) and np.allclose(hits[2], scores[hits[0], hits[1]])


def test_term_weights_match_hand_computed_values(spark):
    items = spark.createDataFrame(
        [(1, [7, 7, 8]), (2, [8])], "item long, terms array<long>"
    )
    expected = [
        (1, 7, log(2) * 4.4 / 3.65),
        (1, 8, log(1.2) * 2.2 / 2.65),
        (2, 8, log(1.2) * 2.2 / 1.75),
    ]
    assert_same_rows(compute_term_weights(items), expected)


def test_sample_leaks_match_substring_search(spark, corpus_dir):
    def normalize(text: str | None) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", (text or "").upper().lower()), ""])

    items = [
        (n, normalize(text))
        for n, text in made_up.read_stored_rows(
            corpus_dir, "benchmark", ("item_id", "text")
        )
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in made_up.read_stored_rows(corpus_dir)
    ]
    expected = [
        (doc_id, [str(n) for n, item in items if len(item) > 40 and item in text])
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    leaks = queries.benchmark_leaks(spark, corpus_dir).select(
        "doc_id", "contaminated", "items"
    )
    assert_same_rows(
        leaks,
        [(doc_id, bool(item_ids), ",".join(item_ids)) for doc_id, item_ids in expected],
    )


@pytest.mark.parametrize("index_words", [300, 10**6])
def test_detects_items_of_any_length_at_any_offset(spark, index_words):
    texts = [
        made_up.prose(1000 + length, length)
        for length in (8, 30, 64, 65, 300, 20, 21, 22)
    ]
    items = spark.createDataFrame(
        [*enumerate(texts), (1, texts[1])], "item_id long, text string"
    )
    rows = [
        (n, f"{made_up.prose(n, n)} {texts[n % 5]}\n{made_up.prose(-n, n % 90)}")
        for n in range(400)
    ]
    rows += [
        (400, made_up.prose(0, 30_000) + f" {texts[5]} {texts[6]} {texts[5]}")
    ] * 2 + [(401, made_up.prose(7))]
    result = find_leaks(
        made_up.documents(spark, rows), items, MatchingConfig(index_words=index_words)
    )
    expected = [(n, [n % 5]) for n in range(400)] + [(400, [5, 6])] * 2 + [(401, [])]
    assert_same_rows(result.select("doc_id", "leaks.item_id"), expected)


def test_question_and_answer_are_verified_separately(spark):
    question = made_up.prose(1, 24)
    answer = "forty-two"
    items = [
        (1, question, answer),
        *((item_id, made_up.prose(item_id, 24), None) for item_id in range(2, 9)),
    ]
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    texts = {
        1: f"{question} Well, it is {answer}!",
        2: question.upper().replace(" ", "”, «"),
        3: made_up.replace_random_words(question, 1),
        4: " ".join(sorted(question.split())) + f" {answer}",
        5: answer,
    }
    docs = made_up.documents(spark, list(texts.items()))
    leaks = dict(collect_rows(find_leaks(docs, items).select("doc_id", "leaks")))
    overlaps = {
        n: (hits[0]["question_overlap"], hits[0]["answer_overlap"])
        for n, hits in leaks.items()
        if hits
    }
    assert overlaps == {1: (1, 1), 2: (1, 0), 3: (pytest.approx(0.87, abs=0.1), 0)}
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and sorted(
        row[0] for row in collect_rows(clean_docs)
    ) == [4, 5]
    assert drop_contaminated(docs, items.limit(0)).count() == 5


def test_detects_leaked_question_or_answer_regardless_of_other_field_length(spark):
    short, long = (
        [made_up.prose(length + n, length) for n in range(6)] for length in (15, 300)
    )
    items = [
        (n, short[n], long[n]) if n % 2 else (n, long[n], short[n]) for n in range(6)
    ]
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    docs = made_up.documents(
        spark, [(n, f"{made_up.prose(n, 30)} {short[n]}") for n in (1, 2)]
    )
    result = find_leaks(docs, items).select(
        "doc_id", "leaks.item_id", "leaks.question_overlap", "leaks.answer_overlap"
    )
    assert_same_rows(result, [(1, [1], [1.0], [0.0]), (2, [2], [0.0], [1.0])])
