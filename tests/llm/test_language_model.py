"""Tests for the Kneser-Ney language model against a dictionary-based reference implementation."""

import shutil
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from openslip.errors import SettingsError
from openslip.llm import language_model, queries, tallies
from openslip.llm.hash_tables import HashTable, MemoryMappedTable
from openslip.llm.language_model import (
    estimate_discounts,
    load_language_model,
    score_texts,
    train_language_model,
)
from tests.llm import made_up
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.words = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.set_aside = defaultdict(float)
        for length, counts in self.counts.items():
            frequencies = Counter(counts.values())
            self.discounts[length] = estimate_discounts(
                [frequencies[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + made_up.words_of(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.set_aside[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, rows: list[tuple]) -> list[tuple]:
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        scored = []
        for doc_id, ngrams in ((doc_id, self.grams(text)) for doc_id, text in rows):
            base_score = sum(
                log10((self.words[ngram[-1]] + 0.1) / smoothed_total)
                for ngram in ngrams
            )
            n_known = sum(ngram[-1] in self.words for ngram in ngrams)
            scored.append(
                (
                    doc_id,
                    len(ngrams),
                    n_known,
                    base_score,
                    sum(log10(self.probability(ngram)) for ngram in ngrams),
                )
            )
        return scored


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, corpus_dir
):
    rows = made_up.read_stored_rows(corpus_dir)
    reference = ReferenceModel(
        [
            text
            for n, text in rows
            if n is not None and zlib.crc32(str(n).encode()) % 10
        ],
        3,
    )
    scores = queries.language_model_scores(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(scores)
    assert_same_rows(
        scores.select("doc_id", "n_tokens", "n_known", "base_score", "score"),
        reference.scores(rows),
    )
    [(tokens, gain)] = collect_rows(
        scores.where("held_out").selectExpr(
            "max(train_tokens)", "sum(score - base_score)"
        )
    )
    assert tokens == reference.words.total() and gain > 0


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_matches_reference_for_other_orders(
    spark, configure, monkeypatch, order
):
    monkeypatch.setattr(tallies, "FAN_OUT", 3)
    monkeypatch.setattr(language_model, "SHARDS_PER_VOLUME", 4)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = [(doc_id, made_up.prose(doc_id % 50, 150)) for doc_id in range(60)] + list(
        enumerate(made_up.EDGE_CASE_TEXTS[:7])
    )
    unseen = [
        (doc_id, made_up.prose(doc_id) + " unheard-of") for doc_id in range(100, 110)
    ]
    model = train_language_model(
        made_up.documents(spark, rows), order, shard_text_bytes=5000
    )
    assert model.vocabulary.shards > 1
    scores = score_texts(made_up.documents(spark, rows + unseen), model).drop(
        "perplexity"
    )
    assert_same_rows(
        scores, ReferenceModel([text for _, text in rows], order).scores(rows + unseen)
    )


def test_model_in_unmounted_folder_is_distributed_by_spark(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_is_mounted", lambda folder: False)
    rows = [(doc_id, made_up.prose(doc_id)) for doc_id in range(5)]
    docs = made_up.documents(spark, rows)
    expected = ReferenceModel([text for _, text in rows], 3).scores(rows)
    assert_same_rows(
        score_texts(docs, train_language_model(docs)).drop("perplexity"), expected
    )


def test_saved_model_is_relocatable_and_cannot_be_overwritten(spark, tmp_path):
    rows = [(doc_id, made_up.prose(doc_id)) for doc_id in range(5)]
    docs = made_up.documents(spark, rows)
    model_dir = str(tmp_path / "trained")
    with pytest.raises(SettingsError):
        load_language_model(spark, model_dir)
    train_language_model(docs, folder=model_dir)
    with pytest.raises(SettingsError):
        train_language_model(docs.limit(1), folder=model_dir)
    model = load_language_model(
        spark, shutil.copytree(model_dir, str(tmp_path / "copy"))
    )
    assert model.folder.endswith("copy")
    assert_same_rows(
        score_texts(docs, model).drop("perplexity"),
        ReferenceModel([t for _, t in rows], 3).scores(rows),
    )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel([made_up.prose(seed, 400) for seed in range(40)], 3)
    for context in [(START, START), ("ka", "lo"), ("unheard", "ka"), ("ka", "unheard")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unheard"]
        ) == pytest.approx(1)


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0, 0.5, 1.4, 2.0))
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([10, 1, 50, 1])
        == (0, 0.5, 1, 1.5)
    )


def test_empty_model_assigns_probability_one_to_every_token(spark):
    model = train_language_model(made_up.documents(spark, []))
    assert collect_rows(score_texts(made_up.documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]


def test_shard_write_is_idempotent_and_supports_large_counts(tmp_path):
    table = HashTable("table", 1, 2, 1)
    hashes = np.random.default_rng(0).integers(0, 2**64, 600_000, np.uint64)
    present = hashes[:500_000][np.argsort(table.keys(hashes[:500_000]))]
    counts = [present % 700 + 1, present % 3 << 40]
    for _ in range(2):
        table.write_shard(str(tmp_path), 0, table.keys(present), counts)
        assert sum(
            entries.sum() for _, entries in table.bind(str(tmp_path), str(tmp_path), 0)
        ) == len(present)
    mapped = MemoryMappedTable(table, str(tmp_path))
    assert (
        mapped.lookup(present) == np.column_stack(counts)
    ).all() and not mapped.lookup(hashes[500_000:]).any()
