"""Tests for passage deduplication against a brute-force comparison of all paragraphs and sliding windows."""

import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from openslip.llm import queries
from openslip.llm.minhash import compute_band_keys, tune_bands
from openslip.llm.repeated_passages import PassageDedupConfig, remove_repeated_passages
from tests.llm import made_up
from tests.support.compare import assert_same_rows, collect_rows


def compute_expected_removal(rows: list[tuple]) -> list[tuple]:
    occurrences = defaultdict(list)
    for row_idx, (doc_id, text) in enumerate(rows):
        doc_key = np.inf if doc_id is None else doc_id
        words = made_up.words_of(text)
        start = 0
        for offset in range(len(words) - 49):
            occurrences[hash(tuple(words[offset : offset + 50]))].append(
                (doc_key, row_idx, offset, offset + 50)
            )
        for line in map(made_up.words_of, (text or "").split("\n")):
            if len(line) >= 50:
                occurrences[frozenset(zip(*(line[n:] for n in range(5))))].append(
                    (doc_key, row_idx, start, start + len(line))
                )
            start += len(line)
    paragraphs = [key for key in occurrences if isinstance(key, frozenset)]
    roots = made_up.components(
        paragraphs, lambda a, b: not a.isdisjoint(b) and len(a & b) / len(a | b) >= 0.8
    )
    for paragraph in paragraphs:
        if roots[paragraph] != paragraph:
            occurrences[roots[paragraph]] += occurrences.pop(paragraph)

    repeated = defaultdict(set)
    removed = defaultdict(set)
    for group in occurrences.values():
        doc_keys = {occurrence[0] for occurrence in group}
        for doc_key, row_idx, start, end in group if len(doc_keys) > 1 else []:
            repeated[row_idx].update(range(start, end))
            removed[row_idx].update(
                range(start, end) if doc_key > min(doc_keys) else []
            )
    return [
        (row[0], len(repeated[n]), len(removed[n]), *cut(row[1] or "", removed[n]))
        for n, row in enumerate(rows)
    ]


def cut(text: str, removed_indices: set[int]) -> tuple[list[dict], str]:
    runs = groupby(
        enumerate(re.finditer(r"[^ \t-\r]+", text)),
        lambda word: word[0] in removed_indices,
    )
    removed_runs = [
        [match for _, match in words] for is_removed, words in runs if is_removed
    ]
    spans = [
        {"start": words[0].start(), "end": words[-1].end()} for words in removed_runs
    ]
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return spans, text


def test_injected_duplicates_and_edge_cases_match_reference(spark):
    passage = made_up.prose(100, 50, 20)
    short_passage = made_up.prose(101, 49)
    paragraph = made_up.prose(102, 90)
    words = paragraph.split(" ")
    rows = [
        (
            n,
            f"{made_up.prose(n + 200, 31 * n)} {passage} é{n} {made_up.prose(n + 300, 40)}",
        )
        for n in range(6)
    ]
    rows += [
        (n, f"a{n} {short_passage} b{n} {made_up.prose(n + 200, 80)}")
        for n in range(10, 13)
    ]
    rows += [
        (n, f"title {n}\n{' '.join([*words[:45], f'edit{n}', *words[46:]])}\nend{n}")
        for n in range(20, 23)
    ]
    rows += [(30, "same " * 300), (None, passage), *made_up.make_edge_case_rows()]
    expected = compute_expected_removal(rows)
    assert [row[2] for row in expected[:14]] == [
        0,
        50,
        50,
        50,
        50,
        50,
        0,
        0,
        0,
        0,
        90,
        90,
        0,
        50,
    ]
    assert_same_rows(remove_repeated_passages(made_up.documents(spark, rows)), expected)


def test_skewed_near_duplicate_group_matches_reference_with_small_tiles(
    spark, configure
):
    configure(
        {
            "spark.openslip.hotKeyRows": 20,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
        }
    )
    base_text = made_up.prose(7, 90)
    rows = [
        (doc_id, made_up.replace_random_words(base_text, doc_id, doc_id % 4))
        for doc_id in range(150)
    ]
    actual_df = remove_repeated_passages(
        made_up.documents(spark, rows), PassageDedupConfig(recall=0.999999, tile_size=8)
    )
    assert_same_rows(actual_df, compute_expected_removal(rows))


def test_sample_deduplication_has_high_recall_and_never_exceeds_reference(
    spark, sample_dir
):
    expected = {
        row[0]: row[2]
        for row in compute_expected_removal(made_up.read_stored_rows(sample_dir))
    }
    actual = dict(
        collect_rows(
            queries.deduplicated_passages(spark, sample_dir).select(
                "doc_id", "n_removed_words"
            )
        )
    )
    assert actual.keys() == expected.keys() and all(
        actual[doc_id] <= expected[doc_id] for doc_id in actual
    )
    assert sum(actual.values()) >= 0.995 * sum(expected.values()) > 0


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_lsh_bands_meet_target_recall_at_similarity_threshold(recall):
    shingles = np.random.default_rng(0).integers(0, 2**64, 500_000, np.uint64)
    starts = np.arange(0, 500_000, 100)
    left, right = (
        compute_band_keys(
            shingles, starts + shift, starts + shift + 90, *tune_bands(0.8, recall)
        )
        for shift in (0, 10)
    )
    assert (left == right).any(axis=1).mean() >= recall - 0.01
    assert not (left[1:] == right[:-1]).any()
