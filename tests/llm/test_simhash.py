"""Tests for SimHash fingerprints and their connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from openslip.llm import queries
from openslip.llm.buckets import PairwiseComparator, cluster_buckets
from openslip.llm.corpus import Workspace
from openslip.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)
from tests.llm import made_up
from tests.support.compare import assert_same_rows, collect_rows


def fingerprint(text: str | None) -> int:
    words = made_up.words_of(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def are_close(left: int, right: int) -> bool:
    return (left ^ right).bit_count() <= 4


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir):
    rows = sorted(
        made_up.read_stored_rows(corpus_dir),
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = made_up.components(fingerprints, are_close)
    expected = [
        (row[0], f"{fp:016x}", rows[fingerprints.index(roots[fp])][0])
        for row, fp in zip(rows, fingerprints)
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_masks_cover_every_four_bit_difference():
    differences = np.bitwise_or.reduce(
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64), axis=1
    )
    masks = covering_masks(4)
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


@pytest.mark.parametrize("radius", [0, 1, 3, 7, 15])
def test_masks_cover_other_hamming_radii(radius):
    rng = random.Random(radius)
    masks = covering_masks(radius)
    for _ in range(2000):
        assert (
            masks & np.uint64(sum(1 << bit for bit in rng.sample(range(64), radius)))
            == 0
        ).any()


def test_components_match_brute_force_when_buckets_span_many_tiles(spark, strained):
    rng = random.Random(0)
    fingerprints = sorted(
        {
            sum(1 << 2 * bit for bit in rng.sample(range(26), rng.randint(3, 8)))
            for _ in range(400)
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    actual = dict(
        collect_rows(
            link_fingerprints(fingerprints_df, 4, Workspace(spark, "test"), tile_size=3)
        )
    )
    expected = made_up.components(fingerprints, are_close)
    assert 10 < len(set(expected.values())) < len(fingerprints)
    assert {fp: actual.get(fp, fp) for fp in fingerprints} == expected


def test_fingerprints_in_a_small_file_are_linked_without_a_large_broadcast(
    spark, configure
):
    configure({"spark.sql.maxBroadcastTableSize": "2m"})
    rng = random.Random(0)
    workspace = Workspace(spark, "test")
    dissimilar = [rng.getrandbits(59) << 4 for _ in range(10_000)]
    expected = {
        fp | low_bits: fp for fp in dissimilar[:100] for low_bits in (0, 0b1111)
    }
    fingerprints_df = workspace.keep(
        spark.createDataFrame(
            [(fp,) for fp in {*dissimilar, *expected}], "fingerprint long"
        )
    )
    assert (
        dict(collect_rows(link_fingerprints(fingerprints_df, 4, workspace))) == expected
    )


def test_per_document_tables_are_not_broadcast(spark, configure):
    configure({"spark.sql.maxBroadcastTableSize": "2m"})
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", "concat('word', id % 40000) AS text"
    )
    groups = near_duplicates(docs).select("doc_id", "component_id")
    assert_same_rows(groups, [(doc_id, doc_id % 40_000) for doc_id in range(50_000)])


def test_oversized_bucket_members_are_not_broadcast(spark, configure):
    configure({"spark.sql.maxBroadcastTableSize": "2m"})
    members = spark.range(60_000).selectExpr(
        "id DIV 600 AS bucket", "id AS node", "1 AS weight"
    )
    first_pair_comparator = PairwiseComparator(
        lambda df: df.selectExpr("*", "greatest(node, 1) AS payload"),
        lambda payloads: np.equal.outer(payloads.to_numpy(), payloads.to_numpy()),
    )
    clusters = cluster_buckets(
        members, first_pair_comparator, Workspace(spark, "test"), tile_size=300
    )
    assert_same_rows(clusters, [(0, 0), (1, 0)])


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = made_up.prose(1, 3000)
    other_text = made_up.prose(2)
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (9, made_up.replace_random_words(text, 0)),
        (None, other_text),
        (4, None),
        (5, ""),
    ]
    docs = made_up.documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(7, text), (None, other_text), (4, None)],
    )
