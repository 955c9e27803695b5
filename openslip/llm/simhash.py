"""Near-duplicate document detection using SimHash fingerprints, with no false negatives.

The bit masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.llm.buckets import TILE_SIZE, PairwiseComparator, cluster_buckets
from openslip.llm.corpus import Workspace, select_keyed_texts, map_texts, row_key
from openslip.llm.words import (
    WHITESPACE_BYTES,
    WordSpans,
    counts_to_offsets,
    expand_segments,
)
from openslip.operators.joins import salted_join
from openslip.workspace import make_unique_name

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
# Maximum Hamming radius covered within one part of the fingerprint. This radius requires 127 masks.
_MAX_RADIUS_PER_PART = 6


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null texts and texts without words have fingerprint 0 and are linked
    like any other. ``is_first`` flags the row with the smallest key in each component (null ids sort last),
    along with any exact duplicates of that row.
    """
    spark = docs.sparkSession
    output_workspace = Workspace(spark, "fingerprints")
    fingerprints_df = output_workspace.keep(fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    with Workspace(spark, "covering") as workspace:
        distinct = workspace.keep(
            fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        linked = link_fingerprints(distinct, max_distance, workspace, tile_size).toDF(
            "fingerprint", "component"
        )
        clustered = workspace.keep(
            distinct.join(linked, "fingerprint", "left").withColumn(
                "component", F.coalesce("component", "fingerprint")
            )
        )
        first_keys = clustered.groupBy("component").agg(
            F.min("first").key.alias("first")
        )
        # Avoid broadcast joins: both sides grow with the corpus and are far larger when broadcast than on disk.
        labeled = output_workspace.keep(
            salted_join(
                clustered.drop("first"),
                first_keys.hint("merge"),
                ["component"],
                ["fingerprint"],
            )
        )
    return salted_join(
        fingerprints_df, labeled.hint("merge"), ["fingerprint"], ["key"]
    ).select(
        "key",
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row (the first) per ``near_duplicates`` component, preserving all columns."""
    key_col = make_unique_name("key")
    first_keys = (
        near_duplicates(docs, shingle_words, max_distance)
        .where("is_first")
        .select(F.col("key").alias(key_col))
    )
    # Dropping exact duplicates reuses the join's partitioning, so the texts are shuffled only once.
    return (
        docs.join(first_keys.distinct(), row_key() == F.col(key_col))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``key`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    return map_texts(
        select_keyed_texts(docs),
        partial(_compute_fingerprints, width=shingle_words),
        "fingerprint long",
    )


def link_fingerprints(
    distinct_df: DataFrame,
    max_distance: int,
    workspace: Workspace,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``node`` and ``component`` for each distinct ``fingerprint`` within ``max_distance`` of another."""
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in covering_masks(max_distance).view(np.int64).tolist()
        )
    )
    bucketed = distinct_df.select(
        F.col("fingerprint").alias("node"), F.explode(masks).alias("mask")
    ).select(
        F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"),
        "node",
        F.lit(1).alias("weight"),
    )

    def is_within_distance(payloads: pa.Array) -> np.ndarray:
        bits = payloads.to_numpy().view(np.uint64)
        return np.bitwise_count(bits[:, None] ^ bits) <= max_distance

    comparator = PairwiseComparator(
        lambda df: df.withColumn("payload", F.col("node")), is_within_distance
    )
    return cluster_buckets(bucketed, comparator, workspace, tile_size)


def covering_masks(radius: int) -> np.ndarray:
    """Build 64-bit masks such that any ``radius`` bit positions are all cleared by at least one mask.

    Each bit position is assigned a non-zero binary vector of length ``radius + 1``, and a vector's mask keeps the
    positions whose dot product with it is odd. Any ``radius`` vectors are orthogonal to some non-zero vector, whose
    mask therefore clears them all. For a large radius the positions are split round-robin into parts; by the
    pigeonhole principle, one part has at most ``radius // num_parts`` differing bits.
    """
    num_parts = radius // (_MAX_RADIUS_PER_PART + 1) + 1
    vectors = range(1, 2 ** (radius // num_parts + 1))

    def build_mask(part: int, vector: int) -> int:
        bits = enumerate(range(part, 64, num_parts))
        return sum(
            (vectors[index % len(vectors)] & vector).bit_count() % 2 << bit
            for index, bit in bits
        )

    return np.unique(
        np.array(
            [
                build_mask(part, vector)
                for part in range(num_parts)
                for vector in vectors
            ],
            np.uint64,
        )
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> dict[str, np.ndarray]:
    words = WordSpans.of(pc.ascii_lower(texts))
    text_bytes = np.frombuffer(
        words.data.translate(
            bytes.maketrans(WHITESPACE_BYTES, b" " * len(WHITESPACE_BYTES))
        ),
        np.uint8,
    )
    keep_mask = text_bytes != ord(" ")
    keep_mask[words.ends] = True
    normalized = text_bytes[keep_mask].tobytes()
    starts = counts_to_offsets(words.ends - words.starts + 1)

    word_counts = words.counts()
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_indices, positions = expand_segments(shingle_counts)
    first_words = words.bounds[text_indices] + positions
    spans = map(
        slice,
        starts[first_words].tolist(),
        (
            starts[first_words + np.minimum(word_counts, width)[text_indices]] - 1
        ).tolist(),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(normalized.__getitem__, spans), repeat(_SEED)),
        "<u8",
        len(first_words),
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
