"""Passage-level deduplication across documents. Each passage is kept only in the document with the smallest id.

Paragraphs that collide in a MinHash band are verified by exact Jaccard similarity and clustered into connected
components. A passage embedded in other text does not align with paragraph boundaries, so every sliding window of
``min_words`` words is also a deduplication unit: it uses one band of one row and is verified by exact match.

The first pass over the texts emits only band keys. A second pass extracts shingles for the units that collided.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.llm.buckets import TILE_SIZE, PairwiseComparator, cluster_buckets
from openslip.llm.corpus import Workspace, map_blocks, select_texts
from openslip.llm.minhash import (
    are_similar,
    compute_band_keys,
    sliding_argmin,
    tune_bands,
)
from openslip.llm.words import (
    WordSpans,
    counts_to_offsets,
    combine_hashes,
    unflatten_bytes,
    to_list_array,
    concat_ranges,
    run_starts,
    sum_segments,
    hash_windows,
)
from openslip.operators.joins import salted_join

_UNITS_SCHEMA = "doc long, row long, start int, end int, content long, hashes array<long>, buckets array<long>"
_RESULT_SCHEMA = "doc_id long, n_repeated_words long, n_removed_words long, removed array<struct<start long, end long>>, text string"
_SHINGLES_PER_PLACE = 256


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passage matching settings. ``recall`` is the probability of finding a paragraph pair at exactly ``similarity``."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    tile_size: int = TILE_SIZE

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A shingle must have from 1 to min_words words.")


def remove_repeated_passages(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_repeated_words``, ``n_removed_words``, ``removed`` spans and remaining ``text`` per row.

    Words are split on ASCII whitespace and ASCII-lowercased; paragraphs are split on line feeds. A word is repeated if
    its passage also occurs under another id, and is removed from all but the smallest such id. Spans are end-exclusive
    code point offsets. Empty, null and short texts are unchanged. Rows that share an id count as one document and are
    never deduplicated against each other; null ids count as a single id that sorts last.
    """
    key_columns = {
        "doc": F.coalesce("doc_id", F.lit(2**63 - 1)),
        "row": F.xxhash64("doc_id", "text"),
    }
    texts = select_texts(docs).withColumns(key_columns)
    with Workspace(docs.sparkSession, "passages") as workspace:
        units = workspace.keep(_find_candidate_units(texts, passages, workspace))
        doc_ranges = units.groupBy("content").agg(
            F.min("doc").alias("first"), F.max("doc").alias("last")
        )
        doc_ranges = workspace.keep(doc_ranges)
        is_paragraph = F.size("buckets") > 0
        paragraphs = _find_duplicate_paragraphs(
            units.where(is_paragraph), doc_ranges, passages, workspace
        )
        duplicates = paragraphs.union(
            _find_duplicate_windows(
                units.where(~is_paragraph), doc_ranges, passages.min_words, workspace
            )
        )
        repeats = F.sort_array(
            F.collect_list(F.struct("start", "end", "is_removed"))
        ).alias("repeats")
        repeats_by_row = Workspace(docs.sparkSession, "repeats").keep(
            duplicates.groupBy("doc", "row").agg(repeats)
        )
    return map_blocks(
        texts.join(repeats_by_row, ["row", "doc"], "left").select(
            "doc_id", "text", "repeats"
        ),
        _remove_passages,
        _RESULT_SCHEMA,
    )


class _Signatures:
    """MinHash signatures for a batch of texts: paragraph band keys, and runs of windows that share a MinHash."""

    def __init__(self, block: pa.RecordBatch, passages: PassageDedupConfig):
        words = WordSpans.of(pc.ascii_lower(block["text"]))
        width = passages.min_words
        self.hashes = words.hashes()
        self.owners = words.owners()
        self.bounds = words.bounds

        line_ends = np.searchsorted(
            words.starts,
            np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")),
        )
        lengths = np.diff(line_ends, prepend=0)
        self.paragraph_ends = line_ends[lengths >= width]
        self.paragraph_starts = self.paragraph_ends - lengths[lengths >= width]
        self.shingles = hash_windows(self.hashes, passages.shingle_words)
        self.shingle_counts = (
            self.paragraph_ends - self.paragraph_starts - passages.shingle_words + 1
        )
        band_layout = tune_bands(passages.similarity, passages.recall)
        shingle_ends = self.paragraph_starts + self.shingle_counts
        self.bands = compute_band_keys(
            self.shingles, self.paragraph_starts, shingle_ends, *band_layout
        )

        # Use long shingles for windows, since a single-row band would otherwise collide on every common phrase.
        long_shingles = hash_windows(self.hashes, width // 3 + 1)
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts() - width + 1, 0)
        )
        min_indices = sliding_argmin(long_shingles, width - width // 3)[window_starts]
        run_offsets = run_starts(min_indices)
        self.run_starts = window_starts[run_offsets]
        self.run_lengths = np.diff(run_offsets, append=len(window_starts))
        self.run_keys = long_shingles[min_indices[run_offsets]]

        self.keys = np.concatenate([self.bands.ravel(), self.run_keys])
        self.key_owners = self.owners[
            np.concatenate(
                [np.repeat(self.paragraph_starts, band_layout[0]), self.run_starts]
            )
        ]


def _find_candidate_units(
    texts: DataFrame, passages: PassageDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return the paragraphs and window runs that share a key with another text. Only paragraphs have ``buckets``."""

    def extract_keys(block: pa.RecordBatch) -> dict:
        signatures = _Signatures(block, passages)
        return {
            "key": signatures.keys.view(np.int64),
            "row": block["row"].take(signatures.key_owners),
        }

    with Workspace(texts.sparkSession, "bands") as band_workspace:
        band_keys = band_workspace.keep(
            map_blocks(texts.select("row", "text"), extract_keys, "key long, row long")
        )
        shared_keys = (
            band_keys.groupBy("key")
            .agg((F.min("row") < F.max("row")).alias("is_shared"))
            .where("is_shared")
        )
        collisions = salted_join(band_keys, shared_keys.select("key"), ["key"], ["row"])
        keys_by_row = workspace.keep(
            collisions.groupBy("row").agg(F.collect_set("key").alias("keys"))
        )
    candidate_texts = texts.select("doc", "row", "text").join(keys_by_row, "row")
    return map_blocks(
        candidate_texts, partial(_extract_units, passages=passages), _UNITS_SCHEMA
    )


def _extract_units(block: pa.RecordBatch, passages: PassageDedupConfig) -> dict:
    signatures = _Signatures(block, passages)
    shared_keys = combine_hashes(
        pc.list_parent_indices(block["keys"]).to_numpy(),
        block["keys"].flatten().to_numpy(),
    )
    has_collided = pc.is_in(
        combine_hashes(signatures.key_owners, signatures.keys), pa.array(shared_keys)
    ).to_numpy(zero_copy_only=False)
    band_mask = has_collided[: signatures.bands.size].reshape(signatures.bands.shape)
    paragraph_mask = band_mask.any(axis=1)
    run_mask = has_collided[signatures.bands.size :]

    shingles = signatures.shingles[
        concat_ranges(
            signatures.paragraph_starts[paragraph_mask],
            signatures.shingle_counts[paragraph_mask],
        )
    ]
    windows = hash_windows(signatures.hashes, passages.min_words)[
        concat_ranges(signatures.run_starts[run_mask], signatures.run_lengths[run_mask])
    ]
    hashes = np.concatenate([shingles, ~windows]).view(np.int64)
    hash_counts = np.concatenate(
        [signatures.shingle_counts[paragraph_mask], signatures.run_lengths[run_mask]]
    )
    starts = np.concatenate(
        [signatures.paragraph_starts[paragraph_mask], signatures.run_starts[run_mask]]
    )
    run_ends = signatures.run_starts + signatures.run_lengths + passages.min_words - 1
    bucket_counts = np.concatenate(
        [band_mask[paragraph_mask].sum(axis=1), np.zeros(run_mask.sum(), int)]
    )
    row_indices = signatures.owners[starts]
    return {
        "doc": block["doc"].take(row_indices),
        "row": block["row"].take(row_indices),
        "start": starts - signatures.bounds[row_indices],
        "end": np.concatenate(
            [signatures.paragraph_ends[paragraph_mask], run_ends[run_mask]]
        )
        - signatures.bounds[row_indices],
        "content": sum_segments(hashes, counts_to_offsets(hash_counts)),
        "hashes": to_list_array(hashes, hash_counts),
        "buckets": to_list_array(
            signatures.bands[band_mask].view(np.int64), bucket_counts
        ),
    }


def _filter_duplicate_units(units: DataFrame) -> DataFrame:
    """Keep units found under multiple ids (``first < last``), flagging those outside the first document for removal."""
    return units.where("first < last").withColumn(
        "is_removed", F.col("doc") > F.col("first")
    )


def _merge_doc_ranges(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _find_duplicate_paragraphs(
    units: DataFrame,
    doc_ranges: DataFrame,
    passages: PassageDedupConfig,
    workspace: Workspace,
) -> DataFrame:
    """Find near-duplicate paragraphs. Exact duplicates collapse into one node, so they add no pairwise comparisons."""
    nodes = units.select(
        F.col("content").alias("node"),
        F.array_distinct("hashes").alias("payload"),
        "buckets",
    )
    nodes = workspace.keep(nodes.dropDuplicates(["node"]))
    # Cap the weight at half a tile so that any two paragraphs fit in one tile, regardless of length.
    weight = F.ceil(
        F.least(F.size("payload") / _SHINGLES_PER_PLACE, F.lit(passages.tile_size / 2))
    ).alias("weight")
    members = workspace.keep(
        nodes.select("node", weight, F.explode("buckets").alias("bucket"))
    )
    comparator = PairwiseComparator(
        lambda df: df.join(nodes.drop("buckets"), "node"),
        partial(are_similar, similarity=passages.similarity),
    )
    clusters = cluster_buckets(
        members, comparator, workspace, passages.tile_size
    ).withColumnRenamed("node", "content")

    clustered = doc_ranges.join(clusters, "content", "left").withColumn(
        "component", F.coalesce("component", "content")
    )
    clustered = workspace.keep(clustered)
    cluster_ranges = salted_join(
        clustered.drop("first", "last"),
        _merge_doc_ranges(clustered, "component"),
        ["component"],
        ["content"],
    )
    duplicates = _filter_duplicate_units(
        salted_join(
            units.drop("hashes", "buckets"),
            cluster_ranges,
            ["content"],
            ["row", "start"],
        )
    )
    return duplicates.select("doc", "row", "start", "end", "is_removed")


def _find_duplicate_windows(
    units: DataFrame, doc_ranges: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Find the spans covered by duplicate windows.

    A run that also occurs under a smaller id is removed whole. Only the first copy is exploded into windows.
    """
    runs = salted_join(units.drop("buckets"), doc_ranges, ["content"], ["row", "start"])
    runs = workspace.keep(
        runs.withColumn(
            "hashes", F.when(F.col("doc") == F.col("first"), F.col("hashes"))
        )
    )
    duplicate_runs = runs.where("doc > first").select(
        "doc", "row", "start", "end", F.lit(True).alias("is_removed")
    )

    windows = runs.select(
        "doc",
        "row",
        "start",
        "first",
        "last",
        F.posexplode("hashes").alias("place", "window"),
    )
    shared_windows = _merge_doc_ranges(windows, "window").where("first < last")
    duplicates = _filter_duplicate_units(
        salted_join(
            windows.drop("first", "last"), shared_windows, ["window"], ["row", "start"]
        )
    )
    # All windows in a run overlap, so they merge into one span from the first to the last.
    merged_spans = duplicates.groupBy("doc", "row", "start", "is_removed").agg(
        (F.col("start") + F.min("place")).alias("from"),
        (F.col("start") + F.max("place") + width).alias("to"),
    )
    return duplicate_runs.union(
        merged_spans.select("doc", "row", "from", "to", "is_removed")
    )


def _remove_passages(block: pa.RecordBatch) -> dict:
    is_affected = block["repeats"].is_valid()
    affected = block.filter(is_affected)
    words = WordSpans.of(affected["text"])
    starts, ends, is_removed = (
        field.to_numpy(zero_copy_only=False)
        for field in affected["repeats"].flatten().flatten()
    )
    repeat_rows = np.repeat(
        np.arange(len(affected)), affected["repeats"].value_lengths().to_numpy()
    )
    # Pad each text's words with one empty slot so that a masked run never spans two texts.
    bounds = words.bounds + np.arange(len(words.bounds))

    def build_word_mask(selection: np.ndarray | slice) -> np.ndarray:
        start_counts, end_counts = (
            np.bincount(
                (bounds[repeat_rows] + offsets)[selection], minlength=bounds[-1]
            )
            for offsets in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts) > 0

    def scatter_to_rows(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(block), np.int64)
        result[is_affected.to_numpy(zero_copy_only=False)] = values
        return result

    removed_mask = build_word_mask(is_removed)
    span_starts, span_ends = (
        np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2).T
    )
    span_rows = np.searchsorted(bounds, span_starts, "right") - 1
    byte_starts = words.starts[span_starts - span_rows]
    byte_ends = words.ends[span_ends - span_rows - 1]
    data = np.frombuffer(words.data, np.uint8)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    spans = [
        to_code_point_offsets(offsets) - to_code_point_offsets(words.offsets[span_rows])
        for offsets in (byte_starts, byte_ends)
    ]
    deleted_offsets = np.sort(
        np.concatenate(
            [concat_ranges(byte_starts, byte_ends - byte_starts), words.offsets[1:] - 1]
        )
    )
    remaining_texts = unflatten_bytes(
        np.delete(data, deleted_offsets),
        words.offsets - np.searchsorted(deleted_offsets, words.offsets),
    )
    return {
        "doc_id": block["doc_id"],
        "n_repeated_words": scatter_to_rows(
            sum_segments(build_word_mask(slice(None)), bounds)
        ),
        "n_removed_words": scatter_to_rows(sum_segments(removed_mask, bounds)),
        "removed": to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]),
            scatter_to_rows(np.bincount(span_rows, minlength=len(affected))),
        ),
        "text": pc.replace_with_mask(
            block["text"], is_affected, remaining_texts.cast(block["text"].type)
        ),
    }
