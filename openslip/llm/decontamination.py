"""Benchmark decontamination: find training documents that contain test set items.

Each passage of each document is a query against a BM25 index of the items. Passages overlap by at least an item's
length, so a leaked item is fully contained in one of them. Questions and answers are indexed separately, so that a long
one does not mask a match on the other. Retrieved candidates are then verified by word n-gram overlap.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.llm.bm25 import InvertedIndex, compute_term_weights
from openslip.llm.corpus import (
    Workspace,
    filter_texts,
    select_keyed_texts,
    map_blocks,
    map_texts,
)
from openslip.llm.words import (
    WordSpans,
    counts_to_offsets,
    combine_hashes,
    window_coverage_mask,
    split_by_weight,
    expand_segments,
    flatten_with_newlines,
    to_list_array,
    concat_ranges,
    run_starts,
    sum_segments,
    hash_windows,
)

_LEAKS_SCHEMA = "leaks array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"
_MIN_STRIDE = 64
_COMPARISON_BATCH_WORDS = 2**19
_IS_WORD_BYTE = bytes(
    byte >= 128 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)
# The first two UTF-8 bytes of the general and CJK punctuation Unicode blocks.
_MULTIBYTE_PUNCTUATION_PREFIXES = (0xE280, 0xE281, 0xE380)


@dataclass(frozen=True)
class MatchingConfig:
    """Thresholds for deciding that an item has leaked into a passage.

    A passage must reach the fraction ``min_score`` of the question's or answer's score against itself. If either has
    fewer than ``min_words`` words, they are scored together. Matching n-grams of ``run_words`` words must then cover
    the fraction ``min_overlap`` of the question, the answer or both combined, and at least ``min_words`` words.
    An index holds about ``index_words`` words; a larger test set takes one pass over the documents per index.
    """

    min_score: float = 0.4
    min_overlap: float = 0.5
    run_words: int = 5
    min_words: int = 8
    index_words: int = 2_000_000


def find_leaks(
    docs_df: DataFrame, items_df: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``contaminated`` and ``leaks`` (each item with its best passage's metrics) per row.

    ``items_df`` has ``item_id`` and either ``question`` and ``answer``, or ``text``, whose last sentence is treated as
    the answer. Matching ignores case and punctuation. Empty and null texts never match, and items shorter than
    ``min_words`` are skipped because they could match by chance. Duplicate rows get identical results, and duplicate
    items count once.
    """
    spark = docs_df.sparkSession
    results_workspace = Workspace(spark, "leaks")
    leaks_df = None
    with Workspace(spark, "items") as workspace:
        for shards in _iter_index_shards(items_df, matching, workspace):
            new_leaks_df = map_texts(
                select_keyed_texts(docs_df),
                partial(_search, shelves=shards, matching=matching),
                _LEAKS_SCHEMA,
            )
            leaks_df = results_workspace.keep(
                new_leaks_df
                if leaks_df is None
                else _merge_leaks(leaks_df, new_leaks_df)
            )
    return leaks_df.select(
        "key", "key.doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag, keeping all columns. Document texts are never shuffled."""

    def is_clean(shelves: list[_IndexShard], texts: pa.Array) -> pa.Array:
        return pc.equal(_search(texts, shelves, matching)["leaks"].value_lengths(), 0)

    spark, clean_df = docs_df.sparkSession, None
    with Workspace(spark, "items") as workspace:
        for shards in _iter_index_shards(items_df, matching, workspace):
            remaining_df = (
                docs_df
                if clean_df is None
                else Workspace(spark, "clean").keep(clean_df)
            )
            clean_df = filter_texts(remaining_df, partial(is_clean, shards))
    return clean_df


@dataclass(frozen=True)
class _IndexShard:
    """An inverted index of items with at most ``stride`` words, plus their word hashes for the overlap check."""

    stride: int
    index: InvertedIndex
    item_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    question_words: np.ndarray

    @classmethod
    def of(cls, stride: int, items: pa.RecordBatch) -> Self:
        terms, weights = (
            column.to_numpy() for column in items["weights"].flatten().flatten()
        )
        item_indices = pc.list_parent_indices(items["weights"]).to_numpy()
        return cls(
            stride,
            InvertedIndex.build(len(items), item_indices, terms, weights),
            items["item_id"],
            items["terms"].flatten().to_numpy(),
            counts_to_offsets(items["terms"].value_lengths().to_numpy()),
            items["question_words"].to_numpy(),
        )


def _words(texts: pa.Array) -> WordSpans:
    """Tokenize texts into lowercase runs of letters and digits."""
    data, offsets = flatten_with_newlines(pc.utf8_lower(texts))
    raw = np.frombuffer(data, np.uint8)
    word_mask = np.frombuffer(data.translate(_IS_WORD_BYTE), bool).copy()
    symbol_starts = np.flatnonzero(raw == 0xC2)
    punct_starts = np.flatnonzero(raw >= 0xE2)
    punct_starts = punct_starts[
        np.isin(
            raw[punct_starts].astype(np.intp) << 8 | raw[punct_starts + 1],
            _MULTIBYTE_PUNCTUATION_PREFIXES,
        )
    ]
    word_mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return WordSpans.where(word_mask, data, offsets)


def _extract_item_terms(items_df: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return one row per index entry, with its indexed terms in ``found`` and all of its item's terms in ``terms``."""
    if "text" in items_df.columns:
        text = F.coalesce("text", F.lit(""))
        question = F.coalesce(
            F.regexp_substr(text, F.lit(r"(?s)^.*[.?!:\n](?=\s++\S)")), text
        )
    else:
        text = F.concat_ws("\n", "question", "answer")
        question = F.coalesce("question", F.lit(""))

    def tokenize_block(block: pa.RecordBatch) -> dict:
        words = _words(block["text"])
        terms = to_list_array(words.hashes().view(np.int64), words.counts())
        return {
            "item_id": block["item_id"],
            "terms": terms,
            "question_words": _words(block["question"]).counts(),
        }

    texts_df = items_df.select(
        F.col("item_id").cast("long"), text.alias("text"), question.alias("question")
    )
    terms_df = map_blocks(
        texts_df, tokenize_block, "item_id long, terms array<long>, question_words long"
    )
    min_words = max(matching.min_words, 1)
    question_length = F.col("question_words").cast("int")
    qa_terms = F.array(
        F.slice("terms", 1, question_length),
        F.slice("terms", question_length + 1, F.size("terms")),
    )
    entries = F.when(
        F.least(question_length, F.size("terms") - question_length) >= min_words,
        qa_terms,
    ).otherwise(F.array("terms"))
    entries_df = (
        terms_df.where(F.size("terms") >= min_words)
        .withColumn("found", F.explode(entries))
        .distinct()
    )
    return entries_df.withColumn("item", F.xxhash64(*entries_df.columns))


def _iter_index_shards(
    items_df: DataFrame, matching: MatchingConfig, workspace: Workspace
) -> Iterator[list[_IndexShard]]:
    """Compute BM25 weights over the whole test set in Spark, then collect index shards in bounded-size partitions."""
    terms_df = workspace.keep(_extract_item_terms(items_df, matching))
    postings_df = compute_term_weights(
        terms_df.select("item", F.col("found").alias("terms"))
    )
    weights_df = postings_df.groupBy("item").agg(
        F.collect_list(F.struct("term", "weight")).alias("weights")
    )
    num_partitions = (
        terms_df.agg(F.sum(F.size("terms"))).first()[0] or 0
    ) // matching.index_words + 1
    stride = F.pow(
        4, F.ceil(F.log2(F.greatest(F.size("terms"), F.lit(_MIN_STRIDE))) / 2)
    ).cast("long")
    weighted_df = workspace.keep(
        terms_df.join(weights_df, "item").withColumn("stride", stride)
    )
    for partition in range(num_partitions):
        # Keep a question and its answer in the same partition so that the item is reported only once.
        entries = (
            weighted_df.where(
                F.pmod(F.xxhash64("item_id", "terms"), F.lit(num_partitions))
                == partition
            )
            .toArrow()
            .sort_by("item")
        )
        yield [
            _IndexShard.of(
                stride,
                entries.filter(pc.field("stride") == stride)
                .combine_chunks()
                .to_batches()[0],
            )
            for stride in entries["stride"].unique().to_pylist()
        ]


def _merge_leaks(leaks_df: DataFrame, new_leaks_df: DataFrame) -> DataFrame:
    updates_df = (
        new_leaks_df.where(F.size("leaks") > 0)
        .dropDuplicates(["key"])
        .withColumnRenamed("leaks", "further")
    )
    merged_leaks = F.coalesce(F.sort_array(F.concat("leaks", "further")), "leaks")
    return leaks_df.join(updates_df, "key", "left").select(
        "key", merged_leaks.alias("leaks")
    )


def _search(
    texts: pa.Array, shelves: list[_IndexShard], matching: MatchingConfig
) -> dict[str, pa.Array]:
    words = _words(texts)
    hashes = words.hashes().view(np.int64)
    leak_batches = [
        batch
        for shard in shelves
        for batch in _search_shard(words, hashes, shard, matching)
    ]
    if not leak_batches:
        return {"leaks": pa.array([[]] * len(texts))}
    ranking_keys = [
        (name, "descending") for name in ("question_overlap", "answer_overlap", "score")
    ]
    leaks = pa.concat_batches(leak_batches).sort_by(
        [("text", "ascending"), ("item_id", "ascending"), *ranking_keys]
    )
    leaks = leaks.take(
        run_starts(
            combine_hashes(
                leaks["text"].to_numpy(),
                leaks["item_id"].fill_null(-(2**63)).to_numpy(),
            )
        )
    )
    counts = np.bincount(leaks["text"].to_numpy(), minlength=len(texts))
    return {
        "leaks": to_list_array(leaks.drop_columns("text").to_struct_array(), counts)
    }


def _search_shard(
    words: WordSpans, hashes: np.ndarray, shard: _IndexShard, matching: MatchingConfig
) -> Iterator[pa.RecordBatch]:
    text_indices, positions = expand_segments(
        np.maximum((words.counts() - 1) // shard.stride, 1)
    )
    starts = words.bounds[text_indices] + positions * shard.stride
    lengths = np.minimum(2 * shard.stride, words.bounds[text_indices + 1] - starts)

    term_ids = shard.index.terms.get_indexer(hashes)
    in_vocab = np.flatnonzero(term_ids >= 0)
    query_starts = np.searchsorted(in_vocab, starts)
    query_ends = np.searchsorted(in_vocab, starts + lengths)
    query_ids = np.repeat(np.arange(len(starts)), query_ends - query_starts)
    hits = shard.index.search(
        query_ids,
        term_ids[in_vocab][concat_ranges(query_starts, query_ends - query_starts)],
        matching.min_score,
    )
    for batch_start, batch_end in split_by_weight(
        np.full(len(hits[0]), 2 * shard.stride), _COMPARISON_BATCH_WORDS
    ):
        passage_indices, item_indices, scores = (
            column[batch_start:batch_end] for column in hits
        )
        passage_words = hashes[
            concat_ranges(starts[passage_indices], lengths[passage_indices])
        ]
        is_leak, overlaps = _compute_overlap(
            passage_words, lengths[passage_indices], item_indices, shard, matching
        )
        columns = {
            "text": text_indices[passage_indices],
            "item_id": shard.item_ids.take(item_indices),
            "score": scores.round(6),
            **overlaps,
        }
        yield pa.record_batch(columns).filter(is_leak)


def _compute_overlap(
    passage_words: np.ndarray,
    passage_lengths: np.ndarray,
    item_indices: np.ndarray,
    shard: _IndexShard,
    matching: MatchingConfig,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return a leak flag and the question and answer overlap ratios for each item-passage pair."""
    item_lengths = np.diff(shard.bounds)[item_indices]
    question_lengths = shard.question_words[item_indices]
    pair_ids, positions = expand_segments(item_lengths)
    item_hashes = combine_hashes(
        pair_ids, shard.words[shard.bounds[item_indices][pair_ids] + positions]
    )
    passage_hashes = combine_hashes(
        np.repeat(np.arange(len(item_indices)), passage_lengths), passage_words
    )
    ngram_matches = np.isin(
        hash_windows(item_hashes, matching.run_words),
        hash_windows(passage_hashes, matching.run_words),
    )
    is_matched = window_coverage_mask(
        np.flatnonzero(ngram_matches), matching.run_words, len(item_hashes)
    )
    in_answer = positions >= question_lengths[pair_ids]
    # Answers too short to form an n-gram are matched on individual words instead.
    short_answer_indices = np.flatnonzero(
        in_answer & (item_lengths - question_lengths < matching.run_words)[pair_ids]
    )
    is_matched[short_answer_indices] = np.isin(
        item_hashes[short_answer_indices], passage_hashes
    )

    question_matches, answer_matches = (
        sum_segments(is_matched & mask, counts_to_offsets(item_lengths))
        for mask in (~in_answer, in_answer)
    )
    match_counts = np.array(
        [question_matches, answer_matches, question_matches + answer_matches]
    )
    word_counts = np.array(
        [question_lengths, item_lengths - question_lengths, item_lengths]
    )
    overlaps = match_counts / np.maximum(word_counts, 1)
    is_leak = (
        (overlaps >= matching.min_overlap) & (match_counts >= matching.min_words)
    ).any(axis=0)
    return is_leak, {"question_overlap": overlaps[0], "answer_overlap": overlaps[1]}
