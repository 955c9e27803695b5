"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Spark counts the vocabulary and the highest-order n-grams, then derives each lower order from the one above. Nothing
is pruned or sampled. Only the few aggregates needed to estimate the discounts are collected to the driver.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from openslip.errors import PublishError, SettingsError
from openslip.llm.corpus import Workspace, blocks, map_texts, select_texts
from openslip.llm.hash_tables import (
    MAX_SHARDS,
    HashTable,
    MemoryMappedTable,
    hash_rows,
    downcast_unsigned,
)
from openslip.llm.tallies import (
    PARCELS,
    NgramCounts,
    build_shuffle_blocks,
    reduce_shards,
)
from openslip.llm.words import (
    WordSpans,
    counts_to_offsets,
    combine_hashes,
    factorize,
    concat_ranges,
    sum_segments,
)
from openslip.workspace import (
    to_uri,
    list_file_names,
    make_folder,
    new_folder,
    read_text,
    make_unique_name,
    write_text_once,
)

ORDER = 3
# Bytes of text per model shard (about a million tokens). Also the amount aggregated in memory at a time.
SHARD_TEXT_BYTES = 7 * 2**20
SHARDS_PER_VOLUME = 64

_MANIFEST = "model.json"
_BASE_SMOOTHING = 0.1
_WORDS_PER_DISTINCT_WORD = 8
_END_HASH = 0
_START_ID, _UNKNOWN_ID = 0, 2**62
# An n-gram's count, then its context statistics: total follower count and the number of followers with count 1, 2, 3+.
_COUNT_AND_FOLLOWERS = 5
# Fallback discounts for counts 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_USUAL_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """A model's table locations and summary statistics. ``grams[n - 1]`` holds the n-grams."""

    folder: str
    vocabulary: HashTable
    grams: Sequence[HashTable]
    tokens: int = 0
    distinct_tokens: int = 0
    discounts: Sequence[Sequence[float]] = ()
    followers_of_nothing: Sequence[int] = ()

    def open(self, table: HashTable) -> MemoryMappedTable:
        """Memory-map a table in a task, from the model folder if mounted, otherwise from the SparkFiles copy."""
        if _is_mounted(self.folder):
            return MemoryMappedTable(
                table, f"{unquote(urlsplit(self.folder).path)}/{table.name}"
            )
        return MemoryMappedTable(table, SparkFiles.get(table.name))


def train_language_model(
    docs: DataFrame,
    order: int = ORDER,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    folder: str | None = None,
) -> LanguageModel:
    """Train a model on all documents and save it to ``folder``, by default a new folder under the shared one.

    The folder must not already contain a model. Texts are split on ASCII whitespace with A to Z lowercased, and
    each row gets one end token; an empty or null text has only that token. Duplicate rows are counted each time.
    With no input rows, every token has probability 1.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    folder = to_uri(spark, folder or new_folder(spark, "model"))
    if _MANIFEST in list_file_names(spark, folder):
        raise SettingsError(f"{folder} holds a model already.")
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    model = _init_model(spark, folder, order, total_bytes // shard_text_bytes + 1)
    with Workspace(spark, "counting") as workspace:
        staging_dir = to_uri(spark, make_folder(spark, workspace.new_path()))
        word_counts = texts.mapInArrow(
            partial(_count_words, model=model, size=shard_text_bytes), PARCELS
        )
        workspace.keep(
            reduce_shards(
                word_counts,
                model.vocabulary,
                1,
                1,
                partial(_write_vocabulary_shard, model, staging_dir),
            )
        )
        [vocabulary_summary] = _finalize_tables(
            spark, model, staging_dir, [model.vocabulary]
        )

        ngram_counts = texts.mapInArrow(
            partial(_count_ngrams, model=model, size=shard_text_bytes), PARCELS
        )
        for n in range(order, 0, -1):
            table = model.grams[n - 1]
            ngram_counts = reduce_shards(
                ngram_counts,
                table,
                n,
                table.width,
                partial(_write_ngram_shard, model, staging_dir),
            )
        workspace.keep(ngram_counts)
        ngram_summaries = _finalize_tables(spark, model, staging_dir, model.grams)
    model = replace(
        model,
        tokens=vocabulary_summary.total,
        distinct_tokens=sum(vocabulary_summary.frequencies),
        discounts=[
            estimate_discounts(summary.frequencies[:4]) for summary in ngram_summaries
        ],
        followers_of_nothing=[
            ngram_summaries[0].total,
            *ngram_summaries[0].frequencies[:2],
            sum(ngram_summaries[0].frequencies[2:]),
        ],
    )
    # Write the manifest last, so an interrupted run leaves no loadable model and can be retried.
    if not write_text_once(spark, f"{folder}/{_MANIFEST}", json.dumps(asdict(model))):
        raise PublishError(f"Another model was stored in {folder} meanwhile.")
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a saved model from ``folder``, which may be a copy of the original output folder."""
    if _MANIFEST not in list_file_names(spark, folder):
        raise SettingsError(f"{folder} holds no finished model.")
    stored = LanguageModel(**json.loads(read_text(spark, f"{folder}/{_MANIFEST}")))
    vocabulary, *ngram_tables = (
        HashTable(**table) for table in (stored.vocabulary, *stored.grams)
    )
    model = replace(
        stored, folder=to_uri(spark, folder), vocabulary=vocabulary, grams=ngram_tables
    )
    _distribute_tables(spark, model, [vocabulary, *ngram_tables])
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the whole text, including its end token. ``base_score`` is the same under a
    unigram model with add-0.1 smoothing. Both map all out-of-vocabulary words to one token. No shuffle is needed.
    """
    tables = {}

    def score(texts: pa.Array) -> dict[str, np.ndarray]:
        if not tables:
            tables.update(
                {table: model.open(table) for table in (model.vocabulary, *model.grams)}
            )
        return _score_batch(texts, model, tables)

    scored = map_texts(
        select_texts(docs),
        score,
        "n_tokens long, n_known long, base_score double, score double",
        2**21,
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def estimate_discounts(frequencies: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(frequencies):
        return _USUAL_DISCOUNTS
    scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    discounts = [
        count - (count + 1) * scale * frequencies[count] / frequencies[count - 1]
        for count in (1, 2, 3)
    ]
    return (0.0, *discounts) if min(discounts) > 0 else _USUAL_DISCOUNTS


def _init_model(
    spark: SparkSession, folder: str, order: int, shards: int
) -> LanguageModel:
    prefix = make_unique_name("table")
    ngram_shards = min(shards, MAX_SHARDS)
    vocabulary_shards = min(shards // _WORDS_PER_DISTINCT_WORD + 1, MAX_SHARDS)
    ngram_tables = [
        HashTable(
            f"{prefix}_{n}",
            ngram_shards if n > 1 else vocabulary_shards,
            _COUNT_AND_FOLLOWERS if n < order else 1,
            SHARDS_PER_VOLUME,
        )
        for n in range(1, order + 1)
    ]
    model = LanguageModel(
        folder,
        HashTable(f"{prefix}_words", vocabulary_shards, 2, SHARDS_PER_VOLUME),
        ngram_tables,
    )
    for table in (model.vocabulary, *ngram_tables):
        make_folder(spark, f"{folder}/{table.name}")
    return model


def _is_mounted(folder: str) -> bool:
    return urlsplit(folder).scheme == "file"


def _distribute_tables(
    spark: SparkSession, model: LanguageModel, tables: Sequence[HashTable]
) -> None:
    if not _is_mounted(model.folder):
        for table in tables:
            spark.sparkContext.addFile(f"{model.folder}/{table.name}", recursive=True)


def _finalize_tables(
    spark: SparkSession, model: LanguageModel, drafts: str, tables: Sequence[HashTable]
) -> list[Row]:
    """Prepare tables for memory mapping. Return each one's ``total`` and the ``frequencies`` of counts 1-4 and 5+."""
    volumes = [
        (table_index, volume)
        for table_index, table in enumerate(tables)
        for volume in range(table.volumes)
    ]

    def build_volumes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table_index, volume in (
            volumes[task_id] for batch in batches for task_id in batch["id"].to_pylist()
        ):
            for counts, entries in tables[table_index].bind(
                drafts, f"{model.folder}/{tables[table_index].name}", volume
            ):
                yield pa.record_batch(
                    {
                        "table": np.full(len(counts), table_index),
                        "count": counts,
                        "entries": entries,
                    }
                )

    histograms = spark.range(0, len(volumes), 1, len(volumes)).mapInArrow(
        build_volumes, "table long, count long, entries long"
    )
    frequencies = F.array(
        *(
            F.expr(f"sum(if(least(count, 5) = {count}, entries, 0))")
            for count in range(1, 6)
        )
    )
    summaries = histograms.groupBy("table").agg(
        F.expr("sum(count * entries) AS total"), frequencies.alias("frequencies")
    )
    summaries = sorted(summaries.collect())
    _distribute_tables(spark, model, tables)
    return summaries


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    words = WordSpans.of(pc.ascii_lower(texts))
    return np.insert(words.hashes(), words.bounds[1:], _END_HASH), words.counts() + 1


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``_hash_tokens`` for about ``size`` bytes of text at a time."""
    buffer, buffered_bytes = [], 0
    for block in blocks(batches):
        buffer.append(_hash_tokens(block["text"]))
        buffered_bytes += block.nbytes
        if buffered_bytes >= size:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the padded ids and the original ids' new positions."""
    positions = concat_ranges(
        counts_to_offsets(lengths + order - 1)[:-1] + order - 1, lengths
    )
    padded = np.full(positions[-1] + 1, _START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _count_words(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, size: int
) -> Iterator[pa.RecordBatch]:
    for tokens, _ in _iter_token_blocks(batches, size):
        unique_tokens, codes = factorize(tokens)
        yield from build_shuffle_blocks(
            model.vocabulary, NgramCounts([unique_tokens], [np.bincount(codes)])
        ).to_batches()


def _write_vocabulary_shard(
    model: LanguageModel, drafts: str, shard: int, keys: np.ndarray, tally: NgramCounts
) -> pa.Table:
    """Assign word ids and write the shard. Frequent words get smaller ids, which reduces shuffle size."""
    counts, table = tally.counts[0], model.vocabulary
    ids = np.empty(len(keys), np.uint64)
    ids[np.argsort(counts, kind="stable")[::-1]] = (
        np.arange(len(keys)) * table.shards + shard + 1
    )
    table.write_shard(drafts, shard, keys, [counts, ids])
    return build_shuffle_blocks()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, size: int
) -> Iterator[pa.RecordBatch]:
    vocabulary = model.open(model.vocabulary)
    order = len(model.grams)
    for tokens, lengths in _iter_token_blocks(batches, size):
        unique_tokens, codes = factorize(tokens)
        padded, positions = _pad_with_start_tokens(
            downcast_unsigned(vocabulary.lookup(hash_rows([unique_tokens]))[:, 1])[
                codes
            ],
            lengths,
            order,
        )
        ngrams = [padded.take(positions - lag) for lag in reversed(range(order))]
        yield from build_shuffle_blocks(
            model.grams[-1], NgramCounts(ngrams, [np.ones(len(positions), np.uint8)])
        ).to_batches()


def _write_ngram_shard(
    model: LanguageModel, drafts: str, shard: int, keys: np.ndarray, tally: NgramCounts
) -> pa.Table:
    """Write a shard, then emit a continuation count for each n-gram's suffix and context statistics for its prefix."""
    n = len(tally.names)
    table = model.grams[n - 1]
    table.write_shard(drafts, shard, keys, tally.counts)
    if n == 1:
        return build_shuffle_blocks()
    is_seen = tally.counts[0] > 0
    word_ids = [column[is_seen] for column in tally.names]
    counts = tally.counts[0][is_seen]
    zeros = np.zeros(len(counts), np.uint8)
    continuations = NgramCounts(word_ids[1:], [zeros + 1, zeros, zeros, zeros, zeros])
    contexts = NgramCounts(
        word_ids[:-1], [zeros, counts, counts == 1, counts == 2, counts > 2]
    )
    return build_shuffle_blocks(model.grams[n - 2], continuations, contexts)


def _score_batch(
    texts: pa.Array, model: LanguageModel, tables: dict[HashTable, MemoryMappedTable]
) -> dict[str, np.ndarray]:
    tokens, lengths = _hash_tokens(texts)
    unique_tokens, codes = factorize(tokens)
    word_counts, ids = tables[model.vocabulary].lookup(hash_rows([unique_tokens])).T
    padded, positions = _pad_with_start_tokens(
        np.where(word_counts > 0, ids, _UNKNOWN_ID)[codes], lengths, len(model.grams)
    )

    probabilities = np.full(len(positions), 1 / (model.distinct_tokens + 1))
    hashes = np.ones(len(padded) + 1, np.uint64)
    context_stats = np.array([model.followers_of_nothing])
    for n, (table, discounts) in enumerate(
        zip(model.grams, np.array(model.discounts), strict=True), 1
    ):
        hashes = combine_hashes(hashes[:-1], padded[n - 1 :])
        entries = tables[table].lookup(hashes)
        counts, (total, n1, n2, n3_plus) = (
            entries[:, 0].take(positions - n + 1),
            context_stats.T,
        )
        backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
        discounted_counts = counts - discounts.take(counts, mode="clip")
        np.divide(
            discounted_counts + backoff_mass * probabilities,
            total,
            out=probabilities,
            where=total > 0,
        )
        context_stats = entries.take(positions - n, axis=0)[:, 1:]

    unigram_log_probs = np.log10(
        (word_counts + _BASE_SMOOTHING)
        / (model.tokens + _BASE_SMOOTHING * (model.distinct_tokens + 1))
    )
    offsets = counts_to_offsets(lengths)
    return {
        "n_tokens": lengths,
        "n_known": sum_segments((word_counts > 0)[codes], offsets),
        "base_score": sum_segments(unigram_log_probs[codes], offsets),
        "score": sum_segments(np.log10(probabilities), offsets),
    }
