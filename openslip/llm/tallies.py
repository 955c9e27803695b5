"""Distributed n-gram count aggregation, with each task's partial sums for a shard serialized into one shuffle row.

One row per n-gram would take five times as many bytes. Counts are sharded by the hash of the whole n-gram and
pre-aggregated map-side, so frequent words and phrases cause no skew. Each task emits at most ``FAN_OUT`` blocks, which
keeps the blocks large. With more shards than that, the shuffle takes several hops and re-aggregates at each one.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.llm.hash_tables import (
    SHARD_SHIFT,
    SLOT_SHIFT,
    HashTable,
    hash_rows,
    downcast_unsigned,
)
from openslip.llm.words import run_starts

PARCELS = "shard int, parcel binary"
FAN_OUT = 1024

_ARROW_PARCELS = pa.schema({"shard": pa.int32(), "parcel": pa.binary()})
# Minimum length at which a byte plane benefits from its own entropy coding table.
_LONG_PLANE = 512


class NgramCounts(NamedTuple):
    """Key columns that identify n-grams, and their count columns. All values are non-negative integers."""

    names: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]


def build_shuffle_blocks(
    table: HashTable | None = None, *batches: NgramCounts, hop: int = 0
) -> pa.Table:
    """Pre-aggregate each batch of counts and serialize it into shuffle blocks for the shards of ``table``."""
    blocks = [
        block
        for batch in batches
        for block in _serialize_counts(table, batch, _shard_spans_per_hop(table)[hop])
    ]
    return pa.table(
        [[shard for shard, _ in blocks], [payload for _, payload in blocks]],
        _ARROW_PARCELS,
    )


def reduce_shards(
    sent: DataFrame,
    table: HashTable,
    names: int,
    counts: int,
    finalize_shard: Callable[[int, np.ndarray, NgramCounts], pa.Table],
) -> DataFrame:
    """Aggregate the counts by shard and return the new shuffle blocks produced by ``finalize_shard``.

    ``finalize_shard`` receives the id, sorted keys and summed counts of every shard, including empty ones.
    """

    def deserialize_blocks(blocks: pa.Table) -> NgramCounts:
        columns = _deserialize_counts(
            blocks["parcel"].drop_null().to_pylist(), names + counts
        )
        return NgramCounts(columns[:names], columns[names:])

    def make_combiner(hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda blocks: build_shuffle_blocks(
            table, deserialize_blocks(blocks), hop=hop
        )

    def reduce_shard(group_key: tuple, blocks: pa.Table) -> pa.Table:
        ngrams = deserialize_blocks(blocks)
        keys = table.keys(hash_rows(ngrams.names))
        return finalize_shard(
            group_key[0].as_py(), *_sum_by_key(ngrams, keys, np.argsort(keys))
        )

    def apply_per_shard(df: DataFrame, func: Callable) -> DataFrame:
        return (
            df.repartitionById(table.shards, "shard")
            .groupBy("shard")
            .applyInArrow(func, PARCELS)
        )

    for hop in range(1, len(_shard_spans_per_hop(table))):
        sent = apply_per_shard(sent, make_combiner(hop))
    all_shards = sent.sparkSession.range(0, table.shards, 1, 1).select(
        F.col("id").cast("int"), F.lit(None)
    )
    return apply_per_shard(sent.union(all_shards), reduce_shard)


def _shard_spans_per_hop(table: HashTable) -> list[int]:
    """Return how many adjacent shards share a block at each hop. The block may be routed to any one of them."""
    spans = [1]
    while spans[0] * FAN_OUT < table.shards:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _sum_by_key(
    ngrams: NgramCounts, keys: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, NgramCounts]:
    group_starts = run_starts(keys.take(order))
    first_rows = order.take(group_starts)
    group_ends = np.append(group_starts, len(order))[1:] - 1
    running_totals = (
        np.cumsum(column.take(order), dtype=np.int64).take(group_ends)
        for column in ngrams.counts
    )
    sums = [downcast_unsigned(np.diff(totals, prepend=0)) for totals in running_totals]
    return keys.take(first_rows), NgramCounts(
        [column.take(first_rows) for column in ngrams.names], sums
    )


def _serialize_counts(
    table: HashTable, ngrams: NgramCounts, span: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(shard, payload)`` pairs, using byte planes ordered by the first column for better compression."""
    keys = table.keys(hash_rows(ngrams.names))
    sort_bits = ngrams.names[0].astype(np.uint16).astype(np.uint64) << SLOT_SHIFT
    keys, ngrams = _sum_by_key(
        ngrams, keys, np.argsort(keys & ~np.uint64(0xFFFF << SLOT_SHIFT) | sort_bits)
    )
    columns = [*ngrams.names, *ngrams.counts]
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [
        (column >> 8 * byte).astype(np.uint8)
        for column, width in zip(columns, widths, strict=True)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in pairwise(
        [*run_starts((keys >> SHARD_SHIFT) // span).tolist(), len(keys)]
    ):
        stream = compressor.compressobj(len(planes) * (end - start))
        chunks = [bytes(widths)]
        for plane in planes:
            chunks.append(stream.compress(plane[start:end]))
            if end - start >= _LONG_PLANE:
                chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        first_shard = (int(keys[start]) >> SHARD_SHIFT) // span * span
        salt = int(keys[start:end].sum())
        yield first_shard + salt % min(span, table.shards - first_shard), b"".join(
            [*chunks, stream.flush()]
        )


def _deserialize_counts(payloads: Sequence[bytes], columns: int) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    column_chunks = [[np.zeros(0, np.uint8)] for _ in range(columns)]
    for payload in payloads:
        widths = payload[:columns]
        planes = np.frombuffer(
            decompressor.decompress(payload[columns:]), np.uint8
        ).reshape(sum(widths), -1)
        plane_iter = iter(planes)
        for width, chunks in zip(widths, column_chunks, strict=True):
            values = np.zeros(planes.shape[1], np.min_scalar_type(256**width - 1))
            for byte in range(width):
                values |= next(plane_iter).astype(values.dtype) << 8 * byte
            chunks.append(values)
    return [np.concatenate(chunks) for chunks in column_chunks]
