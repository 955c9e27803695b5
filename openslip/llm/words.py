"""Vectorized word splitting and hashing for batches of texts, using flat arrays instead of per-word Python objects."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

_IS_NOT_WHITESPACE = bytes(byte not in WHITESPACE_BYTES for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _SCRAMBLE_1, _SCRAMBLE_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class WordSpans:
    """Word boundaries for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]`` and word ``bounds[t]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace."""
        data, offsets = flatten_with_newlines(texts)
        return cls.where(
            np.frombuffer(data.translate(_IS_NOT_WHITESPACE), bool), data, offsets
        )

    @classmethod
    def where(cls, word_mask: np.ndarray, data: bytes, offsets: np.ndarray) -> Self:
        """Build spans from a mask of word bytes in ``flatten_with_newlines`` output. The mask must exclude newlines."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a string or binary array's concatenated bytes and start offsets, including the final end offset."""
    values = texts.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = memoryview(values.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    return bytes(data), offsets - offsets[0]


def unflatten_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_with_newlines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Append a newline to each text, then apply ``flatten_bytes``."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _SCRAMBLE_1
    mixed ^= mixed >> 27
    mixed *= _SCRAMBLE_2
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers."""
    return mix64(
        left.astype(np.uint64, copy=False) * _GOLDEN
        + right.astype(np.uint64, copy=False)
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = combine_hashes(
        lengths, lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    span_indices, chunk_indices = expand_segments(extra_chunk_counts)
    positions = starts[long_spans][span_indices] + 8 * (chunk_indices + 1)
    remaining_bytes = ends[long_spans][span_indices] - positions
    chunk_hashes = combine_hashes(
        -remaining_bytes,
        lanes[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)],
    )
    hashes[long_spans] += sum_segments(
        chunk_hashes, counts_to_offsets(extra_chunk_counts)
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` elements. The result is indexed by window start."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_segments(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - counts_to_offsets(counts)[segment_indices],
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def split_by_weight(weights: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total weight, excluding the last element, is at most ``size``."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(prefix_sums // size, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. The segments must cover all values and may be empty."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_indices])
    sums = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    sums[nonempty_indices] = nonempty_sums
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of ``length`` positions, true where covered by a window of ``width`` at one of the ``starts``."""
    covered = np.zeros(length, bool)
    for offset in range(width):
        covered[starts + offset] = True
    return covered
