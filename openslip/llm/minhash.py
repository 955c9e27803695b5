"""MinHash LSH for paragraphs and sliding windows, and exact Jaccard similarity, on flat arrays."""

from itertools import count
from math import ceil, log

import numpy as np
import pyarrow as pa

from openslip.llm.words import combine_hashes, factorize, mix64

_MAX_HASHES = 64
_SHINGLE_BATCH_SIZE = 4096


def tune_bands(
    similarity: float, recall: float, max_hashes: int = _MAX_HASHES
) -> tuple[int, int]:
    """Return the band count and rows per band so that sets at ``similarity`` collide with probability >= ``recall``.

    More rows per band give fewer false positives, so this uses as many as ``max_hashes`` allows.
    """

    def required_bands(rows: int) -> int:
        return (
            ceil(log(1 - recall) / log(1 - similarity**rows)) if similarity < 1 else 1
        )

    rows_per_band = next(
        rows for rows in count(1) if required_bands(rows + 1) * (rows + 1) > max_hashes
    )
    return required_bands(rows_per_band), rows_per_band


def compute_band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    n_bands: int,
    rows_per_band: int,
) -> np.ndarray:
    """Compute one LSH key per band for each range of shingles."""
    keys = np.repeat(
        np.arange(1, n_bands + 1, dtype=np.uint64)[:, None], len(starts), axis=1
    )
    shingles32 = np.append(shingles.astype(np.uint32), np.uint32(0))
    bounds = np.column_stack([starts, ends]).ravel()
    multipliers = (
        mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    for index, multiplier in enumerate(multipliers):
        keys[index // rows_per_band] = combine_hashes(
            keys[index // rows_per_band],
            np.minimum.reduceat(shingles32 * multiplier, bounds)[::2],
        )
    return keys.T


def sliding_argmin(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the MinHash of each window of ``width`` shingles. Adjacent windows usually share it."""
    packed_minima = shingles >> 32 << 32 | np.arange(len(shingles), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return packed_minima.astype(np.uint32).astype(np.intp)


def are_similar(sets: pa.Array, similarity: float) -> np.ndarray:
    """Return a pairwise mask of exact Jaccard similarity >= ``similarity``. Each list must hold distinct numbers."""
    sizes = sets.value_lengths().to_numpy()
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    codes = factorize(sets.flatten().to_numpy())[1]
    is_shared = np.bincount(codes) > 1
    set_indices = set_indices[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    intersections = np.zeros((len(sets), len(sets)))
    n_shared = int(is_shared.sum())
    for batch_start in range(0, n_shared, _SHINGLE_BATCH_SIZE):
        membership = np.zeros(
            (len(sets), min(n_shared - batch_start, _SHINGLE_BATCH_SIZE)), np.float32
        )
        in_batch = (columns >= batch_start) & (
            columns < batch_start + membership.shape[1]
        )
        membership[set_indices[in_batch], columns[in_batch] - batch_start] = 1
        intersections += membership @ membership.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections) >= similarity
