"""On-disk hash tables of counts, stored as sorted arrays that tasks write in parallel and later memory-map.

A key consists of a shard, a slot and a 32-bit remainder. The arrays hold the sorted remainders, each slot's end offset,
and a one-byte dictionary code for each entry's counts; rare counts are stored separately. This takes under six bytes
per entry. In a shard of a million entries, the false positive rate is one in 280 million lookups of absent keys.

Shards are small enough for a task to aggregate in memory. They are then merged into volumes, so lookups read few files.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from openslip.llm.words import combine_hashes, factorize, run_starts
from openslip.workspace import make_unique_name

MAX_SHARDS = 2**16
SHARD_SHIFT, SLOT_SHIFT = 48, 32

_NUM_SLOTS = 2**16
_RARE_COUNT_CODE = 255
_ARRAY_DTYPES = {
    "slots": "<u4",
    "remainders": "<u4",
    "codes": "u1",
    "counts": "<i8",
    "rare": "<u4",
    "rare_counts": "<i8",
}


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row of the given numeric columns."""
    hashes = np.ones(1, np.uint64)
    for column in columns:
        hashes = combine_hashes(hashes, column)
    return hashes


def downcast_unsigned(column: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return column.astype(np.min_scalar_type(int(column.max(initial=0))), copy=False)


@dataclass(frozen=True)
class HashTable:
    """Table metadata: the name, the shard layout and the number of counts per entry (``width``)."""

    name: str
    shards: int
    width: int
    shards_per_volume: int

    @property
    def volumes(self) -> int:
        return -(-self.shards // self.shards_per_volume)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the storage key for each hash."""
        slots = ((hashes >> 32) * np.uint64(self.shards)) >> 16
        return (slots << SLOT_SHIFT) | (hashes & 0xFFFFFFFF)

    def write_shard(
        self,
        staging_dir: str,
        shard: int,
        keys: np.ndarray,
        counts: Sequence[np.ndarray],
    ) -> None:
        """Write one shard's sorted, distinct keys and their counts to ``staging_dir``."""
        value_ids = factorize(hash_rows(counts))[1]
        ranks = np.argsort(np.argsort(-np.bincount(value_ids), kind="stable"))
        codes = np.minimum(ranks, _RARE_COUNT_CODE).astype(np.uint8)[value_ids]
        rare_indices = np.flatnonzero(codes == _RARE_COUNT_CODE)
        codebook = np.zeros((_RARE_COUNT_CODE + 1, self.width), np.int64)
        for i, column in enumerate(counts):
            codebook[codes, i] = column
        arrays = {
            "slots": np.bincount(
                (keys >> SLOT_SHIFT).astype(np.uint16), minlength=_NUM_SLOTS
            ),
            "remainders": keys.astype(np.uint32),
            "codes": codes,
            "counts": codebook,
            "rare": rare_indices,
            "rare_counts": np.column_stack(
                [column[rare_indices].astype(np.int64) for column in counts]
            ),
        }
        with _atomic_write(staging_dir, f"{self.name}-{shard}") as stream:
            for name in _ARRAY_DTYPES:
                np.save(stream, downcast_unsigned(arrays[name]))

    def bind(
        self, staging_dir: str, folder: str, volume: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge staged shards into one volume, yielding (values, frequencies) of each shard's first count column."""
        first_shard = volume * self.shards_per_volume
        entry_offset = 0
        file_system, path = fs.FileSystem.from_uri(staging_dir)
        with ExitStack() as stack:
            streams = {
                name: stack.enter_context(_atomic_write(folder, f"{volume}.{name}"))
                for name in _ARRAY_DTYPES
            }
            streams["slots"].write(np.zeros(1, _ARRAY_DTYPES["slots"]))
            for shard in range(
                first_shard, min(first_shard + self.shards_per_volume, self.shards)
            ):
                with file_system.open_input_file(
                    f"{path}/{self.name}-{shard}"
                ) as shard_file:
                    arrays = {
                        name: np.load(shard_file).astype(dtype)
                        for name, dtype in _ARRAY_DTYPES.items()
                    }
                arrays["slots"][:] = entry_offset + np.cumsum(arrays["slots"])
                arrays["rare"] += entry_offset
                entry_offset += len(arrays["codes"])
                for name, array in arrays.items():
                    streams[name].write(array.tobytes())
                yield arrays["counts"][:_RARE_COUNT_CODE, 0], np.bincount(
                    arrays["codes"], minlength=_RARE_COUNT_CODE
                )[:_RARE_COUNT_CODE]
                yield np.unique(arrays["rare_counts"][:, 0], return_counts=True)


@dataclass(frozen=True)
class MemoryMappedTable:
    """A table memory-mapped from a locally accessible directory. All workers on the machine share its pages."""

    table: HashTable
    path: str
    _mapped: dict[int, list[np.ndarray]] = field(default_factory=dict)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts per hash, with zeros for hashes that are not in the table."""
        keys = self.table.keys(hashes)
        order = np.argsort(keys)
        keys = keys[order]
        unique_indices = run_starts(keys)
        inverse_indices = np.empty(len(keys), np.intp)
        inverse_indices[order] = np.repeat(
            np.arange(len(unique_indices)), np.diff(unique_indices, append=len(keys))
        )
        keys = keys[unique_indices]
        volumes, slots = np.divmod(
            (keys >> SLOT_SHIFT).view(np.int64),
            _NUM_SLOTS * self.table.shards_per_volume,
        )
        counts = np.zeros((len(keys), self.table.width), np.int64)
        for start, end in pairwise([*run_starts(volumes).tolist(), len(keys)]):
            counts[start:end] = self._search(
                int(volumes[start]), slots[start:end], keys[start:end].astype(np.uint32)
            )
        return counts.take(inverse_indices, axis=0)

    def _search(
        self, volume: int, slots: np.ndarray, target_remainders: np.ndarray
    ) -> np.ndarray | int:
        """Look up counts in one volume using a vectorized binary search within each key's slot."""
        slot_offsets, remainders, codes, codebook, rare_indices, rare_counts = (
            self._arrays(volume)
        )
        if not len(remainders):
            return 0
        positions = slot_offsets.take(slots).astype(np.intp)
        last_positions = slot_offsets.take(slots + 1).astype(np.intp) - 1
        is_nonempty = positions <= last_positions
        for power in reversed(
            range(int((last_positions - positions).max(initial=0)).bit_length())
        ):
            probe = np.minimum(positions + 2**power, last_positions)
            positions += (probe - positions) * (
                remainders.take(probe) <= target_remainders
            )
        is_found = is_nonempty & (
            remainders.take(positions, mode="clip") == target_remainders
        )

        entry_codes = codes.take(positions, mode="clip")
        counts = codebook.reshape(-1, self.table.width).take(
            slots // _NUM_SLOTS * (_RARE_COUNT_CODE + 1) + entry_codes, axis=0
        )
        rare_hits = np.flatnonzero(is_found & (entry_codes == _RARE_COUNT_CODE))
        rare_rows = np.searchsorted(
            rare_indices, positions[rare_hits].astype(rare_indices.dtype)
        )
        counts[rare_hits] = rare_counts.reshape(-1, self.table.width)[rare_rows]
        counts[~is_found] = 0
        return counts

    def _arrays(self, volume: int) -> list[np.ndarray]:
        if volume not in self._mapped:
            self._mapped[volume] = [
                _mapped(f"{self.path}/{volume}.{name}", dtype)
                for name, dtype in _ARRAY_DTYPES.items()
            ]
        return self._mapped[volume]


def _mapped(path: str, dtype: str) -> np.ndarray:
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place once complete. A retried task can safely overwrite it."""
    file_system, path = fs.FileSystem.from_uri(folder)
    temp_path = f"{path}/_{make_unique_name('unfinished')}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
