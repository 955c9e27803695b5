"""Data skew detection: find hot keys with too many rows for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.settings import get_int_setting

# Row count at which a key is considered hot and split across tasks.
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key beyond this limit has less than 1/4096 of the rows and is not treated as hot.
MAX_HOT_KEYS = 4096
_SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's hot keys, in descending order of frequency. Falsy when empty.

    Hot keys only route rows between equivalent plans, so false positives and false negatives
    affect performance but never correctness.
    """

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a non-null predicate that is true for rows with a hot key."""
        return F.xxhash64(*keys).isin(*self.hashes)

    def pieces(self, keys: Sequence[str], num_partitions: int) -> Column:
        """Return the number of splits for a row's key, so that none exceeds ``1 / num_partitions`` of the table.

        The n-th most frequent key has at most 1/n of the rows, so less frequent keys need fewer splits.
        In total, hot keys add fewer than ``45 * num_partitions`` splits.
        """
        tiers = {
            rank: HotKeys(self.hashes[rank - 1 : end - 1])
            for rank, end in pairwise((1, 16, 256, MAX_HOT_KEYS))
        }
        split_counts = [
            F.when(tier.include(keys), ceil(num_partitions / rank))
            for rank, tier in tiers.items()
            if tier
        ]
        return F.coalesce(*split_counts, F.lit(1))


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda sample: sample,
    at_most: int | None = None,
) -> HotKeys:
    """Estimate the hot keys, including null, from a small sample of the key columns.

    Use ``derive`` to compute expensive keys on the sample only. ``at_most`` is an optional upper bound
    on the row count; if it is below the hot key threshold, the sampling job is skipped.
    """
    threshold = get_int_setting(rows.sparkSession, "hotKeyRows", DEFAULT_HOT_KEY_ROWS)
    if at_most is not None and at_most < threshold:
        return HotKeys()
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    top_keys = (
        derive(rows.sample(fraction, seed=0))
        .groupBy(F.xxhash64(*keys).alias("hash"))
        .count()
        .where(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return HotKeys(tuple(row.hash for row in top_keys.collect()))
