"""Range predicates built from a batch's keys, so Parquet scans can skip non-matching row groups and pages."""

from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.settings import get_int_setting

# Below this size, a full scan is no slower than computing the ranges.
DEFAULT_SKIPPING_BYTES = 64 * 1024**2
MAX_RANGES = 128

_NUM_BINS = 2**16
_KEY_PREFIX_BYTES = 6


def filter_by_key_ranges(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    part_bytes: Iterable[int] | None = None,
) -> DataFrame:
    """Filter the table to rows whose key is null or in one of the batch's key ranges, for any batch size.

    The ranges exclude the widest gaps, so one old id among many new ones adds only a single-value range.
    If ``part_bytes`` is given and sums to less than the skipping threshold, the table is returned unfiltered.
    """
    min_bytes = get_int_setting(
        table.sparkSession, "skippingBytes", DEFAULT_SKIPPING_BYTES, at_least=0
    )
    if part_bytes is not None and all(
        total_bytes < min_bytes for total_bytes in accumulate(part_bytes)
    ):
        return table
    key_type = table.schema[key].dataType
    key_ranges = _compute_key_ranges(
        batch.select(F.col(key).cast(key_type).alias("key")).dropna()
    )
    bounds = [
        [F.lit(bound).cast(key_type) for bound in key_range] for key_range in key_ranges
    ]
    return table.where(F.isnull(key) | _in_ranges(F.col(key), bounds))


def _compute_key_ranges(keys: DataFrame) -> list[tuple[str, str]]:
    """Group keys into equal-width bins, then merge non-empty bins into ranges split at the widest gaps."""
    bound_aggs = [
        F.min("key").cast("string").alias("low"),
        F.max("key").cast("string").alias("high"),
    ]
    low, high = keys.agg(*bound_aggs).first()
    if low is None:
        return []
    key_type = keys.dtypes[0][1]
    common_prefix_len = len(commonprefix([low.encode(), high.encode()]))
    key_pos, min_pos, max_pos = (
        _position(column.cast(key_type), key_type, common_prefix_len)
        for column in (keys.key, F.lit(low), F.lit(high))
    )
    bin_index = F.floor(
        F.zeroifnull(F.try_divide(key_pos - min_pos, max_pos - min_pos)) * _NUM_BINS
    )
    bins = sorted(keys.groupBy(bin_index.alias("cell")).agg(*bound_aggs).collect())
    split_indices = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].cell - bins[i].cell
    )[: MAX_RANGES - 1]
    return [
        (bins[start].low, bins[end - 1].high)
        for start, end in pairwise([0, *sorted(split_indices), len(bins)])
    ]


def _position(key: Column, key_type: str, common_prefix_len: int) -> Column:
    """Map a key to a number that is monotonically non-decreasing in key order."""
    if key_type == "string":
        digits = F.hex(
            F.substring(key.cast("binary"), common_prefix_len + 1, _KEY_PREFIX_BYTES)
        )
        return F.conv(F.rpad(digits, 2 * _KEY_PREFIX_BYTES, "0"), 16, 10).cast("double")
    return (
        F.unix_date(key.cast("date"))
        if key_type.startswith(("date", "timestamp"))
        else key
    ).cast("double")


def _in_ranges(key: Column, bounds: Sequence[Sequence[Column]]) -> Column:
    """Build a range predicate, nested as a binary search to limit comparisons per row."""
    if len(bounds) <= 1:
        return key.between(*bounds[0]) if bounds else F.lit(False)
    mid = len(bounds) // 2
    return key.between(bounds[0][0], bounds[-1][1]) & (
        _in_ranges(key, bounds[:mid]) | _in_ranges(key, bounds[mid:])
    )
