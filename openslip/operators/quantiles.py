"""Exact ranks and quantiles without collecting a group's values in a single task.

Spark's ``median`` and ``percentile`` hold every distinct value of a group in memory. This module counts
equal values first, then buckets them into log-scale bands. Only the band totals go through a
group-wide window; the values themselves are ranked within each band.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openslip.operators.joins import null_safe_join

# A band's relative width is about 0.1%, so the full range of doubles needs fewer than 1.5 million bands.
_BANDS_PER_E_FOLD = 1024


def with_cumulative_weight(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Rank a frequency table with one row per group and non-null value, where ``weight`` is the row count.

    Adds ``rows_below``, the weight of all smaller values in the group, and ``group_rows``, the group's total weight.
    """
    banded = counts.withColumn("_band", _band(value))
    return _rank_in_bands(
        banded, _band_totals(banded, keys, value, weight), keys, value, weight
    ).select(*counts.columns, "rows_below", "group_rows")


def mean_and_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    mean_alias: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's mean and named quantiles, ignoring nulls. ``weight`` is an optional frequency column.

    Quantile ``p`` is interpolated at position ``p * (n - 1)``, like SQL's ``percentile_cont``.
    Groups with no non-null values are omitted. With no keys, the result always has exactly one row.
    """
    banded = (
        rows.where(F.isnotnull(value))
        .groupBy(*keys, value)
        .agg((F.sum(weight) if weight else F.count("*")).alias("_rows"))
        .withColumn("_band", _band(value))
    )
    positions = {
        name: (F.col("group_rows") - 1) * float(p) for name, p in quantiles.items()
    }
    is_quantile_band = F.lit(False)
    for position in positions.values():
        is_quantile_band |= (position - F.col("_band_start")).between(
            -1, F.col("_band_rows")
        )
    quantile_bands = _band_totals(banded, keys, value, "_rows").where(is_quantile_band)
    return (
        _rank_in_bands(banded, quantile_bands, keys, value, "_rows")
        .groupBy(*keys)
        .agg(
            F.max(F.col("_group_sum") / F.col("group_rows")).alias(mean_alias),
            *[
                _interpolate_quantile(value, position).alias(name)
                for name, position in positions.items()
            ],
        )
    )


def _band(value: str) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_E_FOLD)


def _band_totals(
    banded: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        banded.groupBy(*keys, "_band")
        .agg(
            F.sum(weight).alias("_band_rows"),
            F.sum(F.col(value) * F.col(weight)).alias("_band_sum"),
        )
        .withColumns(
            {
                "_band_start": F.sum("_band_rows").over(cumulative_window)
                - F.col("_band_rows"),
                "group_rows": F.sum("_band_rows").over(group_window),
                "_group_sum": F.sum("_band_sum").over(group_window),
            }
        )
    )


def _rank_in_bands(
    banded: DataFrame, bands: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    cumulative_window = Window.partitionBy(*keys, "_band").orderBy(value)
    return null_safe_join(banded, bands, [*keys, "_band"]).withColumn(
        "rows_below",
        F.col("_band_start") + F.sum(weight).over(cumulative_window) - F.col(weight),
    )


def _interpolate_quantile(value: str, position: Column) -> Column:
    lower = F.max(F.when(F.col("rows_below") <= F.floor(position), F.col(value)))
    upper = F.max(F.when(F.col("rows_below") <= F.ceil(position), F.col(value)))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )
