"""Skew-tolerant window functions: row numbers and previous or next values within ordered groups.

A standard window function processes each group in one task. This module range-partitions hot groups,
applies the window within each range, then adjusts the results using one summary row per range.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from openslip.functions.columns import ColumnOrName
from openslip.operators.joins import null_safe_join
from openslip.operators.skew import HotKeys, find_hot_keys
from openslip.session import get_task_count
from openslip.workspace import Scratch


class WindowStep(ABC):
    """A window computation that can be split across ranges. ``_place`` numbers a range's rows consecutively."""

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Return the result for a group in a single window partition."""

    @abstractmethod
    def summary(self) -> Column:
        """Return the per-range aggregate needed by the group's other ranges."""

    @abstractmethod
    def carried(self, summary_col: str, summary_window: WindowSpec) -> Column:
        """Return the value carried into a range from the other ranges' summaries."""

    def across_ranges(self, range_window: WindowSpec, carry: Column) -> Column:
        """Return the result for a range-partitioned group."""
        return F.coalesce(self.within(range_window), carry)


class Position(WindowStep):
    """The zero-based row number within the group."""

    def within(self, window: WindowSpec) -> Column:
        return F.row_number().over(window).cast("long") - 1

    def summary(self) -> Column:
        return F.struct(
            F.count("*").alias("rows"), F.min("_place").alias("first_place")
        )

    def carried(self, summary_col: str, summary_window: WindowSpec) -> Column:
        row_count = F.col(summary_col)["rows"]
        return (
            F.sum(row_count).over(summary_window)
            - row_count
            - F.col(summary_col)["first_place"]
        )

    def across_ranges(self, range_window: WindowSpec, carry: Column) -> Column:
        return F.col("_place") + carry


@dataclass(frozen=True)
class PreviousValue(WindowStep):
    """The last non-null value of a column in the group's preceding rows."""

    value: str

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self) -> Column:
        return F.max_by(self.value, F.when(F.isnotnull(self.value), F.col("_place")))

    def carried(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return PreviousValue(summary_col).within(summary_window)


@dataclass(frozen=True)
class NextValue(WindowStep):
    """The value of a column in the group's next row. The column must not contain nulls."""

    value: str

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.value).over(window)

    def summary(self) -> Column:
        return F.min_by(self.value, "_place")

    def carried(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return NextValue(summary_col).within(summary_window)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    steps: dict[str, WindowStep],
    hot: HotKeys | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add one window column per step, partitioned by ``keys`` and ordered by ``order_by``.

    Null keys form one group. Rows that tie on ``order_by`` should be exact duplicates. Rows with hot
    keys are written to ``scratch`` or, by default, to a new directory that is not cleaned up.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_columns = {name: step.within(window) for name, step in steps.items()}
    if not hot:
        return rows.withColumns(window_columns)
    scratch = scratch or Scratch(rows.sparkSession, "hot_groups")
    non_hot_rows = rows.where(~hot.include(keys)).withColumns(window_columns)
    # Range partitioning reads its input twice, so materialise the hot rows to avoid recomputing the full input.
    hot_rows = scratch.keep(rows.where(hot.include(keys)))
    return non_hot_rows.unionByName(
        _apply_steps_by_range(hot_rows, keys, order_by, steps, scratch)
    )


def _apply_steps_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    steps: dict[str, WindowStep],
    scratch: Scratch,
) -> DataFrame:
    # The input partition id is the last sort key, so even large runs of exact duplicates are split. Range
    # boundaries are resampled on every execution, so materialise the partitioned rows before using them.
    partitioned = scratch.keep(
        rows.withColumn("_input", F.spark_partition_id())
        .repartitionByRange(
            4 * get_task_count(rows.sparkSession), *keys, *order_by, "_input"
        )
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
        .drop("_input")
    )
    carry_columns = {name: f"_carried_{name}" for name in steps}
    summary_window = Window.partitionBy(*keys).orderBy("_range")
    carry_rows = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            *[step.summary().alias(carry_columns[name]) for name, step in steps.items()]
        )
        .withColumns(
            {
                carry_columns[name]: step.carried(carry_columns[name], summary_window)
                for name, step in steps.items()
            }
        )
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy("_place")
    window_columns = {
        name: step.across_ranges(range_window, F.col(carry_columns[name]))
        for name, step in steps.items()
    }
    # Safe to broadcast: at most one carry row per range plus one per hot key, regardless of table size.
    return (
        null_safe_join(partitioned, F.broadcast(carry_rows), [*keys, "_range"])
        .withColumns(window_columns)
        .drop("_range", "_place", *carry_columns.values())
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    Version timestamps must be unique per key. Both sides are sorted into one timeline, so the cost
    grows with the sum of their row counts, rather than with their product per key as in a range join.
    """
    version_columns = [name for name in versions.columns if name != key]
    timeline = (
        versions.dropna(subset=[key, version_time])
        .select(
            key,
            F.col(version_time).alias("_time"),
            F.struct(*version_columns).alias("_version"),
        )
        .unionByName(
            events.withColumn("_time", F.col(event_time)), allowMissingColumns=True
        )
        .withColumn("_is_event", F.isnull("_version"))
    )
    order_by = [F.asc_nulls_first("_time"), "_is_event"]
    matched = with_window_columns(
        timeline, [key], order_by, {"_in_force": PreviousValue("_version")}, hot
    )
    return matched.where("_is_event").select(*events.columns, "_in_force.*")
