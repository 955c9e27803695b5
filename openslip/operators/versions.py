"""Separate the current row of each ``id`` from its historical versions.

The current row has the latest ``date``, nulls last. Ties are broken by the lowest values of the
``tie_break`` columns, which identify the row's source. Null ids form one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.functions.columns import quote_identifier
from openslip.functions.timestamps import since_epoch
from openslip.operators.sequences import Position, with_window_columns
from openslip.operators.skew import HotKeys
from openslip.workspace import Scratch


def version_sort_key(tie_break: Sequence[str]) -> Column:
    """Return a sort key that is lowest for an id's current row, for use in aggregates and comparisons."""
    return F.struct(
        F.isnull("date").alias("undated"),
        (-since_epoch("date")).alias("age"),
        *tie_break
    )


def rank_versions(
    rows: DataFrame,
    tie_break: Sequence[str],
    hot: HotKeys | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``row_num``: 0 for each id's current row, then 1, 2, ... for successively older versions."""
    return with_window_columns(
        rows,
        ["id"],
        [F.desc_nulls_last("date"), *tie_break],
        {"row_num": Position()},
        hot,
        scratch,
    )


def get_current_rows(ranked: DataFrame) -> DataFrame:
    """Return the current rows of a ranked table, dropping ``row_num``."""
    return ranked.where("row_num = 0").drop("row_num")


def history_rows(ranked: DataFrame) -> DataFrame:
    """Return the superseded rows of a ranked table, keeping ``row_num``."""
    return ranked.where("row_num > 0")


def get_first_per_group(
    rows: DataFrame, keys: Sequence[str], sort_key: Column, **totals: Column
) -> DataFrame:
    """Return the row with the lowest ``sort_key`` in each group, plus any aggregates in ``totals``.

    Partial aggregation runs before the shuffle, so large groups do not cause skew.
    An aggregate with the same name as an input column replaces that column.
    """
    value_columns = [
        quote_identifier(name)
        for name in rows.columns
        if name not in keys and name not in totals
    ]
    aggregates = [expr.alias(name) for name, expr in totals.items()]
    return (
        rows.groupBy(*keys)
        .agg(F.min_by(F.struct(*value_columns), sort_key).alias("_first"), *aggregates)
        .select(*keys, "_first.*", *totals)
    )


def latest_versions(
    rows: DataFrame, tie_break: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the current row for each id. Cheaper than ranking when the history is not needed."""
    return get_first_per_group(rows, ["id"], version_sort_key(tie_break), **totals)
