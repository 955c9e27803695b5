"""Helpers to union, fingerprint and cache DataFrames."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.functions.columns import quote_identifier
from openslip.session import get_task_count


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a column with the name of each row's source."""
    return union_by_name(
        *(df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def fingerprint(rows: DataFrame) -> str:
    """Return a checksum of the rows, including duplicates, that is independent of order and partitioning."""
    columns = [F.col(quote_identifier(name)) for name in rows.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38,0)")
    count, hash_sum = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count}:{hash_sum}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a block that runs several actions on it. Lost partitions are recomputed.

    Coalesces first because Spark does not merge a cached plan's small partitions, and each would become a file.
    """
    rows = rows.coalesce(2 * get_task_count(rows.sparkSession)).persist()
    try:
        yield rows
    finally:
        rows.unpersist()
