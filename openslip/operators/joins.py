"""Join helpers for skewed keys, null-safe matching and three-valued ``NOT IN`` semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.functions.columns import ColumnOrName
from openslip.operators.key_ranges import filter_by_key_ranges
from openslip.operators.skew import HotKeys, find_hot_keys
from openslip.session import get_task_count

_MAX_SALTS = 4096
# This many 64-bit keys produce a broadcast table of about 64 MiB.
_MAX_BROADCAST_KEYS = 2**20


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key, salting hot keys to spread them across tasks.

    A hot key's fact rows are salted with a hash of ``spread_by``, which must distinguish them. Only the
    dimension rows of hot keys are replicated. Pass ``hot`` if it is cheaper to compute elsewhere;
    for a right join it must contain only keys present in ``facts``.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"A salted join is 'inner', 'left' or 'right', not {how!r}.")
    if any(
        facts.schema[key].dataType != dimension.schema[key].dataType for key in keys
    ):
        raise ValueError(
            f"The key columns {list(keys)} must have the same types on both sides."
        )
    hot = find_hot_keys(facts, keys) if hot is None else hot
    if not hot:
        return facts.join(dimension, list(keys), how)
    num_salts = hot.pieces(
        keys, min(4 * get_task_count(facts.sparkSession), _MAX_SALTS)
    )
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if how != "right":
        return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")
    # Every hot key has fact rows, so drop its unmatched dimension replicas. Null keys never match, so keep one.
    joined = salted_facts.withColumn("_is_fact", F.lit(True)).join(
        salted_dimension, [*keys, "_salt"], how
    )
    has_null_key = F.greatest(F.lit(False), *map(F.isnull, keys))
    keep_unmatched = ~hot.include(keys) | (has_null_key & (F.col("_salt") == 0))
    return joined.where(F.isnotnull("_is_fact") | keep_unmatched).drop(
        "_salt", "_is_fact"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop rows of a large table that cannot match the batch on ``key``, to reduce a later join's shuffle.

    All matching rows are kept, including null keys, but false positives may remain. The batch's key ranges
    are pushed down to the scan. If the batch's row count is small, its key hashes are also broadcast.
    """
    key_type = table.schema[key].dataType
    in_range = filter_by_key_ranges(table, batch, key)
    if batch.count() > _MAX_BROADCAST_KEYS:
        return in_range
    hashes = batch.select(F.xxhash64(F.col(key).cast(key_type)).alias("_hash"))
    return in_range.join(F.broadcast(hashes), F.xxhash64(key) == F.col("_hash"), "semi")


def anti_join_keys(
    rows: DataFrame, excluded_keys: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Anti join on a numeric key that is unique in ``excluded_keys`` but may be skewed in ``rows``.

    Broadcasts the excluded keys if their count is small enough, and uses a salted join otherwise.
    """
    if excluded_keys.count() <= _MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(excluded_keys.select(key)), key, "anti")
    flagged = salted_join(
        rows,
        excluded_keys.select(key, F.lit(1).alias("_unwanted")),
        [key],
        spread_by,
        "left",
    )
    return flagged.where(F.isnull("_unwanted")).drop("_unwanted")


def satisfies_not_in(
    key: ColumnOrName, subquery: DataFrame, subquery_key: str
) -> Column:
    """Return a predicate that applies SQL ``NOT IN`` null semantics after an anti join with ``subquery``.

    A row passes if the subquery is empty, or if neither the row nor the subquery has a null key. Spark's
    native ``NOT IN`` broadcasts the subquery regardless of size; an anti join plus this predicate does not.
    """
    return ~subquery.exists() | (
        F.isnotnull(key) & ~subquery.where(F.isnull(subquery_key)).exists()
    )
