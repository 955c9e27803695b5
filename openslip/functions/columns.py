"""Helpers for column expressions and SQL quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quote_identifier(name: str) -> str:
    """Quote a Spark identifier so that it can safely contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote text as a Spark SQL string literal, escaped to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into every filter that references it, but does
    not inline generator output. Use this at the top level of ``select`` or ``withColumn``.
    """
    return F.explode(F.array(col))


def total(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))
