"""Infer a data type for each undeclared CSV column from all records of a dataset."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.functions.columns import quote_identifier, sql_string_literal

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_BOOLEAN_PATTERN = r"(?i)^(?:true|false)\z"

# Each value type has a bit flag. The bitwise OR of a column's flags determines its data type.
_IS_INTEGER = 1
_IS_DECIMAL = 2
_IS_BOOLEAN = 4
_IS_TEXT = 8
_TYPES_BY_MASK = {
    _IS_INTEGER: "bigint",
    _IS_DECIMAL: "double",
    _IS_INTEGER | _IS_DECIMAL: "double",
    _IS_BOOLEAN: "boolean",
}


@dataclass(frozen=True)
class InferredColumn:
    """A CSV column's header name, table column name and inferred data type."""

    header_name: str
    stored_name: str
    data_type: str

    def sql(self) -> str:
        """Return SQL that reads the column from the ``further`` map, casts it and aliases it to its stored name."""
        raw_value_sql = (
            f"try_element_at(further, {sql_string_literal(self.header_name)})"
        )
        return f"try_cast({raw_value_sql} AS {self.data_type}) AS {quote_identifier(self.stored_name)}"


def classify_values(fields: DataFrame, text_columns: Collection[str] = ()) -> DataFrame:
    """Add each value's type flag as ``kinds`` to rows of ``dataset``, column ``name`` and string ``value``."""
    value = F.col("value")
    return fields.withColumn(
        "kinds",
        F.when(value.isNull(), 0)
        .when(F.col("name").isin(*text_columns), _IS_TEXT)
        .when(
            value.rlike(_INTEGER_PATTERN) & value.try_cast("long").isNotNull(),
            _IS_INTEGER,
        )
        .when(value.rlike(_DECIMAL_PATTERN), _IS_DECIMAL)
        .when(value.rlike(_BOOLEAN_PATTERN), _IS_BOOLEAN)
        .otherwise(_IS_TEXT),
    )


def try_cast_value(data_type: str) -> Column:
    """Cast ``value`` in a ``classify_values`` row to ``data_type``, or return null if it is incompatible."""
    compatible_masks = [
        mask
        for mask, type_name in _TYPES_BY_MASK.items()
        if type_name == data_type or (type_name, data_type) == ("bigint", "double")
    ]
    return F.when(
        F.col("kinds").isin(compatible_masks), F.col("value").try_cast(data_type)
    )


def column_types(kinds: DataFrame, *figures: Column) -> DataFrame:
    """Compute each column's ``kinds`` bitmask, ``data_type`` and any extra aggregates in ``figures``.

    The type is the first of bigint, double and boolean that fits every non-null value, falling back to string.
    Results can be unioned and passed back in for re-aggregation.
    """
    data_type = F.coalesce(
        *[
            F.when(F.col("kinds") == mask, type_name)
            for mask, type_name in _TYPES_BY_MASK.items()
        ],
        F.lit("string"),
    )
    column_stats_df = kinds.groupBy("dataset", "name").agg(
        F.bit_or("kinds").alias("kinds"), *figures
    )
    return column_stats_df.withColumn("data_type", data_type)


def build_table_schemas(types_df: DataFrame) -> dict[str, dict[str, str]]:
    """Collect ``column_types`` rows into a schema for each dataset, sorted by column name.

    A row with a null name registers the dataset without adding a column.
    """
    schemas = {}
    for dataset, name, data_type in sorted(
        types_df.select("dataset", "name", "data_type").collect(), key=_column_sort_key
    ):
        schemas.setdefault(dataset, {}).update(
            {} if name is None else {name: data_type}
        )
    return schemas


def infer_columns(fields: DataFrame) -> dict[str, dict[str, str]]:
    """Infer each dataset's column types from rows of ``dataset``, column ``name`` and string ``value``."""
    return build_table_schemas(column_types(classify_values(fields)))


def assign_unique_column_names(
    types: dict[str, str], reserved: Iterable[str]
) -> list[InferredColumn]:
    """Assign unique table column names, appending ``_2``, ``_3``, ... on case-insensitive collisions."""
    used_names = {name.lower() for name in reserved}
    columns = []
    for header_name, data_type in types.items():
        base_name = stored_name = header_name.replace("${", "$_{") or "unnamed"
        suffix = 1
        while stored_name.lower() in used_names or (
            suffix > 1 and stored_name in types
        ):
            suffix += 1
            stored_name = f"{base_name}_{suffix}"
        used_names.add(stored_name.lower())
        columns.append(InferredColumn(header_name, stored_name, data_type))
    return columns


def _column_sort_key(column) -> str:
    return column["name"] or ""
