"""The table storage interface used by loads and reports."""

import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openslip.datasets import DATASETS, Dataset
from openslip.errors import SettingsError
from openslip.functions.columns import quote_identifier


class TableStore(Protocol):
    """A collection of named tables: a Spark catalog ``Namespace`` or a ``Database`` schema."""

    spark: SparkSession

    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    def table(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create the table or overwrite its data and schema, then read it back."""

    def replace_versions(
        self, dataset: Dataset, ranked_df: DataFrame, extra_exprs: Sequence[str] = ()
    ) -> None:
        """Overwrite a dataset's current table with the rows where ``row_num`` is 0, and its history with the rest.

        Neither table changes until both are written. An empty history is also written, so no stale history remains.
        The SQL expressions in ``extra_exprs`` replace the ``further`` map column.
        """


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe to interpolate into SQL; otherwise raise ``SettingsError``."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise SettingsError(
            f"{name!r} cannot be used as a name: use letters, digits and underscores."
        )
    return name


def current_column_exprs(
    stored_columns: Sequence[str], extra_exprs: Sequence[str]
) -> list[str]:
    """Build the SQL select expressions for a current table from its stored columns and ``extra_exprs``."""
    return [
        *(
            quote_identifier(name)
            for name in stored_columns
            if name not in ("further", "row_num")
        ),
        *extra_exprs,
    ]


def read_versions(dataset: Dataset, store: TableStore) -> DataFrame:
    """Union a dataset's current and history tables, setting ``row_num`` to 0 for current rows."""
    current_df = store.table(dataset.name).withColumn("row_num", F.lit(0).cast("long"))
    return current_df.unionByName(store.table(dataset.history_name))


def read_event_tables(store: TableStore) -> dict[str, DataFrame]:
    """Read the four tables that a load populates, keyed by name and excluding undeclared columns."""
    tables = {}
    for dataset in DATASETS:
        tables[dataset.name] = store.table(dataset.name).select(
            "index", *dataset.columns
        )
        tables[dataset.history_name] = store.table(dataset.history_name).select(
            "index", *dataset.columns, "row_num"
        )
    return tables
