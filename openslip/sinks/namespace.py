"""Parquet tables in a Spark catalog namespace.

Each table is exposed as a view over a versioned backing table. New data is written to a new folder with its own backing
table, and the view is repointed only after the write completes. A failed write therefore changes nothing, the view is
always available, and in-flight queries on the old version can finish. This module never deletes files;
``upkeep.find_unused_folders`` lists the folders that can be removed.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import dropwhile
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from openslip.datasets import Dataset
from openslip.errors import SettingsError
from openslip.functions.columns import sql_string_literal
from openslip.settings import get_setting
from openslip.sinks.store import validate_identifier, current_column_exprs
from openslip.workspace import to_uri, get_shared_folder, make_unique_name

VERSION = re.compile("version_[0-9a-f]{16}")


class Namespace:
    """A catalog namespace, created if missing at ``location`` or, by default, in the warehouse directory."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = validate_identifier(name)
        location_clause = (
            f"LOCATION {sql_string_literal(to_uri(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` {location_clause}")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Self:
        """Create an empty namespace in the shared folder for a single run."""
        name = make_unique_name(purpose)
        return cls(spark, name, f"{get_shared_folder(spark)}/{name}")

    @classmethod
    def configured(cls, spark: SparkSession, purpose: str) -> Self:
        """Return the namespace from the ``namespace`` setting, or create a new one if it is unset."""
        name = get_setting(spark, "namespace")
        return cls(spark, name) if name else cls.fresh(spark, purpose)

    @cached_property
    def location(self) -> str:
        """The root folder of the namespace's tables."""
        describe_rows = self.spark.sql(f"DESCRIBE NAMESPACE `{self.name}`").collect()
        return next(
            row.info_value for row in describe_rows if row.info_name == "Location"
        )

    def identifier(self, name: str) -> str:
        """Return the quoted, namespace-qualified table name for use in SQL."""
        return f"`{self.name}`.`{validate_identifier(name)}`"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self.identifier(name))

    def names(self) -> list[str]:
        """List the names of all tables and views."""
        return [
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
            if row.namespace
        ]

    def details(self, name: str, partition_spec: str = "") -> dict[str, str]:
        """Return catalog metadata for a table or partition, such as ``Location`` or ``View Text``."""
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier(name)} {partition_spec}"
        ).collect()
        metadata_rows = list(dropwhile(lambda row: row.data_type, describe_rows))
        return {row.col_name: row.data_type for row in reversed(metadata_rows)}

    def table(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.identifier(name))

    def replace(
        self, name: str, df: DataFrame, select_exprs: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Create the table or overwrite its data and schema, then read it back.

        The view applies the SQL expressions in ``select_exprs`` to the stored rows.
        """
        folder = self.new_folder(name)
        df.write.parquet(folder)
        self.attach(name, folder, df.schema, select_exprs)
        return self.table(name)

    def replace_versions(
        self, dataset: Dataset, ranked_df: DataFrame, extra_exprs: Sequence[str] = ()
    ) -> None:
        """Overwrite a dataset's current and history tables in a single write, with separate files for each."""
        folder = self.new_folder(dataset.name)
        is_history_col = make_unique_name("history")
        ranked_df.withColumn(is_history_col, F.col("row_num") > 0).write.partitionBy(
            is_history_col
        ).parquet(folder)
        backing_table = self.identifier(
            self.attach(dataset.versions_name, folder, ranked_df.schema)
        )
        select_list = ", ".join(current_column_exprs(ranked_df.columns, extra_exprs))
        self.show(
            dataset.name, f"SELECT {select_list} FROM {backing_table} WHERE row_num = 0"
        )
        self.show(
            dataset.history_name,
            f"SELECT {select_list}, row_num FROM {backing_table} WHERE row_num > 0",
        )

    def attach(
        self,
        name: str,
        folder: str,
        schema: StructType,
        select_exprs: Sequence[str] = ("*",),
    ) -> str:
        """Register a new Parquet folder as the backing table of view ``name`` and return that table's name."""
        previous_table = self.contents_of(name)
        backing_table = f"{name}_{folder.rpartition('/')[2]}"
        self.spark.sql(
            f"CREATE TABLE {self.identifier(backing_table)} ({schema.toNullable().toDDL()}) USING parquet"
            f" OPTIONS (recursiveFileLookup true) LOCATION {sql_string_literal(folder)}"
        )
        self.show(
            name,
            f"SELECT {', '.join(select_exprs)} FROM {self.identifier(backing_table)}",
        )
        # Keep the previous backing table, since concurrent readers may still be resolving it.
        for table in self.names() if previous_table else []:
            if table.startswith(f"{name}_") and VERSION.match(table, len(name) + 1):
                if not table.startswith((backing_table, previous_table)):
                    self._drop(table)
        return backing_table

    def contents_of(self, name: str) -> str | None:
        """Return the name of a replaceable table's backing table, or None if there is none."""
        if not self.has(name):
            return None
        metadata = self.details(name)
        if match := re.search(
            f"{name}_{VERSION.pattern}(?=`$)", metadata.get("View Text", "")
        ):
            return match[0]
        if "View Text" in metadata or "# Partition Information" in metadata:
            raise SettingsError(
                f"{self.name}.{name} is kept up to date by another job. Use another namespace."
            )
        return None

    def show(self, name: str, query: str) -> None:
        """Create or update a view. Uses ``ALTER VIEW`` because ``CREATE OR REPLACE`` would drop the view first."""
        exists = self.has(name)
        if exists and "View Text" not in self.details(name):
            self._drop(name)
            exists = False
        self.spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {self.identifier(name)} AS {query}"
        )

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new version of a table."""
        return (
            f"{self.location}/{validate_identifier(name)}/{make_unique_name('version')}"
        )

    def _drop(self, name: str) -> None:
        self.spark.sql(
            f"DROP {'VIEW' if 'View Text' in self.details(name) else 'TABLE'} {self.identifier(name)}"
        )
