"""Catalog tables with partition-level updates."""

from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame

from openslip.functions.columns import quote_identifier, sql_string_literal
from openslip.sinks.namespace import Namespace
from openslip.workspace import get_total_bytes, list_subfolders

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table whose partitions are staged in new folders and registered in the catalog once fully written.

    Partitions are identified by their value as a string, or None for null. Dropping one does not delete its files.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        partition_column: str,
        partition_type: str,
    ):
        self.namespace = namespace
        self.name = name
        self.identifier = namespace.identifier(name)
        self._column = partition_column
        self._column_type = partition_type

    def create(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df``, unless the table already exists."""
        columns_ddl = template_df.drop(self._column).schema.toNullable().toDDL()
        self.namespace.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({columns_ddl}) USING parquet {self._layout()}"
            f" LOCATION {sql_string_literal(f'{self.namespace.location}/{self.name}')}"
        )

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.namespace.has(self.name)

    def read(self) -> DataFrame:
        """Read all partitions as a DataFrame."""
        return self.namespace.table(self.name)

    def partitions(self) -> list[str | None]:
        """List the partition values registered in the catalog."""
        partition_rows = (
            self.namespace.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
            if self.exists()
            else []
        )
        return [
            parse_partition_path(row.partition)[self._column] for row in partition_rows
        ]

    def size_of(self, partition: str | None) -> int:
        """Return the size of a partition in bytes."""
        location = self.namespace.details(self.name, self._partition(partition))[
            "Location"
        ]
        return get_total_bytes(self.namespace.spark, location)

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a partitioned staging folder that is not yet part of the table, and return its path."""
        staging_folder = self.namespace.new_folder(self.name)
        df.hint("rebalance", self._column).write.partitionBy(self._column).parquet(
            staging_folder
        )
        return staging_folder

    def swap(self, old_partitions: Collection[str | None], staging_folder: str) -> None:
        """Replace ``old_partitions`` with the staged partitions. Not atomic: retry if interrupted."""
        self.drop(old_partitions)
        add_clauses = [
            f"{partition_clause(parse_partition_path(name))} LOCATION {sql_string_literal(f'{staging_folder}/{name}')}"
            for name in list_subfolders(self.namespace.spark, staging_folder)
            if name.startswith(f"{self._column}=")
        ]
        if add_clauses:
            self._alter(f"ADD {' '.join(add_clauses)}")

    def shrink(self, partitions: Collection[str], retained_df: DataFrame) -> None:
        """Rewrite the given partitions to contain only ``retained_df``. No retained rows are lost if interrupted."""
        staging_folder = self.stage(retained_df)
        folders = {
            parse_partition_path(name).get(self._column): name
            for name in list_subfolders(self.namespace.spark, staging_folder)
        }
        for partition in folders.keys() & partitions:
            self._alter(
                f"{self._partition(partition)} SET LOCATION {sql_string_literal(f'{staging_folder}/{folders[partition]}')}"
            )
        self.drop(partitions - folders.keys())

    def drop(self, partitions: Collection[str | None]) -> None:
        """Drop the given partitions if they exist."""
        if partitions:
            self._alter(f"DROP IF EXISTS {', '.join(map(self._partition, partitions))}")

    def _layout(self) -> str:
        return f"PARTITIONED BY ({self._column} {self._column_type})"

    def _alter(self, clause: str) -> None:
        self.namespace.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _partition(self, value: str | None) -> str:
        return partition_clause({self._column: value})


def parse_partition_path(path: str) -> dict[str, str | None]:
    """Parse a Hive-style partition path, such as ``day=2024-01-05``, into a column-to-value mapping."""
    segments = (segment.partition("=") for segment in path.split("/"))
    return {
        column: None if value == _NULL_PARTITION else unquote(value)
        for column, _, value in segments
    }


def partition_clause(values: Mapping[str, str | None]) -> str:
    """Build a SQL ``PARTITION (...)`` clause from partition values."""
    assignments = (
        f"{quote_identifier(column)} = {'NULL' if value is None else sql_string_literal(value)}"
        for column, value in values.items()
    )
    return f"PARTITION ({', '.join(assignments)})"
