"""Read standalone CSV files by column name. Malformed records are quarantined; the rest of the file is kept."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from openslip.datasets import match_datasets
from openslip.session import get_task_count
from openslip.sources.csv_blocks import (
    BLOCK_COLUMNS,
    get_large_csv_threshold,
    parse_blocks,
    read_blocks_all_or_nothing,
)
from openslip.sources.files import (
    expand_rows,
    assign_file_ids,
    open_file,
    read_files,
    estimate_task_count,
)


def read_csv_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read the dataset files in a folder as record blocks, with each file's ``path`` and ``file_id``."""
    return read_file_blocks(assign_file_ids(read_files(spark, location), "file_id"))


def bodies_to_file_rows(deliveries_df: DataFrame) -> DataFrame:
    """Convert a table that stores each file's text in ``body`` to file rows."""
    file_cols = {
        "content": F.col("body").cast("binary"),
        "size_bytes": F.octet_length("body"),
    }
    return deliveries_df.withColumns(file_cols).drop("body")


def read_file_blocks(files_df: DataFrame) -> DataFrame:
    """Parse file rows into record blocks, repeated for each ``dataset`` that a file's ``path`` matches.

    Other columns are passed through, and streaming DataFrames are supported. Quoted fields can contain line breaks,
    so each file must be parsed by a single task; the blocks of a large file are repartitioned afterwards.
    """
    passthrough_schema = files_df.drop("content", "uri", "size_bytes").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(BLOCK_COLUMNS)])
    datasets = match_datasets("path")
    matched_df = files_df.where(F.size(datasets) > 0)
    is_large = F.col("size_bytes") > get_large_csv_threshold(files_df.sparkSession)
    if "uri" in files_df.columns:
        matched_df = matched_df.repartition(
            (
                get_task_count(files_df.sparkSession)
                if files_df.isStreaming
                else estimate_task_count(files_df)
            ),
            "path",
        )
    small_df = expand_rows(
        matched_df.where(~is_large), partial(_parse_file_blocks, large=False), schema
    )
    large_df = expand_rows(
        matched_df.where(is_large), partial(_parse_file_blocks, large=True), schema
    )
    return small_df.union(large_df.repartition("path", "first_index")).withColumn(
        "dataset", F.explode(datasets)
    )


def _parse_file_blocks(file: dict, large: bool) -> Iterator[dict]:
    def read_blocks() -> Iterator[dict]:
        with open_file(file.get("content"), file.get("uri")) as stream:
            yield from parse_blocks(stream)

    return (file | block for block in read_blocks_all_or_nothing(read_blocks, large))
