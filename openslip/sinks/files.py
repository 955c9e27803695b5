"""Export deliveries stored in a table back to files in their original format.

The output folder must be on the same file system as the shared folder.
"""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.datasets import DATASETS
from openslip.sources.files import resolve_file_system
from openslip.workspace import Scratch, to_uri, make_folder, make_unique_name


def export_archives(archives: DataFrame, folder: str) -> None:
    """Write each archive as ``<archive_id>.zip``."""
    _write_files(
        archives, F.format_string("%d.zip", "archive_id"), F.col("content"), folder
    )


def export_csv_files(
    deliveries: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Store each ``body`` under a name like ``12_open_events.csv``, in its ``subfolder`` if one is given.

    Of the delivered path, which may be unsafe as a file name, the name keeps only the parts that
    decide the file's dataset.
    """
    pattern = "|".join([*(dataset.name for dataset in DATASETS), r"\.csv"])
    suffix = F.array_join(
        F.array_distinct(F.regexp_extract_all("path", F.lit(pattern), 0)), ""
    )
    relative_path = F.concat_ws(
        "/", F.lit(subfolder), F.format_string("%d_%s", "file_id", suffix)
    )
    _write_files(deliveries, relative_path, F.col("body").cast("binary"), folder)


def _write_files(
    df: DataFrame, relative_path: Column, content: Column, folder: str
) -> None:
    spark = df.sparkSession

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, output_dir), (_, staging_dir) = resolve_file_system(
            folder_uri
        ), resolve_file_system(staging_uri)
        for batch in batches:
            for parent in {
                posixpath.dirname(f"{output_dir}/{name}")
                for name in batch["name"].to_pylist()
            }:
                file_system.create_dir(parent)
            for file in batch.to_pylist():
                staging_path = f"{staging_dir}/{make_unique_name('draft')}"
                with file_system.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(file["content"])
                file_system.move(staging_path, f"{output_dir}/{file['name']}")
            yield batch.select(["name"])

    # Stage files before moving them into place, so readers never see a partial file left by a failed task.
    with Scratch(spark, "drafts") as scratch:
        folder_uri, staging_uri = (
            to_uri(spark, make_folder(spark, path))
            for path in (folder, scratch.new_path())
        )
        written = df.select(
            relative_path.alias("name"), content.alias("content")
        ).mapInArrow(write_batches, "name string")
        written.write.save(format="noop", mode="append")
