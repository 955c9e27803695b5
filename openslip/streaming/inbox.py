"""Streaming file discovery that picks up every file at a location, including empty and hidden ones."""

from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from openslip.sources.files import FILE_LISTING_SCHEMA, resolve_file_system, list_files
from openslip.streaming.runner import MAX_BATCH_BYTES
from openslip.workspace import to_uri, make_folder, make_unique_name

_POLL_INTERVAL_SECONDS = 30


class Inbox:
    """Tracks the files at ``location`` in manifests under ``manifest_dir``. Each manifest is one micro-batch."""

    def __init__(self, spark: SparkSession, location: str, manifest_dir: str):
        self._spark = spark
        self._location = location
        self._notes = to_uri(spark, make_folder(spark, manifest_dir))

    def look(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Write manifests for files that are new or have changed size, e.g. because they were still being written."""
        file_system, folder = resolve_file_system(self._notes)
        seen_files = ds.dataset(
            folder, FILE_LISTING_SCHEMA, filesystem=file_system
        ).to_table(["path", "size_bytes"])
        current_files = list_files(self._spark, self._location)
        new_files = current_files.join(
            seen_files, seen_files.column_names, join_type="left anti"
        ).sort_by("path")
        cumulative_sizes = enumerate(accumulate(new_files["size_bytes"].to_pylist()))
        for _, batch in groupby(
            cumulative_sizes, lambda entry: entry[1] // max_batch_bytes
        ):
            name = f"{make_unique_name('files')}.parquet"
            pq.write_table(
                new_files.take(pa.array(i for i, _ in batch)),
                f"{folder}/_{name}",
                filesystem=file_system,
            )
            file_system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def stream(self) -> DataFrame:
        """Return a stream of file rows for all existing files and any discovered by later polls."""
        self.look()
        reader = self._spark.readStream.schema(from_arrow_schema(FILE_LISTING_SCHEMA))
        return reader.option("maxFilesPerTrigger", 1).parquet(self._notes)

    def feed(self, query: StreamingQuery) -> None:
        """Poll for new files until the query terminates."""
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            self.look()
