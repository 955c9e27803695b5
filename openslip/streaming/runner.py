"""Helpers for starting streaming jobs and reading Parquet directories as streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from openslip.sinks.namespace import Namespace

MAX_BATCH_BYTES = 256 * 1024**3


def start_job(
    stream_df: DataFrame,
    namespace: Namespace,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes all available data and
    stops. The checkpoint is stored in the namespace's directory, so it is kept, moved or dropped with the tables.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(f"{namespace.name}_{job}")
        .option("checkpointLocation", f"{namespace.location}/_checkpoints/{job}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def watch_table(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving in a directory or its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    return reader.parquet(source_dir)
