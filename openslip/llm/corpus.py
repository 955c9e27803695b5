"""Corpus table schemas and helpers shared by all document operators."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from openslip.llm.words import split_by_weight
from openslip.session import preferring
from openslip.workspace import Scratch

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# Approximate amount of text a task processes at a time. Longer texts are never split, so a block can exceed this.
BLOCK_BYTES = 2**20
_MIN_BYTES_PER_ROW = 256


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``row_key`` as ``key`` and a non-null ``text``."""
    return docs_df.select(row_key().alias("key"), text_or_empty().alias("text"))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold held out from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Spark would otherwise recompute it per element in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


class Workspace(Scratch):
    """A scratch directory that cleans up shuffle files right after each write, since they are never read again."""

    def keep(self, df: DataFrame) -> DataFrame:
        with preferring(
            df.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return super().keep(df)


def blocks(
    batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks of about ``size`` bytes of ``text``."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _MIN_BYTES_PER_ROW
        )
        for start, end in split_by_weight(row_sizes, size):
            yield batch.slice(start, end - start)


def map_blocks(
    df: DataFrame,
    block_fn: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``block_fn`` to each block of rows. It must return the columns of ``schema``, with any number of rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size):
            columns = block_fn(block)
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def map_texts(
    df: DataFrame,
    text_fn: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns of ``schema``, computed by the vectorized ``text_fn``."""
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in df.dtypes if name != "text"
    ]

    def process_block(block: pa.RecordBatch) -> dict[str, Any]:
        return {
            **dict(zip(block.schema.names, block.columns, strict=True)),
            **text_fn(block["text"]),
        }

    return map_blocks(df, process_block, ", ".join([*passthrough_fields, schema]), size)


def filter_texts(docs_df: DataFrame, predicate: Callable[[pa.Array], Any]) -> DataFrame:
    """Return the full rows whose text satisfies ``predicate``. Filtering per partition avoids a join and a shuffle."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.filter(predicate(block["text"].fill_null("")))

    renamed_df = docs_df.toDF(
        *(
            name if name == "text" else f"other_{i}"
            for i, name in enumerate(docs_df.columns)
        )
    )
    return renamed_df.mapInArrow(filter_partition, renamed_df.schema).toDF(
        *docs_df.columns
    )
