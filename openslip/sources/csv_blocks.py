"""Parse CSV text into blocks of records and map fields to columns using each file's own header.

Spark's CSV reader cannot read inside a ZIP, and maps columns by position across all files in a read. Python tasks
therefore split the text into records and fields, one block at a time, and Spark does the rest.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openslip.settings import get_int_setting
from openslip.sources.csv_records import iter_raw_records, split_fields

BLOCK_COLUMNS = (
    "fault string, header array<string>, first_index long, records array<array<string>>"
)

DEFAULT_LARGE_CSV_BYTES = 16 * 1024**2

INVALID_UTF8 = "invalid_utf8"
NO_HEADER = "no_header"
SURPLUS_FIELDS = "surplus_fields"
UNCLOSED_QUOTE = "unclosed_quote"

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A")

_BLOCK_RECORDS = 1000


class Unreadable(Exception):
    """Raised when an entire file must be rejected. The message is the fault code."""


def get_large_csv_threshold(spark: SparkSession) -> int:
    """Return the size in bytes above which a file is streamed instead of buffered, and its blocks repartitioned."""
    return get_int_setting(spark, "largeCsvBytes", DEFAULT_LARGE_CSV_BYTES, at_least=0)


def parse_blocks(stream: BinaryIO) -> Iterator[dict]:
    """Parse one UTF-8 file into blocks. Malformed records go into separate blocks, tagged with a fault code."""
    raw_records = iter_raw_records(stream)
    first_index = 0
    try:
        header_text, quotes_closed = next(raw_records, (None, False))
        if not quotes_closed:
            raise Unreadable(NO_HEADER if header_text is None else UNCLOSED_QUOTE)
        [header] = split_fields([header_text])
        for fault, records in _batch_records(raw_records, len(header)):
            yield {
                "fault": fault,
                "header": header,
                "first_index": first_index,
                "records": records,
            }
            first_index += len(records)
    except UnicodeDecodeError as error:
        raise Unreadable(INVALID_UTF8) from error
    if first_index == 0:
        yield {"fault": None, "header": header, "first_index": 0, "records": []}


def _batch_records(
    raw_records: Iterator[tuple[str, bool]], width: int
) -> Iterator[tuple[str | None, list[list[str]]]]:
    """Group consecutive data records into bounded batches that share a fault code (None if valid)."""
    for quotes_closed, quote_group in groupby(raw_records, itemgetter(1)):
        for batch in batched(
            map(itemgetter(0), quote_group), _BLOCK_RECORDS if quotes_closed else 1
        ):
            records = split_fields(batch)
            if not quotes_closed:
                yield UNCLOSED_QUOTE, records
            elif max(map(len, records)) <= width:
                yield None, records
            else:
                for has_surplus_fields, width_group in groupby(
                    records, lambda fields: len(fields) > width
                ):
                    yield SURPLUS_FIELDS if has_surplus_fields else None, list(
                        width_group
                    )


def read_blocks_all_or_nothing(
    read_blocks: Callable[[], Iterator[dict]], is_large: bool
) -> Iterator[dict]:
    """Return all blocks of a file, or only its fault code if it is unreadable.

    A large file is read twice, the first time for validation, so that memory use does not grow with file size.
    """
    try:
        if not is_large:
            return iter(list(read_blocks()))
        deque(read_blocks(), maxlen=0)
        return read_blocks()
    except Unreadable as error:
        return iter([{"fault": str(error)}])


def read_blocks_until_error(
    read_blocks: Callable[[], Iterator[dict]],
) -> Iterator[dict]:
    """Yield a file's blocks up to the first read error, followed by that error's fault code, if any."""
    try:
        yield from read_blocks()
    except Unreadable as error:
        yield {"fault": str(error)}


def extract_records(
    blocks_df: DataFrame, columns: Sequence[str], further: Column | None = None
) -> DataFrame:
    """Explode blocks into one row per record, with its zero-based ``index`` in the file and ``columns`` as strings.

    Missing fields and null tokens become null; duplicate header names resolve to the first occurrence. Columns listed
    in the ``further`` array are collected into a map column of the same name. A block without records produces one row
    with a null ``index``, so that faults and header-only files are preserved.
    """
    passthrough_cols = [
        name
        for name in blocks_df.columns
        if name not in ("header", "first_index", "records")
    ]
    position_cols = {f"_at_{i}": _place(name) for i, name in enumerate(columns)}
    records = F.col("records")
    fields = F.col("_record")
    extra_cols = []
    if further is not None:
        blocks_df = _with_extra_field_maps(blocks_df, further)
        records = F.arrays_zip("records", "_maps")
        fields = F.col("_record.records")
        extra_cols = [F.coalesce("_record._maps", "_blank_map").alias("further")]
    value_cols = [
        _get_field(F.col("_fields"), F.col(position_col)).alias(name)
        for position_col, name in zip(position_cols, columns, strict=True)
    ]
    return (
        blocks_df.withColumns(position_cols)
        .select("*", F.posexplode_outer(records).alias("_offset", "_record"))
        .withColumn("_fields", fields)
        .select(
            *passthrough_cols,
            (F.col("first_index") + F.col("_offset")).alias("index"),
            *value_cols,
            *extra_cols,
        )
    )


def _with_extra_field_maps(blocks_df: DataFrame, names: Column) -> DataFrame:
    """Add ``_maps``, with one map of the named fields per record, and ``_blank_map``, which maps each name to null.

    Higher-order array functions do not support codegen. Applying them per block preserves codegen for all later steps.
    """

    def to_field_map(fields: Column) -> Column:
        return F.map_from_arrays(
            "_names", F.transform("_places", lambda place: _get_field(fields, place))
        )

    field_maps = F.when(
        F.size("_names") > 0, F.transform("records", to_field_map)
    ).otherwise(F.array())
    return blocks_df.withColumns(
        {"_names": names, "_places": F.transform(names, _place)}
    ).withColumns(
        {
            "_maps": field_maps,
            "_blank_map": to_field_map(F.array().cast("array<string>")),
        }
    )


def extract_valid_records(
    blocks_df: DataFrame, columns: Sequence[str], further: Column | None = None
) -> DataFrame:
    """Return the valid records, with their ``index`` and ``columns`` as strings."""
    return extract_records(
        blocks_df.where(F.isnull("fault") & (F.size("records") > 0)).drop("fault"),
        columns,
        further,
    )


def malformed_records(blocks_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their ``reason``, ``index``, ``header`` and ``fields``.

    An unreadable file produces one row with null ``fields``. An empty file produces no rows.
    """
    return (
        blocks_df.where(F.col("fault") != NO_HEADER)
        .select("*", F.posexplode_outer("records").alias("_offset", "fields"))
        .withColumn("first_index", F.col("first_index") + F.col("_offset"))
        .drop("records", "_offset")
        .withColumnsRenamed({"fault": "reason", "first_index": "index"})
    )


def extract_field_values(blocks_df: DataFrame, names: Column) -> DataFrame:
    """Unpivot the columns listed in the ``names`` array into ``dataset``, ``name`` and ``value`` rows.

    A header-only file still produces one row per column, with a null value.
    """
    return (
        blocks_df.withColumn("name", F.explode(names))
        .withColumn("_at", _place(F.col("name")))
        .withColumn("_fields", F.explode_outer("records"))
        .select(
            "dataset", "name", _get_field(F.col("_fields"), F.col("_at")).alias("value")
        )
    )


def _place(header_name: Column | str) -> Column:
    return F.array_position("header", header_name).cast("int") - 1


def _get_field(fields: Column, place: Column) -> Column:
    value = F.get(fields, place)
    return F.when(~value.isin(*NULL_TOKENS), value)
