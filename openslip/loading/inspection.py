"""Inspection of deliveries without loading them: raw records, column types, header drift and duplicates.

Inspection skips only the unreadable member, whereas a load rejects the entire archive.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.datasets import ARCHIVE_LINEAGE_COLUMNS, DATASETS, KNOWN_COLUMNS
from openslip.errors import DeliveryError
from openslip.operators.joins import salted_join
from openslip.session import run_concurrently
from openslip.sinks.namespace import Namespace
from openslip.sinks.store import TableStore
from openslip.sources.archives import read_member_blocks, read_member_digests
from openslip.sources.csv_blocks import (
    extract_field_values,
    malformed_records,
    extract_valid_records,
)
from openslip.sources.csv_files import read_csv_folder
from openslip.sources.inference import (
    column_types,
    assign_unique_column_names,
    build_table_schemas,
    try_cast_value,
    classify_values,
)
from openslip.workspace import Scratch

UNREADABLE_MEMBERS_TABLE = "unreadable_members"
MALFORMED_RECORDS_TABLE = "malformed_records"
COLUMN_PROFILES_TABLE = "column_profiles"


def scan_records(archives: DataFrame, store: TableStore) -> DataFrame:
    """Return the records of all readable members as strings, with their dataset and lineage.

    Unreadable archives and members are written to ``unreadable_members``. Raises ``DeliveryError``
    if either dataset has no members.
    """
    blocks = Scratch(store.spark, "blocks").keep(read_member_blocks(archives))
    read_errors = blocks.where(F.isnotnull("fault")).select(
        "archive_id", "member_no", "member", "fault"
    )
    run_concurrently(
        store.spark,
        partial(require_both_datasets, blocks),
        partial(store.replace, UNREADABLE_MEMBERS_TABLE, read_errors),
    )
    records = extract_valid_records(blocks, KNOWN_COLUMNS)
    return records.select("dataset", "archive_id", "member_no", "index", *KNOWN_COLUMNS)


def scan_folder(path: str, columns: Sequence[str], store: TableStore) -> DataFrame:
    """Return the records in a folder of CSV files as strings. Malformed records go to ``malformed_records``."""
    blocks = Scratch(store.spark, "blocks").keep(read_csv_folder(store.spark, path))
    quarantine_malformed(blocks, store)
    return extract_valid_records(blocks, columns)


def quarantine_malformed(blocks: DataFrame, store: TableStore) -> None:
    """Overwrite ``malformed_records``. Headers and fields are serialized as JSON so any database can store them."""
    json_columns = {name: F.to_json(name) for name in ("header", "fields")}
    store.replace(
        MALFORMED_RECORDS_TABLE, malformed_records(blocks).withColumns(json_columns)
    )


def require_both_datasets(blocks: DataFrame) -> None:
    """Raise ``DeliveryError`` unless the blocks include at least one file for each dataset."""
    found_datasets = {
        row.dataset for row in blocks.select("dataset").distinct().collect()
    }
    for dataset in DATASETS:
        if dataset.name not in found_datasets:
            raise DeliveryError(
                f"There is no file to read whose path contains both '{dataset.name}' and '.csv'."
            )


def store_typed_datasets(archives: DataFrame, namespace: Namespace) -> DataFrame:
    """Write each dataset to ``typed_<dataset>``, casting every column found in any header to its inferred type.

    Amounts remain strings because their formatting is significant. Also writes and returns a profile of each
    column: its type, value count, null count and sum.
    """
    column_names = F.array_distinct("header")
    with Scratch(namespace.spark, "blocks") as scratch:
        blocks = scratch.keep(read_member_blocks(archives))
        profiles = namespace.replace(
            COLUMN_PROFILES_TABLE,
            _profile_columns(blocks, extract_field_values(blocks, column_names)),
        )
        schemas = build_table_schemas(profiles.withColumnRenamed("column_name", "name"))

        def write_typed_table(name: str) -> None:
            records = extract_valid_records(
                blocks.where(F.col("dataset") == name), (), column_names
            )
            cast_exprs = [
                column.sql()
                for column in assign_unique_column_names(
                    schemas.get(name, {}), (*ARCHIVE_LINEAGE_COLUMNS, "further")
                )
            ]
            namespace.replace(
                f"typed_{name}",
                records.select(*ARCHIVE_LINEAGE_COLUMNS, "further"),
                [*ARCHIVE_LINEAGE_COLUMNS, *cast_exprs],
            )

        run_concurrently(
            namespace.spark,
            *[partial(write_typed_table, dataset.name) for dataset in DATASETS],
        )
    return profiles


def _profile_columns(blocks: DataFrame, fields: DataFrame) -> DataFrame:
    classified_values = classify_values(fields, text_columns=["trans_amt"])
    sum_exprs = {
        "bigint": F.sum(try_cast_value("bigint").cast("decimal(38,0)")),
        "double": F.sum(try_cast_value("double")),
        "boolean": F.count_if(try_cast_value("boolean")),
    }
    column_stats = column_types(
        classified_values,
        F.count("value").alias("value_count"),
        *[sum_exprs[dtype].alias(dtype) for dtype in sum_exprs],
    )
    record_counts = blocks.groupBy("dataset").agg(
        F.sum(F.array_size("records")).alias("records")
    )
    value_sum = F.coalesce(
        *[
            F.when(F.col("data_type") == dtype, F.col(dtype).cast("double"))
            for dtype in sum_exprs
        ]
    )
    return column_stats.join(record_counts, "dataset").select(
        "dataset",
        F.col("name").alias("column_name"),
        "data_type",
        "value_count",
        (F.col("records") - F.col("value_count")).alias("null_count"),
        value_sum.alias("value_sum"),
    )


def detect_header_drift(archives: DataFrame) -> DataFrame:
    """Summarize each distinct header per dataset: counts, delivery times, and columns seen only in other headers."""
    per_archive = (
        read_member_blocks(archives)
        .where(F.isnotnull("header"))
        .groupBy("archive_id", "dataset", F.col("header").alias("names"))
        .agg(
            F.count_if(F.col("first_index") == 0).alias("members"),
            F.sum(F.size("records")).alias("records"),
        )
    )
    header_stats = Scratch(archives.sparkSession, "layouts").keep(
        per_archive.join(archives.select("archive_id", "delivered_at"), "archive_id")
        .groupBy("dataset", F.array_join("names", ",").alias("header"))
        .agg(
            F.sum("members").alias("member_count"),
            F.sum("records").alias("record_count"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
            F.min("names").alias("names"),
        )
    )
    columns_by_dataset = header_stats.select(
        "dataset", F.explode("names").alias("name")
    ).groupBy("dataset")
    return (
        header_stats.join(
            columns_by_dataset.agg(F.sort_array(F.collect_set("name")).alias("known")),
            "dataset",
        )
        .withColumn(
            "absent_columns", F.array_join(F.array_except("known", "names"), ",")
        )
        .drop("known", "names")
    )


def find_redelivered_members(archives: DataFrame) -> DataFrame:
    """Find duplicate members by the digest of their uncompressed content, pairing each with its first occurrence."""
    members = Scratch(archives.sparkSession, "digests").keep(
        read_member_digests(archives)
    )
    first_occurrences = (
        members.join(archives.select("archive_id", "delivered_at"), "archive_id")
        .groupBy("digest")
        .agg(
            F.min(F.struct("delivered_at", "archive_id", "member_no")).alias("first"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "digest",
            "first.archive_id AS first_archive_id",
            "first.member_no AS first_member_no",
        )
    )
    return (
        salted_join(
            members,
            first_occurrences,
            ["digest"],
            spread_by=["archive_id", "member_no"],
        )
        .where("archive_id != first_archive_id OR member_no != first_member_no")
        .drop("digest", "archive_path")
    )
