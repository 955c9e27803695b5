"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from openslip.datasets import OPENS, RECEIPTS, Dataset

SCHEMAS = {
    "event_archives": "archive_id long, path string, delivered_at timestamp_ntz, content binary",
    "partner_archives": "archive_id long, path string, delivered_at timestamp_ntz, content binary",
    "csv_files": "file_id long, path string, delivered_at timestamp_ntz, body string",
    "raw_receipts": (
        "id long, date string, brand_id long, trans_amt string, email_address string, headers string,"
        " source_file string, index long"
    ),
    "raw_opens": "id long, receipt_id long, date string, headers string, source_file string, index long",
    "receipt_events": (
        "id long, date timestamp_ntz, brand_id long, trans_amt double, email_address string, headers string,"
        " index long"
    ),
    "open_events": "id long, receipt_id long, date timestamp_ntz, headers string, index long",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stored_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the current receipts and opens written by a previous load. Ids are unique in both tables."""
    return read_table(spark, data_dir, "receipt_events"), read_table(
        spark, data_dir, "open_events"
    )


def read_raw_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw, uncleaned receipts and opens, including all versions and duplicates."""
    return read_table(spark, data_dir, "raw_receipts"), read_table(
        spark, data_dir, "raw_opens"
    )


def read_raw_datasets(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    """Read the raw receipts and opens, keyed by dataset."""
    return dict(zip((RECEIPTS, OPENS), read_raw_events(spark, data_dir), strict=True))
