"""Jobs that read and inspect delivered archives and CSV files."""

from pyspark.sql import DataFrame, SparkSession

from openslip.loading import inspection
from openslip.sinks.files import export_csv_files
from openslip.sinks.namespace import Namespace
from openslip.sources.archives import list_members
from openslip.sources.tables import read_table
from openslip.workspace import Scratch


def scan_member_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive member and whether its path matches the receipts or opens dataset.

    Only archive metadata is read, so directories and corrupt members are also listed, with their declared
    sizes. A path matches if it contains both the dataset name and ``.csv`` (case-sensitive).
    """
    return list_members(read_table(spark, data_dir, "event_archives"))


def scan_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all zipped CSV records as strings with their positions, mapping columns by each file's header.

    Values are not cleaned, but missing fields and tokens such as ``NA`` become null. A member with any error
    yields no records and is listed in ``unreadable_members``. The job fails if a dataset has no members.
    """
    return inspection.scan_records(
        read_table(spark, data_dir, "event_archives"), Namespace.fresh(spark, "scan")
    )


def scan_csv_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all columns of both datasets with inferred types, and return a profile of each column.

    A column's type must fit its values in every file, so the schema does not depend on partitioning.
    Amounts remain strings. ``value_sum`` is the sum for numeric columns and the true count for booleans.
    """
    namespace = Namespace.configured(spark, "typed")
    return inspection.store_typed_datasets(
        read_table(spark, data_dir, "event_archives"), namespace
    )


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage standalone CSV files in a directory and read them as one table, quarantining malformed records.

    Columns are mapped by each file's header. A record with too many fields or a line with an improperly
    closed quote is excluded without affecting the rest of the file.
    """
    columns = (
        "id",
        "receipt_id",
        "date",
        "brand_id",
        "trans_amt",
        "email_address",
        "memo",
    )
    with Scratch(spark, "landing") as scratch:
        landing_dir = scratch.new_path()
        export_csv_files(read_table(spark, data_dir, "csv_files"), landing_dir)
        records = inspection.scan_folder(
            landing_dir, columns, Namespace.fresh(spark, "loose")
        )
    return records.select("dataset", "file_id", *columns)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's CSV header layouts, when they were seen and which columns they are missing.

    Layouts are order- and case-sensitive. A column is missing if any other readable file in the dataset
    has it. A new layout is often the first sign that an upstream export has changed.
    """
    return inspection.detect_header_drift(read_table(spark, data_dir, "event_archives"))


def redelivered_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV files that duplicate an earlier delivery, regardless of archive or file name.

    Files are duplicates if their decompressed bytes match. Each duplicate is listed with its original: the
    copy that landed first, with ties broken by lowest archive and member number.
    """
    return inspection.find_redelivered_members(
        read_table(spark, data_dir, "event_archives")
    )
