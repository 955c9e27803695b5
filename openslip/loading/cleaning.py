"""Date parsing and validation for raw records, including selecting invalid records for quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.functions.columns import with_pushdown_barrier
from openslip.functions.timestamps import BAD, parse_timestamp, timestamp_status

BAD_DATE = "bad_date"


def validate_dates(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``parsed_date`` and ``date_status`` (ok, missing or bad), keeping the raw ``date`` string.

    In strict mode, an unparseable date fails the job with an error that includes the value.
    """
    parsed_date = parse_timestamp("date")
    if strict:
        parse_error = F.raise_error(F.format_string("Unreadable date: '%s'", "date"))
        parsed_date = F.coalesce(parsed_date, F.when(F.trim("date") != "", parse_error))
    return records.withColumn(
        "parsed_date", with_pushdown_barrier(parsed_date)
    ).withColumn("date_status", timestamp_status("date", "parsed_date"))


def drop_bad_dates(validated: DataFrame) -> DataFrame:
    """Drop records flagged with a bad date and replace the ``date`` string with the parsed timestamp."""
    valid_records = validated.where(F.col("date_status") != BAD)
    return valid_records.withColumn("date", F.col("parsed_date")).drop(
        "parsed_date", "date_status"
    )


def bad_dates(validated: DataFrame) -> DataFrame:
    """Return records flagged with a bad date for quarantine, with their raw values and a ``reason``."""
    invalid_records = validated.where(F.col("date_status") == BAD)
    return invalid_records.drop("parsed_date", "date_status").withColumn(
        "reason", F.lit(BAD_DATE)
    )


def clean_dates(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``date`` as a timestamp. Records with a bad date are dropped, or fail the job in strict mode."""
    return drop_bad_dates(validate_dates(records, strict))
