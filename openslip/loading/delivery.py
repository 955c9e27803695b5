"""Extraction and validation of the archives in a delivery."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.datasets import (
    ARCHIVE_COLUMNS,
    ARCHIVE_LINEAGE_COLUMNS,
    DATASETS,
    KNOWN_COLUMNS,
    OPENS,
    RECEIPTS,
    Dataset,
    declared_columns,
)
from openslip.functions.timestamps import BAD, OK
from openslip.loading.cleaning import BAD_DATE, validate_dates
from openslip.models.date_formats import validate_dates_by_file
from openslip.operators.joins import anti_join_keys
from openslip.sinks.store import TableStore
from openslip.sources.archives import NOT_ZIP, read_member_blocks, with_archive_path
from openslip.sources.csv_blocks import extract_records
from openslip.sources.inference import assign_unique_column_names
from openslip.workspace import Scratch

VERDICTS_TABLE = "archive_verdicts"
REJECTED_ARCHIVES_TABLE = "refused_archives"
DATE_FORMATS_TABLE = "member_date_formats"

MISSING_DATASET = "missing_dataset"
BAD_MEMBER = "bad_member"

_MEMBER_KEYS = (*ARCHIVE_COLUMNS, "member_no", "dataset")


@dataclass(frozen=True)
class Delivery:
    """A set of unpacked and validated archives. Any validation error rejects the entire archive.

    ``records`` holds the rows of all archives, and ``accepted`` those of valid archives. Both include placeholder
    rows with a null ``index`` for archives and for members without records. ``bad_date`` keeps the unparsed string.
    """

    records: DataFrame
    accepted: DataFrame
    refused: DataFrame
    scratch: Scratch

    def versions(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's cleaned, accepted records with their lineage and extra columns (``further``)."""
        records = self.accepted.where(
            (F.col("dataset") == dataset.name)
            & F.isnotnull("index")
            & F.isnull("bad_date")
        )
        return dataset.clean_values(
            records.select(
                "index", *dataset.columns, *ARCHIVE_COLUMNS, "member_no", "further"
            )
        )

    def rejects(self, dataset: Dataset) -> DataFrame:
        """Return raw records from accepted archives whose date is unparseable even with format inference."""
        records = self.accepted.where(
            (F.col("dataset") == dataset.name) & F.isnotnull("bad_date")
        )
        raw = records.withColumns(
            {"date": F.col("bad_date"), "further": F.to_json("further")}
        )
        return raw.select(
            *ARCHIVE_LINEAGE_COLUMNS,
            *dataset.columns,
            "further",
            F.lit(BAD_DATE).alias("reason"),
        )

    def date_formats(self) -> DataFrame:
        """Return each member's most common ``date_format`` and its record count. Requires ``guess_dates``."""
        format_counts = (
            self.accepted.dropna(subset=["date", "date_format"])
            .groupBy(*_MEMBER_KEYS, "date_format")
            .count()
        )
        most_common = F.max(
            F.struct(F.col("count").alias("records"), "date_format")
        ).alias("commonest")
        return (
            format_counts.groupBy(*_MEMBER_KEYS)
            .agg(most_common)
            .select(*_MEMBER_KEYS, "commonest.date_format", "commonest.records")
        )

    def further_fields(self) -> DataFrame:
        """Explode the undeclared columns of accepted archives into ``dataset``, ``name`` and ``value`` rows."""
        members = self.accepted.where(F.isnotnull("dataset"))
        return members.select(
            "dataset", F.explode_outer("further").alias("name", "value")
        )

    def ids(self, dataset: Dataset) -> DataFrame:
        """Return the ``id`` of every record in a dataset, accepted or not. These are cheap to read."""
        return self.records.where(
            (F.col("dataset") == dataset.name) & F.isnotnull("index")
        ).select("id")


@contextmanager
def unpacked(
    archives: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    guess_dates: bool = False,
) -> Iterator[Delivery]:
    """Unpack archives once and materialize them in shared scratch space for the duration of the context.

    Validation covers all records, but only those of the given datasets are kept. With ``guess_dates``,
    each member's date format is inferred from its own values, and bad dates do not reject the archive.
    """
    is_requested = F.col("dataset").isin([dataset.name for dataset in datasets])
    extra_columns = F.array_except("header", declared_columns("dataset"))
    with Scratch(archives.sparkSession, "delivery") as scratch:
        raw = _read_records(archives, extra_columns)
        validated = (
            validate_dates_by_file(raw, _MEMBER_KEYS, scratch)
            if guess_dates
            else validate_dates(raw)
        )
        records = scratch.keep(
            _with_validation_results(validated, not guess_dates).where(
                is_requested | _affects_verdict()
            )
        )
        rejected = scratch.keep(_get_rejected_archives(_build_verdicts(records)))
        yield Delivery(
            records,
            exclude_archives(records, with_archive_path(rejected)),
            rejected,
            scratch,
        )


def exclude_archives(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against the ``excluded`` archives, which must be distinct."""
    rows, excluded = (
        df.withColumn("_archive", F.xxhash64(*ARCHIVE_COLUMNS))
        for df in (rows, excluded)
    )
    salt_columns = [name for name in ARCHIVE_LINEAGE_COLUMNS if name in rows.columns]
    return anti_join_keys(rows, excluded, "_archive", salt_columns).drop("_archive")


def extra_column_exprs(dataset: Dataset, extra_types: dict[str, str]) -> list[str]:
    """Build SQL expressions that cast a dataset's undeclared columns to the given types, with unique aliases."""
    reserved = (*ARCHIVE_LINEAGE_COLUMNS, *dataset.columns, "further", "row_num")
    return [
        column.sql() for column in assign_unique_column_names(extra_types, reserved)
    ]


def validate_archives(archives: DataFrame, store: TableStore) -> DataFrame:
    """Write and return a validation verdict for each archive, and write rejected archives to a separate table.

    ``status`` is the first match among not_zip, missing_dataset, bad_member, bad_date and ok.
    ``detail`` identifies the first invalid member or date. Row counts are set only if all records were readable.
    """
    verdicts = store.replace(
        VERDICTS_TABLE,
        _build_verdicts(
            _with_validation_results(validate_dates(_read_records(archives)))
        ),
    )
    store.replace(REJECTED_ARCHIVES_TABLE, _get_rejected_archives(verdicts))
    return verdicts


def _read_records(
    archives: DataFrame, extra_columns: Column | None = None
) -> DataFrame:
    blocks = read_member_blocks(archives, whole=False).withColumns(
        {
            "block_start": F.col("first_index"),
            "block_records": F.zeroifnull(F.array_size("records")),
        }
    )
    return extract_records(blocks, KNOWN_COLUMNS, extra_columns)


def _with_validation_results(
    validated: DataFrame, require_valid_dates: bool = True
) -> DataFrame:
    """Apply parsed dates and add validation error columns. Only a block's first row keeps its record count."""
    bad_date = F.when(F.col("date_status") == BAD, F.col("date"))
    result_columns = {
        "date": F.col("parsed_date"),
        "bad_date": bad_date,
        "member_fault": F.when(
            F.isnotnull("fault"), F.concat("member", F.lit(": "), "fault")
        ),
        "date_fault": F.when(
            F.lit(require_valid_dates), F.concat("member", F.lit(": "), bad_date)
        ),
        "block_records": F.when(F.col("index") > F.col("block_start"), None).otherwise(
            F.col("block_records")
        ),
    }
    return validated.withColumns(result_columns).drop(
        "parsed_date", "date_status", "member", "block_start"
    )


def _affects_verdict() -> Column:
    return F.isnotnull("block_records") | F.isnotnull("date_fault")


def _build_verdicts(records: DataFrame) -> DataFrame:
    relevant_records = records.where(_affects_verdict())
    # A row count is null if the archive has no members for that dataset, and 0 if they are all empty.
    archive_stats = relevant_records.groupBy(
        "archive_id", F.col("archive_path").alias("path")
    ).agg(
        F.some(F.col("fault") == NOT_ZIP).alias("not_zip"),
        F.sum(F.when(F.col("dataset") == RECEIPTS.name, F.col("block_records"))).alias(
            "receipt_rows"
        ),
        F.sum(F.when(F.col("dataset") == OPENS.name, F.col("block_records"))).alias(
            "open_rows"
        ),
        F.min("member_fault").alias("member_fault"),
        F.min("date_fault").alias("date_fault"),
    )
    status = (
        F.when(F.col("not_zip"), NOT_ZIP)
        .when(F.isnull("receipt_rows") | F.isnull("open_rows"), MISSING_DATASET)
        .when(F.isnotnull("member_fault"), BAD_MEMBER)
        .when(F.isnotnull("date_fault"), BAD_DATE)
        .otherwise(OK)
    )
    return archive_stats.select(
        "archive_id",
        status.alias("status"),
        *[
            F.when(status.isin(OK, BAD_DATE), F.col(name)).alias(name)
            for name in ("receipt_rows", "open_rows")
        ],
        F.coalesce("member_fault", "date_fault").alias("detail"),
        "path",
    )


def _get_rejected_archives(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("status") != OK).select(
        "archive_id", "status", "detail", "path"
    )
