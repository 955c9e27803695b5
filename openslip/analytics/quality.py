"""Data quality checks and profiling for raw files and loaded tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.analytics.activity import join_opens_to_receipts, with_recipient
from openslip.datasets import FILE_LINEAGE_COLUMNS, OPENS, RECEIPTS, Dataset
from openslip.functions.amounts import extract_amount, signed_amount
from openslip.functions.columns import with_pushdown_barrier, total
from openslip.functions.headers import header_entries, strip_header_values
from openslip.functions.timestamps import BAD, MISSING, seconds_between
from openslip.loading.cleaning import clean_dates, validate_dates
from openslip.loading.raw_load import latest_records
from openslip.operators.frames import union_with_label
from openslip.operators.sequences import PreviousValue, with_window_columns
from openslip.operators.similarity import edit_distance_join
from openslip.operators.skew import find_hot_keys
from openslip.operators.versions import get_first_per_group
from openslip.workspace import Scratch

# A suggested correction must have at least this many times as many receipts as the suspected typo domain.
TYPO_FREQUENCY_RATIO = 20

_AMOUNT_TOLERANCE = 0.00005


def profile_file_quality(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count duplicate rows, null IDs, missing or invalid dates, and values nulled by cleaning per source file."""

    def count_nulled_values(name: str) -> Column:
        if name not in dataset.cleaners:
            return F.lit(None).cast("long")
        return F.count(name) - F.count(dataset.cleaners[name](name))

    return (
        validate_dates(raw_df)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct("index")).alias("repeated_rows"),
            F.count_if(F.isnull("id")).alias("null_ids"),
            F.count_if(F.col("date_status") == MISSING).alias("missing_dates"),
            F.count_if(F.col("date_status") == BAD).alias("bad_dates"),
            count_nulled_values("trans_amt").alias("lost_amounts"),
            count_nulled_values("email_address").alias("lost_addresses"),
        )
    )


def duplicate_count(raw_df: DataFrame) -> DataFrame:
    """Summarise duplicate IDs in one row, counting rows a load would move to history and IDs tied on latest date."""
    per_id = (
        clean_dates(raw_df)
        .groupBy("id", "date")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("versions"),
            F.max_by("count", "date").alias("newest_versions"),
        )
    )
    superseded = total("versions") - F.count("*")
    return per_id.agg(
        total("versions").alias("row_count"),
        F.count("*").alias("id_count"),
        superseded.alias("superseded"),
        (superseded > 0).alias("has_duplicates"),
        F.count_if(F.col("versions") > 1).alias("repeated_ids"),
        F.coalesce(F.max("versions"), F.lit(0)).alias("max_versions"),
        F.count_if(F.col("newest_versions") > 1).alias("tied_ids"),
    )


def amount_loss_by_brand(raw_receipts: DataFrame) -> DataFrame:
    """Reconcile the loaded amounts of current receipts against their signed source amounts, per brand."""
    current = latest_records(
        raw_receipts.select(
            "id", "date", "brand_id", "trans_amt", *FILE_LINEAGE_COLUMNS
        )
    )
    loaded, signed = F.col("loaded"), F.col("signed")
    return (
        current.withColumns(
            {
                "loaded": extract_amount("trans_amt"),
                "signed": signed_amount("trans_amt"),
            }
        )
        .groupBy("brand_id")
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(signed.isNotNull() & loaded.isNull()).alias("dropped"),
            F.count_if(F.abs(loaded - signed) > _AMOUNT_TOLERANCE).alias("altered"),
            total(loaded).alias("loaded_total"),
            total(signed).alias("signed_total"),
        )
    )


def header_key_profile(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per header key and value type.

    Rows with no header keys are counted under a null key as ``missing``, ``empty`` or ``invalid``.
    """
    no_keys_reason = (
        F.when(F.isnull("headers"), "missing")
        .when(F.isnull("entries"), "invalid")
        .otherwise("empty")
    )
    return (
        events.groupBy(*by, strip_header_values("headers").alias("headers"))
        .count()
        .withColumn("entries", with_pushdown_barrier(header_entries("headers")))
        .select(
            *by, "count", no_keys_reason.alias("no_keys"), F.inline_outer("entries")
        )
        .groupBy(
            *by,
            F.col("key").alias("header_key"),
            F.coalesce("kind", "no_keys").alias("kind"),
        )
        .agg(F.sum("count").alias("row_count"))
    )


def audit_tables(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Count the rows failing each data quality check. These can distort metrics or silently cause empty results."""
    receipt_checks = _null_checks(
        "id", "date", "brand_id", "trans_amt", "email_address"
    )
    open_checks = _null_checks("id", "date", "receipt_id") | {
        "unknown_receipt": F.isnotnull("receipt_id") & F.isnull("is_known"),
        "before_receipt": F.col("date") < F.col("sent_at"),
    }
    lookup = receipts.select("id", "date", F.lit(True).alias("is_known"))
    joined = join_opens_to_receipts(lookup, opens, "left").withColumnsRenamed(
        {"open_id": "id", "opened_at": "date"}
    )
    return union_with_label(
        "table_name",
        {
            RECEIPTS.name: _run_checks(receipts, receipt_checks),
            OPENS.name: _run_checks(joined, open_checks),
        },
    )


def _null_checks(*columns: str) -> dict[str, Column]:
    return {f"null_{name}": F.isnull(name) for name in columns}


def _run_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    return (
        df.agg(
            F.count("*").alias("total_rows"),
            *[F.count_if(failed).alias(name) for name, failed in checks.items()],
        )
        .unpivot("total_rows", None, "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
        .withColumn("failed_share", F.try_divide("failed_rows", "total_rows"))
    )


def find_duplicate_sends(
    receipts: DataFrame, within_seconds: int = 86_400
) -> DataFrame:
    """Find receipts sent within ``within_seconds`` of a previous one with the same recipient, brand and amount.

    Loads deduplicate by ID, so they miss these duplicates. Each row includes the ID of the preceding receipt.
    """
    dedup_keys = ["recipient", "brand_id", "trans_amt"]

    def prepare_sends(df: DataFrame) -> DataFrame:
        return (
            with_recipient(df)
            .select("id", "date", *dedup_keys)
            .dropna()
            .withColumn("send", F.struct("id", "date"))
        )

    hot_keys = find_hot_keys(receipts, dedup_keys, prepare_sends)
    lagged = with_window_columns(
        prepare_sends(receipts),
        dedup_keys,
        ["date", "id"],
        {"previous": PreviousValue("send")},
        hot_keys,
    )
    gap = seconds_between("previous.date", "date")
    return lagged.where(gap <= within_seconds).select(
        "id",
        "date",
        *dedup_keys,
        F.col("previous.id").alias("previous_id"),
        gap.cast("double").alias("gap_seconds"),
    )


def find_domain_typos(receipts: DataFrame) -> DataFrame:
    """Find rare domains within edit distance 2 of a much more frequent one, and suggest the best correction."""
    domain_counts = Scratch(receipts.sparkSession, "domains").keep(
        with_recipient(receipts)
        .dropna(subset="recipient")
        .groupBy("domain")
        .agg(F.count("*").alias("receipts"))
    )
    suggestions = domain_counts.where(F.col("receipts") >= TYPO_FREQUENCY_RATIO).toDF(
        "suggestion", "suggestion_receipts"
    )
    meets_frequency_ratio = F.col(
        "suggestion_receipts"
    ) >= TYPO_FREQUENCY_RATIO * F.col("receipts")
    candidates = edit_distance_join(
        domain_counts, "domain", suggestions, "suggestion", meets_frequency_ratio
    )
    sort_key = F.struct("distance", -F.col("suggestion_receipts"), "suggestion")
    return get_first_per_group(candidates, ["domain"], sort_key)
