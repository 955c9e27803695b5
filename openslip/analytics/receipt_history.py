"""Receipt change history, built from all raw versions of each receipt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.datasets import FILE_LINEAGE_COLUMNS, RECEIPTS
from openslip.loading.cleaning import clean_dates
from openslip.loading.raw_load import latest_records
from openslip.operators.sequences import (
    NextValue,
    Position,
    PreviousValue,
    as_of_join,
    with_window_columns,
)
from openslip.operators.skew import find_hot_keys
from openslip.operators.versions import get_first_per_group

_CHANGE_FLAGS = {
    "brand_id": "brand_changed",
    "trans_amt": "amount_changed",
    "email_address": "address_changed",
}


def get_receipt_versions(raw_receipts: DataFrame, *columns: str) -> DataFrame:
    """Clean and deduplicate receipts by ID and date, keeping the first delivered. Rows missing either are dropped."""
    valid_rows = clean_dates(
        raw_receipts.select("id", "date", *columns, *FILE_LINEAGE_COLUMNS)
    ).dropna(subset=["id", "date"])
    return RECEIPTS.clean_values(
        get_first_per_group(
            valid_rows, ["id", "date"], F.struct(*FILE_LINEAGE_COLUMNS)
        ).drop(*FILE_LINEAGE_COLUMNS)
    )


def build_version_intervals(raw_receipts: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for receipt versions. ``valid_to`` is null for the current version."""
    versions = get_receipt_versions(raw_receipts, *_CHANGE_FLAGS)
    window_columns = {"earlier_versions": Position(), "valid_to": NextValue("date")}
    return with_window_columns(
        versions, ["id"], ["date"], window_columns, find_hot_keys(raw_receipts, ["id"])
    ).selectExpr(
        "id",
        "earlier_versions + 1 AS version_no",
        "date AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *_CHANGE_FLAGS,
    )


def find_corrections(raw_receipts: DataFrame) -> DataFrame:
    """Return versions whose brand, amount or address differs from the previous version."""
    versions = get_receipt_versions(raw_receipts, *_CHANGE_FLAGS).select(
        "id", "date", F.struct("date", *_CHANGE_FLAGS).alias("new")
    )
    lagged = with_window_columns(
        versions,
        ["id"],
        ["date"],
        {"old": PreviousValue("new")},
        find_hot_keys(raw_receipts, ["id"]),
    )
    return (
        lagged.where(F.isnotnull("old"))
        .selectExpr(
            "id",
            "new.date AS changed_at",
            "old.date AS previous_at",
            *[
                f"new.{name} IS DISTINCT FROM old.{name} AS {flag}"
                for name, flag in _CHANGE_FLAGS.items()
            ],
            "old.trans_amt AS old_amount",
            "new.trans_amt AS new_amount",
        )
        .where(" OR ".join(_CHANGE_FLAGS.values()))
    )


def join_opens_as_of(raw_receipts: DataFrame, raw_opens: DataFrame) -> DataFrame:
    """Join each current open to its receipt's brand and amount as of the open time."""
    versions = get_receipt_versions(
        raw_receipts, "brand_id", "trans_amt"
    ).withColumnsRenamed({"id": "receipt_id", "date": "version_date"})
    opens = latest_records(
        raw_opens.select("id", "receipt_id", "date", *FILE_LINEAGE_COLUMNS)
    ).selectExpr("id AS open_id", "receipt_id", "date AS opened_at")
    hot_keys = find_hot_keys(
        raw_opens.select("receipt_id").union(raw_receipts.select("id")), ["receipt_id"]
    )
    return as_of_join(
        opens, versions, "receipt_id", "opened_at", "version_date", hot_keys
    )
