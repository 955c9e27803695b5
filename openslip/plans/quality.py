"""Data quality reports for raw deliveries and loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from openslip.analytics import quality
from openslip.datasets import DATASETS
from openslip.operators.frames import union_with_label
from openslip.plans.sql_fragments import (
    ACTIVITY,
    ADDRESS,
    AMOUNT,
    RANKED_OPENS,
    RANKED_RECEIPTS,
    OPENS_WITH_DATE_STATUS,
    RECEIPTS_WITH_DATE_STATUS,
    SIGNED_AMOUNT,
)
from openslip.sources.tables import read_raw_datasets, read_table, read_stored_events


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, null keys and values lost in cleaning for each source file.

    A row is a duplicate if its index already occurred in the same file. An amount or address is lost if
    cleaning turns a non-null value into null. Opens have neither column, so those counts are null for them.
    """
    datasets = read_raw_datasets(spark, data_dir).items()
    return union_with_label(
        "dataset",
        {
            dataset.name: quality.profile_file_quality(df, dataset)
            for dataset, df in datasets
        },
    )


_FILE_COUNTS_SQL = """source_file, count(*) AS row_count, count(*) - count(DISTINCT index) AS repeated_rows,
    count(*) - count(id) AS null_ids, count(*) FILTER (status = 'missing') AS missing_dates,
    count(*) FILTER (status = 'bad') AS bad_dates"""
FILE_QUALITY_REPORT_SQL = f"""
    SELECT 'receipt_events' AS dataset, {_FILE_COUNTS_SQL}, count(trans_amt) FILTER ({AMOUNT} IS NULL) AS lost_amounts,
           count(email_address) FILTER ({ADDRESS} IS NULL) AS lost_addresses
    FROM {RECEIPTS_WITH_DATE_STATUS} GROUP BY source_file
    UNION ALL SELECT 'open_events', {_FILE_COUNTS_SQL}, NULL, NULL FROM {OPENS_WITH_DATE_STATUS} GROUP BY source_file"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's duplicate ids and the rows that a load would move to history.

    Rows with a bad date are excluded, and null ids are treated as one id. ``tied_ids`` counts the ids with
    several rows on their latest date, where the tie-breaker alone determines the current row.
    """
    datasets = read_raw_datasets(spark, data_dir).items()
    return union_with_label(
        "dataset",
        {dataset.name: quality.duplicate_count(df) for dataset, df in datasets},
    )


_DUPLICATE_METRICS_SQL = """count(*) AS row_count, count(*) FILTER (row_num = 0) AS id_count,
    count(*) FILTER (row_num > 0) AS superseded, count(*) FILTER (row_num > 0) > 0 AS has_duplicates,
    count(*) FILTER (row_num = 1) AS repeated_ids, coalesce(max(row_num) + 1, 0) AS max_versions,
    count(*) FILTER (row_num = 1 AND date = newest) AS tied_ids"""
DUPLICATE_COUNT_SQL = f"""
    SELECT 'receipt_events' AS dataset, {_DUPLICATE_METRICS_SQL}
    FROM (SELECT *, max(date) OVER (PARTITION BY id) AS newest FROM {RANKED_RECEIPTS})
    UNION ALL SELECT 'open_events', {_DUPLICATE_METRICS_SQL}
    FROM (SELECT *, max(date) OVER (PARTITION BY id) AS newest FROM {RANKED_OPENS})"""


def amount_loss_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amounts from the loader's lossy parsing against the source amounts, per brand.

    Uses only the current version of each receipt. An amount is ``dropped`` if the loader returns null for a
    parseable value, and ``altered`` if it returns a different value. The two totals show the monetary impact.
    """
    return quality.amount_loss_by_brand(read_table(spark, data_dir, "raw_receipts"))


AMOUNT_LOSS_BY_BRAND_SQL = f"""
    SELECT brand_id, count(*) AS receipts, count(written) FILTER (loaded IS NULL) AS dropped,
           count(*) FILTER (abs(loaded - written) > 0.00005) AS altered, coalesce(sum(loaded), 0) AS loaded_total,
           coalesce(sum(written), 0)::DECIMAL(28,4) AS signed_total
    FROM (SELECT brand_id, {AMOUNT} AS loaded, {SIGNED_AMOUNT} AS written FROM {RANKED_RECEIPTS} WHERE row_num = 0)
    GROUP BY brand_id"""


def header_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the stored JSON headers, and count unusable headers.

    Only top-level keys of strictly valid JSON objects are counted, case-sensitively. Other rows are counted
    under a null key as ``missing``, ``empty`` or ``invalid``.
    """
    tables = {
        dataset.name: read_table(spark, data_dir, dataset.name).select("headers")
        for dataset in DATASETS
    }
    return quality.header_key_profile(
        union_with_label("table_name", tables), by=["table_name"]
    )


HEADER_KEY_PROFILE_SQL = """
    WITH events AS (SELECT 'receipt_events' AS table_name, headers FROM receipt_events
                    UNION ALL SELECT 'open_events', headers FROM open_events),
         objects AS (SELECT *, CASE WHEN json_valid(headers) AND ltrim(headers) LIKE '{%' THEN headers END AS object
                     FROM events),
         keyed AS (SELECT table_name, object, unnest(list_distinct(json_keys(object))) AS header_key FROM objects)
    SELECT table_name, header_key,
           CASE json_type(object, '$."' || header_key || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
           count(*) AS row_count
    FROM keyed GROUP BY ALL
    UNION ALL
    SELECT table_name, NULL,
           CASE WHEN headers IS NULL THEN 'missing' WHEN object IS NULL THEN 'invalid' ELSE 'empty' END, count(*)
    FROM objects WHERE object IS NULL OR len(json_keys(object)) = 0 GROUP BY ALL"""


def audit_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten quality checks on the loaded tables, counting rows that would distort or silently null out a metric.

    Eight check for nulls, one for orphan opens and one for opens dated before their receipt. Every
    check returns a row, even if it has no failures.
    """
    return quality.audit_tables(*read_stored_events(spark, data_dir))


AUDIT_LOADED_TABLES_SQL = """
    WITH of_receipts AS (
        SELECT 'receipt_events' AS table_name, count(*) AS total_rows, count(*) - count(id) AS null_id,
               count(*) - count(date) AS null_date, count(*) - count(brand_id) AS null_brand_id,
               count(*) - count(trans_amt) AS null_trans_amt, count(*) - count(email_address) AS null_email_address
        FROM receipt_events),
    of_opens AS (
        SELECT 'open_events' AS table_name, count(*) AS total_rows, count(*) - count(o.id) AS null_id,
               count(*) - count(o.date) AS null_date, count(*) - count(receipt_id) AS null_receipt_id,
               count(receipt_id) - count(r.id) AS unknown_receipt, count(*) FILTER (o.date < r.date) AS before_receipt
        FROM open_events o LEFT JOIN receipt_events r ON r.id = o.receipt_id)
    SELECT table_name, check_name, failed_rows, total_rows, failed_rows / nullif(total_rows, 0) AS failed_share
    FROM (FROM of_receipts UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
          UNION ALL
          FROM of_opens UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows)))))"""


def repeated_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts resent under a new id within 24 hours, which cause a purchase to be double-counted.

    A purchase is identified by recipient, brand and amount. Each duplicate is returned with the previous
    receipt's id and the gap in seconds.
    """
    return quality.find_duplicate_sends(read_table(spark, data_dir, "receipt_events"))


REPEATED_SENDS_SQL = f"""
    SELECT id, date, recipient, brand_id, trans_amt, lag(id) OVER w AS previous_id,
           date_diff('microsecond', lag(date) OVER w, date) / 1000000 AS gap_seconds
    FROM (SELECT id, date, recipient, brand_id, trans_amt FROM {ACTIVITY}) WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY recipient, brand_id, trans_amt ORDER BY date, id) QUALIFY gap_seconds <= 86400"""


def domain_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare email domains that are likely typos of common ones, and suggest a correction.

    A suggestion must be within edit distance 2 and have at least 20 times as many receipts. The closest
    candidate is chosen, with ties broken by highest receipt count.
    """
    return quality.find_domain_typos(read_table(spark, data_dir, "receipt_events"))


# DuckDB computes edit distance over bytes, so this query assumes ASCII domains.
DOMAIN_TYPO_CANDIDATES_SQL = f"""
    WITH counts AS (SELECT domain, count(*) AS receipts FROM {ACTIVITY} WHERE domain IS NOT NULL GROUP BY ALL)
    SELECT rare.domain, rare.receipts, common.domain AS suggestion, common.receipts AS suggestion_receipts,
           levenshtein(rare.domain, common.domain)::INT AS distance
    FROM counts rare JOIN counts common ON common.receipts >= 20 * rare.receipts
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY rare.domain ORDER BY distance, common.receipts DESC, common.domain) = 1"""
