"""Plans for ranking record versions, tracking their history and merging new ones into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from openslip.analytics import receipt_history
from openslip.datasets import FILE_LINEAGE_COLUMNS, RECEIPTS
from openslip.loading import merging
from openslip.loading.brand_totals import BrandTotals
from openslip.loading.daily_opens import DailyOpens
from openslip.loading.raw_load import latest_records, rank_records
from openslip.operators.frames import union_with_label
from openslip.operators.versions import history_rows
from openslip.plans.sql_fragments import (
    ADDRESS,
    AMOUNT,
    RANKED_OPENS,
    RANKED_RECEIPTS,
    RECEIPTS_WITH_DATE_STATUS,
)
from openslip.sinks.namespace import Namespace
from openslip.sources.tables import (
    read_raw_datasets,
    read_raw_events,
    read_table,
    read_stored_events,
)


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw rows of each open from newest to oldest. Row 0 is the current version.

    Null dates sort last. Ties are broken by source file and position, so duplicates get consecutive numbers.
    Null ids are ranked as one group. Rows with an invalid date are excluded.
    """
    ranked = rank_records(read_table(spark, data_dir, "raw_opens").drop("headers"))
    return ranked.select("id", "row_num", "receipt_id", "date", *FILE_LINEAGE_COLUMNS)


VERSION_RANK_SQL = (
    f"SELECT id, row_num, receipt_id, date, source_file, index FROM {RANKED_OPENS}"
)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row for each receipt.

    Rows are ranked as in ``version_rank``. Only the date is cleaned, and nulls in the latest row are not
    filled from older rows.
    """
    return latest_records(read_table(spark, data_dir, "raw_receipts"))


_RECEIPT_COLUMNS = (
    "date, brand_id, trans_amt, email_address, headers, source_file, index"
)
DEDUP_LATEST_SQL = (
    f"SELECT id, {_RECEIPT_COLUMNS} FROM {RANKED_RECEIPTS} WHERE row_num = 0"
)


def dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the superseded raw rows of each receipt, numbered from 1.

    Together with ``dedup_latest``, this covers all rows except those with an invalid date.
    """
    history = history_rows(rank_records(read_table(spark, data_dir, "raw_receipts")))
    return history.select(*RECEIPTS.columns, *FILE_LINEAGE_COLUMNS, "row_num")


DEDUP_HISTORY_SQL = (
    f"SELECT id, {_RECEIPT_COLUMNS}, row_num FROM {RANKED_RECEIPTS} WHERE row_num > 0"
)


def receipt_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each receipt version with its validity interval (SCD Type 2).

    Versions are deduplicated on id and date, keeping the first row by source file and position. Each is
    valid until the next version's date, and the latest is open-ended.
    """
    intervals = receipt_history.build_version_intervals(
        read_table(spark, data_dir, "raw_receipts")
    )
    return Namespace.configured(spark, "intervals").replace(
        "receipt_version_intervals", intervals
    )


_VERSIONS = f"""(
    SELECT id, date, brand_id, {AMOUNT} AS amount, {ADDRESS} AS address
    FROM {RECEIPTS_WITH_DATE_STATUS} WHERE id IS NOT NULL AND status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY source_file, index) = 1)"""
RECEIPT_VERSION_INTERVALS_SQL = f"""
    SELECT id, row_number() OVER w AS version_no, date AS valid_from, lead(date) OVER w AS valid_to,
           valid_to IS NULL AS is_current, brand_id, amount AS trans_amt, address AS email_address
    FROM {_VERSIONS} WINDOW w AS (PARTITION BY id ORDER BY date)"""


def receipt_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brand, amount and email address changes between consecutive versions of a receipt.

    The comparison is null-safe and uses cleaned values. First versions and versions that change only
    the date are excluded.
    """
    return receipt_history.find_corrections(read_table(spark, data_dir, "raw_receipts"))


RECEIPT_CORRECTIONS_SQL = f"""
    SELECT id, date AS changed_at, lag(date) OVER w AS previous_at,
           brand_id IS DISTINCT FROM lag(brand_id) OVER w AS brand_changed,
           amount IS DISTINCT FROM lag(amount) OVER w AS amount_changed,
           address IS DISTINCT FROM lag(address) OVER w AS address_changed,
           lag(amount) OVER w AS old_amount, amount AS new_amount
    FROM {_VERSIONS} WINDOW w AS (PARTITION BY id ORDER BY date)
    QUALIFY previous_at IS NOT NULL AND (brand_changed OR amount_changed OR address_changed)"""


def opens_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current open to the receipt version that was valid at the time of the open.

    The as-of join matches the latest version dated at or before the open. Unmatched opens are retained
    with null receipt columns.
    """
    return receipt_history.join_opens_as_of(*read_raw_events(spark, data_dir))


OPENS_AS_OF_VERSION_SQL = f"""
    SELECT o.id AS open_id, receipt_id, o.date AS opened_at, v.date AS version_date, brand_id, amount AS trans_amt
    FROM (FROM {RANKED_OPENS} WHERE row_num = 0) o LEFT JOIN {_VERSIONS} v ON v.id = o.receipt_id AND v.date <= o.date
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY v.date DESC) = 1"""


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge, counting the incoming rows per dataset that would be inserts, updates or not applied.

    Nothing is written. Each incoming row counts in exactly one column, so an unusual share of outdated or
    quarantined rows can be caught before the merge runs.
    """
    previews = {
        dataset.name: merging.preview_merge(
            raw_df, read_table(spark, data_dir, dataset.name)
        )
        for dataset, raw_df in read_raw_datasets(spark, data_dir).items()
    }
    return union_with_label("dataset", previews)


_PREVIEW = """
    SELECT '{stored}' AS dataset, count(*) FILTER (row_num = 0 AND s.index IS NULL) AS inserted,
           count(s.index) FILTER (row_num = 0 AND d.date > coalesce(s.date, '-infinity')) AS updating,
           count(s.index) FILTER (row_num = 0 AND d.date IS NOT DISTINCT FROM s.date) AS tied,
           count(s.index) FILTER (row_num = 0 AND s.date > coalesce(d.date, '-infinity')) AS outdated,
           count(*) FILTER (row_num > 0) AS superseded, (SELECT count(*) FROM {raw}) - count(*) AS quarantined
    FROM {ranked} d LEFT JOIN {stored} s ON s.id IS NOT DISTINCT FROM d.id"""
PREVIEW_MERGE_SQL = f"""
    {_PREVIEW.format(stored="receipt_events", raw="raw_receipts", ranked=RANKED_RECEIPTS)}
    UNION ALL {_PREVIEW.format(stored="open_events", raw="raw_opens", ranked=RANKED_OPENS)}"""


def merge_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw receipts into a copy of the stored receipts, retaining superseded rows as history.

    An incoming row must be strictly newer to replace a stored one. ``action`` indicates whether an id was
    inserted, updated or kept, and ``superseded`` counts its history rows. Rows with invalid dates are quarantined.
    """
    target = merging.MergeTarget(Namespace.fresh(spark, "merged"), RECEIPTS)
    target.start_from(read_table(spark, data_dir, "receipt_events"))
    merged = target.outcome(target.merge(read_table(spark, data_dir, "raw_receipts")))
    return merged.select(
        "id", "date", "brand_id", "trans_amt", "email_address", "action", "superseded"
    )


_WINS = "row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, row_num) = 1 AS wins"
_RECEIPT_CONTEST = f"""(
    SELECT *, row_num < 0 AS is_stored, {_WINS}
    FROM (SELECT id, date, brand_id, trans_amt, email_address, -1 AS row_num FROM receipt_events
          UNION ALL SELECT id, date, brand_id, {AMOUNT}, {ADDRESS}, row_num FROM {RANKED_RECEIPTS}))"""
_OPEN_CONTEST = f"""(
    SELECT *, row_num < 0 AS is_stored, {_WINS}
    FROM (SELECT id, date, receipt_id, -1 AS row_num FROM open_events
          UNION ALL SELECT id, date, receipt_id, row_num FROM {RANKED_OPENS}))"""
MERGE_RECEIPTS_SQL = f"""
    SELECT id, date, brand_id, trans_amt, email_address,
           CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER w THEN 'updated' ELSE 'inserted' END AS action,
           count(*) OVER w - 1 AS superseded
    FROM {_RECEIPT_CONTEST} WINDOW w AS (PARTITION BY id) QUALIFY wins"""


def merge_opens_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw opens into a day-partitioned copy of the stored opens and report row changes per day.

    Row precedence follows ``merge_receipts``. An open whose date changes moves to the partition for its
    new day. Partitions with no added or removed rows are not rewritten.
    """
    opens = read_table(spark, data_dir, "open_events")
    table = DailyOpens(Namespace.fresh(spark, "merged"))
    table.start_from(opens)
    return table.day_report(
        opens, table.merge(read_table(spark, data_dir, "raw_opens"))
    )


MERGE_OPENS_BY_DAY_SQL = f"""
    SELECT date::DATE AS day, count(*) FILTER (is_stored) AS rows_before,
           count(*) FILTER (is_stored AND NOT wins) AS rows_removed, count(*) FILTER (NOT is_stored) AS rows_added,
           count(*) FILTER (wins) AS rows_after, count(DISTINCT receipt_id) FILTER (wins) AS receipts_after
    FROM {_OPEN_CONTEST} WHERE is_stored OR wins GROUP BY ALL"""


def refresh_brand_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize open counts per brand, refresh them incrementally from raw events, and compare before and after.

    Opens are reattributed when their receipt's brand changes or when they reference a different receipt.
    Previously unmatched opens are counted once their receipt arrives.
    """
    stored = read_stored_events(spark, data_dir)
    totals = BrandTotals(Namespace.fresh(spark, "ranking"))
    totals.start_from(*stored)
    return totals.comparison(totals.refresh(*stored, *read_raw_events(spark, data_dir)))


REFRESH_BRAND_OPENS_SQL = f"""
    SELECT brand_id, count(*) FILTER (r.is_stored AND o.is_stored) AS opens_before,
           count(*) FILTER (r.wins AND o.wins) AS opens_after, opens_after - opens_before AS opens_change
    FROM {_RECEIPT_CONTEST} r JOIN {_OPEN_CONTEST} o ON o.receipt_id = r.id
    WHERE r.is_stored OR r.wins GROUP BY brand_id HAVING opens_before + opens_after > 0"""
