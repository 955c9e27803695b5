"""Jobs for the six engagement metrics, their combined report and the underlying detail rows."""

from pyspark.sql import DataFrame, SparkSession

from openslip.analytics import engagement
from openslip.analytics.engagement import EngagementMetrics
from openslip.operators.frames import union_with_label
from openslip.plans.sql_fragments import ACTIVITY, EMAIL_DOMAIN
from openslip.settings import get_setting
from openslip.sinks.namespace import Namespace
from openslip.sources.tables import read_table, read_stored_events


def avg_opens_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of opens per receipt, counting unopened receipts as 0.

    Opens are counted by distinct id, excluding orphan opens. The result is null if there are no receipts.
    """
    return EngagementMetrics(*read_stored_events(spark, data_dir)).avg_opens_all()


AVG_OPENS_ALL_SQL = f"SELECT avg(open_count) AS avg_opens FROM {ACTIVITY}"


def avg_opens_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of opens per opened receipt.

    Only the opens table is read, so unmatched receipt ids are included, and all opens with a null receipt id
    are grouped as one receipt.
    """
    return engagement.avg_opens_per_opened_receipt(
        read_table(spark, data_dir, "open_events")
    )


AVG_OPENS_OPENED_SQL = """
    SELECT avg(n) AS avg_opens FROM (SELECT count(DISTINCT id) AS n FROM open_events GROUP BY receipt_id)"""


def amount_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median amount of opened receipts.

    Each receipt counts once, regardless of its number of opens. Null amounts are ignored.
    """
    return EngagementMetrics(*read_stored_events(spark, data_dir)).amount_opened()


_AMOUNT_STATS_SQL = (
    "avg(trans_amt) AS trans_amt_avg, median(trans_amt) AS trans_amt_median"
)
AMOUNT_OPENED_SQL = f"SELECT {_AMOUNT_STATS_SQL} FROM {ACTIVITY} WHERE is_opened"


def amount_unopened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median amount of receipts known to be unopened.

    Follows SQL ``NOT IN`` semantics: a single open with a null receipt id could belong to any receipt, so
    both statistics become null. Use ``unopened_receipts`` or ``audit_loaded_tables`` to detect this case.
    """
    return EngagementMetrics(*read_stored_events(spark, data_dir)).amount_unopened()


AMOUNT_UNOPENED_SQL = f"SELECT {_AMOUNT_STATS_SQL} FROM receipt_events WHERE id NOT IN (SELECT receipt_id FROM open_events)"


def opens_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by open count.

    Counts every open row that matches a stored receipt. Receipts with a null brand form one group, and brands
    with no opens are omitted.
    """
    return EngagementMetrics(*read_stored_events(spark, data_dir)).opens_by_brand()


OPENS_BY_BRAND_SQL = f"SELECT brand_id, sum(opens)::BIGINT AS open_count FROM {ACTIVITY} WHERE is_opened GROUP BY ALL"


def opens_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank email domains by open count, without normalising the domains.

    Opens are counted as in ``opens_by_brand``, so both rankings have the same total. Receipts with a null
    domain form one group.
    """
    return EngagementMetrics(*read_stored_events(spark, data_dir)).opens_by_domain()


OPENS_BY_DOMAIN_SQL = f"""
    SELECT {EMAIL_DOMAIN} AS email_domain, sum(opens)::BIGINT AS open_count
    FROM {ACTIVITY} WHERE is_opened GROUP BY ALL"""


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six metrics and write them to one table with columns ``question``, ``item`` and ``value``.

    Set ``report.receipts`` or ``report.opens`` to read a catalog table instead of the one in ``data_dir``.
    """

    def read_input(input_name: str, default_table: str) -> DataFrame:
        table_name = get_setting(spark, f"report.{input_name}")
        return (
            spark.table(table_name)
            if table_name
            else read_table(spark, data_dir, default_table)
        )

    metrics = EngagementMetrics(
        read_input("receipts", "receipt_events"), read_input("opens", "open_events")
    )
    return metrics.store_report(Namespace.configured(spark, "report"))


ENGAGEMENT_REPORT_SQL = f"""
    SELECT 'avg_opens_all' AS question, 'avg_opens' AS item, avg_opens AS value FROM ({AVG_OPENS_ALL_SQL})
    UNION ALL SELECT 'avg_opens_opened', 'avg_opens', avg_opens FROM ({AVG_OPENS_OPENED_SQL})
    UNION ALL SELECT 'amount_opened', 'trans_amt_avg', trans_amt_avg FROM ({AMOUNT_OPENED_SQL})
    UNION ALL SELECT 'amount_opened', 'trans_amt_median', trans_amt_median FROM ({AMOUNT_OPENED_SQL})
    UNION ALL SELECT 'amount_unopened', 'trans_amt_avg', trans_amt_avg FROM ({AMOUNT_UNOPENED_SQL})
    UNION ALL SELECT 'amount_unopened', 'trans_amt_median', trans_amt_median FROM ({AMOUNT_UNOPENED_SQL})
    UNION ALL SELECT 'opens_by_brand', brand_id::VARCHAR, open_count FROM ({OPENS_BY_BRAND_SQL})
    UNION ALL SELECT 'opens_by_domain', email_domain, open_count FROM ({OPENS_BY_DOMAIN_SQL})"""


def open_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open count and first and last open timestamps for every receipt, including unopened ones.

    Opens are counted by distinct id, so the mean of ``open_count`` equals ``avg_opens_all``.
    """
    return engagement.count_opens_per_receipt(*read_stored_events(spark, data_dir))


OPEN_COUNTS_SQL = f"SELECT id AS receipt_id, brand_id, open_count, first_opened_at, last_opened_at FROM {ACTIVITY}"


def open_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of opens per receipt, to show how representative the mean is.

    ``share_up_to`` is the cumulative share of receipts with at most that many opens.
    """
    return engagement.open_count_distribution(*read_stored_events(spark, data_dir))


OPEN_COUNT_DISTRIBUTION_SQL = f"""
    SELECT DISTINCT opens, count(*) OVER (PARTITION BY opens) AS receipts, receipts / count(*) OVER () AS share,
                    cume_dist() OVER (ORDER BY opens) AS share_up_to
    FROM {ACTIVITY}"""


def distinct_opened_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct receipt ids referenced by opens, including ids with no matching receipt.

    The result includes null if any open has a null receipt id.
    """
    return engagement.get_opened_receipt_ids(read_table(spark, data_dir, "open_events"))


DISTINCT_OPENED_IDS_SQL = "SELECT receipt_id FROM open_events GROUP BY ALL"


def opened_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts with at least one open.

    These are the rows aggregated by ``amount_opened``. Dates are ignored when matching opens to receipts.
    """
    opened_df = engagement.filter_opened_receipts(*read_stored_events(spark, data_dir))
    return opened_df.select("id", "date", "brand_id", "trans_amt", "email_address")


OPENED_RECEIPTS_SQL = f"SELECT id, date, brand_id, trans_amt, email_address FROM {ACTIVITY} WHERE is_opened"


def unopened_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unopened receipts, checked against stored opens and against stored plus newly delivered opens.

    ``certain`` is false where a null join key makes the result ambiguous. ``amount_unopened`` aggregates
    the rows where ``certain`` is true and ``basis`` is ``stored``.
    """
    receipts, opens = read_stored_events(spark, data_dir)
    receipt_details = receipts.select("id", "date", "brand_id", "email_address")
    all_opens = opens.select("receipt_id").union(
        read_table(spark, data_dir, "raw_opens").select("receipt_id")
    )
    opens_by_basis = {"stored": opens, "with_delivery": all_opens}
    return union_with_label(
        "basis",
        {
            basis: engagement.unopened_receipts(receipt_details, df)
            for basis, df in opens_by_basis.items()
        },
    )


UNOPENED_RECEIPTS_SQL = """
    WITH all_opens AS (SELECT receipt_id FROM open_events UNION ALL SELECT receipt_id FROM raw_opens)
    SELECT 'stored' AS basis, id, date, brand_id, email_address,
           (id NOT IN (SELECT receipt_id FROM open_events)) IS TRUE AS certain
    FROM receipt_events r WHERE NOT EXISTS (SELECT 1 FROM open_events WHERE receipt_id = r.id)
    UNION ALL
    SELECT 'with_delivery', id, date, brand_id, email_address, (id NOT IN (SELECT receipt_id FROM all_opens)) IS TRUE
    FROM receipt_events r WHERE NOT EXISTS (SELECT 1 FROM all_opens WHERE receipt_id = r.id)"""


def orphan_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate opens that have no matching receipt, grouped by receipt id.

    Opens with a null receipt id form one group. These are exactly the opens excluded from the rankings.
    """
    return engagement.orphan_opens(*read_stored_events(spark, data_dir))


ORPHAN_OPENS_SQL = """
    SELECT receipt_id, count(*) AS open_count, min(date) AS first_opened_at, max(date) AS last_opened_at
    FROM open_events o WHERE NOT EXISTS (SELECT 1 FROM receipt_events r WHERE r.id = o.receipt_id) GROUP BY ALL"""


def receipts_with_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join receipts to opens, returning the rows used to compute the mean opens per receipt.

    An unopened receipt produces one row with nulls in the open columns.
    """
    return engagement.join_receipts_to_opens(*read_stored_events(spark, data_dir))


RECEIPTS_WITH_OPENS_SQL = """
    SELECT r.id AS receipt_id, r.date AS sent_at, brand_id, o.id AS open_id, o.date AS opened_at
    FROM receipt_events r LEFT JOIN open_events o ON r.id = o.receipt_id"""


def enriched_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write opens enriched with their receipt's brand, amount and domain, so downstream queries avoid a join.

    Orphan opens are excluded, so counting rows by brand or domain reproduces the two rankings.
    """
    enriched_df = engagement.enriched_opens(*read_stored_events(spark, data_dir))
    return Namespace.configured(spark, "enriched").replace(
        "enriched_opens", enriched_df
    )


ENRICHED_OPENS_SQL = f"""
    SELECT o.id AS open_id, receipt_id, o.date AS opened_at, r.date AS sent_at, brand_id, trans_amt,
           {EMAIL_DOMAIN} AS email_domain
    FROM receipt_events r JOIN open_events o ON r.id = o.receipt_id"""
