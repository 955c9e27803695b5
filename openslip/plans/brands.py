"""Engagement by brand, domain, month and mail header."""

from pyspark.sql import DataFrame, SparkSession

from openslip.analytics import brands
from openslip.plans.sql_fragments import ACTIVITY
from openslip.sources.tables import read_stored_events


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement metrics per brand: open rate, opens per receipt, and opened and unopened amounts.

    A receipt is unopened if no open event references it, so opens with a null receipt id do not affect
    the result. Medians are exact.
    """
    return brands.brand_scorecard(*read_stored_events(spark, data_dir))


BRAND_SCORECARD_SQL = f"""
    SELECT brand_id, count(*) AS receipts, count(*) FILTER (is_opened) AS opened, sum(opens)::BIGINT AS opens,
           avg(is_opened::INT) AS open_rate, avg(opens) AS opens_per_receipt,
           avg(trans_amt) FILTER (is_opened) AS opened_avg, median(trans_amt) FILTER (is_opened) AS opened_median,
           avg(trans_amt) FILTER (NOT is_opened) AS unopened_avg,
           median(trans_amt) FILTER (NOT is_opened) AS unopened_median
    FROM {ACTIVITY} GROUP BY brand_id"""


def top_domains_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top five recipient domains by open count.

    Domains are normalised, and ties are broken by domain in ascending order. ``share`` is relative to all
    of the brand's opens with a non-null domain, not just the top five.
    """
    return brands.top_domains_per_brand(*read_stored_events(spark, data_dir))


TOP_DOMAINS_PER_BRAND_SQL = f"""
    SELECT brand_id, (row_number() OVER (PARTITION BY brand_id ORDER BY open_count DESC, domain))::INT AS place,
           domain, open_count, open_count / sum(open_count) OVER (PARTITION BY brand_id) AS share
    FROM (SELECT brand_id, domain, sum(opens)::BIGINT AS open_count FROM {ACTIVITY}
          WHERE is_opened AND brand_id IS NOT NULL AND domain IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 5"""


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement over a cube of brand, domain and month.

    The ``by_`` flags distinguish subtotals from groups with a null key. The month comes from the receipt
    date, and distinct recipient counts are exact.
    """
    return brands.engagement_cube(*read_stored_events(spark, data_dir))


ENGAGEMENT_CUBE_SQL = f"""
    SELECT grouping(brand_id) = 0 AS by_brand, grouping(domain) = 0 AS by_domain, grouping(month) = 0 AS by_month,
           brand_id, domain, month, count(*) AS receipts, count(*) FILTER (is_opened) AS opened,
           sum(opens)::BIGINT AS opens, count(DISTINCT recipient) AS recipients, coalesce(sum(trans_amt), 0) AS amount
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM {ACTIVITY})
    GROUP BY CUBE (brand_id, domain, month) HAVING count(*) > 0"""


def open_rate_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open rate and its 95% Wilson confidence interval for each mailer and each template.

    Both are parsed from the receipts' JSON headers. If two intervals do not overlap, the difference is
    unlikely to be due to chance.
    """
    return brands.open_rate_by_header(
        *read_stored_events(spark, data_dir), names=("mailer", "template")
    )


OPEN_RATE_BY_HEADER_SQL = f"""
    WITH objects AS (SELECT id, CASE WHEN json_valid(headers) THEN headers END AS object FROM receipt_events),
         paths AS (SELECT *, '$."' || [key FOR key IN json_keys(object) IF lower(key) = header][-1] || '"' AS path
                   FROM (SELECT *, unnest(['mailer', 'template']) AS header FROM objects)),
         counts AS (SELECT header, CASE WHEN json_type(object, path) = 'VARCHAR' THEN object ->> path END AS value,
                           count(*) AS n, count(*) FILTER (is_opened) AS k, 1.96::DOUBLE AS z
                    FROM paths JOIN {ACTIVITY} a ON a.id IS NOT DISTINCT FROM paths.id GROUP BY 1, 2)
    SELECT header, value, n AS receipts, k AS opened, k / n AS open_rate,
           (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS rate_low,
           (k + z * z / 2 + z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS rate_high
    FROM counts"""


def brand_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of brands whose receipts are opened by the same recipients.

    ``overlap`` is the Jaccard similarity of the two audiences. Pairs with no shared recipients are
    omitted.
    """
    return brands.audience_overlap(*read_stored_events(spark, data_dir))


BRAND_AUDIENCE_OVERLAP_SQL = f"""
    WITH members AS (SELECT DISTINCT brand_id, recipient FROM {ACTIVITY} WHERE is_opened AND recipient IS NOT NULL),
         audiences AS (SELECT *, count(*) OVER (PARTITION BY brand_id) AS audience FROM members)
    SELECT a.brand_id AS brand_a, b.brand_id AS brand_b, a.audience AS audience_a, b.audience AS audience_b,
           count(*) AS shared, count(*) / (a.audience + b.audience - count(*)) AS overlap
    FROM audiences a JOIN audiences b ON a.recipient = b.recipient AND a.brand_id < b.brand_id GROUP BY 1, 2, 3, 4"""
