"""Plans for time-based engagement metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from openslip.analytics import timing
from openslip.plans.sql_fragments import ACTIVITY
from openslip.sources.tables import read_table, read_stored_events

SURVIVAL_CUTOFF = datetime(2024, 1, 1)


def daily_brand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily receipts and opens per brand, with rolling seven-day and cumulative totals.

    An open is attributed to its own date and its receipt's brand. The rolling window spans seven calendar
    days, and days without events have no row.
    """
    return timing.daily_brand_trend(*read_stored_events(spark, data_dir))


DAILY_BRAND_TREND_SQL = """
    WITH events AS (SELECT brand_id, date, true AS is_receipt FROM receipt_events
                    UNION ALL
                    SELECT brand_id, o.date, false FROM receipt_events r JOIN open_events o ON r.id = o.receipt_id),
         days AS (SELECT brand_id, date::DATE AS day, count(*) FILTER (is_receipt) AS receipts,
                         count(*) FILTER (NOT is_receipt) AS opens
                  FROM events WHERE date IS NOT NULL GROUP BY ALL)
    SELECT *, (sum(receipts) OVER week)::BIGINT AS receipts_7d, (sum(opens) OVER week)::BIGINT AS opens_7d,
           (sum(opens) OVER (PARTITION BY brand_id ORDER BY day))::BIGINT AS opens_to_date
    FROM days WINDOW week AS (PARTITION BY brand_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)"""


def time_to_first_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from sending a receipt to its first open, per brand.

    Opens with no date or a date before their receipt's are ignored. The quantiles are exact.
    """
    return timing.time_to_first_open(*read_stored_events(spark, data_dir))


TIME_TO_FIRST_OPEN_SQL = f"""
    SELECT brand_id, count(*) AS receipts, count(delay) AS opened, count(*) FILTER (delay <= 3600) AS within_hour,
           count(*) FILTER (delay <= 86400) AS within_day, avg(delay) AS mean_seconds,
           quantile_cont(delay, 0.5) AS median_seconds, quantile_cont(delay, 0.9) AS p90_seconds
    FROM (SELECT brand_id, (epoch_us(responded_at) - epoch_us(date)) / 1e6 AS delay
          FROM {ACTIVITY} WHERE date IS NOT NULL)
    GROUP BY brand_id"""


def open_survival_curve(
    spark: SparkSession, data_dir: str, cutoff: datetime = SURVIVAL_CUTOFF
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of receipts still unopened after each day, per brand.

    Receipts still unopened at ``cutoff`` are right-censored: they count only for the days they were
    observed, so recent receipts do not bias a brand's open rate downward.
    """
    return timing.open_survival_curve(*read_stored_events(spark, data_dir), cutoff)


OPEN_SURVIVAL_CURVE_SQL = f"""
    WITH durations AS (
        SELECT brand_id, responded_at < '{SURVIVAL_CUTOFF}' AS has_event,
               (epoch_us(least(responded_at, '{SURVIVAL_CUTOFF}')) - epoch_us(date)) // 86400000000 AS days
        FROM {ACTIVITY} WHERE date < '{SURVIVAL_CUTOFF}'),
    steps AS (
        SELECT brand_id, days::INT AS age_days, at_risk, count(*) AS opened
        FROM (SELECT *, count(*) OVER (PARTITION BY brand_id ORDER BY days DESC) AS at_risk FROM durations)
        WHERE has_event GROUP BY ALL)
    SELECT *, product(1 - opened / at_risk) OVER (PARTITION BY brand_id ORDER BY age_days) AS still_unopened
    FROM steps"""


def engagement_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receipt counts, open rates and open counts by weekday and hour.

    All 168 hours are included, in UTC, with Monday as 1. Receipts are grouped by send time and opens by
    open time.
    """
    return timing.engagement_by_hour_of_week(*read_stored_events(spark, data_dir))


ENGAGEMENT_BY_HOUR_OF_WEEK_SQL = f"""
    WITH slots AS (SELECT (n // 24 + 1)::INT AS weekday, (n % 24)::INT AS hour FROM range(168) t(n)),
         sent AS (SELECT isodow(date) AS weekday, hour(date) AS hour, count(*) AS n, count(*) FILTER (is_opened) AS k
                  FROM {ACTIVITY} GROUP BY ALL),
         seen AS (SELECT isodow(date) AS weekday, hour(date) AS hour, count(*) AS m FROM open_events GROUP BY ALL)
    SELECT slots.*, coalesce(n, 0) AS receipts, coalesce(k, 0) AS opened, k / n AS open_rate, coalesce(m, 0) AS opens
    FROM slots LEFT JOIN sent USING (weekday, hour) LEFT JOIN seen USING (weekday, hour)"""


def opens_by_mail_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mail client's monthly share of opens from their JSON headers.

    The client is the user agent up to its first ``/``. Opens with invalid headers or no user agent are
    grouped together.
    """
    return timing.opens_by_mail_client(read_table(spark, data_dir, "open_events"))


OPENS_BY_MAIL_CLIENT_SQL = """
    WITH objects AS (SELECT *, CASE WHEN json_valid(headers) THEN headers END AS object FROM open_events),
         keyed AS (SELECT *, list_filter(json_keys(object), lambda k: lower(k) = 'user-agent')[-1] AS key FROM objects),
         agents AS (SELECT *, json_extract(object, '/' || key) AS agent FROM keyed)
    SELECT *, opens / sum(opens) OVER (PARTITION BY month) AS share
    FROM (SELECT date_trunc('month', date)::DATE AS month,
                 CASE json_type(agent) WHEN 'VARCHAR' THEN nullif(split_part(agent ->> '$', '/', 1), '') END AS client,
                 count(*) AS opens, count(DISTINCT receipt_id) AS receipts
          FROM agents GROUP BY ALL)"""


def domain_open_rate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly open rates per domain and flag sharp drops, which suggest deliverability problems.

    Only opens within 72 hours count, so old and recent weeks are comparable. A week is flagged if its rate
    is below half that of the previous eight weeks and both periods have at least 20 receipts.
    """
    return timing.domain_open_rate_drops(*read_stored_events(spark, data_dir))


DOMAIN_OPEN_RATE_DROPS_SQL = f"""
    WITH weeks AS (SELECT domain, date_trunc('week', date)::DATE AS week, count(*) AS receipts,
                          count(*) FILTER (is_timely) AS opened
                   FROM {ACTIVITY} WHERE date IS NOT NULL AND domain IS NOT NULL GROUP BY ALL)
    SELECT w.domain, w.week, w.receipts, w.opened, w.opened / w.receipts AS open_rate,
           coalesce(sum(b.receipts), 0)::BIGINT AS base_receipts, sum(b.opened) / sum(b.receipts) AS base_rate,
           w.receipts >= 20 AND base_receipts >= 20 AND 2 * w.opened * base_receipts < sum(b.opened) * w.receipts
               AS dropped
    FROM weeks w LEFT JOIN weeks b ON b.domain = w.domain AND w.week - b.week BETWEEN 7 AND 56 GROUP BY 1, 2, 3, 4"""
