"""Recipient-level engagement jobs."""

from pyspark.sql import DataFrame, SparkSession

from openslip.analytics import recipients
from openslip.plans.sql_fragments import ACTIVITY, ADDRESS, RECIPIENT
from openslip.sources.tables import read_table, read_stored_events


def recipient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each recipient's receipts, spend, opens and current streak of unopened receipts.

    The streak counts receipts dated after the recipient's latest opened receipt. Placeholder addresses are
    treated as regular recipients.
    """
    return recipients.recipient_profiles(*read_stored_events(spark, data_dir))


RECIPIENT_PROFILES_SQL = f"""
    SELECT recipient, count(*) AS receipts, count(DISTINCT brand_id) AS brands, count(*) FILTER (is_opened) AS opened,
           sum(opens)::BIGINT AS opens, coalesce(sum(trans_amt), 0) AS amount, max(date) AS last_sent_at,
           max(last_opened_at) AS last_opened_at,
           count(date) FILTER (last_heeded IS NULL OR date > last_heeded) AS unopened_streak
    FROM (SELECT *, max(date) FILTER (is_opened) OVER (PARTITION BY recipient) AS last_heeded FROM {ACTIVITY})
    WHERE recipient IS NOT NULL GROUP BY recipient"""


def recipient_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention: how many recipients still receive and open receipts in later months.

    A recipient's cohort is the month of their first receipt from any brand. A recipient is engaged in a
    month if any receipt sent to them that month was ever opened.
    """
    return recipients.compute_cohort_retention(*read_stored_events(spark, data_dir))


RECIPIENT_COHORTS_SQL = f"""
    WITH placed AS (SELECT *, date_trunc('month', min(date) OVER (PARTITION BY recipient))::DATE AS cohort
                    FROM {ACTIVITY} WHERE date IS NOT NULL AND recipient IS NOT NULL),
         sizes AS (SELECT cohort, count(DISTINCT recipient) AS cohort_size FROM placed GROUP BY ALL)
    SELECT cohort, date_diff('month', cohort, date::DATE)::INT AS months_since, cohort_size,
           count(DISTINCT recipient) AS active, count(DISTINCT recipient) FILTER (is_opened) AS engaged,
           engaged / cohort_size AS engaged_share
    FROM placed JOIN sizes USING (cohort) GROUP BY 1, 2, 3"""


def repeat_purchase_after_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's repeat purchase rate for opened and unopened receipts.

    Only opens within 72 hours of sending count. A repeat purchase is another receipt for the same recipient
    and brand sent more than 72 hours and at most 30 days later, so the open always precedes it.
    """
    return recipients.repeat_purchase_after_open(*read_stored_events(spark, data_dir))


REPEAT_PURCHASE_AFTER_OPEN_SQL = f"""
    WITH purchases AS (FROM {ACTIVITY} WHERE date IS NOT NULL AND brand_id IS NOT NULL AND recipient IS NOT NULL)
    SELECT brand_id, is_timely AS opened, count(*) AS receipts, count(*) FILTER (again) AS repeated,
           avg(again::INT) AS repeat_rate
    FROM (SELECT *, EXISTS (SELECT 1 FROM purchases n WHERE n.recipient = p.recipient AND n.brand_id = p.brand_id
                            AND n.date > p.date + INTERVAL 72 HOUR AND n.date <= p.date + INTERVAL 720 HOUR) AS again
          FROM purchases p)
    GROUP BY ALL"""


def recipient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses that received versions of the same receipt.

    Clusters are connected components, with no limit on path length. The cluster id is its first recipient
    in sort order, and an unlinked recipient forms a singleton cluster.
    """
    return recipients.cluster_recipients(read_table(spark, data_dir, "raw_receipts"))


RECIPIENT_IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE
        seen AS (SELECT DISTINCT id, {RECIPIENT} AS recipient
                 FROM (SELECT id, {ADDRESS} AS email_address FROM raw_receipts) WHERE recipient IS NOT NULL),
        links AS (SELECT DISTINCT a.recipient AS one, b.recipient AS other FROM seen a JOIN seen b USING (id)),
        reached(recipient, origin) AS (
            SELECT DISTINCT recipient, recipient FROM seen
            UNION SELECT other, origin FROM reached JOIN links ON one = recipient WHERE origin < other)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT recipient, min(origin) AS cluster_id FROM reached GROUP BY ALL)"""
