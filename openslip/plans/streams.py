"""Plans that replay stored tables through the streaming jobs, restarting the query between deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from openslip.datasets import DATASETS, RECEIPTS
from openslip.loading.merging import VersionedTable
from openslip.operators.frames import union_with_label
from openslip.plans.sql_fragments import (
    ADDRESS,
    AMOUNT,
    EMAIL_DOMAIN,
    RANKED_OPENS,
    RANKED_RECEIPTS,
)
from openslip.sinks.namespace import Namespace
from openslip.sources.tables import read_raw_events, read_table, read_stored_events
from openslip.streaming import ingest, outcomes, rankings, sessions
from openslip.streaming.replay import replay, replay_as_files


def stream_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as a stream and return the final current rows with their superseded row counts.

    Archives are validated and cleaned as in ``load_archive``, and the final tables do not depend on
    arrival order. A rejected archive is quarantined without stopping the stream.
    """
    namespace = Namespace.fresh(spark, "stream")
    replay(
        partial(ingest.load_archives, namespace=namespace),
        read_table(spark, data_dir, "event_archives"),
    )
    tables = {dataset.name: VersionedTable(namespace, dataset) for dataset in DATASETS}
    current = union_with_label(
        "dataset",
        {
            name: table.outcome(table.history.last_batch())
            for name, table in tables.items()
        },
    )
    return current.select(
        "dataset",
        "id",
        "archive_id",
        "date",
        "receipt_id",
        "brand_id",
        "trans_amt",
        "email_address",
        "superseded",
    )


def stream_dedup_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from a folder and append each distinct open to a table exactly once.

    Records are deduplicated on id, receipt id and parsed date, regardless of the original date format or
    how late a duplicate arrives. Invalid records are quarantined.
    """
    namespace = Namespace.fresh(spark, "stream")
    job = partial(ingest.append_distinct_opens, namespace=namespace)
    replay_as_files(job, read_table(spark, data_dir, "csv_files"))
    return namespace.table(ingest.DISTINCT_OPENS).select("id", "receipt_id", "date")


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily arrival lag and copy records more than a day late to a separate table.

    Lag is measured from a record's event time to its file's delivery time, so it is independent of
    processing time. Records without a valid date are skipped.
    """
    namespace = Namespace.fresh(spark, "stream")
    replay(
        partial(ingest.monitor_lateness, namespace=namespace),
        read_table(spark, data_dir, "csv_files"),
    )
    return namespace.table(ingest.DAILY_LATENESS)


def stream_upsert_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order receipt versions into a table of current, cleaned receipts.

    Rows are ranked as in ``version_rank``, so a late-arriving older version only increments the
    ``versions`` count.
    """
    namespace = Namespace.fresh(spark, "stream")
    replay(
        partial(ingest.upsert_receipts, namespace=namespace),
        read_table(spark, data_dir, "raw_receipts"),
    )
    return namespace.table(RECEIPTS.name).select(
        "id", "date", "brand_id", "trans_amt", "email_address", "versions"
    )


STREAM_UPSERT_RECEIPTS_SQL = f"""
    SELECT id, date, brand_id, {AMOUNT} AS trans_amt, {ADDRESS} AS email_address,
           count(*) OVER (PARTITION BY id) AS versions
    FROM {RANKED_RECEIPTS} QUALIFY row_num = 0"""


def stream_hourly_brand_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming opens per brand and hour.

    Brands are looked up in the stored receipts. An open counts toward its event-time hour, however late it arrives.
    """
    (receipts, opens), namespace = read_stored_events(spark, data_dir), Namespace.fresh(
        spark, "stream"
    )
    replay(
        partial(
            rankings.count_hourly_brand_opens, receipts=receipts, namespace=namespace
        ),
        opens.drop("headers"),
    )
    return namespace.table(rankings.HOURLY_BRAND_OPENS)


STREAM_HOURLY_BRAND_OPENS_SQL = """
    SELECT brand_id, date_trunc('hour', o.date) AS hour_start, count(*) AS open_count, max(o.date) AS last_opened_at
    FROM receipt_events r JOIN open_events o ON r.id = o.receipt_id WHERE o.date IS NOT NULL GROUP BY ALL"""


def stream_domain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the email domain ranking as newer versions of opens replace older ones.

    Only the current version of each open counts. When a version is superseded, it is retracted from its
    domain's count.
    """
    (raw_receipts, raw_opens), namespace = read_raw_events(
        spark, data_dir
    ), Namespace.fresh(spark, "stream")
    domains = namespace.replace(
        "receipt_domains", rankings.receipt_domains(raw_receipts)
    )
    replay(
        partial(rankings.rank_domains, domains=domains, namespace=namespace),
        raw_opens.drop("headers"),
    )
    return namespace.table(rankings.DOMAIN_RANKING)


STREAM_DOMAIN_RANKING_SQL = f"""
    SELECT {EMAIL_DOMAIN} AS email_domain, count(*) AS open_count
    FROM (SELECT id, {ADDRESS} AS email_address FROM {RANKED_RECEIPTS} WHERE row_num = 0) r
    JOIN {RANKED_OPENS} o ON o.receipt_id = r.id AND o.row_num = 0 GROUP BY ALL"""


def stream_receipt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the receipt and open streams to determine which receipts were opened within three days.

    An open may arrive long before or after its receipt. Every receipt with an id and a date has exactly one
    row, which is updated as opens arrive.
    """
    (receipts, opens), namespace = read_stored_events(spark, data_dir), Namespace.fresh(
        spark, "stream"
    )
    job = partial(outcomes.track_receipt_outcomes, namespace=namespace)
    replay(job, receipts.select("id", "date", "brand_id"), opens.drop("headers"))
    return namespace.table(outcomes.RECEIPT_OUTCOMES)


STREAM_RECEIPT_OUTCOMES_SQL = """
    SELECT r.id AS receipt_id, brand_id, r.date AS sent_at, count(o.date) AS timely_opens,
           min(o.date) AS first_opened_at, CASE WHEN timely_opens > 0 THEN 'opened' ELSE 'unopened' END AS outcome
    FROM receipt_events r
    LEFT JOIN open_events o ON o.receipt_id = r.id AND o.date BETWEEN r.date AND r.date + INTERVAL 72 HOUR
    WHERE r.id IS NOT NULL AND r.date IS NOT NULL GROUP BY 1, 2, 3"""


def stream_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming opens by receipt.

    An inactivity gap of more than 30 minutes ends a session. A late open may extend a session or merge two.
    Sessions that are still active are included in their current state.
    """
    opens = read_table(spark, data_dir, "open_events")
    namespace = Namespace.fresh(spark, "stream")
    replay(
        partial(sessions.track_open_sessions, namespace=namespace),
        opens.drop("headers"),
    )
    return namespace.table(sessions.OPEN_SESSIONS)


STREAM_OPEN_SESSIONS_SQL = """
    WITH gaps AS (SELECT receipt_id, date,
                         date > lag(date) OVER (PARTITION BY receipt_id ORDER BY date) + INTERVAL 30 MINUTE AS is_break
                  FROM open_events WHERE receipt_id IS NOT NULL AND date IS NOT NULL)
    SELECT receipt_id, min(date) AS session_start, max(date) AS session_end, count(*) AS open_count
    FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY receipt_id ORDER BY date) AS session FROM gaps)
    GROUP BY receipt_id, session"""
