"""Streaming jobs that maintain open counts per brand and per domain by joining to a static receipts table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from openslip.analytics.engagement import with_email_domain
from openslip.datasets import FILE_LINEAGE_COLUMNS, OPENS, RECEIPTS
from openslip.functions.timestamps import start_of_hour
from openslip.loading.cleaning import clean_dates
from openslip.loading.merging import (
    aggregate_open_deltas,
    get_open_deltas,
    select_upserts,
)
from openslip.loading.raw_load import latest_records
from openslip.operators.frames import cached
from openslip.operators.joins import prefilter_by_batch_keys
from openslip.sinks.incremental import RunningTotals, UpsertTable
from openslip.sinks.namespace import Namespace
from openslip.streaming.runner import start_job

HOURLY_BRAND_OPENS = "hourly_brand_opens"
DOMAIN_RANKING = "domain_ranking"


def count_hourly_brand_opens(
    opens: DataFrame,
    receipts: DataFrame,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``hourly_brand_opens``. Opens are counted by event-time hour, however late they arrive."""
    hourly_table = UpsertTable(
        namespace, HOURLY_BRAND_OPENS, ["hour_start", "brand_id"]
    )

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("brand_id", "hour_start").agg(
            F.sum("open_count").alias("open_count"),
            F.max("last_opened_at").alias("last_opened_at"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipt_counts = batch_df.groupBy(
            "receipt_id", start_of_hour("date").alias("hour_start")
        ).agg(F.count("*").alias("open_count"), F.max("date").alias("last_opened_at"))
        brand_lookup = prefilter_by_batch_keys(
            receipts.selectExpr("id AS receipt_id", "brand_id"), batch_df, "receipt_id"
        )
        with cached(
            aggregate_counts(receipt_counts.join(brand_lookup, "receipt_id"))
        ) as counts:
            hourly_table.merge(counts, batch_id, aggregate_counts)

    return start_job(
        opens.select("receipt_id", "date").dropna(),
        namespace,
        "hourly_brand_opens",
        process_batch,
        every,
    )


def receipt_domains(raw_receipts: DataFrame) -> DataFrame:
    """Return the ``email_domain`` of each receipt's latest version. Materialize this once for ``rank_domains``."""
    latest_receipts = latest_records(
        raw_receipts.select("id", "date", "email_address", *FILE_LINEAGE_COLUMNS)
    )
    return with_email_domain(RECEIPTS.clean_values(latest_receipts)).select(
        "id", "email_domain"
    )


def rank_domains(
    raw_opens: DataFrame,
    domains: DataFrame,
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the number of current opens per domain in ``domain_ranking``.

    The latest version of each open is stored in ``open_events``. When a newer version arrives, the old
    version's count is retracted, possibly from a different domain. Domains whose count drops to 0 are removed.
    """
    current_table = UpsertTable(namespace, OPENS.name, ["id"])
    domain_totals = RunningTotals(namespace, DOMAIN_RANKING)
    domain_lookup = domains.selectExpr("id AS receipt_id", "email_domain")

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("email_domain")
            .agg(F.sum("open_count").alias("open_count"))
            .where("open_count > 0")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = current_table.stored_for(batch_df, batch_id).drop("replaced")
        current_table.upsert(
            select_upserts(
                clean_dates(batch_df), existing, FILE_LINEAGE_COLUMNS, "receipt_id"
            ),
            batch_id,
        )
        deltas = get_open_deltas(current_table.changed_in(batch_id))
        net_deltas = aggregate_open_deltas(deltas).join(
            prefilter_by_batch_keys(domain_lookup, deltas, "receipt_id"), "receipt_id"
        )
        domain_totals.add(
            net_deltas.selectExpr("email_domain", "change AS open_count"),
            batch_id,
            aggregate_counts,
        )

    open_versions = raw_opens.select("id", "receipt_id", "date", *FILE_LINEAGE_COLUMNS)
    return start_job(open_versions, namespace, "rank_domains", process_batch, every)
