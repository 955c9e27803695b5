"""Classify opens as human or machine-generated (probes, image relays and scanners).

No list of known machines is needed: mail clients and receipts are classified by their aggregate open
behaviour, which also detects slow relays and probes that send no headers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.analytics.activity import join_opens_to_receipts
from openslip.functions.columns import with_pushdown_barrier
from openslip.functions.headers import get_header_value, extract_mail_client
from openslip.functions.timestamps import day_of, seconds_between
from openslip.operators.joins import salted_join
from openslip.operators.skew import find_hot_keys
from openslip.workspace import Scratch

HUMAN = "human"

# Opens within this many seconds of sending are too fast to be human.
INSTANT_OPEN_SECONDS = 10
# A receipt opened on at least this many distinct days is treated as polled by a probe.
POLLING_DAYS_THRESHOLD = 60
# A client is a relay if it has at least this many opens with a known delay, and at least half are instant.
MIN_OPENS_TO_CLASSIFY = 20

# User-agent keywords that identify automated clients.
_USER_AGENT_PATTERNS = {
    "probe": r"(?i)probe|monitor|uptime|healthcheck",
    "relay": r"(?i)relay|proxy|prefetch",
    "scanner": r"(?i)bot\b|crawler|spider|scanner|headless|curl/|wget/|python-",
}


def classify_opens(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Label each open with its ``opener`` (human, probe, relay or scanner) and, for machines, the ``evidence``."""
    hot_receipts = find_hot_keys(opens, ["receipt_id"])
    parsed_opens_df = opens.withColumn(
        "agent", with_pushdown_barrier(get_header_value("headers", "user-agent"))
    ).select(
        "id",
        "receipt_id",
        "date",
        extract_mail_client("agent").alias("client"),
        _classify_user_agent("agent").alias("declared"),
    )
    enriched_df = Scratch(opens.sparkSession, "openers").keep(
        join_opens_to_receipts(
            receipts.select("id", "date", "brand_id"),
            parsed_opens_df,
            "left",
            hot_receipts,
        ).withColumn(
            "is_instant",
            seconds_between("sent_at", "opened_at").between(0, INSTANT_OPEN_SECONDS),
        )
    )
    polled_receipts_df = (
        opens.groupBy("receipt_id")
        .agg(
            (F.count_distinct(day_of("date")) >= POLLING_DAYS_THRESHOLD).alias(
                "is_polled"
            )
        )
        .where("is_polled")
    )
    timed_count = F.count("is_instant")
    relay_clients_df = (
        enriched_df.groupBy("client")
        .agg(
            (
                (timed_count >= MIN_OPENS_TO_CLASSIFY)
                & (2 * F.count_if("is_instant") >= timed_count)
            ).alias("is_relay")
        )
        .where("is_relay")
    )
    hot_clients = find_hot_keys(enriched_df, ["client"])
    flagged_df = salted_join(
        enriched_df,
        polled_receipts_df,
        ["receipt_id"],
        ["open_id"],
        "left",
        hot_receipts,
    )
    flagged_df = salted_join(
        flagged_df, relay_clients_df, ["client"], ["open_id"], "left", hot_clients
    )

    classification = (
        F.when(
            F.col("is_polled"),
            _classification_struct(F.lit("probe"), "receipt_is_polled"),
        )
        .when(
            F.col("is_relay"),
            _classification_struct(F.lit("relay"), "client_opens_instantly"),
        )
        .when(
            F.isnotnull("declared"),
            _classification_struct(F.col("declared"), "agent_names_a_machine"),
        )
        .when(
            F.col("is_instant"),
            _classification_struct(F.lit("scanner"), "opened_instantly"),
        )
        .otherwise(_classification_struct(F.lit(HUMAN), None))
    )
    return flagged_df.withColumn("verdict", classification).select(
        "open_id", "receipt_id", "brand_id", "opened_at", "client", "verdict.*"
    )


def rank_brands_by_human_opens(
    receipts: DataFrame, classified_df: DataFrame
) -> DataFrame:
    """Rank brands by human opens, reporting machine opens in a separate column."""
    is_human = F.col("opener") == HUMAN
    return (
        classified_df.groupBy(F.col("receipt_id").alias("id"))
        .agg(
            F.count_if(is_human).alias("human"), F.count_if(~is_human).alias("machine")
        )
        .join(receipts, "id")
        .groupBy("brand_id")
        .agg(
            F.sum("human").alias("human_opens"), F.sum("machine").alias("machine_opens")
        )
        .orderBy(F.desc("human_opens"), F.asc_nulls_last("brand_id"))
    )


def _classify_user_agent(agent_col: str) -> Column:
    return F.coalesce(
        *[
            F.when(F.col(agent_col).rlike(pattern), kind)
            for kind, pattern in _USER_AGENT_PATTERNS.items()
        ]
    )


def _classification_struct(opener: Column, evidence: str | None) -> Column:
    return F.struct(
        opener.alias("opener"), F.lit(evidence).cast("string").alias("evidence")
    )
