"""Join receipts to their opens, the first step of most analyses.

Opens can be heavily skewed towards one receipt, such as a monitoring probe. They are therefore aggregated
per receipt before the join, or the join is salted when each open needs its receipt's date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.functions.addresses import (
    normalize_recipient,
    extract_domain,
    extract_mailbox,
)
from openslip.functions.columns import with_pushdown_barrier
from openslip.functions.timestamps import hours_interval
from openslip.operators.joins import salted_join
from openslip.operators.skew import HotKeys

OPEN_WINDOW_HOURS = 72


def aggregate_opens_by_receipt(opens: DataFrame) -> DataFrame:
    """Return the open count, non-null ID count, and first and last open time per ``receipt_id``, including null."""
    return opens.groupBy("receipt_id").agg(
        F.count("*").alias("opens"),
        F.count("id").alias("identified_opens"),
        F.min("date").alias("first_opened_at"),
        F.max("date").alias("last_opened_at"),
    )


def with_open_metrics(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Add the ``aggregate_opens_by_receipt`` metrics and an ``opened`` flag. Counts are 0 for unopened receipts."""
    open_metrics = aggregate_opens_by_receipt(opens)
    return (
        receipts.drop(*open_metrics.columns)
        .join(open_metrics.withColumnRenamed("receipt_id", "id"), "id", "left")
        .withColumn("opened", F.isnotnull("opens"))
        .fillna(0, ["opens", "identified_opens"])
    )


def join_opens_to_receipts(
    receipts: DataFrame,
    opens: DataFrame,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join opens (``open_id``, ``opened_at``) to receipts (``receipt_id``, ``sent_at``, ...) with a salted join.

    Any other column present in both tables is taken from ``opens``.
    """
    open_events = opens.withColumnsRenamed({"id": "open_id", "date": "opened_at"})
    receipt_details = receipts.drop(*open_events.columns).withColumnsRenamed(
        {"id": "receipt_id", "date": "sent_at"}
    )
    return salted_join(
        open_events,
        receipt_details,
        ["receipt_id"],
        spread_by=["open_id"],
        how=how,
        hot=hot_keys,
    )


def is_timely(opened_at: str, sent_at: str) -> Column:
    """Return whether an open occurred 0 to 72 hours after its receipt was sent. False if either date is null."""
    sent = F.col(sent_at)
    return F.coalesce(
        F.col(opened_at).between(sent, sent + hours_interval(OPEN_WINDOW_HOURS)),
        F.lit(False),
    )


def with_first_open(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Add ``responded_at``, the first open at or after the send time. Receipts with a null date are dropped.

    ``opened`` indicates whether that open occurred within ``OPEN_WINDOW_HOURS``.
    """
    dated_receipts = receipts.where(F.isnotnull("date"))
    first_opens = (
        join_opens_to_receipts(dated_receipts.select("id", "date"), opens)
        .where("opened_at >= sent_at")
        .groupBy(F.col("receipt_id").alias("id"))
        .agg(F.min("opened_at").alias("responded_at"))
    )
    return dated_receipts.join(first_opens, "id", "left").withColumn(
        "opened", is_timely("responded_at", "date")
    )


def with_recipient(receipts: DataFrame) -> DataFrame:
    """Add the normalised ``recipient`` and its ``domain``. Both are null if the address is missing or invalid."""
    return (
        receipts.withColumn("recipient", extract_mailbox("email_address"))
        .withColumn(
            "recipient", with_pushdown_barrier(normalize_recipient("recipient"))
        )
        .withColumn("domain", extract_domain("recipient"))
    )
