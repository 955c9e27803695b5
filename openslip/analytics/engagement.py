"""The six engagement metrics and the receipt- and open-level queries that support them."""

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.analytics.activity import (
    aggregate_opens_by_receipt,
    join_opens_to_receipts,
    with_open_metrics,
)
from openslip.datasets import OPENS, RECEIPTS
from openslip.functions.addresses import domain_as_written
from openslip.functions.columns import total
from openslip.operators.frames import union_with_label
from openslip.operators.joins import satisfies_not_in
from openslip.operators.quantiles import mean_and_quantiles, with_cumulative_weight
from openslip.sinks.store import TableStore
from openslip.workspace import Scratch

REPORT_TABLE = "engagement_report"

# Receipt columns used by the metrics.
_DIMENSION_COLUMNS = ("brand_id", "trans_amt", "email_domain")


class EngagementMetrics:
    """Engagement metrics for the current receipts and opens tables. Each metric is an independent lazy query.

    All metrics build on a full outer join with one row per receipt. ``has_id`` is null for receipts that
    appear only in opens. Spark simplifies the join and prunes its columns for each metric.
    """

    def __init__(self, receipts: DataFrame, opens: DataFrame):
        receipt_dims = with_email_domain(receipts).select(
            "id", *_DIMENSION_COLUMNS, F.isnotnull("id").alias("has_id")
        )
        derived_columns = {"opened": F.isnotnull("opens"), "receipts": F.lit(1)}
        self._opens = opens
        self._facts = receipt_dims.join(
            aggregate_opens_by_receipt(opens),
            F.col("id") == F.col("receipt_id"),
            "full",
        ).withColumns(
            derived_columns | {f"by_{dim}": F.lit(True) for dim in _DIMENSION_COLUMNS}
        )

    def avg_opens_all(self) -> DataFrame:
        """Return the mean number of opens per receipt, counting unopened receipts as 0."""
        return _compute_avg_opens(self._stored_by("brand_id"))

    def avg_opens_opened(self) -> DataFrame:
        """Return the mean number of opens per opened ``receipt_id``, including unmatched and null IDs."""
        return _compute_avg_opens(self._facts.where("by_brand_id AND opened"))

    def amount_opened(self) -> DataFrame:
        """Return the mean and exact median amount of opened receipts, counting each receipt once."""
        return _compute_amount_stats(self._stored_by("trans_amt").where("opened"))

    def amount_unopened(self) -> DataFrame:
        """Return the mean and exact median amount of unopened receipts.

        Follows ``NOT IN`` semantics: a single open with a null ``receipt_id`` excludes all receipts.
        """
        not_in_condition = satisfies_not_in(
            F.when(F.col("has_id"), True), self._opens, "receipt_id"
        )
        return _compute_amount_stats(
            self._stored_by("trans_amt").where(~F.col("opened") & not_in_condition)
        )

    def opens_by_brand(self) -> DataFrame:
        """Return all brands with opens, sorted by descending open count."""
        return self.open_counts_by("brand_id").orderBy(
            F.desc("open_count"), F.asc_nulls_last("brand_id")
        )

    def opens_by_domain(self) -> DataFrame:
        """Return all email domains with opens, sorted by descending open count. Domains are not normalised."""
        return self.open_counts_by("email_domain").orderBy(
            F.desc("open_count"), F.asc_nulls_last("email_domain")
        )

    def open_counts_by(self, key: str) -> DataFrame:
        """Return unsorted open counts per ``brand_id`` or ``email_domain``. Null keys form their own group."""
        return (
            self._stored_by(key)
            .where("opened")
            .groupBy(key)
            .agg(F.sum("opens").alias("open_count"))
        )

    def store_report(self, store: TableStore) -> DataFrame:
        """Overwrite the report table with all six metrics as ``(question, item, value)`` rows.

        The tables are joined once and pre-aggregated by brand, amount and domain. All metrics use those aggregates.
        """
        status_keys = ("has_id", "opened", "receipt_id")
        facts = self._facts.withColumn(
            "receipt_id", F.when(F.isnotnull("receipt_id"), True)
        )
        totals = facts.groupingSets(
            [[*status_keys, dim] for dim in _DIMENSION_COLUMNS],
            *status_keys,
            *_DIMENSION_COLUMNS,
        ).agg(
            *[(F.grouping(dim) == 0).alias(f"by_{dim}") for dim in _DIMENSION_COLUMNS],
            *[
                F.sum(name).alias(name)
                for name in ("receipts", "opens", "identified_opens")
            ],
        )
        with Scratch(store.spark, "report") as scratch:
            preaggregated = copy(self)
            preaggregated._facts = scratch.keep(totals)
            preaggregated._opens = preaggregated._facts.where("opened")
            return store.replace(REPORT_TABLE, preaggregated._answers())

    def _answers(self) -> DataFrame:
        summary_metrics = (
            self.avg_opens_all,
            self.avg_opens_opened,
            self.amount_opened,
            self.amount_unopened,
        )
        results = {
            metric.__name__: metric().unpivot([], None, "item", "value")
            for metric in summary_metrics
        }
        for metric, key in {
            "opens_by_brand": "brand_id",
            "opens_by_domain": "email_domain",
        }.items():
            results[metric] = self.open_counts_by(key).select(
                F.col(key).cast("string").alias("item"),
                F.col("open_count").cast("double").alias("value"),
            )
        return union_with_label("question", results)

    def _stored_by(self, dim: str) -> DataFrame:
        return self._facts.where(F.col(f"by_{dim}") & F.isnotnull("has_id"))


def generate_engagement_report(store: TableStore) -> DataFrame:
    """Compute the six metrics from the store's current tables and write the report to the same store."""
    return EngagementMetrics(
        store.table(RECEIPTS.name), store.table(OPENS.name)
    ).store_report(store)


def avg_opens_per_opened_receipt(opens: DataFrame) -> DataFrame:
    """Compute ``EngagementMetrics.avg_opens_opened`` from opens alone, as it does not depend on receipts."""
    return _compute_avg_opens(
        aggregate_opens_by_receipt(opens).withColumn("receipts", F.lit(1))
    )


def _compute_avg_opens(facts: DataFrame) -> DataFrame:
    # IDs are unique in current tables, so the non-null ID count equals the distinct count.
    return facts.agg((total("identified_opens") / F.sum("receipts")).alias("avg_opens"))


def _compute_amount_stats(facts: DataFrame) -> DataFrame:
    return mean_and_quantiles(
        facts,
        [],
        "trans_amt",
        "trans_amt_avg",
        {"trans_amt_median": 0.5},
        weight="receipts",
    )


def with_email_domain(receipts: DataFrame) -> DataFrame:
    """Add ``email_domain``, the unnormalised domain used in the domain ranking."""
    return receipts.withColumn("email_domain", domain_as_written("email_address"))


def count_opens_per_receipt(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Return each receipt's count of opens with a non-null ID, and its first and last open time."""
    return with_open_metrics(receipts, opens).selectExpr(
        "id AS receipt_id",
        "brand_id",
        "identified_opens AS open_count",
        "first_opened_at",
        "last_opened_at",
    )


def open_count_distribution(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Return the count, share and cumulative share of receipts for each number of ``opens``."""
    histogram = (
        with_open_metrics(receipts, opens)
        .groupBy("opens")
        .agg(F.count("*").alias("receipts"))
    )
    return with_cumulative_weight(histogram, [], "opens", "receipts").selectExpr(
        "opens",
        "receipts",
        "receipts / group_rows AS share",
        "(rows_below + receipts) / group_rows AS share_up_to",
    )


def get_opened_receipt_ids(opens: DataFrame) -> DataFrame:
    """Return the distinct ``receipt_id`` values, including null."""
    return opens.select("receipt_id").distinct()


def filter_opened_receipts(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Return receipts with at least one open."""
    return receipts.join(get_opened_receipt_ids(opens).toDF("id"), "id", "semi")


def unopened_receipts(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Return receipts with no matching open. ``certain`` is false if a null join key could mask a match."""
    unopened = receipts.join(get_opened_receipt_ids(opens).toDF("id"), "id", "anti")
    return unopened.withColumn("certain", satisfies_not_in("id", opens, "receipt_id"))


def orphan_opens(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Return open metrics for each ``receipt_id`` with no matching receipt, including null."""
    return (
        aggregate_opens_by_receipt(opens)
        .join(receipts.select("id"), F.col("receipt_id") == F.col("id"), "left")
        .where(F.isnull("id"))
        .selectExpr(
            "receipt_id", "opens AS open_count", "first_opened_at", "last_opened_at"
        )
    )


def join_receipts_to_opens(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Left join receipts to opens. Unopened receipts appear once, with null open columns."""
    receipt_details = receipts.select("id", "date", "brand_id")
    open_events = opens.select("id", "receipt_id", "date")
    joined = join_opens_to_receipts(receipt_details, open_events, "right")
    return joined.select("receipt_id", "sent_at", "brand_id", "open_id", "opened_at")


def enriched_opens(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Enrich opens with their receipt's date, brand, amount and email domain. Unmatched opens are dropped."""
    return join_opens_to_receipts(
        with_email_domain(receipts), opens.select("id", "receipt_id", "date")
    ).select(
        "open_id",
        "receipt_id",
        "opened_at",
        "sent_at",
        "brand_id",
        "trans_amt",
        "email_domain",
    )
