"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from openslip.cli import available_jobs
from openslip.datasets import OPENS
from openslip.sources.archives import read_member_blocks
from openslip.sources.tables import read_table
from openslip.workspace import Scratch
from tests.support.compare import get_physical_plan

JOBS = available_jobs()
STORED_TABLE_JOBS = (
    "amount_opened",
    "amount_unopened",
    "approx_amount_quantiles",
    "audit_loaded_tables",
    "avg_opens_all",
    "brand_scorecard",
    "daily_brand_trend",
    "domain_open_rate_drops",
    "engagement_by_hour_of_week",
    "engagement_cube",
    "engagement_report",
    "open_rate_by_amount_decile",
    "opens_by_brand",
    "opens_by_domain",
    "orphan_opens",
    "recipient_profiles",
    "repeat_purchase_after_open",
    "time_to_first_open",
    "unopened_receipts",
)


def get_scanned_columns(plan: str) -> set[frozenset[str]]:
    return {
        frozenset(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    }


@pytest.mark.parametrize("name", STORED_TABLE_JOBS)
def test_analytics_jobs_avoid_python_udfs_header_scans_and_forced_broadcasts(
    spark, configure, monkeypatch, odd_dir, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    scratch_plans, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: scratch_plans.append(get_physical_plan(df))
        or original_keep(scratch, df),
    )
    plan = get_physical_plan(JOBS[name](spark, odd_dir)) + "".join(scratch_plans)
    assert not re.search("Broadcast|Cartesian|Python|Arrow|Pandas|collect_list", plan)
    assert not any("headers" in columns for columns in get_scanned_columns(plan))


def test_opens_by_brand_scans_only_required_columns(spark, odd_dir):
    plan = get_physical_plan(JOBS["opens_by_brand"](spark, odd_dir))
    assert get_scanned_columns(plan) == {
        frozenset({"id", "brand_id"}),
        frozenset({"receipt_id"}),
    }


def test_cutoff_filter_is_pushed_down_to_both_scans(spark, odd_dir):
    pushed_filters = re.findall(
        "PushedFilters: .*",
        get_physical_plan(JOBS["open_survival_curve"](spark, odd_dir)),
    )
    assert pushed_filters and all(
        "LessThan(date,2024-01-01" in filters for filters in pushed_filters
    )


def test_dedup_latest_uses_partial_aggregation_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(JOBS["dedup_latest"](spark, odd_dir))
    assert "partial_min_by" in plan and "Window" not in plan


def test_current_and_history_are_written_in_one_pass(spark, namespace):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    ranked_df = spark.range(5).selectExpr("id", "id % 2 AS row_num")
    namespace.replace_versions(
        OPENS, ranked_df.mapInArrow(count_rows, ranked_df.schema)
    )
    assert rows_computed.value == 5
    assert (
        namespace.table(OPENS.name).count(),
        namespace.table(OPENS.history_name).count(),
    ) == (3, 2)


def test_archives_are_scanned_once_for_small_and_large_members(
    spark, strained, odd_dir
):
    blocks_df = read_member_blocks(read_table(spark, odd_dir, "event_archives"))
    blocks_df.collect()
    assert "ReusedExchange" in get_physical_plan(blocks_df)


def test_top_domains_per_brand_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(JOBS["top_domains_per_brand"](spark, odd_dir)),
    )
