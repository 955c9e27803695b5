"""Test incremental table updates: rewrite scope, idempotency and crash recovery."""

import re
from datetime import date, datetime

import pytest

from openslip.datasets import RECEIPTS
from openslip.errors import BatchUnavailableError, PublishError
from openslip.loading.brand_totals import BrandTotals
from openslip.loading.daily_opens import DailyOpens
from openslip.loading.merging import MergeTarget
from openslip.sinks.incremental import BatchLog, RunningTotals, UpsertTable
from openslip.sinks.partitioned import PartitionedTable
from openslip.sinks.upkeep import find_unused_folders
from openslip.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.crashes import crash_before


def january_date(day: int) -> datetime:
    return datetime(2024, 1, day)


@pytest.fixture
def receipts(spark):
    rows = [(key, january_date(2), 10, 1.0, None, None, 0) for key in (1, 2, 3)]
    return spark.createDataFrame(rows, SCHEMAS["receipt_events"])


@pytest.fixture
def raw_receipts(spark):
    """Receipt 1 is updated, 2 is redelivered with the same date, 3 has a bad date, and 4 is new and duplicated."""
    dates = [(1, "2024-01-03"), (2, "1/2/2024"), (3, "junk"), (4, None), (4, None)]
    rows = [(key, text, 20, "$2.00", None, None, "a.csv", key) for key, text in dates]
    return spark.createDataFrame(rows, SCHEMAS["raw_receipts"])


@pytest.fixture
def opens(spark):
    rows = [
        (1, 1, january_date(1)),
        (2, 2, january_date(2)),
        (3, 4, None),
        (4, 3, january_date(4)),
    ]
    return spark.createDataFrame(
        [(*row, None, 0) for row in rows], SCHEMAS["open_events"]
    )


@pytest.fixture
def raw_opens(spark):
    """Opens 2 and 3 move and leave their day partitions empty, 4 is stale, 5 is new, and 6 has a bad date."""
    rows = [
        (2, 1, "2024-01-05"),
        (3, 4, "2024-01-04"),
        (4, 1, "2024-01-01"),
        (5, 3, "2024-01-05"),
        (6, 1, "junk"),
    ]
    return spark.createDataFrame(
        [(*row, None, "a.csv", row[0]) for row in rows], SCHEMAS["raw_opens"]
    )


def test_upserts_across_snapshots_and_replayed_batches(spark, configure, namespace):
    def flatten(groups: dict) -> list[tuple]:
        return [(key, value) for key, values in groups.items() for value in values]

    expected = {}
    batches = [
        {1: "ab", None: "b", 2: "c"},
        {1: "x", None: "dd"},
        {3: "e", 2: "yz"},
        {},
        {1: "f"},
    ]
    for batch_id, batch in enumerate(batches):
        # The snapshot interval is fixed at table creation; later changes are ignored.
        configure({"spark.openslip.snapshotEvery": 2 + batch_id})
        table = UpsertTable(namespace, "pairs", ["key"])
        df = spark.createDataFrame(flatten(batch), "key int, value string")
        for _ in range(2):
            assert_same_rows(
                table.stored_for(df, batch_id),
                flatten({k: expected[k] for k in batch if k in expected}),
            )
            table.upsert(df, batch_id)
        expected |= batch
        assert_same_rows(table.read(), flatten(expected))
    assert_same_rows(table.changes.batch(4).select("key", "value"), flatten(expected))
    assert_same_rows(table.changed_in(4), [(1, "f")])
    assert_same_rows(table.as_of(3).where("key IN (1, 3)"), [(1, "x", 1), (3, "e", 2)])
    assert table.changes.partitions() == ["0", "2", "3", "4"]
    with pytest.raises(BatchUnavailableError):
        table.as_of(1)
    table.upsert(df, 5)
    assert table.changes.partitions() == ["4", "5"]
    assert_same_rows(table.read(), flatten(expected))
    assert len(find_unused_folders(namespace)) == len(batches) + 4


def test_small_batches_avoid_full_table_scan_and_rewrite(
    spark, configure, strained, namespace
):
    configure({"spark.sql.adaptive.enabled": False})
    table = UpsertTable(namespace, "pairs", ["key"])
    df = spark.range(2_000_000).selectExpr("id AS key", "-id AS value")
    table.upsert(df, 0)
    initial_files = set(table.changes.read().inputFiles())
    batch_df = df.where("key IN (5, 1999000)")
    matched_df = table.stored_for(batch_df, 1)
    assert sorted(map(tuple, matched_df.collect())) == [(5, -5), (1999000, -1999000)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0 < scan.metrics().apply("numOutputRows").value() < 200_000
        and "parquet" in scan.nodeName()
    )

    for batch_id in range(1, 6):
        table.upsert(batch_df, batch_id)
    assert (
        table.changes.partitions() == ["0", "4", "5"]
        and table.changes.batch(4).count() == 2
    )
    assert initial_files <= set(table.changes.read().inputFiles())


def test_upsert_table_is_not_shuffled_regardless_of_batch_size(
    spark, configure, strained, namespace
):
    table = UpsertTable(namespace, "pairs", ["key"])
    df = spark.range(100).selectExpr("nullif(id, 0) AS key", "id")
    for batch_id in range(2):
        table.upsert(df, batch_id)
    configure(
        {
            "spark.sql.shuffle.partitions": 3 * table.changes.buckets,
            "spark.openslip.buckets": 1,
        }
    )
    table = UpsertTable(namespace, "pairs", ["key"])
    assert "Exchange" not in get_physical_plan(table.read())
    matched_df = table.stored_for(df, 2)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(matched_df)
    )
    assert shuffle_inputs and all(
        re.fullmatch(r"_key#\d+", columns) for columns in shuffle_inputs
    )
    assert_same_rows(matched_df, df)


def test_running_totals_count_replayed_batch_once(spark, namespace):
    totals = RunningTotals(namespace, "totals")
    for batch_id in (0, 0, 1, 2, 2):
        totals.add(
            spark.range(batch_id + 2),
            batch_id,
            lambda df: df.selectExpr("sum(id) AS id"),
        )
    assert (collect_rows(totals.as_of(1)), collect_rows(totals.read())) == (
        [(4,)],
        [(10,)],
    )
    with pytest.raises(BatchUnavailableError):
        totals.as_of(0)


def test_batch_log_rejects_out_of_order_batch(spark, namespace):
    log = BatchLog(namespace, "numbers")
    log.write(spark.range(1), 3)
    with pytest.raises(PublishError, match="ahead of batch 0"):
        log.write(spark.range(1), 0)


def test_merge_is_idempotent_after_crash_or_replay(namespace, receipts, raw_receipts):
    target = MergeTarget(namespace, RECEIPTS)
    target.start_from(receipts)
    with crash_before(
        BatchLog, "write", lambda log, *_: log.name.endswith("deliveries")
    ):
        target.merge(raw_receipts)
    assert target.merge(raw_receipts) == target.merge(raw_receipts.repartition(3)) == 1
    assert_same_rows(
        target.outcome(1).select("id", "trans_amt", "action", "superseded"),
        [
            (1, 2.0, "updated", 1),
            (2, 1.0, "kept", 1),
            (3, 1.0, "kept", 0),
            (4, 2.0, "inserted", 1),
        ],
    )
    assert_same_rows(
        namespace.table(RECEIPTS.history_name).select("id", "brand_id"),
        [(1, 10), (2, 20), (4, 20)],
    )
    assert collect_rows(target.quarantine.read().select("id", "date", "reason")) == [
        (3, "junk", "bad_date")
    ]

    assert target.merge(raw_receipts.where("id = 3").replace("junk", "2024-02-01")) == 2
    assert_same_rows(
        namespace.table(RECEIPTS.name).select("id", "brand_id"),
        [(1, 20), (2, 10), (3, 20), (4, 20)],
    )


def test_merge_reports_unchanged_rows_when_writing_snapshot(
    configure, namespace, receipts, raw_receipts
):
    configure({"spark.openslip.snapshotEvery": 1})
    target = MergeTarget(namespace, RECEIPTS)
    target.start_from(receipts)
    actions = target.outcome(target.merge(raw_receipts)).select("id", "action")
    assert_same_rows(
        actions, [(1, "updated"), (2, "kept"), (3, "kept"), (4, "inserted")]
    )


def test_stored_rows_survive_crash_before_view_creation(
    spark, namespace, receipts, raw_receipts
):
    target = MergeTarget(namespace, RECEIPTS)
    target.start_from(receipts)
    spark.sql(f"DROP VIEW {namespace.identifier(target.versions.current.name)}")
    target.merge(raw_receipts)
    assert_same_rows(
        namespace.table(RECEIPTS.name).select("id", "brand_id"),
        [(1, 20), (2, 10), (3, 10), (4, 20)],
    )


def test_first_merge_does_not_require_initial_load(namespace, raw_receipts):
    target = MergeTarget(namespace, RECEIPTS)
    actions = target.outcome(target.merge(raw_receipts)).select("id", "action")
    assert_same_rows(actions, [(key, "inserted") for key in (1, 2, 4)])


@pytest.mark.parametrize(
    "crash",
    [
        (BatchLog, "write", lambda log, *_: log.name.endswith("journal")),
        (PartitionedTable, "swap"),
        (BatchLog, "write", lambda log, *_: log.name.endswith("deliveries")),
    ],
    ids=["before the journal", "before the swap", "after the swap"],
)
def test_merge_recovers_from_crash_and_rewrites_only_changed_partitions(
    namespace, opens, raw_opens, crash
):
    table = DailyOpens(namespace)
    table.start_from(opens)
    unchanged_files = {
        path for path in table.read().inputFiles() if "2024-01-01" in path
    }
    with crash_before(*crash):
        table.merge(raw_opens)
    if table.journal.exists():
        # Simulate the worst case of an interrupted swap: losing a partition that was being replaced.
        namespace.spark.sql(
            f"ALTER TABLE {namespace.identifier('open_events')} DROP PARTITION (day = '2024-01-04')"
        )
    assert table.merge(raw_opens) == table.merge(raw_opens) == 1

    assert_same_rows(
        table.read().selectExpr("id", "day(day)"),
        [(1, 1), (2, 5), (3, 4), (4, 4), (5, 5)],
    )
    assert unchanged_files and unchanged_files <= set(table.read().inputFiles())
    assert table.quarantine.read().count() == 1
    assert_same_rows(
        table.day_report(opens, 1),
        [
            (date(2024, 1, 1), 1, 0, 0, 1, 1),
            (date(2024, 1, 2), 1, 1, 0, 0, 0),
            (None, 1, 1, 0, 0, 0),
            (date(2024, 1, 4), 1, 0, 1, 2, 2),
            (date(2024, 1, 5), 0, 0, 2, 2, 2),
        ],
    )


def test_brand_totals_apply_reassigned_receipts_and_opens_exactly_once(
    namespace, receipts, opens, raw_receipts, raw_opens
):
    totals = BrandTotals(namespace)
    totals.start_from(receipts, opens)
    for _ in range(2):
        assert totals.refresh(receipts, opens, raw_receipts, raw_opens) == 1
    assert_same_rows(totals.comparison(1), [(10, 3, 2, -1), (20, 0, 3, 3)])
    assert_same_rows(totals.table.read(), [(10, 2), (20, 3)])
