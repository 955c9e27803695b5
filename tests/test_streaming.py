"""Test the streaming jobs with out-of-order input and mid-batch crashes."""

from datetime import datetime, timedelta

import pytest

from openslip.datasets import OPENS
from openslip.loading.delivery import REJECTED_ARCHIVES_TABLE
from openslip.sinks.incremental import BatchLog
from openslip.sinks.store import read_versions
from openslip.sources.tables import SCHEMAS
from openslip.streaming import ingest, outcomes, rankings, sessions
from openslip.streaming.inbox import Inbox
from openslip.streaming.runner import watch_table
from tests.support import answers_by_hand, made_up
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.crashes import crash_before


def at(minutes: int) -> datetime:
    return datetime(2024, 3, 10, 1, 30) + timedelta(minutes=minutes)


def crash_before_write(table_name: str):
    return crash_before(BatchLog, "write", lambda log, *_: log.name == table_name)


class LandingZone:
    """A landing directory that serves as the streaming source for one table."""

    def __init__(self, spark, folder, table: str):
        self._spark = spark
        self._folder = str(folder / table)
        self._schema = SCHEMAS[table]

    def add(self, *rows):
        """Append the rows as Parquet and return a streaming DataFrame over the directory."""
        self._spark.createDataFrame(list(rows), self._schema).coalesce(1).write.parquet(
            self._folder, mode="append"
        )
        return watch_table(self._spark, self._folder, self._schema)


@pytest.fixture
def landing(spark, tmp_path):
    return lambda table: LandingZone(spark, tmp_path, table)


def test_streaming_archive_load_matches_full_load(landing, namespace, odd_dir):
    source = landing("event_archives")
    archives = made_up.make_edge_case_tables()["event_archives"]
    ingest.load_archives(source.add(*archives[2:]), namespace).awaitTermination()
    stream = source.add(*archives[:2])
    with crash_before_write("receipt_events_current_changes"):
        ingest.load_archives(stream, namespace).awaitTermination()
    ingest.load_archives(stream, namespace).awaitTermination()

    columns = ("id", "row_num", "index", "receipt_id", "date", "headers")
    assert_same_rows(
        read_versions(OPENS, namespace).select(*columns),
        answers_by_hand.ingest_opens(odd_dir),
    )
    assert namespace.table(REJECTED_ARCHIVES_TABLE).count() == 10
    assert namespace.table("receipt_events").where("id = 'r6'").first().till == 8


def test_upsert_does_not_overwrite_newer_receipt_with_older_version(landing, namespace):
    source = landing("raw_receipts")
    ingest.upsert_receipts(
        source.add((1, "2024-01-02", None, None, None, None, "b", 0)), namespace
    ).awaitTermination()
    stream = source.add(
        (1, "2024-01-01", 5, "1.5", None, None, "a", 0),
        (1, "junk", 5, "1.5", None, None, "a", 1),
    )
    with crash_before_write("receipt_events_quarantine"):
        ingest.upsert_receipts(stream, namespace).awaitTermination()
    ingest.upsert_receipts(stream, namespace).awaitTermination()
    current_df = namespace.table("receipt_events").select(
        "date", "brand_id", "trans_amt", "versions"
    )
    assert collect_rows(current_df) == [(datetime(2024, 1, 2), None, None, 2)]
    assert collect_rows(
        namespace.table("receipt_events_quarantine").select("date", "reason")
    ) == [("junk", "bad_date")]


def test_opens_are_deduplicated_regardless_of_csv_formatting(
    spark, namespace, tmp_path
):
    def run_query():
        inbox = Inbox(spark, str(tmp_path), f"{namespace.location}/inbox")
        ingest.append_distinct_opens(inbox.stream(), namespace).awaitTermination()

    (tmp_path / "_open_events_1.csv").write_text("id,receipt_id,date\no1,,2024-01-02\n")
    run_query()
    (tmp_path / "open_events_2.csv").write_text(
        "date,id\n1/2/2024 0:00,o1\n,o1\njunk,o2\n,o3,surplus\n"
    )
    with crash_before_write("distinct_opens_quarantine"):
        run_query()
    run_query()
    appended_df = namespace.table("distinct_opens").select(
        "id", "receipt_id", "date", "batch_id"
    )
    assert_same_rows(
        appended_df, [("o1", None, datetime(2024, 1, 2), 0), ("o1", None, None, 1)]
    )
    quarantine_df = namespace.table("distinct_opens_quarantine").select(
        "path", "index", "reason"
    )
    assert_same_rows(
        quarantine_df,
        [
            ("open_events_2.csv", 2, "bad_date"),
            ("open_events_2.csv", 3, "surplus_fields"),
        ],
    )


def test_late_records_are_written_to_side_table_exactly_once(landing, namespace):
    body = "id,date\npunctual,2024-01-01 12:00:00\nlate,2024-01-01 11:59:59.5\n"
    stream = landing("csv_files").add(
        (1, "open_events.csv", datetime(2024, 1, 2, 12), body)
    )
    with crash_before_write("daily_lateness_snapshots"):
        ingest.monitor_lateness(stream, namespace).awaitTermination()
    ingest.monitor_lateness(stream, namespace).awaitTermination()
    assert collect_rows(
        namespace.table(ingest.LATE_RECORDS).select("id", "lag_seconds")
    ) == [("late", 86400.5)]
    assert collect_rows(
        namespace.table(ingest.DAILY_LATENESS).select("on_time", "late")
    ) == [(1, 1)]


def test_running_query_counts_late_opens_in_event_time_window(
    spark, landing, namespace
):
    source = landing("open_events")
    receipts_df = spark.createDataFrame([(1, None)], "id long, brand_id long")
    query = rankings.count_hourly_brand_opens(
        source.add((1, 1, at(65), None, 0)), receipts_df, namespace, "1 second"
    )
    try:
        query.processAllAvailable()
        assert namespace.table(rankings.HOURLY_BRAND_OPENS).count() == 1
        source.add(
            (2, 1, at(30), None, 0),
            (3, 1, datetime(1970, 1, 1), None, 0),
            (4, 2, at(0), None, 0),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        namespace.table(rankings.HOURLY_BRAND_OPENS),
        [
            (None, at(30), 2, at(65)),
            (None, datetime(1970, 1, 1), 1, datetime(1970, 1, 1)),
        ],
    )


def test_superseded_open_is_retracted_from_domain_count(spark, landing, namespace):
    source = landing("raw_opens")
    domains_df = spark.createDataFrame(
        [(1, "old.example"), (2, None)], "id long, email_domain string"
    )
    rankings.rank_domains(
        source.add((7, 1, "2024-01-01", None, "b", 0)), domains_df, namespace
    ).awaitTermination()
    assert collect_rows(namespace.table(rankings.DOMAIN_RANKING)) == [
        ("old.example", 1)
    ]
    stream = source.add((7, 2, "1/1/2024", None, "a", 0))
    with crash_before_write("open_events_changes"):
        rankings.rank_domains(stream, domains_df, namespace).awaitTermination()
    rankings.rank_domains(stream, domains_df, namespace).awaitTermination()
    assert collect_rows(namespace.table(rankings.DOMAIN_RANKING)) == [(None, 1)]


def test_opens_count_whether_they_arrive_before_or_after_their_receipt(
    landing, namespace
):
    receipts = landing("receipt_events")
    opens = landing("open_events")

    def run_query(*streams):
        outcomes.track_receipt_outcomes(*streams, namespace).awaitTermination()

    run_query(
        receipts.add(),
        opens.add(
            (1, 1, at(72 * 60), None, 0),
            (2, 2, at(-1), None, 0),
            (5, 9, at(0), None, 0),
        ),
    )
    streams = (
        receipts.add(*[(key, at(0), 5, None, None, None, 0) for key in (1, 2)]),
        opens.add(),
    )
    with crash_before_write(outcomes.EARLY_OPENS):
        run_query(*streams)
    run_query(*streams)
    run_query(
        receipts.add(),
        opens.add((3, 1, at(0), None, 0), (4, 2, at(72 * 60 + 1), None, 0)),
    )
    assert_same_rows(
        namespace.table(outcomes.RECEIPT_OUTCOMES),
        [(1, 5, at(0), 2, at(0), "opened"), (2, 5, at(0), 0, None, "unopened")],
    )
    assert collect_rows(namespace.table(outcomes.EARLY_OPENS).select("open_id")) == [
        (5,)
    ]


def test_late_open_merges_two_sessions(landing, namespace):
    source = landing("open_events")

    def sessionize_opens(*minutes):
        stream = source.add(*[(minute, 1, at(minute), None, 0) for minute in minutes])
        sessions.track_open_sessions(stream, namespace).awaitTermination()
        return namespace.table(sessions.OPEN_SESSIONS)

    assert sessionize_opens(0, 60, 91).count() == 3
    assert_same_rows(
        sessionize_opens(30, -5, 0), [(1, at(-5), at(60), 5), (1, at(91), at(91), 1)]
    )
