"""Test that results stay exact after mid-task failures and cache loss, both of which follow executor loss."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from openslip.plans import streams, versions
from openslip.sinks.incremental import BatchLog
from openslip.sources.tables import read_table
from tests.support.compare import assert_same_rows, run_sql


def read_unreliably(*table) -> DataFrame:
    """Read a table, failing the first attempt of each task after it has emitted some rows."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up task failure")

    df = read_table(*table)
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_ranking_hot_keys_recovers_from_task_failures(
    spark, strained, monkeypatch, odd_dir
):
    monkeypatch.setattr(versions, "read_table", read_unreliably)
    assert_same_rows(
        versions.version_rank(spark, odd_dir),
        run_sql(versions.VERSION_RANK_SQL, odd_dir)[1],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(versions.merge_receipts, versions.MERGE_RECEIPTS_SQL, id="merge"),
        pytest.param(
            streams.stream_receipt_outcomes,
            streams.STREAM_RECEIPT_OUTCOMES_SQL,
            id="stream",
        ),
    ],
)
def test_tables_stay_consistent_when_cache_is_lost_between_writes(
    spark, strained, monkeypatch, odd_dir, job, statement
):
    original_write = BatchLog.write

    def clear_cache_and_write(*args) -> None:
        spark.catalog.clearCache()
        original_write(*args)

    monkeypatch.setattr(BatchLog, "write", clear_cache_and_write)
    assert_same_rows(job(spark, odd_dir), run_sql(statement, odd_dir)[1])
