"""Helpers for comparing results as multisets of rows."""

import io
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
import pytest
from pyspark.sql import DataFrame

STRESS_SETTINGS = {
    "spark.openslip.hotKeyRows": "20",
    "spark.openslip.largeCsvBytes": "150",
    "spark.openslip.skippingBytes": "0",
    "spark.openslip.snapshotEvery": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def collect_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, using Arrow so that the local time zone does not affect timestamps."""
    if isinstance(result, DataFrame):
        return list(
            zip(
                *(column.to_pylist() for column in result.toArrow().columns),
                strict=True,
            )
        )
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [value for value in row if isinstance(value, float)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the event tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in ("raw_receipts", "raw_opens", "receipt_events", "open_events"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()
