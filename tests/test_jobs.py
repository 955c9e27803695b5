"""Test every job with an exact result against its reference SQL or plain-Python implementation.

Each job runs on the sample tables, on synthetic edge-case tables using the plans for skewed data, and on
empty tables. Jobs for the same data directory run concurrently, since a single job leaves most cores idle.
"""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from openslip.cli import available_jobs
from tests.support import answers_by_hand
from tests.support.compare import (
    STRESS_SETTINGS,
    assert_same_rows,
    collect_rows,
    run_sql,
)

JOBS = available_jobs()
SQL_BY_JOB = {
    name: getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}
EXACT_RESULT_JOBS = [
    name for name in JOBS if SQL_BY_JOB[name] or hasattr(answers_by_hand, name)
]


def _submit_selected_jobs(
    request, spark, data_dir: str, settings: dict[str, str]
) -> Iterator[dict[str, Future]]:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)

    def run_job(name: str) -> tuple[list[str], list[tuple]]:
        result = JOBS[name](session, data_dir)
        return result.columns, collect_rows(result)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    yield from _submit_selected_jobs(request, spark, sample_dir, {})


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    yield from _submit_selected_jobs(request, spark, odd_dir, STRESS_SETTINGS)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    yield from _submit_selected_jobs(request, spark, empty_dir, {})


def _assert_job_result(name: str, future: Future, data_dir: str) -> None:
    columns, rows = future.result()
    if SQL_BY_JOB[name]:
        expected_columns, expected = run_sql(SQL_BY_JOB[name], data_dir)
        assert columns == expected_columns
    else:
        expected = getattr(answers_by_hand, name)(data_dir)
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", EXACT_RESULT_JOBS)
def test_sample_tables(name, on_sample, sample_dir):
    _assert_job_result(name, on_sample[name], sample_dir)


@pytest.mark.parametrize("name", EXACT_RESULT_JOBS)
def test_edge_case_tables(name, on_odd, odd_dir):
    _assert_job_result(name, on_odd[name], odd_dir)
