"""Test the statistical analyses on a few synthetic receipts against hand-calculated results."""

from datetime import datetime, timedelta
from math import sqrt

import pytest

from openslip.analytics import amounts, brands, timing
from openslip.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows


def day(days: float) -> datetime:
    return datetime(2023, 1, 1) + timedelta(days=days)


def make_receipts_df(spark, count: int, sent=None, amounts=None, headers=None):
    """Build a DataFrame of receipts for brand 1, with sequential IDs starting at 0."""
    columns = [
        map(day, sent or [0] * count),
        amounts or [None] * count,
        headers or [None] * count,
    ]
    rows = [
        (n, time, 1, amount, None, text, 0)
        for n, (time, amount, text) in enumerate(zip(*columns, strict=True))
    ]
    return spark.createDataFrame(rows, SCHEMAS["receipt_events"])


def make_opens_df(spark, *opens: tuple[int, float]):
    rows = [
        (n, receipt_id, day(day_offset), None, 0)
        for n, (receipt_id, day_offset) in enumerate(opens)
    ]
    return spark.createDataFrame(rows, SCHEMAS["open_events"])


def test_mann_whitney_u_for_opened_vs_unopened_amounts(spark):
    # Opened 2, 3, 5 vs. unopened 1, 2: five of six pairs are greater and one ties, so U = 5.5. Var(U) = 6 * 114 / 240.
    receipts_df = make_receipts_df(spark, 5, amounts=[2.0, 3.0, 5.0, 1.0, 2.0])
    result_df = amounts.compare_amounts_by_brand(
        receipts_df, make_opens_df(spark, (0, 1), (1, 1), (2, 1), (2, 2))
    )
    assert_same_rows(result_df, [(1, 3, 2, 5.5 / 6, 2.5 / sqrt(2.85))])


def test_amount_outliers(spark):
    # On the log2(1 + amount) scale, Q1 = 0 and Q3 = 2. The upper fence is Q3 + 1.5 * IQR = 5, or an amount of 31.
    receipts_df = make_receipts_df(
        spark, 9, amounts=[0.0, 0.0, 0.0, 2.0, 2.0, 2.0, 3.0, 31.0, 31.5]
    )
    assert_same_rows(
        amounts.find_amount_outliers(receipts_df), [(8, 1, 31.5, 2.0, 31.0)]
    )


def test_open_rate_by_header(spark):
    receipts_df = make_receipts_df(
        spark, 11, headers=['{"Mailer": "a"}'] * 10 + ['{"mailer": 1}']
    )
    rates_df = brands.open_rate_by_header(
        receipts_df, make_opens_df(spark, (0, 1), (1, 1), (1, 2)), ["mailer"]
    )
    actual = {row[1]: row[2:] for row in collect_rows(rates_df)}
    assert actual["a"] == pytest.approx((10, 2, 0.2, 0.0567, 0.5098), abs=1e-4)
    assert actual[None] == pytest.approx((1, 0, 0.0, 0.0, 0.7935), abs=1e-4)


def test_open_survival_curve(spark):
    # One of five receipts is opened on day 0. Receipt 4 is censored after 1.5 days, leaving three at risk on day 2.
    receipts_df = make_receipts_df(spark, 5, sent=[0, 0, 0, 0, 8.5])
    opens_df = make_opens_df(
        spark, (0, 0.5), (0, 3), (1, 2.5), (2, -1), (3, 11), (4, 10.5)
    )
    assert_same_rows(
        timing.open_survival_curve(receipts_df, opens_df, day(10)),
        [(1, 0, 5, 1, 0.8), (1, 2, 3, 1, 1.6 / 3)],
    )
