"""Test sketches against exact results, and models against held-out data and brute-force references."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from openslip.functions.timestamps import timestamp_ntz_literal
from openslip.models import date_formats, forecast, machine_opens, recommendations
from openslip.plans import cleaning, estimates
from openslip.plans.estimates import FORECAST_START, TRAINING_END
from openslip.sources.tables import SCHEMAS, read_stored_events
from tests.support import made_up, text_by_hand
from tests.support.compare import assert_same_rows, collect_rows


@cache
def activity(data_dir: str) -> list[dict]:
    """Return receipts enriched with their recipient, domain and open timestamps."""
    opens = defaultdict(list)
    for event in made_up.read_rows(data_dir, "open_events"):
        if event["receipt_id"] is not None:
            opens[event["receipt_id"]].append(event["date"])
    receipts = made_up.read_rows(data_dir, "receipt_events")
    for receipt in receipts:
        recipient = text_by_hand.recipient(receipt["email_address"])
        domain = recipient and recipient.split("@")[-1]
        receipt |= {
            "recipient": recipient,
            "domain": domain,
            "opens": opens[receipt["id"]],
        }
    return receipts


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for receipt in activity(data_dir):
        if receipt["trans_amt"] is not None:
            groups[receipt["brand_id"], bool(receipt["opens"])].append(
                receipt["trans_amt"]
            )
    rows = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(amounts)) for key, amounts in groups.items()],
    )
    for brand, opened, n, *quantiles in rows:
        amounts = np.array(groups[brand, opened])
        for p, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (amounts < estimate).sum() <= (p + 0.005) * n + 1
            assert (amounts <= estimate).sum() >= (p - 0.005) * n - 1


def test_monthly_and_all_time_reach_are_within_tolerance(spark, data_dir):
    openers = defaultdict(list)
    for receipt in activity(data_dir):
        for opened_at in filter(None, receipt["opens"] if receipt["recipient"] else []):
            for month in (opened_at.date().replace(day=1), None):
                openers[receipt["brand_id"], month].append(receipt["recipient"])
    rows = collect_rows(estimates.approx_brand_reach(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(recipients)) for key, recipients in openers.items()],
    )
    for brand, month, _, reach in rows:
        assert reach == pytest.approx(len(set(openers[brand, month])), rel=0.05, abs=2)


def test_finds_all_heavy_hitter_receipts_and_domains(spark, data_dir):
    opens = made_up.read_rows(data_dir, "open_events")
    exact_counts = {
        "receipt": Counter(
            str(event["receipt_id"])
            for event in opens
            if event["receipt_id"] is not None
        ),
        "domain": Counter(
            r["domain"]
            for r in activity(data_dir)
            for _ in r["opens"]
            if r["recipient"]
        ),
    }
    rows = collect_rows(estimates.approx_heavy_hitters(spark, data_dir))
    for kind, counts in exact_counts.items():
        heavy_hitters = {
            item for item, count in counts.items() if count >= 0.01 * counts.total()
        }
        assert heavy_hitters and heavy_hitters <= {
            row[1] for row in rows if row[0] == kind
        }
    for kind, item, estimate, total in rows:
        assert total == exact_counts[kind].total()
        assert exact_counts[kind][item] >= 0.005 * total
        assert abs(estimate - exact_counts[kind][item]) <= 0.002 * total


def _fit_reference_ridge(data_dir: str) -> dict[tuple, float]:
    receipts = [
        r for r in activity(data_dir) if r["brand_id"] is not None and r["recipient"]
    ]
    feature_pairs = [
        (("brand", str(r["brand_id"])), ("domain", r["domain"])) for r in receipts
    ]
    features = sorted({feature for pair in feature_pairs for feature in pair})
    design = np.array(
        [[feature in pair for feature in features] for pair in feature_pairs], float
    )
    opened = np.array([bool(r["opens"]) for r in receipts], float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(features)),
        design.T @ (opened - opened.mean()),
    )
    keys = zip(features, design.sum(axis=0), design.T @ opened, strict=True)
    return {
        (*feature, n, k): opened.mean() + effect
        for (feature, n, k), effect in zip(keys, effects, strict=True)
    }


def test_effects_match_reference_ridge_solution(spark, data_dir):
    actual = {
        row[:4]: row[4]
        for row in collect_rows(estimates.brand_domain_effects(spark, data_dir))
    }
    assert actual == pytest.approx(_fit_reference_ridge(data_dir), abs=1e-9)


def test_propensity_auc_and_calibration_on_holdout(spark, sample_dir):
    def is_opened(receipt):
        return any(
            time and timedelta(0) <= time - receipt["date"] <= timedelta(hours=72)
            for time in receipt["opens"]
        )

    scored = estimates.open_propensity(spark, sample_dir).toArrow().to_pandas()
    holdout = [
        r for r in activity(sample_dir) if r["date"] and r["date"] >= TRAINING_END
    ]
    assert dict(zip(scored.id, scored.opened, strict=True)) == {
        r["id"]: is_opened(r) for r in holdout
    }
    opened = scored.opened.sum()
    unopened = (~scored.opened).sum()
    assert (
        scored.probability.rank()[scored.opened].sum() - opened * (opened + 1) / 2
    ) / (opened * unopened) > 0.68
    assert scored.probability.mean() == pytest.approx(scored.opened.mean(), abs=0.04)


def test_propensity_ignores_opens_of_scored_receipts(spark, odd_dir, tmp_path):
    tables = made_up.make_edge_case_tables()
    train_ids = {
        receipt[0]
        for receipt in tables["receipt_events"]
        if receipt[1] and receipt[1] < TRAINING_END
    }
    tables["open_events"] = [
        event for event in tables["open_events"] if event[1] in train_ids
    ]
    scored_without_opens = estimates.open_propensity(
        spark, made_up.write_tables(tmp_path, tables)
    )
    scored = collect_rows(estimates.open_propensity(spark, odd_dir).drop("opened"))
    assert scored and all(0 < probability < 1 for _, probability in scored)
    assert_same_rows(
        scored_without_opens, [(key, False, probability) for key, probability in scored]
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    segments = estimates.recipient_segments(spark, sample_dir).toArrow().to_pandas()
    receipts = pd.DataFrame(activity(sample_dir)).assign(
        opened=lambda pdf: pdf.opens.map(bool)
    )
    expected = (
        receipts.groupby("recipient")
        .agg({"index": "size", "opened": "mean", "trans_amt": "mean"})
        .fillna(0)
    )
    assert_same_rows(
        segments.drop(columns="segment").itertuples(index=False), expected.itertuples()
    )
    points = pd.concat(
        [
            np.log1p(segments.receipts),
            segments.open_rate,
            np.log1p(segments.mean_amount),
        ],
        axis=1,
    )
    points = (points - points.mean()) / points.std(ddof=0)
    assert set(segments.segment) == set(range(5))
    assert (
        (points - points.groupby(segments.segment).transform("mean")) ** 2
    ).values.sum() < 0.43 * points.size


def test_forecast_beats_zero_and_seasonal_naive_baselines_without_leakage(
    spark, sample_dir
):
    counts = Counter(
        (r["brand_id"], time.date())
        for r in activity(sample_dir)
        for time in filter(None, r["opens"])
    )
    brands = {
        brand for brand, day in counts if brand is not None and day < FORECAST_START
    }
    days = [FORECAST_START + timedelta(days=n) for n in range(28)]
    rows = collect_rows(estimates.daily_opens_forecast(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(brand, day, counts[brand, day]) for brand in brands for day in days],
    )

    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
    last_week = {
        day: FORECAST_START + timedelta(days=n % 7 - 7) for n, day in enumerate(days)
    }
    assert squared_error < sum(actual**2 for *_, actual, _ in rows)
    assert squared_error < sum(
        (actual - counts[brand, last_week[day]]) ** 2 for brand, day, actual, _ in rows
    )

    receipts, opens = read_stored_events(spark, sample_dir)
    past_only = forecast.forecast_daily_opens(
        receipts, opens.where(F.to_date("date") < FORECAST_START), FORECAST_START
    )
    assert_same_rows(
        past_only, [(brand, day, 0, predicted) for brand, day, _, predicted in rows]
    )


def _split_purchases(data_dir: str) -> tuple[dict, dict]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    for receipt in activity(data_dir):
        if receipt["recipient"] and receipt["date"] and receipt["brand_id"] is not None:
            (train if receipt["date"] < TRAINING_END else holdout)[
                receipt["recipient"]
            ].add(receipt["brand_id"])
    return train, holdout


def test_recommendations_are_unseen_brands_with_consecutive_ranks(spark, data_dir):
    train, _ = _split_purchases(data_dir)
    brands = set().union(*train.values())
    recommended = defaultdict(dict)
    for recipient, rank, brand in collect_rows(
        estimates.brand_recommendations(spark, data_dir)
    ):
        recommended[recipient][brand] = rank
    for recipient, seen in train.items():
        assert set(recommended[recipient]) <= brands - seen
        assert sorted(recommended[recipient].values()) == list(
            range(1, min(5, len(brands - seen)) + 1)
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_dir):
    train, holdout = _split_purchases(sample_dir)
    popularity = Counter(brand for seen in train.values() for brand in seen)
    ranked = sorted(popularity, key=lambda brand: (-popularity[brand], brand))
    baseline = sum(
        bool(holdout[user] & set([b for b in ranked if b not in seen][:5]))
        for user, seen in train.items()
    )
    rows = collect_rows(estimates.brand_recommendations(spark, sample_dir))
    assert (
        len({recipient for recipient, _, brand in rows if brand in holdout[recipient]})
        > 1.8 * baseline
    )


def test_blockwise_recommendations_match_default(spark, odd_dir):
    receipts = read_stored_events(spark, odd_dir)[0].where(
        F.col("date") < timestamp_ntz_literal(TRAINING_END)
    )
    blockwise_df = recommendations.recommend_brands(receipts, max_matrix_cells=24)
    assert_same_rows(blockwise_df, estimates.brand_recommendations(spark, odd_dir))


def test_detects_machine_opens_by_behaviour_and_user_agent(spark, strained):
    sent_at = datetime(2023, 1, 1)
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    # Synthetic traffic: (receipt ID, delay, user agent, expected opener class).
    traffic = [(0, n * day, None, "probe") for n in range(1, 90)]
    traffic += [
        (n, 3 * second if n > 5 else day, "Quick/1", "relay") for n in range(1, 40)
    ]
    traffic += [(n % 9 + 1, n * 600 * second, "Mail/2", "human") for n in range(1, 200)]
    traffic += [
        (1, second, "Mail/2", "scanner"),
        (2, day, "Mozilla/5.0 (LinkBot)", "scanner"),
    ]
    traffic += [
        (None, day, None, "human"),
        (999, second, "Mail/2", "human"),
        (3, -day, "Mail/2", "human"),
    ]
    opens = [
        (n, receipt_id, sent_at + delay, agent and f'{{"User-Agent": "{agent}"}}', 0)
        for n, (receipt_id, delay, agent, _) in enumerate(traffic)
    ]
    rows = [(n, sent_at, int(n > 0), None, None, None, 0) for n in range(40)]
    receipts = spark.createDataFrame(rows, SCHEMAS["receipt_events"])
    classified = machine_opens.classify_opens(
        receipts, spark.createDataFrame(opens, SCHEMAS["open_events"])
    )
    assert_same_rows(
        classified.select("open_id", "opener"),
        [(n, row[-1]) for n, row in enumerate(traffic)],
    )
    assert collect_rows(
        machine_opens.rank_brands_by_human_opens(receipts, classified)
    ) == [(1, 200, 41), (0, 0, 89)]


def test_infers_date_format_per_file(spark, strained):
    rng = random.Random(1)
    formats = {
        "%d/%m/%Y %H:%M": "d/M/yyyy",
        "%m/%d/%Y %I:%M %p": "M/d/yyyy",
        "%d.%m.%y, %H:%M:%S": "d.M.yy",
        "%y-%m-%d %H:%M UTC": "yy-M-d",
        "%Y%m%dT%H%M%SZ": "yyyyMd",
        "%d/%b/%Y:%H:%M:%S +0000": "d/MMM/yyyy",
        "%A, %B %dth, %Y at %I:%M%p": "MMM d, yyyy",
        "%Y年%m月%d %H:%M": "yyyy年M月d",
    }
    times = [
        datetime(2024, 3, 9) + timedelta(minutes=rng.randrange(6 * 1440))
        for _ in range(40)
    ]
    expected = [
        (fmt, n, time.strftime(fmt), inferred_format, time, "ok")
        for fmt, inferred_format in formats.items()
        for n, time in enumerate(times)
    ]
    expected += [
        ("close days", n, f"0{n}/05/2024", "d/M/yyyy", datetime(2024, 5, n), "ok")
        for n in range(1, 5)
    ]
    expected += [
        ("stray", n, "1/5/2024", "M/d/yyyy", datetime(2024, 1, 5), "ok")
        for n in range(30)
    ]
    expected += [
        ("stray", 30, "27/01/2024", "M/d/yyyy", None, "bad"),
        (
            "anchored",
            0,
            "2024-04-03T01:00:00.5+02:00",
            "yyyy-M-d",
            datetime(2024, 4, 2, 23, 0, 0, 500000),
            "ok",
        ),
        ("anchored", 1, "03/04/2024", "d/M/yyyy", datetime(2024, 4, 3), "ok"),
        ("anchored", 2, "03/04/2024 25:00", "d/M/yyyy", None, "bad"),
        (
            "other",
            0,
            "1704067200123",
            "epoch",
            datetime(2024, 1, 1, 0, 0, 0, 123000),
            "ok",
        ),
        (
            "other",
            3,
            "1704067200.5",
            "epoch",
            datetime(2024, 1, 1, 0, 0, 0, 500000),
            "ok",
        ),
        (
            "short offset",
            0,
            "2024-01-05 09:30:00+01",
            "yyyy-M-d",
            datetime(2024, 1, 5, 8, 30),
            "ok",
        ),
        (
            "dots",
            0,
            "05.01.2024 09.30.00",
            "d.M.yyyy",
            datetime(2024, 1, 5, 9, 30),
            "ok",
        ),
        ("packed", 0, "202401050930", "yyyyMd", datetime(2024, 1, 5, 9, 30), "ok"),
        ("four letters", 0, "5 Sept 2024", "d MMM yyyy", datetime(2024, 9, 5), "ok"),
        ("other", 1, "pending", None, None, "bad"),
        ("other", 2, None, None, None, "missing"),
    ]
    raw_df = spark.createDataFrame(
        [row[:3] for row in expected], "source_file string, index long, date string"
    )
    assert_same_rows(date_formats.parse_dates_by_file(raw_df), expected)


def test_inferred_date_formats_match_reference_parser(spark, sample_dir):
    rows = collect_rows(
        cleaning.guess_date_formats(spark, sample_dir).select("date_text", "date")
    )
    assert len(rows) == sum(
        len(made_up.read_rows(sample_dir, name))
        for name in ("raw_receipts", "raw_opens")
    )
    assert [
        text
        for text, date in rows
        if text_by_hand.parse_date_with_status(text)[0] not in (None, date)
    ] == []
