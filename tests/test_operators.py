"""Test the general-purpose operators against brute-force results, including hot keys and nulls."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from openslip.operators import cooccurrence as cooccurrence_module
from openslip.operators import joins
from openslip.operators.components import connected_components
from openslip.operators.heavy_hitters import heavy_hitters
from openslip.operators.key_ranges import filter_by_key_ranges
from openslip.operators.quantiles import mean_and_quantiles, with_cumulative_weight
from openslip.operators.sequences import (
    NextValue,
    Position,
    PreviousValue,
    as_of_join,
    with_window_columns,
)
from openslip.operators.similarity import (
    SHORT_TEXT_LENGTH,
    generate_candidate_pairs,
    edit_distance_join,
)
from openslip.operators.skew import HotKeys, find_hot_keys
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.text_by_hand import edit_distance


def get_max_partition_share(df) -> float:
    sizes = Counter(
        partition_id
        for partition_id, *_ in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


def test_hot_keys_are_found_by_sampling(spark, configure):
    configure({"spark.openslip.hotKeyRows": 2000})
    df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert_same_rows(df.where(hot_keys.include(["key"])).distinct(), [(-1,), (None,)])
    assert not find_hot_keys(df.where("key >= 0"), ["key"])


def test_splitting_many_hot_keys_bounds_bucket_size_and_count(spark, strained):
    sizes = {key: 20 + 30_000 // key**2 for key in range(1, 400)}
    num_partitions = 1000
    df = spark.createDataFrame(sizes.items(), "key int, n int").selectExpr(
        "key", "explode(sequence(1, n))"
    )
    buckets = dict(
        collect_rows(
            df.select(
                "key", find_hot_keys(df, ["key"]).pieces(["key"], num_partitions)
            ).distinct()
        )
    )
    assert (
        max(size / buckets[key] for key, size in sizes.items())
        <= sum(sizes.values()) / num_partitions
    )
    assert sum(buckets.values()) - len(buckets) < 45 * num_partitions


def test_range_partitioning_hot_keys_preserves_window_results(spark, strained):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 1, rng.randrange(50)]),
            time,
            time if time % 97 == 0 else None,
        )
        for time in range(900)
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, time int, sparse int")
    window_columns = {
        "position": Position(),
        "before": PreviousValue("sparse"),
        "after": NextValue("time"),
    }
    split_df = with_window_columns(df, ["key"], [F.desc("time")], window_columns)
    assert_same_rows(
        split_df,
        with_window_columns(df, ["key"], [F.desc("time")], window_columns, HotKeys()),
    )


def test_row_numbering_spreads_exact_duplicates_across_partitions(
    spark, strained, configure
):
    configure({"spark.sql.shuffle.partitions": 16})
    duplicates_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "id DIV 8000 AS key", "id DIV 8000 AS time"
    )
    numbered_df = with_window_columns(
        duplicates_df, ["key"], ["time"], {"position": Position()}
    )
    assert sorted(position for *_, position in collect_rows(numbered_df)) == list(
        range(8000)
    )
    assert get_max_partition_share(numbered_df) <= 0.25


def test_as_of_join(spark, strained):
    rng = random.Random(2)
    keys = [None, 1, 1, 1, 2, 3]
    times = [None, *range(40)]
    events = [
        (number, rng.choice([*keys, 4]), rng.choice(times)) for number in range(300)
    ]
    prices = {
        (rng.choice(keys), rng.choice(times)): rng.choice([None, 1, 2, 3])
        for _ in range(30)
    }

    def get_version_as_of(key, time):
        history = [
            (since, price)
            for (k, since), price in prices.items()
            if None not in (key, time, since) and k == key
        ]
        return max(
            (version for version in history if version[0] <= time), default=(None, None)
        )

    events_df = spark.createDataFrame(events, "number int, key int, time int")
    prices_df = spark.createDataFrame(
        [(*pk, price) for pk, price in prices.items()], "key int, since int, price int"
    )
    joined_df = as_of_join(events_df, prices_df, "key", "time", "since")
    assert_same_rows(
        joined_df, [(*event, *get_version_as_of(*event[1:])) for event in events]
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, strained, how):
    fact_df = spark.range(3000).selectExpr(
        "CASE WHEN id % 10 < 8 THEN 5 WHEN id % 10 = 8 THEN id END AS key", "id"
    )
    dimension_df = spark.range(1500).selectExpr("nullif(id, 0) AS key", "-id AS detail")
    salted_df = joins.salted_join(fact_df, dimension_df, ["key"], ["id"], how)
    assert_same_rows(salted_df, fact_df.join(dimension_df, "key", how))
    assert get_max_partition_share(salted_df) < 0.5


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        joins.salted_join(
            spark.range(1), spark.range(1).selectExpr("CAST(id AS INT)"), ["id"], ["id"]
        )


@pytest.mark.parametrize("is_small", [True, False])
def test_prefilter_broadcasts_only_small_batches(
    spark, strained, monkeypatch, is_small
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_KEYS", 4 if is_small else 3)
    df = spark.range(20).selectExpr("nullif(id, 0) AS key")
    result_df = joins.prefilter_by_batch_keys(
        df, spark.createDataFrame([(9,), (9,), (11,), (None,)], "key int"), "key"
    )
    assert_same_rows(result_df, [(9,), (11,), (None,)])
    assert ("Broadcast" in get_physical_plan(result_df)) == is_small


@pytest.mark.parametrize("are_few", [True, False])
def test_anti_join_avoids_hot_key_skew(spark, strained, monkeypatch, are_few):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_KEYS", 100 if are_few else 99)
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 10 < 8 THEN -1 WHEN id % 10 = 8 THEN id END AS key", "id"
    )
    result_df = joins.anti_join_keys(
        df, spark.range(100).toDF("key"), "key", spread_by=["id"]
    )
    assert_same_rows(result_df, df.where("key IS NULL OR key NOT BETWEEN 0 AND 99"))
    assert get_max_partition_share(result_df) < 0.5
    assert ("Broadcast" in get_physical_plan(result_df)) == are_few


@pytest.mark.parametrize("others", [[], [1], [1, None], [None]])
def test_satisfies_not_in_matches_sql_null_semantics(spark, others):
    df = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    other_df = spark.createDataFrame([(other,) for other in others], "other int")
    result_df = df.join(other_df, df.id == other_df.other, "anti").where(
        joins.satisfies_not_in("id", other_df, "other")
    )
    assert_same_rows(result_df, df.where(~F.col("id").isin(other_df)))


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(500)],
        "crowded": [1000 + rng.random() / 1000 for _ in range(300)],
        "tied": [rng.choice([0.0, 0.0, 1.5]) for _ in range(200)],
        "one": [7.0],
        "two": [1.0, 2e9],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    probs = {"low": 0, "median": 0.5, "p90": 0.9, "high": 1}
    df = spark.createDataFrame(rows, "key string, value double")
    result_df = mean_and_quantiles(df, ["key"], "value", "mean", probs)
    assert_same_rows(
        result_df,
        [
            (key, np.mean(v), *np.quantile(v, list(probs.values())))
            for key, v in groups.items()
        ],
    )


def test_cumulative_weight_counts_all_smaller_values(spark):
    counts = {-3.0: 2, 0.0: 5, 1.0: 1, 1.0001: 4, 9e9: 3}
    ranked_df = with_cumulative_weight(
        spark.createDataFrame(list(counts.items()), "value double, n long"),
        [],
        "value",
        "n",
    )
    assert_same_rows(
        ranked_df,
        [
            (v, n, sum(m for w, m in counts.items() if w < v), 15)
            for v, n in counts.items()
        ],
    )


def test_connected_components_of_long_chain_and_star_graphs(spark, strained):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1400), 400)
    spokes = list(range(2000, 2200))
    edges = [
        *pairwise(chain),
        *((2100, spoke) for spoke in spokes),
        (2, 1),
        (1, 2),
        (7, 7),
    ]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, spokes, [1, 2])
        for node in nodes
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_cooccurrence_across_multiple_tiles(spark, strained, monkeypatch):
    monkeypatch.setattr(cooccurrence_module, "_TILE_ITEMS", 7)
    rng = random.Random(5)
    items = [f"{letter}{n}" for letter in "aZé" for n in range(7)]
    baskets = [
        {item: rng.randrange(1, 5) / 2 for item in rng.sample(items, size)}
        for size in [0, 1, 3, 21] * 25
    ]
    expected = defaultdict(float)
    for basket in baskets:
        for a, b in combinations_with_replacement(sorted(basket), 2):
            expected[a, b] += basket[a] * basket[b]
    rows = [(list(basket), list(basket.values())) for basket in baskets]
    result_df = cooccurrence_module.compute_cooccurrence(
        spark.createDataFrame(rows, "items array<string>, values array<double>")
    )
    assert_same_rows(result_df, [(*pair, weight) for pair, weight in expected.items()])


@pytest.mark.parametrize("crowd", [2, 1000])
def test_edit_distance_join_finds_all_pairs_within_two_edits_at_any_length(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr("openslip.operators.similarity.CROWD", crowd)
    rng, texts = random.Random(6), set()
    for length in (
        0,
        1,
        3,
        12,
        *range(SHORT_TEXT_LENGTH - 2, SHORT_TEXT_LENGTH + 4),
        2 * SHORT_TEXT_LENGTH,
    ):
        original = "".join(rng.choices("abcé🧾", k=length))
        for _ in range(14):
            text = original
            for _ in range(rng.randrange(3)):
                position = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
                text = (
                    text[:position]
                    + rng.choice(["", "x"])
                    + text[position + rng.randrange(2) :]
                )
            texts.add(text)
    candidates = [
        (a, b, edit_distance(a, b, at_most=3))
        for a in texts
        for b in texts
        if abs(len(a) - len(b)) <= 2
    ]
    df = spark.createDataFrame([(text,) for text in texts], "a string")
    result_df = edit_distance_join(df, "a", df.toDF("b"), "b", F.lit(True))
    assert_same_rows(result_df, [pair for pair in candidates if pair[2] <= 2])


def test_long_shared_suffix_does_not_generate_candidate_pairs(spark):
    texts_df = spark.range(100).selectExpr(
        "left(md5(string(id)), 12) || '.' || sha2('provider', 384) AS a"
    )
    assert (
        generate_candidate_pairs(texts_df, "a", texts_df.toDF("b"), "b")
        .where("a != b")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "key",
    ["id", "'é' || lpad(hex(id), 5, '0')", "date_from_unix_date(id)::timestamp_ntz"],
)
def test_key_range_filter_stays_selective_with_outlier_key(spark, key):
    table_df = spark.range(100_000).selectExpr("id", f"{key} AS key")
    batch_df = table_df.where("id = 7 OR (id >= 99000 AND id % 3 = 0)")
    result_df = filter_by_key_ranges(table_df, batch_df, "key")
    assert batch_df.subtract(result_df).isEmpty() and result_df.count() <= 1001
    assert filter_by_key_ranges(table_df, batch_df.limit(0), "key").isEmpty()


def test_heavy_hitters_stay_within_error_bound_when_counter_capacity_is_exceeded(spark):
    item_sql = "CASE WHEN id % 5 = 0 THEN 'top' WHEN id % 10 = 1 THEN 'edge' WHEN id % 20 = 2 THEN 'low' ELSE hex(id) END"
    df = spark.range(60_000).selectExpr(
        "'many' AS kind", f"{item_sql} AS item", "2L AS weight"
    )
    extra_df = spark.createDataFrame(
        [("single", "only", 3), ("single", None, 9), ("void", None, 1)], df.columns
    )
    actual = {
        (kind, item): stats
        for kind, item, *stats in collect_rows(
            heavy_hitters(df.union(extra_df), share=0.1)
        )
    }
    assert set(actual) == {("many", "top"), ("many", "edge"), ("single", "only")}
    assert actual["single", "only"] == [3, 3]
    for name, weight in {"top": 24_000, "edge": 12_000}.items():
        estimate, total = actual["many", name]
        assert total == 120_000
        assert weight - 0.01 * total < estimate < weight
