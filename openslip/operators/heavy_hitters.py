"""Single-pass, bounded-memory frequent item detection using mergeable Misra-Gries summaries."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(weighted_items: DataFrame, share: float) -> DataFrame:
    """Return the frequent items of each kind, with their weight ``estimate`` and the kind's ``total``.

    Takes ``(kind, item, weight)`` rows and ignores null items. Estimates never overcount, and undercount
    by less than ``0.1 * share * total``. Every item with at least ``share`` of the total is therefore
    reported, and no item with less than ``0.9 * share`` is.
    """
    counters = ceil(10 / share)
    summaries = (
        weighted_items.select("kind", "item", "weight")
        .dropna()
        .mapInPandas(
            partial(_summarise_partition, counters=counters),
            f"kind string, item {dict(weighted_items.dtypes)['item']}, weight long",
        )
    )
    # Each kind's total is encoded as a null item, which has the largest weight and so sorts first.
    rank_window = Window.partitionBy("kind").orderBy(F.desc("estimate"))
    return (
        summaries.groupBy("kind", "item")
        .agg(F.sum("weight").alias("estimate"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= 1 + ceil(1 / (0.9 * share)))
        .select(
            "kind",
            "item",
            "estimate",
            F.first("estimate").over(rank_window).alias("total"),
        )
        .where(
            F.isnotnull("item") & (F.col("estimate") >= 0.9 * share * F.col("total"))
        )
    )


def _summarise_partition(
    batches: Iterator[pd.DataFrame], counters: int
) -> Iterator[pd.DataFrame]:
    summaries: dict[str, pd.Series] = {}
    totals: dict[str, int] = {}
    for batch in batches:
        for kind, rows in batch.groupby("kind"):
            totals[kind] = totals.get(kind, 0) + rows["weight"].sum()
            counts = pd.concat([summaries.get(kind), rows.set_index("item")["weight"]])
            counts = counts.groupby(level=0, sort=False).sum()
            if len(counts) > counters:
                counts -= counts.nlargest(counters + 1).iloc[-1]
            summaries[kind] = counts[counts > 0]
    for kind, counts in summaries.items():
        items = pd.Series([None, *counts.index], dtype=object)
        yield pd.DataFrame(
            {"kind": kind, "item": items, "weight": [totals[kind], *counts]}
        )
