"""Recommend brands to each recipient using item-based collaborative filtering on brand co-occurrence.

Each of a recipient's brands contributes one vote, distributed across the other brands in proportion to their
shared recipients. Votes from brands with few recipients are smoothed towards overall popularity.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openslip.analytics.activity import with_recipient
from openslip.operators.cooccurrence import compute_cooccurrence
from openslip.workspace import Scratch

_POPULARITY_WEIGHT = 5
# Scale votes to integers so that their sums are exact and independent of summation order.
_VOTE_SCALE = 2**30


def recommend_brands(
    receipts: DataFrame, places: int = 5, max_matrix_cells: int = 2**22
) -> DataFrame:
    """Return each recipient's top brands, ranked by ``place``, excluding brands they already have a receipt from.

    Candidates are scored in blocks of brands. Each block's vote matrix is broadcast, so its size is capped by
    ``max_matrix_cells``. The top-k results of each block are then merged into a running top-k.
    """
    spark = receipts.sparkSession
    scratch = Scratch(spark, "recommendations")
    purchases_df = with_recipient(receipts).dropna(subset=["recipient", "brand_id"])
    baskets_df = scratch.keep(
        purchases_df.groupBy("recipient").agg(F.collect_set("brand_id").alias("items"))
    )
    upper_triangle_df = scratch.keep(compute_cooccurrence(baskets_df))
    pairs_df = upper_triangle_df.union(
        upper_triangle_df.where("item_a < item_b").select("item_b", "item_a", "weight")
    )
    brands = (
        pairs_df.groupBy(F.col("item_a").alias("brand_id"))
        .agg(
            F.max("weight").alias("recipients"),
            (F.sum("weight") - F.max("weight")).alias("shared"),
        )
        .orderBy("brand_id")
        .toArrow()
    )

    brand_type = receipts.schema["brand_id"].dataType.simpleString()
    schema = f"recipient string, place int, brand_id {brand_type}, score double"
    width = max(max_matrix_cells // max(len(brands), 1), 1)

    def score_block(first: int) -> DataFrame:
        block = spark.sparkContext.broadcast(
            (brands["brand_id"], _build_vote_matrix(pairs_df, brands, first, width))
        )
        return baskets_df.mapInArrow(
            partial(_top_k_in_block, block=block, first=first, places=places), schema
        )

    def merge_top_k(acc_df: DataFrame, block_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("recipient").orderBy(F.desc("score"), "brand_id")
        )
        return scratch.keep(
            acc_df.union(block_df)
            .withColumn("place", rank)
            .where(F.col("place") <= places)
        )

    return reduce(
        merge_top_k, map(score_block, range(0, max(len(brands), 1), width))
    ).drop("score")


def _build_vote_matrix(
    pairs_df: DataFrame, brands: pa.Table, first: int, width: int
) -> np.ndarray:
    """Build the matrix of votes from every brand (rows) to each candidate brand in one block (columns)."""
    brand_ids = brands["brand_id"].combine_chunks()
    block = brands.slice(first, width)
    cooccurrence = np.zeros((len(brands), len(block)))
    if len(block):
        in_block = F.col("item_b").between(
            block["brand_id"][0].as_py(), block["brand_id"][-1].as_py()
        )
        block_pairs = pairs_df.where(in_block).toArrow()
        source_indices, candidate_indices = (
            pc.index_in(block_pairs[name], brand_ids).to_numpy()
            for name in ("item_a", "item_b")
        )
        cooccurrence[source_indices, candidate_indices - first] = block_pairs[
            "weight"
        ].to_numpy()
    popularity = block["recipients"].to_numpy() / brands["recipients"].to_numpy().sum()
    shares = (cooccurrence + _POPULARITY_WEIGHT * popularity) / (
        brands["shared"].to_numpy()[:, None] + _POPULARITY_WEIGHT
    )
    return np.floor(shares * _VOTE_SCALE)


def _top_k_in_block(
    batches: Iterator[pa.RecordBatch], block: Broadcast, first: int, places: int
) -> Iterator[pa.RecordBatch]:
    brand_ids = block.value[0].combine_chunks()
    vote_matrix = block.value[1]
    chunk_size = max(1, 2**20 // max(len(brand_ids), 1))
    for baskets in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        basket_indices = np.repeat(
            np.arange(len(baskets)), pc.list_value_length(baskets["items"]).to_numpy()
        )
        interactions = np.zeros((len(baskets), len(brand_ids)))
        interactions[
            basket_indices,
            pc.index_in(baskets["items"].flatten(), brand_ids).to_numpy(),
        ] = 1
        scores = np.where(
            interactions[:, first : first + vote_matrix.shape[1]] > 0,
            -1,
            interactions @ vote_matrix,
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :places]
        rows, ranks = np.nonzero(np.take_along_axis(scores, top_indices, axis=1) >= 0)
        yield pa.record_batch(
            {
                "recipient": baskets["recipient"].take(rows),
                "place": (ranks + 1).astype(np.int32),
                "brand_id": brand_ids.take(first + top_indices[rows, ranks]),
                "score": scores[rows, top_indices[rows, ranks]],
            }
        )
