"""Cluster locality-sensitive hashing (LSH) buckets of any size into groups of verified matches.

Candidate pairs are never materialized as rows. Members are compared in bounded tiles that emit only a spanning forest.
A bucket larger than one tile is first split into overlapping tiles, which connects duplicates at linear cost.
Only members left outside the bucket's largest cluster are then compared with all others, so no match is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.llm.corpus import Workspace
from openslip.llm.words import counts_to_offsets
from openslip.operators.components import connected_components
from openslip.operators.joins import salted_join

TILE_SIZE = 1024
# One in every _OVERLAP members is also assigned to the next tile of its bucket.
_OVERLAP = 8


@dataclass(frozen=True)
class PairwiseComparator:
    """``describe`` adds a ``payload`` column for each ``node``; ``matches`` returns the pairwise match matrix."""

    describe: Callable[[DataFrame], DataFrame]
    matches: Callable[[pa.Array], np.ndarray]


def cluster_buckets(
    members_df: DataFrame,
    comparator: PairwiseComparator,
    workspace: Workspace,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that matches another node in one of its buckets.

    ``members_df`` has distinct rows of ``bucket``, ``node`` and ``weight`` (the tile capacity the node uses).
    """
    # Spark estimates exploded rows from the source file size, so without the hint it would broadcast millions of rows.
    candidate_buckets_df = _get_candidate_buckets(members_df, tile_size).hint("merge")
    candidates_df = workspace.keep(
        salted_join(members_df, candidate_buckets_df, ["bucket"], ["node"])
    )
    tile_id = _place("tiles")
    in_overlap = (F.col("tiles") > 1) & (F.pmod(F.hash("node"), _OVERLAP) == 0)
    tile_ids = F.when(
        in_overlap, F.array(tile_id, (tile_id + 1) % F.col("tiles"))
    ).otherwise(F.array(tile_id))
    clusters_df = connected_components(
        _find_matching_edges(
            candidates_df.withColumn("tile", F.explode(tile_ids)), comparator
        ),
        workspace,
    )

    oversized_df = candidates_df.where("tiles > 1")
    if not oversized_df.isEmpty():
        extra_edges_df = _find_matching_edges(
            workspace.keep(
                _tile_oversized_buckets(oversized_df, clusters_df, tile_size, workspace)
            ),
            comparator,
        )
        clusters_df = connected_components(
            clusters_df.select("node", "component").union(extra_edges_df), workspace
        )
    return clusters_df.select("node", "component")


def _get_candidate_buckets(members_df: DataFrame, tile_size: int) -> DataFrame:
    """Return buckets with multiple members and their number of ``tiles``, deduplicated by member set."""
    stats_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    grouped = stats_df.where("size > 1").groupBy(
        "members", F.ceil(F.col("weight") / tile_size).alias("tiles")
    )
    return grouped.agg(F.min("bucket").alias("bucket")).drop("members")


def _place(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), F.col(count_col))


def _tile_oversized_buckets(
    oversized_df: DataFrame,
    clusters_df: DataFrame,
    tile_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Tile each bucket as a grid, so that each member outside its largest cluster shares a tile with every member."""
    cluster_id = F.coalesce("component", "node")
    clustered_df = workspace.keep(
        oversized_df.join(clusters_df.drop("size"), "node", "left").withColumn(
            "component", cluster_id
        )
    )
    weights_df = clustered_df.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids_df = weights_df.groupBy("bucket").agg(
        F.max(F.struct("weight", "component")).component.alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_size).alias("rows"),
    )
    # Materialize the grids so Spark knows they are the small side of the join and does not broadcast the members.
    members_df = salted_join(
        clustered_df, workspace.keep(grids_df.where("rows > 0")), ["bucket"], ["node"]
    )

    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    column_tiles = F.transform(
        index_range("rows"), lambda row: row * F.col("tiles") + _place("tiles")
    )
    row_tiles = F.transform(
        index_range("tiles"), lambda column: _place("rows") * F.col("tiles") + column
    )
    tile_ids = F.when(F.col("component") == F.col("largest"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    return members_df.select("bucket", "node", F.explode(tile_ids).alias("tile"))


def _find_matching_edges(
    tiled_df: DataFrame, comparator: PairwiseComparator
) -> DataFrame:
    match_fn = comparator.matches

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, payloads = batch["members"].flatten().flatten()
            roots = np.arange(len(nodes))
            for start, end in pairwise(
                counts_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
            ):
                roots[start:end] = start + _find_component_roots(
                    match_fn(payloads[start:end])
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
            )

    payloads_df = comparator.describe(tiled_df.select("bucket", "tile", "node"))
    tiles_df = payloads_df.groupBy("bucket", "tile").agg(
        F.collect_list(F.struct("node", "payload")).alias("members")
    )
    # Sort the members so that a tile recomputed after a failure yields the same spanning forest.
    return tiles_df.select(F.sort_array("members").alias("members")).mapInArrow(
        emit_edges, "node long, root long"
    )


def _find_component_roots(matching: np.ndarray) -> np.ndarray:
    """Return the lowest index reachable from each node, given a symmetric adjacency matrix with a true diagonal."""
    roots = matching.argmax(axis=1).astype(np.int32)
    while roots.any():
        new_roots = np.where(matching, roots[roots], len(roots)).min(axis=1)
        if (new_roots == roots).all():
            break
        roots = new_roots
    return roots
