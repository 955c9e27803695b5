"""Connected components for graphs with long chains and very high-degree nodes.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), to rewire edges into a star around each component's smallest node. After each
iteration, tasks also contract the edges in their own partitions, which avoids most iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.errors import ConvergenceError
from openslip.operators.joins import salted_join
from openslip.operators.skew import HotKeys, find_hot_keys
from openslip.workspace import Scratch

_MAX_ITERATIONS = 100
_BATCHES_PER_CONTRACTION = 100
_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return each connected ``node`` with its ``component`` and the component's ``size``.

    ``edges`` must have two non-null node columns. Self-loops are ignored. A component's id is its smallest node.
    The result is backed by ``scratch``, or by a new scratch directory if none is given.
    """
    scratch = scratch or Scratch(edges.sparkSession, "components")
    with Scratch(edges.sparkSession, "passes") as iteration_scratch:
        parent_edges = iteration_scratch.keep(_orient_edges(edges))
        edge_count = parent_edges.count()
        num_partitions = edge_count // _EDGES_PER_TASK + 1
        for _ in range(_MAX_ITERATIONS):
            parent_edges = scratch.keep(
                parent_edges.hint("rebalance", "parent")
                .coalesce(num_partitions)
                .mapInArrow(_contract_edges, parent_edges.schema)
            )
            if _is_star_forest(parent_edges):
                return _with_component_sizes(
                    parent_edges,
                    find_hot_keys(parent_edges, ["parent"], at_most=edge_count),
                )
            parent_edges = _small_star(
                iteration_scratch.keep(_large_star(parent_edges))
            )
    raise ConvergenceError(
        f"The components did not settle in {_MAX_ITERATIONS} passes."
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges directed from the larger ``node`` to the smaller ``parent``, without self-loops."""
    endpoints = edges.toDF("a", "b").where("a != b")
    return endpoints.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(
        edges, grandparents, ["parent"], spread_by=["node"], how="left"
    )
    return _orient_edges(joined.select("node", F.coalesce("lowest", "parent")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach the node's other parents to it."""
    joined = salted_join(edges, _get_min_parents(edges), ["node"], spread_by=["parent"])
    return _orient_edges(
        joined.selectExpr("if(parent = lowest, node, parent)", "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("degree")
    )
    return degrees.where("parents > 0 AND degree > 1").isEmpty()


def _with_component_sizes(stars: DataFrame, hot: HotKeys) -> DataFrame:
    sizes = stars.groupBy("parent").agg((F.count("*") + 1).alias("size"))
    leaves = salted_join(stars, sizes, ["parent"], spread_by=["node"], hot=hot).select(
        "node", "parent", "size"
    )
    return leaves.union(sizes.select("parent", "parent", "size")).toDF(
        "node", "component", "size"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into stars with the same connectivity."""
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        nodes = (
            pa.chunked_array([*edges["node"].chunks, *edges["parent"].chunks])
            .unique()
            .sort()
        )
        endpoints = np.stack(
            [
                pc.index_in(edges[column], nodes).to_numpy()
                for column in ("node", "parent")
            ]
        )
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(leaves), "parent": nodes.take(root[leaves])}
        )
