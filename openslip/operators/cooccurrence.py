"""Item co-occurrence across baskets, computed without exploding baskets into pairs.

Each task treats its baskets as rows of a matrix X and accumulates the Gram matrix X'X. A basket's
cost is independent of how many of the items it contains, and only partial sums are shuffled.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TILE_ITEMS = 512
_BASKETS_PER_MATRIX = 8192
_TILES_SUMMED_TOGETHER = 32


def compute_cooccurrence(baskets: DataFrame) -> DataFrame:
    """Return each pair ``item_a <= item_b`` that co-occurs in the ``items`` array column, with its ``weight``.

    Items must be non-null and distinct within a basket. The weight is the number of baskets containing the
    pair or, given a ``values`` array column of positive numbers, the sum of the products of the pair's values.
    """
    item_type = baskets.schema["items"].dataType.elementType.simpleString()
    partial_sums = baskets.select(
        [name for name in ("items", "values") if name in baskets.columns]
    ).mapInArrow(
        _partial_sums, f"item_a {item_type}, item_b {item_type}, weight double"
    )
    return partial_sums.groupBy("item_a", "item_b").agg(F.sum("weight").alias("weight"))


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tiles = (
        tile
        for batch in batches
        for start in range(0, len(batch), _BASKETS_PER_MATRIX)
        for tile in _gram_matrix_tiles(batch.slice(start, _BASKETS_PER_MATRIX))
    )
    for tile_group in batched(tiles, _TILES_SUMMED_TOGETHER):
        summed = (
            pa.concat_tables(tile_group)
            .group_by(["item_a", "item_b"], use_threads=False)
            .aggregate([("weight", "sum")])
        )
        yield from summed.rename_columns({"weight_sum": "weight"}).to_batches()


def _gram_matrix_tiles(baskets: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield the upper triangle of X'X in tiles, so memory use does not grow with the number of items."""
    items = baskets["items"].flatten()
    distinct_items = items.unique().sort()
    row_indices = np.repeat(
        np.arange(len(baskets)), pc.list_value_length(baskets["items"]).to_numpy()
    )
    col_indices = pc.index_in(items, distinct_items).to_numpy()
    values = (
        baskets["values"].flatten().to_numpy()
        if "values" in baskets.schema.names
        else np.ones(len(items))
    )

    def build_column_block(offset: int) -> np.ndarray:
        matrix = np.zeros(
            (len(baskets), min(_TILE_ITEMS, len(distinct_items) - offset))
        )
        in_block = (col_indices >= offset) & (col_indices < offset + _TILE_ITEMS)
        matrix[row_indices[in_block], col_indices[in_block] - offset] = values[in_block]
        return matrix

    for left_offset in range(0, len(distinct_items), _TILE_ITEMS):
        left_block = build_column_block(left_offset)
        for right_offset in range(left_offset, len(distinct_items), _TILE_ITEMS):
            tile = (
                np.triu(left_block.T @ left_block)
                if left_offset == right_offset
                else left_block.T @ build_column_block(right_offset)
            )
            a, b = tile.nonzero()
            yield pa.table(
                {
                    "item_a": distinct_items.take(left_offset + a),
                    "item_b": distinct_items.take(right_offset + b),
                    "weight": tile[a, b],
                }
            )
