"""A BM25 index that uses block-max WAND to find all items reaching a score threshold for a batch of queries.

Blocks are fixed ranges of items, as in Dimopoulos, Nepomnyachiy and Suel, "Optimizing Top-k Document Retrieval
Strategies for Block-Max Indexes" (2013). Blocks whose score upper bound is below the threshold are pruned in one
step, and WAND traversal is then vectorized across the remaining blocks of all queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.llm.words import split_by_weight, concat_ranges, run_starts
from openslip.operators.joins import salted_join
from openslip.operators.skew import find_hot_keys

K1, B = 1.2, 0.75
# Block size does not affect results. Short items have high term weights, so larger blocks would prune poorly.
ITEMS_PER_BLOCK = 4

_MAX_CELLS_PER_BATCH = 2**19
# Tolerance for floating-point differences caused by summation order.
_EPSILON = 1e-9


def compute_term_weights(items: DataFrame) -> DataFrame:
    """Compute the BM25 ``weight`` of each (``item``, ``term``) pair from ``item`` and its ``terms`` array."""
    num_items, mean_length, num_tokens = items.agg(
        F.count("*"), F.avg(F.size("terms")), F.sum(F.size("terms"))
    ).first()
    terms = items.select(
        "item", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    postings = terms.groupBy("item", "length", "term").agg(
        F.count("*").alias("frequency")
    )
    idf = F.log1p((num_items - F.count("*") + 0.5) / (F.count("*") + 0.5))
    idf_by_term = postings.groupBy("term").agg(idf.alias("rarity"))
    tf_denominator = F.col("frequency") + K1 * (
        1 - B + B * F.col("length") / (mean_length or 1)
    )
    hot_keys = find_hot_keys(terms, ["term"], at_most=num_tokens or 0)
    return salted_join(postings, idf_by_term, ["term"], ["item"], hot=hot_keys).select(
        "item",
        "term",
        (F.col("rarity") * F.col("frequency") * (K1 + 1) / tf_denominator).alias(
            "weight"
        ),
    )


@dataclass(frozen=True)
class InvertedIndex:
    """Postings sorted by term, then item. Weights are normalized so a query with all of an item's terms scores 1."""

    size: int
    terms: pd.Index
    postings: np.ndarray
    weights: np.ndarray
    term_maxima: np.ndarray
    term_blocks: np.ndarray
    block_numbers: np.ndarray
    block_maxima: np.ndarray
    block_postings: np.ndarray

    @classmethod
    def build(
        cls, size: int, items: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> Self:
        """Build an index from parallel arrays of item ids, terms and weights. Item ids must be in ``[0, size)``."""
        vocabulary, terms = np.unique(terms, return_inverse=True)
        order = np.lexsort((items, terms))
        items = items[order]
        terms = terms[order]
        weights = weights[order]
        weights = weights / np.bincount(items, weights)[items]
        block_starts = run_starts(terms * size + items // ITEMS_PER_BLOCK)
        return cls(
            size,
            pd.Index(vocabulary),
            terms << 32 | items,
            weights,
            np.maximum.reduceat(weights, run_starts(terms)),
            np.append(run_starts(terms[block_starts]), len(block_starts)),
            items[block_starts] // ITEMS_PER_BLOCK,
            np.maximum.reduceat(weights, block_starts),
            np.append(block_starts, len(items)),
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, item ids and scores of all pairs that reach a positive ``threshold``.

        The inputs are parallel arrays of query ids and indices into ``self.terms``. Duplicate pairs count once.
        """
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[run_starts(pairs)]
        queries = pairs >> 32
        terms = pairs & 0xFFFFFFFF
        threshold = threshold - _EPSILON
        can_reach_threshold = (
            np.bincount(queries, self.term_maxima[terms]) >= threshold
        )[queries]
        queries = queries[can_reach_threshold]
        terms = terms[can_reach_threshold]

        cells_per_query = self.size // ITEMS_PER_BLOCK + 1
        query_offsets = np.append(run_starts(queries), len(queries))
        block_counts = np.diff(self.term_blocks)[terms]
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start, end in split_by_weight(
            np.add.reduceat(block_counts, query_offsets[:-1]) + cells_per_query,
            _MAX_CELLS_PER_BATCH,
        ):
            batch = slice(query_offsets[start], query_offsets[end])
            blocks = concat_ranges(self.term_blocks[terms[batch]], block_counts[batch])
            cell_offsets = np.repeat(
                np.arange(end - start) * cells_per_query,
                np.diff(query_offsets[start : end + 1]),
            )
            cells = np.repeat(
                cell_offsets, block_counts[batch]
            ) + self.block_numbers.take(blocks)
            candidates = np.flatnonzero(
                (np.bincount(cells, self.block_maxima.take(blocks)) >= threshold).take(
                    cells
                )
            )
            for cell, item, score in self._wand(
                cells[candidates], blocks[candidates], threshold
            ):
                hits.append(
                    (
                        queries[query_offsets[start + cell // cells_per_query]],
                        item,
                        score,
                    )
                )
        return tuple(map(np.concatenate, zip(*hits, strict=True)))

    def _wand(
        self, cells: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND over cells. Each cell is a (query, item range) pair with one cursor per query term's block.

        A cell's pivot is the first item at which the cumulative sum of its cursors' block maxima reaches the
        threshold. If all those cursors point to the pivot, it is scored; otherwise they advance to it.
        """
        cursors = self.block_postings[blocks]
        while len(cells):
            order = np.argsort(cells << 32 | self.postings[cursors] & 0xFFFFFFFF)
            cells = cells[order]
            blocks = blocks[order]
            cursors = cursors[order]
            items = self.postings[cursors] & 0xFFFFFFFF
            starts = run_starts(cells)
            sizes = np.diff(starts, append=len(cells))
            prefix_sums = np.cumsum(self.block_maxima[blocks])
            upper_bounds = prefix_sums - np.repeat(
                prefix_sums[starts] - self.block_maxima[blocks[starts]], sizes
            )
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold - _EPSILON, items, self.size), starts
            )

            is_aligned = items[starts] == pivots
            scores = np.add.reduceat(
                self.weights[cursors] * (items == np.repeat(pivots, sizes)), starts
            )
            is_hit = is_aligned & (scores >= threshold)
            yield cells[starts[is_hit]], pivots[is_hit], scores[is_hit]

            gaps = np.repeat(pivots + is_aligned, sizes) - items
            to_advance = np.flatnonzero(gaps > 0)
            cursors[to_advance] = np.searchsorted(
                self.postings, self.postings[cursors[to_advance]] + gaps[to_advance]
            )
            is_in_block = cursors < self.block_postings[blocks + 1]
            cells = cells[is_in_block]
            blocks = blocks[is_in_block]
            cursors = cursors[is_in_block]
