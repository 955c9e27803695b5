"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal samples."""

from dataclasses import dataclass
from math import ceil, log2
from typing import Self

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, stored one per array row. The root is 1; node ``n`` has children ``2n`` and ``2n + 1``.

    A node without a split routes every sample to its left child, so all paths end at the maximum depth.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, samples: np.ndarray, num_trees: int, samples_per_tree: int, seed: int = 0
    ) -> Self:
        """Fit each tree on an independent random subsample."""
        rng = np.random.default_rng(seed)
        sample_size = min(samples_per_tree, len(samples))
        num_leaves = 2 ** ceil(log2(max(sample_size, 2)))
        shape = (num_trees, num_leaves)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            expected_path_length(sample_size),
        )
        for tree in range(num_trees):
            forest._grow(
                tree,
                1,
                samples[rng.choice(len(samples), sample_size, replace=False)],
                0,
                rng,
            )
        return forest

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for normal samples, and higher for anomalies."""
        if not self.usual_length:
            return np.full(len(samples), 0.5)
        num_trees, num_leaves = self.cuts.shape
        row_indices = np.arange(len(samples))
        total_path_length = np.zeros(len(samples))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths, strict=True
        ):
            nodes = np.ones(len(samples), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - num_leaves]
        return 2 ** (-total_path_length / num_trees / self.usual_length)

    def _grow(
        self,
        tree: int,
        node: int,
        samples: np.ndarray,
        num_splits: int,
        rng: np.random.Generator,
    ) -> None:
        num_leaves = self.cuts.shape[1]
        if node >= num_leaves:
            self.path_lengths[tree, node - num_leaves] = (
                num_splits + expected_path_length(len(samples))
            )
            return
        splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
        if not len(splittable_features):
            self._grow(tree, 2 * node, samples, num_splits, rng)
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = samples[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self.features[tree, node], self.cuts[tree, node] = feature, threshold
        self._grow(tree, 2 * node, samples[values <= threshold], num_splits + 1, rng)
        self._grow(tree, 2 * node + 1, samples[values > threshold], num_splits + 1, rng)


def expected_path_length(num_samples: int) -> float:
    """Return the average number of random splits needed to isolate one of ``num_samples`` samples."""
    if num_samples <= 2:
        return max(num_samples - 1.0, 0.0)
    return float(
        2 * (np.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )
