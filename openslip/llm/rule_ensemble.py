"""RuleFit (Friedman and Popescu, 2008): lasso logistic regression on decision paths extracted from boosted trees."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITS_PER_FEATURE = 128
_MIN_LEAF_ROWS = 3
_SHRINKAGE = 0.1
_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 50
_MAX_DESCENT_SWEEPS = 50


class Condition(NamedTuple):
    """A split condition: ``feature > cut`` if ``is_above``, otherwise ``feature <= cut``."""

    feature: str
    is_above: bool
    cut: float

    def test(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        return (
            features[self.feature] > self.cut
            if self.is_above
            else features[self.feature] <= self.cut
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: Mapping):
    """Return a boolean mask of the rows that satisfy every condition in the rule."""
    return reduce(and_, (condition.test(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        n_trees: int,
        max_depth: int,
        penalty: float,
        seed: int,
    ) -> Self:
        """Fit on 0/1 labels. If either class is missing, return an intercept-only model of the smoothed positive rate."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(prior, {})
        # Deduplicate rules that match the same rows, keeping the shortest.
        paths = sorted(
            set(
                _generate_candidate_rules(
                    features, labels, prior, n_trees, max_depth, seed
                )
            ),
            key=lambda r: (-len(r), r),
        )
        rules = list(
            {
                np.packbits(holds(rule, features)).tobytes(): rule for rule in paths
            }.values()
        )
        design = np.column_stack(
            [np.ones(len(labels), bool), *(holds(rule, features) for rule in rules)]
        )
        intercept, *weights = fit_lasso_logistic(design, labels, penalty).tolist()
        return cls(
            intercept,
            {
                rule: weight
                for rule, weight in zip(rules, weights, strict=True)
                if weight
            },
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of label 1 as a single Spark expression."""
        terms = [
            F.when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss with an L1 ``penalty`` on a boolean design matrix. The first column is not penalised.

    Each Newton step solves a quadratic approximation by coordinate descent and is halved until it lowers the loss.
    """
    packed = np.packbits(np.column_stack([design, labels > 0]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    design, labels, sample_weights = (
        design[unique_indices].astype(float),
        labels[unique_indices],
        counts / len(labels),
    )
    penalties = np.r_[0.0, np.full(design.shape[1] - 1, penalty)]

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return sample_weights @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = design.T @ (
            design * (sample_weights * np.maximum(probs * (1 - probs), 1e-6))[:, None]
        )
        step = (
            _coordinate_descent(
                hessian,
                design.T @ (sample_weights * (probs - labels)),
                weights,
                penalties,
            )
            - weights
        )
        while loss(weights + step) > loss(weights) and np.abs(step).max() > _TOLERANCE:
            step /= 2
        weights = weights + step
        if np.abs(design @ step).max() < _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    for _ in range(_MAX_DESCENT_SWEEPS):
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[index, index] * weights[index] - gradient[index]
            new_weight = (
                np.sign(rho)
                * max(abs(rho) - penalties[index], 0.0)
                / hessian[index, index]
            )
            gradient = gradient + hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
    return weights


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield the path to every node of gradient-boosted trees, each fitted on half the rows and half the features."""
    rng = np.random.default_rng(seed)
    thresholds = {
        name: _find_candidate_splits(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(sorted(features))[
            : (len(features) + 1) // 2
        ].tolist()
        stack = [((), np.flatnonzero(rng.random(len(labels)) < 0.5))]
        while stack:
            path, rows = stack.pop()
            splits = [
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in sampled_features
            ]
            gain, index, name = max(splits)
            if gain > 0 and len(path) < max_depth:
                for is_above in (False, True):
                    child = (
                        *path,
                        Condition(name, is_above, float(thresholds[name][index])),
                    )
                    stack.append((child, rows[(bins[name][rows] > index) == is_above]))
                    yield child
            elif path:
                log_odds[holds(path, features)] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )


def _find_candidate_splits(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, taken at evenly spaced ranks and in the widest gaps."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    evenly_spaced = np.arange(0, len(gaps), len(gaps) // _SPLITS_PER_FEATURE + 1)
    split_indices = np.union1d(
        evenly_spaced, np.argsort(gaps, kind="stable")[-_SPLITS_PER_FEATURE:]
    )
    return distinct[split_indices] + gaps[split_indices] / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best split's gain and the last bin on its left side, taking the middle split on ties."""
    cum_count, cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bins, weights, 1))
        for weights in (None, residuals, hessians)
    )
    left_scores = cum_residual**2 / (cum_hessian + 1)
    gains = (
        left_scores
        + (cum_residual[-1] - cum_residual) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
        - left_scores[-1]
    )
    gains[np.minimum(cum_count, cum_count[-1] - cum_count) < _MIN_LEAF_ROWS] = 0
    best_bins = np.flatnonzero(gains == gains.max())
    return float(gains.max()), int(best_bins[len(best_bins) // 2])


def _balanced_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
