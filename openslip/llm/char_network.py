"""A small character-level CNN that scores a string in context, with helpers for score calibration.

Strings of any length are split into windows. Each window is embedded with its context, convolved, and pooled
separately over the left context, the window and the right context. A string's score is the maximum over its windows.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np

from openslip.llm.rule_ensemble import sigmoid

CONTEXT_LENGTH = 24
WINDOW = 48

_KERNEL, _EMBEDDING, _FILTERS = 5, 12, 24
_INPUT_LENGTH = WINDOW + 2 * CONTEXT_LENGTH
_CONV_OUTPUT_LENGTH = _INPUT_LENGTH - _KERNEL + 1
_MARGIN = CONTEXT_LENGTH - _KERNEL // 2
_POOLING_REGIONS = (
    slice(0, _MARGIN),
    slice(_MARGIN, _MARGIN + WINDOW),
    slice(_MARGIN + WINDOW, _CONV_OUTPUT_LENGTH),
)
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    string.whitespace,
)
_BATCH, _LEARNING_RATE = 48, 0.01
_INFERENCE_BATCH_SIZE = 512


class Snippet(NamedTuple):
    """A string with its left and right context."""

    before: str
    value: str
    after: str

    def windows(self) -> Iterator[bytes]:
        """Yield consecutive zero-padded windows of the value, each with its context. Non-ASCII becomes ``?``."""
        before = self.before[-CONTEXT_LENGTH:].rjust(CONTEXT_LENGTH, "\0")
        after = self.after[:CONTEXT_LENGTH].ljust(CONTEXT_LENGTH, "\0")
        text = (before + self.value + after).encode("ascii", "replace")
        for start in range(0, max(len(self.value), 1), WINDOW):
            end = CONTEXT_LENGTH + min(start + WINDOW, len(self.value))
            yield text[start:end].ljust(CONTEXT_LENGTH + WINDOW, b"\0") + text[
                end : end + CONTEXT_LENGTH
            ]


@dataclass(frozen=True)
class CharNetwork:
    """Weights for the character and character-class embeddings, the convolution and the output layer."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        snippets: Sequence[Snippet],
        labels: np.ndarray,
        num_steps: int,
        augment_rate: float = 0,
        seed: int = 0,
    ) -> Self:
        """Train with Adam on class-balanced batches, augmenting a fraction ``augment_rate`` of the examples."""
        rng = np.random.default_rng(seed)
        shapes = [
            (_character_features().shape[1], _EMBEDDING),
            (_KERNEL * _EMBEDDING, _FILTERS),
            _FILTERS,
        ]
        shapes += [(len(_POOLING_REGIONS) + 1, _FILTERS), 1]
        weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
        network = cls(*weights)
        char_ids = _encode_windows([next(snippet.windows()) for snippet in snippets])
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        class_indices = np.flatnonzero(labels), np.flatnonzero(~labels)
        for step in range(1, num_steps + 1):
            batch = np.concatenate(
                [rng.choice(indices, _BATCH // 2) for indices in class_indices]
            )
            grads = network.gradients(
                _augment(char_ids[batch], labels[batch], augment_rate, rng),
                labels[batch],
            )
            for weight, grad, m, v in zip(
                weights, grads, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                weight -= (
                    _LEARNING_RATE
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                )
        return network

    def rate(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the uncalibrated logit of each snippet."""
        logits = np.full(len(snippets), -np.inf)
        windows = (
            (index, window)
            for index, snippet in enumerate(snippets)
            for window in snippet.windows()
        )
        for batch in batched(windows, _INFERENCE_BATCH_SIZE):
            snippet_indices, texts = zip(*batch, strict=True)
            np.maximum.at(
                logits, list(snippet_indices), self.forward(_encode_windows(texts))[0]
            )
        return logits

    def forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the logit of each window and the intermediate values needed for backpropagation."""
        embedded = (_character_features() @ self.embedding).take(char_ids, axis=0)
        patches = np.concatenate(
            [
                embedded[:, shift : shift + _CONV_OUTPUT_LENGTH]
                for shift in range(_KERNEL)
            ],
            axis=2,
        )
        activations = np.maximum(patches @ self.kernel + self.kernel_bias, 0)
        value_mask = char_ids[:, CONTEXT_LENGTH : CONTEXT_LENGTH + WINDOW, None] > 0
        pool_weights = (
            value_mask / np.maximum(value_mask.sum(axis=1, keepdims=True), 1)
        ).astype(activations.dtype)
        max_pooled = [activations[:, region].max(axis=1) for region in _POOLING_REGIONS]
        pooled = np.stack(
            [
                *max_pooled,
                (activations[:, _POOLING_REGIONS[1]] * pool_weights).sum(axis=1),
            ],
            axis=1,
        )
        return (
            (pooled * self.output).sum(axis=(1, 2)) + self.output_bias,
            pooled,
            pool_weights,
            activations,
            patches,
        )

    def gradients(self, char_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight array."""
        logits, pooled, pool_weights, activations, patches = self.forward(char_ids)
        grad_logits = ((sigmoid(logits) - labels) / len(labels))[:, None, None]
        grad_pooled = grad_logits * self.output
        grad_activations = np.zeros_like(activations)
        for index, region in enumerate(_POOLING_REGIONS):
            max_indices = activations[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad_activations[:, region],
                max_indices,
                grad_pooled[:, index, None],
                axis=1,
            )
        grad_activations[:, _POOLING_REGIONS[1]] += (
            pool_weights * grad_pooled[:, -1, None]
        )
        grad_activations *= activations > 0

        grad_patches = (grad_activations @ self.kernel.T).reshape(
            len(char_ids), _CONV_OUTPUT_LENGTH, _KERNEL, _EMBEDDING
        )
        grad_embedded = np.zeros((*char_ids.shape, _EMBEDDING), activations.dtype)
        for shift in range(_KERNEL):
            grad_embedded[:, shift : shift + _CONV_OUTPUT_LENGTH] += grad_patches[
                :, :, shift
            ]
        grad_chars = [
            np.bincount(char_ids.ravel(), grad, 128)
            for grad in grad_embedded.reshape(-1, _EMBEDDING).T
        ]
        return [
            _character_features().T @ np.column_stack(grad_chars),
            patches.reshape(-1, _KERNEL * _EMBEDDING).T
            @ grad_activations.reshape(-1, _FILTERS),
            grad_activations.sum(axis=(0, 1)),
            (grad_logits * pooled).sum(axis=0),
            grad_logits.sum(axis=(0, 1)),
        ]


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to calibrated log odds, using Platt scaling with smoothed targets.

    ``counts`` is the number of examples with each score and label.
    """
    num_positives = counts[labels].sum()
    num_negatives = counts[~labels].sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = design.T @ (
            design * (counts * probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (counts * (probs - targets))
        )
    return float(weights[0]), float(weights[1])


def threshold_for_recall(
    scores: np.ndarray, counts: np.ndarray, recall: float, confidence: float
) -> float:
    """Return the highest threshold that achieves ``recall`` on new data with the given ``confidence``.

    ``scores`` are those of positive examples. The number below the true quantile follows a binomial distribution.
    Falls back to the lowest score if there are too few examples for the guarantee.
    """
    total, order = counts.sum(), np.argsort(scores)
    miss_counts = np.arange(int(total * (1 - recall)))
    log_pmf_ratios = np.log(
        (total - miss_counts) / (miss_counts + 1) * (1 - recall) / recall
    )
    cdf = np.cumsum(
        np.exp(np.cumsum(np.append(total * np.log(recall), log_pmf_ratios)))
    )
    return float(
        scores[order][
            np.searchsorted(np.cumsum(counts[order]), (cdf <= 1 - confidence).sum())
        ]
    )


def _encode_windows(windows: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, _INPUT_LENGTH)


def _character_features() -> np.ndarray:
    """One-hot encode each ASCII character and its class, so that rare characters share their class's embedding."""
    features = np.eye(128, 128 + len(_CHAR_CLASSES), dtype=np.float32)
    for index, char_class in enumerate(_CHAR_CLASSES):
        features[list(char_class.encode()), 128 + index] = 1
    return features


def _augment(
    char_ids: np.ndarray,
    labels: np.ndarray,
    augment_rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Swap contexts and replace positive values with random alphanumerics, each with probability ``augment_rate``.

    This helps the network generalize beyond the keywords and alphabets of the known secret types.
    """
    augmented = np.where(
        rng.random((len(char_ids), 1)) < augment_rate,
        rng.permutation(char_ids),
        char_ids,
    )
    values = char_ids[:, CONTEXT_LENGTH : CONTEXT_LENGTH + WINDOW]
    random_values = rng.choice(
        np.frombuffer((string.ascii_letters + string.digits).encode(), np.uint8),
        values.shape,
    )
    replace_mask = (labels & (rng.random(len(char_ids)) < augment_rate))[:, None] & (
        values > 0
    )
    augmented[:, CONTEXT_LENGTH : CONTEXT_LENGTH + WINDOW] = np.where(
        replace_mask, random_values, values
    )
    return augmented
