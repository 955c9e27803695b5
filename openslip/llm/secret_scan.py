"""Secret detection using regexes for known credential kinds and a character-level network for other candidates."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.llm.char_network import (
    CONTEXT_LENGTH,
    WINDOW,
    CharNetwork,
    Snippet,
    fit_calibration,
    threshold_for_recall,
)
from openslip.llm.corpus import Workspace, map_texts, select_texts
from openslip.llm.rule_ensemble import sigmoid
from openslip.llm.words import split_by_weight, to_list_array

KNOWN_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"

# Maps each kind to (regex, minimum secret length). The last capture group is the secret itself.
_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# Other candidates are runs of 20+ key characters, or 10+ that contain a digit or a lowercase-to-uppercase transition.
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = rf"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{10}})(?={_KEY_CHAR}{{20}}|{_KEY_CHAR}*?(?:[0-9]|[a-z][A-Z])){_KEY_CHAR}++={{0,2}}"
# Any text that matches a pattern above also matches this prefilter, which Arrow evaluates much faster than Python.
_PREFILTER_PATTERN = rf"[:=]|AKIA|[0-9]|[a-z][A-Z]|{_KEY_CHAR}{{20}}"
# Plain words and numbers, or up to three of them joined together.
_NON_SECRET_PATTERN = r"^(?:[+/_-]*+(?:[A-Z]?+[a-z]++|[A-Z]++|[0-9]++)){0,3}[+/_=-]*+$"

_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "before": pa.string(),
    "value": pa.string(),
    "after": pa.string(),
}
_CANDIDATES_SCHEMA = "candidates array<struct<kind string, start long, end long, before string, value string, after string>>"
_FINDINGS_SCHEMA = "doc_id long, findings array<struct<kind string, start long, end long, probability double>>"
_SCORING_BATCH_SIZE = 20_000
# Augment this fraction of rule-labelled examples; otherwise the network would only learn the regexes.
_RULE_AUGMENTATION_RATE = 1 / 3


@dataclass(frozen=True)
class SecretTrainingConfig:
    """Training settings. The network trains on two thirds of each class, up to ``max_findings`` examples per class.

    Training examples are sampled by hash, and the rest are used for calibration. The probability threshold is 0.5,
    lowered as needed to reach the target ``recall`` at the given ``confidence``.
    """

    max_findings: int = 20_000
    min_findings: int = 6
    steps: int = 250
    recall: float = 0.98
    confidence: float = 0.9
    seed: int = 0


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its calibration parameters and the probability threshold for reporting a secret."""

    network: CharNetwork
    slope: float
    offset: float
    threshold: float

    def probabilities(self, snippets: list[Snippet]) -> np.ndarray:
        return sigmoid(self.slope * self.network.rate(snippets) + self.offset)


def scan_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    config: SecretTrainingConfig = SecretTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` (``kind``, ``start``, ``end``, ``probability``) for each row.

    Spans are end-exclusive code point offsets, ordered by start and then kind. Matches of ``KNOWN_KINDS`` are always
    reported, and the network adds ``learned`` findings. It trains on ``labelled``, falling back to ``label_by_rule``.
    With too few labels it adds nothing and probabilities are null. Empty and null texts have no findings, and
    duplicate rows get identical findings.
    """
    candidates = Workspace(docs.sparkSession, "candidates").keep(find_candidates(docs))
    if labelled is not None:
        return classify_candidates(candidates, train_secret_model(labelled, config))
    return classify_candidates(
        candidates,
        train_secret_model(label_by_rule(candidates), config, _RULE_AUGMENTATION_RATE),
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``candidates`` for each row. Each candidate has a span, a value and surrounding context."""

    def scan_batch(texts: pa.Array) -> dict[str, pa.Array]:
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
        ).to_pylist()
        return {
            "candidates": pa.array(
                map(_extract_candidates, prefiltered), pa.list_(pa.struct(_FIELDS))
            )
        }

    return map_texts(select_texts(docs), scan_batch, _CANDIDATES_SCHEMA)


def label_by_rule(candidates: DataFrame) -> DataFrame:
    """Generate weak labels for use when no reviewed labels are available.

    Known kinds are positive, plain words and numbers are negative, and the rest are left null.
    """
    label = F.when(F.col("kind") != LEARNED_KIND, True).when(
        F.col("value").rlike(_NON_SECRET_PATTERN), False
    )
    return candidates.select(F.inline("candidates")).select(
        "before", "value", "after", label.alias("is_secret")
    )


def train_secret_model(
    labelled: DataFrame, config: SecretTrainingConfig, augmentation_rate: float = 0
) -> SecretModel | None:
    """Train a model on the ``before``, ``value``, ``after`` and ``is_secret`` columns.

    Return None if either class has fewer than ``min_findings`` examples. Values are deduplicated by their first
    ``WINDOW`` characters, so duplicates neither dominate training nor leak into the calibration set.
    """
    before, value, after = (F.coalesce(name, F.lit("")) for name in Snippet._fields)
    right_context = F.concat(
        F.substring(value, WINDOW + 1, CONTEXT_LENGTH),
        F.left(after, F.lit(CONTEXT_LENGTH)),
    )
    context = F.struct(
        F.xxhash64(before, after),
        F.right(before, F.lit(CONTEXT_LENGTH)).alias("before"),
        right_context.alias("after"),
    )
    with_labels = labelled.where(F.isnotnull("is_secret"))
    deduplicated = with_labels.groupBy(
        "is_secret", F.left(value, F.lit(WINDOW)).alias("window")
    ).agg(F.min(context).alias("at"))
    with Workspace(labelled.sparkSession, "findings") as workspace:
        sample_key = F.xxhash64("window").alias("lot")
        examples = workspace.keep(
            deduplicated.select(
                "at.before", "window", "at.after", "is_secret", sample_key
            )
        )
        class_counts = dict(examples.groupBy("is_secret").count().collect())
        if len(class_counts) < 2 or min(class_counts.values()) < max(
            config.min_findings, 2
        ):
            return None

        def sample_class(label: bool) -> list:
            ordered = examples.where(F.col("is_secret") == label).orderBy("lot")
            return ordered.take(min(2 * class_counts[label] // 3, config.max_findings))

        positives = sample_class(True)
        negatives = sample_class(False)
        snippets = [Snippet(*row[:3]) for row in positives + negatives]
        labels = np.repeat([True, False], [len(positives), len(negatives)])
        network = CharNetwork.fit(
            snippets, labels, config.steps, augmentation_rate, config.seed
        )
        max_train_key = F.when(F.col("is_secret"), positives[-1].lot).otherwise(
            negatives[-1].lot
        )
        return _calibrate_model(
            network, examples.where(F.col("lot") > max_train_key), config
        )


def _calibrate_model(
    network: CharNetwork, held_out: DataFrame, config: SecretTrainingConfig
) -> SecretModel:
    """Calibrate on held-out examples. Scoring runs on the executors; only a score histogram reaches the driver."""

    @F.arrow_udf("double")
    def score_snippets(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array(network.rate(_to_snippets(before, value, after)))

    scored = held_out.select(
        F.round(score_snippets("before", "window", "after"), 2).alias("rating"),
        "is_secret",
    )
    histogram = sorted(scored.groupBy("rating", "is_secret").count().collect())
    scores, labels, counts = map(np.array, zip(*histogram, strict=True))
    slope, offset = fit_calibration(scores, labels, counts)
    positive_probs = sigmoid(slope * scores[labels] + offset)
    recall_threshold = threshold_for_recall(
        positive_probs, counts[labels], config.recall, config.confidence
    )
    return SecretModel(network, slope, offset, min(recall_threshold, 0.5))


def _to_snippets(*columns: pa.Array) -> list[Snippet]:
    return list(map(Snippet, *(column.to_pylist() for column in columns)))


def classify_candidates(candidates: DataFrame, model: SecretModel | None) -> DataFrame:
    """Score every candidate, keeping known kinds and any others that reach the model's threshold."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["candidates"].value_lengths().to_numpy()
            for start_row, end_row in split_by_weight(counts, _SCORING_BATCH_SIZE):
                kind, start, end, *texts = (
                    batch["candidates"][start_row:end_row].flatten().flatten()
                )
                snippets = _to_snippets(*texts)
                probs = (
                    pa.array(model.probabilities(snippets))
                    if model
                    else pa.nulls(len(kind), pa.float64())
                )
                scored = pa.StructArray.from_arrays(
                    [kind, start, end, probs], ["kind", "start", "end", "probability"]
                )
                findings = to_list_array(scored, counts[start_row:end_row])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start_row:end_row], "findings": findings}
                )

    threshold = model.threshold if model else 1.0
    accepted = F.filter(
        "findings",
        lambda finding: (finding.kind != LEARNED_KIND)
        | (finding.probability >= threshold),
    )
    return candidates.mapInArrow(score_batches, _FINDINGS_SCHEMA).withColumn(
        "findings", accepted
    )


def _extract_candidates(text: str) -> list[tuple]:
    def build_candidate(kind: str, match: re.Match) -> tuple:
        start, end = match.span(match.re.groups)
        return (
            kind,
            *match.span(),
            text[max(start - CONTEXT_LENGTH, 0) : start],
            text[start:end],
            text[end : end + CONTEXT_LENGTH],
        )

    known_candidates = []
    matched_mask = bytearray(len(text))
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[match.re.groups]) >= min_length:
                known_candidates.append(build_candidate(kind, match))
                matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
    generic_matches = (
        match
        for match in re.finditer(_CANDIDATE_PATTERN, text)
        if matched_mask.find(1, *match.span()) < 0
    )
    return sorted(
        [
            *known_candidates,
            *(build_candidate(LEARNED_KIND, match) for match in generic_matches),
        ],
        key=lambda candidate: candidate[1],
    )
