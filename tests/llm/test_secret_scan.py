"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from openslip.llm import queries
from openslip.llm.char_network import (
    CharNetwork,
    Snippet,
    fit_calibration,
    threshold_for_recall,
)
from openslip.llm.rule_ensemble import sigmoid
from openslip.llm.secret_scan import scan_secrets
from tests.llm import made_up
from tests.support.compare import assert_same_rows, collect_rows

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
# Synthetic test data.
EDGE_CASE_TEXTS = [
    'é\U0001f600 TOKEN = "' + "ab12" * 10 + "\" and 'ApiKey':'made.up-value'",
    "token=token = abcdefghi password=short toKen=abcdefghij ſecret=abcdefghij",
    "AKIA" + "X" * 11 + " AKIA" + "X" * 12 + " " + "f" * 31 + " " + "f" * 32,
    "secret" + " " * 20_000 + "= " + "0" * 100_000,
]


def summarize_expected_spans(text: str | None) -> tuple:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
    )
    return (
        *(sum(span[2] == kind for span in spans) for kind in SECRET_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def make_random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_known_secret_types_match_reference_regexes(spark, corpus_dir, tmp_path):
    rows = made_up.read_stored_rows(corpus_dir) + list(
        enumerate(EDGE_CASE_TEXTS, 30_000)
    )
    actual_df = queries.secret_findings(spark, made_up.write_corpus(tmp_path, rows))
    assert_same_rows(
        actual_df.drop("spans"),
        [(doc_id, *summarize_expected_spans(text)) for doc_id, text in rows],
    )


def test_network_detects_secret_type_not_covered_by_regexes(spark):
    generators = [
        lambda seed: f"token = '{make_random_string(seed, string.hexdigits[:16], 40)}'",
        lambda seed: make_random_string(seed, string.digits, 16),
        lambda seed: make_random_string(seed, "aeiklmnorst", 24),
        lambda seed: "zz_"
        + make_random_string(seed, string.ascii_letters + string.digits, 30),
    ]
    rows = [
        (n, f"{made_up.prose(n, 9)} {generators[n % 4](n)} {made_up.prose(-n, 9)}")
        for n in range(400)
    ]
    findings = dict(collect_rows(scan_secrets(made_up.documents(spark, rows))))
    detection_rates = [
        np.mean([bool(findings[n]) for n in range(offset, 400, 4)])
        for offset in range(4)
    ]
    assert (
        detection_rates[0] == 1
        and max(detection_rates[1:3]) <= 0.02
        and detection_rates[3] >= 0.95
    )
    span = next(
        findings[n][0] | {"text": rows[n][1], "n": n}
        for n in range(3, 400, 4)
        if findings[n]
    )
    assert span["kind"] == "learned" and span["text"][
        span["start"] : span["end"]
    ] == generators[3](span["n"])


def test_network_learns_context_from_reviewed_labels(spark):
    def make_example(seed: int) -> tuple:
        prefix = " with the pin " if seed % 2 else " as of commit "
        return (
            made_up.prose(seed, 5) + prefix,
            "7" + make_random_string(seed, string.hexdigits[:16], 19),
            " on",
            seed % 2 == 1,
        )

    reviewed_rows = [
        *map(make_example, range(400)),
        (None, None, None, None),
        (None, None, None, False),
    ]
    labelled_df = spark.createDataFrame(
        reviewed_rows, "before string, value string, after string, is_secret boolean"
    )
    docs = made_up.documents(
        spark, [(seed, "".join(make_example(seed)[:3])) for seed in range(1000, 1200)]
    )
    assert (
        np.mean(
            [
                bool(findings) == seed % 2
                for seed, findings in collect_rows(scan_secrets(docs, labelled_df))
            ]
        )
        >= 0.97
    )


def test_detects_only_known_secret_types_with_too_few_labels(spark):
    [(_, findings)] = collect_rows(
        scan_secrets(made_up.documents(spark, [(1, "passwd:madeupvalue a1B2c3D4e5F6")]))
    )
    assert findings == [{"kind": "assign", "start": 0, "end": 18, "probability": None}]


def test_gradients_match_finite_differences():
    snippets = [
        Snippet(
            made_up.prose(seed, 9),
            make_random_string(seed, string.printable, 48),
            "after",
        )
        for seed in range(4)
    ]
    labels = np.array([True, False, True, False])
    weights = [
        weight.astype(float)
        for weight in vars(CharNetwork.fit(snippets, labels, 1)).values()
    ]
    network = CharNetwork(*weights)
    codes = np.array([list(next(snippet.windows())) for snippet in snippets])

    def compute_loss() -> float:
        log_odds = network.forward(codes)[0]
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for weight, gradient in zip(weights, network.gradients(codes, labels), strict=True):
        perturbation = np.random.default_rng(0).normal(size=weight.shape) * 1e-8
        loss_before = compute_loss()
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_windows_cover_a_long_value():
    value = make_random_string(0, string.ascii_letters, 1000)
    assert (
        b"".join(window[24:72] for window in Snippet("", value, "").windows()).rstrip(
            b"\0"
        )
        == value.encode()
    )


def test_calibration_recovers_true_parameters_and_thresholds_meet_target_recall():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * logits - 1)
    assert fit_calibration(logits, labels, np.ones(20_000)) == pytest.approx(
        (0.5, -1), abs=0.05
    )
    recalls = np.array(
        [
            1 - threshold_for_recall(rng.random(400), np.ones(400), 0.95, 0.9)
            for _ in range(300)
        ]
    )
    assert 0.87 <= np.mean(recalls >= 0.95) < 1
    assert (
        threshold_for_recall(np.array([0.3, 0.2]), np.array([1, 1]), 0.99, 0.9) == 0.2
    )
    assert (
        threshold_for_recall(np.array([0.3, 0.2]), np.array([10**7, 10**4]), 0.99, 0.9)
        == 0.3
    )
