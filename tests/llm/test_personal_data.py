"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from openslip.llm import queries
from openslip.llm.personal_data import (
    BootstrappingConfig,
    find_mentions,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import made_up
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
# Synthetic test data.
TRICKY = [
    "é\U0001f600 a@b.example_c@d.example, x@@y.example, last@host",
    "192.0.2.1.5.6.7.8 999.1.1.1.1 0000000000255.0.2.7 99999999999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 4111 1111 1111 1111 1",
    "+1 (202) 555-0100. +1 555 and +4222222222222 and +192.0.2.123.45",
    "1 " * 50_000 + "a@" + "b." * 50_000 + "c +1" + "(" * 50_000,
]


def summarize_expected_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *(sum(span[0] == kind for span in spans) for kind in PII_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_seed_spans_match_reference_regexes(spark, corpus_dir, tmp_path):
    noise = [
        "".join(random.Random(seed).choices("0011249...@+- (aé_", k=300))
        for seed in range(400)
    ]
    rows = [
        *made_up.read_stored_rows(corpus_dir),
        *enumerate(TRICKY + noise, 30_000),
        *[(None, TRICKY[0])] * 2,
    ]
    actual_df = queries.personal_data_spans(spark, made_up.write_corpus(tmp_path, rows))
    assert_same_rows(
        actual_df.drop("spans"),
        [(doc_id, *summarize_expected_spans(text)) for doc_id, text in rows],
    )


def test_bootstrapping_discovers_unseen_formats_iteratively(spark, configure):
    configure({"spark.openslip.hotKeyRows": 20})
    local_numbers = [f"555-01{number:02}" for number in range(12)]
    texts = [
        *(f"please ring +1 (202) 555-01{number:02}" for number in range(60)),
        *(f"please ring {number}" for number in local_numbers),
        *(f"fax line {number}" for number in local_numbers),
        *(f"the order A-{number:06}" for number in range(30)),
        "the order +1 (202) 555-0199",
        "fax line 0199/555",
    ]
    docs = made_up.documents(spark, list(enumerate(texts)))

    def discover_phone_numbers(iterations: int) -> set[str]:
        rows = collect_rows(
            find_personal_data(docs, BootstrappingConfig(iterations)).select(
                "doc_id", "spans"
            )
        )
        return {
            texts[n][s["start"] : s["end"]]
            for n, spans in rows
            for s in spans
            if s["kind"] == "like_phone"
        }

    assert discover_phone_numbers(1) == set(local_numbers)
    assert discover_phone_numbers(3) == {*local_numbers, "0199/555"}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        ("﻿é\U0001f600 a@b.example, 192.0.2.1", "﻿é\U0001f600 [EMAIL], [IP]"),
        ("+4222222222222 or 192.0.2.1@192.0.2.2.example!", "[PHONE] or [EMAIL]!"),
        ("+4222222222222 or 192.0.2.1@192.0.2.2.example!", "[PHONE] or [EMAIL]!"),
        ("a@b.example_c@d.example", "[EMAIL][EMAIL]"),
        *((text, text) for text in ["Version 2.0.", *made_up.EDGE_CASE_TEXTS]),
    ]
    docs = made_up.documents(spark, [(1, text) for text, _ in cases])
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("text", "spans"), [(expected, "extra") for _, expected in cases]
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(find_mentions(docs)) + get_physical_plan(redacted),
    )


def test_formats_learned_from_seeds_detect_pii_missed_by_regexes(spark):
    numbers = [f"4000000000000{number:03}" for number in range(200)]
    cards = [n for n in numbers if is_card(n)]
    non_cards = [n for n in numbers if not is_card(n)]
    seeds = [
        f"+1 (202) 555-01{n}; {cards[n]}; 192.0.2.1{n}; ann.{n}@host.example"
        for n in range(10, 20)
    ]
    cases = [
        ("+1 (202) 555-0177 192.0.2.200", "[PHONE] [IP]"),
        (f"{cards[0]} {non_cards[0]}", f"[CARD] {non_cards[0]}"),
        ("zoë.77@host.example", "[EMAIL]"),
        *((text, "[PHONE]; [CARD]; [IP]; [EMAIL]") for text in seeds),
        *((text, text) for text in ["999.0.2.300", *non_cards]),
    ]
    redacted = redact_personal_data(
        made_up.documents(spark, list(enumerate(text for text, _ in cases)))
    )
    assert_same_rows(
        redacted.select("doc_id", "text"), enumerate(expected for _, expected in cases)
    )
