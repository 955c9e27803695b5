"""Test column functions on fixed examples and fuzz them against plain-Python reference implementations.

All text here is synthetic, and much of it is deliberately corrupted.
"""

import random
import time
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from openslip.functions import addresses, amounts, headers, timestamps
from openslip.loading.cleaning import clean_dates, validate_dates
from tests.support import made_up, text_by_hand
from tests.support.compare import collect_rows


def apply_to_texts(spark, function, texts) -> dict:
    df = spark.createDataFrame(
        pa.table({"text": pa.array(list(texts), pa.string())})
    ).repartition(2)
    return dict(collect_rows(df.select("text", function("text").alias("result"))))


def generate_mutations(originals, tokens, count: int) -> set[str]:
    rng, mutations = random.Random(1), set()
    while len(mutations) < count:
        text = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *tokens]) + text[pos + rng.randrange(2) :]
            )
        mutations.add(text)
    return mutations


DATES = {
    "2021-03-01": datetime(2021, 3, 1),
    " 2024-01-05 09:30:00.25 ": datetime(2024, 1, 5, 9, 30, 0, 250000),
    "2024-01-05T09:30Z": datetime(2024, 1, 5, 9, 30),
    "2021-03-01T10:00:00+02:00": datetime(2021, 3, 1, 8),
    "2023-12-31 23:45-00:30": datetime(2024, 1, 1, 0, 15),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "3/4/2021 9:05": datetime(2021, 3, 4, 9, 5),
    "02/29/2024": datetime(2024, 2, 29),
    "Mon, 5 Jan 2024 09:30:00 +0100": datetime(2024, 1, 5, 8, 30),
    "31 Dec 2023 23:00:00 -0330": datetime(2024, 1, 1, 2, 30),
}
BAD_DATES = (
    "junk",
    "2023-02-29",
    "2024-01-05 24:00",
    "2024-01-05 23:59:60",
    "2024-01-05Z",
    "2024-1-5",
    "27/01/2024",
)


def test_parses_dates_as_utc(spark):
    expected = DATES | dict.fromkeys(
        [*BAD_DATES, "2024-01-05\n", "２０２４-01-05", "", None]
    )
    assert apply_to_texts(spark, timestamps.parse_timestamp, expected) == expected


def test_date_validation_matches_reference_on_fuzzed_input(spark):
    texts = generate_mutations(
        list(DATES), [*"0123456789 :-+/.TZ,\t", "٣", "jan"], 4000
    )
    df = validate_dates(spark.createDataFrame(pa.table({"date": list(texts)})))
    assert {text: tuple(result) for text, *result in collect_rows(df)} == {
        t: text_by_hand.parse_date_with_status(t) for t in texts
    }


def test_strict_mode_raises_on_invalid_dates_but_allows_missing_dates(spark):
    valid_df = spark.createDataFrame([("1/2/2024",), (None,), (" ",)], "date string")
    assert clean_dates(valid_df, strict=True).count() == 3
    with pytest.raises(Exception, match="Unreadable date: 'junk'"):
        clean_dates(
            valid_df.union(spark.createDataFrame([("junk",)])), strict=True
        ).collect()


def test_extract_amount_returns_first_unsigned_decimal(spark):
    expected = {
        "$12.34": 12.34,
        "-5.50": 5.5,
        "$1,234.50": 234.5,
        "1.234,50": 1.234,
        "1.50 or 2.50": 1.5,
    }
    expected |= dict.fromkeys(["12", ".50", "12.", "free", "NaN", "１.２", "", None])
    assert apply_to_texts(spark, amounts.extract_amount, expected) == expected


def test_signed_amounts_are_exact(spark):
    valid = {
        "$1,234.50": "1234.5",
        "($5.50)": "-5.5",
        "$-5.50": "-5.5",
        "+ 12 EUR": "12",
        "€.5": "0.5",
    }
    valid["99,999,999,999,999.9999"] = "99999999999999.9999"
    invalid = [
        "12,30 EUR",
        "1.50 + 2.00 tip",
        "(-1)",
        "(1",
        "1.",
        "1.23456",
        "1e3",
        "1 usd",
        "UUSDSD1",
        "1\n",
        "",
    ]
    invalid += ["0" * 15, "000,000,000,000,001", None]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert apply_to_texts(spark, amounts.signed_amount, expected) == expected


ADDRESSES = {
    "Ray, Cy <cy@a.example>": " Cy <cy@a.example>",
    "write dee@c.example today": " dee@c.example ",
    "eve@a.example (Eve)": "eve@a.example ",
    "a@x.example, b@y.example": "a@x.example",
    "mailto:x@y.example": "x@y.example",
    "a@b.example\n": "a@b",
    "not an email": None,
}
DOMAINS = {
    "ann@a.example": "a.example",
    '"Ray, Cy" <cy@a.example>': "a.example",
    "Al@A.Example ": "A.Example ",
    "root@localhost": "localhost",
    "x@[10.0.0.1]": "[10.0.0.1]",
    "🧾 <x@é.example>": "é.example",
    "team: a@x.example, b@y.example;": "x.example, b@y.example;",
    "undisclosed:;": "undisclosed:;",
    '"a@b" <x@y.example>': 'b" <x@y.example',
    '"a>b" <x@y.example>': None,
}


def test_extract_address_preserves_display_names_and_whitespace(spark):
    expected = ADDRESSES | {address: address for address in DOMAINS}
    assert apply_to_texts(spark, addresses.extract_address, expected) == expected


def test_extract_address_returns_leftmost_longest_match_and_is_idempotent(spark):
    originals = [
        *ADDRESSES,
        *DOMAINS,
        *filter(None, made_up.ADDRESSES),
        "a.b. c@d",
        "<@a,@b:c@d>",
        "g:a@b,c<d@e>;",
    ]
    originals += [
        '"a""b" "c"<d@e>',
        '"a" ."b"."c\\"d\\"e"@f',
        "g:a@b,\n\xa0@c;\u2003\n",
        "<@ a, @b:c@d>",
    ] * 3
    texts = generate_mutations(
        originals, [*'a.@<>:;,""\\[]() \t\n\r\x1a\xa0', "\r\n ", "🧾"], 9000
    )
    extracted = apply_to_texts(spark, addresses.extract_address, texts)
    assert extracted == {text: text_by_hand.first_address(text) for text in texts}
    reextracted = apply_to_texts(
        spark, addresses.extract_address, set(extracted.values())
    )
    assert all(before == after for before, after in reextracted.items())


def test_extract_address_scans_long_text_in_full_within_time_limit(spark):
    size = 200_000
    expected = {
        "word " * size + "<a@b>": "word " * size + "<a@b>",
        "word " * size + "a@b": " a@b",
        "a." * size + ", a@b": " a@b",
        "a" * size + " " * size + "@": None,
        **{
            word * size + ", a@b": " a@b"
            for word in ('"a"', '"a" ', '"a".', '"\\"a"', '\\"', "a . ")
        },
        '"' + "\\x" * size + '"@b': '"' + "\\x" * size + '"@b',
    }
    start_time = time.monotonic()
    assert apply_to_texts(spark, addresses.extract_address, expected) == expected
    assert time.monotonic() - start_time < 30


def test_extracts_domains_without_normalization(spark):
    expected = DOMAINS | {"a@>": "", "a>b": "a", "": "", None: None}
    assert apply_to_texts(spark, addresses.domain_as_written, expected) == expected


def test_recipients_and_domains_match_reference_on_fuzzed_input(spark):
    texts = generate_mutations(
        list(filter(None, made_up.ADDRESSES)), [*"<>@ \t\nÉZ$\\"], 2000
    )
    assert apply_to_texts(spark, addresses.recipient_of, texts) == {
        text: text_by_hand.recipient(text) for text in texts
    }
    assert apply_to_texts(spark, addresses.domain_as_written, texts) == {
        t: text_by_hand.extract_raw_domain(t) for t in texts
    }


def test_extracts_display_names(spark):
    expected = {
        ' "A \\"B\\""\r\n <a@b>': 'A \\"B\\"',
        '" <a@b>': '"',
        '" a " <b>': " a ",
        '"" <a@b>': None,
    }
    expected |= dict.fromkeys(["A <a@b", "a@b", None])
    assert apply_to_texts(spark, addresses.display_name_of, expected) == expected


def _generate_header_texts() -> set[str]:
    originals = [
        *filter(None, made_up.HEADERS),
        '{"a": 1, "\\u0061": "x", "b": {"c": 1, "c": 2}, "a": -1.5e999}',
    ]
    edge_cases = {
        '{"a": 1} x',
        '{"a": 1}]}',
        '{},{"end":0}]}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"user-agent": "a",}',
        "null",
    }
    edge_cases |= {
        '{"user-agent": "a", "USER-agent": ""}',
        '{"user-agent": "a", "user-agent": 1}',
        '{"uſer-agent": "a"}',
    }
    return (
        generate_mutations(originals, [*'{}[]":,\\ \t\n1é', "null", '"a":"b",'], 4000)
        | edge_cases
    )


def test_header_entries_match_strict_json_parser(spark):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }

    def get_expected_entries(text):
        pairs = text_by_hand.parse_json_object(text)
        return pairs and sorted(
            (key, json_types.get(type(value), "null"))
            for key, value in dict(pairs).items()
        )

    texts = _generate_header_texts()
    for parse in (
        headers.header_entries,
        lambda text: headers.header_entries(headers.strip_header_values(text)),
    ):
        actual = apply_to_texts(spark, parse, texts)
        actual = {
            text: entries and sorted((e["key"], e["kind"]) for e in entries)
            for text, entries in actual.items()
        }
        assert actual == {text: get_expected_entries(text) for text in texts}


def test_duplicate_headers_use_last_value(spark):
    def get_user_agent(text):
        pairs = text_by_hand.parse_json_object(text) or []
        values = [
            value
            for key, value in pairs
            if key.isascii() and key.lower() == "user-agent"
        ]
        return values[-1] if values and isinstance(values[-1], str) else None

    texts = _generate_header_texts()
    assert apply_to_texts(
        spark, lambda text: headers.get_header_value(text, "user-agent"), texts
    ) == {t: get_user_agent(t) for t in texts}
