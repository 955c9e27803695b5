"""Tests for CSV block parsing against a character-by-character reference parser.

All input is synthetic, and most of it is intentionally malformed.
"""

import io
import random

import pytest

from openslip.sources import csv_blocks, csv_records
from tests.support.deliveries_by_hand import split_csv


@pytest.mark.parametrize("block_records", [1, 2, 1000])
def test_blocks_contain_each_record_once_in_order(monkeypatch, block_records):
    monkeypatch.setattr(csv_blocks, "_BLOCK_RECORDS", block_records)
    monkeypatch.setattr(csv_records, "_HELD_BYTES", block_records)
    rng = random.Random(block_records)
    for _ in range(5000):
        text = "".join(rng.choices([*'aé,,"\n\n\r\\ ', "\r\n"], k=rng.randrange(30)))
        rows = split_csv(text)
        try:
            blocks = list(csv_blocks.parse_blocks(io.BytesIO(text.encode())))
        except csv_blocks.Unreadable as exc:
            assert (rows[:1], str(exc)) in [
                ([None], "unclosed_quote"),
                ([], "no_header"),
            ], text
            continue

        actual = [
            (
                block["first_index"] + offset,
                block["fault"],
                None if block["fault"] == "unclosed_quote" else fields,
            )
            for block in blocks
            for offset, fields in enumerate(block["records"])
        ]
        header, *records = rows
        errors = [
            (
                ("surplus_fields" if row[len(header) :] else None)
                if row
                else "unclosed_quote"
            )
            for row in records
        ]
        assert actual == list(
            zip(range(len(records)), errors, records, strict=True)
        ), text
        assert blocks and all(
            block["header"] == header and len(block["records"]) <= block_records
            for block in blocks
        )


def parse_records(text: str) -> list[tuple]:
    blocks = csv_blocks.parse_blocks(io.BytesIO(f"id,memo\n{text}".encode()))
    return [
        (block["fault"], *fields) for block in blocks for fields in block["records"]
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a,x\ry\r\nb,z\r", [(None, "a", "x\ry"), (None, "b", "z\r")]),
        ('a,"cut\nb,"x"\n', [("unclosed_quote", "a", "cut"), (None, "b", "x")]),
        (
            'a,1\nb,"cut\nc,3\n',
            [(None, "a", "1"), ("unclosed_quote", "b", "cut"), (None, "c", "3")],
        ),
        (
            '"a\n\n","b""\r\nc"\r\n"d"e,f"g',
            [(None, "a\n\n", 'b"\r\nc'), (None, "de", 'f"g')],
        ),
    ],
)
def test_detects_record_boundaries(text, expected):
    assert parse_records(text) == expected


def test_many_unclosed_quotes_are_parsed_without_rescanning():
    assert parse_records('a","b\n' * 50_000) == [("unclosed_quote", 'a"', "b")] * 50_000
