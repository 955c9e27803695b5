"""Synthetic test documents. All words, addresses, numbers and credentials are fake."""

import random
from collections.abc import Sequence
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ra ti vo be da fü gé an er is ol".split()
_WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_CUMULATIVE_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(_WORDS) + 5)))

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row doc kind start end value spans score kept first node fingerprint leaks n_words ids".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two  Words\n\n",
    "a b a b a b\na b a b a b\n \n \nA b a b a b",
    "﻿Éa b \U0001f600 梦 \x00 nul\x1c İ ▁ <s> \\u0041 ?",
    "x" * 30_000,
    " " * 3_000 + "end",
]


def prose(seed: int, words: int = 120, line_words: int | None = None) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    sampled_words = rng.choices(_WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=words)
    parts, starts_sentence = [], True
    for position, word in enumerate(sampled_words, 1):
        ends_sentence = rng.random() < 0.1
        separator = "\n" if line_words and position % line_words == 0 else " "
        parts.append(
            (word.capitalize() if starts_sentence else word)
            + "." * ends_sentence
            + separator
        )
        starts_sentence = ends_sentence
    return "".join(parts).rstrip()


def junk(seed: int, words: int = 120) -> str:
    """Generate noisy text by appending symbols to every word."""
    rng = random.Random(seed)
    return " ".join(
        word + rng.choice("#*$%&") * 3 for word in prose(seed, words).split()
    )


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(_WORDS) + "x"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text, a duplicate row, an id with two texts, and null ids."""
    extra_rows = [
        (20_000, prose(1, 60_000, 70)),
        *[(20_001, prose(2))] * 2,
        (20_002, prose(3)),
        (20_002, prose(4)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, 10_000),
        *extra_rows,
        (None, prose(5)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of (id, text) rows, with extra columns to catch name collisions in the operators."""
    return spark.createDataFrame(_table(rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def labels(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(_table(rows, quality=pa.int32()))


def write_corpus(
    folder: Path,
    rows: Sequence[tuple],
    label_rows: Sequence[tuple] = (),
    benchmark_rows: Sequence[tuple] = (),
):
    """Write the documents, labels and benchmark tables that the queries read, and return their directory."""
    pq.write_table(_table(rows), folder / "documents.parquet")
    pq.write_table(_table(label_rows, quality=pa.int32()), folder / "labels.parquet")
    pq.write_table(
        _table(benchmark_rows).rename_columns(["item_id", "text"]),
        folder / "benchmark.parquet",
    )
    return str(folder)


def read_stored_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def words_of(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def components(nodes: Sequence, has_edge) -> dict:
    """Map each node to the first node of its connected component, using brute-force pairwise comparison."""
    roots = {}
    for start in nodes:
        stack = [] if start in roots else [start]
        roots.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(neighbors, start))
            stack += neighbors
    return roots


def _table(rows: Sequence[tuple], **value_fields: pa.DataType) -> pa.Table:
    schema = pa.schema(
        {"doc_id": pa.int64(), **(value_fields or {"text": pa.string()})}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
