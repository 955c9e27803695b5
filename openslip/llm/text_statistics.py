"""Text counts and ratios used as features by the quality rules and the quality classifier."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.llm.corpus import select_keyed_texts, map_texts
from openslip.llm.words import (
    WordSpans,
    combine_hashes,
    window_coverage_mask,
    hash_spans,
    run_starts,
    sum_segments,
    hash_windows,
)

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
    "n_marked_words",
)

# A struct column of counts or, inside a task, a mapping from count name to array.
Counts = Column | Mapping[str, np.ndarray]

_REPEAT_WINDOW = 3
_PLAIN, _CONTINUATION, _CAPITAL, _DIGIT, _SYMBOL, _MARK = _CLASSES = range(6)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and the ``COUNT_COLUMNS`` of its full text. All counts are 0 for empty or null text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words in a
    trigram that occurs more than once in the text. ``n_marks`` counts ASCII punctuation other than ``SYMBOLS``,
    and ``n_marked_words`` counts words that end in any ASCII punctuation, including ``SYMBOLS``.
    """
    return map_texts(
        select_keyed_texts(docs),
        count_texts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def compute_ratios(counts: Counts) -> dict[str, Column | np.ndarray]:
    """Normalize the counts by text length so that long and short texts are comparable."""
    n_words, n_chars, n_lines = (
        clip_min(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    n_punctuation = counts["n_symbols"] + counts["n_marks"]
    n_lowercase = (
        counts["word_chars"] - counts["n_capitals"] - counts["n_digits"] - n_punctuation
    )
    return {
        "mean_word_length": counts["word_chars"] / n_words,
        "symbols_per_word": counts["n_symbols"] / n_words,
        "punctuation_share": n_punctuation / n_chars,
        "capital_share": counts["n_capitals"] / n_chars,
        "small_letter_share": n_lowercase / n_chars,
        "marked_word_share": counts["n_marked_words"] / n_words,
        "repeated_word_share": counts["n_repeat_words"] / n_words,
        "repeated_line_share": counts["n_dup_lines"] / n_lines,
    }


def clip_min(values: Column | np.ndarray, lower_bound: float) -> Column | np.ndarray:
    """Clip the values to a lower bound."""
    return (
        F.greatest(values, F.lit(lower_bound))
        if isinstance(values, Column)
        else np.maximum(values, lower_bound)
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``is_good`` label per ``doc_id``. Nulls are ignored, and conflicts resolve to the lower quality."""
    valid_labels = labels.where(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good"))


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for a batch of texts."""
    words = WordSpans.of(texts)
    char_classes = np.frombuffer(
        words.data.translate(_build_char_class_table()), np.uint8
    )
    special_positions = np.flatnonzero(char_classes != _PLAIN)
    text_indices = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(special_positions, words.offsets)),
    )
    class_counts = np.bincount(
        text_indices * len(_CLASSES) + char_classes[special_positions],
        minlength=len(texts) * len(_CLASSES),
    )
    class_counts = class_counts.reshape(-1, len(_CLASSES)).T.copy()
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts(),
        "word_chars": sum_segments(words.ends - words.starts, words.bounds)
        - class_counts[_CONTINUATION],
        "n_symbols": class_counts[_SYMBOL],
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": class_counts[_CAPITAL],
        "n_digits": class_counts[_DIGIT],
        "n_marks": class_counts[_MARK],
        "n_marked_words": sum_segments(
            char_classes[words.ends - 1] >= _SYMBOL, words.bounds
        ),
    }


def _build_char_class_table() -> bytes:
    table = np.full(256, _PLAIN, np.uint8)
    table[0x80:0xC0] = _CONTINUATION
    class_chars = {
        _CAPITAL: string.ascii_uppercase,
        _DIGIT: string.digits,
        _MARK: string.punctuation,
        _SYMBOL: SYMBOLS,
    }
    for char_class, characters in class_chars.items():
        table[list(characters.encode())] = char_class
    return table.tobytes()


def _count_lines(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    _, unique_indices = np.unique(
        combine_hashes(text_indices, hash_spans(words.data, starts, ends)),
        return_index=True,
    )
    n_texts = len(words.offsets) - 1
    return np.bincount(text_indices, minlength=n_texts), np.bincount(
        text_indices[unique_indices], minlength=n_texts
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    text_indices = words.owners()
    # Mix the text index into each word hash so that a window spanning two texts matches no other window.
    window_hashes = hash_windows(
        combine_hashes(text_indices, words.hashes()), _REPEAT_WINDOW
    )
    order = np.argsort(window_hashes)
    run_lengths = np.diff(run_starts(window_hashes[order]), append=len(order))
    repeated_starts = order[np.repeat(run_lengths > 1, run_lengths)]
    return sum_segments(
        window_coverage_mask(repeated_starts, _REPEAT_WINDOW, len(text_indices)),
        words.bounds,
    )
