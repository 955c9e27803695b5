"""Personal data (PII) detection: fixed rules find seeds, and patterns learned from them find further identifiers.

This applies the bootstrapping of Agichtein and Gravano's Snowball (2000) to a bipartite graph of patterns and the
values they match. A pattern is either a value's context words, which find values in new formats, or its shape, which
finds values in new contexts. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openslip.llm.corpus import (
    Workspace,
    select_keyed_texts,
    bind_once,
    row_key,
    text_or_empty,
)
from openslip.operators.joins import salted_join
from openslip.operators.skew import find_hot_keys
from openslip.workspace import make_unique_name

SEED_KINDS = ("email", "ip", "card", "phone")
# Discovered spans are named after the seed kind whose patterns they share.
DISCOVERED_KINDS = tuple(f"like_{kind}" for kind in SEED_KINDS)

_CANDIDATE = "candidate"
# A text with none of these characters cannot match any pattern, so it can skip both the search and the shuffle.
_PREFILTER_PATTERN = "[0-9@_]"
# A (cheap prefilter, full regex) pair per kind. The regexes never backtrack into a run or restart inside a failed
# one, so matching takes linear time and constant stack depth on texts of any length.
_PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    # Any token with a digit, an at sign or an underscore. Spaces are allowed only between short groups of digits,
    # so a long or dotted number is not merged with its neighbours.
    _CANDIDATE: (
        _PREFILTER_PATTERN,
        r"(?<![\p{L}0-9_.@+/-])(?=[\p{L}.+/-]*+[0-9@_])[+@]?[\p{L}0-9_]++"
        r"(?:(?:[.@+/-]|(?<=[0-9])(?<![0-9]{9}|\.[0-9]{1,3})\)? \(?(?=[0-9]{1,8}+(?![0-9@]|\.[0-9])))[\p{L}0-9_]++)*+",
    ),
}
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 48
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, confidence double>>"


@dataclass(frozen=True)
class BootstrappingConfig:
    """Settings that control how far confidence propagates from the seeds.

    A pattern's confidence for a kind is the summed confidence of its values of that kind, divided by the sum of its
    total value count and the smoothing term ``doubt``. Patterns at or above ``min_pattern_confidence`` propagate
    confidence to the other values they match.
    """

    iterations: int = 3
    doubt: float = 2.0
    min_pattern_confidence: float = 0.7
    min_value_confidence: float = 0.7


def find_personal_data(
    docs: DataFrame, config: BootstrappingConfig = BootstrappingConfig()
) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``confidence``) for each row.

    Spans use end-exclusive code point offsets and are sorted by kind, then start. Seeds have confidence 1: e-mail
    addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers. Seeds of
    different kinds may overlap. Empty and null texts have no spans. Duplicate rows get identical spans and add no
    weight to a context.
    """
    joined = (
        select_keyed_texts(docs)
        .select("key")
        .join(_find_spans(docs, config), "key", "left")
    )
    return joined.select(
        "key",
        "key.doc_id",
        F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame, config: BootstrappingConfig = BootstrappingConfig()
) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder. Texts without spans, including nulls, are unchanged.
    """
    key_col = make_unique_name("key")
    spans_col = make_unique_name("spans")
    passes_prefilter = text_or_empty().rlike(_PREFILTER_PATTERN)
    joined = docs.where(passes_prefilter).join(
        _find_spans(docs, config).toDF(key_col, spans_col),
        row_key() == F.col(key_col),
        "left",
    )
    redacted_text = F.when(F.isnull(spans_col), F.col("text")).otherwise(
        _redact_spans(F.col("text"), F.col(spans_col))
    )
    return (
        joined.withColumn("text", redacted_text)
        .drop(key_col, spans_col)
        .union(docs.where(~passes_prefilter))
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return every seed, and every candidate not covered by a seed, with its span, ``value`` and ``patterns``."""
    match_exprs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.when(F.col("text").rlike(prefilter), _extract_matches(pattern)).alias(
                "matches"
            ),
        )
        for kind, (prefilter, pattern) in _PATTERNS.items()
    ]
    matches_by_kind = (
        select_keyed_texts(docs)
        .where(F.col("text").rlike(_PREFILTER_PATTERN))
        .select("key", F.inline(F.array(*match_exprs)))
    )
    matches = (
        matches_by_kind.select("key", "kind", F.posexplode("matches"))
        .select("key", "kind", "pos", "col.*")
        .distinct()
    )

    cumulative_window = (
        Window.partitionBy("key", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_offsets = matches.repartition("key").withColumn(
        "end", F.sum(F.col("gap") + F.length("value")).over(cumulative_window)
    )
    valid_matches = with_end_offsets.withColumn(
        "start", F.col("end") - F.length("value")
    ).where(_is_valid(F.col("kind"), F.col("value")))

    is_seed = F.col("kind") != _CANDIDATE
    max_seed_end = F.max(F.when(is_seed, F.col("end")).otherwise(0)).over(
        Window.partitionBy("key").orderBy("start")
    )
    mentions = valid_matches.withColumn(
        "stays", is_seed | (max_seed_end < F.col("end"))
    ).where("stays")
    return mentions.select(
        "key",
        "kind",
        "start",
        "end",
        F.lower("value").alias("value"),
        _context_patterns().alias("patterns"),
    )


def discover_values(
    mentions: DataFrame, config: BootstrappingConfig, workspace: Workspace
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the seeds and the values found through trusted patterns."""
    edges = workspace.keep(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    hot_keys = {
        join_key: find_hot_keys(edges, [join_key]) for join_key in ("pattern", "value")
    }
    seeds = (
        mentions.where(F.col("kind") != _CANDIDATE)
        .groupBy("value")
        .agg(F.min("kind").alias("kind"))
    )
    known_values = workspace.keep(seeds.withColumn("confidence", F.lit(1.0)))
    for _ in range(config.iterations):
        scored_edges = salted_join(
            edges, known_values, ["value"], ["pattern"], "left", hot_keys["value"]
        )
        trusted_patterns = _score_patterns(scored_edges, config)
        trusted_edges = salted_join(
            edges, trusted_patterns, ["pattern"], ["value"], hot=hot_keys["pattern"]
        )
        new_values = workspace.keep(
            _score_values(trusted_edges, config).join(known_values, "value", "anti")
        )
        if new_values.isEmpty():
            break
        known_values = known_values.union(new_values)
    return known_values


def _find_spans(docs: DataFrame, config: BootstrappingConfig) -> DataFrame:
    """Return ``key`` and ``spans`` for texts with at least one span."""
    with Workspace(docs.sparkSession, "mentions") as workspace:
        mentions = workspace.keep(find_mentions(docs))
        known_values = discover_values(mentions, config, workspace)
        is_seed = F.col("kind") != _CANDIDATE
        seeds = mentions.where(is_seed).withColumn("confidence", F.lit(1.0))
        relabelled_values = known_values.withColumn(
            "kind", F.concat(F.lit("like_"), "kind")
        )
        discovered = salted_join(
            mentions.where(~is_seed).drop("kind"),
            relabelled_values,
            ["value"],
            ["key", "start"],
        )
        kind_rank = F.array_position(
            F.array(*map(F.lit, SEED_KINDS + DISCOVERED_KINDS)), F.col("kind")
        )
        span = F.struct("kind", "start", "end", "confidence").alias("span")
        sorted_spans = F.sort_array(F.collect_list(F.struct(kind_rank, span)))
        spans = (
            seeds.unionByName(discovered)
            .groupBy("key")
            .agg(sorted_spans.span.alias("spans"))
        )
        return Workspace(docs.sparkSession, "spans").keep(spans)


def _extract_matches(pattern: str) -> Column:
    """Extract each match's ``value``, its ``gap`` from the previous match, and its ``before`` and ``after`` context."""
    context_length = F.lit(_CONTEXT_CHARACTERS)
    return bind_once(
        F.split("text", pattern),
        lambda gaps: F.transform(
            F.regexp_extract_all("text", F.lit(pattern), 0),
            lambda value, index: F.struct(
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], context_length).alias("before"),
                F.left(gaps[index + 1], context_length).alias("after"),
            ),
        ),
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == _CANDIDATE, F.length(value) >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: digit.try_cast("int") * (1 + index % 2),
    )
    return (
        F.aggregate(
            weighted, F.lit(0), lambda acc, x: acc + x % 10 + (x > 9).cast("int")
        )
        % 10
        == 0
    )


def _value_shape(value: Column) -> Column:
    """Map words to ``a`` and digits to ``9``, and append the checks passed to distinguish seeds from look-alikes."""
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")
    return F.concat_ws(
        " ",
        shape,
        *(F.when(_is_valid(F.lit(kind), value), kind) for kind in ("ip", "card")),
    )


def _context_patterns() -> Column:
    """Build a mention's patterns: its shape, the previous word, the previous two, the next two and one on each side."""

    def extract_words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)

    before = F.reverse(extract_words(F.col("before")))
    after = extract_words(F.col("after"))
    space = F.lit(" ")
    slot = F.lit("_")
    return F.array_compact(
        F.array(
            _value_shape(F.col("value")),
            F.concat(F.get(before, 0), space, slot),
            F.concat(F.get(before, 1), space, F.get(before, 0), space, slot),
            F.concat(slot, space, F.get(after, 0), space, F.get(after, 1)),
            F.concat(F.get(before, 0), space, slot, space, F.get(after, 0)),
        )
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals, so the result is independent of row order and threshold checks are reproducible."""
    return F.sum(values.cast("decimal(12, 9)")).cast("double")


def _select_most_likely_kind(
    df: DataFrame, key_col: str, confidences: dict[str, Column], min_confidence: float
) -> DataFrame:
    scored_kinds = [
        F.struct(confidence.alias("confidence"), F.lit(kind).alias("kind"))
        for kind, confidence in confidences.items()
    ]
    best = (
        df.groupBy(key_col)
        .agg(F.greatest(*scored_kinds).alias("best"))
        .select(key_col, "best.kind", "best.confidence")
    )
    return best.where(F.col("confidence") >= min_confidence)


def _score_patterns(edges: DataFrame, config: BootstrappingConfig) -> DataFrame:
    smoothed_count = F.count("*") + config.doubt
    confidences = {
        kind: _deterministic_sum(F.when(F.col("kind") == kind, F.col("confidence")))
        / smoothed_count
        for kind in SEED_KINDS
    }
    return _select_most_likely_kind(
        edges, "pattern", confidences, config.min_pattern_confidence
    )


def _score_values(edges: DataFrame, config: BootstrappingConfig) -> DataFrame:
    """Score each value by combining its patterns' confidences for each kind with a noisy-OR."""
    log_error_prob = F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))
    confidences = {
        kind: 1
        - F.exp(_deterministic_sum(F.when(F.col("kind") == kind, log_error_prob)))
        for kind in SEED_KINDS
    }
    return _select_most_likely_kind(
        edges, "value", confidences, config.min_value_confidence
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Redact spans by sorting starts and ends independently and keeping the text from each end to the next start."""

    def build_redacted_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(
                    parts.characters, (start + 1).cast("int"), (end - start).cast("int")
                ),
                "",
            )

        def build_segment(placeholder: Column, index: Column) -> Column:
            previous_end = parts.ends[index]
            return F.when(
                previous_end <= placeholder.start,
                F.concat(
                    slice_text(previous_end, placeholder.start), placeholder.label
                ),
            )

        trailing_text = slice_text(
            F.element_at(parts.ends, -1), F.size(parts.characters)
        )
        return F.concat(
            F.array_join(F.transform(parts.marks, build_segment), ""), trailing_text
        )

    def build_placeholder(span: Column) -> Column:
        label = F.concat(
            F.lit("["), F.upper(F.substring_index(span.kind, "_", -1)), F.lit("]")
        )
        return F.struct(
            span.start.alias("start"),
            (-span.end).alias("longest_first"),
            label.alias("label"),
        )

    parts = F.struct(
        F.split(text, "").alias("characters"),
        F.sort_array(F.transform(spans, build_placeholder)).alias("marks"),
        F.array_prepend(F.sort_array(spans.end), F.lit(0).cast("long")).alias("ends"),
    )
    return bind_once(parts, build_redacted_text)
