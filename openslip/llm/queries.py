"""Queries that run each operator with its production settings on a directory of tables, given ``(spark, data_dir)``.

Where present, the DuckDB SQL next to a query computes the columns that can be expressed in SQL.
"""

from pathlib import PurePath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openslip.llm.corpus import is_held_out, read_corpus, format_spans
from openslip.llm.decontamination import find_leaks
from openslip.llm.language_model import score_texts, train_language_model
from openslip.llm.personal_data import SEED_KINDS, find_personal_data
from openslip.llm.pieces import encode_texts, tokenizer_path
from openslip.llm.quality_classifier import classify_quality
from openslip.llm.quality_rules import evaluate_quality
from openslip.llm.repeated_passages import remove_repeated_passages
from openslip.llm.secret_scan import KNOWN_KINDS, scan_secrets
from openslip.llm.simhash import near_duplicates
from openslip.llm.token_counts import TokenCountLedger, count_tokens, estimate_tokens
from openslip.workspace import new_folder

GOOD_FROM_SCORE = 0.3
COUNTED_TOKENIZERS = ("piece_bpe_32k.model", "byte_bpe_50k.tiktoken")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: a count per known kind, a digest of those spans, and all detected spans."""
    return _build_span_report(
        scan_secrets(read_corpus(spark, data_dir)), F.col("findings"), KNOWN_KINDS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, heuristic rule result, keep decision and anomaly score."""
    results = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


RULE_STATISTICS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM placed WINDOW text AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT row, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, three) > 1
), covered AS (
    SELECT row, count(DISTINCT place) AS covered
    FROM (SELECT row, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row)
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: a count per seed kind, a digest of those spans, and all detected spans."""
    return _build_span_report(
        find_personal_data(read_corpus(spark, data_dir)), F.col("spans"), SEED_KINDS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, using a rule ensemble trained on labels for 80% of the ids."""
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out(5))
    return classify_quality(read_corpus(spark, data_dir), labels).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens by source, language and tokenizer version.

    Estimates are committed to a new ledger first, then a second batch updates them with exact counts.
    """
    docs = read_corpus(spark, data_dir)
    ledger = TokenCountLedger(spark, new_folder(spark, "ledger"))
    tokenizers = {
        PurePath(name).stem: tokenizer_path(name) for name in COUNTED_TOKENIZERS
    }
    ledger.commit("estimated", estimate_tokens(docs, list(tokenizers)))
    ledger.commit("counted", count_tokens(docs, tokenizers))
    return ledger.totals()


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_texts(read_corpus(spark, data_dir), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the ids, alongside a unigram baseline."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.where(~is_held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the matched items and the maximum question and answer overlap."""
    leaks = find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and report the removed spans."""
    spans = F.transform("removed", lambda span: F.concat_ws(":", span.start, span.end))
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id",
        (F.col("n_repeated_words") > 0).alias("has_repeats"),
        "n_repeated_words",
        "n_removed_words",
        F.array_join(spans, ",").alias("removed_spans"),
        "text",
    )


def _build_span_report(
    detections: DataFrame, spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*selected_kinds))

    return detections.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
