"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the input columns, regardless of name, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openslip.llm.corpus import Workspace, read_corpus
from openslip.llm.decontamination import drop_contaminated
from openslip.llm.personal_data import redact_personal_data
from openslip.llm.pieces import encode_texts
from openslip.llm.quality_rules import drop_low_quality
from openslip.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including empty and null texts. Duplicate rows get the same result."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Empty and null texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. All rows are kept; null texts stay null."""
    redacted = redact_personal_data(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ``ids`` and decoded text. Empty and null texts encode to just the EOS ID."""
    return encode_texts(docs, with_decoded=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (final_name, final_stage) = STAGES
    with Workspace(spark, "stages") as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return Workspace(spark, final_name).keep(final_stage(spark, docs, sf_dir))
