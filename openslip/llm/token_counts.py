"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

import base64
import json
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openslip.errors import BatchUnavailableError, PublishError, SettingsError
from openslip.llm.corpus import Workspace, map_texts, text_or_empty
from openslip.llm.pieces import BLOCK_BYTES, SentencePieceVocabulary
from openslip.operators.joins import prefilter_by_batch_keys
from openslip.workspace import (
    list_file_names,
    read_text,
    get_total_bytes,
    make_unique_name,
    write_text_once,
)

GROUPS = ("source", "lang", "tokenizer")
BYTES_PER_TOKEN = 4
MAX_PARTS = 32

# Byte-level BPE pre-tokenization pattern. Whitespace is matched in chunks of 99 to avoid a stack overflow on long runs.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{99})*\s{1,99}(?!\S)|\s+"""
_TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
_ENTRIES = f"doc_id long, {_TOTALS}"


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for each row and tokenizer version.

    ``tokenizers`` maps each version to a SentencePiece ``.model`` file or a ``.tiktoken`` ranks file. Special tokens
    are neither added nor recognized, so empty and null texts have 0 tokens. The texts are read only once.
    """
    counters = [_make_token_counter(path) for path in tokenizers.values()]

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            f"count_{index}": counter(texts) for index, counter in enumerate(counters)
        }

    count_cols = [f"count_{index}" for index in range(len(counters))]
    counts_df = map_texts(
        _select_document_fields(docs),
        count_batch,
        ", ".join(f"{name} long" for name in count_cols),
        BLOCK_BYTES,
    )
    return _explode_by_tokenizer(
        counts_df, dict(zip(tokenizers, map(F.col, count_cols), strict=True))
    )


def estimate_tokens(docs: DataFrame, versions: list[str]) -> DataFrame:
    """Estimate the output of ``count_tokens`` from byte lengths, for planning until exact counts are available."""
    estimate = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)
    return _explode_by_tokenizer(
        _select_document_fields(docs), dict.fromkeys(versions, estimate)
    )


class _LedgerManifest(NamedTuple):
    """The folder of each committed batch, oldest first, and a compacted list of folders with the same net entries."""

    batches: dict[str, str]
    parts: list[str]


class TokenCountLedger:
    """A folder-backed ledger of signed per-document deltas, with a snapshot of the totals after each batch.

    Commits are atomic: a batch takes effect only when its numbered manifest is written, which is the last step.
    A commit is therefore safe to retry after a crash. Only one writer may run at a time.

    A commit looks up its documents in at most ``max_parts`` tables, regardless of the number of earlier batches.
    Above that limit, the smaller parts are compacted into one and the large ones are left unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, max_parts: int = MAX_PARTS):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._max_parts = max_parts

    def totals(self, after: str | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` by ``GROUPS``, omitting groups without documents.

        Null is a valid source or language. Reads the latest snapshot, or that of the batch named by ``after``.
        """
        batches = self._record().batches
        if after is not None and str(after) not in batches:
            raise BatchUnavailableError(f"{self._folder} does not hold batch {after}.")
        return self._read(
            "totals",
            _TOTALS,
            list(batches.values())[-1:] if after is None else [batches[str(after)]],
        )

    def entries(self) -> DataFrame:
        """Return all committed deltas by ``doc_id``. They sum to the totals."""
        return self._read("entries", _ENTRIES, list(self._record().batches.values()))

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Commit a batch idempotently, returning False if ``batch_id`` was already committed.

        ``counts``, in the format of ``count_tokens``, is upserted by document id and tokenizer, also replacing source
        and language. Ids in ``deleted`` have all entries from earlier batches reversed; unknown ids are ignored.
        Rows with a duplicate id within a batch each count as a document. Null ids are treated as a single id, and
        null counts as 0.
        """
        batches, parts = self._record()
        if str(batch_id) in batches:
            return False
        counts = self._read("entries", _ENTRIES, []) if counts is None else counts
        deleted = self._read("entries", _ENTRIES, []) if deleted is None else deleted
        batch_dir = make_unique_name("batch")
        with Workspace(self._spark, "counts") as workspace:
            new_entries = workspace.keep(_to_ledger_entries(counts))
            reversals = self._debits(
                parts, new_entries, deleted.select(F.col("doc_id").cast("long"))
            )
            deltas = _aggregate_net_counts(
                new_entries.union(reversals), "doc_id", *GROUPS
            )
            deltas.sortWithinPartitions("doc_id").write.parquet(
                f"{self._folder}/{batch_dir}/entries"
            )
        deltas = self._read("entries", _ENTRIES, [batch_dir]).drop("doc_id")
        _aggregate_net_counts(self.totals().union(deltas), *GROUPS).write.parquet(
            f"{self._folder}/{batch_dir}/totals"
        )
        manifest = json.dumps(
            _LedgerManifest(
                batches | {str(batch_id): batch_dir}, self._folded([*parts, batch_dir])
            )._asdict()
        )
        if not write_text_once(
            self._spark, f"{self._folder}/commits/{len(batches):012}.json", manifest
        ):
            raise PublishError(
                f"Another batch was committed to {self._folder} meanwhile. Commit {batch_id} again."
            )
        return True

    def _debits(
        self, parts: list[str], new_entries: DataFrame, deleted: DataFrame
    ) -> DataFrame:
        """Return the negated existing entries of the documents that a batch updates or deletes."""
        existing = self._read("entries", _ENTRIES, parts)
        if not parts:
            return existing
        upsert_keys = new_entries.selectExpr(
            "doc_id AS id", "tokenizer AS version", "false AS is_deleted"
        )
        changed_keys = upsert_keys.union(
            deleted.selectExpr("doc_id", "null", "true")
        ).distinct()
        candidates = prefilter_by_batch_keys(
            existing, new_entries.select("doc_id").union(deleted), "doc_id"
        )
        stale = candidates.join(
            changed_keys,
            F.expr("doc_id <=> id AND (is_deleted OR tokenizer <=> version)"),
            "semi",
        )
        return stale.withColumns(
            {"n_docs": -F.col("n_docs"), "n_tokens": -F.col("n_tokens")}
        )

    def _folded(self, parts: list[str]) -> list[str]:
        """Compact to at most ``max_parts`` parts. Entries are additive, so merging any parts preserves the sums."""
        if len(parts) <= self._max_parts:
            return parts
        by_size = sorted(
            parts,
            key=lambda part: -get_total_bytes(
                self._spark, f"{self._folder}/{part}/entries"
            ),
        )
        large_parts = by_size[: self._max_parts // 2]
        compacted_dir = make_unique_name("folded")
        compacted = _aggregate_net_counts(
            self._read("entries", _ENTRIES, by_size[len(large_parts) :]),
            "doc_id",
            *GROUPS,
        )
        compacted.sortWithinPartitions("doc_id").write.parquet(
            f"{self._folder}/{compacted_dir}/entries"
        )
        return [*large_parts, compacted_dir]

    def _record(self) -> _LedgerManifest:
        manifests = [
            name
            for name in list_file_names(self._spark, f"{self._folder}/commits")
            if name.endswith(".json")
        ]
        if not manifests:
            return _LedgerManifest({}, [])
        return _LedgerManifest(
            **json.loads(
                read_text(self._spark, f"{self._folder}/commits/{manifests[-1]}")
            )
        )

    def _read(self, table: str, schema: str, batches: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{batch}/{table}" for batch in batches)
        )


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("doc_id").cast("long"),
        *(F.col(name).cast("string") for name in GROUPS),
        F.lit(1).cast("long").alias("n_docs"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
    )


def _aggregate_net_counts(entries: DataFrame, *keys: str) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.where("n_docs != 0 OR n_tokens != 0")


def _select_document_fields(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", "lang", text_or_empty().alias("text"))


def _explode_by_tokenizer(rows: DataFrame, counts: Mapping) -> DataFrame:
    pairs = [
        F.struct(F.lit(version).alias("tokenizer"), count.alias("n_tokens"))
        for version, count in counts.items()
    ]
    return rows.select("doc_id", "source", "lang", F.inline(F.array(*pairs)))


def _make_token_counter(path: str) -> Callable[[pa.Array], np.ndarray]:
    """Return a token-counting function. Its closure holds the vocabulary, so executors do not need the file."""
    if path.endswith(".model"):
        model = SentencePieceVocabulary.load(path)
        return lambda texts: model.encode(texts).value_lengths().to_numpy() - 1
    if not path.endswith(".tiktoken"):
        raise SettingsError(
            f"{path} is neither a SentencePiece .model nor a .tiktoken file."
        )
    vocab_bytes = Path(path).read_bytes()
    encoding_cache = []

    def count_batch(texts: pa.Array) -> np.ndarray:
        if not encoding_cache:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, vocab_bytes.splitlines())
            }
            encoding_cache.append(
                tiktoken.Encoding(
                    path,
                    pat_str=_SPLIT_PATTERN,
                    mergeable_ranks=ranks,
                    special_tokens={},
                )
            )
        return np.array(
            [
                len(encoding_cache[0].encode_to_numpy(text, disallowed_special=()))
                for text in texts.to_pylist()
            ]
        )

    return count_batch
