"""Tests for SentencePiece against the reference library, and for the token count ledger against recomputed totals."""

import hashlib
import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from openslip.errors import BatchUnavailableError, PublishError
from openslip.llm import queries, token_counts
from openslip.llm.pieces import (
    DEFAULT_MODEL,
    SentencePieceVocabulary,
    decode_ids,
    encode_texts,
    tokenizer_path,
)
from openslip.llm.token_counts import TokenCountLedger
from tests.llm import made_up
from tests.support.compare import assert_same_rows

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def model() -> SentencePieceVocabulary:
    return SentencePieceVocabulary.load()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_matches_sentencepiece(spark, corpus_dir, library):
    encoded = [
        (doc_id, library.encode(text or "", add_eos=True))
        for doc_id, text in made_up.read_stored_rows(corpus_dir)
    ]
    expected = [
        (n, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
        for n, ids in encoded
    ]
    assert_same_rows(queries.piece_round_trip(spark, corpus_dir), expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" ▁\r\n\tethain=-*.0é梦�", max_size=400),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


def test_encode_matches_sentencepiece_for_words_exceeding_merge_round_limit(
    model, library
):
    texts = [
        "".join(random.Random(0).choices("etaoinshr", k=50_000)),
        "=" * 999 + " " * 999,
        "ab" * 5000,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, id_lists):
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_stored_ids_decode_to_original_texts(spark):
    encoded_df = encode_texts(
        made_up.documents(spark, made_up.make_edge_case_rows())
    ).select("doc_id", "ids")
    null_ids_df = spark.createDataFrame(
        [(1, None), (2, [None, 2])], "doc_id long, ids array<int>"
    )
    expected = [
        (doc_id, (text or "").replace("▁", " "))
        for doc_id, text in made_up.make_edge_case_rows()
    ]
    assert_same_rows(
        decode_ids(encoded_df.union(null_ids_df)), [*expected, (1, ""), (2, "")]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "corpus_dir"])
def test_totals_match_reference_tokenizers(spark, request, library, folder):
    data_dir = request.getfixturevalue(folder)
    byte_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    byte_tokenizer.encode_special_tokens = True
    n_docs, n_tokens = Counter(), Counter()
    for row in queries.read_corpus(spark, data_dir).collect():
        for version, encode in (
            ("piece_bpe_32k", library.encode),
            ("byte_bpe_50k", byte_tokenizer.encode),
        ):
            n_docs[row.source, row.lang, version] += 1
            n_tokens[row.source, row.lang, version] += len(encode(row.text or ""))
    assert_same_rows(
        queries.token_totals(spark, data_dir),
        [(*key, n_docs[key], n_tokens[key]) for key in n_docs],
    )


def test_counts_tokens_in_text_with_over_a_million_spaces(spark):
    docs = spark.range(1).selectExpr(
        "id AS doc_id",
        "'web' AS source",
        "'en' AS lang",
        "space(1100000) || 'a' AS text",
    )
    counts_df = token_counts.count_tokens(
        docs, {"v1": tokenizer_path("byte_bpe_50k.tiktoken")}
    )
    assert_same_rows(counts_df, [(0, "web", "en", "v1", 1_100_000)])


def test_upserts_and_deletes_are_applied_exactly_once(spark, tmp_path):
    def commit(batch_id: str, counts: list[tuple], deleted_ids: list) -> bool:
        deletes_df = spark.createDataFrame(
            [(doc_id,) for doc_id in deleted_ids], "doc_id long"
        )
        return TokenCountLedger(spark, str(tmp_path)).commit(
            batch_id, spark.createDataFrame(counts, TOKEN_COUNTS_SCHEMA), deletes_df
        )

    ledger = TokenCountLedger(spark, str(tmp_path))
    assert ledger.totals().isEmpty() and ledger.commit("nothing")
    first_batch = [
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 8),
        (2, "web", "en", "v1", 5),
    ]
    first_batch += [*[(3, None, None, "v1", 7)] * 2, (None, "web", "de", "v1", None)]
    assert commit("first", first_batch, [])
    expected = [
        ("web", "en", "v1", 2, 15),
        ("web", "en", "v2", 1, 8),
        (None, None, "v1", 2, 14),
    ]
    assert_same_rows(ledger.totals(), [*expected, ("web", "de", "v1", 1, 0)])

    assert commit(
        "second",
        [(1, "books", "en", "v1", 12), (2, "web", "en", "v1", 6)],
        [3, 3, None, 99],
    )
    assert not commit("first", first_batch, []) and not commit("second", [], [1, 2])
    assert commit("third", [(3, "web", "en", "v1", 1)], [3])
    expected = [
        ("books", "en", "v1", 1, 12),
        ("web", "en", "v1", 2, 7),
        ("web", "en", "v2", 1, 8),
    ]
    assert_same_rows(ledger.totals(), expected)


def test_compaction_preserves_totals_for_every_batch(spark, tmp_path):
    ledger, rng, state, expected = (
        TokenCountLedger(spark, str(tmp_path), max_parts=2),
        random.Random(0),
        {},
        {},
    )
    for batch_id in "abcde":
        deleted_ids = rng.sample(range(12), 3)
        counts = {
            n: (rng.choice(["web", None]), rng.randrange(99))
            for n in rng.sample(range(12), 6)
        }
        state = {
            n: entry for n, entry in state.items() if n not in deleted_ids
        } | counts
        ledger.commit(
            batch_id,
            spark.createDataFrame(
                [(n, source, "en", "v1", size) for n, (source, size) in counts.items()],
                TOKEN_COUNTS_SCHEMA,
            ),
            spark.createDataFrame([(n,) for n in deleted_ids], "doc_id long"),
        )
        sizes_by_source = {
            source: [size for other, size in state.values() if other == source]
            for source, _ in state.values()
        }
        expected[batch_id] = [
            (source, "en", "v1", len(sizes), sum(sizes))
            for source, sizes in sizes_by_source.items()
        ]
    for batch_id, totals in expected.items():
        assert_same_rows(ledger.totals(after=batch_id), totals)
    assert (
        max(
            len(json.loads(path.read_text())["parts"])
            for path in tmp_path.glob("commits/*.json")
        )
        == 2
    )
    with pytest.raises(BatchUnavailableError):
        ledger.totals(after="unknown")


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    ledger = TokenCountLedger(spark, str(tmp_path))
    counts = spark.createDataFrame([(1, "web", "en", "v1", 10)], TOKEN_COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(PublishError):
        patch.setattr(token_counts, "write_text_once", lambda *_: False)
        ledger.commit("only", counts)
    assert ledger.totals().isEmpty() and ledger.commit("only", counts)
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 1, 10)])
