"""Vectorised SentencePiece byte-pair encoding (BPE) and decoding that matches the sentencepiece library's output.

The library is only used to load and validate the vocabulary. All distinct words in a block of texts are merged in
lockstep: each round merges every word's best-ranked pair, leftmost on ties, and drops finished words from the arrays.
"""

import codecs
import heapq
import os
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from openslip.errors import SettingsError
from openslip.llm.corpus import map_texts, select_texts
from openslip.llm.words import (
    counts_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    sum_segments,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger blocks have fewer distinct words to encode per byte.
BLOCK_BYTES = 3 * 2**20

_SPACE_MARK = "▁"
# Each round applies one merge per word. The rare words that need more rounds fall back to an O(n log n) heap merge.
_MAX_MERGE_ROUNDS = 64
_WORD_END, _GONE = -1, -2
_NO_RANK = 2**30
_PROBE_TEXTS = (
    "  Two  blanks,\ttabs\nand lines ",
    "ﬁve Ａ́ \U0001f9ea梦",
    "internationalisation 2048",
    "<s>",
)


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    docs: DataFrame, model_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, EOS-terminated ``ids`` and, optionally, ``decoded`` for each row.

    An empty or null text encodes to just the EOS id. Duplicate rows get identical ids, and empty input gives no rows.
    """
    model = SentencePieceVocabulary.load(model_path)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = model.encode(texts)
        return {"n_tokens": ids.value_lengths(), "ids": ids} | (
            {"decoded": model.decode(ids)} if with_decoded else {}
        )

    schema = "n_tokens long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(select_texts(docs), encode, schema, BLOCK_BYTES)


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null lists and null ids decode to empty text, and each invalid UTF-8 byte becomes U+FFFD.
    """
    model = SentencePieceVocabulary.load(model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.select("doc_id", decode(F.array_compact("ids")).alias("text"))


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """An array-backed vocabulary. An out-of-vocabulary character's symbol is ``len(surfaces)`` plus its code point."""

    surfaces: pa.Array
    opens_word: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a BPE model with byte fallback and no normalisation. Raise ``SettingsError`` for other models."""
        path = path or tokenizer_path(DEFAULT_MODEL)
        processor = SentencePieceProcessor(model_file=path)
        surfaces = []
        piece_ids = {}
        byte_ids = np.zeros(256, np.int32)
        for index in range(processor.vocab_size()):
            piece = processor.id_to_piece(index).replace(_SPACE_MARK, " ")
            if processor.is_byte(index):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = index
            elif processor.is_control(index) or processor.is_unknown(index):
                surfaces.append(processor.decode([index]).encode())
            else:
                surfaces.append(piece.encode())
                piece_ids[piece] = index

        characters = {
            ord(piece): index for piece, index in piece_ids.items() if len(piece) == 1
        }
        character_ids = np.full(max(characters) + 2, -1, np.int32)
        character_ids[list(characters)] = list(characters.values())
        splits = (
            (piece[:pos], piece[pos:], index)
            for piece, index in piece_ids.items()
            for pos in range(1, len(piece))
        )
        merges = {
            piece_ids[left] << 32 | piece_ids[right]: index
            for left, right, index in splits
            if left in piece_ids and right in piece_ids
        }
        ranks = np.unique(
            [-processor.get_score(index) for index in merges.values()],
            return_inverse=True,
        )[1]
        is_word_start = np.isin(
            np.arange(len(surfaces)),
            [index for piece, index in piece_ids.items() if piece[0] == " "],
        )
        model = cls(
            pa.array(surfaces, pa.large_binary()),
            is_word_start,
            character_ids,
            byte_ids,
            pd.Index(list(merges)),
            np.append(ranks, _NO_RANK),
            np.array(list(merges.values()), np.int32),
            processor.eos_id(),
        )
        if model.encode(pa.array(_PROBE_TEXTS)).to_pylist() != processor.encode(
            list(_PROBE_TEXTS), add_eos=True
        ):
            raise SettingsError(
                f"{path} is not a BPE model with byte fallback and without normalisation."
            )
        return model

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids followed by the EOS id."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " ").cast(pa.string()), " "
        )
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))
        # No piece has a space after a non-space character, so no merge crosses the start of a run of spaces.
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = unflatten_bytes(data, starts).dictionary_encode()
        encoded = self._encode_words(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        bounds = encoded.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return to_list_array(
            np.insert(encoded.values.to_numpy(), bounds[1:], self.end_id),
            np.diff(bounds) + 1,
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = encoded.flatten().to_numpy()
        bounds = counts_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        offsets = piece_offsets[bounds]
        # Strip the dummy prefix (the space added by encoding) from each text's first non-empty piece.
        starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_offsets = starts[
            self.opens_word[ids[np.searchsorted(piece_offsets, starts, "right") - 1]]
        ]
        texts = unflatten_bytes(
            np.delete(np.frombuffer(data, np.uint8), prefix_offsets),
            offsets - np.searchsorted(prefix_offsets, offsets),
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            codecs.register_error("replace_byte", lambda error: ("�", error.start + 1))
            return pa.array(
                [text.decode(errors="replace_byte") for text in texts.to_pylist()],
                pa.string(),
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            flatten_bytes(words)[0].decode().encode("utf-32-le"), np.int32
        )
        char_ids = self.character_ids.take(code_points, mode="clip")
        lengths = pc.utf8_length(words).to_numpy()
        symbols = np.insert(
            np.where(char_ids < 0, len(self.surfaces) + code_points, char_ids),
            np.cumsum(lengths),
            _WORD_END,
        )
        merged = self._merge(symbols, lengths + 1)

        oov_positions = np.flatnonzero(merged >= len(self.surfaces))
        oov_code_points = (merged[oov_positions] - len(self.surfaces)).astype("<i4")
        token_counts = (merged >= 0).astype(np.intp)
        token_counts[oov_positions] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(merged, token_counts)
        utf8 = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[
            concat_ranges(
                counts_to_offsets(token_counts)[oov_positions],
                token_counts[oov_positions],
            )
        ] = self.byte_ids[utf8]
        return to_list_array(
            ids, sum_segments(token_counts, counts_to_offsets(lengths + 1))
        )

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 (which has rank ``_NO_RANK``) if it is missing."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges, leaving each final piece at its first character's position and ``_GONE`` at the rest."""
        merged = symbols.copy()
        original_positions = np.arange(len(symbols), dtype=np.int32)
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        ranks = self.pair_ranks << 32
        for _ in range(_MAX_MERGE_ROUNDS):
            if not len(lengths):
                break
            starts = counts_to_offsets(lengths)[:-1]
            best = np.minimum.reduceat(
                ranks.take(pairs) | np.arange(len(pairs)), starts
            )
            can_merge = best >> 32 < _NO_RANK
            merge_positions = best[can_merge] & 0xFFFFFFFF
            symbols[merge_positions] = merged[original_positions[merge_positions]] = (
                self.pair_ids[pairs[merge_positions]]
            )
            merged[original_positions[merge_positions + 1]] = _GONE

            is_active = np.repeat(can_merge, lengths)
            is_active[merge_positions + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols.take(active_indices)
            original_positions = original_positions.take(active_indices)
            pairs = pairs.take(active_indices)
            lengths = lengths[can_merge] - 1
            merge_positions += counts_to_offsets(lengths)[:-1] - starts[can_merge]
            changed = np.concatenate([merge_positions - 1, merge_positions])
            pairs[changed] = self._find_pairs(symbols[changed], symbols[changed + 1])
        for start, length in zip(counts_to_offsets(lengths), lengths, strict=False):
            merged[original_positions[start : start + length]] = self._merge_on_heap(
                symbols[start : start + length].tolist()
            )
        return merged

    def _merge_on_heap(self, symbols: list[int]) -> list[int]:
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = []

        def push_pair(pos: int) -> None:
            left, right = symbols[pos], symbols[next_pos[pos]]
            if left << 32 | right in self.pairs:
                pair = self.pairs.get_loc(left << 32 | right)
                heapq.heappush(
                    heap,
                    (
                        int(self.pair_ranks[pair]),
                        pos,
                        left,
                        right,
                        int(self.pair_ids[pair]),
                    ),
                )

        for pos in range(len(symbols) - 1):
            push_pair(pos)
        while heap:
            _, pos, left, right, piece_id = heapq.heappop(heap)
            if symbols[pos] == left and symbols[next_pos[pos]] == right:
                symbols[pos], symbols[next_pos[pos]] = piece_id, _GONE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(pos)
                if prev_pos[pos] >= 0:
                    push_pair(prev_pos[pos])
        return symbols
