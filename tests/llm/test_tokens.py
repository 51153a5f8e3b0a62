"""Tests for the trie, Viterbi search and round trips, against brute force and SentencePiece."""

import functools
import os
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ladlework.llm import tokens, unigram
from ladlework.llm.blocks import code_points
from ladlework.llm.double_array import DoubleArrayTrie
from ladlework.llm.unigram import Piece, PieceType, UnigramModel
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_preserved,
    prose,
    table,
)

UNKNOWN = Piece("<unk>", role=PieceType.UNKNOWN)


@pytest.fixture(scope="module")
def model():
    return tokens.load_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_MODEL_FILE)
    return SentencePieceProcessor(model_file=path)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé😀", min_size=1, max_size=4), unique=True), st.text("abcé😀")
)
def test_trie_finds_all_occurrences(keys, text):
    trie = DoubleArrayTrie({key: value for value, key in enumerate(keys)})
    matches = trie.occurrences(code_points(text), np.full(len(text), len(text)))
    assert sorted(zip(*matches)) == sorted(
        (start, start + len(key), value)
        for value, key in enumerate(keys)
        for start in range(len(text))
        if text.startswith(key, start)
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(st.text("ab▁", min_size=2, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab ", max_size=25)),
)
def test_segmentation_maximizes_score(multichar_scores, texts):
    scores = dict.fromkeys("ab▁", -4) | multichar_scores
    pieces = [UNKNOWN, *(Piece(*entry) for entry in scores.items())]

    @functools.cache
    def best_score(text):
        candidates = (
            x + best_score(text[len(key) :])
            for key, x in scores.items()
            if text.startswith(key)
        )
        return max(candidates, default=0)

    small_model = UnigramModel(pieces, leading_space=False)
    for text, ids in zip(texts, small_model.encode(texts).to_pylist()):
        escaped_text = text.replace(" ", "▁")
        assert "".join(pieces[token_id].text for token_id in ids) == escaped_text
        assert sum(pieces[token_id].log_score for token_id in ids) == best_score(
            escaped_text
        )


def test_windowed_encoding_of_long_words_matches_default_encoding(
    model, draw, monkeypatch
):
    texts = [prose(draw, 100, lang).replace(" ", "") for lang in SYLLABLES]
    texts += ["a" * 301, " " * 100 + "😀b", prose(draw, 200)]
    expected = model.encode(texts).to_pylist()
    monkeypatch.setattr(unigram, "_LONG_WORD_CHARS", 5)
    monkeypatch.setattr(unigram, "_WINDOW_CHARS", 7)
    # Ignore order: permutations of the same pieces tie, and rounding may break the tie either way.
    assert [*map(sorted, model.encode(texts).to_pylist())] == [*map(sorted, expected)]
    assert model.decode(model.encode(texts)) == texts


def test_ties_prefer_longer_last_piece_and_unknowns_encode_without_byte_fallback():
    small_model = UnigramModel(
        [UNKNOWN, Piece("a", -1), Piece("aa", -1)], leading_space=False
    )
    ids = small_model.encode(["aaa", "aéa"])
    assert ids.to_pylist() == [[1, 2], [1, 0, 1]]
    assert small_model.decode(ids) == ["aaa", "a�a"]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁\n<s>0x")))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(texts)) == texts


def test_encoding_is_sentencepiece_compatible_and_scores_at_least_as_high(
    model, library, draw
):
    texts = [prose(draw, 300, lang) + "  \t😀 ꙮ" for lang in SYLLABLES]
    ids = model.encode(texts).to_pylist()
    assert library.decode(ids) == texts
    assert model.decode(pa.array(library.encode(texts))) == texts
    scores = np.array([piece.log_score for piece in tokens.read_pieces(library)])
    assert all(
        scores[a].sum() >= scores[b].sum() for a, b in zip(ids, library.encode(texts))
    )


def serialize_unigram_model(pieces):
    """Serialize pieces as a unigram model protobuf with byte fallback and whitespace preserved."""
    type_codes = {
        PieceType.TEXT: 1,
        PieceType.UNKNOWN: 2,
        PieceType.CONTROL: 3,
        PieceType.BYTE: 6,
    }

    def encode_field(number, content):
        return bytes([number << 3 | 2, len(content)]) + content

    entries = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, type_codes[piece_type]),
        )
        for text, score, piece_type in pieces
    ]
    return b"".join(
        [
            *entries,
            encode_field(2, b"\x18\x01\x98\x02\x01"),
            encode_field(3, b"\x18\x01\x20\x00"),
        ]
    )


def test_unigram_token_ids_match_sentencepiece(library, draw, tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(serialize_unigram_model(tokens.read_pieces(library)))
    texts = [prose(draw, 30, lang) + "  😀 ꙮ" for _ in range(100) for lang in SYLLABLES]
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    assert tokens.load_model(str(model_path)).encode(texts).to_pylist() == expected


def test_edge_case_rows_round_trip(odd_documents, model):
    encoded_df = tokens.encode(odd_documents, model, verify=True)
    assert_columns_preserved(encoded_df, "token_ids", "n_tokens", "round_trip")
    rows = tokens.decode(encoded_df, model, into="decoded").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.round_trip and row.decoded == row.text
        assert (row.token_ids is None) == (row.text is None)
        assert row.n_tokens == len(row.token_ids or []) and bool(row.n_tokens) == bool(
            row.text
        )


def test_decode_skips_control_tokens_and_replaces_invalid_tokens(spark, model):
    bos_id = 1
    lead_byte_id = 3 + 0xC3
    word_id = model.encode(["the"])[0][0].as_py()
    tokens_df = table(
        spark,
        [([bos_id, word_id, lead_byte_id, None, -1, 10**6],)],
        "token_ids array<int>",
    )
    assert tokens.decode(tokens_df, model).first().text == "the����"


def test_empty_table(no_documents, model):
    assert tokens.decode(tokens.encode(no_documents, model), model).collect() == []
