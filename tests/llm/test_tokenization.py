"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stoplag.llm.piece_model import PieceModel
from stoplag.llm.queries import sentencepiece_tokens
from stoplag.llm.tokenization import (
    DEFAULT_MODEL,
    decode,
    decode_ids,
    encode,
    encode_texts,
    load_piece_model,
)
from tests.llm.corpora import (
    to_multiset,
    make_document,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(spark, model_file):
    return load_piece_model(spark, model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture
def message(library):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    return model_pb2.ModelProto.FromString(library.serialized_model_proto())


def make_concatenated_piece_texts(model: PieceModel, count: int) -> list[str]:
    """Generate random concatenations of vocabulary pieces, plus long single-character runs."""
    rng = random.Random(1)
    pieces = [*model.ids, *[" "] * 9000, *"\n\x00𓀀" * 300]
    concatenated = [
        "".join(rng.choices(pieces, k=rng.randrange(10))) for _ in range(count)
    ]
    return concatenated + [
        char * n + "a" for char in " a=-" for n in (*range(40), 127, 128, 129, 700)
    ]


def test_token_ids_match_sentencepiece(spark, corpus, library):
    result = sentencepiece_tokens(spark, corpus).collect()
    expected = (
        (row["doc_id"], library.encode(row["text"] or "")) for row in read_rows(corpus)
    )
    assert to_multiset(
        (row.doc_id, row.n_tokens, *row.token_ids) for row in result
    ) == to_multiset((doc_id, len(ids), *ids) for doc_id, ids in expected)
    assert all(row.round_trip for row in result)


def test_bpe_encoding_follows_merge_order(model, library):
    texts = make_concatenated_piece_texts(model, 20_000)
    assert encode_texts(pa.array(texts), model).to_pylist() == library.encode(texts)


def test_unigram_encoding_finds_highest_scoring_segmentation(message):
    message.trainer_spec.model_type = message.trainer_spec.UNIGRAM
    for piece_id, piece in enumerate(message.pieces):
        piece.score = -(piece_id.bit_length() + piece_id % 8 / 8)
    serialized_model = message.SerializeToString()
    model = PieceModel(serialized_model)
    texts = make_concatenated_piece_texts(model, 5000)
    expected = SentencePieceProcessor(model_proto=serialized_model).encode(texts)
    assert encode_texts(pa.array(texts), model).to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text(st.characters(codec="utf-8", exclude_characters="▁")), min_size=1)
)
def test_encode_decode_round_trip_preserves_text(model, library, texts):
    ids = encode_texts(pa.array(texts), model)
    assert ids.to_pylist() == library.encode(texts)
    assert decode_ids(ids, model).to_pylist() == texts


def test_literal_whitespace_marker_fails_round_trip_check(documents, model):
    docs_df = with_conflicting_columns(
        documents([make_document(1, "a▁b"), make_document(2, "a b")])
    )
    marker_row, space_row = (
        encode(docs_df, model, verify=True).orderBy("doc_id").collect()
    )
    assert marker_row.token_ids == space_row.token_ids
    assert (marker_row.round_trip, space_row.round_trip, marker_row.score) == (
        False,
        True,
        "extra",
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("hello")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "hello"),
        ([*hello_ids, None, -1, 10**6], "hello ⁇  ⁇  ⁇ "),
        ([library.piece_to_id("<0xC3>")], "�"),
        (library.encode("  two 𓀀\n"), "  two 𓀀\n"),
    ]
    tokens_df = spark.createDataFrame(cases, "token_ids array<int>, expected string")
    assert [row.text for row in decode(tokens_df, model).collect()] == [
        text for _, text in cases
    ]


def test_rejects_model_that_normalizes_whitespace(message):
    message.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="spaces"):
        PieceModel(message.SerializeToString())
