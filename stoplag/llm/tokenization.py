"""SentencePiece encoding and decoding. Both are a single pass over the rows, without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.llm.arrays import to_list_array, lengths_to_offsets, flatten, factorize
from stoplag.llm.piece_model import SPACE_MARK, PieceModel
from stoplag.llm.texts import SPACE, Columns, from_utf8, to_utf8, with_text_columns
from stoplag.llm.viterbi import segment_words

DEFAULT_MODEL = "piece_bpe_32k.model"
# Each distinct word is segmented once per slice, so larger slices are faster but use more memory.
_SLICE_BYTES = 2**20
_DECODE_BATCH_ROWS = 512


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any Spark-readable path, or the local default in ``TOKENIZER_DIR``."""
    if path is not None:
        return PieceModel(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return PieceModel(file.read())


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and the token count ``n_tokens``.

    The IDs match the SentencePiece library's, without BOS or EOS tokens. If ``verify`` is set, they
    are also decoded, and ``round_trip`` indicates whether the result equals the input. The check
    fails only for U+2581, which the format cannot distinguish from a space.

    Null and empty texts produce no tokens. Texts and words are never truncated, rows are encoded
    independently, and existing columns with the output names are overwritten.
    """

    def encode_slice(texts: pa.Array) -> Columns:
        ids = encode_texts(texts, model)
        round_trip_columns = [pc.equal(decode_ids(ids, model), texts)] if verify else []
        return [ids, ids.value_lengths(), *round_trip_columns]

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_text_columns(docs, encode_slice, schema, _SLICE_BYTES)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, overwriting that column if it exists.

    A null list decodes to an empty string. Null and out-of-vocabulary IDs map to the unknown piece,
    control pieces produce no output, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                yield decode_ids(batch.slice(start, _DECODE_BATCH_ROWS), model)

    return df.withColumn("text", F.arrow_udf(decode_batches, "string")("token_ids"))


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Split texts into words at boundaries no piece can span, then segment each distinct word."""
    data, offsets = to_utf8(pc.replace_substring(texts, SPACE_MARK, " "))
    if model.adds_prefix:
        starts = offsets[:-1][np.diff(offsets) > 0]
        data = np.insert(data, starts, SPACE)
        offsets = offsets + np.searchsorted(starts, offsets)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.adjacent[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx, unique_words = factorize(from_utf8(data, boundaries))
    ids, word_offsets = flatten(segment_words(unique_words, model).take(word_idx))
    return to_list_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])


def decode_ids(id_lists: pa.ListArray, model: PieceModel) -> pa.Array:
    """Concatenate the bytes of each list's pieces, stripping the prefix space added by encoding."""
    values, offsets = flatten(id_lists)
    ids = values.fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
    has_surface = pc.binary_length(model.surfaces).to_numpy()[ids] > 0
    ids = ids[has_surface]
    offsets = lengths_to_offsets(has_surface)[offsets]
    data, piece_offsets = to_utf8(model.surfaces.take(ids))
    starts = piece_offsets[offsets[:-1]]
    ends = piece_offsets[offsets[1:]]
    if model.adds_prefix:
        is_nonempty = np.diff(offsets) > 0
        starts[is_nonempty] += model.opens_word[ids[offsets[:-1][is_nonempty]]]
    utf8_texts = (data[start:end].tobytes() for start, end in zip(starts, ends))
    return pa.array([text.decode(errors="replace") for text in utf8_texts], pa.string())
