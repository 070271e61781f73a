"""Document scoring with language models trained on a subset of the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplag.llm.arrays import factorize
from stoplag.llm.ppm import build_trie, extract_byte_ngrams, compute_log_probabilities
from stoplag.llm.texts import hash_spans, to_utf8, split_words
from stoplag.llm.token_tables import (
    MAX_FREQUENT_TOKENS,
    TokenTable,
    count_tokens,
    with_token_sums,
)
from stoplag.sources.tables import materialize

ORDER = 4
SMOOTHING = 0.1

_END_TOKEN = 0


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    max_frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Replace ``text`` with its log10 probability under models fit on the ``is_training`` rows.

    ``score`` covers the bytes and end token under a PPM model with contexts of up to ``order``
    bytes. ``base_score`` covers the words and end token under a smoothed unigram model. Of those
    ``n_tokens`` tokens, ``n_known`` occur in the training set, whose size is ``train_tokens``. Both
    models lowercase ASCII letters and use all training texts without truncation or pruning. Words
    are identified by a 64-bit hash.

    Null and empty texts contain only the end token. Duplicate rows are each used for training and
    scored. Rows where ``is_training`` is null are only scored. Without training data, all bytes are
    equally likely. Existing columns with the same names as the output columns are overwritten, and
    empty input produces empty output.
    """
    unigrams, train_tokens = _train_word_model(docs, is_training)
    scored_df = with_token_sums(
        docs,
        [unigrams, _train_byte_model(docs, is_training, order)],
        max_frequent_tokens,
    )
    n_known = F.col("n_tokens") - F.col("_n_unknown")
    count_columns = {
        "n_known": n_known,
        "train_tokens": F.lit(train_tokens).cast("long"),
    }
    return scored_df.withColumns(count_columns).drop("_n_unknown")


def _train_byte_model(docs: DataFrame, is_training: Column, order: int) -> TokenTable:
    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return extract_byte_ngrams(pc.ascii_lower(texts), order)

    ngram_counts = count_tokens(docs, tokenize, is_training)
    scores = compute_log_probabilities(ngram_counts, build_trie(ngram_counts, order))
    return TokenTable(
        tokenize, materialize(scores.withColumnRenamed("log10_p", "score"))
    )


def _train_word_model(docs: DataFrame, is_training: Column) -> tuple[TokenTable, int]:
    token_counts = count_tokens(docs, _tokenize_words, is_training)
    train_count = F.col("n_training")
    n_tokens, vocab_size = token_counts.agg(
        F.zeroifnull(F.sum(train_count)), F.count_if(train_count > 0)
    ).first()
    probability = (train_count + SMOOTHING) / (n_tokens + SMOOTHING * (vocab_size + 1))
    token_scores = token_counts.select(
        "token",
        "n",
        F.lit(1).cast("long").alias("n_tokens"),
        (train_count == 0).cast("long").alias("_n_unknown"),
        F.log10(probability).alias("base_score"),
    )
    return TokenTable(_tokenize_words, token_scores), n_tokens


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_indices, unique_words = factorize(words)
    data, byte_offsets = to_utf8(unique_words)
    hashes = hash_spans(data, byte_offsets[:-1], byte_offsets[1:]).view(np.int64)
    return np.insert(
        hashes[word_indices], offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))
