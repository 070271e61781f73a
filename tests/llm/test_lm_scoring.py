"""Tests for the unigram and PPM language models against dict-based reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stoplag.llm.lm_scoring import ORDER, score_documents
from stoplag.llm.ppm import build_trie, extract_byte_ngrams, compute_log_probabilities
from stoplag.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_document,
    is_held_out,
    lower,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


class ReferenceModels:
    def __init__(self, training: list[str | None], order: int) -> None:
        self.order = order
        self.counts = Counter(token for text in training for token in self.tokens(text))
        self.following = defaultdict(Counter)
        for ngram, n in Counter(
            ngram for text in training for ngram in self.grams(text)
        ).items():
            for start in range(order + 1):
                self.following[ngram[start:-1]][ngram[-1]] += n

    def tokens(self, text: str | None) -> list:
        return [*split_words(lower(text)), None]

    def grams(self, text: str | None) -> list[bytes]:
        padded = b"\xff" * self.order + lower(text).encode() + b"\xff"
        return [padded[i : i + self.order + 1] for i in range(len(padded) - self.order)]

    def chance(self, ngram: bytes) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            next_byte_counts = self.following[ngram[start:-1]]
            candidates = {
                byte: n for byte, n in next_byte_counts.items() if byte not in excluded
            }
            if candidates:
                total = sum(candidates.values()) + len(candidates)
                if ngram[-1] in candidates:
                    return escape_prob * candidates[ngram[-1]] / total
                escape_prob *= len(candidates) / total
                excluded.update(candidates)
        return escape_prob / (256 - len(excluded))

    def scores(self, text: str | None) -> tuple:
        counts = [self.counts[token] for token in self.tokens(text)]
        total = self.counts.total()
        smoothed_total = total + 0.1 * (len(self.counts) + 1)
        return (
            len(counts),
            sum(count > 0 for count in counts),
            total,
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts),
            sum(
                n * math.log10(self.chance(ngram))
                for ngram, n in Counter(self.grams(text)).items()
            ),
        )


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_key(row: tuple) -> str:
        return repr(tuple(row[:-2]))

    sorted_rows = (sorted(rows, key=sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row[:-2] == expected_row[:-2]
        assert actual_row[-2:] == pytest.approx(expected_row[-2:], rel=1e-9)


def test_scores_match_reference_models(spark, corpus):
    rows = [
        (r["doc_id"], is_held_out(r["doc_id"], 10, 0), r["text"])
        for r in read_rows(corpus)
    ]
    reference = ReferenceModels(
        [text for _, held_out, text in rows if held_out is False], ORDER
    )
    expected = [
        (doc_id, held_out, *reference.scores(text)) for doc_id, held_out, text in rows
    ]
    assert_close(language_model_scores(spark, corpus).collect(), expected)


@pytest.mark.parametrize(("order", "frequent_tokens"), [(0, 0), (2, 40), (6, 300)])
def test_join_and_lookup_paths_produce_same_scores(documents, order, frequent_tokens):
    texts = [
        generate_text(i, 60, lang) for i, lang in enumerate(["en"] * 12 + ["de", "el"])
    ] + ["", "t"]
    docs_df = with_conflicting_columns(
        documents([make_document(*row) for row in enumerate(texts)])
    )
    result_df = score_documents(docs_df, F.col("doc_id") < 10, order, frequent_tokens)
    columns = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    reference = ReferenceModels(texts[:10], order)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    assert_close(result_df.select(*columns).collect(), expected)


def test_probabilities_sum_to_one_per_context(spark):
    training_counts = Counter(
        extract_byte_ngrams(pa.array(["abracadabra", "cabbage"]), 2)[0].tolist()
    )
    contexts = [
        int.from_bytes(context) for context in (b"ab", b"za", b"zz", b"\xff\xff")
    ]
    query_ngrams = {context << 8 | byte for context in contexts for byte in range(256)}
    rows = [
        (ngram, 1, training_counts[ngram])
        for ngram in query_ngrams | set(training_counts)
    ]
    ngrams_df = spark.createDataFrame(rows, "token long, n long, n_training long")
    totals = Counter()
    for row in compute_log_probabilities(ngrams_df, build_trie(ngrams_df, 2)).collect():
        totals[row.token >> 8] += 10**row.log10_p
    assert [totals[context] for context in contexts] == pytest.approx([1] * 4)
