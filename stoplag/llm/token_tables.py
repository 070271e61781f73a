"""Corpus token counts and per-document sums of token values, for vocabularies of any size.

A token is a 64-bit integer. The most frequent tokens would skew a join, so each task resolves them
from a size-limited lookup table. All other tokens are joined, so the limit does not affect results.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplag.llm.arrays import SortedKeyIndex, to_list_array, lengths_to_offsets, sums
from stoplag.llm.texts import Columns, iter_slices, text_or_empty, with_text_columns
from stoplag.sources.tables import materialize

# Maps texts to a flat token array and the offsets of each text in it.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_FREQUENT_TOKENS = 2**20

_COUNT_SLICE_BYTES = 2**21
_MAX_PENDING_COUNTS = 2**21


class TokenTable(NamedTuple):
    """A tokenizer and its vocabulary: one row per ``token`` with count ``n`` and values to sum."""

    tokenize: Tokenizer
    rows: DataFrame

    @property
    def values(self) -> dict[str, str]:
        """The names and types of the value columns."""
        return {
            name: dtype
            for name, dtype in self.rows.dtypes
            if name not in ("token", "n")
        }


def count_tokens(docs: DataFrame, tokenize: Tokenizer, training: Column) -> DataFrame:
    """Count each ``token`` in all rows (``n``) and where ``training`` is true (``n_training``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [_TokenCounter(training=False), _TokenCounter(training=True)]
        for batch in batches:
            for counter in counters:
                texts = batch["text"].filter(
                    pc.equal(batch["training"], counter.training)
                )
                for text_slice in iter_slices(texts, _COUNT_SLICE_BYTES):
                    yield from counter.add(tokenize(text_slice)[0])
        for counter in counters:
            yield counter.drain()

    flagged_docs = docs.select(text_or_empty(), training.eqNullSafe(True)).toDF(
        "text", "training"
    )
    partial_counts = flagged_docs.mapInArrow(
        count_partition, "token long, n long, n_training long"
    )
    totals = (F.sum(name).alias(name) for name in ("n", "n_training"))
    return materialize(partial_counts.groupBy("token").agg(*totals))


def with_token_sums(
    docs: DataFrame,
    tables: Sequence[TokenTable],
    max_frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Replace ``text`` with each table's value columns, summed over the row's tokens.

    At most ``max_frequent_tokens`` rows per table are collected to the driver and sent to tasks.
    """
    lookups = [
        _FrequentTokenLookup(
            table.tokenize, _collect_frequent_tokens(table, max_frequent_tokens)
        )
        for table in tables
    ]
    columns = [
        f"{name} {dtype}"
        for i, table in enumerate(tables)
        for name, dtype in [(f"_rare_{i}", "array<long>"), *table.values.items()]
    ]
    summed = with_text_columns(
        docs,
        lambda texts: [col for lookup in lookups for col in lookup.sums(texts)],
        ",".join(columns),
    )
    partial_sums = materialize(
        summed.drop("text").withColumn("_row", F.monotonically_increasing_id())
    )
    result = partial_sums
    for i, table in enumerate(tables):
        rare_tokens = partial_sums.select(
            "_row", F.explode(f"_rare_{i}").alias("token")
        )
        sum_expr = F.struct(*(F.sum(name).alias(name) for name in table.values))
        rare_sums = (
            rare_tokens.join(table.rows, "token")
            .groupBy("_row")
            .agg(sum_expr.alias("_rest"))
        )
        totals = {
            name: F.col(name) + F.zeroifnull(F.col("_rest")[name])
            for name in table.values
        }
        joined = result.drop(f"_rare_{i}").join(rare_sums, "_row", "left")
        result = joined.withColumns(totals).drop("_rest")
    return result.drop("_row")


def _collect_frequent_tokens(table: TokenTable, limit: int) -> list[np.ndarray]:
    """Collect tokens and values from the highest frequency buckets that fit in ``limit`` rows."""
    bucket_expr = F.floor(4 * F.log2("n"))
    total_tokens, cutoff_bucket = 0, -1
    for bucket, n_tokens in sorted(
        table.rows.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        total_tokens += n_tokens
        if total_tokens > limit:
            cutoff_bucket = bucket
            break
    frequent = (
        table.rows.filter(bucket_expr > cutoff_bucket)
        .select("token", *table.values)
        .toArrow()
    )
    return [column.to_numpy() for column in frequent.columns]


class _FrequentTokenLookup:
    """A task-local lookup of a table's most frequent tokens."""

    def __init__(self, tokenize: Tokenizer, columns: list[np.ndarray]) -> None:
        self._tokenize = tokenize
        self._tokens = columns[0]
        self._values = [np.append(values, 0) for values in columns[1:]]

    @functools.cached_property
    def _index(self) -> SortedKeyIndex:
        return SortedKeyIndex(self._tokens)

    def sums(self, texts: pa.Array) -> Columns:
        """Return each text's rare tokens, followed by the value sums over its frequent tokens."""
        tokens, offsets = self._tokenize(texts)
        indices = self._index.find(tokens)
        rare_tokens = to_list_array(
            tokens[indices < 0], lengths_to_offsets(sums(indices < 0, offsets))
        )
        return [
            rare_tokens,
            *(sums(values[indices], offsets) for values in self._values),
        ]


class _TokenCounter:
    """Counts tokens in bounded memory, flushing partial counts when the buffer is full."""

    def __init__(self, training: bool) -> None:
        self.training = training
        self._runs: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._runs.append(np.unique(tokens, return_counts=True))
        if (
            sum(len(unique_tokens) for unique_tokens, _ in self._runs)
            > _MAX_PENDING_COUNTS
        ):
            self._runs = [self._merged()]
            if len(self._runs[0][0]) > _MAX_PENDING_COUNTS // 2:
                yield self.drain()

    def drain(self) -> pa.RecordBatch:
        (tokens, counts), self._runs = self._merged(), []
        columns = [tokens, counts, counts * self.training]
        return pa.record_batch(columns, ["token", "n", "n_training"])

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        empty = np.zeros(0, np.int64)
        tokens, counts = map(np.concatenate, zip((empty, empty), *self._runs))
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        group_starts = np.flatnonzero(np.diff(tokens, prepend=~tokens[:1]))
        return tokens[group_starts], np.add.reduceat(counts[order], group_starts)
