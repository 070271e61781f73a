"""Pretrained byte-level PPM (prediction by partial matching), with the trie stored in DataFrames.

Each byte is predicted from the longest preceding context seen in training. If the byte never
followed that context, the model escapes to the next shorter one and excludes the bytes that the
longer context would have predicted. The escape count is the number of distinct remaining candidate
bytes (method C in Moffat, "Implementing the PPM Data Compression Scheme"). Escaping from the empty
context falls back to a uniform distribution over all non-excluded bytes.

An n-gram is a byte and its full context, packed into an integer with the predicted byte in the
lowest position. A trie edge key is an n-gram suffix with a leading marker bit, and its node key is
the edge key without the last byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplag.llm.texts import to_utf8
from stoplag.sources.tables import materialize

MAX_ORDER = 6
# This byte never occurs in UTF-8. It terminates each text and pads the context at its start.
BOUNDARY_BYTE = 0xFF
ALPHABET_SIZE = 256


class Trie(NamedTuple):
    """A context trie with a ``count`` per ``edge`` and edge aggregates per ``node``.

    For each node, ``total`` is the sum of its edge counts, ``kinds`` is the number of edges, and
    ``excluded`` is the total count of the same bytes in the next shorter context.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and end-of-text marker, along with the per-text offsets."""
    data, offsets = to_utf8(texts)
    symbols = np.insert(data, offsets[1:], BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.full(7, BOUNDARY_BYTE, np.uint8), symbols])
    ngram_mask = 2 ** (8 * order + 8) - 1
    ngrams = (
        np.ndarray(len(symbols), ">i8", padded, strides=1).astype(np.int64) & ngram_mask
    )
    for position in range(order):
        prefix_indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[prefix_indices] |= ngram_mask - (2 ** (8 * position + 8) - 1)
    return ngrams, offsets


def build_trie(ngrams: DataFrame, order: int) -> Trie:
    """Build a trie from distinct n-grams (``token``) and their counts (``n_training``)."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    depth = F.col("depth")
    edges = materialize(
        _explode_depths(ngrams.filter(F.col("n_training") > 0), order)
        .groupBy("edge", F.when(depth > 0, _edge_key(depth - 1)).alias("shorter"))
        .agg(F.sum("n_training").alias("count"))
    )
    lower_order_edges = edges.filter(F.col("edge") < 2 ** (8 * order + 8))
    backoff_counts = lower_order_edges.select(
        F.col("edge").alias("shorter"), F.col("count").alias("excluded")
    )
    nodes = (
        edges.join(backoff_counts, "shorter", "left")
        .groupBy(_node_key())
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("excluded").alias("excluded"),
        )
    )
    return Trie(order, edges.drop("shorter"), materialize(nodes))


def compute_log_probabilities(ngrams: DataFrame, trie: Trie) -> DataFrame:
    """Return each distinct n-gram ``token`` with its ``n`` and the ``log10_p`` of its last byte."""
    full_order = ngrams.select("token", "n", _edge_key(F.lit(trie.order)).alias("edge"))
    full_order = full_order.join(trie.edges, "edge", "left")
    seen = (
        full_order.dropna(subset="count")
        .select("*", _node_key())
        .join(trie.nodes, "node")
    )
    seen_log10_p = F.log10(F.col("count") / (F.col("total") + F.col("kinds")))

    context = F.when(
        F.col("kinds") > 0, F.struct("depth", "count", "total", "kinds", "excluded")
    )
    unseen = (
        _explode_depths(
            full_order.filter(F.isnull("count")).select("token", "n"), trie.order
        )
        .join(trie.edges, "edge", "left")
        .select("*", _node_key())
        .join(trie.nodes, "node", "left")
        .groupBy("token", "n")
        .agg(
            _backoff_log_probability(
                F.sort_array(F.collect_list(context), asc=False)
            ).alias("log10_p")
        )
    )
    return seen.select("token", "n", seen_log10_p.alias("log10_p")).unionByName(unseen)


def _backoff_log_probability(contexts: Column) -> Column:
    """Compute a byte's log probability by backing off through known contexts, longest first."""

    def make_state(
        log10_p: Column, found: Column, total: Column, n_distinct: Column
    ) -> Column:
        return F.struct(
            log10_p.alias("log10_p"),
            found.alias("found"),
            total.cast("long").alias("total"),
            n_distinct.cast("long").alias("kinds"),
        )

    def back_off(acc: Column, context: Column) -> Column:
        total = context["total"] - acc["total"]
        n_distinct = context["kinds"] - acc["kinds"]
        prob = F.when(
            n_distinct > 0,
            F.coalesce(context["count"], n_distinct) / (total + n_distinct),
        ).otherwise(1)
        found = context["count"].isNotNull()
        next_state = make_state(
            acc["log10_p"] + F.log10(prob), found, context["excluded"], context["kinds"]
        )
        return F.when(acc["found"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        n_candidates = F.when(acc["found"], 1).otherwise(ALPHABET_SIZE - acc["kinds"])
        return acc["log10_p"] - F.log10(n_candidates)

    return F.aggregate(
        contexts,
        make_state(F.lit(0.0), F.lit(False), F.lit(0), F.lit(0)),
        back_off,
        finish,
    )


def _explode_depths(ngrams: DataFrame, order: int) -> DataFrame:
    exploded = ngrams.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumn("edge", _edge_key(F.col("depth")))


def _edge_key(depth: Column) -> Column:
    marker = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * depth + 8)
    return marker + F.col("token").bitwiseAND(marker - 1)


def _node_key() -> Column:
    return F.shiftright("edge", 8).alias("node")
