"""Tests for the helpers shared by the operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stoplag.llm.arrays import SortedKeyIndex
from stoplag.llm.components import find_local_roots
from stoplag.llm.corpus import collect_training_sample
from stoplag.llm.texts import iter_slices, with_text_columns
from tests.llm.corpora import make_document, expected_component_ids

KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


@settings(deadline=None)
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_sorted_key_index_finds_only_indexed_keys(keys, other_keys):
    lookup_keys = keys + other_keys
    positions = SortedKeyIndex(np.array(keys, np.int64)).find(
        np.array(lookup_keys, np.int64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_root_is_minimum_node_in_component(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_local_roots(20, src, dst).tolist() == expected_component_ids(
        list(range(20)), edges
    )


def test_iter_slices_does_not_split_texts():
    slices = iter_slices(pa.array(["", "ab", "cd", "a long one", "e", ""]).slice(1), 4)
    assert [texts.to_pylist() for texts in slices] == [
        ["ab", "cd"],
        ["a long one"],
        ["e", ""],
    ]


def test_invalid_utf8_is_replaced_before_processing(spark):
    df = spark.range(1).select(F.unhex(F.lit("61ff62")).cast("string").alias("text"))
    assert (
        with_text_columns(df, lambda texts: [texts], "seen string").first().seen
        == "a�b"
    )


def test_training_sample_is_bounded_balanced_and_deterministic(documents):
    rows = [make_document(n, f"{n:010}", "many") for n in range(100)]
    rows += [make_document(n, "0123456789", "copied") for n in range(100)]
    rows += [make_document(0, "x" * 1000, "many"), make_document(0, "unlabelled", None)]

    def collect_sample(rows: list[tuple], max_rows: int, max_bytes: int) -> pa.Table:
        docs_df = documents(rows).withColumnRenamed("lang", "label")
        return collect_training_sample(docs_df, lambda df: df, max_rows, max_bytes)

    row_limited = collect_sample(rows, 20, 1000)
    byte_limited = collect_sample(rows, 20, 100)
    assert Counter(row_limited["label"].to_pylist()) == {"many": 10, "copied": 1}
    assert Counter(byte_limited["weight"].to_pylist()) == {101 / 5: 5, 1: 1}
    assert collect_sample(rows[::-1], 20, 100) == byte_limited
