"""Tests for source mixing targets, sampling and schedule balance."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stoplag.llm.mixing import (
    find_golden_ratio_stride,
    plan_source_mix,
    mix_documents,
    cycle_weights,
)
from stoplag.llm.queries import source_mix
from tests.llm.corpora import (
    to_multiset,
    make_document,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)

SKEWED_DOCS = [
    make_document(
        i,
        generate_text(i, 20 + i % 50),
        source="c" if i < 4 else "b" if i < 90 else "a",
    )
    for i in range(300)
]


def compute_exact_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets, remaining = {}, sizes.total()
    while True:
        per_weight = Fraction(remaining, sum(weights.values()) or 1)
        shares = {source: weight * per_weight for source, weight in weights.items()}
        capped_sources = [
            source for source in weights if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]


def test_sampled_size_matches_target_per_source(spark, corpus):
    rows = [
        (row["doc_id"], row["source"], len(split_words(row["text"])))
        for row in read_rows(corpus)
    ]
    result = source_mix(spark, corpus).collect()
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in result
    ) == to_multiset(rows)

    sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_exact_targets(sizes)
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        assert 0 <= row.taken <= 3 * row.size


def test_sampling_is_deterministic_across_row_order_and_partitioning(
    documents, configure
):
    def sample(df, seed=0):
        return to_multiset(
            plan_source_mix(df, F.lit(1), seed=seed).documents, "doc_id", "taken"
        )

    baseline = sample(documents(SKEWED_DOCS))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        sample(with_conflicting_columns(documents(SKEWED_DOCS[::-1])).repartition(5))
        == baseline
    )
    assert sample(documents(SKEWED_DOCS), seed=1) != baseline


def test_schedule_interleaves_sources_evenly_in_full_blocks(documents, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mix = plan_source_mix(documents(SKEWED_DOCS), cycle_weights(1, 2, 3), block_words=8)
    chunks = mix.schedule.orderBy("slot", "position").collect()
    slot_sizes = Counter()
    source_by_slot = {}
    word_offsets = defaultdict(int)
    for chunk in chunks:
        assert source_by_slot.setdefault(chunk.slot, chunk.source) == chunk.source
        assert (chunk.position, chunk.first_word) == (
            slot_sizes[chunk.slot],
            word_offsets[chunk.row, chunk.epoch],
        )
        slot_sizes[chunk.slot] += chunk.n_words
        word_offsets[chunk.row, chunk.epoch] += chunk.n_words
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    last_slots = {source: slot for slot, source in source_by_slot.items()}.values()
    assert all(
        n_words == 8 or slot in last_slots for slot, n_words in slot_sizes.items()
    )

    total_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert (
            abs(
                running_counts[source]
                - (slot + 1) * total_counts[source] / len(slot_sizes)
            )
            < 4
        )


def test_upsampling_repeats_whole_documents(documents):
    rows = [make_document(None, "one two", None, "rare")] * 2 + [make_document(9, None)]
    rows += [make_document(i, "a b c", source="unwanted") for i in range(4)]
    weight = F.when(F.col("source") == "rare", 1)
    assert to_multiset(mix_documents(documents(rows), weight)) == {rows[0]: 6}


@pytest.mark.parametrize("n_slots", [1, 2, 6, 89, 210, 1000])
def test_golden_ratio_stride_covers_every_slot(n_slots):
    stride = find_golden_ratio_stride(n_slots)
    assert {slot * stride % n_slots for slot in range(n_slots)} == set(range(n_slots))
