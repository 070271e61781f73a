"""Weighted source mixing, interleaved evenly across the training run.

Each source's documents are shuffled once per epoch and split into blocks with a fixed word count.
The run is a sequence of slots holding one block each. A golden-ratio low-discrepancy sequence,
mapped through the cumulative targets, assigns each slot to a source, and a source's n-th slot gets
its n-th block. Any contiguous range of slots therefore matches the target proportions to within a
few blocks.

Neither documents nor sources are collected on a single node, so both can scale to large counts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplag.llm.corpus import row_key, replicate_rows
from stoplag.llm.texts import text_or_empty
from stoplag.operators.running import sum_before, with_running_aggregates
from stoplag.sources.tables import materialize

MAX_EPOCHS = 3
BLOCK_WORDS = 2048

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_STRIDE_CANDIDATES = 200
# Minimum number of independent ranges used for point lookups and slot ranking.
_NUM_RANGES = 1024


class MixPlan(NamedTuple):
    """Per-document word allocations for a source mix, and the schedule that orders them.

    ``documents`` has the input columns except ``text``, plus a unique ``row`` id, the ``size`` in
    words, the source's ``source_size`` and ``target``, and the words ``taken`` across all epochs.

    Each ``schedule`` row places ``n_words`` of a document (``row``, ``doc_id``), starting from
    ``first_word``, at ``position`` in ``slot``, and records its ``source`` and ``epoch``. All
    indices are zero-based.
    """

    documents: DataFrame
    schedule: DataFrame


def plan_source_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Schedule ``share`` of all words, divided among the sources by ``weight``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``, the source's
    zero-based rank in code point order, nulls last. Null and negative weights are treated as 0.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. Each source meets its target to the nearest word, so its last block and last document
    may be partial.

    Null texts have no words and are never selected, and a null source is its own group. Long
    documents span multiple blocks. Duplicate rows count as separate documents. The shuffle is
    deterministic and depends only on ``seed``, ids and texts. Existing columns with the same names
    as the output columns are overwritten, and empty input produces empty output.
    """
    sized_docs = docs.withColumn(
        "size", F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    )
    key_columns = {
        "row": F.monotonically_increasing_id(),
        "_draw": F.xxhash64("doc_id", "text"),
    }
    sized_docs = materialize(sized_docs.withColumns(key_columns).drop("text"))
    sources = _compute_source_targets(sized_docs, weight, share, max_epochs)

    doc_metadata = sized_docs.select(
        "row", "doc_id", "_draw", "size", F.col("source").alias("_source")
    )
    docs_with_targets = doc_metadata.join(
        sources, F.col("_source").eqNullSafe(F.col("source"))
    )
    schedule = _split_into_blocks(docs_with_targets, block_words, seed).join(
        _assign_slots(sources, block_words), ["source_rank", "block"]
    )
    scheduled_words = schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    allocations = docs_with_targets.join(scheduled_words, "row", "left").select(
        "row", "source_size", "target", F.zeroifnull("taken").alias("taken")
    )
    return MixPlan(
        sized_docs.drop("_draw", "source_size", "target", "taken").join(
            allocations, "row"
        ),
        schedule.select(
            "slot",
            "position",
            "n_words",
            "row",
            "doc_id",
            "first_word",
            "source",
            "epoch",
        ),
    )


def mix_documents(docs: DataFrame, weight: Column, **options: float) -> DataFrame:
    """Return each row once per time :func:`plan_source_mix` selects it, in no particular order.

    Texts are never truncated: a source's last, partial document is included if at least half of it
    is scheduled.
    """
    keyed_df = docs.select(
        "doc_id", "text", "source", row_key(*docs.columns).alias("row_key")
    )
    selected_df = plan_source_mix(keyed_df, weight, **options).documents.filter(
        F.col("taken") > 0
    )
    copies = F.sum(F.round(F.col("taken") / F.col("size")))
    return replicate_rows(
        docs, selected_df.groupBy("row_key").agg(copies.alias("copies"))
    )


def cycle_weights(*weights: float) -> Column:
    """Return an expression that assigns ``weights`` to sources round-robin by ``source_rank``."""
    return F.get(
        F.lit(list(weights)), (F.col("source_rank") % len(weights)).cast("int")
    )


def find_golden_ratio_stride(n_slots: int) -> int:
    """Return the stride of a golden-ratio sequence that visits each of ``n_slots`` points once.

    Among strides near ``n_slots`` divided by the golden ratio, choose the one with the smallest sum
    of continued fraction terms, since that sum bounds the discrepancy.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    min_stride = max(
        1, round(n_slots * _INVERSE_GOLDEN_RATIO) - _STRIDE_CANDIDATES // 2
    )
    candidates = range(min_stride, min_stride + _STRIDE_CANDIDATES)
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_continued_fraction_terms,
    )


def _compute_source_targets(
    sized_docs: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    source_sizes = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_sizes = source_sizes.withColumn("unnamed", F.col("source").isNull())
    ranked_df = with_running_aggregates(
        source_sizes, [], ["unnamed", "source"], source_rank=sum_before(F.lit(1))
    )
    weighted_df = materialize(
        ranked_df.withColumn("weight", F.greatest(weight, F.lit(0.0)))
    )

    cap = F.col("source_size") * max_epochs
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > cap
        n_capped, remaining_words, uncapped_weight = weighted_df.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        allocation = F.col("weight") * remaining_words / uncapped_weight
        prev_n_capped = n_capped
    target = F.least(allocation, cap)
    return weighted_df.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _assign_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a ``source_rank`` and a ``block``, its rank within that source."""
    n_blocks = _div(F.col("quota") + block_words - 1, block_words)
    block_counts = sources.filter(F.col("quota") > 0).select(
        "source_rank", n_blocks.alias("n_blocks")
    )
    n_slots, n_sources = block_counts.agg(
        F.zeroifnull(F.sum("n_blocks")), F.count("*")
    ).first()
    range_width = n_slots // max(n_sources, _NUM_RANGES) + 1

    intervals = with_running_aggregates(
        block_counts, [], ["source_rank"], low=sum_before("n_blocks")
    )
    low = F.col("low")
    high = F.col("low") + F.col("n_blocks") - 1
    ranges = F.explode(F.sequence(_div(low, range_width), _div(high, range_width)))
    stride = find_golden_ratio_stride(max(n_slots, 1))
    point = (F.col("slot").cast("decimal(19)") * stride % max(n_slots, 1)).cast("long")
    slots = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    assigned_slots = (
        slots.withColumn("range", _div(F.col("point"), range_width))
        .join(materialize(intervals.withColumn("range", ranges)), "range")
        .filter(F.col("point").between(low, high))
        .select("source_rank", "slot")
    )
    slot_bucket = _div(F.col("slot"), n_slots // _NUM_RANGES + 1)
    ranked_df = with_running_aggregates(
        assigned_slots,
        ["source_rank"],
        ["slot"],
        slot_bucket,
        rank=sum_before(F.lit(1)),
    )
    return ranked_df.withColumnRenamed("rank", "block")


def _split_into_blocks(
    docs_with_targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each ``block`` of a source, up to its quota."""
    epochs = F.sequence(F.lit(0), _div(F.col("quota") - 1, F.col("source_size")))
    doc_epochs = docs_with_targets.filter("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(epochs)
    )
    shuffled_df = doc_epochs.select(
        "source_rank",
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "_draw").alias("draw"),
        *("row", "doc_id", "source", "size", "quota"),
    )
    docs_with_offsets = with_running_aggregates(
        shuffled_df, ["source_rank"], ["epoch", "draw", "row"], start=sum_before("size")
    )
    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), "quota")
    blocks = F.explode(F.sequence(_div(start, block_words), _div(end - 1, block_words)))
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    span_columns = {
        "position": span_start - block_start,
        "first_word": span_start - start,
        "n_words": F.least(end, block_start + block_words) - span_start,
    }
    return (
        docs_with_offsets.filter(start < F.col("quota"))
        .withColumn("block", blocks)
        .withColumns(span_columns)
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
