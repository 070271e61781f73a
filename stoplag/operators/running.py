"""Running aggregates over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplag.functions.common import ColumnOrName
from stoplag.sources.tables import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, or the following rows if ``after``."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def over(
        self, value: ColumnOrName, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression. ``after`` reverses the sort to keep evaluation linear."""
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.after else F.asc, order)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the running maximum over preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Return the running minimum over following rows; null for the last row."""
    return RunningAggregate(value, F.min, F.least, after=True)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Return the running sum over preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Return the running sum over following rows; 0 for the last row."""
    return replace(sum_before(value), after=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per non-null ``keys`` without sorting a whole group in one task.

    Rows are split into contiguous blocks by ``order``. Each aggregate is computed within each
    block and separately across the block totals, then the two results are combined for each row.

    Pass ``block`` when the ordering itself bounds block size and count, e.g. hourly blocks for
    distinct seconds. Otherwise the rows are first range-partitioned and materialized, which gives
    blocks of roughly equal size regardless of the data distribution.
    """
    if block is None:
        partitioned = df.repartitionByRange(*keys, *order)
        block_rows = materialize(
            partitioned.withColumn("_block", F.spark_partition_id())
        )
    else:
        block_rows = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    block_totals = block_rows.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_cols = {
        f"_far_{name}": agg.over(name, keys, ["_block"])
        for name, agg in aggregates.items()
    }
    # Most groups fit in a single block and have nothing to carry over.
    carryover = (
        block_totals.withColumns(carry_cols)
        .drop(*aggregates)
        .dropna(how="all", subset=list(carry_cols))
    )
    local_aggregates = block_rows.withColumns(
        {
            name: agg.over(agg.value, block_keys, order)
            for name, agg in aggregates.items()
        }
    )
    return local_aggregates.join(carryover, block_keys, "left").select(
        *df.columns,
        *(
            agg.combine(F.col(name), F.col(f"_far_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def compute_exact_medians(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Compute ``median`` and ``count`` of a non-null value per ``key`` without collecting groups.

    A value is a middle value if the row counts below and above it differ by at most its frequency.
    """
    counts = df.groupBy(key, value.alias("value")).agg(F.count("*").alias("own"))
    cumulative_counts = with_running_aggregates(
        counts, [key], ["value"], below=sum_before("own"), above=sum_after("own")
    )
    n_below = F.col("below")
    n_equal = F.col("own")
    n_above = F.col("above")
    return (
        cumulative_counts.filter(F.abs(n_below - n_above) <= n_equal)
        .groupBy(key)
        .agg(
            F.avg("value").alias("median"),
            F.max(n_below + n_equal + n_above).alias("count"),
        )
    )
