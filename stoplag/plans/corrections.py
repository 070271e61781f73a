"""Correct stored window averages with late-arriving updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.times import HOUR, period_index, period_start
from stoplag.plans.delays import (
    LATENESS_SECONDS,
    WINDOW_SECONDS,
    select_arrival_delays,
    drop_null_stop_ids,
)
from stoplag.sources.tables import resolve_output_folder, read_table
from stoplag.sources.versioned import VersionedTable

_KEY = ("hour_no", "stop_id", "window_start")
_TOTAL_COLUMNS = [
    f"{prefix}_{metric}"
    for prefix in ("timely", "late")
    for metric in ("rows", "delays", "sum")
]


def is_late_update() -> Column:
    """Return whether an update was received at or after its window end plus allowed lateness."""
    window_end = (period_index("ts", WINDOW_SECONDS) + 1) * WINDOW_SECONDS
    return F.unix_seconds("received_at") >= window_end + LATENESS_SECONDS


class CorrectableAverages:
    """Persisted average arrival delays per stop and window that support merging late updates.

    The totals table stores separate sums and counts for on-time and late updates. Late updates are
    first merged into a deduplicated ledger with one row per ``update_id``, from which the late
    totals are recomputed. Merges are therefore idempotent: overlapping batches, retries and partial
    failures never double-count a row. Both tables are partitioned by hour, and a merge rewrites
    only the affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.totals = VersionedTable(spark, f"{folder}/totals", "hour_no")
        self.ledger = VersionedTable(spark, f"{folder}/late_updates", "hour_no")

    def store_timely(self, updates: DataFrame) -> None:
        """Overwrite the affected hourly partitions with these updates' uncorrected totals."""
        self.totals.write(_aggregate_totals(_assign_windows(updates), "timely"))

    def merge_late(self, updates: DataFrame) -> None:
        """Merge late updates into the totals, ignoring any that were already merged."""
        late_updates = _assign_windows(updates)
        self.ledger.merge(late_updates, DataFrame.distinct)
        affected_hours = self.ledger.parts_of(late_updates)
        late_totals = _aggregate_totals(self.ledger.read(parts=affected_hours), "late")
        timely_totals = self.totals.read(parts=affected_hours).withColumns(
            {name: F.lit(0) for name in _TOTAL_COLUMNS if name.startswith("late")}
        )
        grouped = timely_totals.unionByName(late_totals).groupBy(*_KEY)
        self.totals.write(
            grouped.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        )

    def read(self) -> DataFrame:
        """Return the original average, corrected average and change type per stop and window."""
        totals = self.totals.read()
        change_type = (
            F.when(totals.late_rows == 0, "unchanged")
            .when(totals.timely_rows == 0, "insert")
            .otherwise("update")
        )
        corrected_avg = F.try_divide(
            totals.timely_sum + totals.late_sum,
            totals.timely_delays + totals.late_delays,
        )
        return totals.select(
            "stop_id",
            "window_start",
            (totals.timely_rows + totals.late_rows).alias("n_updates"),
            totals.late_rows.alias("n_late"),
            F.try_divide("timely_sum", "timely_delays").alias("first_avg_delay"),
            corrected_avg.alias("avg_delay"),
            change_type.alias("change_type"),
        )


def _assign_windows(updates: DataFrame) -> DataFrame:
    return select_arrival_delays(drop_null_stop_ids(updates), "update_id").select(
        period_index("ts", HOUR).alias("hour_no"),
        "stop_id",
        period_start("ts", WINDOW_SECONDS).alias("window_start"),
        "update_id",
        "delay",
    )


def _aggregate_totals(windowed: DataFrame, prefix: str) -> DataFrame:
    aggregates = dict.fromkeys(_TOTAL_COLUMNS, F.lit(0).cast("long")) | {
        f"{prefix}_rows": F.count("*"),
        f"{prefix}_delays": F.count("delay"),
        f"{prefix}_sum": F.zeroifnull(F.sum("delay")),
    }
    return windowed.groupBy(*_KEY).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def merge_late_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the on-time averages, merge the late updates and return the corrected averages."""
    updates = read_table(spark, data_dir, "stop_updates")
    averages = CorrectableAverages(
        spark, resolve_output_folder(spark, output, "corrected-averages")
    )
    averages.store_timely(updates.filter(~is_late_update()))
    averages.merge_late(updates.filter(is_late_update()))
    return averages.read()
