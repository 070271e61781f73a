"""Approximate metrics using mergeable sketches, whose size is bounded regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.times import DAY, HOUR, period_start
from stoplag.plans.delays import (
    WINDOW_SECONDS,
    select_arrival_delays,
    drop_null_stop_ids,
)
from stoplag.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
GRAINS = {"window": WINDOW_SECONDS, "hour": HOUR, "day": DAY}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A sketch of 2^14 hashes is exact up to that many distinct stops, with about 0.8% error beyond.
_LOG_SKETCH_SIZE = 14
# Tracking this many stops bounds the count error to 0.03% of an hour's updates. A 0.15% threshold
# thus keeps every stop with at least 0.2% and none below 0.1%, and at most 1 / 0.12% stops qualify.
_MAX_TRACKED_STOPS = 10_000
_HEAVY_HITTER_MIN_SHARE = 0.0015
_MAX_HEAVY_HITTERS = 1000
_MERGE_TASKS = 256


def estimate_delay_quantiles(updates: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of arrival delays per stop."""
    quantiles = F.percentile_approx(
        "delay", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        select_arrival_delays(drop_null_stop_ids(updates))
        .groupBy("stop_id")
        .agg(
            F.count("delay").alias("n_delays"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .filter(F.col("n_delays") > 0)
    )


def estimate_distinct_stops(updates: DataFrame) -> DataFrame:
    """Count updates and estimate distinct stops per window, hour and day.

    One sketch is built per window, then unioned into hours and days. A theta sketch depends only
    on the set of IDs, so duplicates and row order do not affect the estimate.
    """
    window_sketches = (
        drop_null_stop_ids(updates)
        .groupBy(period_start("ts", WINDOW_SECONDS).alias("start"))
        .agg(
            F.count("*").alias("updates"),
            F.theta_sketch_agg(F.xxhash64("stop_id"), _LOG_SKETCH_SIZE).alias("stops"),
        )
    )
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("start", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("stops", _LOG_SKETCH_SIZE))
    return (
        window_sketches.select("updates", "stops", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("updates").alias("n_updates"), estimate.alias("approx_stops"))
    )


def estimate_busiest_stops(updates: DataFrame) -> DataFrame:
    """Return approximate counts for stops with about 0.15% or more of an hour's updates.

    Each scan task produces one sketch per hour. Sketches are merged in two stages so that no
    single task has to merge all of them for a busy hour.
    """
    partial_sketch = F.expr(f"approx_top_k_accumulate(stop_id, {_MAX_TRACKED_STOPS})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_STOPS})")
    top_stops = F.inline(F.expr(f"approx_top_k_estimate(sketch, {_MAX_HEAVY_HITTERS})"))
    salt = F.spark_partition_id() % _MERGE_TASKS
    return (
        drop_null_stop_ids(updates)
        .select(
            "stop_id", period_start("ts", HOUR).alias("hour_start"), salt.alias("share")
        )
        .groupBy("hour_start", "share")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("updates"))
        .groupBy("hour_start")
        .agg(merged_sketch.alias("sketch"), F.sum("updates").alias("hour_updates"))
        .select(
            "hour_start", top_stops.alias("stop_id", "approx_updates"), "hour_updates"
        )
        .filter(
            F.col("approx_updates") >= F.col("hour_updates") * _HEAVY_HITTER_MIN_SHARE
        )
    )


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival delay quantiles per stop, which are robust to outliers."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "stop_updates"))


def reporting_stops_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coverage as the number of distinct stops reporting per window, hour and day."""
    return estimate_distinct_stops(read_table(spark, data_dir, "stop_updates"))


def busiest_stops_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stops with the most updates in each hour (heavy hitters)."""
    return estimate_busiest_stops(read_table(spark, data_dir, "stop_updates"))
