"""Reports on arrival delays by stop, station and vehicle type.

Each report pre-aggregates updates per stop and period, so high-volume stops do not skew the joins
and rankings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.display import delay_or_zero, vehicle_label
from stoplag.functions.times import HOUR, period_start, utc_date
from stoplag.operators.picking import get_top_n
from stoplag.plans.board import TOP_STOPS
from stoplag.plans.delays import (
    WINDOW_SECONDS,
    compute_arrival_averages,
    select_arrival_delays,
)
from stoplag.plans.registry import deduplicate_stops
from stoplag.sources.tables import read_table

# On-time range in seconds: one minute early to three minutes late, inclusive.
EARLY_BELOW, LATE_ABOVE = -60, 180


def aggregate_hourly_by_vehicle_type(updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Aggregate arrival delays by hour and vehicle label."""
    vehicle_labels = deduplicate_stops(stops).select(
        "stop_id", vehicle_label("vehicle_type").alias("vehicle_label")
    )
    return (
        _aggregate_stop_totals(updates, HOUR, "hour_start")
        .join(vehicle_labels, "stop_id")
        .groupBy("hour_start", "vehicle_label")
        .agg(
            F.sum("updates").alias("n_updates"),
            F.count("*").alias("n_stops"),
            _pooled_mean().alias("avg_delay"),
            F.max("worst").alias("max_delay"),
        )
    )


def aggregate_by_station(updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Aggregate arrival delays by window and parent station, or by stop if it has no parent."""
    registry = deduplicate_stops(stops)
    station_id = F.coalesce("parent_station", "stop_id")
    stop_to_station = registry.select("stop_id", station_id.alias("station_id"))
    station_names = registry.select("stop_id", "stop_name").toDF(
        "station_id", "station_name"
    )
    return (
        _aggregate_stop_totals(updates, WINDOW_SECONDS, "window_start")
        .join(stop_to_station, "stop_id")
        .groupBy("station_id", "window_start")
        .agg(
            F.count("*").alias("n_stops"),
            F.sum("updates").alias("n_updates"),
            _pooled_mean().alias("avg_delay"),
        )
        .join(station_names, "station_id", "left")
        .select(
            "station_id",
            "window_start",
            "station_name",
            "n_stops",
            "n_updates",
            "avg_delay",
        )
    )


def rank_delayed_stops_per_window(
    updates: DataFrame, stops: DataFrame, top_n: int = TOP_STOPS
) -> DataFrame:
    """Return the ``top_n`` registered stops by mean arrival delay for each window."""
    candidates = (
        _aggregate_stop_totals(updates, WINDOW_SECONDS, "window_start")
        .withColumn("avg_arrival_delay", F.try_divide("total", "delays"))
        .join(deduplicate_stops(stops), "stop_id")
    )
    order_by = (delay_or_zero("avg_arrival_delay").desc(), "stop_id")
    return get_top_n(candidates, top_n, *order_by, per=["window_start"]).select(
        "window_start", "top_rank", "stop_id", "stop_name", "avg_arrival_delay"
    )


def compute_daily_punctuality(updates: DataFrame) -> DataFrame:
    """Summarize the distribution of windowed average delays per stop and UTC day.

    An exact median is safe to compute because a day has only 2,880 windows.
    """
    avg_delay = F.col("avg_delay")
    worst_window_key = F.struct(avg_delay, -F.unix_seconds("window_start"))
    return (
        compute_arrival_averages(updates)
        .groupBy("stop_id", utc_date("window_start").alias("report_date"))
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if(avg_delay < EARLY_BELOW).alias("n_early"),
            F.count_if(avg_delay.between(EARLY_BELOW, LATE_ABOVE)).alias("n_on_time"),
            F.count_if(avg_delay > LATE_ABOVE).alias("n_late"),
            F.median(avg_delay).alias("median_delay"),
            F.max(avg_delay).alias("worst_delay"),
            F.max_by("window_start", worst_window_key).alias("worst_window_start"),
        )
    )


def _aggregate_stop_totals(
    updates: DataFrame, period_seconds: int, period_col: str
) -> DataFrame:
    return (
        select_arrival_delays(updates)
        .groupBy("stop_id", period_start("ts", period_seconds).alias(period_col))
        .agg(
            F.count("*").alias("updates"),
            F.count("delay").alias("delays"),
            F.sum("delay").alias("total"),
            F.max("delay").alias("worst"),
        )
    )


def _pooled_mean() -> Column:
    return F.try_divide(F.sum("total"), F.sum("delays"))


def delay_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly arrival delays across trams, metro, rail, buses and ferries."""
    updates = read_table(spark, data_dir, "stop_updates")
    return aggregate_hourly_by_vehicle_type(
        updates, read_table(spark, data_dir, "stops")
    )


def station_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up platform delays to one row per parent station and window."""
    updates = read_table(spark, data_dir, "stop_updates")
    return aggregate_by_station(updates, read_table(spark, data_dir, "stops"))


def top_stops_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most delayed stops for each historical window."""
    updates = read_table(spark, data_dir, "stop_updates")
    return rank_delayed_stops_per_window(updates, read_table(spark, data_dir, "stops"))


def stop_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report early, on-time and late window counts and median and max delay per stop and day."""
    return compute_daily_punctuality(read_table(spark, data_dir, "stop_updates"))
