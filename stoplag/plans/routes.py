"""Route and feed reports based on calls deduplicated across feed polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import length_or_zero
from stoplag.functions.times import MINUTE
from stoplag.operators.joins import lookup_join
from stoplag.operators.picking import get_last_per_key
from stoplag.plans.stop_reports import EARLY_BELOW, LATE_ABOVE
from stoplag.plans.timetable import build_trip_legs
from stoplag.sources.snapshots import (
    CALL_KEY,
    REPORT_ORDER,
    RUN_KEY,
    UPDATE_ORDER,
    extract_call_updates,
    read_trip_snapshots,
    filter_timestamped,
    trip_updates,
)
from stoplag.sources.tables import materialize, read_table

# Lower bounds of the forecast horizon buckets, in minutes.
HORIZON_MINUTES = (0, 2, 5, 10, 20)

# Trip update fields required to build arrival reports.
ARRIVAL_FIELDS = (
    "trip.trip_id",
    "trip.start_date",
    "stop_time_update.stop_sequence",
    "stop_time_update.arrival.delay",
)


def extract_arrival_reports(snapshots: DataFrame) -> DataFrame:
    """Return every non-null arrival ``delay`` reported for a call, with the other arrival fields."""
    reports = extract_call_updates(snapshots).select(
        *CALL_KEY, *UPDATE_ORDER, "feed_name", "update.arrival.*"
    )
    return reports.filter(F.col("delay").isNotNull())


def get_final_delays(reports: DataFrame) -> DataFrame:
    """Return each call's latest delay as ``final_delay`` and its header time as ``final_time``."""
    latest = get_last_per_key(
        reports.select(*CALL_KEY, *UPDATE_ORDER, "delay"), CALL_KEY, *UPDATE_ORDER
    )
    return latest.select(
        *CALL_KEY,
        F.col("delay").alias("final_delay"),
        F.col("header_time").alias("final_time"),
    )


def compute_route_punctuality(
    final_delays: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Aggregate final delays by route and direction, pre-aggregating per run before the joins."""
    run_stats = final_delays.groupBy(*RUN_KEY).agg(
        F.count("*").alias("calls"),
        F.sum("final_delay").alias("total"),
        F.max("final_delay").alias("worst"),
        F.count_if(F.col("final_delay").between(EARLY_BELOW, LATE_ABOVE)).alias(
            "on_time"
        ),
    )
    metrics = {
        "n_trips": F.count("*"),
        "n_calls": F.sum("calls"),
        "avg_delay": F.sum("total") / F.sum("calls"),
        "max_delay": F.max("worst"),
        "on_time_share": F.sum("on_time") / F.sum("calls"),
    }
    return (
        run_stats.join(trips, "trip_id")
        .groupBy(
            "route_id", F.coalesce("direction_id", F.lit(-1)).alias("direction_id")
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(routes, "route_id", "left")
        .select("route_id", "direction_id", "agency_id", "route_short_name", *metrics)
    )


def count_service_changes(snapshots: DataFrame, trips: DataFrame) -> DataFrame:
    """Count cancelled, added and unscheduled runs and skipped stops per route.

    Only the latest report for each run is used.
    """
    skipped_stops = F.transform(
        F.filter(
            "stop_time_update",
            lambda update: update["schedule_relationship"] == "SKIPPED",
        ),
        lambda update: F.to_json(
            F.array(update["stop_sequence"].cast("string"), update["stop_id"])
        ),
    )
    reports = trip_updates(filter_timestamped(snapshots)).select(
        *REPORT_ORDER,
        "trip.trip_id",
        "trip.start_date",
        F.col("trip.route_id").alias("stated_route"),
        F.coalesce("trip.schedule_relationship", F.lit("SCHEDULED")).alias(
            "relationship"
        ),
        length_or_zero(F.array_distinct(skipped_stops)).alias("skips"),
    )
    relationship = F.col("relationship")
    n_skipped = F.when(relationship == "CANCELED", 0).otherwise(F.col("skips"))
    return (
        get_last_per_key(reports.dropna(subset=list(RUN_KEY)), RUN_KEY, *REPORT_ORDER)
        .join(trips, "trip_id", "left")
        .groupBy(
            F.coalesce("route_id", "stated_route", F.lit("unknown")).alias("route_id")
        )
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(relationship == "CANCELED").alias("n_canceled"),
            F.count_if(relationship == "ADDED").alias("n_added"),
            F.count_if(relationship == "UNSCHEDULED").alias("n_unscheduled"),
            F.sum(n_skipped).alias("n_skipped_stops"),
        )
    )


def compute_segment_delay_gain(
    final_delays: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute the delay gained between consecutive stops, in seconds (negative if recovered)."""
    calls = materialize(
        final_delays.select(*CALL_KEY, F.col("final_delay").cast("long"))
    )
    segments = calls.join(
        build_trip_legs(stop_times), ["trip_id", "stop_sequence"]
    ).join(
        calls.toDF(*RUN_KEY, "next_sequence", "next_delay"), [*RUN_KEY, "next_sequence"]
    )
    delay_gain = F.col("next_delay") - F.col("final_delay")
    return segments.groupBy(
        F.col("stop_id").alias("from_stop_id"),
        F.col("next_stop_id").alias("to_stop_id"),
    ).agg(
        F.count("*").alias("n_passages"),
        F.sum(delay_gain).alias("total_gain"),
        F.avg(delay_gain).alias("avg_gain"),
        F.max(delay_gain).alias("max_gain"),
    )


def compute_prediction_errors(reports: DataFrame) -> DataFrame:
    """Compute the error between predicted and final arrival delays, per feed and horizon."""
    predictions = reports.filter(F.col("time") > F.col("header_time"))
    error = F.col("delay").cast("long") - F.col("final_delay")
    return (
        lookup_join(predictions, get_final_delays(reports), list(CALL_KEY))
        .filter(F.col("header_time") < F.col("final_time"))
        .groupBy(
            "feed_name",
            _horizon_bucket(F.col("time") - F.col("header_time")).alias("horizon_min"),
        )
        .agg(
            F.count("*").alias("n_predictions"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def _horizon_bucket(seconds: Column) -> Column:
    return F.greatest(
        *(F.when(seconds >= minutes * MINUTE, minutes) for minutes in HORIZON_MINUTES)
    )


def _read_final_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_final_delays(
        extract_arrival_reports(read_trip_snapshots(spark, data_dir, *ARRIVAL_FIELDS))
    )


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality per route and direction from each call's final arrival delay."""
    trips = read_table(spark, data_dir, "trips")
    routes = read_table(spark, data_dir, "routes")
    return compute_route_punctuality(_read_final_delays(spark, data_dir), trips, routes)


def cancellations_and_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled trips, added trips and skipped stops per route, which delay averages omit."""
    snapshots = read_trip_snapshots(
        spark,
        data_dir,
        "trip",
        "stop_time_update.stop_sequence",
        "stop_time_update.stop_id",
        "stop_time_update.schedule_relationship",
    )
    return count_service_changes(snapshots, read_table(spark, data_dir, "trips"))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delay gained or recovered between consecutive stops to show where it originates."""
    stop_times = read_table(spark, data_dir, "stop_times")
    return compute_segment_delay_gain(_read_final_delays(spark, data_dir), stop_times)


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's arrival predictions with the final reports, by forecast horizon."""
    fields = (*ARRIVAL_FIELDS, "stop_time_update.arrival.time")
    return compute_prediction_errors(
        extract_arrival_reports(read_trip_snapshots(spark, data_dir, *fields))
    )
