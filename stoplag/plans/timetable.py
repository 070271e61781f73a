"""Join trip updates to the timetable to propagate and derive delays and fill missing stop ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import count_at_most
from stoplag.functions.times import DAY, parse_service_day, parse_service_seconds
from stoplag.operators.running import min_after, with_running_aggregates
from stoplag.sources.snapshots import (
    read_trip_snapshots,
    extract_stop_time_updates,
    trip_updates,
    unnest_stop_updates,
)
from stoplag.sources.tables import read_table

_REPORT_KEY = ("snapshot_id", "entity_pos")
_UPDATE_KEY = (*_REPORT_KEY, "update_pos")
# Stop sequences are 32-bit, so this bounds both the rows per block and the blocks per trip.
_SEQUENCES_PER_BLOCK = 65_536


def build_trip_legs(stop_times: DataFrame) -> DataFrame:
    """Return each stop time except a trip's last, with ``next_sequence`` and ``next_stop_id``."""
    trip_stops = stop_times.select("trip_id", "stop_sequence", "stop_id")
    with_next_stop = with_running_aggregates(
        trip_stops,
        keys=["trip_id"],
        order=["stop_sequence"],
        block=F.floor(F.col("stop_sequence") / _SEQUENCES_PER_BLOCK),
        following=min_after(F.struct("stop_sequence", "stop_id")),
    )
    return with_next_stop.filter(F.col("following").isNotNull()).select(
        *trip_stops.columns,
        F.col("following.stop_sequence").alias("next_sequence"),
        F.col("following.stop_id").alias("next_stop_id"),
    )


def propagate_delays(snapshots: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Assign a delay to every scheduled stop of each reported trip that is not cancelled.

    Each update's delay, even an unknown one, is forward-filled until the next update. Stops before
    the first known delay use the trip-level delay. If a stop has multiple updates, the last one
    listed is used.

    Each report stores its updates in a sorted array that is searched for each scheduled stop. Only
    whole reports are shuffled, and only if the timetable is too large to broadcast.
    """
    is_cancelled = F.col("trip.schedule_relationship").eqNullSafe("CANCELED")
    sorted_updates = F.sort_array(
        F.array_compact(F.transform("stop_time_update", _reported_delay))
    )

    def has_effective_delay(update: Column, index: Column) -> Column:
        is_superseded = F.get("stated", index + 1)["sequence"].eqNullSafe(
            update["sequence"]
        )
        return update["delay"].isNotNull() & ~is_superseded

    reports = (
        trip_updates(snapshots)
        .filter(~is_cancelled)
        .withColumn("stated", sorted_updates)
        .select(
            *_REPORT_KEY,
            "trip.trip_id",
            F.col("delay").alias("trip_delay"),
            F.col("stated.sequence").alias("sequences"),
            F.col("stated.delay").alias("delays"),
            F.get(F.filter("stated", has_effective_delay), 0)["sequence"].alias(
                "first_known"
            ),
        )
    )
    trip_stops = reports.join(stop_times, "trip_id").withColumn(
        "in_force", count_at_most("sequences", "stop_sequence") - 1
    )
    use_trip_delay = F.isnull("first_known") | (
        F.col("stop_sequence") < F.col("first_known")
    )
    delay = F.when(use_trip_delay, F.col("trip_delay")).otherwise(
        F.get("delays", "in_force")
    )
    delay_source = (
        F.when(delay.isNull(), "unknown")
        .when(use_trip_delay, "trip")
        .when(F.get("sequences", "in_force") == F.col("stop_sequence"), "own")
        .otherwise("carried")
    )
    return trip_stops.select(
        *_REPORT_KEY,
        "stop_sequence",
        "trip_id",
        "stop_id",
        delay.alias("delay_s"),
        delay_source.alias("delay_source"),
    )


def _reported_delay(update: Column, position: Column) -> Column:
    """Return a (sequence, position, delay) struct; null for a skipped stop or missing sequence."""
    relationship = F.coalesce(update["schedule_relationship"], F.lit("SCHEDULED"))
    delay = F.coalesce(update["arrival"]["delay"], update["departure"]["delay"])
    delay_struct = F.struct(
        update["stop_sequence"].alias("sequence"),
        position.alias("position"),
        F.when(relationship != "NO_DATA", delay).alias("delay"),
    )
    return F.when(
        update["stop_sequence"].isNotNull() & (relationship != "SKIPPED"), delay_struct
    )


def derive_arrival_delays(snapshots: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute delays as arrival time minus scheduled time, falling back to the reported delay."""
    reports = trip_updates(snapshots).withColumn(
        "midnight", parse_service_day("trip.start_date") * DAY
    )
    arrivals = (
        unnest_stop_updates(reports)
        .filter(F.col("update.arrival").isNotNull())
        .select(
            *_UPDATE_KEY,
            "trip.trip_id",
            "update.stop_sequence",
            "midnight",
            "update.arrival.*",
        )
    )
    timetable = stop_times.select(
        "trip_id",
        "stop_sequence",
        parse_service_seconds("arrival_time").alias("after_midnight"),
    )
    scheduled_time = F.col("midnight") + F.col("after_midnight")
    derived_delay = F.try_subtract("time", scheduled_time)
    delay_source = (
        F.when(derived_delay.isNotNull(), "time")
        .when(F.isnotnull("delay"), "delay")
        .otherwise("none")
    )
    return arrivals.join(timetable, ["trip_id", "stop_sequence"], "left").select(
        *_UPDATE_KEY,
        "trip_id",
        "stop_sequence",
        F.timestamp_seconds(scheduled_time).alias("scheduled_at"),
        F.coalesce(derived_delay, "delay").alias("delay_s"),
        delay_source.alias("delay_source"),
        F.coalesce(derived_delay != F.col("delay"), F.lit(False)).alias("contradicts"),
    )


def fill_missing_stop_references(
    snapshots: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return updates missing a stop id or sequence, filled in where exactly one stop time matches.

    Stop times are keyed once by sequence and once by stop id, so a single join handles both kinds
    of update. Candidates are counted before the join to avoid fan-out.
    """
    stop_sequence = F.col("stop_sequence")
    stop_id = F.col("stop_id")
    incomplete_updates = (
        extract_stop_time_updates(snapshots)
        .select(*_UPDATE_KEY, "trip.trip_id", "update.stop_id", "update.stop_sequence")
        .filter(stop_id.isNull() | stop_sequence.isNull())
        .withColumn("given", F.struct(stop_id, stop_sequence))
    )
    by_sequence = stop_times.select(
        "trip_id",
        F.struct(F.lit(None).alias("stop_id"), stop_sequence).alias("given"),
        F.lit(1).alias("n_calls"),
        F.struct(stop_id, stop_sequence).alias("call"),
    )
    by_stop_id = stop_times.groupBy("trip_id", "stop_id").agg(
        F.struct(stop_id, F.lit(None).alias("stop_sequence")).alias("given"),
        F.count("*").alias("n_calls"),
        F.struct(stop_id, F.min(stop_sequence).alias("stop_sequence")).alias("call"),
    )
    candidates = by_sequence.unionByName(by_stop_id.drop("stop_id"))
    is_resolved = F.col("n_calls") == 1
    outcome = (
        F.when(is_resolved, "resolved")
        .when(F.col("n_calls") > 1, "ambiguous")
        .otherwise("unresolved")
    )
    return (
        incomplete_updates.join(candidates, ["trip_id", "given"], "left")
        .withColumn(
            "best", F.when(is_resolved, F.col("call")).otherwise(F.col("given"))
        )
        .select(*_UPDATE_KEY, "trip_id", "best.*", outcome.alias("outcome"))
    )


def propagate_stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a delay to every scheduled stop of a reported trip by forward-filling stop delays."""
    snapshots = read_trip_snapshots(
        spark,
        data_dir,
        "trip.trip_id",
        "trip.schedule_relationship",
        "delay",
        "stop_time_update.stop_sequence",
        "stop_time_update.schedule_relationship",
        "stop_time_update.arrival.delay",
        "stop_time_update.departure.delay",
    )
    return propagate_delays(snapshots, read_table(spark, data_dir, "stop_times"))


def delays_from_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive arrival delays from absolute times and flag mismatches with the reported delays."""
    snapshots = read_trip_snapshots(
        spark,
        data_dir,
        "trip.trip_id",
        "trip.start_date",
        "stop_time_update.stop_sequence",
        "stop_time_update.arrival.delay",
        "stop_time_update.arrival.time",
    )
    return derive_arrival_delays(snapshots, read_table(spark, data_dir, "stop_times"))


def resolve_missing_stop_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the missing stop id or sequence for updates that provide only one of the two."""
    fields = (
        "trip.trip_id",
        "stop_time_update.stop_sequence",
        "stop_time_update.stop_id",
    )
    snapshots = read_trip_snapshots(spark, data_dir, *fields)
    return fill_missing_stop_references(
        snapshots, read_table(spark, data_dir, "stop_times")
    )
