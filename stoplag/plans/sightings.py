"""Delays derived from vehicle positions, independently of the trip update feed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.geo import EARTH_RADIUS_M, to_ecef, is_valid_coordinate
from stoplag.functions.times import (
    DAY,
    from_unix_seconds,
    parse_service_day,
    parse_service_seconds,
)
from stoplag.operators.picking import get_first_per_key
from stoplag.plans.heat import with_coordinates
from stoplag.sources.snapshots import CALL_KEY, RUN_KEY, vehicle_fields, vehicle_reports
from stoplag.sources.tables import read_table

# Maximum distance at which a vehicle counts as being at a stop.
STOP_RADIUS_METRES = 50

_CUBE_METRES = 1000
_AXES = ("x", "y", "z")
_CUBE_KEY = [f"cube_{axis}" for axis in _AXES]


def detect_arrivals(
    snapshots: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return the time each call's vehicle was first observed at the stop, and the resulting delay.

    A position near several calls of its trip, as on a loop, is matched to the call with the nearest
    planned time, with ties broken by lowest stop sequence. Positions are joined only to calls in
    the same spatial grid cube, so the cost per position does not grow with trip length.
    """
    squared_chord = sum((F.col(axis) - F.col(f"stop_{axis}")) ** 2 for axis in _AXES)
    max_chord = 2 * EARTH_RADIUS_M * math.sin(STOP_RADIUS_METRES / EARTH_RADIUS_M / 2)
    calls = stop_times.withColumn(
        "after_midnight", parse_service_seconds("arrival_time")
    )
    candidates = (
        _extract_vehicle_positions(snapshots)
        .join(
            calls.join(_index_stop_locations(stops), "stop_id"), ["trip_id", *_CUBE_KEY]
        )
        .withColumn(
            "planned", parse_service_day("start_date") * DAY + F.col("after_midnight")
        )
        .filter((squared_chord <= max_chord**2) & F.isnotnull("planned"))
        .select(*CALL_KEY, "seen", *_AXES, "stop_id", "planned")
    )
    time_diff = F.abs(F.col("seen").cast("decimal(20)") - F.col("planned"))
    return (
        get_first_per_key(
            candidates, [*RUN_KEY, "seen", *_AXES], time_diff, "stop_sequence"
        )
        .groupBy(*CALL_KEY, "stop_id", "planned")
        .agg(
            F.min("seen").alias("first"), F.count_distinct("seen").alias("n_sightings")
        )
        .select(
            *CALL_KEY,
            "stop_id",
            from_unix_seconds("planned").alias("scheduled_at"),
            from_unix_seconds("first").alias("observed_at"),
            F.try_subtract("first", "planned").alias("delay_s"),
            "n_sightings",
        )
    )


def _extract_vehicle_positions(snapshots: DataFrame) -> DataFrame:
    lat, lon = (
        F.col(f"position.{name}").cast("double") for name in ("latitude", "longitude")
    )
    observed_time = F.coalesce("timestamp", "header_time")
    reports = vehicle_reports(snapshots).filter(_is_valid_location(lat, lon))
    positions = reports.select(
        "trip.trip_id", "trip.start_date", observed_time, *to_ecef(lat, lon)
    )
    cube_columns = {f"cube_{axis}": _cube_index(F.col(axis)) for axis in _AXES}
    return positions.toDF(*RUN_KEY, "seen", *_AXES).dropna().withColumns(cube_columns)


def _index_stop_locations(stops: DataFrame) -> DataFrame:
    """Explode each distinct stop location into one row per grid cube its bounding box overlaps."""
    lat, lon = F.col("lat"), F.col("lon")
    locations = (
        with_coordinates(stops)
        .filter(_is_valid_location(lat, lon))
        .select("stop_id", lat, lon)
        .distinct()
    )
    points = locations.select("stop_id", *to_ecef(lat, lon))
    points = points.toDF("stop_id", *(f"stop_{axis}" for axis in _AXES))
    for axis in _AXES:
        bounds = (
            _cube_index(F.col(f"stop_{axis}") + offset)
            for offset in (-STOP_RADIUS_METRES, STOP_RADIUS_METRES)
        )
        points = points.withColumn(f"cube_{axis}", F.explode(F.sequence(*bounds)))
    return points


def _is_valid_location(lat: Column, lon: Column) -> Column:
    return is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0))


def _cube_index(metres: Column) -> Column:
    return F.floor(metres / _CUBE_METRES)


def observed_vehicle_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trip's arrival times from vehicle positions and compare them with the timetable."""
    fields = vehicle_fields("trip.trip_id", "trip.start_date", "timestamp", "position")
    snapshots = read_table(spark, data_dir, "vehicle_snapshots", *fields)
    stop_times, stops = (
        read_table(spark, data_dir, name) for name in ("stop_times", "stops")
    )
    return detect_arrivals(snapshots, stop_times, stops)
