"""Current-state tables for stop calls, vehicles and alerts, maintained by streaming upserts.

Each table uses a merge function whose result is independent of snapshot order and batching. No
watermark is needed, and a snapshot that arrives half an hour late is still applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import length_or_zero
from stoplag.functions.geo import is_valid_coordinate
from stoplag.functions.times import from_unix_seconds
from stoplag.operators.joins import lookup_join
from stoplag.operators.picking import get_last_per_key
from stoplag.plans.alerts import (
    ALERT_KEY,
    extract_alert_changes,
    cause_and_effect,
    is_full_snapshot,
)
from stoplag.sources.snapshots import (
    CALL_KEY,
    REPORT_ORDER,
    UPDATE_ORDER,
    alert_fields,
    extract_call_updates,
    filter_timestamped,
    trip_fields,
    vehicle_fields,
    vehicle_reports,
)
from stoplag.sources.versioned import LayeredTable, VersionedTable
from stoplag.streaming.replay import Replay
from stoplag.streaming.runtime import StreamRun

# Snapshot fields read by each of the three jobs.
CALL_FIELDS = trip_fields(
    "trip.trip_id",
    "trip.start_date",
    "stop_time_update.stop_sequence",
    "stop_time_update.stop_id",
    "stop_time_update.arrival.delay",
    "stop_time_update.departure.delay",
    "stop_time_update.schedule_relationship",
)
VEHICLE_FIELDS = vehicle_fields(
    "vehicle.id", "timestamp", "position", "trip.trip_id", "occupancy_status"
)
ALERT_FIELDS = alert_fields("cause", "effect", "active_period", "informed_entity")


def call_reports(snapshots: DataFrame) -> DataFrame:
    """Convert each stop update that identifies its call to a row of the call table."""
    relationship = F.coalesce("update.schedule_relationship", F.lit("SCHEDULED"))
    prediction = F.struct(
        "update.stop_id",
        F.col("update.arrival.delay").alias("arrival_delay"),
        F.col("update.departure.delay").alias("departure_delay"),
        relationship.alias("schedule_relationship"),
    )
    return extract_call_updates(snapshots).select(
        *CALL_KEY,
        F.struct(*UPDATE_ORDER, prediction.alias("prediction")).alias("latest"),
        F.col("header_time").alias("first_time"),
        F.lit(1).cast("long").alias("n_reports"),
    )


def combine_calls(reports: DataFrame) -> DataFrame:
    """Aggregate to one row per call with its latest report, first-seen time and report count."""
    return reports.groupBy(*CALL_KEY).agg(
        F.max("latest").alias("latest"),
        F.min("first_time").alias("first_time"),
        F.sum("n_reports").alias("n_reports"),
    )


def run_call_table(
    snapshots: DataFrame, table: str, *, state: str, interval: str | None = None
) -> None:
    """Upsert the latest prediction per call. Each micro-batch writes only the calls it contains."""
    spark = snapshots.sparkSession
    call_table = LayeredTable(spark, table)
    with StreamRun(spark, state, interval) as run:
        run.upsert("calls", call_reports(snapshots), call_table, combine_calls)


def read_call_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the calls written by :func:`run_call_table`."""
    return combine_calls(LayeredTable(spark, table).read()).select(
        *CALL_KEY,
        "latest.prediction.*",
        from_unix_seconds("first_time").alias("first_seen"),
        from_unix_seconds("latest.header_time").alias("last_seen"),
        "n_reports",
    )


def get_valid_vehicle_positions(snapshots: DataFrame) -> DataFrame:
    """Return reports with a vehicle ID, a timestamp and valid coordinates other than (0, 0)."""
    lat = F.col("position.latitude")
    lon = F.col("position.longitude")
    return (
        vehicle_reports(snapshots)
        .filter(is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0)))
        .select(
            "feed_name",
            F.col("vehicle.id").alias("vehicle_id"),
            from_unix_seconds(F.coalesce("timestamp", "header_time")).alias(
                "measured_at"
            ),
            "snapshot_id",
            "entity_pos",
            lat,
            lon,
            "trip.trip_id",
            "occupancy_status",
        )
        .dropna(subset=["vehicle_id", "measured_at"])
    )


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the most recently measured position for each vehicle."""
    vehicle_key = ["feed_name", "vehicle_id"]
    return get_last_per_key(
        fixes, vehicle_key, "measured_at", "snapshot_id", "entity_pos"
    )


def run_vehicle_table(
    snapshots: DataFrame, table: str, *, state: str, interval: str | None = None
) -> None:
    """Upsert the last known position of each vehicle."""
    spark = snapshots.sparkSession
    with StreamRun(spark, state, interval) as run:
        run.upsert(
            "vehicles",
            get_valid_vehicle_positions(snapshots),
            VersionedTable(spark, table),
            latest_fixes,
        )


def read_vehicle_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the positions written by :func:`run_vehicle_table`."""
    return VersionedTable(spark, table).read().drop("entity_pos")


def extract_alert_events(snapshots: DataFrame) -> DataFrame:
    """Return alert changes, plus a feed reset event (null ``alert_id``) per full snapshot."""
    resets = (
        filter_timestamped(snapshots)
        .filter(is_full_snapshot())
        .select(
            "feed_name", F.col("header.timestamp").alias("header_time"), "snapshot_id"
        )
    )
    return extract_alert_changes(snapshots).unionByName(
        resets, allowMissingColumns=True
    )


def surviving_events(events: DataFrame) -> DataFrame:
    """Compact events to each feed's latest reset and the latest change per alert since then.

    Deletions are retained as tombstones until the next reset, so that a late snapshot cannot
    restore a deleted alert.
    """
    snapshot_order = F.struct("header_time", "snapshot_id")
    resets_by_feed = events.filter(F.col("alert_id").isNull()).groupBy("feed_name")
    latest = get_last_per_key(events, ALERT_KEY, *REPORT_ORDER)
    return (
        lookup_join(
            latest,
            resets_by_feed.agg(F.max(snapshot_order).alias("cleared")),
            "feed_name",
            "left",
        )
        .filter(F.col("cleared").isNull() | (snapshot_order >= F.col("cleared")))
        .drop("cleared")
    )


def run_alert_table(
    snapshots: DataFrame, table: str, *, state: str, interval: str | None = None
) -> None:
    """Maintain each feed's current alerts from a mix of full and differential snapshots."""
    spark = snapshots.sparkSession
    alert_table = VersionedTable(spark, table)
    with StreamRun(spark, state, interval) as run:
        run.upsert(
            "alerts", extract_alert_events(snapshots), alert_table, surviving_events
        )


def read_alert_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current alerts written by :func:`run_alert_table`."""
    events = VersionedTable(spark, table).read()
    return events.filter(F.col("alert").isNotNull()).select(
        *ALERT_KEY,
        "snapshot_id",
        from_unix_seconds("header_time").alias("updated_at"),
        *cause_and_effect(),
        length_or_zero("alert.active_period").alias("n_periods"),
        length_or_zero("alert.informed_entity").alias("n_selectors"),
    )


def latest_call_predictions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the trip snapshots into a table of the latest prediction per call."""
    replay = Replay(spark, data_dir, output, "calls")
    snapshots = replay.follow("trip_snapshots", CALL_FIELDS)
    table = replay.path("table")
    run_call_table(snapshots, table, state=replay.state)
    return read_call_table(spark, table)


def latest_vehicle_positions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the vehicle snapshots into a table of last known positions."""
    replay = Replay(spark, data_dir, output, "vehicles")
    snapshots = replay.follow("vehicle_snapshots", VEHICLE_FIELDS)
    table = replay.path("table")
    run_vehicle_table(snapshots, table, state=replay.state)
    return read_vehicle_table(spark, table)


def alert_state_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the alert snapshots into a table of each feed's current alerts."""
    replay = Replay(spark, data_dir, output, "alerts")
    snapshots = replay.follow("alert_snapshots", ALERT_FIELDS)
    table = replay.path("table")
    run_alert_table(snapshots, table, state=replay.state)
    return read_alert_table(spark, table)
