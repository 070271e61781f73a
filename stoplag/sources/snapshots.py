"""Read and flatten feed snapshots. Positions are zero-based indexes into the original arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.sources.tables import read_table

# Sort order for reports with the same key; later reports supersede earlier ones.
REPORT_ORDER = ("header_time", "snapshot_id", "entity_pos")
UPDATE_ORDER = (*REPORT_ORDER, "update_pos")

# A run is a trip on one service day, and a call is a run's visit to one of its stops.
RUN_KEY = ("trip_id", "start_date")
CALL_KEY = (*RUN_KEY, "stop_sequence")

_SNAPSHOT_FIELDS = ("snapshot_id", "feed_name", "fetched_at", "header")


def trip_fields(*fields: str) -> list[str]:
    """Return the snapshot field paths to read for the given dotted trip update fields."""
    return [*_SNAPSHOT_FIELDS, *(f"entity.trip_update.{field}" for field in fields)]


def vehicle_fields(*fields: str) -> list[str]:
    """Return the snapshot field paths to read for the given position report fields."""
    return [*_SNAPSHOT_FIELDS, *(f"entity.vehicle.{field}" for field in fields)]


def alert_fields(*fields: str) -> list[str]:
    """Return the snapshot field paths to read for the given alert fields."""
    alert_paths = (f"entity.alert.{field}" for field in fields)
    return [*_SNAPSHOT_FIELDS, "entity.id", "entity.is_deleted", *alert_paths]


def read_trip_snapshots(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read recorded trip snapshots, pruned to the given dotted trip update fields."""
    return read_table(spark, data_dir, "trip_snapshots", *trip_fields(*fields))


def read_alert_snapshots(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read recorded alert snapshots, pruned to the given dotted alert fields."""
    return read_table(spark, data_dir, "alert_snapshots", *alert_fields(*fields))


def filter_timestamped(snapshots: DataFrame) -> DataFrame:
    """Keep only snapshots with a non-null header timestamp."""
    return snapshots.filter(F.col("header.timestamp").isNotNull())


def header_time_or_epoch() -> Column:
    """Return the header time for published records, or 0 (the wire format default) if unset."""
    return F.coalesce("header_time", F.lit(0))


def explode_entities(snapshots: DataFrame) -> DataFrame:
    """Return one row per ``entity``, with ``entity_pos``, ``header_time`` and snapshot columns."""
    return snapshots.select(
        *(name for name in snapshots.columns if name != "entity"),
        F.col("header.timestamp").alias("header_time"),
        F.posexplode("entity").alias("entity_pos", "entity"),
    )


def trip_updates(snapshots: DataFrame) -> DataFrame:
    """Return one row per trip update entity, with the update's fields as columns."""
    return _extract_entity_contents(snapshots, "trip_update")


def vehicle_reports(snapshots: DataFrame) -> DataFrame:
    """Return one row per position report entity, with the report's fields as columns."""
    return _extract_entity_contents(snapshots, "vehicle")


def unnest_stop_updates(trips: DataFrame) -> DataFrame:
    """Explode trip updates into one row per stop ``update``, with its ``update_pos``."""
    exploded_df = trips.select(
        "*", F.posexplode("stop_time_update").alias("update_pos", "update")
    )
    return exploded_df.drop("stop_time_update")


def extract_stop_time_updates(snapshots: DataFrame) -> DataFrame:
    """Flatten the snapshots' trip updates into one row per stop ``update``."""
    return unnest_stop_updates(trip_updates(snapshots))


def extract_call_updates(snapshots: DataFrame) -> DataFrame:
    """Return stop updates with a header timestamp and a full call key, adding the key columns."""
    return (
        extract_stop_time_updates(filter_timestamped(snapshots))
        .select("*", "trip.trip_id", "trip.start_date", "update.stop_sequence")
        .dropna(subset=list(CALL_KEY))
    )


def _extract_entity_contents(snapshots: DataFrame, entity_type: str) -> DataFrame:
    entities = explode_entities(snapshots).filter(
        F.col(f"entity.{entity_type}").isNotNull()
    )
    return entities.select("*", f"entity.{entity_type}.*").drop("entity")
