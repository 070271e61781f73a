"""Load, merge and validate the stop registry."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import null_if_empty
from stoplag.functions.display import UNKNOWN_VEHICLE, vehicle_label
from stoplag.functions.geo import parse_geo_point
from stoplag.operators.columns import unpivot_nonzero_counts
from stoplag.operators.graph import resolve_roots
from stoplag.operators.joins import lookup_join
from stoplag.operators.picking import get_last_per_key
from stoplag.schemas import STOPS
from stoplag.sources.stops_csv import parse_stop_lines
from stoplag.sources.tables import materialize, resolve_output_folder, read_table, store
from stoplag.sources.versioned import VersionedTable

_DETAIL_COLUMNS = STOPS.fieldNames()[1:]


def deduplicate_stops(stops: DataFrame) -> DataFrame:
    """Return one row per stop ID, taking the minimum name, vehicle type and parent on conflict."""
    return stops.groupBy("stop_id").agg(
        F.min("stop_name").alias("stop_name"),
        F.min("vehicle_type").alias("vehicle_type"),
        F.min(null_if_empty("parent_station")).alias("parent_station"),
    )


def load_registry_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse and materialize raw registry lines, and quarantine invalid ones with a reason."""
    parsed = materialize(parse_stop_lines(lines))
    invalid_rows = parsed.filter(F.col("status").isin("malformed", "no_id"))
    store(
        invalid_rows.select(*lines.columns, F.col("status").alias("reason")),
        quarantine_path,
    )
    return parsed


def build_edition(parsed: DataFrame) -> DataFrame:
    """Build a registry edition from the last valid parsed line for each stop ID."""
    valid_rows = parsed.filter(F.col("status") == "ok").select(
        *STOPS.fieldNames(), "line_id"
    )
    return get_last_per_key(valid_rows, ["stop_id"], "line_id").drop("line_id")


def compare_editions(current: DataFrame, edition: DataFrame) -> DataFrame:
    """Return each stop ID's new values and ``change_type``: insert, update, delete or unchanged.

    All current rows for an ID equal the new row if and only if their minimum and maximum do, so
    any number of duplicates needs only two comparisons. Empty strings are treated as null.
    """
    details = F.struct(*(null_if_empty(name).alias(name) for name in _DETAIL_COLUMNS))
    current_bounds = current.groupBy("stop_id").agg(
        F.min(details).alias("low"), F.max(details).alias("high")
    )
    change_type = (
        F.when(F.col("low").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(
            (F.col("low") == F.col("new")) & (F.col("high") == F.col("new")),
            "unchanged",
        )
        .otherwise("update")
    )
    joined = current_bounds.join(
        edition.select("stop_id", details.alias("new")), "stop_id", "full"
    )
    return joined.select("stop_id", "new.*", change_type.alias("change_type"))


def merge_edition(
    registry: VersionedTable, edition: DataFrame, change_log_path: str
) -> DataFrame:
    """Write a complete ``edition`` as the next registry version and return the diff.

    Changes are logged first, under the target ``registry_version``, so retrying a failed merge
    overwrites its own log entries. Nothing is written if the registry would be unchanged.
    """
    current = registry.read()
    diff = materialize(compare_editions(current, edition))
    changes = diff.filter(F.col("change_type") != "unchanged")
    merged = diff.filter(F.col("change_type") != "delete").drop("change_type")
    if not changes.isEmpty() or current.count() != merged.count():
        log_entries = changes.withColumn(
            "registry_version", F.lit(registry.version() + 1)
        )
        VersionedTable(registry.spark, change_log_path, "registry_version").write(
            log_entries
        )
        registry.write(merged)
    return diff


def count_registry_problems(stops: DataFrame) -> DataFrame:
    """Count the affected rows per stop ID and data quality ``problem``."""
    distinct_rows = stops.groupBy(*STOPS.fieldNames()).agg(F.count("*").alias("copies"))
    known_ids = stops.select(F.col("stop_id").alias("known_id")).distinct()
    # Stops without a parent join on their own ID to avoid skew on a null join key.
    parent_key = F.coalesce(null_if_empty("parent_station"), "stop_id")
    n_rows = F.sum("copies")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")))

    counts = {
        "repeated_id": F.when(n_rows > 1, n_rows),
        "conflicting_rows": F.when(F.count("*") > 1, n_rows),
        "bad_coordinates": count_rows_where(
            parse_geo_point("stop_lat", "stop_lon").isNull()
        ),
        "no_name": count_rows_where(null_if_empty(F.trim("stop_name")).isNull()),
        "unlabelled_type": count_rows_where(
            vehicle_label("vehicle_type") == UNKNOWN_VEHICLE
        ),
        "unknown_parent": count_rows_where(F.col("known_id").isNull()),
    }
    counts_per_stop = (
        lookup_join(distinct_rows, known_ids, parent_key == F.col("known_id"), "left")
        .groupBy("stop_id")
        .agg(*(count.alias(problem) for problem, count in counts.items()))
    )
    return unpivot_nonzero_counts(counts_per_stop, counts, "problem", "n_rows")


def resolve_root_stations(stops: DataFrame) -> DataFrame:
    """Return each stop's root ancestor, depth and ``status`` (ok, dangling or cycle)."""
    parents = deduplicate_stops(stops).select(
        F.col("stop_id").alias("node"), "parent_station"
    )
    known_ids = stops.select(F.col("stop_id").alias("parent")).distinct()
    nodes = materialize(
        lookup_join(
            parents, known_ids, F.col("parent_station") == F.col("parent"), "left"
        )
    )
    dangling = nodes.filter(
        F.col("parent_station").isNotNull() & F.col("parent").isNull()
    ).select(F.col("node").alias("root"), F.lit("dangling").alias("status"))
    status = F.when(F.col("root").isNull(), "cycle").otherwise(
        F.coalesce("status", F.lit("ok"))
    )
    return (
        resolve_roots(nodes)
        .join(dangling, "root", "left")
        .select("node", "root", "depth", status)
        .toDF("stop_id", "root_id", "depth", "status")
    )


def load_stops_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid registry lines to the stops table and return every line with its parse status."""
    output_dir = resolve_output_folder(spark, output, "stop-registry")
    parsed = load_registry_lines(
        read_table(spark, data_dir, "stop_file_lines"), f"{output_dir}/quarantine"
    )
    store(
        parsed.filter(F.col("status") == "ok").select(*STOPS.fieldNames()),
        f"{output_dir}/stops",
    )
    return parsed.select("line_id", "status", *STOPS.fieldNames())


def merge_stops_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a newer CSV edition into the stored registry and log the changes.

    The first run initializes the registry from the stops table.
    """
    output_dir = resolve_output_folder(spark, output, "stop-registry")
    registry = VersionedTable(spark, f"{output_dir}/stops")
    if not registry.version():
        registry.write(read_table(spark, data_dir, "stops"))
    lines = read_table(spark, data_dir, "stop_file_lines")
    parsed = load_registry_lines(
        lines, f"{output_dir}/quarantine/load={uuid.uuid4().hex}"
    )
    return merge_edition(registry, build_edition(parsed), f"{output_dir}/changes")


def validate_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs, invalid coordinates, missing names or labels, and unknown parents."""
    return count_registry_problems(read_table(spark, data_dir, "stops"))


def station_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stop to its root station, flagging dangling and cyclic parent references."""
    return resolve_root_stations(read_table(spark, data_dir, "stops"))
