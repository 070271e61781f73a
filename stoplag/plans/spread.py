"""Spatial clustering and downstream propagation of the delays on the board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.operators.graph import find_nearest_sources
from stoplag.operators.joins import lookup_join
from stoplag.operators.proximity import with_cluster
from stoplag.plans.board import read_recorded_board
from stoplag.plans.heat import filter_valid_coordinates, with_coordinates
from stoplag.plans.timetable import build_trip_legs
from stoplag.sources.tables import materialize, read_table

HOTSPOT_DELAY, HOTSPOT_METRES = 180, 500
WARNING_DELAY, WARNING_HOPS = 300, 6


def find_hotspots(
    board: DataFrame,
    min_delay: float = HOTSPOT_DELAY,
    radius_metres: float = HOTSPOT_METRES,
) -> DataFrame:
    """Assign delayed stops to hotspots using single-linkage clustering within ``radius_metres``."""
    delayed = filter_valid_coordinates(with_coordinates(board)).filter(
        F.col("avg_arrival_delay") >= min_delay
    )
    points = materialize(delayed.select("stop_id", "lat", "lon", "avg_arrival_delay"))
    clustered = with_cluster(points, radius_metres)
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("stop_id").alias("hotspot_id"),
        F.count("*").alias("hotspot_size"),
        F.avg("avg_arrival_delay").alias("hotspot_avg_delay"),
    )
    return lookup_join(
        clustered.select("stop_id", "cluster"), cluster_stats, "cluster"
    ).drop("cluster")


def find_downstream_stops(
    board: DataFrame,
    stop_times: DataFrame,
    min_delay: float = WARNING_DELAY,
    max_hops: int = WARNING_HOPS,
) -> DataFrame:
    """Return stops up to ``max_hops`` downstream of a delayed stop, each with its nearest source.

    A path may combine legs from different trips.
    """
    source = F.struct(
        F.col("stop_id").alias("source_stop_id"),
        F.col("avg_arrival_delay").alias("source_delay"),
    )
    sources = board.filter(F.col("avg_arrival_delay") >= min_delay).select(
        F.col("stop_id").alias("node"), source.alias("source")
    )
    edges = (
        build_trip_legs(stop_times)
        .select("stop_id", "next_stop_id")
        .toDF("node", "next_node")
    )
    reachable = find_nearest_sources(materialize(sources), edges, max_hops)
    return reachable.select(F.col("node").alias("stop_id"), "hops", "source.*")


def delay_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby delayed stops into the hotspots visible on the heat map."""
    return find_hotspots(
        read_recorded_board(
            spark, data_dir, "stop_lat", "stop_lon", "avg_arrival_delay"
        )
    )


def downstream_delay_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops a few hops downstream of any stop with an average delay of five minutes or more."""
    board = read_recorded_board(spark, data_dir, "avg_arrival_delay")
    return find_downstream_stops(board, read_table(spark, data_dir, "stop_times"))
