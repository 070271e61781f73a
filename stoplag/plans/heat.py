"""Build weighted heat map points and aggregate them by grid cell, tile and region."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import clamp
from stoplag.functions.display import (
    DEFAULT_MAX_INTENSITY,
    ALLOWED_MAX_INTENSITIES,
    heat_intensity,
    heat_weight,
)
from stoplag.functions.geo import parse_geo_point, grid_cell, mercator_cell
from stoplag.operators.columns import with_column_evaluated_once
from stoplag.plans.board import read_recorded_board
from stoplag.sources.tables import resolve_output_folder, save_report, store

log = logging.getLogger(__name__)

GRID_CELLS_PER_DEGREE = 64
SURFACE_CELLS_PER_DEGREE = 256
# From country level to street level.
ZOOM_LEVELS = range(6, 15)

_SMOOTHING_RADIUS_CELLS = 2
_QUANTILE_ACCURACY = 1000


def with_coordinates(stops: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` parsed from registry strings; both are null if either is invalid."""
    parsed = with_column_evaluated_once(
        stops, "point", parse_geo_point("stop_lat", "stop_lon")
    )
    return parsed.select(*stops.columns, "point.*")


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_coordinates` to rows with valid coordinates."""
    return df.filter(F.col("lat").isNotNull())


def build_weighted_points(
    board: DataFrame, max_intensity: int = DEFAULT_MAX_INTENSITY
) -> DataFrame:
    """Build a weighted point per board row with valid coordinates from :func:`with_coordinates`."""
    weight = heat_weight("avg_arrival_delay")
    return filter_valid_coordinates(board).select(
        "stop_id",
        "lat",
        "lon",
        weight.alias("weight"),
        heat_intensity(weight, max_intensity).alias("intensity"),
    )


def aggregate_by_grid_cell(
    points: DataFrame,
    cells_per_degree: int = GRID_CELLS_PER_DEGREE,
    max_intensity: int = DEFAULT_MAX_INTENSITY,
) -> DataFrame:
    """Compute the point count, weight aggregates and intensity per grid cell."""
    totals = points.groupBy(*grid_cell("lat", "lon", cells_per_degree)).agg(
        *_weight_aggregates()
    )
    return totals.withColumn("intensity", heat_intensity("weight_sum", max_intensity))


def aggregate_by_zoom(
    points: DataFrame, zooms: range = ZOOM_LEVELS, cells_per_side: int = 1
) -> DataFrame:
    """Aggregate by ``zoom`` and cell ``x``, ``y``, with ``cells_per_side`` cells across each tile.

    Points are aggregated once at the highest zoom level, then rolled up to the lower levels.
    """
    max_zoom = max(zooms)
    cells = points.groupBy(
        *mercator_cell("lat", "lon", cells_per_side << max_zoom)
    ).agg(*_weight_aggregates())
    parent_coords = (
        F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(axis) for axis in "xy"
    )
    return (
        cells.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy("zoom", *parent_coords)
        .agg(
            F.sum("n_stops").alias("n_stops"),
            F.sum("weight_sum").alias("weight_sum"),
            F.max("max_weight").alias("max_weight"),
        )
    )


def smooth_surface(
    points: DataFrame,
    cells_per_degree: int = SURFACE_CELLS_PER_DEGREE,
    max_intensity: int = DEFAULT_MAX_INTENSITY,
) -> DataFrame:
    """Smooth positive weights over neighbouring cells with a triangular kernel along each axis.

    Points are aggregated per cell first, so smoothing a dense cell costs the same as a single stop.
    """
    cells = points.filter(F.col("weight") > 0).groupBy(
        *grid_cell("lat", "lon", cells_per_degree)
    )
    offsets = F.sequence(
        F.lit(-_SMOOTHING_RADIUS_CELLS), F.lit(_SMOOTHING_RADIUS_CELLS)
    )
    bandwidth = _SMOOTHING_RADIUS_CELLS + 1
    heat = (
        F.col("weight_sum")
        * (bandwidth - F.abs("dy"))
        * (bandwidth - F.abs("dx"))
        / bandwidth**2
    )
    return (
        cells.agg(*_weight_aggregates())
        .withColumn("dy", F.explode(offsets))
        .withColumn("dx", F.explode(offsets))
        .groupBy(
            (F.col("cell_y") + F.col("dy")).alias("cell_y"),
            (F.col("cell_x") + F.col("dx")).alias("cell_x"),
        )
        .agg(F.sum("n_stops").alias("n_stops"), F.sum(heat).alias("heat"))
        .withColumn("intensity", heat_intensity("heat", max_intensity))
    )


def suggest_max_intensities(points: DataFrame) -> DataFrame:
    """Suggest a slider value per one-degree region that saturates about 5% of its stops."""
    step = ALLOWED_MAX_INTENSITIES.step
    low = ALLOWED_MAX_INTENSITIES[0]
    high = ALLOWED_MAX_INTENSITIES[-1]
    suggested_max = F.ceil(clamp("p95_weight", low, high) / step) * step
    return (
        points.groupBy(*grid_cell("lat", "lon", 1))
        .agg(F.count("*"), F.percentile_approx("weight", 0.95, _QUANTILE_ACCURACY))
        .toDF("region_lat", "region_lon", "n_stops", "p95_weight")
        .withColumn("max_intensity", suggested_max.cast("int"))
    )


def _weight_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_stops"),
        F.sum("weight").alias("weight_sum"),
        F.max("weight").alias("max_weight"),
    ]


def read_board_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded board's arrival delays and add coordinates, which are null if invalid."""
    return with_coordinates(
        read_recorded_board(
            spark, data_dir, "stop_lat", "stop_lon", "avg_arrival_delay"
        )
    )


def heat_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_intensity: int = DEFAULT_MAX_INTENSITY,
) -> DataFrame:
    """Write the board's weighted points; count stops without coordinates in ``_report.json``."""
    observation = Observation()
    board = read_board_with_coordinates(spark, data_dir).observe(
        observation, F.count_if(F.col("lat").isNull()).alias("unplaced")
    )
    folder = resolve_output_folder(spark, output, "heat-points")
    points = store(build_weighted_points(board, max_intensity), folder)
    n_missing_coords = observation.get["unplaced"]
    save_report(
        spark, f"{folder}/_report.json", {"stops_without_coordinates": n_missing_coords}
    )
    if n_missing_coords:
        log.warning(
            "%d stops have no usable coordinates and are left off the map",
            n_missing_coords,
        )
    return points


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the board's points by grid cell so the map scales to any number of stops."""
    return aggregate_by_grid_cell(
        build_weighted_points(read_board_with_coordinates(spark, data_dir))
    )


def heat_tile_pyramid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the board's weight aggregates per map tile, partitioned by zoom level."""
    tiles = aggregate_by_zoom(
        build_weighted_points(read_board_with_coordinates(spark, data_dir))
    ).select(
        "zoom",
        F.col("x").cast("int").alias("tile_x"),
        F.col("y").cast("int").alias("tile_y"),
        "n_stops",
        "weight_sum",
        "max_weight",
    )
    return store(tiles, resolve_output_folder(spark, output, "heat-tiles"), "zoom")


def heat_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the board's smoothed heat surface on a fine grid."""
    return smooth_surface(
        build_weighted_points(read_board_with_coordinates(spark, data_dir))
    )


def heat_intensity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a maximum intensity per region so local differences are visible on the map."""
    return suggest_max_intensities(
        build_weighted_points(read_board_with_coordinates(spark, data_dir))
    )
