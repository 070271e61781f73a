"""Render the heat map as transparent PNG overlay tiles for any slippy map."""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.display import (
    DEFAULT_MAX_INTENSITY,
    validate_max_intensity,
    heat_weight,
)
from stoplag.functions.geo import mercator_cell
from stoplag.plans.heat import (
    ZOOM_LEVELS,
    read_board_with_coordinates,
    filter_valid_coordinates,
    build_weighted_points,
    with_coordinates,
    aggregate_by_zoom,
)
from stoplag.session import get_parallelism
from stoplag.sources.tables import resolve_output_folder, store
from stoplag.sources.versioned import VersionedTable

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_PIXELS = 256
RADIUS_PIXELS = 20

# Each row is (intensity, red, green, blue, alpha).
_COLOUR_RAMP = np.array(
    [
        (0.0, 102, 255, 0, 0),
        (0.1, 102, 255, 0, 150),
        (0.5, 255, 230, 0, 170),
        (1.0, 255, 0, 0, 190),
    ]
)
_PALETTE = np.column_stack(
    [
        np.interp(np.linspace(0, 1, 256), _COLOUR_RAMP[:, 0], channel)
        for channel in _COLOUR_RAMP[:, 1:].T
    ]
).astype(np.uint8)

_TILE_KEY = ("zoom", "tile_x", "tile_y")
_TILE_SCHEMA = (
    "zoom int, tile_x int, tile_y int, n_stops long, peak_intensity double, png binary"
)


def render_tiles(
    points: DataFrame,
    zooms: range = ZOOM_LEVELS,
    max_intensity: int = DEFAULT_MAX_INTENSITY,
) -> DataFrame:
    """Render one image per tile within the kernel radius of a point with positive weight.

    ``n_stops`` counts the stops in the tile and its margin. Points are pre-aggregated, so each tile
    is rendered from at most one row per pixel regardless of its stop count. Pixels near an edge are
    replicated to neighbouring tiles to avoid visible seams.
    """
    pixels = aggregate_by_zoom(points.filter(F.col("weight") > 0), zooms, TILE_PIXELS)
    max_tile_index = F.expr("shiftleft(1, zoom) - 1")
    for axis in "xy":
        first_tile, last_tile = (
            F.floor((F.col(axis) + offset) / TILE_PIXELS).cast("int")
            for offset in (1 - RADIUS_PIXELS, RADIUS_PIXELS - 1)
        )
        tile_indices = F.sequence(
            F.greatest(first_tile, F.lit(0)), F.least(last_tile, max_tile_index)
        )
        pixels = pixels.withColumn(f"tile_{axis}", F.explode(tile_indices))
    heat = F.col("weight_sum") / validate_max_intensity(max_intensity)
    # Rendering is expensive relative to the input size, so AQE must not coalesce these partitions.
    return (
        pixels.select(*_TILE_KEY, "x", "y", "n_stops", heat.alias("heat"))
        .repartition(get_parallelism(points.sparkSession), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(_render_tile, _TILE_SCHEMA)
    )


def render_board_tiles(
    board: DataFrame, max_intensity: int = DEFAULT_MAX_INTENSITY
) -> DataFrame:
    """Render a board's tiles and join statistics for the points inside each tile.

    ``n_points`` is the point count, ``n_saturated`` counts points with a weight of at least
    ``max_intensity``, and ``newest_frame`` is the latest frame ID. All three are null if a tile's
    heat comes only from points in neighbouring tiles.
    """
    points = filter_valid_coordinates(with_coordinates(board)).withColumn(
        "weight", heat_weight("avg_arrival_delay")
    )
    points = points.filter(F.col("weight") > 0)
    max_zoom = max(ZOOM_LEVELS)
    tile_coords = (
        F.expr(f"int(shiftright({axis}, {max_zoom} - zoom)) AS tile_{axis}")
        for axis in "xy"
    )
    tile_stats = (
        points.select("weight", "frame_id", *mercator_cell("lat", "lon", 1 << max_zoom))
        .withColumn("zoom", F.explode(F.lit(list(ZOOM_LEVELS))))
        .groupBy("zoom", *tile_coords)
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(F.col("weight") >= max_intensity).alias("n_saturated"),
            F.max("frame_id").alias("newest_frame"),
        )
    )
    return render_tiles(points, max_intensity=max_intensity).join(
        tile_stats, list(_TILE_KEY), "left"
    )


def refresh_board_tiles(
    board_table: VersionedTable,
    tiles_table: VersionedTable,
    max_intensity: int = DEFAULT_MAX_INTENSITY,
) -> None:
    """Render the latest board version at ``max_intensity``, unless ``tiles_table`` is up to date.

    All tiles are replaced atomically, so adjacent tiles stay consistent and stale ones are removed.
    """
    version = board_table.version()
    change_id = (
        f"{board_table.last_change()}/{version}/{validate_max_intensity(max_intensity)}"
    )
    if tiles_table.version() is None or tiles_table.last_change() != change_id:
        tiles_table.write(
            render_board_tiles(board_table.read(version), max_intensity), change_id
        )


def _render_tile(pixels: pa.Table) -> pa.Table:
    """Render one tile, applying the separable Gaussian kernel as two matrix multiplications."""
    (kernel_y, row_indices), (kernel_x, col_indices) = (
        _compute_axis_kernel(
            pixels[axis].to_numpy() - pixels[f"tile_{axis}"][0].as_py() * TILE_PIXELS
        )
        for axis in "yx"
    )
    heat = np.zeros((kernel_y.shape[1], kernel_x.shape[1]))
    heat[row_indices, col_indices] = pixels["heat"].to_numpy()
    intensity = np.minimum(kernel_y @ heat @ kernel_x.T, 1)
    output_columns = {
        "n_stops": [pixels["n_stops"].to_numpy().sum()],
        "peak_intensity": [intensity.max()],
        "png": [_encode_png(np.rint(intensity * 255).astype(np.uint8))],
    }
    return pa.table({name: pixels[name][:1] for name in _TILE_KEY} | output_columns)


def _compute_axis_kernel(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 1D Gaussian weights per pixel and unique position, plus the inverse indices."""
    unique_positions, inverse_indices = np.unique(positions, return_inverse=True)
    distance = (np.arange(TILE_PIXELS)[:, None] - unique_positions) / RADIUS_PIXELS
    return (
        np.where(np.abs(distance) < 1, np.exp(-4.5 * np.minimum(distance**2, 1)), 0),
        inverse_indices,
    )


def _encode_png(palette_indices: np.ndarray) -> bytes:
    """Encode an array of palette indices as an indexed-colour PNG."""
    scanlines = np.insert(palette_indices, 0, 0, axis=1)
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", TILE_PIXELS, TILE_PIXELS, 8, 3, 0, 0, 0),
        b"PLTE" + _PALETTE[:, :3].tobytes(),
        b"tRNS" + _PALETTE[:, 3].tobytes(),
        b"IDAT" + zlib.compress(scanlines.tobytes(), level=3),
        b"IEND",
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def heatmap_image_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the board's heat map as overlay tiles, partitioned by zoom level."""
    tiles = render_tiles(
        build_weighted_points(read_board_with_coordinates(spark, data_dir))
    )
    return store(tiles, resolve_output_folder(spark, output, "heat-images"), "zoom")
