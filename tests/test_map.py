"""Test hotspot clusters and heatmap tiles against brute-force reference implementations."""

import itertools
import math
import statistics
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest

from stoplag.plans import heat_images, spread
from stoplag.plans.heat_images import RADIUS_PIXELS, TILE_PIXELS
from stoplag.sources.inputs_sql import POINTS
from stoplag.streaming import dashboard
from tests.support import (
    reference_connected_components,
    great_circle_distance_metres,
    to_sorted_rows,
    run_sql,
)


def test_hotspot_clusters_match_pairwise_reference(spark, data_dir):
    query = "SELECT stop_id, avg_arrival_delay, lat, lon FROM points WHERE avg_arrival_delay >= 180"
    stops = to_sorted_rows(run_sql(data_dir, f"WITH {POINTS} {query}"))
    pairs = itertools.combinations(stops, 2)
    edges = [
        (a, b) for a, b in pairs if great_circle_distance_metres(a[2:], b[2:]) <= 500
    ]
    expected = [
        (
            stop[0],
            min(cluster)[0],
            len(cluster),
            pytest.approx(statistics.mean(s[1] for s in cluster)),
        )
        for cluster in reference_connected_components(stops, edges)
        for stop in cluster
    ]
    assert to_sorted_rows(spread.delay_hotspot_clusters(spark, data_dir)) == sorted(
        expected
    )


def decode_palette_indices(png: bytes) -> np.ndarray:
    """Validate a tile's PNG structure and return the palette index of each pixel."""
    assert png.startswith(b"\x89PNG\r\n\x1a\n")
    chunks, remaining = {}, png[8:]
    while remaining:
        end = 8 + int.from_bytes(remaining[:4])
        assert zlib.crc32(remaining[4:end]) == int.from_bytes(remaining[end : end + 4])
        chunks[remaining[4:8]], remaining = remaining[8:end], remaining[end + 4 :]
    assert list(chunks) == [b"IHDR", b"PLTE", b"tRNS", b"IDAT", b"IEND"]
    assert struct.unpack_from(">II", chunks[b"IHDR"]) == (TILE_PIXELS, TILE_PIXELS)
    assert chunks[b"tRNS"][0] == 0
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        TILE_PIXELS, -1
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:]


def render_reference_tiles(points: list[tuple], zoom: int) -> dict[tuple, np.ndarray]:
    """Return heat values for each tile a point's kernel overlaps, keyed by (zoom, column, row)."""
    width, tiles = TILE_PIXELS << zoom, {}
    for lat, lon, weight in points:
        normalized_xy = (lon + 180) / 360, (
            1 - math.asinh(math.tan(math.radians(lat))) / math.pi
        ) / 2
        x, y = (
            min(max(math.floor(coord * width), 0), width - 1) for coord in normalized_xy
        )
        offsets = np.arange(1 - RADIUS_PIXELS, RADIUS_PIXELS)
        tile_indices = (
            set(np.clip(centre + offsets, 0, width - 1) // TILE_PIXELS)
            for centre in (x, y)
        )
        for tile_x, tile_y in itertools.product(*tile_indices):
            dy, dx = np.ogrid[:TILE_PIXELS, :TILE_PIXELS]
            dx = dx + tile_x * TILE_PIXELS - x
            dy = dy + tile_y * TILE_PIXELS - y
            mask = (abs(dx) < RADIUS_PIXELS) & (abs(dy) < RADIUS_PIXELS)
            heat = tiles.setdefault((zoom, tile_x, tile_y), np.zeros(mask.shape))
            heat[mask] += (
                weight / 1000 * np.exp(-4.5 * (dx**2 + dy**2)[mask] / RADIUS_PIXELS**2)
            )
    return tiles


def test_heatmap_tiles_match_reference_renderer(spark, data_dir):
    query = f"WITH {POINTS} SELECT lat, lon, weight FROM points WHERE weight > 0"
    points = to_sorted_rows(run_sql(data_dir, query))
    expected = {}
    for zoom in range(6, 15):
        expected |= render_reference_tiles(points, zoom)

    actual = to_sorted_rows(heat_images.heatmap_image_tiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(expected)
    for zoom, tile_x, tile_y, _, peak, png in actual:
        intensity = np.minimum(expected[zoom, tile_x, tile_y], 1)
        assert peak == pytest.approx(intensity.max())
        assert np.abs(decode_palette_indices(png) - intensity * 255).max() < 0.501


def test_live_tiles_match_board_after_max_intensity_change(spark, data_dir):
    query = "SELECT lat, lon, weight, frame_id FROM points JOIN board USING (stop_id)"
    points_by_tile = defaultdict(list)
    points = to_sorted_rows(
        run_sql(data_dir, f"WITH {POINTS} {query} WHERE weight > 0")
    )
    for (lat, lon, weight, frame_id), zoom in itertools.product(points, range(6, 15)):
        normalized_xy = (lon + 180) / 360, (
            1 - math.asinh(math.tan(math.radians(lat))) / math.pi
        ) / 2
        width = TILE_PIXELS << zoom
        pixel_xy = (
            min(max(math.floor(coord * width), 0), width - 1) for coord in normalized_xy
        )
        (tile_x, x), (tile_y, y) = (divmod(pixel, TILE_PIXELS) for pixel in pixel_xy)
        points_by_tile[zoom, tile_x, tile_y].append((frame_id, weight, x, y))

    actual = to_sorted_rows(dashboard.live_heat_map_stream(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(points_by_tile)
    for *tile, n_points, n_saturated, latest_frame_id, png in actual:
        tile_points, levels = points_by_tile[tuple(tile)], decode_palette_indices(png)
        assert (n_points, latest_frame_id) == (len(tile_points), max(tile_points)[0])
        assert [levels[y, x] for _, weight, x, y in tile_points if weight >= 100] == [
            255
        ] * n_saturated
