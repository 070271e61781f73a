"""Coordinates, grid cells and map projections."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplag.functions.common import ColumnOrName, clamp, to_column, to_number

EARTH_RADIUS_M = 6_371_000


def parse_geo_point(lat_text: ColumnOrName, lon_text: ColumnOrName) -> Column:
    """Parse registry coordinates into a ``lat``/``lon`` struct; null if either is invalid."""
    lat = to_number(to_column(lat_text))
    lon = to_number(to_column(lon_text))
    return F.when(
        is_valid_coordinate(lat, lon), F.struct(lat.alias("lat"), lon.alias("lon"))
    )


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude, in degrees, are in range."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def grid_cell(
    lat: ColumnOrName, lon: ColumnOrName, cells_per_degree: int
) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` columns for a point on a latitude/longitude grid."""
    return [
        F.floor(to_column(lat) * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(to_column(lon) * cells_per_degree).cast("int").alias("cell_x"),
    ]


def mercator_cell(lat: ColumnOrName, lon: ColumnOrName, grid_size: int) -> list[Column]:
    """Project a point to ``x`` and ``y`` on a Web Mercator grid ``grid_size`` cells wide."""
    x = (to_column(lon) + 180) / 360
    y = (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2
    return [
        F.floor(clamp(fraction * grid_size, 0, grid_size - 1)).alias(name)
        for name, fraction in (("x", x), ("y", y))
    ]


def to_ecef(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Convert a point to Earth-centred (ECEF) coordinates in metres, assuming a spherical Earth."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return [component * EARTH_RADIUS_M for component in unit_vector]
