"""Single-linkage clustering of geographic points with a distance threshold.

Space is divided into a grid of cubes small enough that all points in a cube are within the link
distance of each other. Unlike latitude/longitude cells, cubes have a uniform size and no
wraparound. The problem then reduces to finding neighbouring cubes with at least one pair of points
within that distance. A small sample from each cube almost always decides this. Unresolved dense
cubes are recursively subdivided into smaller boxes, pruning pairs that are too far apart. The
result is exact and avoids an all-pairs comparison in dense areas.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplag.functions.geo import EARTH_RADIUS_M, to_ecef
from stoplag.operators.columns import with_column_evaluated_once
from stoplag.operators.graph import IterationCheckpointer, connected_components
from stoplag.operators.joins import lookup_join
from stoplag.operators.picking import get_top_n

_AXES = ("x", "y", "z")
# Distances are in cube side lengths. The link distance slightly exceeds a cube's diagonal.
_LINK_DISTANCE = 1.75
# A box with more distinct points than this is considered dense.
_MAX_SAMPLE_POINTS = 32
_SUBDIVISION_FACTOR = 4
# Boxes at this depth are smaller than the precision of their coordinates.
_MAX_DEPTH = 20


def with_cluster(points: DataFrame, max_distance_m: float) -> DataFrame:
    """Add a ``cluster`` key shared by points connected by hops of at most ``max_distance_m``.

    ``points`` has ``lat`` and ``lon`` in degrees and is scanned several times, so materialize it
    first. Distances are great-circle distances in metres.
    """
    cube_side = (
        2
        * EARTH_RADIUS_M
        * math.sin(max_distance_m / (2 * EARTH_RADIUS_M))
        / _LINK_DISTANCE
    )
    position = _vector(*(coord / cube_side for coord in to_ecef("lat", "lon")))
    grid_points = points.withColumn("position", position)
    components = connected_components(
        _find_linked_cubes(grid_points.select("position").distinct())
    )
    return (
        grid_points.withColumn("node", _box_index(F.col("position"), 1))
        .join(components, "node", "left")
        .select(*points.columns, F.coalesce("component", "node").alias("cluster"))
    )


def _find_linked_cubes(positions: DataFrame) -> DataFrame:
    """Return the cube pairs (``a``, ``b``) that have a pair of points within the link distance."""
    edges_by_depth = []
    pairs = _pair_neighbouring_cubes(_sample_boxes(positions, 0))
    for depth in range(_MAX_DEPTH + 1):
        candidates, n_unresolved = IterationCheckpointer().store(
            _filter_candidate_pairs(pairs, depth), ~F.col("linked")
        )
        edges_by_depth.append(candidates.filter("linked").select("a", "b"))
        if not n_unresolved:
            break
        unresolved = lookup_join(
            candidates.filter(~F.col("linked")),
            edges_by_depth[-1].distinct(),
            ["a", "b"],
            "left_anti",
        )
        pairs = _subdivide_pairs(unresolved, _sample_boxes(positions, depth + 1))
    return reduce(DataFrame.union, edges_by_depth)


def _sample_boxes(positions: DataFrame, depth: int) -> DataFrame:
    """Return each non-empty ``box`` at ``depth`` with a ``sample``: all its points unless dense."""
    binned = positions.withColumn(
        "box", _box_index(F.col("position"), _SUBDIVISION_FACTOR**depth)
    )
    sampled = get_top_n(
        binned, _MAX_SAMPLE_POINTS + 1, F.xxhash64("position"), per=["box"]
    )
    return sampled.groupBy("box").agg(F.collect_list("position").alias("sample"))


def _pair_neighbouring_cubes(cubes: DataFrame) -> DataFrame:
    """Build candidate pairs from the eight 4x4x4 blocks covering cubes up to two cells away."""
    blocks = [
        _vector(
            *(
                F.floor((F.col("box_a")[axis] + offset) / 4)
                for axis, offset in zip(_AXES, offsets)
            )
        )
        for offsets in itertools.product((-2, 2), repeat=3)
    ]
    left = cubes.toDF("box_a", "sample_a").withColumn(
        "block", F.explode(F.array(*blocks))
    )
    right = cubes.toDF("box_b", "sample_b").withColumn(
        "block", _box_index(F.col("box_b"), 1 / 4)
    )
    return (
        left.join(right, "block")
        .filter(F.col("box_a") < F.col("box_b"))
        .withColumns({"a": F.col("box_a"), "b": F.col("box_b")})
    )


def _filter_candidate_pairs(pairs: DataFrame, depth: int) -> DataFrame:
    """Keep ``linked`` box pairs, plus pairs with a dense box that cannot be ruled out yet."""
    gaps = (
        F.greatest(F.abs(F.col("box_a")[axis] - F.col("box_b")[axis]) - 1, F.lit(0))
        for axis in _AXES
    )
    is_linked = F.exists(
        "sample_a",
        lambda p: F.exists(
            "sample_b",
            lambda q: _is_within_link_distance(*(p[axis] - q[axis] for axis in _AXES)),
        ),
    )
    is_dense = F.greatest(F.size("sample_a"), F.size("sample_b")) > _MAX_SAMPLE_POINTS
    nearby_pairs = pairs.filter(
        _is_within_link_distance(*(gap / _SUBDIVISION_FACTOR**depth for gap in gaps))
    )
    return (
        with_column_evaluated_once(nearby_pairs, "linked", is_linked)
        .filter(is_dense | F.col("linked"))
        .select("a", "b", "box_a", "box_b", "linked")
    )


def _subdivide_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each box pair into all pairs of their non-empty child boxes."""
    children = child_boxes.select(
        _box_index(F.col("box"), 1 / _SUBDIVISION_FACTOR), "box", "sample"
    )
    pairs = pairs.select("a", "b", "box_a", "box_b").toDF(
        "a", "b", "outer_a", "outer_b"
    )
    pairs = pairs.join(children.toDF("outer_a", "box_a", "sample_a"), "outer_a")
    return pairs.join(children.toDF("outer_b", "box_b", "sample_b"), "outer_b")


def _vector(*values: Column) -> Column:
    return F.struct(*(value.alias(axis) for axis, value in zip(_AXES, values)))


def _box_index(position: Column, scale: float) -> Column:
    return _vector(*(F.floor(position[axis] * scale) for axis in _AXES))


def _is_within_link_distance(dx: Column, dy: Column, dz: Column) -> Column:
    return dx * dx + dy * dy + dz * dz <= _LINK_DISTANCE**2
