"""Test the generic operators against brute-force reference implementations."""

import itertools
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stoplag.operators import graph
from stoplag.operators.picking import get_last_per_key, get_top_n
from stoplag.operators.proximity import with_cluster
from stoplag.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from tests.support import (
    reference_connected_components,
    great_circle_distance_metres,
    to_sorted_rows,
)

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
keyed_values = st.dictionaries(
    st.tuples(st.sampled_from("ab"), st.integers(-20, 20)),
    st.none() | st.integers(-9, 9),
    max_size=40,
).map(
    lambda entries: [
        (key, position, value) for (key, position), value in entries.items()
    ]
)
KEYED_SCHEMA = "key string, position long, value long"


@fast_settings
@pytest.mark.parametrize("blocks_given", [True, False])
@given(keyed_values, st.integers(1, 15))
def test_running_aggregates_are_independent_of_block_boundaries(
    spark, blocks_given, rows, block_size
):
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, KEYED_SCHEMA),
        keys=["key"],
        order=["position"],
        block=F.floor(F.col("position") / block_size) if blocks_given else None,
        high=max_before("value"),
        total=sum_before("value"),
        low=min_after("value"),
    )
    assert result_df.count() == len(rows)
    for key, position, _, high, total, low in result_df.collect():
        group = [
            (pos, value) for k, pos, value in rows if k == key and value is not None
        ]
        preceding = [value for pos, value in group if pos < position]
        following = [value for pos, value in group if pos > position]
        assert (high, low) == (
            max(preceding, default=None),
            min(following, default=None),
        )
        assert total == sum(preceding)


@fast_settings
@given(keyed_values, st.integers(0, 40))
def test_upsert_is_idempotent_and_independent_of_batching(spark, rows, split_index):
    def get_latest_records(df):
        return get_last_per_key(df, ["key"], "position")

    first_df, second_df = (
        spark.createDataFrame(batch, KEYED_SCHEMA)
        for batch in (rows[:split_index], rows[split_index:])
    )
    upserted_df = get_latest_records(
        get_latest_records(get_latest_records(first_df).union(second_df)).union(
            second_df
        )
    )
    expected = [
        max(group) for _, group in itertools.groupby(sorted(rows), lambda row: row[0])
    ]
    assert to_sorted_rows(upserted_df) == expected


@fast_settings
@given(keyed_values, st.integers(1, 12))
def test_top_n_matches_prefix_of_full_sort(spark, rows, n):
    top_df = get_top_n(spark.createDataFrame(rows, KEYED_SCHEMA), n, "position", "key")
    expected = enumerate(sorted((position, key) for key, position, _ in rows)[:n], 1)
    assert to_sorted_rows(top_df, "top_rank", "position", "key") == [
        (rank, *row) for rank, row in expected
    ]


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    chain = [(0, None)] + [(node, node - 1) for node in range(1, 300)]
    cycles = [
        (1000, 1000),
        (1001, 1002),
        (1002, 1001),
        (1003, 1004),
        (1004, 1005),
        (1005, 1003),
    ]
    cycle_descendants = [(node, node - 1) for node in range(1006, 1040)]
    nodes_df = spark.createDataFrame(
        chain + cycles + cycle_descendants, "node int, parent int"
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (n, None, None) for n, _ in cycles + cycle_descendants
    ]
    assert to_sorted_rows(graph.resolve_roots(nodes_df)) == expected


def test_connected_components(spark):
    draw = random.Random(5)
    edges = list(itertools.pairwise(range(200)))
    edges += itertools.pairwise(draw.sample(range(200, 400), 200))
    edges += [(599, leaf) for leaf in range(400, 599)]
    edges += [(draw.randrange(600, 900), draw.randrange(600, 900)) for _ in range(170)]
    components = reference_connected_components(range(900), edges)
    expected = sorted(
        (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
    )
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert to_sorted_rows(components_df) == expected


def generate_random_points(draw, lat, lon, side_metres, count):
    """Generate random points in a square `side_metres` wide, wrapping at the antimeridian."""
    lat_span = math.degrees(side_metres / 6_371_000)
    lon_span = lat_span / math.cos(math.radians(lat))
    return [
        (
            lat + draw.random() * lat_span,
            (lon + draw.random() * lon_span + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def scattered_places(draw):
    polar_points = [
        (90 - draw.random() * 0.03, draw.uniform(-180, 180)) for _ in range(80)
    ]
    return (
        generate_random_points(draw, 60, 10, 8000, 250)
        + generate_random_points(draw, -0.02, 179.98, 4000, 80)
        + polar_points
    )


def crowds_at_the_edge_of_reach(draw):
    """Generate pairs of dense 60 m wide clusters separated by just over or just under 500 m."""
    points = []
    for lon, gap in enumerate([494, 497, 498.5, 499.5, 500.5, 520]):
        lat_offset = math.degrees((60 + gap) / 6_371_000)
        points += generate_random_points(
            draw, 50, lon, 60, 110
        ) + generate_random_points(draw, 50 + lat_offset, lon, 60, 110)
    return points + points[:1] * 100


@pytest.mark.parametrize("layout", [scattered_places, crowds_at_the_edge_of_reach])
def test_clusters_match_all_pairs_reference(spark, layout):
    points = layout(random.Random(3))
    pairs = itertools.combinations(range(len(points)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if great_circle_distance_metres(points[a], points[b]) <= 500
    ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    clustered_df = with_cluster(
        spark.createDataFrame(rows, "id int, lat double, lon double"), 500
    )
    actual = clustered_df.groupBy("cluster").agg(F.collect_list("id")).collect()
    assert {frozenset(ids) for _, ids in actual} == reference_connected_components(
        range(len(points)), edges
    )
