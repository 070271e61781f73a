"""Test approximate jobs against exact results, including on data that exceeds sketch capacity."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stoplag.plans import heat, sketches, sketches_sql
from stoplag.sources.inputs_sql import POINTS
from stoplag.sources.tables import table_path
from tests.builders import START_EPOCH_SECONDS
from tests.support import to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> str:
    """Write synthetic updates split evenly across one hot stop, 300 busy stops and unique stops."""
    row_id = F.col("id")
    busy_stop = F.floor(F.sqrt(F.pmod(F.hash(row_id), F.lit(300**2))))
    stop_id = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, busy_stop)
        .otherwise(row_id + 300)
    )
    input_dir = str(tmp_path_factory.mktemp("crowded"))
    spark.range(0, 240_000, numPartitions=3).select(
        stop_id.cast("string").alias("stop_id"),
        F.to_json(F.struct((F.hash(-row_id) % 50_000).alias("delay"))).alias("arrival"),
        F.lit(None).cast("string").alias("departure"),
        F.timestamp_seconds(START_EPOCH_SECONDS + row_id % 50).alias("ts"),
    ).write.parquet(table_path(input_dir, "stop_updates"))
    return input_dir


@pytest.fixture(params=["recorded", "awkward", "empty", "crowded"])
def updates_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate: float, values: list[float], quantile: float) -> None:
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(values)
    assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(values)


def test_quantile_rank_error_is_within_one_percent(spark, updates_dir):
    delays_by_stop = dict(
        to_sorted_rows(run_sql(updates_dir, sketches_sql.ARRIVAL_DELAYS_PER_STOP))
    )
    actual = to_sorted_rows(sketches.delay_quantiles_approx(spark, updates_dir))
    assert [row[:2] for row in actual] == sorted(
        (stop, len(delays)) for stop, delays in delays_by_stop.items()
    )
    for stop_id, _, *estimates in actual:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_is_quantile(estimate, delays_by_stop[stop_id], quantile)


def test_distinct_stop_estimate_is_within_five_percent(spark, updates_dir):
    exact = to_sorted_rows(run_sql(updates_dir, sketches_sql.REPORTING_STOPS))
    approx = to_sorted_rows(sketches.reporting_stops_approx(spark, updates_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(approx, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_duplicate_rows_do_not_change_distinct_stop_estimate(spark, crowded):
    updates_df = spark.read.parquet(table_path(crowded, "stop_updates"))
    baseline, with_duplicates = (
        to_sorted_rows(
            sketches.estimate_distinct_stops(df),
            "grain",
            "period_start",
            "approx_stops",
        )
        for df in (updates_df, updates_df.union(updates_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_busiest_stops_include_all_heavy_hitters_and_no_infrequent_stops(
    spark, updates_dir
):
    exact = to_sorted_rows(run_sql(updates_dir, sketches_sql.HOURLY_STOP_UPDATES))
    approx = {
        row[:2]: row[2:]
        for row in to_sorted_rows(sketches.busiest_stops_approx(spark, updates_dir))
    }
    for hour, stop_id, exact_count, exact_total in exact:
        if (hour, stop_id) in approx:
            estimate, hourly_total = approx.pop((hour, stop_id))
            assert hourly_total == exact_total
            assert abs(estimate - exact_count) <= 0.001 * exact_total <= exact_count
        else:
            assert exact_count < 0.002 * exact_total
    assert not approx


def test_suggested_intensity_is_based_on_95th_percentile(spark, data_dir):
    weights_by_cell = defaultdict(list)
    points = run_sql(data_dir, f"WITH {POINTS} SELECT lat, lon, weight FROM points")
    for lat, lon, weight in to_sorted_rows(points):
        weights_by_cell[math.floor(lat), math.floor(lon)].append(weight)
    actual = to_sorted_rows(heat.heat_intensity_approx(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*cell, len(weights)) for cell, weights in weights_by_cell.items()
    )
    for lat, lon, _, estimate, intensity in actual:
        assert_is_quantile(estimate, weights_by_cell[lat, lon], 0.95)
        assert intensity == min(5000, max(10, math.ceil(estimate / 10) * 10))
