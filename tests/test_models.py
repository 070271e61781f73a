"""Test model examples against brute-force references and model accuracy on held-out data."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from stoplag.models import anomalies, forecast, late_trips, profiles
from stoplag.models.forecast_sql import QUARTER_HOUR_DELAYS
from stoplag.models.late_trips_sql import HELD_OUT_RUNS
from stoplag.models.linear import LinearModel
from stoplag.models.profiles_sql import HOURLY_PROFILES
from stoplag.plans.delays import compute_arrival_averages
from stoplag.sources.tables import read_table
from tests.builders import (
    START_EPOCH_SECONDS,
    call,
    make_snapshot,
    table,
    trip_entity,
    update,
    write_tables,
)
from tests.support import assert_same_rows, to_sorted_rows, run_sql


def test_forecast_covers_latest_hour_and_beats_median_baseline(spark, data_dir, folder):
    examples = to_sorted_rows(run_sql(data_dir, QUARTER_HOUR_DELAYS))
    train_labels = [actual for _, _, actual, held_out in examples if not held_out]
    test_rows = [row[:3] for row in examples if row[3]]
    forecasts = to_sorted_rows(
        forecast.forecast_stop_delays(spark, data_dir, folder("out"))
    )

    assert [row[:2] for row in forecasts] == [row[:2] for row in test_rows]
    assert [row[2] for row in forecasts] == pytest.approx([row[2] for row in test_rows])
    assert all(math.isfinite(predicted) for *_, predicted in forecasts)
    if min(len(train_labels), len(test_rows)) >= 300:
        actual, predicted = np.array([row[2:] for row in forecasts]).T
        errors = [
            np.abs(actual - pred).mean()
            for pred in (predicted, np.median(train_labels))
        ]
        report = json.loads(Path(folder("out/report.json")).read_text())
        assert errors[0] < errors[1]
        assert [report["model_error"], report["baseline_error"]] == pytest.approx(
            errors, rel=1e-3
        )


def test_forecast_has_no_target_leakage(spark, tmp_path):
    def get_predictions(name: str, last_delay: int) -> list[float]:
        history = [
            update(stop, 300 * step, 7 * step % 90)
            for stop in "AB"
            for step in range(27)
        ]
        last_period = [update(stop, 8100, last_delay) for stop in ("A", "B", "unseen")]
        input_dir = write_tables(tmp_path / name, stop_updates=history + last_period)
        return [
            predicted
            for *_, predicted in to_sorted_rows(
                forecast.forecast_stop_delays(spark, input_dir)
            )
        ]

    assert get_predictions("calm", 0) == pytest.approx(
        get_predictions("disrupted", 1500)
    )


def test_saved_model_next_period_forecast_matches_backtest(spark, tmp_path, folder):
    history = [
        update(stop, 300 * step, 7 * step % 90) for stop in "AB" for step in range(27)
    ]
    history += [update("B", 8099, 600), update(None, 0), update("unreadable", 0, "x")]
    history_dir = write_tables(tmp_path / "before", stop_updates=history)
    next_period = [update(stop, 8100) for stop in "AB"]
    extended_dir = write_tables(tmp_path / "after", stop_updates=history + next_period)

    backtest_df = forecast.forecast_stop_delays(
        spark, extended_dir, folder("out")
    ).drop("actual_delay")
    forecast_df = forecast.forecast_coming_delays(
        spark, history_dir, folder("out/model.json")
    )
    assert forecast_df.count() == 2
    assert_same_rows(
        forecast_df,
        backtest_df.filter(
            F.unix_seconds("period_start") == START_EPOCH_SECONDS + 8100
        ),
    )


def test_every_stop_with_history_gets_a_forecast(spark, data_dir):
    examples = to_sorted_rows(run_sql(data_dir, QUARTER_HOUR_DELAYS))
    next_period = max(
        (period_start + 900 for _, period_start, *_ in examples), default=None
    )
    forecasts = to_sorted_rows(forecast.forecast_coming_delays(spark, data_dir))
    assert [row[:2] for row in forecasts] == sorted(
        {(stop_id, next_period) for stop_id, *_ in examples}
    )
    assert all(abs(predicted) <= 1800 for *_, predicted in forecasts)


def test_late_runs_rank_above_on_time_runs(spark, data_dir, recorded, folder):
    scored_df = late_trips.predict_late_trips(spark, data_dir, folder("out"))
    predictions = to_sorted_rows(scored_df)
    assert [row[:4] for row in predictions] == to_sorted_rows(
        run_sql(data_dir, HELD_OUT_RUNS)
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)

    examples_df = late_trips.build_trip_run_examples(
        read_table(spark, data_dir, "trip_snapshots")
    )
    saved_model = LinearModel.load(spark, folder("out/model.json"))
    assert set(predictions) <= set(
        to_sorted_rows(late_trips.predict_late_probabilities(examples_df, saved_model))
    )
    if data_dir == recorded:
        late, on_time = (
            [row[4] for row in predictions if row[3] == label]
            for label in (True, False)
        )
        auc = (np.sign(np.subtract.outer(late, on_time)).mean() + 1) / 2
        report = json.loads(Path(folder("out/report.json")).read_text())
        assert auc >= 0.65
        assert report["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_late_probability_uses_only_first_report(spark, tmp_path):
    def make_trip_snapshot(second: int, **delays: int) -> dict:
        entities = (
            trip_entity(trip_id, call(1, "A", delay))
            for trip_id, delay in delays.items()
        )
        return make_snapshot(second, second, *entities)

    train_snapshots = [
        make_trip_snapshot(0, a=0, b=400, c=20, d=250),
        make_trip_snapshot(60, a=5, b=500, c=0, d=300),
    ]
    test_snapshots = [
        make_trip_snapshot(9000, recovers=200, worsens=200),
        make_trip_snapshot(9001, recovers=0, worsens=900),
    ]
    input_dir = write_tables(tmp_path, trip_snapshots=train_snapshots + test_snapshots)
    scored_df = late_trips.predict_late_trips(spark, input_dir)
    recovers, worsens = to_sorted_rows(scored_df, "ended_late", "late_probability")
    assert (recovers[0], worsens[0], recovers[1]) == (False, True, worsens[1])


def test_stop_profiles_are_near_their_cluster_centroid(spark, data_dir, folder):
    expected = to_sorted_rows(run_sql(data_dir, HOURLY_PROFILES))
    actual = to_sorted_rows(
        profiles.cluster_stop_profiles(spark, data_dir, folder("centres"))
    )
    assert [row[0] for row in actual] == [row[0] for row in expected]
    if not actual:
        return
    _, points, clusters, distances = map(np.array, zip(*actual))
    assert points == pytest.approx(np.array([profile for _, profile in expected]))
    assert set(clusters) <= set(range(5))

    centroids = {
        cluster: points[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    saved_centroids = to_sorted_rows(
        spark.read.parquet(folder("centres")), "cluster_id", "centre"
    )
    assert dict(saved_centroids) == {
        cluster: pytest.approx(centroid) for cluster, centroid in centroids.items()
    }
    assigned_dist = np.linalg.norm(
        points - [centroids[cluster] for cluster in clusters], axis=1
    )
    nearest_dist = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert distances == pytest.approx(assigned_dist, abs=1e-6)
    assert np.mean(assigned_dist <= nearest_dist + 1e-6) >= 0.95

    quintiles = np.array_split(points[np.argsort(points.mean(axis=1))], 5)
    assert (assigned_dist**2).sum() <= 1.1 * sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quintiles
    )


def test_baseline_delays_match_in_short_and_long_history_modes(spark, data_dir):
    averages_df = compute_arrival_averages(read_table(spark, data_dir, "stop_updates"))
    short_history_df = anomalies.usual_delays(averages_df, short_history=True)
    assert_same_rows(
        anomalies.usual_delays(averages_df, short_history=False), short_history_df
    )


def test_saved_baseline_scores_later_windows(spark, tmp_path, folder):
    history = [update("A", 30 * window, 60 + window) for window in range(11)]
    latest = [update("A", 3600, 65), update("A", 3630, 600)]
    input_dir = write_tables(tmp_path / "data", stop_updates=history + latest)
    scored_df = anomalies.delay_anomalies(spark, input_dir, folder("usual"))
    assert to_sorted_rows(scored_df.filter(F.col("is_anomaly")), "window_start") == [
        (START_EPOCH_SECONDS + 3630,)
    ]

    averages_df = compute_arrival_averages(table(spark, "stop_updates", latest))
    baseline_df = spark.read.parquet(folder("usual"))
    assert_same_rows(anomalies.score_anomalies(averages_df, baseline_df), scored_df)
