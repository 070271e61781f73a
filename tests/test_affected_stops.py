"""Tests for expanding alerts into affected stops, using synthetic timetables."""

import random

from stoplag.plans import alerts_sql
from stoplag.plans.alerts import alert_affected_stops
from stoplag.sources.tables import materialize
from tests.builders import make_snapshot, write_tables
from tests.support import assert_same_rows, run_sql
from tests.test_plans import get_query_plan


def write_network_tables(output_dir, alerts: int) -> str:
    """Write a timetable and alerts with varied, overlapping selectors and unknown trips and routes."""
    rng = random.Random(5)

    def make_selector() -> dict:
        fields = {
            "agency_id": (rng.choice("xyz"), 0.5),
            "route_type": (rng.randrange(3), 0.4),
            "route_id": (f"r{rng.randrange(15)}", 0.25),
            "trip": ({"trip_id": f"t{rng.randrange(42)}"}, 0.25),
            "stop_id": (f"s{rng.randrange(8)}", 0.4),
        }
        return {
            name: value
            for name, (value, probability) in fields.items()
            if rng.random() < probability
        }

    entities = (
        {
            "id": f"a{n}",
            "alert": {"informed_entity": [make_selector() for _ in range(n % 7)]},
        }
        for n in range(alerts)
    )
    stop_times = [
        {
            "trip_id": f"t{trip}",
            "stop_sequence": n,
            "stop_id": f"s{rng.randrange(n_stops)}",
        }
        for trip in range(40)
        for n, n_stops in enumerate([8] * 5 + [900] * 20)
    ]
    return write_tables(
        output_dir,
        alert_snapshots=[make_snapshot(1, 0, *entities)],
        stop_times=stop_times,
        trips=[{"trip_id": f"t{n}", "route_id": f"r{n % 14}"} for n in range(36)],
        routes=[
            {
                "route_id": f"r{n}",
                "agency_id": [*"xyz", None][n % 4],
                "route_type": n % 3,
            }
            for n in range(13)
        ],
    )


def test_overlapping_selectors_count_each_stop_time_once(spark, tmp_path):
    data_dir = write_network_tables(tmp_path, alerts=200)
    expected = run_sql(data_dir, alerts_sql.ALERT_AFFECTED_STOPS)
    assert_same_rows(alert_affected_stops(spark, data_dir), expected)


def test_timetable_is_not_broadcast_despite_small_files(spark, tmp_path, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr("stoplag.plans.alerts.materialize", materialize_spy)
    materialize_spy(
        alert_affected_stops(spark, write_network_tables(tmp_path, alerts=7))
    )
    assert not any("Broadcast" in plan for plan in plans)
