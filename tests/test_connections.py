"""Test connection counts at low- and high-traffic stations using synthetic timetables."""

import random

from stoplag.plans import passengers_sql
from stoplag.plans.passengers import missed_connections
from stoplag.sources import tables
from tests.builders import make_snapshot, trip_entity, write_tables
from tests.support import assert_same_rows, run_sql


def write_delayed_trips(output_dir, calls: list[tuple[str, int]]) -> str:
    """Write tables with one randomly delayed trip per (stop ID, scheduled second) pair."""
    rng = random.Random(3)
    entities, stop_times, trips = [], [], []
    for index, (stop_id, second) in enumerate(calls):
        trip_id = f"t{index}"
        time = f"{second // 3600}:{second // 60 % 60:02}:{second % 60:02}"
        arrival, departure = ({"delay": 10 * rng.randint(-10, 60)} for _ in range(2))
        update = {"stop_sequence": 1, "arrival": arrival, "departure": departure}
        entities.append(trip_entity(trip_id, update))
        stop_time = {"trip_id": trip_id, "stop_sequence": 1, "stop_id": stop_id}
        stop_times.append(stop_time | {"arrival_time": time, "departure_time": time})
        trips.append({"trip_id": trip_id, "route_id": rng.choice("pqr")})
    snapshots = [make_snapshot(1, 0, *entities)]
    return write_tables(
        output_dir, trip_snapshots=snapshots, stop_times=stop_times, trips=trips
    )


def test_windows_spanning_peak_period_boundaries_match_sql(spark, tmp_path):
    seconds = [*range(0, 6000, 20), *range(1500, 3200), *[2000] * 30]
    input_dir = write_delayed_trips(tmp_path, [("hub", second) for second in seconds])
    expected = run_sql(input_dir, passengers_sql.MISSED_CONNECTIONS)
    assert_same_rows(missed_connections(spark, input_dir), expected)


def test_low_traffic_stations_do_not_cause_row_explosion(spark, tmp_path, monkeypatch):
    original_store, stored_dfs = tables.store, []

    def store_spy(*args):
        stored_dfs.append(original_store(*args))
        return stored_dfs[-1]

    monkeypatch.setattr(tables, "store", store_spy)
    calls = [(stop_id, second) for stop_id in "ABC" for second in range(0, 6000, 100)]
    assert not missed_connections(spark, write_delayed_trips(tmp_path, calls)).isEmpty()
    assert sum(df.count() for df in stored_dfs) <= 2 * len(calls)
