"""Check jobs on small synthetic inputs against hand-computed results for ties, bounds and nulls."""

from datetime import date

import pytest

from stoplag.catalog import JOBS
from tests.builders import (
    START_EPOCH_SECONDS,
    at,
    call,
    frame,
    message,
    make_snapshot,
    trip_entity,
    update,
    write_tables,
)
from tests.support import to_sorted_rows

SERVICE_DATE = "20240101"


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on the given tables and return its sorted rows, optionally selecting columns."""

    def run_job(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        return to_sorted_rows(JOBS[name](spark, data_dir), *columns)

    return run_job


def make_stop_times(
    trip_id: str, stops: str, *times: str | None, step: int = 1
) -> list[dict]:
    """Build a ``stop_times`` row per one-letter stop ID, with equal arrival and departure times."""
    return [
        {"trip_id": trip_id, "stop_sequence": step * position, "stop_id": stop_id}
        | dict.fromkeys(
            ("arrival_time", "departure_time"), times[position - 1] if times else None
        )
        for position, stop_id in enumerate(stops, 1)
    ]


def lines(**routes: str) -> list[dict]:
    """Build ``trips`` rows from a mapping of trip ID to route ID."""
    return [
        {"trip_id": trip_id, "route_id": route_id}
        for trip_id, route_id in routes.items()
    ]


def stop(stop_id: str, **overrides: str | None) -> dict:
    """Build a ``stops`` row with valid defaults and optional column overrides."""
    defaults = {
        "stop_name": "Name",
        "stop_lat": "60",
        "stop_lon": "10",
        "vehicle_type": "3",
    }
    return {"stop_id": stop_id} | defaults | overrides


def alert(alert_id: str, *periods: tuple[int | None, int | None], **fields) -> dict:
    active_periods = [
        {
            "start": start and START_EPOCH_SECONDS + start,
            "end": end and START_EPOCH_SECONDS + end,
        }
        for start, end in periods
    ]
    return {"id": alert_id, "alert": {"active_period": active_periods} | fields}


def with_schedule_relationship(record: dict, relationship: str) -> dict:
    return record | {"schedule_relationship": relationship}


def make_departure_update(sequence: int, delay: int | None) -> dict:
    return {"stop_sequence": sequence, "departure": {"delay": delay}}


def predicted(sequence: int, delay: int | None, seconds: int | None) -> dict:
    arrival = {"delay": delay, "time": seconds and START_EPOCH_SECONDS + seconds}
    return {"stop_sequence": sequence, "arrival": arrival}


def test_delay_and_no_data_are_forward_filled_until_the_next_update(run):
    updates = (
        call(3, None, 300),
        call(8, None, 60),
        with_schedule_relationship(call(10, None, 5), "NO_DATA"),
    )
    rows = run(
        "propagate_stop_delays",
        *("stop_sequence", "delay_s"),
        trip_snapshots=[make_snapshot(1, 0, trip_entity("t", *updates))],
        stop_times=make_stop_times("t", "A" * 12),
    )
    assert [delay for _, delay in rows] == [None] * 2 + [300] * 5 + [60] * 2 + [
        None
    ] * 3


def test_trip_delay_fills_calls_before_the_first_stop_level_delay(run):
    updates = (
        call(1, None, None),
        call(3, None, 1),
        make_departure_update(3, 0),
        with_schedule_relationship(make_departure_update(4, 9), "SKIPPED"),
    )
    cancelled = {
        "trip_update": {
            "trip": with_schedule_relationship({"trip_id": "t"}, "CANCELED"),
            "delay": 1,
        }
    }
    assert run(
        "propagate_stop_delays",
        *("stop_id", "delay_s", "delay_source"),
        trip_snapshots=[
            make_snapshot(1, None, cancelled, trip_entity("t", *updates, delay=-7))
        ],
        stop_times=make_stop_times("t", "ABCD"),
    ) == [("A", -7, "trip"), ("B", -7, "trip"), ("C", 0, "own"), ("D", 0, "carried")]


def test_event_time_takes_precedence_over_reported_delay(run):
    updates = [
        predicted(1, 60, 90_060),
        predicted(1, 5, 90_060),
        predicted(1, None, 89_999),
    ]
    updates += [
        make_departure_update(1, 1),
        predicted(2, 7, 100),
        predicted(1, None, None),
    ]
    assert run(
        "delays_from_event_times",
        *("update_pos", "scheduled_at", "delay_s", "delay_source", "contradicts"),
        trip_snapshots=[make_snapshot(1, 0, trip_entity("t", *updates))],
        stop_times=make_stop_times("t", "AB", "25:00:00", "soon"),
    ) == [
        (0, START_EPOCH_SECONDS + 90_000, 60, "time", False),
        (1, START_EPOCH_SECONDS + 90_000, 60, "time", True),
        (2, START_EPOCH_SECONDS + 90_000, -1, "time", False),
        (4, None, 7, "delay", False),
        (5, START_EPOCH_SECONDS + 90_000, None, "none", False),
    ]


def test_stop_is_resolved_only_when_exactly_one_call_matches(run):
    stop_keys = [
        (2, None),
        (None, "B"),
        (None, "A"),
        (None, "b"),
        (None, None),
        (1, "A"),
        (9, None),
    ]
    assert run(
        "resolve_missing_stop_ids",
        *("update_pos", "stop_id", "stop_sequence", "outcome"),
        trip_snapshots=[
            make_snapshot(1, 0, trip_entity("t", *(call(*key, 0) for key in stop_keys)))
        ],
        stop_times=make_stop_times("t", "ABA"),
    ) == [
        (0, "B", 2, "resolved"),
        (1, "B", 2, "resolved"),
        (2, "A", None, "ambiguous"),
        (3, "b", None, "unresolved"),
        (4, None, None, "unresolved"),
        (6, None, 9, "unresolved"),
    ]


def test_board_summary_uses_last_retained_message_of_oldest_frame(run):
    oldest = frame(1, message("A", 0, 60), message("B", None, 90), message("C", 0, 900))
    frames = [
        oldest,
        frame(2, message("C", 0, 30), message("C", 0, 0), message(None, 0, 0)),
    ]
    frames.append(frame(3, message("B"), "{"))
    assert run("board_summary", delay_frames=frames) == [
        (
            3,
            START_EPOCH_SECONDS + 90,
            START_EPOCH_SECONDS + 120,
            START_EPOCH_SECONDS + 30,
            START_EPOCH_SECONDS + 120,
        )
    ]
    assert run("board_summary") == [(0, None, None, None, None)]


def test_alert_active_period_is_start_inclusive_and_end_exclusive(run):
    initial_alerts = [
        alert("always", cause="STRIKE"),
        alert("ends", (None, 900)),
        alert("never", (900, 1)),
    ]
    initial_alerts.append(alert("starts", (900, None), (1, 2000)))
    deletion = make_snapshot(
        2, 1800, {"id": "always", "is_deleted": True}, mode="DIFFERENTIAL"
    )
    snapshots = [
        make_snapshot(1, 0, *initial_alerts),
        deletion,
        make_snapshot(3, 2700, alert("fresh")),
    ]
    rows = run(
        "active_alerts", "shown_at", "alert_id", "cause", alert_snapshots=snapshots
    )
    assert [(shown_at - START_EPOCH_SECONDS, *rest) for shown_at, *rest in rows] == [
        (0, "always", "STRIKE"),
        (0, "ends", "UNKNOWN_CAUSE"),
        (900, "always", "STRIKE"),
        (900, "starts", "UNKNOWN_CAUSE"),
        (1800, "starts", "UNKNOWN_CAUSE"),
        (2700, "fresh", "UNKNOWN_CAUSE"),
    ]


def test_alert_text_falls_back_to_english_then_untagged_translation(run):
    def make_translations(*languages: str | None) -> dict:
        indexed_languages = enumerate(languages)
        return {
            "translation": [
                {"text": str(i), "language": tag} for i, tag in indexed_languages
            ]
        }

    texts = {"header_text": make_translations("de-AT", None, "DE", "de", "En")}
    entities = [
        alert("a"),
        alert("a", description_text=make_translations(None), **texts),
    ]
    entities += [
        alert("b", header_text=make_translations("fr")),
        {"id": "b", "is_deleted": True},
    ]
    assert run(
        "alert_display_texts", alert_snapshots=[make_snapshot(1, None, *entities)]
    ) == [
        ("f", "a", "de", "2", "0", "language"),
        ("f", "a", "en", "4", "0", "language"),
        ("f", "a", "fr", "4", "0", "default"),
        ("f", "b", "de", None, None, "none"),
        ("f", "b", "en", None, None, "none"),
        ("f", "b", "fr", "0", None, "language"),
    ]


def test_call_is_counted_once_when_all_fields_of_any_selector_match(run):
    overlapping = [
        {"route_id": "r"},
        {"stop_id": "A"},
        {"agency_id": "x", "route_type": 3},
    ]
    unmatched = [
        {},
        {"route_id": "r", "stop_id": "C"},
        {"agency_id": "x", "route_type": 0},
    ]
    entities = alert("a", informed_entity=overlapping), alert(
        "b", informed_entity=unmatched
    )
    assert run(
        "alert_affected_stops",
        alert_snapshots=[make_snapshot(1, 0, *entities)],
        stop_times=make_stop_times("t", "ABA") + make_stop_times("unlisted", "AC"),
        trips=lines(t="r"),
        routes=[{"route_id": "r", "agency_id": "x", "route_type": 3}],
    ) == [("f", "a", "A", 3, 1), ("f", "a", "B", 1, 1)]


def test_delays_are_split_at_alert_period_boundaries(run):
    selectors = [{"stop_id": stop_id} for stop_id in ("A", "A", "B", None)]
    updates = [
        update("A", *args)
        for args in [(9.9, 1), (10, 10), (16, 20), (30, 3), (12, "x")]
    ]
    assert run(
        "delays_under_alerts",
        alert_snapshots=[
            make_snapshot(
                1, 0, alert("a", (10, 20), (15, 30), informed_entity=selectors)
            )
        ],
        stop_updates=updates,
    ) == [("f", "a", "A", 2, 15, 2, 2), ("f", "a", "B", 0, None, 0, None)]


def test_late_update_is_dropped_once_watermark_closes_its_window(run):
    timestamps = [(0, 50), (50, 50), (29, 51), (30, 51), (150, 150), (1, 151.0019)]
    updates = [
        update(None, event_ts, received_at=at(received_ts))
        for event_ts, received_ts in timestamps
    ]
    assert run("late_update_audit", stop_updates=updates) == [
        (START_EPOCH_SECONDS, 3, 2, 2, 1, 150_001),
        (START_EPOCH_SECONDS + 30, 2, 1, 0, 0, 21_000),
        (START_EPOCH_SECONDS + 150, 1, 0, 0, 0, 0),
    ]


def test_join_audit_classifies_every_join_key(run):
    update_args = [("A", 0), ("A", 29.9), ("A", 30), ("a", 0), (None, 0), ("B", 0)]
    updates = [update(*args) for args in update_args]
    stops = [stop(stop_id) for stop_id in "AABCC"]
    assert run("join_loss_audit", stop_updates=updates, stops=stops) == [
        ("A", "multiplied", 3, 2, 2, 4),
        ("B", "ok", 1, 1, 1, 1),
        ("C", "unused", 0, 0, 2, 0),
        ("a", "unknown", 1, 1, 0, 0),
        (None, "null_id", 1, 1, 0, 0),
    ]


def test_delay_profile_assigns_each_event_to_one_category(run):
    updates = [
        update("A", 0, delay) for delay in (2**31 - 1, "-5", 2**31, 1.5, True, None)
    ]
    payloads = ("{}", "[]", '{"delay":5}],"x":[1')
    updates += [update("A", 3599.9, arrival=payload) for payload in payloads]
    assert [row[1:] for row in run("delay_value_profile", stop_updates=updates)] == [
        ("SCHEDULED", "arrival", "bad_value", 3, None, None),
        ("SCHEDULED", "arrival", "defaulted", 2, None, None),
        ("SCHEDULED", "arrival", "not_object", 2, None, None),
        ("SCHEDULED", "arrival", "reported", 2, -5, 2**31 - 1),
        ("SCHEDULED", "departure", "no_event", 9, None, None),
    ]


def test_snapshot_validation_counts_violations_per_rule(run):
    skipped = with_schedule_relationship({"stop_id": "B"}, "SKIPPED")
    valid = trip_entity("a", call(1, "A", 0), call(1, None, None), skipped)
    invalid = trip_entity(
        "b",
        call(2, "A", 0),
        {},
        with_schedule_relationship(call(1, "B", None), "NO_DATA"),
    )
    edge_cases = [{}, {}, {"is_deleted": True}, {"vehicle": {}, "alert": {}}]
    snapshots = [
        make_snapshot(1, 0, valid),
        make_snapshot(2, None, valid, valid, valid, invalid, *edge_cases),
    ]
    rows = run(
        "validate_trip_snapshots", "rule_name", "n_violations", trip_snapshots=snapshots
    )
    assert rows == [
        ("no_data_with_event", 1),
        ("no_stop", 1),
        ("no_timestamp", 1),
        ("not_one_content", 3),
        ("repeated_id", 2),
        ("repeated_trip", 2),
        ("scheduled_without_event", 1),
        ("unsorted", 1),
    ]


def test_stop_validation_counts_rows_per_violation(run):
    stops = [
        stop("A", stop_lat=" -90 ", stop_lon="180", parent_station="B"),
        stop("B"),
        stop("B"),
    ]
    stops += [
        stop("C", parent_station=""),
        stop("C"),
        stop("D", stop_lat="60,5", stop_name=" "),
    ]
    stops.append(stop("E", vehicle_type="03", parent_station="a"))
    assert run("validate_stops", stops=stops) == [
        ("B", "repeated_id", 2),
        ("C", "conflicting_rows", 2),
        ("C", "repeated_id", 2),
        ("D", "bad_coordinates", 1),
        ("D", "no_name", 1),
        ("E", "unknown_parent", 1),
        ("E", "unlabelled_type", 1),
    ]


def test_poll_can_be_both_duplicate_and_stale(run):
    polls = [(0, 1), (45, 46), (0, 47.9), (15, 48), (45, 48), (None, 900)]
    snapshots = [
        make_snapshot(i, feed_ts, {}) | {"fetched_at": at(fetched_ts)}
        for i, (feed_ts, fetched_ts) in enumerate(polls)
    ]
    assert run(
        "feed_poll_health",
        trip_snapshots=snapshots,
        alert_snapshots=[make_snapshot(1, None)],
    ) == [
        ("alert", "f", 1, 1, 1, 0, 0, None, None),
        ("trip", "f", 6, 0, 1, 2, 2, 30, 47),
    ]


def test_duplicate_stop_is_counted_once_under_its_minimum_vehicle_type(run):
    stops = [stop("A", vehicle_type=code) for code in ("3", "0", None)]
    stops.append(stop("B", vehicle_type=" 3"))
    update_args = [
        ("A", 0, 10),
        ("A", 3599, 30),
        ("A", 1, "x"),
        ("B", 3600, "x"),
        ("C", 0, 9),
    ]
    assert run(
        "delay_by_vehicle_type",
        stops=stops,
        stop_updates=[update(*args) for args in update_args],
    ) == [
        (START_EPOCH_SECONDS, "Tram", 3, 1, 20, 30),
        (START_EPOCH_SECONDS + 3600, "Unknown", 1, 1, None, None),
    ]


def test_station_average_uses_individual_delays_not_stop_averages(run):
    stops = [stop("A", parent_station=parent) for parent in ("", "T", "S")]
    stops += [
        stop("B", parent_station="S"),
        stop("S", stop_name="Hall", parent_station="X"),
    ]
    update_args = [
        ("A", 0, 0),
        ("A", 1, 0),
        ("B", 29, 30),
        ("B", 2, "x"),
        ("S", 0, 7),
        ("C", 0, 9),
    ]
    assert run(
        "station_delays",
        stops=stops,
        stop_updates=[update(*args) for args in update_args],
    ) == [
        ("S", START_EPOCH_SECONDS, "Hall", 2, 4, 10),
        ("X", START_EPOCH_SECONDS, None, 1, 1, 7),
    ]


def test_top_stops_ranks_null_as_zero_and_breaks_ties_by_id(run):
    delays = {"a": 5, "Z": 5, "B": "x", "A": 0, "C": 0} | dict.fromkeys("DEFGHI", -1)
    rows = run(
        "top_stops_per_window",
        *("top_rank", "stop_id"),
        stop_updates=[
            update(stop_id, 0, delay) for stop_id, delay in (delays | {"?": 99}).items()
        ],
        stops=[stop(stop_id) for stop_id in (*delays, "Z")],
    )
    assert rows == list(enumerate("ZaABCDEFGH", 1))


def test_punctuality_thresholds_are_inclusive(run):
    delays = [-61, -60, 181, 180, 181, 0, "x"]
    updates = [update("A", 30 * window, delay) for window, delay in enumerate(delays)]
    updates += [update("A", -1, 7), update(None, 0)]
    assert run("stop_punctuality", stop_updates=updates) == [
        ("A", date(2023, 12, 31), 1, 0, 1, 0, 7, 7, START_EPOCH_SECONDS - 30),
        ("A", date(2024, 1, 1), 6, 1, 3, 2, 90, 181, START_EPOCH_SECONDS + 60),
    ]


def test_route_punctuality_uses_latest_non_null_delay_per_call(run):
    older = trip_entity(
        "t", *(call(i, None, delay) for i, delay in enumerate([-60, 0, 181, -61]))
    )
    newer = trip_entity("t", call(0, None, None), call(1, None, 5), call(1, None, 180))
    without_timestamp = make_snapshot(3, None, trip_entity("t", call(0, None, 999)))
    snapshots = [
        make_snapshot(2, 0, older),
        make_snapshot(1, 15, newer),
        without_timestamp,
    ]
    assert run("route_punctuality", trip_snapshots=snapshots, trips=lines(t="r")) == [
        ("r", -1, None, None, 1, 4, 60, 181, 0.5)
    ]


def test_cancellations_and_skips_use_latest_update_per_trip_instance(run):
    def make_trip_update(
        trip_id: str, relationship: str | None, route_id: str | None = "stated"
    ) -> dict:
        skips = [
            with_schedule_relationship(call(*key, 0), "SKIPPED")
            for key in [(1, None), (1, None), (1, "A")]
        ]
        trip = with_schedule_relationship(
            {"trip_id": trip_id, "start_date": SERVICE_DATE, "route_id": route_id},
            relationship,
        )
        return {"trip_update": {"trip": trip, "stop_time_update": skips}}

    entities = [
        make_trip_update("t", "CANCELED"),
        make_trip_update("t", None),
        make_trip_update("u", "CANCELED"),
    ]
    entities += [
        make_trip_update("v", "ADDED"),
        make_trip_update("w", "UNSCHEDULED", None),
    ]
    snapshots = [make_snapshot(1, 0, *entities)]
    trips = lines(t="r", u="r")
    assert run("cancellations_and_skips", trip_snapshots=snapshots, trips=trips) == [
        ("r", 2, 1, 0, 0, 2),
        ("stated", 1, 0, 1, 0, 2),
        ("unknown", 1, 0, 0, 1, 2),
    ]


def test_segment_gain_does_not_span_calls_with_missing_delay(run):
    first = trip_entity("t", call(10, None, 0), call(20, None, 30), call(40, None, 99))
    second = trip_entity("u", call(1, None, 50), call(2, None, 0))
    assert run(
        "segment_delay_gain",
        trip_snapshots=[make_snapshot(1, 0, first, second)],
        stop_times=make_stop_times("t", "ABCD", step=10) + make_stop_times("u", "AB"),
    ) == [("A", "B", 2, -20, -10, 30)]


def test_prediction_horizon_buckets_include_their_lower_bound(run):
    predictions = [
        predicted(1, *args)
        for args in [(10, 119), (40, 120), (0, 299), (5, 1200), (9, -1)]
    ]
    final_snapshot = make_snapshot(
        2, 15, trip_entity("t", predicted(1, 99, 500), predicted(1, 30, 500))
    )
    snapshots = [make_snapshot(1, 0, trip_entity("t", *predictions)), final_snapshot]
    assert run("prediction_error_by_horizon", trip_snapshots=snapshots) == [
        ("f", 0, 1, -20, 20),
        ("f", 2, 2, -10, 20),
        ("f", 20, 1, -25, 25),
    ]


def make_frame_from_points(*points: tuple[float | None, str, str]) -> list[dict]:
    """Build a single-frame list with one stop per (delay, latitude, longitude) tuple."""
    indexed_points = enumerate(points)
    return [
        frame(
            1,
            *(
                message(str(i), delay, stop_lat=lat, stop_lon=lon)
                for i, (delay, lat, lon) in indexed_points
            ),
        )
    ]


def test_heat_grid_floors_coordinates_and_clamps_intensity(run):
    points = (
        (999, "0", "0.015625"),
        (None, "0.0156", " 0.03"),
        (-11, "-0.001", "0"),
        (5, "91", "0"),
    )
    assert run("heat_grid", delay_frames=make_frame_from_points(*points)) == [
        (-1, 0, 1, -10, -10, 0),
        (0, 1, 2, 1001, 1000, 1),
    ]


def test_heat_surface_sums_contributions_within_two_cell_radius(run):
    frames = make_frame_from_points(
        (899, "0", "0"), (1799, "0", "0.015625"), (-1, "5", "5")
    )
    cells = {row[:2]: row[2:] for row in run("heat_surface", delay_frames=frames)}
    assert set(cells) == {(y, x) for y in range(-2, 3) for x in range(-2, 7)}
    assert cells[-2, -2] == pytest.approx((1, 100, 0.1))
    assert cells[0, 2] == pytest.approx((2, 900, 0.9))
    assert cells[1, 4] == pytest.approx((1, 1200, 1))


def test_tile_pyramid_clamps_extreme_coordinates_to_edge_tiles(run):
    frames = make_frame_from_points(
        (1, "90", "180"), (None, "0", "0"), (4, "-0.01", "0.03")
    )
    assert [
        row
        for row in run("heat_tile_pyramid", delay_frames=frames)
        if row[0] in (6, 14)
    ] == [
        (6, 32, 32, 2, 6, 5),
        (6, 63, 0, 1, 2, 2),
        (14, 8192, 8192, 1, 1, 1),
        (14, 8193, 8192, 1, 5, 5),
        (14, 16383, 0, 1, 2, 2),
    ]


def test_delay_propagates_up_to_six_hops_from_the_nearest_source(run):
    delays = (
        message("A", 300),
        message("Z", 900),
        message("Y", 299.9),
        message("alone", 301),
    )
    stop_times = (
        make_stop_times("t", "YABCD")
        + make_stop_times("u", "DEFGH")
        + make_stop_times("v", "ZB")
    )
    frames = [frame(1, *delays)]
    assert run(
        "downstream_delay_reach", delay_frames=frames, stop_times=stop_times
    ) == [
        *((stop_id, hops, "A", 300) for hops, stop_id in enumerate("ABCDEFG")),
        ("Z", 0, "Z", 900),
        ("alone", 0, "alone", 301),
    ]


def test_sliding_window_is_end_exclusive_with_twenty_second_watermark(run):
    updates = [
        update("A", 0, "x"),
        update("A", 60, 10),
        update("A", 119, 30),
        update(None, 140),
    ]
    assert run("sliding_stop_delays_stream", stop_updates=updates) == [
        ("A", START_EPOCH_SECONDS - 240, START_EPOCH_SECONDS + 60, 1, None, None),
        ("A", START_EPOCH_SECONDS - 180, START_EPOCH_SECONDS + 120, 3, 20, 30),
    ]


def seen(lat: float, lon: float, seconds: int | None = None) -> dict:
    """Build a vehicle position entity for trip ``t``."""
    report = {
        "trip": {"trip_id": "t", "start_date": SERVICE_DATE},
        "timestamp": seconds and START_EPOCH_SECONDS + seconds,
    }
    position = {"latitude": lat, "longitude": lon}
    return {"vehicle": report | {"vehicle": {"id": "v"}, "position": position}}


def test_keeps_latest_valid_vehicle_position(run):
    snapshots = [
        make_snapshot(1, 99, seen(1, 1, 30)),
        make_snapshot(2, 30, seen(2, 2), seen(90, 0), seen(0, 0, 40), seen(91, 1, 40)),
        make_snapshot(3, 60, seen(4, 4, 29)),
        make_snapshot(4, None, seen(5, 5)),
    ]
    assert run("latest_vehicle_positions_stream", vehicle_snapshots=snapshots) == [
        ("f", "v", START_EPOCH_SECONDS + 30, 2, 90, 0, "t", None)
    ]


def test_position_on_loop_route_matches_the_call_nearest_in_time(run):
    near_lat, far_lat = 60.00044, 60.00046
    reports = [
        seen(far_lat, 10, 50),
        seen(near_lat, 10, 70),
        seen(60, 10, 70),
        seen(60, 10),
    ]
    assert run(
        "observed_vehicle_arrivals",
        *("stop_sequence", "observed_at", "delay_s", "n_sightings"),
        vehicle_snapshots=[
            make_snapshot(1, 360, *reports, seen(60, 10, 361), seen(0, 0, 300))
        ],
        stop_times=make_stop_times("t", "ABA", "0:01:00", "0:05:00", "0:11:00"),
        stops=[stop("A"), stop("A"), stop("B", stop_lat="0", stop_lon="0")],
    ) == [(1, START_EPOCH_SECONDS + 70, 10, 2), (3, START_EPOCH_SECONDS + 361, -299, 1)]


def test_vehicle_bunching_increases_wait_time(run):
    departures = {"t": ("0:00:00", 0), "u": ("0:10:00", 600), "v": ("0:20:00", 0)}
    departures["unreported"] = ("0:30:00", None)
    entities = [
        trip_entity(trip_id, make_departure_update(1, delay))
        for trip_id, (_, delay) in departures.items()
    ]
    assert run(
        "excess_wait_times",
        trip_snapshots=[make_snapshot(1, 0, *entities)],
        stop_times=[
            make_stop_times(trip_id, "A", time)[0]
            for trip_id, (time, _) in departures.items()
        ],
        trips=lines(**dict.fromkeys(departures, "r")),
    ) == [("r", -1, "A", SERVICE_DATE, 3, 300, 600, 300, 1200)]


def test_connection_requires_two_minutes_of_scheduled_and_actual_transfer_time(run):
    departures = {
        "soon": ("0:01:59", 99),
        "made": ("0:02:00", 60),
        "missed": ("0:02:00", 59),
    }
    departures |= {
        "last": ("0:15:00", -721),
        "late": ("0:15:01", 0),
        "own": ("0:05:00", -300),
    }
    entities = [
        trip_entity(trip_id, make_departure_update(1, delay))
        for trip_id, (_, delay) in departures.items()
    ]
    stop_times = [
        make_stop_times(trip_id, "B", time)[0]
        for trip_id, (time, _) in departures.items()
    ]
    assert run(
        "missed_connections",
        trip_snapshots=[
            make_snapshot(1, 0, trip_entity("t", call(1, None, 60)), *entities)
        ],
        stop_times=stop_times + make_stop_times("t", "A", "0:00:00"),
        trips=lines(**dict.fromkeys(departures, "other") | {"t": "r", "own": "r"}),
        stops=[stop("B", parent_station="A")],
    ) == [("t", SERVICE_DATE, 1, "A", 60, 3, 2)]
