"""Streaming job tests on synthetic data: restarts, failures, and late or duplicate input."""

import json
import os
import time
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stoplag.operators.joins import BROADCAST_THRESHOLD_KEY
from stoplag.schemas import TABLES
from stoplag.sources.result_messages import decode_result_messages
from stoplag.sources.stops_csv import write_stops_csv
from stoplag.sources.storage import SharedPath
from stoplag.sources.topics import TextFileTopic, RecordFileTopic, read_file_stream
from stoplag.sources.versioned import LayeredTable, VersionedTable
from stoplag.streaming import (
    archive,
    current,
    dashboard,
    differential,
    processor,
    producer,
    vehicle_delays,
    windows,
)
from stoplag.streaming.runtime import StreamRun, run_append_job
from tests.builders import (
    START_EPOCH_SECONDS,
    at,
    call,
    frame,
    land,
    message,
    make_snapshot,
    table,
    topic_record,
    trip_entity,
    update,
    write_tables,
)
from tests.support import to_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a source table and return a streaming DataFrame over it."""

    def append_rows(name: str, *rows: dict):
        return read_file_stream(spark, land(tmp_path / name, name, *rows), TABLES[name])

    return append_rows


@pytest.fixture
def appended(spark, deliver, folder):
    """Run an append job on new input rows and return its cumulative output."""

    def run(transform, *rows: dict, name: str = "stop_updates") -> list[tuple]:
        results_df = transform(deliver(name, *rows))
        run_append_job(results_df, folder("results"), state=folder("state"))
        return to_sorted_rows(
            spark.read.schema(results_df.schema).parquet(folder("results"))
        )

    return run


@pytest.fixture
def crash_after_write(monkeypatch):
    """Inject a one-time failure right after a successful write to a versioned table."""

    def inject_failure(skip_writes: int = 0) -> None:
        countdown = iter(range(skip_writes, -1, -1))

        def write_then_fail(target_table, write, *args, **kwargs):
            version = write(target_table, *args, **kwargs)
            if next(countdown, None) == 0:
                raise OSError("power cut")
            return version

        for cls, name in ((VersionedTable, "write"), (LayeredTable, "merge")):
            monkeypatch.setattr(
                cls, name, partialmethod(write_then_fail, getattr(cls, name))
            )

    return inject_failure


def test_producer_publishes_each_update_once_across_restarts(spark, deliver, folder):
    def make_poll(poll_id, stop_id):
        entity = trip_entity("t", call(1, stop_id, 0))
        feed = {"header": {"timestamp": str(START_EPOCH_SECONDS)}, "entity": [entity]}
        return {"poll_id": poll_id, "body_json": json.dumps(feed)}

    sink = RecordFileTopic(folder("topics/trip-updates"))
    rejected_counts = []
    settings = {"state": folder("state"), "encoding": "json", "interval": None}
    for polls in (
        [make_poll(1, "A"), {"poll_id": 2, "body_json": "{"}],
        [],
        [make_poll(3, "B")],
    ):
        counts = producer.run_producer(
            deliver("feed_polls", *polls), folder("topics"), **settings
        )
        rejected_counts.append(counts["rejected"])

    assert to_sorted_rows(sink.read(spark)) == [
        (START_EPOCH_SECONDS, '{"stopSequence":1,"arrival":{"delay":0},"stopId":"A"}'),
        (START_EPOCH_SECONDS, '{"stopSequence":1,"arrival":{"delay":0},"stopId":"B"}'),
    ]
    assert rejected_counts == [1, 0, 0]
    quarantined_df = spark.read.parquet(folder("state/rejected"))
    assert to_sorted_rows(quarantined_df, "poll_id", "reason", "body_json") == [
        (2, "not_json_object", "{")
    ]


def test_processor_emits_a_window_once_when_it_closes(spark, deliver, folder):
    stops = write_stops_csv(table(spark, "stops", [{"stop_id": "A"}]), folder("stops"))
    sink = TextFileTopic(folder("out"))

    def run(*records):
        stream = deliver("update_messages", *records)
        counts = processor.run_processor(stream, stops, sink, state=folder("state"))
        results_df = decode_result_messages(sink.read(spark))
        return to_sorted_rows(results_df, "window_start", "avg_arrival_delay"), dict(
            +counts
        )

    assert run(topic_record("A", 5, 10), topic_record("A", 49.999, 1)) == ([], {})
    out_of_order = topic_record("A", 29, 21)
    malformed = topic_record("A", 900, payload="{")
    assert run(out_of_order, malformed) == ([], {"rejected": 1})
    assert run(topic_record(None, 50)) == ([(START_EPOCH_SECONDS, 15.5)], {})
    assert run(topic_record("A", 6, 99), topic_record("unknown", 80)) == (
        [(START_EPOCH_SECONDS, 15.5), (START_EPOCH_SECONDS + 30, 1.0)],
        {"late_drops": 1},
    )
    quarantined_df = spark.read.parquet(folder("state/rejected"))
    assert to_sorted_rows(quarantined_df, "reason", "payload") == [("malformed", "{")]


def test_skewed_stops_join_emits_one_result_per_matching_row(
    spark, tmp_path, configure
):
    configure({BROADCAST_THRESHOLD_KEY: "1"})
    stops = [{"stop_id": "A", "stop_name": f"{i % 2}"} for i in range(3000)]
    stops.append({"stop_id": "B", "stop_name": "Berg"})
    records = [topic_record("A", 0, 7), topic_record("B", 0, 9), topic_record(None, 50)]
    data_dir = write_tables(tmp_path, update_messages=records, stops=stops)
    grouped = processor.stop_delays_stream(spark, data_dir).groupBy(
        "stop_name", "avg_arrival_delay"
    )
    assert to_sorted_rows(grouped.count()) == [
        ("0", 7, 1500),
        ("1", 7, 1500),
        ("Berg", 9, 1),
    ]


def test_hourly_runs_report_late_drop_counts(spark, tmp_path, folder):
    late_updates = [
        update("A", second, 99, received_at=at(3600)) for second in (1, 1, 29.9, 30)
    ]
    updates = [update("A", 0, 10), update("A", 50), *late_updates]
    data_dir = write_tables(
        tmp_path / "data", stop_updates=updates, stops=[{"stop_id": "A"}]
    )
    results_df = processor.stop_delays_restart_stream(spark, data_dir, folder("out"))
    assert to_sorted_rows(results_df, "n_updates", "avg_arrival_delay") == [(1, 10.0)]
    late_drops_df = spark.read.json(folder("out/late_drops"))
    assert to_sorted_rows(late_drops_df, "received_from", "late_drops") == [
        (START_EPOCH_SECONDS, 0),
        (START_EPOCH_SECONDS + 3600, 3),
    ]


def test_query_failure_stops_all_queries_in_the_run(spark, deliver, folder):
    stream = deliver("stop_updates", update("A", 0))
    with pytest.raises(StreamingQueryException, match="broken"):
        with StreamRun(spark, folder("state"), interval="1 second") as run:
            run.append(
                "failing",
                stream.select(F.raise_error("broken").cast("int")),
                folder("a"),
            )
            run.append("healthy", stream, folder("b"))
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("precedence", "shown"),
    [("latest-frame", {"A": None, "B": 3}), ("latest-window", {"A": 2, "B": 3})],
)
def test_board_ignores_arrival_order_and_duplicates(
    spark, deliver, folder, precedence, shown
):
    older = frame(1, message("A", 1, 30), message("A", 2, 60), message("B", 3))
    newer = frame(2, message("A", None, 0), message("A", 5, 60))
    for frames in ([newer], [older, frame(3, message("B", 9), "{")], [older]):
        stream = deliver("delay_frames", *frames)
        dashboard.run_board(
            stream, folder("board"), state=folder("state"), precedence=precedence
        )
    board_df = VersionedTable(spark, folder("board")).read()
    assert dict(to_sorted_rows(board_df, "stop_id", "avg_arrival_delay")) == shown
    assert to_sorted_rows(spark.read.parquet(folder("state/rejected")), "frame_id") == [
        (3,)
    ]


def test_board_consumes_result_topic_and_ignores_malformed_or_stale_batches(
    spark, tmp_path, folder
):
    newer = [message("A", 2, 30, stop_name=name) for name in (None, "Berg", "Ask")]
    batches = [
        map(json.dumps, newer),
        ['{"stopId":"A"'],
        [json.dumps(message("A", 1, 0))],
    ]
    (tmp_path / "topic").mkdir()
    for i, lines in enumerate(batches):
        (tmp_path / "topic" / str(i)).write_text("\n".join(lines))
        stream = TextFileTopic(folder("topic")).follow(spark)
        dashboard.run_board(stream, folder("board"), state=folder("state"))
    board_table = VersionedTable(spark, folder("board"))
    assert to_sorted_rows(board_table.read(), "stop_name", "avg_arrival_delay") == [
        ("Ask", 2)
    ]
    assert board_table.version() == 2
    assert to_sorted_rows(spark.read.parquet(folder("state/rejected"))) == [
        ('{"stopId":"A"', "malformed")
    ]


def test_dashboard_views_stay_consistent_after_a_crash(
    spark, deliver, folder, crash_after_write
):
    def run(*frames):
        stream = deliver("delay_frames", *frames)
        dashboard.run_dashboard(stream, folder("out"), state=folder("state"))

    def count_stops_per_view():
        views = dashboard.Dashboard(spark, folder("out")).read()
        return [
            views.pop("summary").first().n_stops,
            *(view.count() for view in views.values()),
        ]

    run(frame(1, message("A")))
    crash_after_write(skip_writes=1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run(frame(2, message("B")))
    assert count_stops_per_view() == [1, 1, 1, 1]
    run()
    assert count_stops_per_view() == [2, 2, 2, 2]


def test_call_table_batch_replay_is_idempotent(
    spark, deliver, folder, crash_after_write
):
    def run(*snapshots):
        stream = deliver("trip_snapshots", *snapshots)
        current.run_call_table(stream, folder("calls"), state=folder("state"))

    run(make_snapshot(1, 60, trip_entity("t", call(1, "A", None))))
    crash_after_write()
    with pytest.raises(StreamingQueryException, match="power cut"):
        run(make_snapshot(2, 0, trip_entity("t", call(1, "A", 30))))
    run()
    calls_df = current.read_call_table(spark, folder("calls"))
    columns = ("arrival_delay", "first_seen", "last_seen", "n_reports")
    assert to_sorted_rows(calls_df, *columns) == [
        (None, START_EPOCH_SECONDS, START_EPOCH_SECONDS + 60, 2)
    ]


def test_job_with_new_checkpoint_is_not_treated_as_a_replay(spark, tmp_path, folder):
    for i in (1, 2):
        snapshot = make_snapshot(i, 0, trip_entity("t", call(i, "A", 0)))
        source_path = land(tmp_path / f"source-{i}", "trip_snapshots", snapshot)
        stream = read_file_stream(spark, source_path, TABLES["trip_snapshots"])
        current.run_call_table(stream, folder("calls"), state=folder(f"state-{i}"))
    assert current.read_call_table(spark, folder("calls")).count() == 2


def test_late_snapshots_do_not_restore_deleted_alerts(spark, deliver, folder):
    def run(*snapshots):
        stream = deliver("alert_snapshots", *snapshots)
        current.run_alert_table(stream, folder("alerts"), state=folder("state"))
        alerts_df = current.read_alert_table(spark, folder("alerts"))
        return [alert_id for (alert_id,) in to_sorted_rows(alerts_df, "alert_id")]

    def make_alert(alert_id, deleted=False):
        return {"id": alert_id, "is_deleted": deleted, "alert": {}}

    def make_differential(snapshot_id, seconds, *entities):
        return make_snapshot(snapshot_id, seconds, *entities, mode="DIFFERENTIAL")

    assert run(
        make_snapshot(1, 10, make_alert("a", True)),
        make_differential(2, 30, make_alert("b", True)),
    ) == ["a"]
    assert run(
        make_differential(3, 20, make_alert("b"), make_alert("c")),
        make_differential(4, 5, make_alert("d")),
    ) == ["a", "c"]
    assert run(make_snapshot(5, 15)) == ["c"]


def test_archive_deduplicates_records_regardless_of_lateness(spark, deliver, folder):
    first = topic_record("A", 0, msg_offset=1)
    same_payload = topic_record("A", 0, msg_offset=2)
    next_week = topic_record("A", 7 * 86_400, msg_offset=3, payload=None)
    for records in ([first, first], [next_week], [first, same_payload]):
        stream = deliver("update_messages", *records)
        archive.run_archiver(stream, folder("archive"), state=folder("state"))
    archive.run_archiver(stream, folder("archive"), state=folder("lost-state"))

    archived_rows = to_sorted_rows(
        archive.read_archive(spark, folder("archive")), "msg_offset", "payload"
    )
    assert archived_rows == [
        (1, first["payload"]),
        (2, same_payload["payload"]),
        (3, None),
    ]
    partition_dirs = Path(folder("archive")).glob("date=*/hour=*")
    assert sorted(f"{path.parent.name}/{path.name}" for path in partition_dirs) == [
        "date=2024-01-01/hour=0",
        "date=2024-01-08/hour=0",
    ]


def test_archiver_fails_on_records_without_offsets(deliver, folder):
    stream = deliver(
        "update_messages",
        *(topic_record(stop_id, 0, msg_offset=None) for stop_id in "AB"),
    )
    with pytest.raises(StreamingQueryException, match="without offsets"):
        archive.run_archiver(stream, folder("archive"), state=folder("state"))


def test_snapshot_deduplication_keeps_first_poll_across_restarts(appended):
    def make_poll(snapshot_id, seconds, delay, feed="f"):
        return make_snapshot(
            snapshot_id, seconds, trip_entity("t", call(1, "A", delay)), feed=feed
        )

    def run(*snapshots):
        return appended(windows.deduplicated_delays, *snapshots, name="trip_snapshots")

    assert run(make_poll(2, 0, 999), make_poll(3, 0, 30, feed="other")) == []
    assert run(make_poll(1, 0, 10), make_snapshot(4, 50)) == [
        ("A", START_EPOCH_SECONDS, 2, 20.0)
    ]
    assert run(make_poll(5, 0, 999), make_snapshot(6, 500)) == [
        ("A", START_EPOCH_SECONDS, 2, 20.0)
    ]


def test_episode_survives_restarts_and_ends_when_the_next_window_closes(appended):
    assert (
        appended(windows.delay_episodes, update("A", 0, 300), update("B", 0, 900)) == []
    )
    assert (
        appended(windows.delay_episodes, update("A", 59, 400), update(None, 109.999))
        == []
    )
    assert (
        appended(windows.delay_episodes, update("A", 60, 350), update(None, 139.999))
        == []
    )
    assert appended(windows.delay_episodes, update(None, 140)) == [
        ("A", START_EPOCH_SECONDS, START_EPOCH_SECONDS + 90, 3, 400)
    ]


def test_inactivity_is_detected_without_a_new_update_for_the_stop(appended):
    assert appended(windows.silence_notices, update("A", 0), update(None, 620)) == []
    assert appended(windows.silence_notices, update("A", 600), update(None, 1220)) == []
    notice = (
        "A",
        START_EPOCH_SECONDS,
        START_EPOCH_SECONDS + 600,
        START_EPOCH_SECONDS + 1200,
        2,
    )
    assert appended(windows.silence_notices, update(None, 1220.001)) == [notice]


def test_session_splits_when_gap_is_exceeded_by_one_microsecond(appended):
    updates = [update("A", 0), update("A", 600.000001), update(None, 5000)]
    assert len(appended(windows.silence_notices, *updates)) == 2


def test_hourly_rollup_is_emitted_after_the_window_closes(appended):
    updates = [
        update("A", 0, 10),
        update("A", 1, 20),
        update("A", 3599, 60),
        update("A", 3619),
    ]
    assert appended(windows.hourly_rollup, *updates) == []
    assert appended(windows.hourly_rollup, update(None, 3620)) == [
        ("A", START_EPOCH_SECONDS, 2, 37.5, 60, 30)
    ]


def test_newer_trip_delay_updates_previously_joined_vehicle_report(
    spark, deliver, folder, crash_after_write
):
    def run(vehicles, trips):
        streams = deliver("vehicle_snapshots", *vehicles), deliver(
            "trip_snapshots", *trips
        )
        vehicle_delays.run_vehicle_delays(
            *streams, folder("out"), state=folder("state")
        )
        joined_df = vehicle_delays.read_vehicle_delays(spark, folder("out"))
        return to_sorted_rows(joined_df, "snapshot_id", "delay_s", "age_s")

    report = {"vehicle": {"trip": {"trip_id": "t", "start_date": "20240101"}}}
    reports = [make_snapshot(1, 60, report), make_snapshot(2, 61, report)]
    assert run(reports, [make_snapshot(1, 0, trip_entity("t", delay=5))]) == [
        (1, 5, 60)
    ]
    crash_after_write()
    with pytest.raises(StreamingQueryException, match="power cut"):
        run([], [make_snapshot(2, 55, trip_entity("t", delay=7))])
    assert run([], []) == [(1, 7, 5), (2, 7, 6)]


def test_late_trip_delay_joins_across_quarter_hour_boundary(spark, deliver, folder):
    report = {"vehicle": {"trip": {"trip_id": "t", "start_date": "20240101"}}}
    reports = [
        make_snapshot(i, second, report) for i, second in enumerate([898, 959, 960])
    ]
    delays = [
        make_snapshot(1, 899, trip_entity("t", delay=1), trip_entity("t", delay=2))
    ]
    next_day = make_snapshot(9, 86_400, trip_entity("t", delay=9))
    for vehicles, trips in ((reports, [next_day]), ([], delays)):
        streams = deliver("vehicle_snapshots", *vehicles), deliver(
            "trip_snapshots", *trips
        )
        vehicle_delays.run_vehicle_delays(
            *streams, folder("out"), state=folder("state")
        )
    joined_df = vehicle_delays.read_vehicle_delays(spark, folder("out"))
    assert to_sorted_rows(joined_df, "snapshot_id", "delay_s", "age_s") == [(1, 2, 60)]
    assert LayeredTable(spark, folder("out")).read().count() == 1


def test_file_sources_read_files_with_month_old_modification_times(
    spark, tmp_path, deliver, folder
):
    (tmp_path / "results").mkdir()
    for i, age_days in enumerate([0, 30]):
        existing_files = set(tmp_path.glob("*/*"))
        update_stream = deliver("update_messages", topic_record("A", 0, msg_offset=i))
        (tmp_path / "results" / str(i)).write_text(json.dumps(message(str(i))))
        for file in set(tmp_path.glob("*/*")) - existing_files:
            os.utime(file, (0, time.time() - age_days * 86_400))
        archive.run_archiver(update_stream, folder("archive"), state=folder("archiver"))
        result_stream = TextFileTopic(folder("results")).follow(spark)
        dashboard.run_board(result_stream, folder("board"), state=folder("consumer"))
    assert archive.read_archive(spark, folder("archive")).count() == 2
    assert VersionedTable(spark, folder("board")).read().count() == 2


def test_archive_lookup_pushes_down_batch_offset_range(spark, folder, capsys):
    records = [topic_record("A", 0, msg_offset=offset) for offset in range(10)]
    archive.append_to_archive(
        table(spark, "update_messages", records), folder("archive")
    )
    batch_df = archive.read_archive(spark, folder("archive")).filter(
        "msg_offset IN (7, 8)"
    )
    overlapping_df = archive.read_overlapping_records(
        batch_df, SharedPath(spark, folder("archive"))
    )
    overlapping_df.explain("formatted")
    assert "GreaterThanOrEqual(msg_offset,7)" in capsys.readouterr().out
    assert overlapping_df.count() == 2


def test_upserting_one_call_writes_one_row(spark, deliver, folder):
    for i, n_calls in enumerate([500, 1]):
        entity = trip_entity(
            "t", *(call(sequence, "A", i) for sequence in range(n_calls))
        )
        stream = deliver("trip_snapshots", make_snapshot(i, i, entity))
        current.run_call_table(stream, folder("calls"), state=folder("state"))
    assert spark.read.parquet(folder("calls/data/*")).count() == 501
    calls_df = current.read_call_table(spark, folder("calls"))
    assert to_sorted_rows(calls_df.groupBy("arrival_delay", "n_reports").count()) == [
        (0, 1, 499),
        (1, 2, 1),
    ]


def test_changing_max_intensity_rerenders_heatmap_without_new_frames(
    spark, deliver, folder
):
    def run(max_intensity, *frames):
        settings = {"max_intensity": max_intensity, "images": folder("images")}
        stream = deliver("delay_frames", *frames)
        dashboard.run_dashboard(
            stream, folder("out"), state=folder("state"), **settings
        )
        points_df = dashboard.Dashboard(spark, folder("out")).read()["heat_points"]
        tiles_df = VersionedTable(spark, folder("images")).read().filter("zoom = 6")
        return to_sorted_rows(points_df, "intensity"), to_sorted_rows(
            tiles_df, "tile_x", "tile_y", "n_saturated"
        )

    assert run(1000, frame(1, message("A", 99))) == ([(0.1,)], [(33, 18, 0)])
    assert run(100) == ([(1,)], [(33, 18, 1)])
    assert run(100, frame(2, message("A", -1))) == ([(0,)], [])


def test_changes_are_appended_once_across_restarts(
    spark, deliver, folder, crash_after_write
):
    def run(*snapshots):
        stream = deliver("trip_snapshots", *snapshots)
        return +differential.run_differential_feed(
            stream, folder("out"), state=folder("state")
        )

    trip_a = trip_entity("a")
    trip_b = trip_entity("b")
    updated_b = trip_entity("b", call(1, "A", 5))
    a_with_timestamp = {
        "id": "a",
        "trip_update": trip_a["trip_update"] | {"timestamp": 1},
    }
    a_with_timestamp["trip_update"]["stop_time_update"] = None
    run(
        make_snapshot(1, 0, trip_a, updated_b, trip_b),
        make_snapshot(2, 0, trip_a, feed="other"),
    )
    crash_after_write()
    with pytest.raises(StreamingQueryException, match="power cut"):
        run(
            make_snapshot(3, 15, a_with_timestamp, updated_b),
            make_snapshot(4, 15, trip_a, updated_b),
            make_snapshot(5, None),
        )
    assert run(make_snapshot(6, 30, trip_a), make_snapshot(7, 14)) == {"superseded": 1}

    messages_df = differential.read_change_messages(spark, folder("out"))
    assert set(to_sorted_rows(messages_df.select("header.incrementality"))) == {
        ("DIFFERENTIAL",)
    }
    assert to_sorted_rows(
        messages_df.select("snapshot_id", F.inline("changes")).drop("trip_id")
    ) == [
        (1, "a", "insert", 0),
        (1, "b", "insert", 0),
        (2, "a", "insert", 0),
        (3, "b", "update", 1),
        (6, "b", "delete", 1),
    ]
    latest_entities_df = messages_df.filter("snapshot_id = 6").select(
        F.inline("entity")
    )
    assert to_sorted_rows(latest_entities_df, "id", "is_deleted", "trip_update") == [
        ("b", True, None)
    ]


def test_open_windows_use_updated_stops_file_after_restart(
    spark, tmp_path, deliver, folder
):
    sink = TextFileTopic(folder("out"))
    empty_fields = "," * 9

    def run(stops_text, *seconds):
        (tmp_path / "stops.txt").write_text(stops_text)
        stream = deliver(
            "update_messages", *(topic_record("A", second) for second in seconds)
        )
        return +processor.run_processor(
            stream, folder("stops.txt"), sink, state=folder("state")
        )

    assert run(f"A,Old{empty_fields}", 0, 50) == {}
    assert run(f'B,"Open{empty_fields}\nA,New{empty_fields}', 80) == {"stop_lines": 1}
    rows = to_sorted_rows(
        decode_result_messages(sink.read(spark)), "window_start", "stop_name"
    )
    assert rows == [(START_EPOCH_SECONDS, "Old"), (START_EPOCH_SECONDS + 30, "New")]
    quarantined_df = spark.read.parquet(folder("state/rejected-stop_lines"))
    assert to_sorted_rows(quarantined_df, "reason") == [("malformed",)]
