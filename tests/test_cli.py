"""End-to-end tests of CLI commands, chained as an operator would. Feed responses are synthetic."""

from pathlib import Path

import pytest

from stoplag import catalog, cli
from stoplag.schemas import STOPS
from stoplag.sources.topics import RecordFileTopic
from stoplag.sources.versioned import VersionedTable
from stoplag.streaming import current, differential, vehicle_delays
from stoplag.streaming.dashboard import Dashboard
from tests.builders import (
    START_EPOCH_SECONDS,
    call,
    frame,
    land,
    message,
    make_snapshot,
    topic_record,
    trip_entity,
)
from tests.encoders import snapshots_to_polls
from tests.support import to_sorted_rows

REPORT = {
    "trip": {"trip_id": "t", "start_date": "20240101"},
    "vehicle": {"id": "v"},
    "position": {"latitude": 60.0, "longitude": 10.0},
}
TRIPS = [
    make_snapshot(
        1, 0, trip_entity("t", call(1, "A", 300), call(2, "B", 10), delay=300)
    ),
    make_snapshot(2, 15, trip_entity("t", call(1, "A", 420), delay=420)),
    make_snapshot(3, 80, trip_entity("t", call(2, "B", 0))),
]


@pytest.fixture
def stoplag(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    header = ",".join(STOPS.fieldNames())
    lines = [header, 'A,"Ask, North",60.0,10.0,,0,,,,3,', "B,Berg,60.1,10.1,,0,,,,4,"]
    (tmp_path / "stops.txt").write_text("\n".join(lines))
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def respond(tmp_path):
    """Return a helper that writes one response file per snapshot to a landing directory."""

    def write_responses(
        landing_dir: str, snapshots: list[dict], encoding: str = "protobuf"
    ) -> None:
        (tmp_path / landing_dir / "north").mkdir(parents=True, exist_ok=True)
        for poll in snapshots_to_polls(snapshots, encoding):
            body = poll.get("body_protobuf") or poll["body_json"].encode()
            (tmp_path / landing_dir / "north" / str(poll["poll_id"])).write_bytes(body)

    return write_responses


def test_produce_process_and_dashboard_run_end_to_end(stoplag, respond, capsys):
    for snapshots in (TRIPS[:1], TRIPS[1:]):
        respond("landing", snapshots)
        stoplag("produce --source @landing --sink @topics --state @producer --once")
        stoplag(
            "process --source @topics/trip-updates --stops @stops.txt --sink @topics/delays"
            " --state @processor --once"
        )
        stoplag(
            "dashboard --source @topics/delays --output @shown --state @consumer --once"
        )
    stoplag("show --dashboard @shown")
    lines = capsys.readouterr().out.splitlines()
    cells = [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines]
    assert ["1", "A", "Ask, North", "360.0", "6 minutes", "Bus"] in cells
    assert ["2", "B", "Berg", "10.0", "a few seconds", "Ferry"] in cells


def test_chain_runs_full_pipeline_in_one_command(spark, stoplag, respond, folder):
    respond("landing", TRIPS, "json")
    Path(folder("landing/north/error")).write_text("<html>Try later</html>")
    stoplag(
        "chain --source @landing --encoding json --stops @stops.txt --output @out"
        " --max-intensity 100 --quarantine @rejected --state @state --once"
    )
    points_df = Dashboard(spark, folder("out/dashboard")).read()["heat_points"]
    assert to_sorted_rows(points_df, "stop_id", "weight", "intensity") == [
        ("A", 361, 1),
        ("B", 11, 0.11),
    ]
    stoplag("draw --board @out/dashboard/board --images @images --max-intensity 10")
    tiles_df = VersionedTable(spark, folder("images")).read().filter("zoom = 6")
    assert to_sorted_rows(tiles_df, "n_points", "n_saturated", "peak_intensity") == [
        (2, 2, 1)
    ]
    rejected_df = spark.read.parquet(folder("rejected"))
    assert to_sorted_rows(rejected_df, "feed_name", "reason") == [
        ("north", "not_json_object")
    ]


def test_feed_option_selects_source_and_topic(spark, stoplag, respond, folder):
    respond("landing", [make_snapshot(1, 20, {"vehicle": REPORT})])
    stoplag(
        "produce --feed vehicle-positions --source @landing --sink @topics --state @s --once"
    )
    ((ts, payload),) = to_sorted_rows(
        RecordFileTopic(folder("topics/vehicle-positions")).read(spark)
    )
    assert ts == START_EPOCH_SECONDS + 20
    assert payload.startswith(
        '{"trip":{"tripId":"t","startDate":"20240101"},"vehicle":{"id":"v"}'
    )


def test_snapshot_commands_consume_decoded_feeds(spark, stoplag, respond, folder):
    feeds = {
        "trip-updates": TRIPS,
        "vehicle-positions": [make_snapshot(1, 20, {"vehicle": REPORT})],
        "alerts": [make_snapshot(1, 0, {"id": "a", "alert": {"cause": "STRIKE"}})],
    }
    for feed, snapshots in feeds.items():
        respond(f"in/{feed}", snapshots)
        path_args = f"--source @in/{feed} --output @{feed} --state @decoder/{feed}"
        stoplag(f"decode --feed {feed} {path_args} --once")

    stoplag("track alerts --source @alerts --output @current --state @tracker --once")
    alerts_df = current.read_alert_table(spark, folder("current"))
    assert to_sorted_rows(alerts_df, "feed_name", "alert_id", "cause") == [
        ("north", "a", "STRIKE")
    ]

    source_args = "--vehicles @vehicle-positions --trips @trip-updates"
    stoplag(f"join {source_args} --output @joined --state @joiner --once")
    joined_df = vehicle_delays.read_vehicle_delays(spark, folder("joined"))
    assert to_sorted_rows(joined_df, "vehicle_id", "delay_s", "age_s") == [
        ("v", 420, 5)
    ]

    stoplag("changes --source @trip-updates --output @changes --state @differ --once")
    assert differential.read_change_messages(spark, folder("changes")).count() == 3

    stoplag(
        "deduplicate --source @trip-updates --output @averages --state @averager --once"
    )
    averages_df = spark.read.parquet(folder("averages"))
    assert to_sorted_rows(averages_df, "stop_id", "avg_arrival_delay") == [
        ("A", 360),
        ("B", 10),
    ]


def test_live_metrics_archive_and_backfill_consume_update_topic(
    spark, stoplag, tmp_path, folder
):
    first = topic_record("A", 0, 60, msg_offset=1)
    last = topic_record("A", 900, 5, msg_offset=2)
    land(tmp_path / "topic", "update_messages", first, first, last)
    land(tmp_path / "stops", "stops", {"stop_id": "A"})

    stoplag("watch silence --source @topic --output @notices --state @watcher --once")
    assert to_sorted_rows(spark.read.parquet(folder("notices")), "silent_at") == [
        (START_EPOCH_SECONDS + 600,)
    ]

    stoplag(
        "timeline --source @topic --stops @stops.txt --output @grids --state @mapper --once"
    )
    assert to_sorted_rows(spark.read.parquet(folder("grids"))) == [
        (START_EPOCH_SECONDS, 3840, 640, 1, 61)
    ]

    stoplag("archive --source @topic --output @archive --state @archiver --once")
    stoplag("backfill --updates @archive --stops @stops --output @delays")
    assert to_sorted_rows(
        spark.read.parquet(folder("delays")), "avg_arrival_delay"
    ) == [(5,), (60,)]


def test_board_from_frames(spark, stoplag, tmp_path, folder):
    frames = frame(1, message("A", 1, seconds=30)), frame(2, message("A", 2, seconds=0))
    land(tmp_path / "in", "delay_frames", *frames)
    stoplag(
        "board --frames --source @in --precedence latest-window --board @b --state @s --once"
    )
    assert to_sorted_rows(
        VersionedTable(spark, folder("b")).read(), "avg_arrival_delay"
    ) == [(1,)]


@pytest.mark.parametrize("job", ["board_summary", "heat_points"])
def test_catalog_job_runs_by_name_and_writes_output(
    spark, stoplag, awkward, folder, job
):
    stoplag(f"run {job} --data {awkward} --output @out")
    assert to_sorted_rows(spark.read.parquet(folder("out"))) == to_sorted_rows(
        catalog.JOBS[job](spark, awkward)
    )


def test_cli_and_docs_list_every_job_with_summary(capsys):
    cli.main(["jobs"])
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for listing in (capsys.readouterr().out, docs_text):
        for name, job in catalog.JOBS.items():
            assert name in listing
            assert catalog.get_job_summary(job) in listing


def test_invalid_max_intensity_fails_fast(stoplag, capsys):
    with pytest.raises(SystemExit):
        stoplag(
            "dashboard --source @in --output @out --state @state --max-intensity 15"
        )
    assert "multiple of 10" in capsys.readouterr().err
