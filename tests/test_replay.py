"""Replays of recorded tables: any batch size, interruptions, and a cluster's state store."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from stoplag import session
from stoplag.operators import joins
from stoplag.sources.versioned import VersionedTable
from stoplag.streaming import (
    chain,
    chain_sql,
    dashboard,
    processor,
    processor_sql,
    windows,
)
from stoplag.streaming.replay import BATCH_BYTES_KEY, Delivery, Replay
from stoplag.streaming.runtime import StreamRun
from stoplag.streaming.windows_sql import DELAY_EPISODES, SLIDING_STOP_DELAYS
from tests.awkward import EdgeCaseTables
from tests.builders import (
    call,
    make_snapshot,
    topic_record,
    trip_entity,
    update,
    write_tables,
)
from tests.encoders import snapshots_to_polls
from tests.support import assert_same_rows, to_sorted_rows, run_sql, list_table_files


def make_batch_bytes_conf(deliveries: int, data_dir: str, name: str) -> dict[str, str]:
    size = sum(file.stat().st_size for file in list_table_files(data_dir, name))
    return {BATCH_BYTES_KEY: str(size // deliveries + 1)}


def test_a_table_that_fits_one_batch_is_not_copied(spark, awkward, folder):
    windows.silent_stops_stream(spark, awkward, folder("out"))
    assert sorted(child.name for child in Path(folder("out")).iterdir()) == [
        "results",
        "state",
    ]


def test_deliveries_are_consecutive_and_about_equal(spark, recorded, folder, configure):
    configure(make_batch_bytes_conf(6, recorded, "stop_updates"))
    deliveries = Replay(spark, recorded, folder("out"), "test").in_order(
        "stop_updates", "ts"
    )
    times = [
        to_sorted_rows(spark.read.parquet(each.waiting.path), "ts")
        for each in deliveries.due
    ]
    assert sum(times, []) == to_sorted_rows(
        run_sql(recorded, "SELECT ts FROM stop_updates")
    )
    assert all(earlier[-1] < later[0] for earlier, later in zip(times, times[1:]))
    assert len(times) == 6
    assert max(map(len, times)) < 1.3 * min(map(len, times))


def test_an_interrupted_replay_continues(
    spark, awkward, folder, configure, monkeypatch
):
    configure(make_batch_bytes_conf(3, awkward, "stop_updates"))
    land = Delivery.land

    def land_only_the_first(delivery: Delivery) -> None:
        if delivery.number > 0:
            raise OSError("power cut")
        land(delivery)

    with monkeypatch.context() as patched:
        patched.setattr(Delivery, "land", land_only_the_first)
        with pytest.raises(OSError, match="power cut"):
            windows.sliding_stop_delays_stream(spark, awkward, folder("out"))
    resumed = windows.sliding_stop_delays_stream(spark, awkward, folder("out"))
    assert_same_rows(resumed, run_sql(awkward, SLIDING_STOP_DELAYS))


def test_a_finished_replay_adds_nothing_whatever_the_batch_size(
    spark, awkward, folder, configure
):
    processor.stop_delays_stream(spark, awkward, folder("out"))
    configure(make_batch_bytes_conf(3, awkward, "update_messages"))
    again = processor.stop_delays_stream(spark, awkward, folder("out"))
    assert_same_rows(again, run_sql(awkward, processor_sql.CLOSED_STOP_DELAYS))


def test_streams_run_with_the_settings_for_a_cluster(
    spark, awkward, folder, configure, monkeypatch
):
    configure(make_batch_bytes_conf(2, awkward, "stop_updates"))
    monkeypatch.setattr(session, "is_local", lambda _: False)
    before = spark.conf.getAll
    episodes = windows.delay_episodes_stream(spark, awkward, folder("out"))
    assert_same_rows(episodes, run_sql(awkward, DELAY_EPISODES))
    assert list(Path(folder("out/state")).rglob("*.changelog"))
    assert spark.conf.getAll == before


@pytest.mark.parametrize("deliveries", [1, 2])
def test_binary_polls_give_the_top_stops_of_their_snapshots(
    spark, awkward, tmp_path, configure, deliveries
):
    tables = EdgeCaseTables(seed=1).tables()
    polls = snapshots_to_polls(tables["trip_snapshots"], "protobuf")
    # Made-up failures: a poll without a body, and one that got an error page.
    polls += [
        {"poll_id": -1},
        {"poll_id": -2, "body_protobuf": b"<html>Try later</html>"},
    ]
    data = write_tables(tmp_path, feed_polls=polls, stops=tables["stops"])
    configure(make_batch_bytes_conf(deliveries, data, "feed_polls"))
    expected = f"""
        SELECT row_number() OVER (ORDER BY weight DESC, window_start DESC, stop_id)::INTEGER
                   AS top_rank, stop_id, stop_name, avg_arrival_delay
        FROM ({chain_sql.FEED_TO_DASHBOARD}) QUALIFY top_rank <= 10"""
    top_stops = chain.binary_feed_top_stops_stream(spark, data)
    assert_same_rows(
        top_stops.drop("delay_text", "vehicle_label"), run_sql(awkward, expected)
    )


def make_replay_tables(*seconds: int) -> dict[str, list[dict]]:
    """The same made-up delays of one stop in every table that is replayed in order."""
    trips = [
        make_snapshot(each, each, trip_entity("t", call(1, "A", 300 + each)))
        for each in seconds
    ]
    return {
        "stop_updates": [update("A", each, 300 + each) for each in seconds],
        "update_messages": [topic_record("A", each, 300 + each) for each in seconds],
        "trip_snapshots": trips,
        "feed_polls": snapshots_to_polls(trips, "protobuf"),
    }


def test_files_added_after_a_replay_are_read_whatever_the_batch_size(spark, tmp_path):
    jobs = [
        processor.stop_delays_stream,
        processor.stop_delays_live_topics,
        processor.stop_delays_restart_stream,
        chain.feed_to_dashboard_stream,
        chain.binary_feed_top_stops_stream,
        windows.dedup_snapshot_delays_stream,
        windows.sliding_stop_delays_stream,
        windows.hourly_delay_rollup_stream,
        windows.heat_grid_timeline_stream,
        windows.delay_episodes_stream,
        windows.silent_stops_stream,
    ]

    def before_and_after(job, batch_bytes: int) -> tuple[list, list]:
        session = spark.newSession()
        folder = tmp_path / f"{job.__name__} {batch_bytes}"
        session.conf.set(BATCH_BYTES_KEY, batch_bytes)
        session.conf.set("spark.sql.shuffle.partitions", 1)
        stops = [{"stop_id": "A", "stop_lat": "60", "stop_lon": "10"}]
        data = write_tables(folder / "data", stops=stops, **make_replay_tables(0, 60))
        before = to_sorted_rows(job(session, data, str(folder / "out")))
        write_tables(folder / "data", **make_replay_tables(90, 4000))
        return before, to_sorted_rows(job(session, data, str(folder / "out")))

    with ThreadPoolExecutor(4) as pool:
        tiny, huge = (
            pool.map(before_and_after, jobs, [size] * len(jobs))
            for size in (999, 2**40)
        )
        for job, (before, after), in_one_batch in zip(jobs, tiny, huge):
            assert before != after and (before, after) == in_one_batch, job.__name__


def test_many_deliveries_pass_through_one_running_chain(
    spark, tmp_path, folder, configure
):
    data = write_tables(
        tmp_path, stops=[{"stop_id": "A"}], **make_replay_tables(*range(0, 300, 60))
    )
    configure(make_batch_bytes_conf(10, data, "feed_polls"))
    with (
        mock.patch.object(
            StreamRun, "start", autospec=True, side_effect=StreamRun.start
        ) as start,
        mock.patch.object(
            joins, "materialize", wraps=joins.materialize
        ) as store_registry,
        mock.patch.object(dashboard, "VersionedTable", partial(VersionedTable, keep=2)),
    ):
        top_stops = chain.binary_feed_top_stops_stream(spark, data, folder("out"))
    assert to_sorted_rows(top_stops, "avg_arrival_delay") == [(480,)]
    assert len(list(Path(folder("out/landed")).iterdir())) == 5
    started = [each.args[1] for each in start.call_args_list]
    assert started == ["decoded", "quarantine", "updates", "results", "board"]
    assert store_registry.call_count == 1
    assert len(list(Path(folder("out/stages/dashboard/board/data")).iterdir())) == 2
