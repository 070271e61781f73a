"""End-to-end streaming pipeline that runs the producer, processor and dashboard as one job."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from stoplag.functions.display import DEFAULT_MAX_INTENSITY, heat_weight
from stoplag.plans.decoding import PUBLISHED_FIELDS, update_records
from stoplag.schemas import TRIP_FEED, prune_schema
from stoplag.sources.feed_protobuf import parse_feed
from stoplag.sources.snapshots import filter_timestamped, trip_fields
from stoplag.sources.tables import read_table
from stoplag.sources.topics import TextFileTopic, RecordFileTopic
from stoplag.streaming.dashboard import Dashboard
from stoplag.streaming.processor import start_delay_aggregation, load_valid_stops
from stoplag.streaming.producer import to_snapshot_stream
from stoplag.streaming.replay import ReplaySource, Replay
from stoplag.streaming.runtime import StreamRun


def run_pipeline(
    source: DataFrame,
    stops_file: str,
    output_dir: str,
    *,
    state: str,
    encoding: str = "protobuf",
    max_intensity: int = DEFAULT_MAX_INTENSITY,
    images: str | None = None,
    quarantine: str | None = None,
    interval: str | None = None,
) -> Counter[str]:
    """Turn a stream of trip polls or snapshots into ``updates``, ``results`` and a ``dashboard``.

    The stages communicate only through these outputs in ``output_dir``. Each has its own
    checkpoint, so it resumes independently.
    """
    dashboard = Dashboard(
        source.sparkSession, f"{output_dir}/dashboard", max_intensity, images
    )
    with StreamRun(source.sparkSession, state, interval, quarantine) as run:
        _start_stages(
            run,
            source,
            load_valid_stops(run, stops_file),
            output_dir,
            dashboard,
            encoding,
        )
    return run.counts


def _start_stages(
    run: StreamRun,
    source: DataFrame,
    stops: DataFrame,
    output_dir: str,
    dashboard: Dashboard,
    encoding: str = "protobuf",
) -> None:
    updates = RecordFileTopic(f"{output_dir}/updates")
    results = TextFileTopic(f"{output_dir}/results")
    snapshots = to_snapshot_stream(run, source, encoding, TRIP_FEED, *PUBLISHED_FIELDS)
    run.start("updates", updates.writer(update_records(filter_timestamped(snapshots))))
    run.next_stage()
    start_delay_aggregation(run, updates.follow(run.spark), stops, results)
    run.next_stage()
    dashboard.follow(run, results.follow(run.spark))


def _replay_pipeline(replay: Replay, feed: ReplaySource) -> dict[str, DataFrame]:
    stops = read_table(replay.spark, replay.data_dir, "stops")
    output_dir = replay.path("stages")
    dashboard = Dashboard(replay.spark, f"{output_dir}/dashboard")
    with replay.running(feed.due) as run:
        _start_stages(run, feed.stream, stops, output_dir, dashboard)
    return dashboard.read()


def feed_to_dashboard_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the trip snapshots through all three stages, and return each stop's heat weight."""
    replay = Replay(spark, data_dir, output, "chain")
    feed = replay.in_order(
        "trip_snapshots", "header.timestamp", trip_fields("stop_time_update")
    )
    return _replay_pipeline(replay, feed)["board"].select(
        "stop_id",
        "stop_name",
        "window_start",
        "window_end",
        "avg_departure_delay",
        "avg_arrival_delay",
        heat_weight("avg_arrival_delay").alias("weight"),
    )


def binary_feed_top_stops_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the protobuf polls through all three stages, and return the ten most delayed stops."""
    replay = Replay(spark, data_dir, output, "chain")
    event_time = parse_feed(
        "body_protobuf", prune_schema(TRIP_FEED, "header.timestamp")
    ).header.timestamp
    fields = ["poll_id", "feed_name", "fetched_at", "body_protobuf"]
    return _replay_pipeline(replay, replay.in_order("feed_polls", event_time, fields))[
        "top_stops"
    ]
