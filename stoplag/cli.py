"""Average, store and map public transport delays from real-time feeds."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stoplag import catalog
from stoplag.functions.display import DEFAULT_MAX_INTENSITY, validate_max_intensity
from stoplag.plans.delays import LATENESS, WINDOW, run_backfill
from stoplag.plans.heat_images import refresh_board_tiles
from stoplag.schemas import TABLES, prune_schema
from stoplag.session import build_session
from stoplag.sources.polls import ENCODINGS, read_poll_stream
from stoplag.sources.tables import store
from stoplag.sources.topics import (
    parse_kafka_topic,
    read_file_stream,
    resolve_record_topic,
    resolve_result_topic,
)
from stoplag.sources.update_records import get_valid_updates
from stoplag.sources.versioned import VersionedTable
from stoplag.streaming import current, vehicle_delays, windows
from stoplag.streaming.archive import run_archiver
from stoplag.streaming.chain import run_pipeline
from stoplag.streaming.dashboard import (
    MERGE_STRATEGIES,
    Dashboard,
    run_board,
    run_dashboard,
)
from stoplag.streaming.differential import run_differential_feed
from stoplag.streaming.processor import run_processor, load_valid_stops
from stoplag.streaming.producer import (
    FEED_SPECS,
    POLL_INTERVAL,
    run_decoder,
    run_producer,
)
from stoplag.streaming.runtime import StreamRun, run_append_job

_TOPIC_HELP = "a folder, or kafka://host:port/topic"
_LANDING_HELP = "the folder in which the feed lands"
_SNAPSHOTS_HELP = "a folder of snapshots, as the decode command writes them"
_RESULTS_HELP = f"the result topic: {_TOPIC_HELP}"
_STOPS_HELP = "the stop registry as CSV"
_FOLDER_HELP = "a folder"
_DEFAULT_HELP = "default: %(default)s"

_SNAPSHOT_TABLES = {
    "trip-updates": "trip_snapshots",
    "vehicle-positions": "vehicle_snapshots",
    "alerts": "alert_snapshots",
}
_CURRENT_TABLES = {
    "calls": (current.run_call_table, "trip_snapshots", current.CALL_FIELDS),
    "vehicles": (
        current.run_vehicle_table,
        "vehicle_snapshots",
        current.VEHICLE_FIELDS,
    ),
    "alerts": (current.run_alert_table, "alert_snapshots", current.ALERT_FIELDS),
}
_STREAMING_METRICS = {
    "sliding": windows.sliding_delays,
    "hourly": windows.hourly_rollup,
    "episodes": windows.delay_episodes,
    "silence": windows.silence_notices,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Spark's own settings come from ``spark-submit`` or its defaults."""
    args = _build_parser().parse_args(arguments)
    if args.command == "jobs":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stoplag").setLevel(logging.INFO)
    args.handler(build_session(), args)


def _list_jobs() -> None:
    for area, jobs in catalog.AREAS.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__}\n      {catalog.get_job_summary(job)}")


def _produce(spark: SparkSession, args: Namespace) -> None:
    """Publish one record per stop update or position report of a feed."""
    settings = {
        "feed": args.feed,
        "encoding": args.encoding,
        "quarantine": args.quarantine,
    }
    run_producer(
        _read_feed_stream(spark, args, args.feed),
        args.sink,
        **settings,
        **_get_stream_options(args),
    )


def _process(spark: SparkSession, args: Namespace) -> None:
    """Average the update topic per stop and window into the result topic."""
    records = resolve_record_topic(args.source).follow(spark)
    sink = resolve_result_topic(args.sink)
    settings = {
        "window": args.window,
        "lateness": args.lateness,
        "quarantine": args.quarantine,
    }
    run_processor(records, args.stops, sink, **settings, **_get_stream_options(args))


def _board(spark: SparkSession, args: Namespace) -> None:
    """Keep one current result per stop."""
    settings = {"precedence": args.precedence, "quarantine": args.quarantine}
    run_board(
        _read_results_stream(spark, args),
        args.board,
        **settings,
        **_get_stream_options(args),
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Keep the board together with its heat points, top ten and summary."""
    settings = {"quarantine": args.quarantine, **_get_heat_map_options(args)}
    run_dashboard(
        _read_results_stream(spark, args),
        args.output,
        **settings,
        **_get_stream_options(args),
    )


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Run producer, processor and dashboard together on the trip feed."""
    feed = _read_feed_stream(spark, args, "trip-updates")
    settings = {
        "encoding": args.encoding,
        "quarantine": args.quarantine,
        **_get_heat_map_options(args),
    }
    run_pipeline(feed, args.stops, args.output, **settings, **_get_stream_options(args))


def _draw(spark: SparkSession, args: Namespace) -> None:
    """Draw the heat map's tiles from a stored board."""
    board = VersionedTable(spark, args.board)
    images = VersionedTable(spark, args.images)
    refresh_board_tiles(board, images, args.max_intensity)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print a dashboard's summary and its most delayed stops."""
    views = Dashboard(spark, args.dashboard).read()
    views["summary"].show(truncate=False)
    views["top_stops"].orderBy("top_rank").show(truncate=False)


def _decode(spark: SparkSession, args: Namespace) -> None:
    """Append a feed's responses to a table of nested snapshots."""
    settings = {"encoding": args.encoding, "quarantine": args.quarantine}
    run_decoder(
        _read_feed_stream(spark, args, args.feed),
        args.output,
        **settings,
        **_get_stream_options(args),
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Store every record of a broker's update topic, or of a dump of it, once and by hour."""
    topic = parse_kafka_topic(args.source)
    records = (
        topic.follow(spark)
        if topic
        else _read_table_stream(spark, args.source, "update_messages")
    )
    run_archiver(records, args.output, **_get_stream_options(args))


def _track(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of the current calls, vehicle positions or alerts."""
    run, table, fields = _CURRENT_TABLES[args.what]
    run(
        _read_table_stream(spark, args.source, table, fields),
        args.output,
        **_get_stream_options(args),
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Append sliding or hourly averages, delay episodes or silence notices."""
    updates = get_valid_updates(resolve_record_topic(args.source).follow(spark))
    run_append_job(
        _STREAMING_METRICS[args.what](updates), args.output, **_get_stream_options(args)
    )


def _timeline(spark: SparkSession, args: Namespace) -> None:
    """Append a heat grid for every closed window of the update topic."""
    updates = get_valid_updates(resolve_record_topic(args.source).follow(spark))
    with StreamRun(spark, **_get_stream_options(args)) as run:
        grids = windows.heat_timeline(updates, load_valid_stops(run, args.stops))
        run.append("results", grids, args.output)


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Turn full trip snapshots into a feed of only their changes."""
    run_differential_feed(
        _read_table_stream(spark, args.source, "trip_snapshots"),
        args.output,
        **_get_stream_options(args),
    )


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Append window averages of trip snapshots, ignoring repeated polls."""
    averages = windows.deduplicated_delays(
        _read_table_stream(spark, args.source, "trip_snapshots")
    )
    run_append_job(averages, args.output, **_get_stream_options(args))


def _join(spark: SparkSession, args: Namespace) -> None:
    """Put each vehicle's current trip delay on its position reports."""
    vehicles = _read_table_stream(
        spark, args.vehicles, "vehicle_snapshots", vehicle_delays.VEHICLE_FIELDS
    )
    trips = _read_table_stream(
        spark, args.trips, "trip_snapshots", vehicle_delays.TRIP_FIELDS
    )
    vehicle_delays.run_vehicle_delays(
        vehicles, trips, args.output, **_get_stream_options(args)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the stop delays of an update history into a table divided by date."""
    run_backfill(spark, args.updates, args.stops, args.output, args.window)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed jobs on a folder of recorded tables, and show its first rows."""
    job = catalog.JOBS[args.job]
    if catalog.writes_output(job):
        result = job(spark, args.data, output=args.output)
    else:
        result = job(spark, args.data)
        result = store(result, args.output) if args.output else result
    result.show()


def _read_table_stream(
    spark: SparkSession, folder: str, table: str, fields: Sequence[str] = ()
) -> DataFrame:
    return read_file_stream(spark, folder, prune_schema(TABLES[table], *fields))


def _read_feed_stream(spark: SparkSession, args: Namespace, feed: str) -> DataFrame:
    if args.landed_as == "responses":
        return read_poll_stream(spark, args.source, args.encoding)
    table = "feed_polls" if args.landed_as == "polls" else _SNAPSHOT_TABLES[feed]
    return _read_table_stream(spark, args.source, table)


def _read_results_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.frames:
        return _read_table_stream(spark, args.source, "delay_frames")
    return resolve_result_topic(args.source).follow(spark)


def _get_stream_options(args: Namespace) -> dict[str, str | None]:
    return {"state": args.state, "interval": None if args.once else args.interval}


def _get_heat_map_options(args: Namespace) -> dict[str, int | str | None]:
    return {"max_intensity": args.max_intensity, "images": args.images}


def _max_intensity(text: str) -> int:
    try:
        return validate_max_intensity(int(text))
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stoplag", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(handler: Callable, **required: str) -> ArgumentParser:
        about = handler.__doc__
        added = commands.add_parser(
            handler.__name__.lstrip("_"), help=about, description=about
        )
        added.set_defaults(handler=handler)
        for name, meaning in required.items():
            added.add_argument(f"--{name}", required=True, help=meaning)
        return added

    def stream(handler: Callable, **required: str) -> ArgumentParser:
        added = command(
            handler, **required, state="the folder from which the job resumes"
        )
        added.add_argument("--interval", default=POLL_INTERVAL, help=_DEFAULT_HELP)
        added.add_argument(
            "--once", action="store_true", help="process what is there, then stop"
        )
        return added

    produce = stream(
        _produce, source=_LANDING_HELP, sink="a folder of topics, or kafka://host:port"
    )
    process = stream(_process, source=_TOPIC_HELP, stops=_STOPS_HELP, sink=_TOPIC_HELP)
    board = stream(_board, source=_RESULTS_HELP, board=_FOLDER_HELP)
    dashboard = stream(_dashboard, source=_RESULTS_HELP, output=_FOLDER_HELP)
    chain = stream(_chain, source=_LANDING_HELP, stops=_STOPS_HELP, output=_FOLDER_HELP)
    command(_show, dashboard="the dashboard's folder")
    draw = command(
        _draw, board="a stored board, such as DASHBOARD/board", images=_FOLDER_HELP
    )
    decode = stream(_decode, source=_LANDING_HELP, output=_FOLDER_HELP)
    stream(_archive, source=_TOPIC_HELP, output=_FOLDER_HELP)
    track = stream(_track, source=_SNAPSHOTS_HELP, output=_FOLDER_HELP)
    watch = stream(_watch, source=_TOPIC_HELP, output=_FOLDER_HELP)
    stream(_timeline, source=_TOPIC_HELP, stops=_STOPS_HELP, output=_FOLDER_HELP)
    stream(_deduplicate, source=_SNAPSHOTS_HELP, output=_FOLDER_HELP)
    stream(_changes, source=_SNAPSHOTS_HELP, output=_FOLDER_HELP)
    stream(_join, vehicles=_SNAPSHOTS_HELP, trips=_SNAPSHOTS_HELP, output=_FOLDER_HELP)
    history = "a Parquet table of stop updates, or the archive"
    backfill = command(
        _backfill, updates=history, stops="a Parquet table", output=_FOLDER_HELP
    )
    run = command(_run, data="the folder of recorded tables")
    commands.add_parser("jobs", help="List the jobs that run on recorded tables.")

    produce.add_argument(
        "--feed", choices=FEED_SPECS, default="trip-updates", help=_DEFAULT_HELP
    )
    decode.add_argument(
        "--feed", choices=_SNAPSHOT_TABLES, default="trip-updates", help=_DEFAULT_HELP
    )
    process.add_argument("--lateness", default=LATENESS, help=_DEFAULT_HELP)
    board.add_argument(
        "--precedence",
        choices=MERGE_STRATEGIES,
        default="latest-frame",
        help=_DEFAULT_HELP,
    )
    track.add_argument("what", choices=_CURRENT_TABLES)
    watch.add_argument("what", choices=_STREAMING_METRICS)
    run.add_argument("job", choices=catalog.JOBS, metavar="job")
    run.add_argument("--output", help="a folder for the results")
    for each in (produce, chain, decode):
        each.add_argument(
            "--encoding", choices=ENCODINGS, default="protobuf", help=_DEFAULT_HELP
        )
        each.add_argument(
            "--landed-as",
            choices=("responses", "polls", "snapshots"),
            default="responses",
            help="one file per response (default), or Parquet files of polls or snapshots",
        )
    for each in (dashboard, chain, draw):
        each.add_argument(
            "--max-intensity", type=_max_intensity, default=DEFAULT_MAX_INTENSITY
        )
    for each in (dashboard, chain):
        each.add_argument(
            "--images", help="a folder in which to keep the heat map's tiles"
        )
    for each in (board, dashboard):
        each.add_argument(
            "--frames", action="store_true", help="the source holds Parquet frames"
        )
    for each in (produce, process, board, dashboard, chain, decode):
        each.add_argument(
            "--quarantine", help="a folder for rejected input (STATE/rejected)"
        )
    for each in (process, backfill):
        each.add_argument("--window", default=WINDOW, help=_DEFAULT_HELP)
    return parser
