"""Producer that streams landed feed responses and publishes one small JSON record per item."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stoplag.functions.times import from_unix_seconds
from stoplag.plans.decoding import (
    PUBLISHED_FIELDS,
    read_published_updates,
    update_records,
)
from stoplag.schemas import (
    COMPLETE_FEED,
    INSTANT,
    INT,
    LONG,
    TEXT,
    TRIP_FEED,
    VEHICLE_FEED,
    record,
)
from stoplag.sources.polls import (
    select_accepted_snapshots,
    decode_polls,
    decode_snapshots,
    select_rejected_polls,
)
from stoplag.sources.snapshots import header_time_or_epoch, vehicle_reports
from stoplag.sources.topics import RecordFileTopic, resolve_record_topic
from stoplag.sources.update_records import (
    POSITION_RECORD_SCHEMA,
    encode_position_record,
)
from stoplag.streaming.replay import Replay
from stoplag.streaming.runtime import StreamRun

# How often the feeds are refreshed.
POLL_INTERVAL = "15 seconds"

_PUBLISHED_POSITIONS_SCHEMA = record(
    snapshot_id=LONG, entity_pos=INT, ts=INSTANT, payload=TEXT
)


def position_records(snapshots: DataFrame) -> DataFrame:
    """Build one topic record per position report, using the snapshot's timestamp.

    ``current_status`` refers to the current stop, so it is omitted when ``current_stop_sequence``
    is null. Otherwise it defaults to ``IN_TRANSIT_TO``.
    """
    status = F.when(
        F.col("current_stop_sequence").isNotNull(),
        F.coalesce("current_status", F.lit("IN_TRANSIT_TO")),
    )
    return (
        vehicle_reports(snapshots)
        .withColumn("current_status", status)
        .select(
            "snapshot_id",
            "entity_pos",
            from_unix_seconds(header_time_or_epoch()).alias("ts"),
            encode_position_record().alias("payload"),
        )
    )


class FeedSpec(NamedTuple):
    """A feed type's ``message`` schema, its ``records`` builder and the ``fields`` to decode."""

    message: StructType
    records: Callable[[DataFrame], DataFrame]
    fields: tuple[str, ...] = ()


FEED_SPECS = {
    "trip-updates": FeedSpec(TRIP_FEED, update_records, PUBLISHED_FIELDS),
    "vehicle-positions": FeedSpec(VEHICLE_FEED, position_records),
}


def to_snapshot_stream(
    run: StreamRun,
    source: DataFrame,
    encoding: str,
    schema: StructType,
    *fields: str,
    decode: Callable[..., DataFrame] = decode_polls,
) -> DataFrame:
    """Decode polls and quarantine the rejected ones. A snapshot stream is returned unchanged."""
    if "entity" in source.columns:
        return source
    decoded = decode(source, encoding, schema, *fields)
    if encoding == "protobuf":
        rejected_body = F.when(F.isnotnull("reason"), F.col("body_protobuf"))
        decoded = run.share(
            "decoded", decoded.withColumn("body_protobuf", rejected_body)
        )
    run.set_aside(select_rejected_polls(decoded))
    return select_accepted_snapshots(decoded)


def run_producer(
    source: DataFrame,
    sink: str,
    *,
    state: str,
    feed: str = "trip-updates",
    encoding: str = "protobuf",
    quarantine: str | None = None,
    interval: str | None = POLL_INTERVAL,
) -> Counter[str]:
    """Publish records from a stream of polls or snapshots and return the quarantine counts.

    ``feed`` determines how the source is parsed and is also the topic name within ``sink``, which
    is a directory or ``kafka://host:port``.
    """
    schema, build_records, fields = FEED_SPECS[feed]
    with StreamRun(source.sparkSession, state, interval, quarantine) as run:
        snapshots = to_snapshot_stream(run, source, encoding, schema, *fields)
        run.start(
            "records", resolve_record_topic(sink, feed).writer(build_records(snapshots))
        )
    return run.counts


def run_decoder(
    polls: DataFrame,
    table: str,
    *,
    state: str,
    encoding: str = "protobuf",
    quarantine: str | None = None,
    interval: str | None = POLL_INTERVAL,
) -> Counter[str]:
    """Append fully decoded polls of any feed to a snapshot table; return the quarantine counts."""
    with StreamRun(polls.sparkSession, state, interval, quarantine) as run:
        snapshots = to_snapshot_stream(
            run, polls, encoding, COMPLETE_FEED, decode=decode_snapshots
        )
        run.append("snapshots", snapshots, table)
    return run.counts


def _replay_feed(replay: Replay, source: DataFrame, feed: str) -> RecordFileTopic:
    options = {"feed": feed, "encoding": "json", "quarantine": replay.quarantine}
    run_producer(
        source, replay.path("topics"), state=replay.state, interval=None, **options
    )
    return RecordFileTopic(replay.path(f"topics/{feed}"))


def publish_stop_updates_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the JSON feed polls through the producer, and return the stop updates it published."""
    replay = Replay(spark, data_dir, output, "producer")
    polls = replay.follow("feed_polls").drop("body_protobuf")
    updates = read_published_updates(spark, _replay_feed(replay, polls, "trip-updates"))
    return updates.drop("arrival_time", "departure_time")


def publish_vehicle_positions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the vehicle snapshots through the producer, and return the positions it published."""
    replay = Replay(spark, data_dir, output, "producer")
    topic = _replay_feed(
        replay, replay.follow("vehicle_snapshots"), "vehicle-positions"
    )
    records = topic.read(spark, _PUBLISHED_POSITIONS_SCHEMA)
    return records.withColumn(
        "read", F.from_json("payload", POSITION_RECORD_SCHEMA)
    ).select(
        "snapshot_id",
        "entity_pos",
        "ts",
        F.coalesce(from_unix_seconds(F.col("read.timestamp").cast("long")), "ts").alias(
            "measured_at"
        ),
        F.col("read.vehicle.id").alias("vehicle_id"),
        F.col("read.trip.tripId").alias("trip_id"),
        F.col("read.stopId").alias("stop_id"),
        F.col("read.currentStatus").alias("current_status"),
        "read.position.latitude",
        "read.position.longitude",
        "read.position.speed",
    )
