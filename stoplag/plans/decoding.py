"""Convert archived feeds, topic records and frames between wire formats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import length_or_zero
from stoplag.functions.times import from_unix_seconds
from stoplag.plans.delays import with_delays
from stoplag.schemas import COMPLETE_FEED, INSTANT, INT, LONG, TEXT, TRIP_FEED, record
from stoplag.sources.polls import (
    ENCODINGS,
    select_accepted_snapshots,
    decode_polls,
    decode_snapshots,
)
from stoplag.sources.result_messages import decode_frames, select_valid_messages
from stoplag.sources.snapshots import (
    header_time_or_epoch,
    read_trip_snapshots,
    extract_stop_time_updates,
)
from stoplag.sources.tables import resolve_output_folder, read_table, store
from stoplag.sources.topics import RecordFileTopic
from stoplag.sources.update_records import (
    UPDATE_RECORD_SCHEMA,
    decode_update_records,
    encode_update_record,
)

# Trip feed fields required to build the topic records.
PUBLISHED_FIELDS = ("header.timestamp", "entity.trip_update.stop_time_update")

_PUBLISHED_SCHEMA = record(
    snapshot_id=LONG, entity_pos=INT, update_pos=INT, ts=INSTANT, payload=TEXT
)


def update_records(snapshots: DataFrame) -> DataFrame:
    """Build one topic record per stop update, using the snapshot's timestamp.

    Each record includes the snapshot ID and the update's positions alongside the payload for
    lineage tracking.
    """
    return extract_stop_time_updates(snapshots).select(
        "snapshot_id",
        "entity_pos",
        "update_pos",
        from_unix_seconds(header_time_or_epoch()).alias("ts"),
        encode_update_record("update").alias("payload"),
    )


def read_published_updates(spark: SparkSession, topic: RecordFileTopic) -> DataFrame:
    """Read the records published from polls and flatten their payloads into columns."""
    records = topic.read(spark, _PUBLISHED_SCHEMA).withColumnRenamed(
        "snapshot_id", "poll_id"
    )
    return records.withColumn(
        "read", F.from_json("payload", UPDATE_RECORD_SCHEMA)
    ).select(
        *records.drop("payload").columns,
        F.col("read.stopId").alias("stop_id"),
        F.col("read.stopSequence").alias("stop_sequence"),
        F.col("read.scheduleRelationship").alias("schedule_relationship"),
        F.col("read.arrival.delay").alias("arrival_delay"),
        F.col("read.arrival.time").cast("long").alias("arrival_time"),
        F.col("read.departure.delay").alias("departure_delay"),
        F.col("read.departure.time").cast("long").alias("departure_time"),
    )


def store_with_quarantine(
    decoded: DataFrame, path: str, is_rejected: Column, raw_col: str
) -> DataFrame:
    """Store decoded rows under ``outcome=accepted`` and ``outcome=quarantined``, and return both.

    One write serves the two, so nothing is decoded twice. Only quarantined rows keep their ``raw``
    input.
    """
    outcome = F.when(is_rejected, "quarantined").otherwise("accepted")
    labeled = decoded.withColumns(
        {"outcome": outcome, raw_col: F.when(is_rejected, F.col(raw_col))}
    )
    return store(labeled, path, "outcome").drop("outcome")


def flatten_trip_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived trip snapshots into JSON records in the update topic's format."""
    return extract_stop_time_updates(
        read_trip_snapshots(spark, data_dir, "stop_time_update")
    ).select(
        "snapshot_id",
        "entity_pos",
        "update_pos",
        F.try_multiply(header_time_or_epoch(), F.lit(1000)).alias("ts_millis"),
        encode_update_record("update").alias("record"),
    )


def publish_stop_updates_protobuf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one record per stop update in archived protobuf polls; quarantine invalid polls."""
    folder = resolve_output_folder(spark, output, "binary-polls")
    polls = read_table(spark, data_dir, "feed_polls").drop("body_json")
    decoded = decode_polls(polls, "protobuf", TRIP_FEED, *PUBLISHED_FIELDS)
    is_rejected = F.isnotnull("reason")
    stored = store_with_quarantine(
        decoded, f"{folder}/polls", is_rejected, "body_protobuf"
    )
    topic = RecordFileTopic(f"{folder}/updates")
    topic.write(update_records(select_accepted_snapshots(stored)))
    return read_published_updates(spark, topic)


def decode_feed_polls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write JSON and protobuf polls as trip snapshots and return each poll's decoding status.

    The ``outcome=accepted`` partition can be used as the ``trip_snapshots`` table of any other job.
    Failed polls are quarantined with reason ``no_body``, alongside those that cannot be decoded.
    """
    polls = read_table(spark, data_dir, "feed_polls")
    snapshots_by_encoding = (
        decode_snapshots(polls, encoding, COMPLETE_FEED).select(
            F.col("poll_id").alias("snapshot_id"),
            "feed_name",
            "fetched_at",
            "feed.*",
            F.lit(encoding).alias("encoding"),
            "reason",
            F.col(f"body_{encoding}").cast("binary").alias("body"),
        )
        for encoding in ENCODINGS
    )
    folder = resolve_output_folder(spark, output, "decoded-polls")
    failed_polls = polls.filter(
        F.isnull("body_json") & F.isnull("body_protobuf")
    ).select(
        F.col("poll_id").alias("snapshot_id"),
        "feed_name",
        "fetched_at",
        F.lit("no_body").alias("reason"),
    )
    decoded = reduce(DataFrame.union, snapshots_by_encoding).unionByName(
        failed_polls, allowMissingColumns=True
    )
    stored = store_with_quarantine(decoded, folder, F.isnotnull("reason"), "body")
    updates = F.flatten(F.array_compact("entity.trip_update.stop_time_update"))
    return stored.select(
        F.col("snapshot_id").alias("poll_id"),
        "encoding",
        "feed_name",
        F.coalesce("reason", F.lit("ok")).alias("status"),
        from_unix_seconds("header.timestamp").alias("ts"),
        length_or_zero("entity").alias("n_entities"),
        length_or_zero(updates).alias("n_stop_updates"),
    )


def decode_update_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode raw topic records as the processor does; quarantine empty and malformed records."""
    records = decode_update_records(read_table(spark, data_dir, "update_messages"))
    is_valid = F.col("status") == "ok"
    presence_flags = {
        f"has_{event}": F.when(is_valid, F.isnotnull(event))
        for event in ("arrival", "departure")
    }
    folder = resolve_output_folder(spark, output, "decoded-updates")
    decoded = with_delays(records.withColumns(presence_flags))
    return store_with_quarantine(decoded, folder, ~is_valid, "payload").select(
        "topic_partition",
        "msg_offset",
        "ts",
        "status",
        "stop_id",
        *presence_flags,
        "arrival_delay",
        "departure_delay",
    )


def decode_delay_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode all results received by a consumer into typed rows; quarantine invalid frames."""
    folder = resolve_output_folder(spark, output, "decoded-frames")
    decoded = decode_frames(read_table(spark, data_dir, "delay_frames"), offsets=True)
    return select_valid_messages(
        store_with_quarantine(decoded, folder, F.isnotnull("reason"), "payload")
    )
