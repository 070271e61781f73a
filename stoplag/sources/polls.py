"""Read raw feed responses (polls) and decode them into snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stoplag.schemas import BYTES, INSTANT, LONG, TABLES, TEXT, prune_schema, record
from stoplag.sources.feed_json import decode_json_polls
from stoplag.sources.feed_protobuf import decode_protobuf_polls
from stoplag.sources.topics import read_file_stream

ENCODINGS = ("protobuf", "json")

_BINARY_FILE_SCHEMA = record(
    path=TEXT, modificationTime=INSTANT, length=LONG, content=BYTES
)


def read_poll_stream(
    spark: SparkSession, input_dir: str, encoding: str = "protobuf"
) -> DataFrame:
    """Stream polls from a directory that contains one file per response.

    The feed name is the file's parent directory. The poll ID is the file's modification time in
    Unix seconds followed by a nine-digit hash of its path, so later polls have higher IDs.
    """
    body_field = TABLES["feed_polls"][f"body_{encoding}"]
    path_hash = F.pmod(F.xxhash64("path"), F.lit(10**9))
    return read_file_stream(spark, input_dir, _BINARY_FILE_SCHEMA, "binaryFile").select(
        (F.unix_seconds("modificationTime") * 10**9 + path_hash).alias("poll_id"),
        F.split_part("path", F.lit("/"), F.lit(-2)).alias("feed_name"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast(body_field.dataType).alias(body_field.name),
    )


def decode_polls(
    polls: DataFrame, encoding: str, message: StructType, *fields: str
) -> DataFrame:
    """Decode polls that have a body in ``encoding``, adding ``feed`` or a rejection ``reason``.

    For protobuf bodies, only the dotted ``fields`` are decoded, if any are given. JSON bodies are
    always validated against the full ``message`` schema.
    """
    if encoding not in ENCODINGS:
        raise ValueError(
            f"the encoding must be one of {', '.join(ENCODINGS)}, not {encoding}"
        )
    if encoding == "json":
        return decode_json_polls(polls, message)
    return decode_protobuf_polls(polls, prune_schema(message, *fields))


def decode_snapshots(polls: DataFrame, encoding: str, message: StructType) -> DataFrame:
    """Like :func:`decode_polls`, but also reject bodies that parse yet are not feed messages.

    The extra reasons are ``empty`` (in either encoding) and ``no_header`` (e.g. an error response).
    """
    reason = (
        F.when(F.octet_length(f"body_{encoding}") == 0, "empty")
        .when(F.isnull("reason") & F.isnull("feed.header"), "no_header")
        .otherwise(F.col("reason"))
    )
    decoded_df = decode_polls(polls, encoding, message).withColumn("reason", reason)
    return decoded_df.withColumn("feed", F.when(F.isnull("reason"), F.col("feed")))


def select_accepted_snapshots(decoded_df: DataFrame) -> DataFrame:
    """Return accepted polls as snapshots, using the poll ID as the snapshot ID."""
    return decoded_df.filter(F.col("reason").isNull()).select(
        F.col("poll_id").alias("snapshot_id"), "feed_name", "fetched_at", "feed.*"
    )


def select_rejected_polls(decoded_df: DataFrame) -> DataFrame:
    """Return polls that failed to decode, with their body and rejection ``reason``."""
    return decoded_df.filter(F.col("reason").isNotNull()).drop("feed")
