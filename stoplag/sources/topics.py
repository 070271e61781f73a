"""Topics: append-only streams of keyless JSON records, backed by Kafka or a directory.

A record is a row with the JSON text as ``payload`` and its event time as ``ts``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from stoplag.functions.common import to_integer
from stoplag.schemas import TEXT, TOPIC_RECORD, record

_EVENT_TIME_HEADER = "event-time-ms"
# By default, Spark ignores new files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "3650000d"


class Topic(Protocol):
    """Interface for a job's streaming source or sink."""

    def follow(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest record."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends ``records`` to the topic."""


@dataclass(frozen=True)
class RecordFileTopic:
    """A file-backed topic that retains ``ts`` and any extra columns, with exactly-once appends."""

    path: str
    file_format: str = "parquet"

    def follow(self, spark: SparkSession) -> DataFrame:
        return read_file_stream(spark, self.path, TOPIC_RECORD, self.file_format)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.format(self.file_format).option("path", self.path)

    def write(self, records: DataFrame) -> None:
        """Write a batch of records to a new directory."""
        records.write.save(self.path, self.file_format)

    def read(self, spark: SparkSession, schema: StructType = TOPIC_RECORD) -> DataFrame:
        """Read all records written so far as a batch."""
        return spark.read.load(self.path, self.file_format, schema)


@dataclass(frozen=True)
class TextFileTopic:
    """A file-backed topic with one payload per line and exactly-once appends.

    Only the payload is stored, so use it for messages that include their own timestamp.
    """

    path: str

    def follow(self, spark: SparkSession) -> DataFrame:
        return read_file_stream(spark, self.path, record(value=TEXT), "text").toDF(
            "payload"
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            records.select("payload")
            .writeStream.format("text")
            .option("path", self.path)
        )

    def write(self, records: DataFrame) -> None:
        """Write a batch of messages to a new directory."""
        records.select("payload").write.text(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages written so far as a batch."""
        return spark.read.text(self.path).toDF("payload")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes.

    Requires Spark's Kafka connector. Any ``options`` are passed through to it.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def follow(self, spark: SparkSession) -> DataFrame:
        read_options = self._settings(subscribe=self.name, startingOffsets="earliest")
        kafka_df = (
            spark.readStream.format("kafka")
            .options(**read_options)
            .load(includeHeaders=True)
        )
        return from_kafka_rows(kafka_df)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        write_options = self._settings(topic=self.name)
        return (
            to_kafka_rows(records).writeStream.format("kafka").options(**write_options)
        )

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | defaults | self.options


def parse_kafka_topic(location: str, name: str = "") -> KafkaTopic | None:
    """Parse a ``kafka://host:port/name?option=value`` URL. Return None for other locations."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return None
    return KafkaTopic(
        url.netloc, url.path.strip("/") or name, dict(parse_qsl(url.query))
    )


def resolve_record_topic(location: str, name: str = "") -> Topic:
    """Return the update or position topic at ``location``, or the topic ``name`` under it."""
    return parse_kafka_topic(location, name) or RecordFileTopic(
        f"{location}/{name}" if name else location
    )


def resolve_result_topic(location: str) -> Topic:
    """Return the result topic at ``location``."""
    return parse_kafka_topic(location) or TextFileTopic(location)


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Format records for the Kafka sink. It cannot set timestamps, so ``ts`` goes in a header."""
    millis = F.unix_millis("ts").cast("string").cast("binary")
    header = F.struct(F.lit(_EVENT_TIME_HEADER).alias("key"), millis.alias("value"))
    return records.select(
        F.col("payload").alias("value"), F.array(header).alias("headers")
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows to records, preferring the event-time header to the Kafka timestamp."""
    header = F.get(
        F.filter("headers", lambda entry: entry["key"] == _EVENT_TIME_HEADER), 0
    )
    header_ts = F.timestamp_millis(to_integer(header["value"].cast("string"), "long"))
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.coalesce(header_ts, "timestamp").alias("ts"),
        F.col("value").cast("string").alias("payload"),
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream existing and new files under ``path`` recursively, regardless of file age."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return reader.load(path, file_format, schema, **options)
