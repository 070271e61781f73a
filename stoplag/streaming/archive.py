"""Archive the update topic, which has short retention, so its history can be reprocessed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.times import HOUR, period_start, utc_date, utc_hour
from stoplag.schemas import TABLES
from stoplag.sources.storage import SharedPath
from stoplag.sources.tables import read_parquet_folders
from stoplag.streaming.replay import Replay
from stoplag.streaming.runtime import StreamRun

_RECORD_KEY_COLUMNS = ["topic_partition", "msg_offset"]
_RECORD_SCHEMA = TABLES["update_messages"]


def append_to_archive(records: DataFrame, archive: str) -> None:
    """Append records that are not yet archived, partitioned by UTC ``date`` and ``hour``.

    A redelivered record keeps its original timestamp, so deduplication only checks that hour's
    keys, however late the record arrives, and needs no unbounded state. The same check makes it
    safe to retry a partially written batch.
    """
    offset = F.coalesce(
        "msg_offset", F.raise_error("records without offsets cannot be archived")
    )
    batch_df = records.select(*_RECORD_SCHEMA.fieldNames()).withColumns(
        {"msg_offset": offset, "date": utc_date("ts"), "hour": utc_hour("ts")}
    )
    existing_df = read_overlapping_records(
        batch_df, SharedPath(records.sparkSession, archive)
    )
    new_df = batch_df.dropDuplicates(_RECORD_KEY_COLUMNS).join(
        existing_df, _RECORD_KEY_COLUMNS, "left_anti"
    )
    # Commit task output directly to the table. Otherwise, files that a failed run left awaiting job
    # commit would be missed by the anti join above and then published by the next run.
    writer = new_df.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.parquet(archive, mode="append", partitionBy=["date", "hour"])


def read_overlapping_records(batch_df: DataFrame, archive: SharedPath) -> DataFrame:
    """Read archived records within the batch's hours and its offset range per topic partition.

    Predicate pushdown skips whole Parquet files, so a batch of new offsets reads almost no data.
    """
    hours = F.collect_set(F.struct("date", "hour"))
    bounds_df = batch_df.groupBy("topic_partition").agg(
        F.min("msg_offset"), F.max("msg_offset"), hours
    )
    predicates, partition_dirs = ["false"], set()
    for partition, min_offset, max_offset, batch_hours in bounds_df.collect():
        partition_filter = "topic_partition " + (
            "IS NULL" if partition is None else f"= {partition}"
        )
        predicates.append(
            f"{partition_filter} AND msg_offset >= {min_offset} AND msg_offset <= {max_offset}"
        )
        partition_dirs.update(f"date={date}/hour={hour}" for date, hour in batch_hours)
    paths = [
        (archive / name).path
        for name in sorted(partition_dirs)
        if (archive / name).exists()
    ]
    return read_parquet_folders(archive.spark, _RECORD_SCHEMA, paths).filter(
        " OR ".join(predicates)
    )


def run_archiver(
    records: DataFrame, archive: str, *, state: str, interval: str | None = None
) -> None:
    """Archive a stream of records, deduplicating on ``topic_partition`` and ``msg_offset``."""
    SharedPath(records.sparkSession, archive).make_folder()
    with StreamRun(records.sparkSession, state, interval) as run:
        writer = records.writeStream.foreachBatch(
            lambda batch_df, _: append_to_archive(batch_df, archive)
        )
        run.start("archive", writer)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived records. Filters on ``date`` or ``hour`` use partition pruning."""
    return spark.read.schema(_RECORD_SCHEMA).parquet(archive)


def summarize_archive(records: DataFrame) -> DataFrame:
    """Compute the record count, offset range and payload bytes per hour and topic partition."""
    return records.groupBy(
        period_start("ts", HOUR).alias("hour_start"), "topic_partition"
    ).agg(
        F.count("*").alias("n_records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.zeroifnull(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
    )


def archive_update_topic_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the recorded update topic into an hourly archive and return the archive summary."""
    replay = Replay(spark, data_dir, output, "archiver")
    run_archiver(
        replay.follow("update_messages"), replay.path("archive"), state=replay.state
    )
    return summarize_archive(read_archive(spark, replay.path("archive")))
