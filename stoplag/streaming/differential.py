"""Change data capture: convert a stream of full trip snapshots into a differential feed."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stoplag.functions.common import length_or_zero
from stoplag.functions.times import HOUR, from_unix_seconds
from stoplag.operators.picking import get_last_per_key
from stoplag.operators.running import min_after, with_running_aggregates
from stoplag.schemas import INT, TABLES, TEXT, prune_schema, record
from stoplag.sources.snapshots import filter_timestamped, trip_fields
from stoplag.sources.storage import SharedPath
from stoplag.sources.tables import cached
from stoplag.sources.versioned import VersionedTable
from stoplag.streaming.replay import Replay
from stoplag.streaming.runtime import StreamRun

_SNAPSHOT_FIELDS = [*trip_fields(), "entity.id", "entity.trip_update"]
_CHANGE_SCHEMA = record(
    entity_id=TEXT, change_type=TEXT, trip_id=TEXT, n_stop_updates=INT
)
_MESSAGE_SCHEMA = StructType(
    [
        *prune_schema(TABLES["trip_snapshots"], *_SNAPSHOT_FIELDS, "entity.is_deleted"),
        *record(changes=ArrayType(_CHANGE_SCHEMA)),
    ]
)


def get_changed_entities(previous: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the entities whose ``new`` and ``old`` trip updates differ, per ``snapshot_id``.

    ``previous`` holds at most one earlier snapshot per feed. Only the snapshot IDs are sorted. Each
    entity is then assigned to its own snapshot as ``new`` and to the next as ``old``. This avoids
    skew: neither a large feed nor a long-lived entity ends up in a single task.
    """
    combined = previous.withColumn("is_new", F.lit(False))
    combined = combined.unionByName(snapshots.withColumn("is_new", F.lit(True)))
    order_cols = ["timestamp", "snapshot_id"]
    with_next_snapshot = with_running_aggregates(
        combined.select("feed_name", "header.timestamp", "snapshot_id"),
        ["feed_name"],
        order_cols,
        F.floor(F.col("timestamp") / HOUR),
        following=min_after(F.struct(*order_cols)),
    )
    exploded = combined.select(
        "snapshot_id", "is_new", F.posexplode("entity").alias("pos", "entity")
    )
    trip_entities = exploded.filter(
        F.isnotnull("entity.id") & F.isnotnull("entity.trip_update")
    )
    is_current = F.col("compared") == F.col("snapshot_id")
    comparison_ids = F.array(
        F.when(F.col("is_new"), F.col("snapshot_id")), "following.snapshot_id"
    )
    return (
        trip_entities.join(
            with_next_snapshot.select("snapshot_id", "following"), "snapshot_id"
        )
        .withColumn("compared", F.explode(F.array_compact(comparison_ids)))
        .groupBy("compared", "entity.id")
        .agg(
            F.max_by("entity.trip_update", F.when(is_current, F.col("pos"))).alias(
                "new"
            ),
            F.max_by("entity.trip_update", F.when(~is_current, F.col("pos"))).alias(
                "old"
            ),
        )
        .filter(
            ~_content_without_timestamp("new").eqNullSafe(
                _content_without_timestamp("old")
            )
        )
        .withColumnRenamed("compared", "snapshot_id")
    )


def build_change_messages(previous: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build a differential feed message and a ``changes`` summary for each changed snapshot."""
    is_deleted = F.isnull("new")
    latest_update = F.coalesce("new", "old")
    entity = F.struct(
        "id", is_deleted.alias("is_deleted"), F.col("new").alias("trip_update")
    )
    change = F.struct(
        "id",
        F.when(is_deleted, "delete")
        .when(F.isnull("old"), "insert")
        .otherwise("update"),
        latest_update["trip"]["trip_id"],
        length_or_zero(latest_update["stop_time_update"]),
    ).cast(_CHANGE_SCHEMA)
    sorted_changes = F.sort_array(
        F.collect_list(F.struct(entity.alias("entity"), change.alias("changes")))
    )
    changes = (
        get_changed_entities(previous, snapshots)
        .groupBy("snapshot_id")
        .agg(sorted_changes.alias("all"))
    )
    header = (
        F.col("header")
        .withField("incrementality", F.lit("DIFFERENTIAL"))
        .alias("header")
    )
    return changes.join(snapshots, "snapshot_id").select(
        "snapshot_id", "feed_name", "fetched_at", header, "all.entity", "all.changes"
    )


def _content_without_timestamp(col_name: str) -> Column:
    """Return the trip update fields used for change detection, which exclude the timestamp."""
    update = F.col(col_name)
    stop_updates = F.coalesce(update["stop_time_update"], F.array())
    return F.when(
        update.isNotNull(), F.struct(update["trip"], update["delay"], stop_updates)
    )


def start_differential_feed(run: StreamRun, snapshots: DataFrame, output: str) -> None:
    """Start appending the changes in a snapshot stream to ``output/messages``.

    Each feed's latest snapshot is stored in ``output/latest``. Older snapshots can no longer be
    applied in order and are quarantined as ``superseded``.
    """
    messages_dir = SharedPath(run.spark, f"{output}/messages")
    messages_dir.make_folder()
    latest_table = VersionedTable(run.spark, f"{output}/latest").create(
        snapshots.schema
    )
    sort_key = F.struct("header.timestamp", "snapshot_id")

    def process_batch(batch: DataFrame, change_id: str) -> None:
        if latest_table.last_change() == change_id:
            return
        previous = latest_table.read()
        high_water_marks = previous.select("feed_name", sort_key.alias("reached"))
        with cached(batch.join(high_water_marks, "feed_name", "left")) as joined:
            is_newer = F.isnull("reached") | (sort_key > F.col("reached"))
            run.set_aside_table("superseded", joined.filter(~is_newer).drop("reached"))
            new_snapshots = joined.filter(is_newer).drop("reached")
            batch_dir = messages_dir / f"batch={latest_table.version()}"
            batch_dir.write_once(
                build_change_messages(previous, new_snapshots).write.parquet
            )
            latest_table.merge(
                new_snapshots,
                lambda df: get_last_per_key(df, ["feed_name"], sort_key),
                change_id,
            )

    run.for_each_batch("changes", filter_timestamped(snapshots), process_batch)


def run_differential_feed(
    snapshots: DataFrame, output: str, *, state: str, interval: str | None = None
) -> Counter[str]:
    """Run :func:`start_differential_feed` as a standalone job and return the quarantine counts."""
    with StreamRun(snapshots.sparkSession, state, interval) as run:
        start_differential_feed(run, snapshots, output)
    return run.counts


def read_change_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the differential feed messages written so far."""
    return (
        spark.read.schema(_MESSAGE_SCHEMA).parquet(f"{output}/messages").drop("batch")
    )


def differential_trip_feed_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the trip snapshots into a change feed of inserted, updated and deleted trips."""
    replay = Replay(spark, data_dir, output, "differential-feed")
    snapshots, pending_batches = replay.in_order(
        "trip_snapshots", "header.timestamp", _SNAPSHOT_FIELDS
    )
    with replay.running(pending_batches) as run:
        start_differential_feed(run, snapshots, replay.path("feed"))
    messages = read_change_messages(spark, replay.path("feed"))
    return messages.select("*", F.inline("changes")).select(
        "snapshot_id",
        "entity_id",
        "feed_name",
        from_unix_seconds("header.timestamp").alias("ts"),
        "change_type",
        "trip_id",
        "n_stop_updates",
    )
