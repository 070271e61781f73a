"""Data quality audits for the delay averages: late data, join loss, bad values and feed health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import length_or_zero
from stoplag.functions.events import event_delay, missing_delay_reason
from stoplag.functions.times import DAY, HOUR, period_index, period_start
from stoplag.operators.columns import unpivot_nonzero_counts, with_column_evaluated_once
from stoplag.operators.running import max_before, min_after, with_running_aggregates
from stoplag.plans.delays import (
    LATENESS_SECONDS,
    WINDOW_SECONDS,
    aggregate_per_stop_window,
)
from stoplag.sources.tables import materialize, resolve_output_folder, read_table, store

# Maps each dropped-update count column to its allowed lateness in seconds.
_LATENESS_THRESHOLDS = {"n_lost": LATENESS_SECONDS, "n_lost_at_120s": 120}


def count_late_updates_per_window(updates: DataFrame) -> DataFrame:
    """Count out-of-order updates, and those each lateness threshold would drop, per window.

    An update is out of order if one with a later ``ts`` was received before it, and dropped if that
    ``ts`` is at least the threshold past the end of its window. Both checks reduce to a deadline
    per distinct ``ts``, so the updates are never sorted, and are not shuffled as long as the
    materialized deadlines are small enough to broadcast.
    """
    deadlines = materialize(_compute_lateness_deadlines(updates))
    lag_micros = F.unix_micros("received_at") - F.unix_micros("ts")
    late_counts = (
        F.count_if(F.col("received_at") > F.col(name)).alias(name)
        for name in deadlines.columns[1:]
    )
    return (
        updates.join(deadlines, "ts")
        .groupBy(period_start("ts", WINDOW_SECONDS).alias("window_start"))
        .agg(
            F.count("*").alias("n_updates"),
            *late_counts,
            F.floor(F.max(lag_micros) / 1000).alias("max_lag_ms"),
        )
    )


def _compute_lateness_deadlines(updates: DataFrame) -> DataFrame:
    """For each ``ts`` and metric, find when an update at or past its event-time cutoff first arrived."""
    window_end = (period_index("ts", WINDOW_SECONDS) + 1) * WINDOW_SECONDS
    cutoffs = {"n_out_of_order": F.unix_micros("ts") + 1} | {
        name: (window_end + threshold) * 1_000_000
        for name, threshold in _LATENESS_THRESHOLDS.items()
    }
    # Each ts adds to a shared timeline one row with its first receipt time, plus one probe row
    # per cutoff that looks up the earliest receipt time from that cutoff onward.
    timeline_entries = (
        F.struct(event_micros.alias("at"), F.lit(name).alias("asks"))
        for name, event_micros in {None: F.unix_micros("ts"), **cutoffs}.items()
    )
    timeline = (
        updates.groupBy("ts")
        .agg(F.min("received_at").alias("received"))
        .select("*", F.inline(F.array(*timeline_entries)))
        .withColumn("received", F.when(F.col("asks").isNull(), F.col("received")))
    )
    deadlines = with_running_aggregates(
        timeline, [], ["at", "received", "ts"], deadline=min_after("received")
    )
    return deadlines.groupBy("ts").pivot("asks", list(cutoffs)).agg(F.min("deadline"))


def audit_registry_join(updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Report the registry join status and row counts for each stop ID in either table."""
    window_counts = aggregate_per_stop_window(
        updates, F.count("*").alias("updates")
    ).drop("window")
    counts = (
        window_counts.unionByName(stops.select("stop_id"), allowMissingColumns=True)
        .groupBy("stop_id")
        .agg(
            F.zeroifnull(F.sum("updates")).alias("n_updates"),
            F.count("updates").alias("n_windows"),
            F.count_if(F.col("updates").isNull()).alias("n_registry_rows"),
        )
    )
    status = (
        F.when(counts.stop_id.isNull(), "null_id")
        .when(counts.n_registry_rows == 0, "unknown")
        .when(counts.n_updates == 0, "unused")
        .when(counts.n_registry_rows > 1, "multiplied")
        .otherwise("ok")
    )
    return counts.select(
        "stop_id",
        status.alias("status"),
        "n_updates",
        "n_windows",
        "n_registry_rows",
        (counts.n_windows * counts.n_registry_rows).alias("n_result_rows"),
    )


def profile_delay_values(updates: DataFrame) -> DataFrame:
    """Count the events per hour whose delay is reported, defaulted to zero, missing or invalid."""
    events = updates.select(
        period_start("ts", HOUR).alias("hour_start"),
        F.coalesce("schedule_relationship", F.lit("SCHEDULED")).alias(
            "schedule_relationship"
        ),
        "arrival",
        "departure",
    ).unpivot(["hour_start", "schedule_relationship"], None, "event_name", "event")
    value_kind = F.when(F.col("delay").isNotNull(), "reported").otherwise(
        missing_delay_reason("event")
    )
    return (
        events.withColumn("delay", event_delay("event", on_empty=None))
        .withColumn("value_kind", value_kind)
        .groupBy("hour_start", "schedule_relationship", "event_name", "value_kind")
        .agg(
            F.count("*").alias("n_events"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def count_rule_violations(snapshots: DataFrame) -> DataFrame:
    """Count feed specification violations per trip snapshot and rule.

    Each rule applies to a single snapshot, so all are evaluated on its arrays without a shuffle.
    """
    trip_updates = F.col("entity.trip_update")
    updates = F.flatten(F.array_compact(trip_updates["stop_time_update"]))

    def count_duplicates(keys: Column) -> Column:
        non_null_keys = F.array_compact(keys)
        return F.array_size(non_null_keys) - F.array_size(
            F.array_distinct(non_null_keys)
        )

    def count_matching(items: Column | str, predicate) -> Column:
        return F.array_size(F.filter(items, predicate))

    violation_counts = {
        "no_timestamp": F.col("header.timestamp").isNull(),
        "repeated_id": count_duplicates(F.col("entity.id")),
        "not_one_content": count_matching("entity", _has_invalid_content_count),
        "repeated_trip": count_duplicates(F.transform(trip_updates["trip"], _run_key)),
        "unsorted": count_matching(trip_updates["stop_time_update"], _is_unsorted),
        "no_stop": count_matching("updates", _lacks_stop_reference),
        "scheduled_without_event": count_matching(
            "updates", _is_scheduled_without_event
        ),
        "no_data_with_event": count_matching("updates", _is_no_data_with_event),
    }
    per_snapshot = with_column_evaluated_once(snapshots, "updates", updates).select(
        "snapshot_id",
        "feed_name",
        *(count.alias(rule) for rule, count in violation_counts.items()),
    )
    return unpivot_nonzero_counts(
        per_snapshot, violation_counts, "rule_name", "n_violations"
    ).select("snapshot_id", "rule_name", "feed_name", "n_violations")


def _has_invalid_content_count(entity: Column) -> Column:
    content_flags = (
        entity[field].isNotNull().cast("int")
        for field in ("trip_update", "vehicle", "alert")
    )
    return ~entity["is_deleted"].eqNullSafe(True) & (sum(content_flags) != 1)


def _run_key(trip: Column) -> Column:
    """Build the run key as a string, since Spark deduplicates strings by hash but structs pairwise."""
    key = F.to_json(F.array(trip["trip_id"], trip["start_date"]))
    return F.when(trip["trip_id"].isNotNull(), key)


def _is_unsorted(updates: Column) -> Column:
    sequences = F.array_compact(updates["stop_sequence"])
    return sequences != F.sort_array(sequences)


def _lacks_stop_reference(update: Column) -> Column:
    return update["stop_id"].isNull() & update["stop_sequence"].isNull()


def _has_event(update: Column) -> Column:
    return update["arrival"].isNotNull() | update["departure"].isNotNull()


def _is_scheduled_without_event(update: Column) -> Column:
    relationship = F.coalesce(update["schedule_relationship"], F.lit("SCHEDULED"))
    return (relationship == "SCHEDULED") & ~_has_event(update)


def _is_no_data_with_event(update: Column) -> Column:
    return (update["schedule_relationship"] == "NO_DATA") & _has_event(update)


def summarize_poll_health(snapshots_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Count each feed's empty, untimestamped, repeated and stale polls, and find its max gap and age."""
    feed_key = ["feed_kind", "feed_name"]
    polls = reduce(
        DataFrame.union,
        (
            _extract_poll_metadata(kind, snapshots)
            for kind, snapshots in snapshots_by_kind.items()
        ),
    )
    with_high_watermark = with_running_aggregates(
        polls,
        keys=feed_key,
        order=["fetched_at", "snapshot_id"],
        newest_before=max_before("made"),
    )
    per_header_time = with_high_watermark.groupBy(*feed_key, "made").agg(
        F.count("*").alias("polls"),
        F.count_if("is_empty").alias("empty"),
        F.count_if(F.col("made") < F.col("newest_before")).alias("stale"),
        F.max(F.unix_seconds("fetched_at") - F.col("made")).alias("age"),
    )
    with_previous_time = with_running_aggregates(
        materialize(per_header_time),
        keys=feed_key,
        order=["made"],
        block=F.floor(F.zeroifnull("made") / DAY),
        made_before=max_before("made"),
    )
    lacks_timestamp = F.col("made").isNull()
    return with_previous_time.groupBy(*feed_key).agg(
        F.sum("polls").alias("n_polls"),
        F.sum("empty").alias("n_empty"),
        F.sum(F.when(lacks_timestamp, F.col("polls")).otherwise(0)).alias("n_untimed"),
        F.sum(F.when(lacks_timestamp, 0).otherwise(F.col("polls") - 1)).alias(
            "n_repeated"
        ),
        F.sum("stale").alias("n_stale"),
        F.max(F.col("made") - F.col("made_before")).alias("max_gap_s"),
        F.max("age").alias("max_age_s"),
    )


def _extract_poll_metadata(kind: str, snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        F.lit(kind).alias("feed_kind"),
        "feed_name",
        "snapshot_id",
        "fetched_at",
        F.col("header.timestamp").alias("made"),
        (length_or_zero("entity") == 0).alias("is_empty"),
    )


def late_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates per window that arrive out of order or miss the 20 s allowed lateness."""
    return count_late_updates_per_window(read_table(spark, data_dir, "stop_updates"))


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report updates that the registry join drops or duplicates, and stops with no updates."""
    updates = read_table(spark, data_dir, "stop_updates")
    return audit_registry_join(updates, read_table(spark, data_dir, "stops"))


def delay_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each hour's delay values as reported, defaulted to zero, missing or invalid."""
    return profile_delay_values(read_table(spark, data_dir, "stop_updates"))


def validate_trip_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of the trip snapshots that violate the feed specification."""
    violations = count_rule_violations(read_table(spark, data_dir, "trip_snapshots"))
    return store(violations, resolve_output_folder(spark, output, "snapshot-findings"))


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every trip, vehicle and alert feed for gaps and repeated or stale responses."""
    fields = ("snapshot_id", "feed_name", "fetched_at", "header.timestamp", "entity.id")
    return summarize_poll_health(
        {
            kind: read_table(spark, data_dir, f"{kind}_snapshots", *fields)
            for kind in ("trip", "vehicle", "alert")
        }
    )
