"""Additional windowed aggregations of the update stream, each emitted once when its window closes.

Pass any of the transformations to :func:`~stoplag.streaming.runtime.run_append_job` to run it live.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.display import heat_weight
from stoplag.functions.geo import grid_cell
from stoplag.functions.times import from_unix_seconds
from stoplag.operators.joins import join_stream
from stoplag.plans.delays import (
    LATENESS,
    WINDOW,
    select_arrival_delays,
    drop_null_stop_ids,
    aggregate_per_stop_window,
    window_bounds,
)
from stoplag.plans.heat import (
    GRID_CELLS_PER_DEGREE,
    filter_valid_coordinates,
    with_coordinates,
)
from stoplag.sources.snapshots import filter_timestamped, trip_fields
from stoplag.sources.tables import read_table
from stoplag.streaming.processor import with_watermark
from stoplag.streaming.replay import Replay

DISRUPTION_THRESHOLD_SECONDS = 300
INACTIVITY_GAP_SECONDS = 600


def sliding_delays(
    updates: DataFrame, length: str = "5 minutes", step: str = "1 minute"
) -> DataFrame:
    """Aggregate arrival delays per stop over windows of ``length`` that slide every ``step``."""
    return (
        _get_watermarked_delays(updates)
        .groupBy("stop_id", F.window("ts", length, step))
        .agg(
            F.count("*").alias("n_updates"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
        )
        .select("stop_id", *window_bounds(), "n_updates", "avg_delay", "max_delay")
    )


def hourly_rollup(updates: DataFrame) -> DataFrame:
    """Roll up each stop's window averages by hour, along with the hour's overall mean delay."""
    windowed_df = aggregate_per_stop_window(
        _get_watermarked_delays(updates),
        F.count("delay").alias("delays"),
        F.sum("delay").alias("total"),
    )
    window_avg = F.col("total") / F.col("delays")
    metrics = {
        "n_windows": F.count("*"),
        "avg_of_windows": F.avg(window_avg),
        "max_of_windows": F.max(window_avg),
        "avg_delay": F.sum("total") / F.sum("delays"),
    }
    return (
        windowed_df.filter(F.col("delays") > 0)
        .groupBy("stop_id", F.window("window", "1 hour"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("stop_id", F.col("window.start").alias("hour_start"), *metrics)
    )


def heat_timeline(updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Build a heatmap grid per window, counting a stop once per row with valid coordinates."""
    stop_cells_df = (
        filter_valid_coordinates(with_coordinates(stops))
        .groupBy("stop_id", *grid_cell("lat", "lon", GRID_CELLS_PER_DEGREE))
        .agg(F.count("*").alias("points"))
    )
    weights_df = aggregate_per_stop_window(
        _get_watermarked_delays(updates), heat_weight(F.avg("delay")).alias("weight")
    )
    return (
        join_stream(weights_df, stop_cells_df, "stop_id")
        .groupBy("window", "cell_y", "cell_x")
        .agg(
            F.sum("points").alias("n_points"),
            F.sum(F.col("weight") * F.col("points")).alias("weight_sum"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def delay_episodes(
    updates: DataFrame, min_delay: float = DISRUPTION_THRESHOLD_SECONDS
) -> DataFrame:
    """Find two or more consecutive windows where a stop's mean arrival delay is >= ``min_delay``.

    Qualifying windows are sessionized with a gap of one window, so an episode is emitted once the
    next window closes without extending the session.
    """
    windowed_df = aggregate_per_stop_window(
        _get_watermarked_delays(updates), F.avg("delay").alias("average")
    )
    delayed_df = windowed_df.filter(F.col("average") >= min_delay).select(
        "stop_id",
        F.window_time("window").alias("closed_at"),
        *window_bounds(),
        "average",
    )
    return (
        delayed_df.groupBy("stop_id", F.session_window("closed_at", WINDOW))
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("n_windows"),
            F.max("average").alias("peak_delay"),
        )
        .filter(F.col("n_windows") > 1)
        .drop("session_window")
    )


def silence_notices(
    updates: DataFrame, seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Emit a row for each session of updates after which a stop is inactive for over ``seconds``."""
    # Spark closes a session when the watermark reaches its end, though an update at that instant
    # could still extend it. Add one millisecond (the watermark's resolution) to close it just after.
    session_window = F.session_window("ts", f"{seconds} seconds")
    return (
        drop_null_stop_ids(with_watermark(updates, f"{LATENESS} 1 millisecond"))
        .groupBy("stop_id", session_window)
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            (F.max("ts") + F.make_dt_interval(secs=F.lit(seconds))).alias("silent_at"),
            F.count("*").alias("n_updates"),
        )
        .drop("session_window")
    )


def deduplicated_delays(snapshots: DataFrame) -> DataFrame:
    """Deduplicate trip snapshots, then average arrival delays per stop and window.

    Keeps the first snapshot fetched for each feed and header timestamp, regardless of arrival
    order. Only its stop ids and delays are held in state until its window closes.
    """

    def extract_stop_delay(update):
        delay = F.when(
            update["arrival"].isNotNull(), F.zeroifnull(update["arrival"]["delay"])
        )
        return F.struct(update["stop_id"].alias("stop_id"), delay.alias("delay"))

    updates_col = F.transform(
        F.flatten(F.array_compact("entity.trip_update.stop_time_update")),
        extract_stop_delay,
    )
    deduplicated_df = (
        filter_timestamped(snapshots)
        .withColumns(
            {"ts": from_unix_seconds("header.timestamp"), "updates": updates_col}
        )
        .withWatermark("ts", LATENESS)
        .groupBy("feed_name", "header.timestamp", F.window("ts", WINDOW))
        .agg(F.min_by("updates", "snapshot_id").alias("updates"))
    )
    return (
        drop_null_stop_ids(deduplicated_df.select("window", F.inline_outer("updates")))
        .groupBy("stop_id", "window")
        .agg(F.count("*").alias("n_updates"), F.avg("delay").alias("avg_arrival_delay"))
        .select("stop_id", window_bounds()[0], "n_updates", "avg_arrival_delay")
    )


def _get_watermarked_delays(updates: DataFrame) -> DataFrame:
    return select_arrival_delays(drop_null_stop_ids(with_watermark(updates)))


def _replay_updates(
    replay: Replay, transform: Callable[[DataFrame], DataFrame], *event_fields: str
) -> DataFrame:
    source = replay.in_order("stop_updates", "ts", ["stop_id", "ts", *event_fields])
    return replay.append(source, transform)


def sliding_stop_delays_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the updates to compute each stop's five-minute average delay, sliding every minute."""
    replay = Replay(spark, data_dir, output, "sliding-delays")
    return _replay_updates(replay, sliding_delays, "arrival")


def hourly_delay_rollup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the updates to build an hourly rollup of each stop's window averages."""
    replay = Replay(spark, data_dir, output, "hourly-delays")
    return _replay_updates(replay, hourly_rollup, "arrival")


def heat_grid_timeline_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the updates to build a heatmap grid per window, for map playback."""
    build_timeline = partial(heat_timeline, stops=read_table(spark, data_dir, "stops"))
    replay = Replay(spark, data_dir, output, "heat-timeline")
    return _replay_updates(replay, build_timeline, "arrival")


def delay_episodes_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the updates to find periods when a stop's mean delay was at least five minutes."""
    replay = Replay(spark, data_dir, output, "delay-episodes")
    return _replay_updates(replay, delay_episodes, "arrival")


def silent_stops_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the updates to detect inactive stops, which would show a stale delay indefinitely."""
    return _replay_updates(
        Replay(spark, data_dir, output, "silent-stops"), silence_notices
    )


def dedup_snapshot_delays_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the trip snapshots to compute window averages, excluding duplicate polls."""
    replay = Replay(spark, data_dir, output, "deduplicated-delays")
    fields = trip_fields("stop_time_update.stop_id", "stop_time_update.arrival.delay")
    source = replay.in_order("trip_snapshots", "header.timestamp", fields)
    return replay.append(source, deduplicated_delays)
