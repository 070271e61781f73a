"""Join the two live feeds to enrich each vehicle position with its current trip delay.

A stream-stream join would match every report to all recent delays of its trip run, in one task per
run. Instead, both feeds are unioned into one event table, where an as-of join gives each report
only the latest delay. This needs no watermark, so the newest reports appear immediately, and either
feed may lag by any amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stoplag.functions.times import QUARTER_HOUR
from stoplag.operators.joins import lookup_join
from stoplag.operators.picking import get_last_per_key
from stoplag.sources.snapshots import (
    REPORT_ORDER,
    RUN_KEY,
    filter_timestamped,
    trip_fields,
    trip_updates,
    vehicle_fields,
    vehicle_reports,
)
from stoplag.sources.tables import cached
from stoplag.sources.versioned import LayeredTable
from stoplag.streaming.replay import Replay
from stoplag.streaming.runtime import StreamRun

# Maximum age of a trip delay that can still be joined to a position.
MAX_AGE_SECONDS = 60

_RUN_FIELDS = ("trip.trip_id", "trip.start_date")
VEHICLE_FIELDS = vehicle_fields(*_RUN_FIELDS, "vehicle.id", "position")
TRIP_FIELDS = trip_fields(*_RUN_FIELDS, "delay")

_EVENT_KEY_COLUMNS = ["quarter", *RUN_KEY, "header_time"]


def extract_run_events(
    vehicle_snapshots: DataFrame, trip_snapshots: DataFrame
) -> DataFrame:
    """Union both feeds into trip run events, each a position (``report``) or a delay (``stated``).

    A delay is copied to every ``quarter`` hour bucket it can match, so buckets join independently.
    """
    report_struct = F.struct(
        "snapshot_id",
        "entity_pos",
        F.col("vehicle.id").alias("vehicle_id"),
        "position.latitude",
        "position.longitude",
    )
    reports_df = vehicle_reports(filter_timestamped(vehicle_snapshots)).select(
        _quarter_hour_bucket(0).alias("quarter"),
        *_RUN_FIELDS,
        "header_time",
        report_struct.alias("report"),
    )
    bucket_col = F.explode(
        F.sequence(_quarter_hour_bucket(0), _quarter_hour_bucket(MAX_AGE_SECONDS))
    ).alias("quarter")
    delay_struct = F.struct(*REPORT_ORDER, "delay").alias("stated")
    delays_df = (
        trip_updates(filter_timestamped(trip_snapshots))
        .filter(F.col("delay").isNotNull())
        .select(bucket_col, *_RUN_FIELDS, "header_time", delay_struct)
    )
    return reports_df.unionByName(delays_df, allowMissingColumns=True).dropna(
        subset=list(RUN_KEY)
    )


def with_latest_delay(events_df: DataFrame) -> DataFrame:
    """Join each position report to the latest delay (``stated``) as of its timestamp.

    Events are pre-aggregated to one row per trip run and second, so a window partition sorts at
    most 960 rows, regardless of how many entities reference the run.
    """
    running_window = Window.partitionBy("quarter", *RUN_KEY).orderBy("header_time")
    latest_delays_df = (
        events_df.groupBy(*_EVENT_KEY_COLUMNS)
        .agg(F.max("stated").alias("stated"))
        .withColumn("stated", F.max("stated").over(running_window))
    )
    reports_df = events_df.filter(F.col("report").isNotNull()).drop("stated")
    return lookup_join(reports_df, latest_delays_df, _EVENT_KEY_COLUMNS)


def get_incremental_matches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return reports with a recent enough delay, where the report or the delay is in ``new_df``.

    ``stated`` identifies the matched delay, so that a newer one can supersede it.
    """

    def with_new_flag(events_df: DataFrame, is_new: bool) -> DataFrame:
        flagged_cols = {
            name: F.col(name).withField("new", F.lit(is_new))
            for name in ("report", "stated")
        }
        return events_df.withColumns(flagged_cols)

    matched_df = with_latest_delay(
        with_new_flag(existing_df, False).unionByName(with_new_flag(new_df, True))
    )
    age = F.col("header_time") - F.col("stated.header_time")
    return matched_df.filter(
        F.expr("report.new OR stated.new") & (age <= MAX_AGE_SECONDS)
    ).select(
        "report.snapshot_id",
        "report.entity_pos",
        "report.vehicle_id",
        "trip_id",
        "report.latitude",
        "report.longitude",
        F.col("stated.delay").alias("delay_s"),
        age.alias("age_s"),
        F.col("stated").dropFields("delay", "new").alias("stated"),
    )


def _get_latest_matches(matches: DataFrame) -> DataFrame:
    return get_last_per_key(matches, ["snapshot_id", "entity_pos"], "stated")


def _quarter_hour_bucket(offset_seconds: int) -> Column:
    return F.floor(
        (F.col("header_time").cast("double") + offset_seconds) / QUARTER_HOUR
    )


def run_vehicle_delays(
    vehicle_snapshots: DataFrame,
    trip_snapshots: DataFrame,
    table_path: str,
    *,
    state: str,
    interval: str | None = None,
) -> None:
    """Maintain a table of position reports with the latest delay of their trip run.

    Events are stored separately, in the ``state`` folder. Each micro-batch reads only the events
    within a minute of its time range, and writes only its own events and the resulting matches.
    """
    spark = vehicle_snapshots.sparkSession
    events_df = extract_run_events(vehicle_snapshots, trip_snapshots)
    events_table = LayeredTable(spark, f"{state}/events").create(events_df.schema)
    matches_table = LayeredTable(spark, table_path).create(
        get_incremental_matches(events_table.read(), events_table.read()).schema
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        if events_table.last_change() == change_id:
            return
        with cached(batch_df):
            range_aggs = (
                F.min("header_time"),
                F.max("header_time"),
                F.collect_set("quarter"),
            )
            min_time, max_time, buckets = batch_df.agg(*range_aggs).first()
            if not buckets:
                return
            if matches_table.last_change() != change_id:
                time_filter = f"header_time BETWEEN {min_time - MAX_AGE_SECONDS} AND {max_time + MAX_AGE_SECONDS}"
                existing_df = (
                    events_table.read()
                    .filter(time_filter)
                    .filter(F.col("quarter").isin(buckets))
                )
                matches_table.merge(
                    get_incremental_matches(existing_df, batch_df),
                    _get_latest_matches,
                    change_id,
                )
            events_table.merge(batch_df, lambda df: df, change_id)

    with StreamRun(spark, state, interval) as run:
        run.for_each_batch("reports", events_df, process_batch)


def read_vehicle_delays(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest match per report from the table written by :func:`run_vehicle_delays`."""
    return _get_latest_matches(LayeredTable(spark, table_path).read()).drop("stated")


def vehicle_delay_join_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay both feeds concurrently, and return the positions that have a current trip delay."""
    replay = Replay(spark, data_dir, output, "vehicle-delays")
    vehicles_df = replay.follow("vehicle_snapshots", VEHICLE_FIELDS)
    trips_df = replay.follow("trip_snapshots", TRIP_FIELDS)
    run_vehicle_delays(vehicles_df, trips_df, replay.path("table"), state=replay.state)
    return read_vehicle_delays(spark, replay.path("table"))
