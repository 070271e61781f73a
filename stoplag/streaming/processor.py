"""Processor that consumes the update topic and emits average delays per stop as windows close."""

from __future__ import annotations

import json
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stoplag.functions.times import HOUR, period_index
from stoplag.operators.joins import join_stream
from stoplag.plans.delays import (
    LATENESS,
    LATENESS_SECONDS,
    WINDOW,
    WINDOW_SECONDS,
    stop_delays,
    compute_window_averages,
    with_delays,
)
from stoplag.schemas import STOP_DELAYS, TABLES, TEXT, record
from stoplag.sources.result_messages import (
    decode_result_messages,
    encode_result_message,
)
from stoplag.sources.stops_csv import read_stops_csv, write_stops_csv
from stoplag.sources.storage import SharedPath
from stoplag.sources.tables import read_parquet_folders, read_table, save_report
from stoplag.sources.topics import TextFileTopic, Topic
from stoplag.sources.update_records import get_valid_updates, get_rejected_records
from stoplag.streaming.replay import (
    ReplaySource,
    Delivery,
    Replay,
    assign_range_batches,
)
from stoplag.streaming.runtime import StreamRun, run_append_job

_UPDATE_FIELDS = ("stop_id", "arrival", "departure", "ts")


def with_watermark(updates: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Add a watermark that closes windows once the maximum ``ts`` is ``lateness`` past their end.

    Spark would push downstream filters on ``stop_id``, including the one inferred from a join,
    below the watermark, so updates without a stop would no longer advance it. Making ``stop_id``
    depend on ``ts`` prevents this predicate pushdown.
    """
    stop_id = F.when(F.col("ts").isNotNull(), F.col("stop_id"))
    return updates.withWatermark("ts", lateness).withColumn("stop_id", stop_id)


def start_delay_aggregation(
    run: StreamRun,
    records: DataFrame,
    stops: DataFrame,
    sink: Topic,
    window: str = WINDOW,
    lateness: str = LATENESS,
) -> None:
    """Start a query that aggregates update records into stop delays and writes them to ``sink``."""
    results = stop_delays(
        with_watermark(get_valid_updates(records), lateness), stops, window
    )
    messages = results.select(
        F.col("window_end").alias("ts"), encode_result_message().alias("payload")
    )
    run.start("results", sink.writer(messages))


def load_valid_stops(run: StreamRun, stops_file: str) -> DataFrame:
    """Load the valid stops from a registry file and quarantine invalid lines as ``stop_lines``."""
    stops, invalid_lines = read_stops_csv(run.spark, stops_file)
    run.set_aside_table("stop_lines", invalid_lines)
    return stops


def run_processor(
    source: DataFrame,
    stops_file: str,
    sink: Topic,
    *,
    state: str,
    window: str = WINDOW,
    lateness: str = LATENESS,
    quarantine: str | None = None,
    interval: str | None = None,
) -> Counter[str]:
    """Write average delays from an update stream to ``sink`` and return the quarantine counts.

    To change the stop registry, restart with a different ``stops_file`` and the same ``state``.
    Open windows then close with the new registry, and results already emitted are unchanged.
    """
    with StreamRun(source.sparkSession, state, interval, quarantine) as run:
        run.set_aside(get_rejected_records(source))
        start_delay_aggregation(
            run, source, load_valid_stops(run, stops_file), sink, window, lateness
        )
    return run.counts


def _replay_topic(replay: Replay, records: ReplaySource) -> DataFrame:
    stops = read_table(replay.spark, replay.data_dir, "stops")
    stops_file = replay.path("stops")
    SharedPath(replay.spark, stops_file).write_once(partial(write_stops_csv, stops))
    sink = TextFileTopic(replay.path("results"))
    with replay.running(records.due) as run:
        run.set_aside(get_rejected_records(records.stream))
        start_delay_aggregation(
            run, records.stream, load_valid_stops(run, stops_file), sink
        )
    return decode_result_messages(sink.read(replay.spark))


def stop_delays_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the recorded update topic through the processor, and return its results."""
    replay = Replay(spark, data_dir, output, "processor")
    return _replay_topic(replay, replay.in_order("update_messages", "ts"))


def stop_delays_live_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the processor running between two topics while the recorded updates arrive.

    The topics here are file-based. Given a :class:`~stoplag.sources.topics.KafkaTopic` for each and
    a trigger interval, :func:`run_processor` runs the same queries against a broker.
    """
    replay = Replay(spark, data_dir, output, "processor")
    return _replay_topic(replay, replay.in_order("update_messages", "ts", at_least=2))


def replay_with_new_stops(
    replay: Replay, stops_file: str, cutover_time: int
) -> DataFrame:
    """Replay the updates, switching from the recorded stop registry to ``stops_file``.

    The switch happens at ``cutover_time``, in Unix seconds. Each result's ``edition`` column
    identifies the registry, old or new, that was active when its window closed.
    """

    def assign_batches(df: DataFrame) -> DataFrame:
        batched = assign_range_batches(df, "ts", replay.n_batches("stop_updates"))
        after_cutover = (F.unix_seconds("ts") >= cutover_time).cast("int")
        return batched.withColumn("delivery", 2 * F.col("delivery") + after_cutover)

    updates, pending_batches = replay.in_deliveries(
        "stop_updates", assign_batches, _UPDATE_FIELDS
    )
    recorded_stops = read_table(replay.spark, replay.data_dir, "stops")
    results_dir = replay.path("results")
    for parity, edition in enumerate(("old", "new")):
        if edition_batches := [
            batch for batch in pending_batches if batch.number % 2 == parity
        ]:
            with replay.running(edition_batches) as run:
                stops = (
                    load_valid_stops(run, stops_file)
                    if edition == "new"
                    else recorded_stops
                )
                results = stop_delays(with_watermark(updates), stops)
                run.append(
                    "results",
                    results.withColumn("edition", F.lit(edition)),
                    results_dir,
                )
    schema = StructType([*STOP_DELAYS, *record(edition=TEXT)])
    return read_parquet_folders(
        replay.spark, schema, [results_dir] if pending_batches else []
    )


def stop_delays_restart_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute average delays in hourly batches by ingestion time, restarting for each batch.

    Open windows carry over from one run to the next. Updates for a window that an earlier run has
    emitted are dropped, and each run reports their count under ``late_drops``.
    """
    replay = Replay(spark, data_dir, output, "hourly-processor")
    updates, hourly_batches = replay.in_deliveries(
        "stop_updates",
        lambda df: df.withColumn("delivery", period_index("received_at", HOUR)),
        [*_UPDATE_FIELDS, "received_at"],
    )
    stop_names = read_table(spark, data_dir, "stops", "stop_id", "stop_name")
    averages = compute_window_averages(with_delays(with_watermark(updates)))
    results = join_stream(averages, stop_names, "stop_id").select(
        *stop_names.columns, *averages.columns[1:]
    )
    results_dir = replay.path("results")
    reports_dir = SharedPath(spark, replay.path("late_drops"))
    previous_reports = (
        json.loads((reports_dir / name).read_text()) for name in reports_dir.names()
    )
    max_ts = max((report["newest_ts"] for report in previous_reports), default=None)
    for batch in hourly_batches:
        batch.land()
        run_append_job(results, results_dir, state=replay.state)
        if not (report_path := reports_dir / f"{batch.folder.name}.json").exists():
            max_ts = _report_late_updates(batch, max_ts, report_path)
    return read_parquet_folders(
        spark, results.schema, [results_dir] if hourly_batches else []
    )


def _report_late_updates(
    batch: Delivery, previous_max_ts: int | None, report_path: SharedPath
) -> int:
    """Report the count of updates for closed windows and return the max ``ts`` in Unix seconds.

    Spark's own metric would count all late updates for the same stop and window as one.
    """
    updates = read_parquet_folders(
        report_path.spark, TABLES["stop_updates"], [batch.folder.path]
    )
    closes_at = (
        period_index("ts", WINDOW_SECONDS) + 1
    ) * WINDOW_SECONDS + LATENESS_SECONDS
    n_late, max_ts = updates.agg(
        F.count_if(closes_at <= F.lit(previous_max_ts)),
        F.greatest(F.max(F.unix_seconds("ts")), F.lit(previous_max_ts)),
    ).first()
    metrics = {
        "received_from": batch.number * HOUR,
        "late_drops": n_late,
        "newest_ts": max_ts,
    }
    save_report(report_path.spark, report_path.path, metrics)
    return max_ts
