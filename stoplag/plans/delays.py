"""Core pipeline: average arrival and departure delays per stop and window, with stop details.

These transformations support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.events import event_delay, register_event_delay
from stoplag.functions.times import utc_date
from stoplag.operators.joins import join_stream
from stoplag.schemas import (
    STOP_DELAYS,
    STOPS,
    TABLES,
    TOPIC_RECORD,
    prune_schema,
    require_schema,
)
from stoplag.sources.result_messages import parse_wire_format, encode_result_message
from stoplag.sources.tables import (
    append_to_quarantine,
    resolve_output_folder,
    read_table,
    table_path,
)
from stoplag.sources.topics import TextFileTopic
from stoplag.sources.update_records import get_valid_updates, get_rejected_records

WINDOW_SECONDS = 30
WINDOW = f"{WINDOW_SECONDS} seconds"
# Allowed lateness (watermark delay) for out-of-order updates in a stream.
LATENESS_SECONDS = 20
LATENESS = f"{LATENESS_SECONDS} seconds"

# Stop registry columns included in the output.
STOP_DETAIL_COLUMNS = [
    name for name in STOP_DELAYS.fieldNames() if name in STOPS.fieldNames()
]

_UPDATES_SCHEMA = prune_schema(
    TABLES["stop_updates"], "stop_id", "arrival", "departure", "ts"
)

_STOP_DELAYS_QUERY = """
SELECT stop_id, stop_name, stop_lat, stop_lon, location_type, vehicle_type,
       avg_departure_delay, avg_arrival_delay,
       window.start AS window_start, window.end AS window_end
FROM (
    SELECT stop_id, window,
           avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
    FROM (
        SELECT stop_id, ts,
               event_delay(departure) AS departure_delay, event_delay(arrival) AS arrival_delay
        FROM IDENTIFIER(:updates)
    )
    GROUP BY stop_id, window(ts, :length)
)
JOIN IDENTIFIER(:stops) USING (stop_id)
"""


def with_delays(updates: DataFrame) -> DataFrame:
    """Replace the ``arrival`` and ``departure`` JSON columns with their extracted delays."""
    delays = {
        f"{event}_delay": event_delay(event) for event in ("arrival", "departure")
    }
    return updates.withColumns(delays).drop("arrival", "departure")


def select_arrival_delays(updates: DataFrame, *keep: str) -> DataFrame:
    """Select ``stop_id``, ``ts``, arrival ``delay`` and ``keep``, the input to most reports."""
    return updates.select("stop_id", "ts", event_delay("arrival").alias("delay"), *keep)


def drop_null_stop_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``stop_id``."""
    return df.filter(F.col("stop_id").isNotNull())


def window_bounds() -> list[Column]:
    """Return the ``window_start`` and ``window_end`` columns from the ``window`` struct."""
    return [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]


def aggregate_per_stop_window(
    delays: DataFrame, *aggregates: Column, window: str = WINDOW
) -> DataFrame:
    """Aggregate by ``stop_id`` and a tumbling ``window`` over ``ts``.

    The output has one row per stop and window, so busy stops cause no downstream skew. Streaming
    queries group by the window struct because it carries the watermark. Batch queries group by the
    window bounds, which is faster.
    """
    if delays.isStreaming:
        return delays.groupBy("stop_id", F.window("ts", window)).agg(*aggregates)
    return (
        delays.withColumn("window", F.window("ts", window))
        .groupBy("stop_id", "window.start", "window.end")
        .agg(F.struct("window.start", "window.end").alias("window"), *aggregates)
        .drop("start", "end")
    )


def compute_window_averages(
    delays: DataFrame, window: str = WINDOW, whole_seconds: bool = False
) -> DataFrame:
    """Count updates and average delays per stop and window; ``whole_seconds`` truncates means."""

    def mean(name: str) -> Column:
        return (
            F.expr(f"sum({name}) div nullif(count({name}), 0)")
            if whole_seconds
            else F.avg(name)
        )

    means = {f"avg_{name}": mean(name) for name in ("departure_delay", "arrival_delay")}
    return aggregate_per_stop_window(
        delays,
        F.count("*").alias("n_updates"),
        *(expr.alias(name) for name, expr in means.items()),
        window=window,
    ).select("stop_id", *window_bounds(), "n_updates", *means)


def compute_arrival_averages(updates: DataFrame) -> DataFrame:
    """Average arrival delays per stop and window, excluding null stop IDs and null averages."""
    delays = select_arrival_delays(drop_null_stop_ids(updates))
    return (
        aggregate_per_stop_window(delays, F.avg("delay").alias("avg_delay"))
        .filter(F.col("avg_delay").isNotNull())
        .select("stop_id", F.col("window.start").alias("window_start"), "avg_delay")
    )


def stop_delays(
    updates: DataFrame, stops: DataFrame, window: str = WINDOW
) -> DataFrame:
    """Join window averages to the stop registry, repeating them for each matching registry row.

    Aggregating first reduces the join input to one row per stop and window. The registry is
    broadcast if it is below the size threshold and shuffled otherwise.
    """
    averages = compute_window_averages(with_delays(updates), window)
    stop_details = stops.select(*STOP_DETAIL_COLUMNS)
    if averages.isStreaming:
        enriched = join_stream(averages, stop_details, "stop_id")
    else:
        enriched = averages.join(stop_details, "stop_id")
    return enriched.select(*STOP_DELAYS.fieldNames())


def stop_delays_from_sql(
    spark: SparkSession, updates_table: str, stops_table: str, window: str = WINDOW
) -> DataFrame:
    """Run the Spark SQL equivalent of :func:`stop_delays` on two named tables or views."""
    require_schema(spark.table(updates_table), _UPDATES_SCHEMA, updates_table)
    require_schema(spark.table(stops_table), STOPS, stops_table)
    register_event_delay(spark)
    return spark.sql(
        _STOP_DELAYS_QUERY,
        args={"updates": updates_table, "stops": stops_table, "length": window},
    )


def run_backfill(
    spark: SparkSession,
    updates_path: str,
    stops_path: str,
    output: str,
    window: str = WINDOW,
) -> DataFrame:
    """Backfill stop delays, partitioned by UTC ``date``, and return the full output table.

    The input is a table of historical stop updates or of topic records, such as the archive. A
    rerun overwrites only the date partitions it produces results for. Records that cannot be parsed
    are counted in the log and quarantined in ``<output>-rejected`` with their rejection reason.
    """
    history = spark.read.parquet(updates_path)
    if "payload" in history.columns:
        records = require_schema(history, TOPIC_RECORD, updates_path)
        append_to_quarantine(
            get_rejected_records(records), f"{output.rstrip('/')}-rejected"
        )
        history = get_valid_updates(records)
    updates = require_schema(history, _UPDATES_SCHEMA, updates_path)
    stops = require_schema(spark.read.parquet(stops_path), STOPS, stops_path)
    (
        stop_delays(updates, stops, window)
        .withColumn("date", utc_date("window_start"))
        .hint("rebalance", "date")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(output, mode="overwrite", partitionBy="date")
    )
    return spark.read.schema(STOP_DELAYS).parquet(output).drop("date")


def stop_delays_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average delays per stop and 30 s window from recorded updates, with stop details."""
    updates = read_table(spark, data_dir, "stop_updates")
    return stop_delays(updates, read_table(spark, data_dir, "stops"))


def stop_delays_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stop delays in SQL via the ``recorded_updates`` and ``recorded_stops`` temp views."""
    read_table(spark, data_dir, "stop_updates").createOrReplaceTempView(
        "recorded_updates"
    )
    read_table(spark, data_dir, "stops").createOrReplaceTempView("recorded_stops")
    return stop_delays_from_sql(spark, "recorded_updates", "recorded_stops")


def stop_delays_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute stop delays from the full update history and write them to a table."""
    updates_path = table_path(data_dir, "stop_updates")
    stops_path = table_path(data_dir, "stops")
    return run_backfill(
        spark,
        updates_path,
        stops_path,
        resolve_output_folder(spark, output, "stop-delays"),
    )


def reprocess_update_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute stop delays from raw topic records, including late records and trailing windows."""
    records_path = table_path(data_dir, "update_messages")
    stops_path = table_path(data_dir, "stops")
    return run_backfill(
        spark,
        records_path,
        stops_path,
        resolve_output_folder(spark, output, "stop-delays"),
    )


def extract_event_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each update's arrival and departure delays as typed columns."""
    updates = read_table(spark, data_dir, "stop_updates")
    return with_delays(
        updates.select("update_id", "stop_id", "ts", "arrival", "departure")
    )


def stop_window_integer_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute update counts and integer averages per window, keeping unknown and null stop IDs."""
    updates = read_table(spark, data_dir, "stop_updates")
    return compute_window_averages(with_delays(updates), whole_seconds=True)


def export_stop_delays_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write stop delays as JSON result messages and read them back as a consumer would."""
    topic = TextFileTopic(resolve_output_folder(spark, output, "result-messages"))
    topic.write(
        stop_delays_batch(spark, data_dir).select(
            encode_result_message().alias("payload")
        )
    )
    return parse_wire_format(topic.read(spark))
