"""Passenger impact of delays: excess wait times and missed connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import null_if_empty
from stoplag.functions.times import HOUR, scheduled_unix_seconds
from stoplag.operators.joins import lookup_join, merge_join
from stoplag.operators.running import (
    max_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from stoplag.sources.snapshots import (
    CALL_KEY,
    UPDATE_ORDER,
    extract_call_updates,
    read_trip_snapshots,
)
from stoplag.sources.tables import materialize, read_table

# Minimum time needed to transfer, and maximum scheduled wait that still counts as a connection.
MIN_TRANSFER_SECONDS = 120
MAX_TRANSFER_SECONDS = 900

_LINE_STOP_KEY = ["route_id", "direction_id", "stop_id", "start_date"]
_TRANSFER_WINDOW_SECONDS = MAX_TRANSFER_SECONDS - MIN_TRANSFER_SECONDS + 1
_SLOT_KEY = ["station_id", "slot"]
# Up to this many departures per slot, scanning an array is cheaper than sorting by span.
_DEPARTURES_PER_LIST = 256
_SPAN_LEVELS = range(_TRANSFER_WINDOW_SECONDS.bit_length())
_SPAN_KEY = ["station_id", "own_line", "line", "level", "span"]
_ARRIVAL_KEY = [*CALL_KEY, "station_id", "delay"]


def extract_call_events(
    snapshots: DataFrame, stop_times: DataFrame, *events: str
) -> DataFrame:
    """Return each call's arrival or departure events with a non-null ``planned`` time and ``delay``.

    The delay is the latest one reported for the event. The stop ID comes from the timetable.
    """

    def latest_delay(event: str) -> Column:
        delay = F.col(f"update.{event}.delay")
        return F.max_by(
            delay, F.when(delay.isNotNull(), F.struct(*UPDATE_ORDER))
        ).alias(event)

    def build_event_struct(event: str) -> Column:
        planned = scheduled_unix_seconds("start_date", f"{event}_time").alias("planned")
        return F.struct(
            F.lit(event).alias("event"), planned, F.col(event).alias("delay")
        )

    return (
        extract_call_updates(snapshots)
        .groupBy(*CALL_KEY)
        .agg(*map(latest_delay, events))
        .join(stop_times, ["trip_id", "stop_sequence"])
        .select(
            *CALL_KEY, "stop_id", F.inline(F.array(*map(build_event_struct, events)))
        )
        .dropna(subset=["planned", "delay"])
        .withColumn("actual", F.col("planned") + F.col("delay"))
    )


def compute_mean_waits_per_line(departures: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the planned and actual mean wait for a passenger arriving at a random time.

    The mean wait is ``sum(headway ** 2) / (2 * sum(headway))``, so it captures bunching even when
    the number of vehicles matches the timetable.
    """
    departure_counts = materialize(
        departures.join(trips.fillna({"direction_id": -1}), "trip_id")
        .unpivot(_LINE_STOP_KEY, ["planned", "actual"], "kind", "second")
        .groupBy(*_LINE_STOP_KEY, "kind", "second")
        .count()
    )
    hour = F.floor(F.col("second") / HOUR)
    with_previous_departure = with_running_aggregates(
        departure_counts,
        [*_LINE_STOP_KEY, "kind"],
        ["second"],
        hour,
        before=max_before("second"),
    )

    def headway(kind: str) -> Column:
        return F.when(
            F.col("kind") == kind, F.col("second") - F.coalesce("before", "second")
        )

    def mean_wait(kind: str) -> Column:
        return F.try_divide(F.sum(headway(kind) ** 2), 2 * F.sum(headway(kind)))

    return (
        with_previous_departure.groupBy(*_LINE_STOP_KEY)
        .agg(
            F.sum(F.when(F.col("kind") == "actual", F.col("count"))).alias("n_calls"),
            mean_wait("planned").alias("planned_wait"),
            mean_wait("actual").alias("actual_wait"),
            (mean_wait("actual") - mean_wait("planned")).alias("excess_wait"),
            F.max(headway("actual")).alias("max_gap_s"),
        )
        .filter(F.col("n_calls") > 1)
    )


def count_connections_per_arrival(
    events: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count each arrival's scheduled and missed connections to other routes at its station.

    Planned times are bucketed into slots the length of a transfer window, so a window overlaps at
    most two slots. Most slots have few departures, which each arrival scans as an array. At a hub
    that scan would be quadratic in the traffic, so skewed slots are counted by span instead.
    """
    parents = stops.groupBy("stop_id").agg(
        F.min(null_if_empty("parent_station")).alias("parent")
    )
    station_events = materialize(
        lookup_join(merge_join(events, trips, "trip_id"), parents, "stop_id", "left")
        .withColumn("station_id", F.coalesce("parent", "stop_id"))
        .select(*_ARRIVAL_KEY, "event", "route_id", "planned")
    ).withColumn("actual", F.col("planned") + F.col("delay"))

    def slot_index(unix_seconds: Column) -> Column:
        return F.floor(unix_seconds / _TRANSFER_WINDOW_SECONDS)

    planned = F.col("planned")
    slot_start = F.col("slot") * _TRANSFER_WINDOW_SECONDS
    earliest = planned + MIN_TRANSFER_SECONDS
    latest = planned + MAX_TRANSFER_SECONDS
    departures = station_events.filter(F.col("event") == "departure").withColumn(
        "slot", slot_index(planned)
    )
    arrivals = (
        station_events.filter(F.col("event") == "arrival")
        .withColumn("ready", F.col("actual") + MIN_TRANSFER_SECONDS)
        .withColumn(
            "slot", F.explode(F.sequence(slot_index(earliest), slot_index(latest)))
        )
        .withColumn("start", F.greatest(earliest, slot_start))
        .withColumn("end", F.least(latest + 1, slot_start + _TRANSFER_WINDOW_SECONDS))
    )
    slot_counts = departures.groupBy(*_SLOT_KEY).count()
    skewed_slots = materialize(
        slot_counts.filter(F.col("count") > _DEPARTURES_PER_LIST).select(*_SLOT_KEY)
    )
    event_dfs = arrivals, departures
    list_counts = _count_in_lists(
        *(df.join(skewed_slots, _SLOT_KEY, "anti") for df in event_dfs)
    )
    span_counts = _count_by_spans(
        *(df.join(skewed_slots, _SLOT_KEY, "semi") for df in event_dfs)
    )
    return (
        list_counts.unionByName(span_counts)
        .groupBy(*CALL_KEY, "station_id", F.col("delay").alias("arrival_delay"))
        .agg(
            F.sum("connections").alias("n_connections"),
            F.sum("missed").alias("n_missed"),
        )
        .filter(F.col("n_connections") > 0)
    )


def _count_in_lists(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Count ``connections`` and ``missed`` per arrival and slot by scanning the slot's departures."""
    departure_list = F.collect_list(F.struct("route_id", "planned", "actual")).alias(
        "leaving"
    )

    def is_connection(departure: Column) -> Column:
        in_window = (F.col("start") <= departure.planned) & (
            departure.planned < F.col("end")
        )
        return in_window & ~departure.route_id.eqNullSafe(F.col("route_id"))

    missed = F.filter("onward", lambda departure: departure.actual < F.col("ready"))
    return (
        lookup_join(
            arrivals.hint("merge"),
            departures.groupBy(*_SLOT_KEY).agg(departure_list),
            _SLOT_KEY,
        )
        .withColumn("onward", F.filter("leaving", is_connection))
        .select(
            *_ARRIVAL_KEY,
            F.size("onward").alias("connections"),
            F.size(missed).alias("missed"),
        )
        .filter(F.col("connections") > 0)
    )


def _count_by_spans(arrivals: DataFrame, departures: DataFrame) -> DataFrame:
    """Return partial counts that sum to the :func:`_count_in_lists` totals, without a pairwise join.

    Each arrival's window of planned times is split into aligned spans of 1, 2, 4, ... seconds
    (dyadic intervals). Within a span, a running count of departures ordered by actual time gives
    the number that left before the arrival's ``ready`` time. Departures on the arrival's own route
    are counted the same way and subtracted.
    """

    def explode_route_scopes(df: DataFrame) -> DataFrame:
        return df.withColumn("own_line", F.explode(F.lit([False, True]))).withColumn(
            "line", F.when(F.col("own_line"), F.col("route_id")).otherwise("")
        )

    departure_spans = (
        explode_route_scopes(departures)
        .select("*", F.inline(_spans_containing(F.col("planned"))))
        .groupBy(*_SPAN_KEY, F.col("actual").alias("second"))
        .count()
    )
    arrival_spans = (
        explode_route_scopes(arrivals)
        .select("*", F.inline(_spans_covering(F.col("start"), F.col("end"))))
        .withColumns({"second": F.col("ready"), "count": F.lit(0)})
        .select(*_SPAN_KEY, "second", "count", *CALL_KEY, "delay")
    )
    running_counts = with_running_aggregates(
        arrival_spans.unionByName(departure_spans, allowMissingColumns=True),
        _SPAN_KEY,
        ["second", "count", *CALL_KEY],
        gone=sum_before("count"),
        waiting=sum_after("count"),
    )
    sign = F.when(F.col("own_line"), -1).otherwise(1)
    return running_counts.filter(F.col("count") == 0).select(
        *_ARRIVAL_KEY,
        (sign * (F.col("gone") + F.col("waiting"))).alias("connections"),
        (sign * F.col("gone")).alias("missed"),
    )


def _span(level: int, index: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), index.alias("span"))


def _spans_containing(unix_seconds: Column) -> Column:
    return F.array(
        *(_span(level, F.shiftright(unix_seconds, level)) for level in _SPAN_LEVELS)
    )


def _spans_covering(start: Column, end: Column) -> Column:
    """Decompose ``[start, end)`` into aligned power-of-two spans.

    At each level, a span at either end is included if its sibling extends outside the window.
    """
    spans = []
    for level in _SPAN_LEVELS:
        lower = F.shiftright(start - 1, level) + 1
        upper = F.shiftright(end, level)
        for boundary, index in ((lower, lower), (upper, upper - 1)):
            spans.append(
                F.when((lower < upper) & (boundary % 2 != 0), _span(level, index))
            )
    return F.array_compact(F.array(*spans))


def _read_call_events(spark: SparkSession, data_dir: str, *events: str) -> DataFrame:
    call_fields = ("stop_sequence", *(f"{event}.delay" for event in events))
    fields = (
        "trip.trip_id",
        "trip.start_date",
        *(f"stop_time_update.{name}" for name in call_fields),
    )
    snapshots = read_trip_snapshots(spark, data_dir, *fields)
    return extract_call_events(
        snapshots, read_table(spark, data_dir, "stop_times"), *events
    )


def excess_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much longer than scheduled passengers wait for each route at each stop."""
    departures = _read_call_events(spark, data_dir, "departure")
    return compute_mean_waits_per_line(departures, read_table(spark, data_dir, "trips"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arrival's scheduled connections at the station and how many were missed."""
    events = _read_call_events(spark, data_dir, "arrival", "departure")
    trips = read_table(spark, data_dir, "trips")
    stops = read_table(spark, data_dir, "stops")
    return count_connections_per_arrival(events, trips, stops)
