"""Service alert queries: active times, display texts, affected stops and delay impact."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stoplag.functions.common import length_or_zero
from stoplag.functions.times import HOUR, QUARTER_HOUR
from stoplag.operators.joins import lookup_join, merge_join
from stoplag.operators.picking import get_last_per_key
from stoplag.operators.running import sum_before, with_running_aggregates
from stoplag.plans.delays import select_arrival_delays
from stoplag.session import get_parallelism
from stoplag.sources.snapshots import (
    REPORT_ORDER,
    explode_entities,
    read_alert_snapshots,
    filter_timestamped,
)
from stoplag.sources.tables import materialize, read_table

ALERT_KEY = ("feed_name", "alert_id")
DISPLAY_LANGUAGES = ("de", "en", "fr")
DEFAULT_LANGUAGE = "en"

_ROUTE_GROUP_KEY = ("agency_id", "route_type")
_ALERT_SCOPE_KEY = (*ALERT_KEY, "scope")
_COUNT_COLUMNS = ("n_calls", "n_routes")
_STOPS_PER_BUCKET = 256
_NO_START, _NO_END = -(2**63), 2**63 - 1


def is_full_snapshot() -> Column:
    """Return true for non-differential snapshots, which replace all alerts in their feed."""
    return ~F.col("header.incrementality").eqNullSafe("DIFFERENTIAL")


def extract_alert_changes(snapshots: DataFrame) -> DataFrame:
    """Extract alert upserts and deletes from timestamped snapshots. A null ``alert`` is a delete."""
    is_deleted = ~is_full_snapshot() & F.col("entity.is_deleted").eqNullSafe(True)
    return (
        explode_entities(filter_timestamped(snapshots))
        .filter(F.col("entity.id").isNotNull())
        .select(
            "feed_name",
            F.col("entity.id").alias("alert_id"),
            *REPORT_ORDER,
            F.when(~is_deleted, F.col("entity.alert")).alias("alert"),
        )
    )


def cause_and_effect() -> list[Column]:
    """Return an alert's ``cause`` and ``effect`` columns, with the feed specification's defaults."""
    return [
        F.coalesce("alert.cause", F.lit("UNKNOWN_CAUSE")).alias("cause"),
        F.coalesce("alert.effect", F.lit("UNKNOWN_EFFECT")).alias("effect"),
    ]


def get_latest_alerts(snapshots: DataFrame) -> DataFrame:
    """Return the latest fetched version of each alert, including withdrawn alerts."""
    entities = explode_entities(snapshots).withColumn("alert_id", F.col("entity.id"))
    versions = entities.select(*ALERT_KEY, "entity.alert", "snapshot_id", "entity_pos")
    valid_versions = versions.filter(
        F.col("alert_id").isNotNull() & F.col("alert").isNotNull()
    )
    return get_last_per_key(
        valid_versions, ALERT_KEY, "snapshot_id", "entity_pos"
    ).select(*ALERT_KEY, "alert")


def get_active_alerts_per_quarter_hour(snapshots: DataFrame) -> DataFrame:
    """Return the alerts that were published and active at each quarter hour the snapshots span.

    To avoid replaying the feeds for each quarter hour, each version gets a validity interval. It
    runs from the first quarter hour at which the version is visible until the next version or full
    snapshot takes effect, and is exploded over the range that its active periods span. Only the
    last change before each quarter hour matters, so the window functions sort at most 96 rows per
    day for each alert or feed, regardless of polling frequency.
    """
    snapshot_order = F.struct("header_time", "snapshot_id")
    effective_quarter = F.ceil(F.col("header_time") / QUARTER_HOUR).alias("quarter")
    polls = filter_timestamped(snapshots).withColumn(
        "header_time", F.col("header.timestamp")
    )
    last_quarter = polls.agg(F.floor(F.max("header_time") / QUARTER_HOUR)).scalar()

    later_quarters_window = (
        Window.partitionBy("feed_name")
        .orderBy(F.desc("quarter"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    feed_resets = (
        polls.groupBy("feed_name", effective_quarter)
        .agg(F.max(F.when(is_full_snapshot(), snapshot_order)).alias("cleared"))
        .withColumn(
            "next_clear",
            F.min(F.when(F.col("cleared").isNotNull(), F.col("quarter"))).over(
                later_quarters_window
            ),
        )
    )
    changes = extract_alert_changes(snapshots).select("*", effective_quarter)
    versions = get_last_per_key(
        changes, [*ALERT_KEY, "quarter"], *REPORT_ORDER
    ).withColumn(
        "next_change",
        F.lead("quarter").over(Window.partitionBy(*ALERT_KEY).orderBy("quarter")),
    )

    start_quarter = F.ceil(F.array_min("periods.start") / QUARTER_HOUR)
    end_quarter = F.ceil(F.array_max("periods.end") / QUARTER_HOUR)
    quarter_bounds = {
        "first": F.greatest("quarter", start_quarter),
        "last": F.least(
            F.least("next_change", "next_clear", end_quarter) - 1, last_quarter
        ),
    }
    shown_at = F.col("shown") * QUARTER_HOUR
    is_active = F.exists(
        "periods",
        lambda period: (period["start"] <= shown_at) & (shown_at < period["end"]),
    )
    return (
        versions.filter(F.col("alert").isNotNull())
        .join(feed_resets, ["feed_name", "quarter"])
        .withColumn("periods", _active_periods())
        .withColumns(quarter_bounds)
        .filter(F.col("cleared").isNull() | (snapshot_order >= F.col("cleared")))
        .filter(F.col("first") <= F.col("last"))
        .withColumn("shown", F.explode(F.sequence("first", "last")))
        .filter(is_active)
        .select(
            F.timestamp_seconds(shown_at).alias("shown_at"),
            *ALERT_KEY,
            *cause_and_effect(),
        )
    )


def resolve_display_texts(
    alerts: DataFrame,
    languages: Sequence[str] = DISPLAY_LANGUAGES,
    default_language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Resolve alert texts per display language, falling back to the default, then untagged text."""
    per_language = alerts.withColumn("ui_language", F.explode(F.lit(list(languages))))
    with_header = per_language.withColumn(
        "header", _select_translation("alert.header_text", default_language)
    )
    return with_header.select(
        *ALERT_KEY,
        "ui_language",
        F.col("header.text").alias("header_text"),
        _select_translation("alert.description_text", default_language)["text"].alias(
            "description_text"
        ),
        F.coalesce("header.rule", F.lit("none")).alias("header_choice"),
    )


def _select_translation(text_column: str, default_language: str) -> Column:
    def ascii_lower(tag: Column) -> Column:
        return F.translate(tag, ascii_uppercase, ascii_lowercase)

    def find_translation(tag: Column, rule: str) -> Column:
        matches = F.filter(
            f"{text_column}.translation",
            lambda entry: entry.isNotNull()
            & ascii_lower(entry["language"]).eqNullSafe(ascii_lower(tag)),
        )
        first_match = F.get(matches, 0)
        return F.when(
            first_match.isNotNull(),
            F.struct(first_match["text"].alias("text"), F.lit(rule).alias("rule")),
        )

    return F.coalesce(
        find_translation(F.col("ui_language"), "language"),
        find_translation(F.lit(default_language), "default"),
        find_translation(F.lit(None), "untagged"),
    )


def find_affected_stops(
    alerts: DataFrame, stop_times: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count the scheduled calls and routes matched by each alert's selectors, per stop.

    A ``group`` is the set of routes for an agency, a mode, an agency-mode pair or the whole
    network. An alert's ``scope`` is the groups it selects without a stop filter. Scopes produce
    most of the output, so each distinct scope is aggregated once and then fanned out to its alerts
    with no further shuffle. Only stops matched by a stop, route or trip selector are aggregated
    per alert.
    """
    selectors = materialize(
        alerts.withColumn("scope", _alert_scope())
        .select(*_ALERT_SCOPE_KEY, F.inline("alert.informed_entity"))
        .select(
            *_ALERT_SCOPE_KEY, "trip.trip_id", "route_id", "stop_id", *_ROUTE_GROUP_KEY
        )
        .dropna(how="all", subset=["trip_id", "route_id", "stop_id", *_ROUTE_GROUP_KEY])
        .withColumn("group", F.struct(*_ROUTE_GROUP_KEY))
        .drop(*_ROUTE_GROUP_KEY)
        .distinct()
    )
    route_stops = materialize(
        merge_join(stop_times, trips, "trip_id", "left")
        .groupBy("route_id", "stop_id")
        .agg(F.count("*").alias("route_calls"))
    )
    group_totals = materialize(
        _with_route_groups(route_stops, routes)
        .withColumn("group", F.explode("groups"))
        .groupBy("group", "stop_id")
        .agg(
            F.sum("route_calls").alias("n_calls"), F.count("route_id").alias("n_routes")
        )
    )
    matches = _with_route_groups(
        _match_trip_and_route_selectors(selectors, route_stops, stop_times, trips),
        routes,
    )
    direct_stops = materialize(_find_directly_affected_stops(selectors, matches))
    return _count_direct_matches(direct_stops, group_totals).unionByName(
        _count_scope_matches(selectors, direct_stops, group_totals)
    )


def _alert_scope() -> Column:
    def to_scope_group(selector: Column) -> Column:
        target_id = F.coalesce(
            selector["trip"]["trip_id"], selector.route_id, selector.stop_id
        )
        has_group = selector.agency_id.isNotNull() | selector.route_type.isNotNull()
        return F.when(
            has_group & target_id.isNull(),
            _route_group(selector.agency_id, selector.route_type),
        )

    groups = F.array_compact(F.transform("alert.informed_entity", to_scope_group))
    return F.sort_array(F.array_distinct(groups))


def _route_group(agency: Column | None = None, mode: Column | None = None) -> Column:
    return F.struct(
        F.lit(agency).cast("string").alias("agency_id"),
        F.lit(mode).cast("int").alias("route_type"),
    )


def _with_route_groups(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``groups`` each row's route belongs to. Unknown routes get only the network group."""
    agency, mode = map(F.col, _ROUTE_GROUP_KEY)
    route_groups = F.array(
        _route_group(),
        _route_group(agency),
        _route_group(mode=mode),
        _route_group(agency, mode),
    )
    groups_per_route = (
        routes.withColumn("group", F.explode(route_groups))
        .groupBy("route_id")
        .agg(F.sort_array(F.collect_set("group")).alias("groups"))
    )
    joined = lookup_join(df.hint("merge"), groups_per_route, "route_id", "left")
    return joined.withColumn("groups", F.coalesce("groups", F.array(_route_group())))


def _match_trip_and_route_selectors(
    selectors: DataFrame,
    route_stops: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
) -> DataFrame:
    """Join trip selectors to their stop times, and route selectors to ``route_calls`` per stop.

    Timetable rows are keyed both with and without their stop ID, so an equi-join matches each
    selector to only the stops it covers.
    """

    def join_on_optional_stop(
        selector_df: DataFrame, timetable_df: DataFrame, key: str
    ) -> DataFrame:
        stop_key = F.struct(key, "stop_id")
        wildcard_key = F.struct(key, F.lit(None).alias("stop_id"))
        keyed_df = timetable_df.withColumn(
            "at", F.explode(F.array(stop_key, wildcard_key))
        )
        return merge_join(
            selector_df.withColumn("at", stop_key).drop(key, "stop_id"), keyed_df, "at"
        )

    route_selectors = selectors.filter(F.isnull("trip_id") & F.isnotnull("route_id"))
    trip_selectors = selectors.filter(F.isnotnull("trip_id")).withColumnRenamed(
        "route_id", "named_route"
    )
    valid_trip_selectors = merge_join(
        trip_selectors, trips.select("trip_id", "route_id"), "trip_id", "left"
    ).filter(F.isnull("named_route") | (F.col("named_route") == F.col("route_id")))
    trip_matches = join_on_optional_stop(
        valid_trip_selectors,
        stop_times.select("trip_id", "stop_sequence", "stop_id"),
        "trip_id",
    )
    return join_on_optional_stop(route_selectors, route_stops, "route_id").unionByName(
        trip_matches, allowMissingColumns=True
    )


def _find_directly_affected_stops(
    selectors: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the stops matched by each alert's stop, route or trip selectors.

    Each row has the groups ``selected`` at that stop and the counts of matches outside those groups.
    """
    trip_call_count = F.count_distinct(F.struct("trip_id", "stop_sequence"))
    route_matches = (
        matches.filter(F.array_contains("groups", F.col("group")))
        .groupBy(*_ALERT_SCOPE_KEY, "stop_id", "route_id", "groups")
        .agg(F.coalesce(F.max("route_calls"), trip_call_count).alias("calls"))
        .select(
            *_ALERT_SCOPE_KEY,
            "stop_id",
            F.struct("route_id", "groups", "calls").alias("line"),
        )
    )
    stop_selectors = selectors.filter(
        F.isnull("trip_id") & F.isnull("route_id") & F.isnotnull("stop_id")
    )
    uncovered_routes = F.filter(
        "lines", lambda route: ~F.arrays_overlap(route["groups"], "selected")
    )
    call_count = F.aggregate(
        uncovered_routes, F.lit(0).cast("long"), lambda acc, route: acc + route["calls"]
    )
    return (
        stop_selectors.unionByName(route_matches, allowMissingColumns=True)
        .groupBy(*_ALERT_SCOPE_KEY, "stop_id")
        .agg(
            F.collect_set("group").alias("here"), F.collect_list("line").alias("lines")
        )
        .withColumn("selected", F.array_union("scope", "here"))
        .select(
            *_ALERT_SCOPE_KEY,
            "stop_id",
            "selected",
            call_count.alias("n_calls"),
            F.size(F.array_compact(uncovered_routes["route_id"])).alias("n_routes"),
        )
    )


def _count_direct_matches(
    direct_stops: DataFrame, group_totals: DataFrame
) -> DataFrame:
    join_key = F.struct("group", "stop_id").alias("at")
    terms = _expand_inclusion_exclusion_terms(direct_stops, "selected").select(
        *ALERT_KEY, "stop_id", "sign", join_key
    )
    group_terms = merge_join(
        terms, group_totals.select(join_key, *_COUNT_COLUMNS), "at"
    ).drop("at")
    uncovered_terms = direct_stops.withColumn("sign", F.lit(1)).select(
        *group_terms.columns
    )
    return _sum_signed_terms(group_terms.unionByName(uncovered_terms), *ALERT_KEY)


def _count_scope_matches(
    selectors: DataFrame, direct_stops: DataFrame, group_totals: DataFrame
) -> DataFrame:
    """Count calls and routes at the stops matched only by an alert's scope."""
    has_scope = F.size("scope") > 0
    alert_scopes = selectors.filter(has_scope).select(*_ALERT_SCOPE_KEY)
    terms = _expand_inclusion_exclusion_terms(
        alert_scopes.select("scope").distinct(), "scope"
    )
    scope_totals = materialize(
        _sum_signed_terms(_fan_out_to_stops(terms, group_totals, "group"), "scope")
    )
    alerts = (
        direct_stops.filter(has_scope)
        .select(*_ALERT_SCOPE_KEY, F.struct("stop_id").alias("own"))
        .unionByName(alert_scopes, allowMissingColumns=True)
        .groupBy(*_ALERT_SCOPE_KEY)
        .agg(F.collect_list("own").alias("own"))
    )
    alert_stops = _fan_out_to_stops(alerts, scope_totals, "scope", skip="own")
    return alert_stops.select(*ALERT_KEY, "stop_id", *_COUNT_COLUMNS)


def _expand_inclusion_exclusion_terms(df: DataFrame, groups_column: str) -> DataFrame:
    """Explode ``groups_column`` into the (``group``, ``sign``) terms that sum to the groups' union.

    Groups contained in a broader one are dropped. The only remaining overlaps are between agencies
    and modes, so the intersection of each such pair is subtracted.
    """

    def to_signed_terms(groups: Column, sign: int) -> Column:
        return F.transform(
            groups,
            lambda group: F.struct(group.alias("group"), F.lit(sign).alias("sign")),
        )

    def is_maximal(group: Column) -> Column:
        supersets = F.array(
            _route_group(),
            _route_group(group.agency_id),
            _route_group(mode=group.route_type),
        )
        return ~F.arrays_overlap(F.array_remove(supersets, group), groups_column)

    agencies = F.filter("widest", lambda group: group.route_type.isNull())["agency_id"]
    modes = F.filter("widest", lambda group: group.agency_id.isNull())["route_type"]
    intersections = F.transform(
        "agencies",
        lambda agency: F.transform("modes", lambda mode: _route_group(agency, mode)),
    )
    terms = F.concat(
        to_signed_terms(F.col("widest"), 1),
        to_signed_terms(F.flatten(intersections), -1),
    )
    return (
        df.withColumn("widest", F.filter(groups_column, is_maximal))
        .withColumns(
            {"agencies": F.array_compact(agencies), "modes": F.array_compact(modes)}
        )
        .select(*df.columns, F.inline(terms))
    )


def _sum_signed_terms(terms: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(F.col("sign") * F.col(name)).alias(name) for name in _COUNT_COLUMNS)
    return terms.groupBy(*keys, "stop_id").agg(*sums).filter(F.col("n_calls") > 0)


def _fan_out_to_stops(
    df: DataFrame, stops: DataFrame, key: str, skip: str | None = None
) -> DataFrame:
    """Join each row to ``stops`` on ``key``, excluding the stops in its array column ``skip``.

    Spark sizes tasks by their input, but this join's output is far larger. Each key's stops are
    therefore hashed into small buckets, which are repartitioned across all tasks.
    """

    def get_bucket(stop_id: Column) -> Column:
        return F.pmod(F.xxhash64(stop_id), "shares")

    bucket_counts = stops.groupBy(key).agg(
        F.ceil(F.count("*") / _STOPS_PER_BUCKET).alias("shares")
    )
    bucketed_stops = lookup_join(stops.hint("merge"), bucket_counts, key).withColumn(
        "share", get_bucket(F.col("stop_id"))
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    replicated = lookup_join(df.hint("merge"), bucket_counts, key).withColumn(
        "share", all_buckets
    )
    if skip:
        bucket_exclusions = F.filter(
            skip, lambda stop: get_bucket(stop.stop_id) == F.col("share")
        )
        replicated = replicated.withColumn(skip, bucket_exclusions)
    num_partitions = get_parallelism(df.sparkSession)
    join_sides = (
        side.drop("shares").repartition(num_partitions, key, "share")
        for side in (replicated, bucketed_stops)
    )
    joined = merge_join(*join_sides, [key, "share"])
    return (
        joined.filter(~F.array_contains(skip, F.struct("stop_id"))) if skip else joined
    )


def compare_delays_during_alerts(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare arrival delays during and outside each alert's active periods, per referenced stop.

    Joining alerts directly to updates would cause row explosion at busy stops with many alerts.
    Instead, running totals of delays are computed per stop, and a period's total is the difference
    between the running totals at its end and start.
    """
    boundaries = materialize(_explode_period_boundaries(alerts))
    delays_per_second = (
        select_arrival_delays(updates)
        .groupBy("stop_id", F.unix_seconds("ts").alias("second"))
        .agg(F.count("delay").alias("delays"), F.sum("delay").alias("total"))
        .join(boundaries.select("stop_id").distinct(), "stop_id", "left_semi")
    )
    # Boundary rows have a null count, so they sort before updates in the same second.
    boundary_times = boundaries.select("stop_id", "second").distinct()
    running_totals = with_running_aggregates(
        materialize(
            delays_per_second.unionByName(boundary_times, allowMissingColumns=True)
        ),
        keys=["stop_id"],
        order=["second", "delays"],
        block=F.floor(F.col("second") / HOUR),
        delays_before=sum_before("delays"),
        total_before=sum_before("total"),
    ).filter(F.col("delays").isNull())

    def build_delay_aggregates(suffix: str, sign: Column) -> list[Column]:
        count, total = (
            F.sum(sign * F.col(name)) for name in ("delays_before", "total_before")
        )
        return [
            count.alias(f"n_{suffix}"),
            F.try_divide(total, count).alias(f"avg_{suffix}"),
        ]

    during_sign = F.col("sign")
    outside_sign = F.when(during_sign == 0, 1).otherwise(-during_sign)
    return (
        boundaries.join(running_totals, ["stop_id", "second"])
        .groupBy(*ALERT_KEY, "stop_id")
        .agg(
            *build_delay_aggregates("during", during_sign),
            *build_delay_aggregates("outside", outside_sign),
        )
    )


def _explode_period_boundaries(alerts: DataFrame) -> DataFrame:
    """Return each ``second`` at which a running total is needed, per alert and referenced stop.

    ``sign`` is -1 at a period's start, 1 at its end, and 0 for the sentinel row used to look up the
    grand total. Overlapping periods are clipped to start where earlier ones end, which avoids
    double counting.
    """
    earlier_periods_window = (
        Window.partitionBy(*ALERT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stops = F.array_distinct(F.array_compact("alert.informed_entity.stop_id"))
    periods = alerts.select(
        *ALERT_KEY, stops.alias("stops"), F.inline(_active_periods())
    ).withColumn("covered_until", F.max("end").over(earlier_periods_window))
    clipped_start = F.greatest("start", "covered_until")

    def build_boundary(second: Column, sign: int, condition: Column) -> Column:
        return F.when(
            condition, F.struct(second.alias("second"), F.lit(sign).alias("sign"))
        )

    boundaries = F.array(
        build_boundary(clipped_start, -1, clipped_start < F.col("end")),
        build_boundary(F.col("end"), 1, clipped_start < F.col("end")),
        build_boundary(F.lit(_NO_END), 0, F.col("covered_until").isNull()),
    )
    return periods.select(
        *ALERT_KEY, "stops", F.inline(F.array_compact(boundaries))
    ).select(*ALERT_KEY, F.explode("stops").alias("stop_id"), "second", "sign")


def _active_periods() -> Column:
    """Return an alert's active periods with null bounds filled in. No periods means always active."""

    def fill_bounds(period: Column) -> Column:
        return F.struct(
            F.coalesce(period["start"], F.lit(_NO_START)).alias("start"),
            F.coalesce(period["end"], F.lit(_NO_END)).alias("end"),
        )

    periods = F.col("alert.active_period")
    return F.transform(
        F.when(length_or_zero(periods) > 0, periods).otherwise(F.lit([None])),
        fill_bounds,
    )


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List which alerts passengers should have been shown at each quarter hour."""
    snapshots = read_alert_snapshots(
        spark, data_dir, "active_period", "cause", "effect"
    )
    return get_active_alerts_per_quarter_hour(snapshots)


def alert_display_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each alert's header and description for every display language."""
    snapshots = read_alert_snapshots(spark, data_dir, "header_text", "description_text")
    return resolve_display_texts(get_latest_alerts(snapshots))


def alert_affected_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand alerts on agencies, routes, modes, trips and stops into the stops they affect."""
    alerts = get_latest_alerts(read_alert_snapshots(spark, data_dir, "informed_entity"))
    timetable = (
        read_table(spark, data_dir, name) for name in ("stop_times", "trips", "routes")
    )
    return find_affected_stops(alerts, *timetable)


def delays_under_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a stop's arrival delays during and outside each alert that references it."""
    snapshots = read_alert_snapshots(
        spark, data_dir, "active_period", "informed_entity.stop_id"
    )
    return compare_delays_during_alerts(
        get_latest_alerts(snapshots), read_table(spark, data_dir, "stop_updates")
    )
