"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.audits`."""

from stoplag.functions.expressions_sql import (
    event_delay,
    from_unix_seconds,
    is_json_object,
    floor_to_period,
    to_unix_seconds,
)
from stoplag.sources.inputs_sql import TRIP_UPDATES, UPDATES, entities_subquery

LATE_UPDATE_AUDIT = f"""
WITH {UPDATES}, marked AS (
    SELECT *, max(ts) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark
    FROM updates
)
SELECT {from_unix_seconds("win")} AS window_start, count(*) AS n_updates,
       count(*) FILTER (ts < high_mark) AS n_out_of_order,
       count(*) FILTER (win + 30 + 20 <= {to_unix_seconds("high_mark")}) AS n_lost,
       count(*) FILTER (win + 30 + 120 <= {to_unix_seconds("high_mark")}) AS n_lost_at_120s,
       floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000)::BIGINT AS max_lag_ms
FROM marked GROUP BY win
"""

JOIN_LOSS_AUDIT = f"""
WITH {UPDATES}, counts AS (
    SELECT stop_id, coalesce(n, 0) AS n_updates, coalesce(windows, 0) AS n_windows,
           coalesce(copies, 0) AS n_registry_rows
    FROM (SELECT stop_id, count(*) AS n, count(DISTINCT win) AS windows FROM updates GROUP BY ALL)
    FULL JOIN (SELECT stop_id, count(*) AS copies FROM stops GROUP BY ALL) USING (stop_id)
)
SELECT stop_id, CASE
           WHEN stop_id IS NULL THEN 'null_id' WHEN n_registry_rows = 0 THEN 'unknown'
           WHEN n_updates = 0 THEN 'unused' WHEN n_registry_rows > 1 THEN 'multiplied'
           ELSE 'ok' END AS status,
       n_updates, n_windows, n_registry_rows, n_windows * n_registry_rows AS n_result_rows
FROM counts
"""

DELAY_VALUE_PROFILE = f"""
WITH both_events AS (
    SELECT ts, schedule_relationship, 'arrival' AS event_name, arrival AS body FROM stop_updates
    UNION ALL
    SELECT ts, schedule_relationship, 'departure', departure FROM stop_updates
), kinds AS (
    SELECT *, {event_delay("body", "NULL")} AS delay, CASE
        WHEN body IS NULL THEN 'no_event' WHEN NOT {is_json_object("body")} THEN 'not_object'
        WHEN delay IS NOT NULL THEN 'reported' WHEN {event_delay("body")} = 0 THEN 'defaulted'
        ELSE 'bad_value' END AS value_kind
    FROM both_events
)
SELECT {from_unix_seconds(floor_to_period(to_unix_seconds("ts"), 3600))} AS hour_start,
       coalesce(schedule_relationship, 'SCHEDULED') AS schedule_relationship,
       event_name, value_kind, count(*) AS n_events,
       min(delay) AS min_delay, max(delay) AS max_delay
FROM kinds GROUP BY ALL
"""

VALIDATE_TRIP_SNAPSHOTS = f"""
WITH {TRIP_UPDATES}, listed AS {entities_subquery("trip_snapshots")}, offences AS (
    SELECT snapshot_id, 'no_timestamp' AS rule_name FROM trip_snapshots
    WHERE header.timestamp IS NULL
    UNION ALL
    SELECT snapshot_id, 'repeated_id' FROM listed WHERE e.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, e.id) > 1
    UNION ALL
    SELECT snapshot_id, 'not_one_content' FROM listed
    WHERE e.is_deleted IS NOT TRUE AND (e.trip_update IS NOT NULL)::INTEGER
        + (e.vehicle IS NOT NULL)::INTEGER + (e.alert IS NOT NULL)::INTEGER <> 1
    UNION ALL
    SELECT snapshot_id, 'repeated_trip' FROM trip_reports WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, trip_id, start_date) > 1
    UNION ALL
    SELECT snapshot_id, 'unsorted' FROM (
        SELECT DISTINCT snapshot_id, entity_pos FROM stop_reports WHERE u.stop_sequence IS NOT NULL
        QUALIFY u.stop_sequence
            < lag(u.stop_sequence) OVER (PARTITION BY snapshot_id, entity_pos ORDER BY update_pos))
    UNION ALL
    SELECT snapshot_id, 'no_stop' FROM stop_reports
    WHERE u.stop_id IS NULL AND u.stop_sequence IS NULL
    UNION ALL
    SELECT snapshot_id, 'scheduled_without_event' FROM stop_reports
    WHERE coalesce(u.schedule_relationship, 'SCHEDULED') = 'SCHEDULED'
      AND u.arrival IS NULL AND u.departure IS NULL
    UNION ALL
    SELECT snapshot_id, 'no_data_with_event' FROM stop_reports
    WHERE u.schedule_relationship = 'NO_DATA' AND (u.arrival IS NOT NULL OR u.departure IS NOT NULL)
)
SELECT snapshot_id, rule_name, feed_name, count(*) AS n_violations
FROM offences JOIN trip_snapshots USING (snapshot_id) GROUP BY ALL
"""

_POLLS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS feed_kind, feed_name, snapshot_id, fetched_at,
        header.timestamp AS made, coalesce(len(entity), 0) AS n_entities FROM {kind}_snapshots"""
    for kind in ("trip", "vehicle", "alert")
)

FEED_POLL_HEALTH = f"""
WITH polls AS (
    SELECT *,
           max(made) OVER (PARTITION BY feed_kind, feed_name ORDER BY fetched_at, snapshot_id)
               AS newest,
           made - lag(made) OVER (PARTITION BY feed_kind, feed_name ORDER BY made) AS gap
    FROM ({_POLLS})
)
SELECT feed_kind, feed_name, count(*) AS n_polls, count(*) FILTER (n_entities = 0) AS n_empty,
       count(*) - count(made) AS n_untimed, count(made) - count(DISTINCT made) AS n_repeated,
       count(*) FILTER (made < newest) AS n_stale, max(nullif(gap, 0)) AS max_gap_s,
       max({to_unix_seconds("fetched_at")} - made) AS max_age_s
FROM polls GROUP BY ALL
"""
