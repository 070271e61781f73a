"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.timetable`."""

from stoplag.functions.expressions_sql import from_unix_seconds
from stoplag.sources.inputs_sql import TRIP_UPDATES

PROPAGATE_STOP_DELAYS = f"""
WITH {TRIP_UPDATES}, stated AS (
    SELECT snapshot_id, entity_pos, u.stop_sequence AS stated_at,
           CASE WHEN u.schedule_relationship IS DISTINCT FROM 'NO_DATA'
                THEN coalesce(u.arrival.delay, u.departure.delay) END AS delay
    FROM stop_reports
    WHERE u.stop_sequence IS NOT NULL AND u.schedule_relationship IS DISTINCT FROM 'SKIPPED'
    QUALIFY update_pos = max(update_pos) OVER (PARTITION BY snapshot_id, entity_pos, stated_at)
), calls AS (
    SELECT snapshot_id, entity_pos, stop_sequence, trip_id, stop_id, report.delay AS trip_delay
    FROM trip_reports JOIN stop_times USING (trip_id)
    WHERE report.trip.schedule_relationship IS DISTINCT FROM 'CANCELED'
), reached AS (
    SELECT calls.*, count(delay) = 0 AS before_first,
           max(stated_at) AS latest, arg_max_null(delay, stated_at) AS carried
    FROM calls LEFT JOIN stated
        ON calls.snapshot_id = stated.snapshot_id AND calls.entity_pos = stated.entity_pos
        AND stated_at <= stop_sequence
    GROUP BY ALL
)
SELECT snapshot_id, entity_pos, stop_sequence, trip_id, stop_id,
       CASE WHEN before_first THEN trip_delay ELSE carried END AS delay_s,
       CASE WHEN delay_s IS NULL THEN 'unknown' WHEN before_first THEN 'trip'
            WHEN latest = stop_sequence THEN 'own' ELSE 'carried' END AS delay_source
FROM reached
"""

DELAYS_FROM_EVENT_TIMES = f"""
WITH {TRIP_UPDATES}, arrivals AS (
    SELECT r.*, CASE WHEN regexp_full_match(start_date, '[0-9]{{8}}')
                      AND regexp_full_match(arrival_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
        THEN epoch(try_strptime(start_date, '%Y%m%d'))::BIGINT
            + split_part(arrival_time, ':', 1)::BIGINT * 3600
            + split_part(arrival_time, ':', 2)::BIGINT * 60
            + split_part(arrival_time, ':', 3)::BIGINT END AS scheduled
    FROM stop_reports r
    LEFT JOIN stop_times t ON r.trip_id = t.trip_id AND r.u.stop_sequence = t.stop_sequence
    WHERE u.arrival IS NOT NULL
)
SELECT snapshot_id, entity_pos, update_pos, trip_id, u.stop_sequence AS stop_sequence,
       {from_unix_seconds("scheduled")} AS scheduled_at,
       coalesce(u.arrival.time - scheduled, u.arrival.delay) AS delay_s,
       CASE WHEN u.arrival.time - scheduled IS NOT NULL THEN 'time'
            WHEN delay_s IS NULL THEN 'none' ELSE 'delay' END AS delay_source,
       coalesce(delay_s <> u.arrival.delay, false) AS contradicts
FROM arrivals
"""

RESOLVE_MISSING_STOP_IDS = f"""
WITH {TRIP_UPDATES}, candidates AS (
    SELECT snapshot_id, entity_pos, update_pos, r.trip_id,
           u.stop_id AS given_id, u.stop_sequence AS given_sequence, count(t.trip_id) AS n,
           min(t.stop_id) AS found_id, min(t.stop_sequence) AS found_sequence
    FROM stop_reports r LEFT JOIN stop_times t
        ON r.trip_id = t.trip_id AND (u.stop_id = t.stop_id OR u.stop_sequence = t.stop_sequence)
    WHERE u.stop_id IS NULL OR u.stop_sequence IS NULL GROUP BY ALL
)
SELECT snapshot_id, entity_pos, update_pos, trip_id,
       CASE WHEN n = 1 THEN found_id ELSE given_id END AS stop_id,
       CASE WHEN n = 1 THEN found_sequence ELSE given_sequence END AS stop_sequence,
       CASE n WHEN 0 THEN 'unresolved' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome
FROM candidates
"""
