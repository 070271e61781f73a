"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.passengers`."""

from stoplag.functions.expressions_sql import scheduled_unix_seconds
from stoplag.sources.inputs_sql import CALLS


def _events_cte(event: str) -> str:
    return f"""{event}s AS (
    SELECT *, {scheduled_unix_seconds("start_date", f"{event}_time")} AS planned, planned + delay AS actual,
           coalesce((SELECT min(nullif(parent_station, '')) FROM stops
                     WHERE stops.stop_id = stop_times.stop_id), stop_id) AS station_id
    FROM (
        SELECT trip_id, start_date, stop_sequence, arg_max(u.{event}.delay, report_no) AS delay
        FROM call_reports WHERE u.{event}.delay IS NOT NULL GROUP BY ALL
    ) JOIN stop_times USING (trip_id, stop_sequence) JOIN trips USING (trip_id)
    WHERE planned IS NOT NULL
)"""


EXCESS_WAIT_TIMES = f"""
WITH {CALLS}, {_events_cte("departure")}, gaps AS (
    SELECT route_id, coalesce(direction_id, -1) AS direction_id, stop_id, start_date,
           planned - lag(planned) OVER (line ORDER BY planned) AS planned_gap,
           actual - lag(actual) OVER (line ORDER BY actual) AS actual_gap
    FROM departures
    WINDOW line AS (PARTITION BY route_id, coalesce(direction_id, -1), stop_id, start_date)
)
SELECT route_id, direction_id, stop_id, start_date, count(*) AS n_calls,
       sum(planned_gap ** 2) / nullif(2 * sum(planned_gap), 0) AS planned_wait,
       sum(actual_gap ** 2) / nullif(2 * sum(actual_gap), 0) AS actual_wait,
       actual_wait - planned_wait AS excess_wait, max(actual_gap) AS max_gap_s
FROM gaps GROUP BY route_id, direction_id, stop_id, start_date HAVING n_calls > 1
"""

MISSED_CONNECTIONS = f"""
WITH {CALLS}, {_events_cte("arrival")}, {_events_cte("departure")}
SELECT a.trip_id, a.start_date, a.stop_sequence, station_id, a.delay AS arrival_delay,
       count(*) AS n_connections, count(*) FILTER (d.actual - a.actual < 120) AS n_missed
FROM arrivals a JOIN departures d USING (station_id)
WHERE a.route_id <> d.route_id AND d.planned - a.planned BETWEEN 120 AND 900 GROUP BY ALL
"""
