"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.stop_reports`."""

from stoplag.functions.expressions_sql import (
    from_unix_seconds,
    floor_to_period,
    vehicle_label,
)
from stoplag.sources.inputs_sql import UPDATES, WINDOW_AVERAGES

DELAY_BY_VEHICLE_TYPE = f"""
WITH {UPDATES}
SELECT {from_unix_seconds(floor_to_period("sec", 3600))} AS hour_start, {vehicle_label("code")} AS vehicle_label,
       count(*) AS n_updates, count(DISTINCT stop_id) AS n_stops,
       avg(arrival_delay) AS avg_delay, max(arrival_delay) AS max_delay
FROM updates
JOIN (SELECT stop_id, min(vehicle_type) AS code FROM stops GROUP BY ALL) USING (stop_id)
GROUP BY ALL
"""

STATION_DELAYS = f"""
WITH {UPDATES}, members AS (
    SELECT stop_id, coalesce(min(nullif(parent_station, '')), stop_id) AS station_id
    FROM stops GROUP BY stop_id
), stations AS (
    SELECT stop_id AS station_id, min(stop_name) AS station_name FROM stops GROUP BY ALL
)
SELECT station_id, {from_unix_seconds("win")} AS window_start, station_name,
       count(DISTINCT stop_id) AS n_stops, count(*) AS n_updates, avg(arrival_delay) AS avg_delay
FROM updates JOIN members USING (stop_id) LEFT JOIN stations USING (station_id) GROUP BY ALL
"""

TOP_STOPS_PER_WINDOW = f"""
WITH {UPDATES}
SELECT {from_unix_seconds("win")} AS window_start,
       row_number() OVER (
           PARTITION BY win ORDER BY coalesce(avg_arrival_delay, 0) DESC, stop_id
       )::INTEGER AS top_rank,
       stop_id, stop_name, avg_arrival_delay
FROM (SELECT stop_id, win, avg(arrival_delay) AS avg_arrival_delay FROM updates GROUP BY ALL)
JOIN (SELECT stop_id, min(stop_name) AS stop_name FROM stops GROUP BY ALL) USING (stop_id)
QUALIFY top_rank <= 10
"""

STOP_PUNCTUALITY = f"""
WITH {WINDOW_AVERAGES}
SELECT stop_id, {from_unix_seconds("win")}::DATE AS report_date, count(*) AS n_windows,
       count(*) FILTER (avg_delay < -60) AS n_early,
       count(*) FILTER (avg_delay BETWEEN -60 AND 180) AS n_on_time,
       count(*) FILTER (avg_delay > 180) AS n_late,
       median(avg_delay) AS median_delay, max(avg_delay) AS worst_delay,
       {from_unix_seconds("first(win ORDER BY avg_delay DESC, win)")} AS worst_window_start
FROM averages GROUP BY ALL
"""
