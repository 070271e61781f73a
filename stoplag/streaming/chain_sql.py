"""DuckDB SQL equivalent of :mod:`stoplag.streaming.chain`."""

from stoplag.functions.expressions_sql import from_unix_seconds, floor_to_period
from stoplag.sources.inputs_sql import TRIP_UPDATES

FEED_TO_DASHBOARD = f"""
WITH {TRIP_UPDATES}, averages AS (
    SELECT u.stop_id AS stop_id, {floor_to_period("made", 30)} AS win,
           avg(coalesce(u.departure.delay, 0)) FILTER (u.departure IS NOT NULL)
               AS avg_departure_delay,
           avg(coalesce(u.arrival.delay, 0)) FILTER (u.arrival IS NOT NULL) AS avg_arrival_delay
    FROM stop_reports GROUP BY ALL
)
SELECT stop_id, stop_name, {from_unix_seconds("win")} AS window_start, {from_unix_seconds("win + 30")} AS window_end,
       avg_departure_delay, avg_arrival_delay, coalesce(avg_arrival_delay, 0) + 1 AS weight
FROM averages
JOIN (SELECT stop_id, min(stop_name) AS stop_name FROM stops GROUP BY ALL) USING (stop_id)
WHERE win + 30 + 20 <= (SELECT max(made) FROM stop_reports)
QUALIFY win = max(win) OVER (PARTITION BY stop_id)
"""
