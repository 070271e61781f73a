"""DuckDB SQL equivalents of :mod:`stoplag.streaming.processor`."""

from stoplag.functions.expressions_sql import (
    from_unix_seconds,
    floor_to_period,
    to_unix_seconds,
)
from stoplag.plans.delays_sql import TOPIC_STOP_DELAYS
from stoplag.sources.inputs_sql import UPDATES

CLOSED_STOP_DELAYS = f"""
{TOPIC_STOP_DELAYS} WHERE win + 30 + 20 <= (SELECT max(sec) FROM records WHERE body IS NOT NULL)
"""

STOP_DELAYS_RESTART = f"""
WITH {UPDATES}, delivered AS (
    SELECT *, max(sec) OVER (
        ORDER BY {floor_to_period(to_unix_seconds("received_at"), 3600)}
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM updates
), kept AS (
    SELECT stop_id, win, count(*) AS n_updates,
           avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
    FROM delivered WHERE newest_before IS NULL OR win + 30 + 20 > newest_before GROUP BY ALL
)
SELECT stop_id, stop_name, {from_unix_seconds("win")} AS window_start, {from_unix_seconds("win + 30")} AS window_end,
       n_updates, avg_departure_delay, avg_arrival_delay
FROM kept JOIN stops USING (stop_id) WHERE win + 30 + 20 <= (SELECT max(sec) FROM updates)
"""
