"""DuckDB SQL for the exact values that :mod:`stoplag.plans.sketches` estimates."""

from stoplag.functions.expressions_sql import from_unix_seconds, floor_to_period
from stoplag.sources.inputs_sql import UPDATES

ARRIVAL_DELAYS_PER_STOP = f"""
WITH {UPDATES}
SELECT stop_id, list(arrival_delay) AS delays
FROM updates WHERE stop_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL
"""

REPORTING_STOPS = f"""
WITH {UPDATES}
SELECT grain, {from_unix_seconds("floor(sec / length) * length")} AS period_start,
       count(*) AS n_updates, count(DISTINCT stop_id) AS n_stops
FROM updates, (VALUES ('window', 30), ('hour', 3600), ('day', 86400)) grains(grain, length)
WHERE stop_id IS NOT NULL GROUP BY ALL
"""

HOURLY_STOP_UPDATES = f"""
WITH {UPDATES}
SELECT {from_unix_seconds(floor_to_period("sec", 3600))} AS hour_start, stop_id, count(*) AS n_updates,
       (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS hour_updates
FROM updates WHERE stop_id IS NOT NULL GROUP BY hour_start, stop_id
"""
