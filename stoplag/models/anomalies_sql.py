"""DuckDB SQL equivalent of :mod:`stoplag.models.anomalies`."""

from stoplag.functions.expressions_sql import from_unix_seconds, floor_to_period
from stoplag.sources.inputs_sql import WINDOW_AVERAGES

DELAY_ANOMALIES = f"""
WITH {WINDOW_AVERAGES}, dated AS (
    SELECT *, win >= (SELECT {floor_to_period("max(sec)", 3600)} FROM updates) AS recent FROM averages
), history AS (
    SELECT *, median(avg_delay) OVER (PARTITION BY stop_id) AS usual_delay
    FROM dated WHERE NOT recent
), usual AS (
    SELECT stop_id, usual_delay, greatest(median(abs(avg_delay - usual_delay)), 15) AS spread
    FROM history GROUP BY ALL HAVING count(*) >= 10
)
SELECT stop_id, {from_unix_seconds("win")} AS window_start, avg_delay, usual_delay, spread,
       (avg_delay - usual_delay) / (1.4826 * spread) AS score, abs(score) > 3.5 AS is_anomaly
FROM dated JOIN usual USING (stop_id) WHERE recent
"""
