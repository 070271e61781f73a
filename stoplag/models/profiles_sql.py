"""DuckDB reference SQL for the hourly profiles in :mod:`stoplag.models.profiles`."""

from stoplag.sources.inputs_sql import UPDATES

HOURLY_PROFILES = f"""
WITH {UPDATES}, counted AS (
    SELECT stop_id, sec // 3600 % 24 AS hour, least(greatest(arrival_delay, -600), 600) AS delay
    FROM updates WHERE stop_id IS NOT NULL AND arrival_delay IS NOT NULL
)
SELECT stop_id, list(coalesce(hourly, overall) ORDER BY hour) AS profile
FROM (SELECT stop_id, avg(delay) AS overall FROM counted GROUP BY ALL)
CROSS JOIN (SELECT DISTINCT hour FROM counted)
LEFT JOIN (SELECT stop_id, hour, avg(delay) AS hourly FROM counted GROUP BY ALL)
    USING (stop_id, hour)
GROUP BY stop_id
"""
