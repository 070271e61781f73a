"""DuckDB reference SQL for the examples in :mod:`stoplag.models.forecast`."""

from stoplag.sources.inputs_sql import UPDATES

QUARTER_HOUR_DELAYS = f"""
WITH {UPDATES}
SELECT stop_id, floor(sec / 900)::BIGINT * 900 AS quarter,
       least(greatest(avg(arrival_delay), -1800), 1800) AS actual,
       quarter >= (SELECT floor(max(sec) / 3600) * 3600 FROM updates) AS held_out
FROM updates WHERE stop_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY stop_id, quarter
"""
