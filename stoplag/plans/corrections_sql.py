"""DuckDB SQL equivalent of the query in :mod:`stoplag.plans.corrections`."""

from stoplag.functions.expressions_sql import from_unix_seconds, to_unix_seconds
from stoplag.sources.inputs_sql import UPDATES

MERGE_LATE_CORRECTIONS = f"""
WITH {UPDATES}, marked AS (SELECT *, {to_unix_seconds("received_at")} >= win + 50 AS late FROM updates)
SELECT stop_id, {from_unix_seconds("win")} AS window_start,
       count(*) AS n_updates, count(*) FILTER (late) AS n_late,
       avg(arrival_delay) FILTER (NOT late) AS first_avg_delay, avg(arrival_delay) AS avg_delay,
       CASE n_late WHEN 0 THEN 'unchanged' WHEN n_updates THEN 'insert' ELSE 'update' END
           AS change_type
FROM marked WHERE stop_id IS NOT NULL GROUP BY stop_id, win
"""
