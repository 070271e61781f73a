"""DuckDB SQL equivalent of the downstream delay query in :mod:`stoplag.plans.spread`."""

from stoplag.sources.inputs_sql import BOARD

DOWNSTREAM_DELAY_REACH = f"""
WITH RECURSIVE {BOARD}, links AS (
    SELECT DISTINCT stop_id,
           lead(stop_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS next_id
    FROM stop_times QUALIFY next_id IS NOT NULL
), reached AS (
    SELECT stop_id, 0 AS hops, stop_id AS source_stop_id, avg_arrival_delay AS source_delay
    FROM board WHERE avg_arrival_delay >= 300
    UNION
    SELECT next_id, hops + 1, source_stop_id, source_delay
    FROM reached JOIN links USING (stop_id) WHERE hops < 6
)
SELECT * FROM reached
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY hops, source_stop_id) = 1
"""
