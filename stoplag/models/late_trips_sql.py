"""DuckDB reference SQL for the holdout runs in :mod:`stoplag.models.late_trips`."""

from stoplag.sources.inputs_sql import CALLS

HELD_OUT_RUNS = f"""
WITH {CALLS}
SELECT trip_id, start_date, min(made) AS first_seen,
       arg_max(final_delay, stop_sequence) > 180 AS ended_late
FROM call_reports JOIN finals USING (trip_id, start_date, stop_sequence)
WHERE u.arrival.delay IS NOT NULL GROUP BY ALL
HAVING first_seen >= (SELECT max(header.timestamp) - 5400 FROM trip_snapshots)
"""
