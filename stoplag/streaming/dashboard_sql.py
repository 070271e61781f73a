"""DuckDB SQL equivalents of :mod:`stoplag.streaming.dashboard`."""

from stoplag.sources.inputs_sql import BOARD, MESSAGES, POINTS

STOP_BOARD = f"WITH {BOARD} SELECT * FROM board"

LATEST_WINDOW_UPSERT = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (frame_id, frame_pos, msg_offset), frame_id, frame_pos FROM messages
WHERE stop_id IS NOT NULL AND window_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY window_start DESC, frame_id, frame_pos) = 1
"""

DASHBOARD_REFRESH = f"""
WITH {POINTS}, ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY coalesce(avg_arrival_delay, 0) DESC, frame_id DESC, frame_pos)::INTEGER AS place
    FROM board
)
SELECT stop_id, stop_name, lat, lon, coalesce(ranked.avg_arrival_delay, 0) + 1 AS weight,
       CASE WHEN place <= 10 THEN place END AS top_rank, count(*) OVER () AS n_stops
FROM ranked LEFT JOIN points USING (stop_id)
"""
