"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.board`."""

from stoplag.functions.expressions_sql import delay_text, vehicle_label
from stoplag.sources.inputs_sql import BOARD, MESSAGES

_TEXTS = f"""{delay_text("avg_arrival_delay")} AS delay_text,
       {vehicle_label("vehicle_type")} AS vehicle_label"""

TOP_DELAYED_STOPS = f"""
WITH {BOARD}
SELECT row_number() OVER (
           ORDER BY coalesce(avg_arrival_delay, 0) DESC, frame_id DESC, frame_pos
       )::INTEGER AS top_rank,
       stop_id, stop_name, avg_arrival_delay, {_TEXTS}
FROM board QUALIFY top_rank <= 10
"""

DELAY_DISPLAY_TEXTS = f"""
WITH {MESSAGES} SELECT frame_id, frame_pos, stop_id, avg_arrival_delay, {_TEXTS} FROM messages
"""

BOARD_SUMMARY = f"""
WITH {BOARD}, last_entry AS (SELECT * FROM board ORDER BY frame_id, frame_pos DESC LIMIT 1)
SELECT count(*) AS n_stops,
       (SELECT window_start FROM last_entry) AS shown_window_start,
       (SELECT window_end FROM last_entry) AS shown_window_end,
       min(window_start) AS min_window_start, max(window_end) AS max_window_end
FROM board
"""

BOARD_VERSIONS = f"""
WITH {MESSAGES}, firsts AS (
    SELECT * FROM messages WHERE stop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stop_id, frame_id ORDER BY frame_pos) = 1
)
SELECT stop_id, frame_id AS from_frame, lead(frame_id) OVER by_frame AS to_frame,
       row_number() OVER by_frame AS version_no, window_start, avg_arrival_delay
FROM firsts WINDOW by_frame AS (PARTITION BY stop_id ORDER BY frame_id)
"""
