"""DuckDB common table expressions that decode the inputs, shared by the ``*_sql`` modules."""

from stoplag.functions.expressions_sql import (
    parse_coordinate,
    event_delay,
    is_json_object,
    floor_to_period,
    to_unix_seconds,
)
from stoplag.schemas import STOPS

# One row per stop update, with its event time and window start in POSIX seconds, and both delays.
UPDATES = f"""
updates AS (
    SELECT *, {to_unix_seconds("ts")} AS sec, {floor_to_period(to_unix_seconds("ts"), 30)} AS win,
           {event_delay("arrival")} AS arrival_delay, {event_delay("departure")} AS departure_delay
    FROM stop_updates
)"""

WINDOW_AVERAGES = f"""{UPDATES},
averages AS (
    SELECT stop_id, win, avg(arrival_delay) AS avg_delay,
           sum(arrival_delay) AS total, count(arrival_delay) AS delays
    FROM updates WHERE stop_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL
)"""

TOPIC_RECORDS = f"""
readable AS (
    SELECT *, CASE WHEN {is_json_object("payload")} THEN payload END AS body FROM update_messages
), record_events AS (
    SELECT *, json_extract_string(body, '$.stopId') AS stop_id,
           nullif(json_extract(body, '$.arrival')::VARCHAR, 'null') AS arrival,
           nullif(json_extract(body, '$.departure')::VARCHAR, 'null') AS departure
    FROM readable
), records AS (
    SELECT *, {to_unix_seconds("ts")} AS sec, {floor_to_period(to_unix_seconds("ts"), 30)} AS win,
           {event_delay("arrival")} AS arrival_delay, {event_delay("departure")} AS departure_delay
    FROM record_events
)"""

MESSAGES = f"""
frames AS (
    SELECT frame_id, CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS entries
    FROM delay_frames
), entries AS (
    SELECT frame_id, unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INTEGER - 1 AS frame_pos
    FROM frames
), texts AS (
    SELECT *, if(json_type(entry, '$.message') = 'VARCHAR', entry ->> 'message', NULL) AS body
    FROM entries
), whole_frames AS MATERIALIZED (
    SELECT * FROM texts QUALIFY bool_and({is_json_object("body")}) OVER (PARTITION BY frame_id)
), messages AS (
    SELECT frame_id, frame_pos, try_cast(entry ->> 'offset' AS BIGINT) AS msg_offset,
           body ->> 'stopId' AS stop_id, body ->> 'stop_name' AS stop_name,
           body ->> 'stop_lat' AS stop_lat, body ->> 'stop_lon' AS stop_lon,
           body ->> 'location_type' AS location_type, body ->> 'vehicle_type' AS vehicle_type,
           try_cast(body ->> 'avg_departure_delay' AS DOUBLE) AS avg_departure_delay,
           try_cast(body ->> 'avg_arrival_delay' AS DOUBLE) AS avg_arrival_delay,
           try_strptime(body ->> 'window_start', '%Y-%m-%d %H:%M:%S') AS window_start,
           try_strptime(body ->> 'window_end', '%Y-%m-%d %H:%M:%S') AS window_end
    FROM whole_frames
)"""

BOARD = f"""{MESSAGES},
board AS (
    SELECT * EXCLUDE (frame_id, frame_pos, msg_offset), frame_id, frame_pos
    FROM messages WHERE stop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY frame_id DESC, frame_pos) = 1
)"""

POINTS = f"""{BOARD},
points AS (
    SELECT stop_id, avg_arrival_delay, coalesce(avg_arrival_delay, 0) + 1 AS weight,
           {parse_coordinate("stop_lat", 90)} AS lat, {parse_coordinate("stop_lon", 180)} AS lon
    FROM board WHERE lat IS NOT NULL AND lon IS NOT NULL
)"""


def entities_subquery(table: str) -> str:
    """Return a subquery with one row per snapshot entity ``e``; ``made`` is the header time."""
    return f"""(
    SELECT snapshot_id, feed_name, header.timestamp AS made,
           header.incrementality IS DISTINCT FROM 'DIFFERENTIAL' AS is_full,
           unnest(entity) AS e, generate_subscripts(entity, 1)::INTEGER - 1 AS entity_pos
    FROM {table})"""


TRIP_UPDATES = f"""
trip_reports AS (
    SELECT * EXCLUDE (e), e.trip_update AS report,
           e.trip_update.trip.trip_id AS trip_id, e.trip_update.trip.start_date AS start_date
    FROM {entities_subquery("trip_snapshots")} WHERE e.trip_update IS NOT NULL
), stop_reports AS (
    SELECT * EXCLUDE (report), unnest(report.stop_time_update) AS u,
           generate_subscripts(report.stop_time_update, 1)::INTEGER - 1 AS update_pos
    FROM trip_reports
)"""

CALLS = f"""{TRIP_UPDATES},
call_reports AS (
    SELECT *, u.stop_sequence AS stop_sequence,
           row_number() OVER (ORDER BY made, snapshot_id, entity_pos, update_pos) AS report_no
    FROM stop_reports
    WHERE made IS NOT NULL AND trip_id IS NOT NULL AND start_date IS NOT NULL
      AND u.stop_sequence IS NOT NULL
), finals AS (
    SELECT trip_id, start_date, stop_sequence,
           arg_max(u.arrival.delay, report_no) AS final_delay, max(made) AS final_time
    FROM call_reports WHERE u.arrival.delay IS NOT NULL GROUP BY ALL
)"""

VEHICLE_REPORTS = f"""
vehicle_reports AS (
    SELECT * EXCLUDE (e), e.vehicle AS v
    FROM {entities_subquery("vehicle_snapshots")} WHERE e.vehicle IS NOT NULL
)"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_COLUMNS = ", ".join(
    f"CASE WHEN status = 'ok' THEN fields[{index}] END AS {name}"
    for index, name in enumerate(STOPS.fieldNames(), 1)
)
STOP_LINES = f"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM stop_file_lines
), stop_lines AS (
    SELECT line_id, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN NOT regexp_full_match(line_text || ',', '({_FIELD_PATTERN}){{11}}') THEN 'malformed'
        WHEN fields[1] = 'stop_id' THEN 'header'
        WHEN fields[1] IS NULL THEN 'no_id' ELSE 'ok' END AS status, {_COLUMNS}
    FROM split_lines
)"""
