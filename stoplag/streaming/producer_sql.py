"""DuckDB SQL equivalents of the queries in :mod:`stoplag.streaming.producer`.

The feed poll query assumes that the fields of a well-formed JSON body have their declared types.
"""

from stoplag.functions.expressions_sql import from_unix_seconds, is_json_object
from stoplag.sources.inputs_sql import VEHICLE_REPORTS

PUBLISH_STOP_UPDATES = f"""
WITH polls AS MATERIALIZED (
    SELECT poll_id, body_json AS body FROM feed_polls WHERE {is_json_object("body_json")}
), listed AS (
    SELECT poll_id, coalesce((body ->> '$.header.timestamp')::BIGINT, 0) AS made,
           json_extract(unnest(json_extract(body, '$.entity[*]')),
                        '$.trip_update.stop_time_update[*]') AS updates,
           generate_subscripts(json_extract(body, '$.entity[*]'), 1)::INTEGER - 1 AS entity_pos
    FROM polls
), published AS (
    SELECT *, unnest(updates) AS u, generate_subscripts(updates, 1)::INTEGER - 1 AS update_pos
    FROM listed
)
SELECT poll_id, entity_pos, update_pos, {from_unix_seconds("made")} AS ts, u ->> 'stop_id' AS stop_id,
       (u ->> 'stop_sequence')::BIGINT AS stop_sequence,
       u ->> 'schedule_relationship' AS schedule_relationship,
       (u ->> '$.arrival.delay')::INTEGER AS arrival_delay,
       (u ->> '$.departure.delay')::INTEGER AS departure_delay
FROM published
"""

PUBLISH_VEHICLE_POSITIONS = f"""
WITH {VEHICLE_REPORTS}
SELECT snapshot_id, entity_pos, {from_unix_seconds("coalesce(made, 0)")} AS ts,
       {from_unix_seconds("coalesce(v.timestamp, made, 0)")} AS measured_at,
       v.vehicle.id AS vehicle_id, v.trip.trip_id AS trip_id, v.stop_id AS stop_id,
       CASE WHEN v.current_stop_sequence IS NOT NULL
            THEN coalesce(v.current_status, 'IN_TRANSIT_TO') END AS current_status,
       v.position.latitude AS latitude, v.position.longitude AS longitude, v.position.speed AS speed
FROM vehicle_reports
"""
