"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.decoding`."""

from stoplag.sources.inputs_sql import MESSAGES, TOPIC_RECORDS, TRIP_UPDATES


def _event_json_sql(name: str) -> str:
    return f"""CASE WHEN u.{name} IS NOT NULL THEN '"{name}":{{' || concat_ws(',',
        '"delay":' || u.{name}.delay,
        '"time":"' || u.{name}.time || '"',
        '"uncertainty":' || u.{name}.uncertainty) || '}}' END"""


FLATTEN_TRIP_SNAPSHOTS = f"""
WITH {TRIP_UPDATES}
SELECT snapshot_id, entity_pos, update_pos, coalesce(made, 0) * 1000 AS ts_millis,
       '{{' || concat_ws(',',
           '"stopSequence":' || u.stop_sequence,
           {_event_json_sql("arrival")},
           {_event_json_sql("departure")},
           '"stopId":' || to_json(u.stop_id),
           '"scheduleRelationship":' || to_json(u.schedule_relationship)) || '}}' AS record
FROM stop_reports
"""

DECODE_UPDATE_MESSAGES = f"""
WITH {TOPIC_RECORDS}
SELECT topic_partition, msg_offset, ts,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN body IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       stop_id,
       CASE WHEN body IS NOT NULL THEN arrival IS NOT NULL END AS has_arrival,
       CASE WHEN body IS NOT NULL THEN departure IS NOT NULL END AS has_departure,
       arrival_delay, departure_delay
FROM records
"""

DECODE_DELAY_FRAMES = f"WITH {MESSAGES} SELECT * FROM messages"
