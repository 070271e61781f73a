"""DuckDB SQL that reproduces the output of :mod:`stoplag.streaming.archive`."""

from stoplag.functions.expressions_sql import (
    from_unix_seconds,
    floor_to_period,
    to_unix_seconds,
)

ARCHIVE_UPDATE_TOPIC = f"""
SELECT {from_unix_seconds(floor_to_period(to_unix_seconds("ts"), 3600))} AS hour_start, topic_partition, count(*) AS n_records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM update_messages) GROUP BY ALL
"""
