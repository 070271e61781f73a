"""DuckDB SQL equivalent of :mod:`stoplag.streaming.differential`."""

from stoplag.functions.expressions_sql import from_unix_seconds
from stoplag.sources.inputs_sql import entities_subquery

TRIP_CHANGES = f"""
WITH ordered AS (
    SELECT snapshot_id, feed_name, header.timestamp AS made,
           lag(snapshot_id) OVER (PARTITION BY feed_name ORDER BY made, snapshot_id) AS previous_id
    FROM trip_snapshots WHERE made IS NOT NULL
), held AS (
    SELECT snapshot_id, e.id AS entity_id, e.trip_update.trip AS trip,
           coalesce(e.trip_update.stop_time_update, []) AS calls,
           to_json((trip, e.trip_update.delay, calls))::VARCHAR AS content
    FROM {entities_subquery("trip_snapshots")}
    WHERE made IS NOT NULL AND e.id IS NOT NULL AND e.trip_update IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, e.id ORDER BY entity_pos DESC) = 1
), before AS (
    SELECT held.* REPLACE (ordered.snapshot_id AS snapshot_id)
    FROM held JOIN ordered ON held.snapshot_id = previous_id
)
SELECT snapshot_id, entity_id, feed_name, {from_unix_seconds("made")} AS ts,
       CASE WHEN before.content IS NULL THEN 'insert' WHEN held.content IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       if(held.content IS NULL, before.trip.trip_id, held.trip.trip_id) AS trip_id,
       len(coalesce(held.calls, before.calls))::INTEGER AS n_stop_updates
FROM held FULL JOIN before USING (snapshot_id, entity_id) JOIN ordered USING (snapshot_id)
WHERE held.content IS DISTINCT FROM before.content
"""
