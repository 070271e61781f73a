"""DuckDB SQL equivalents of :mod:`stoplag.streaming.current`."""

from stoplag.functions.expressions_sql import from_unix_seconds
from stoplag.sources.inputs_sql import CALLS, VEHICLE_REPORTS, entities_subquery

LATEST_CALL_PREDICTIONS = f"""
WITH {CALLS}
SELECT trip_id, start_date, stop_sequence, u.stop_id AS stop_id,
       u.arrival.delay AS arrival_delay, u.departure.delay AS departure_delay,
       coalesce(u.schedule_relationship, 'SCHEDULED') AS schedule_relationship,
       {from_unix_seconds("min(made) OVER same_call")} AS first_seen, {from_unix_seconds("made")} AS last_seen,
       count(*) OVER same_call AS n_reports
FROM call_reports WINDOW same_call AS (PARTITION BY trip_id, start_date, stop_sequence)
QUALIFY report_no = max(report_no) OVER same_call
"""

LATEST_VEHICLE_POSITIONS = f"""
WITH {VEHICLE_REPORTS}
SELECT feed_name, v.vehicle.id AS vehicle_id,
       {from_unix_seconds("coalesce(v.timestamp, made)")} AS measured_at, snapshot_id,
       v.position.latitude AS latitude, v.position.longitude AS longitude,
       v.trip.trip_id AS trip_id, v.occupancy_status AS occupancy_status
FROM vehicle_reports
WHERE vehicle_id IS NOT NULL AND measured_at IS NOT NULL
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
QUALIFY row_number() OVER (
    PARTITION BY feed_name, vehicle_id ORDER BY measured_at DESC, snapshot_id DESC, entity_pos DESC
) = 1
"""

ALERT_STATE = f"""
WITH latest AS (
    SELECT * FROM {entities_subquery("alert_snapshots")} WHERE made IS NOT NULL AND e.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_name, e.id ORDER BY made DESC, snapshot_id DESC, entity_pos DESC) = 1
)
SELECT feed_name, e.id AS alert_id, snapshot_id, {from_unix_seconds("made")} AS updated_at,
       coalesce(e.alert.cause, 'UNKNOWN_CAUSE') AS cause,
       coalesce(e.alert.effect, 'UNKNOWN_EFFECT') AS effect,
       coalesce(len(e.alert.active_period), 0)::INTEGER AS n_periods,
       coalesce(len(e.alert.informed_entity), 0)::INTEGER AS n_selectors
FROM latest
WHERE e.alert IS NOT NULL AND (is_full OR e.is_deleted IS NOT TRUE) AND NOT EXISTS (
    SELECT 1 FROM alert_snapshots later
    WHERE later.feed_name = latest.feed_name
      AND later.header.incrementality IS DISTINCT FROM 'DIFFERENTIAL'
      AND (later.header.timestamp > made
           OR later.header.timestamp = made AND later.snapshot_id > latest.snapshot_id))
"""
