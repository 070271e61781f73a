"""DuckDB SQL equivalent of the query in :mod:`stoplag.streaming.vehicle_delays`."""

from stoplag.sources.inputs_sql import TRIP_UPDATES, VEHICLE_REPORTS

VEHICLE_DELAY_JOIN = f"""
WITH {TRIP_UPDATES}, {VEHICLE_REPORTS}
SELECT seen.snapshot_id, seen.entity_pos, v.vehicle.id AS vehicle_id, trip_id,
       v.position.latitude AS latitude, v.position.longitude AS longitude,
       report.delay AS delay_s, seen.made - stated.made AS age_s
FROM vehicle_reports seen JOIN trip_reports stated
    ON v.trip.trip_id = stated.trip_id AND v.trip.start_date = stated.start_date
    AND stated.made BETWEEN seen.made - 60 AND seen.made
WHERE report.delay IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY seen.snapshot_id, seen.entity_pos
    ORDER BY stated.made DESC, stated.snapshot_id DESC, stated.entity_pos DESC) = 1
"""
