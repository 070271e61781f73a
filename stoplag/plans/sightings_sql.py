"""DuckDB SQL equivalent of the query in :mod:`stoplag.plans.sightings`."""

from stoplag.functions.expressions_sql import (
    parse_coordinate,
    from_unix_seconds,
    scheduled_unix_seconds,
)
from stoplag.sources.inputs_sql import VEHICLE_REPORTS

OBSERVED_VEHICLE_ARRIVALS = f"""
WITH {VEHICLE_REPORTS}, sightings AS (
    SELECT snapshot_id, entity_pos, v.trip.trip_id, v.trip.start_date,
           coalesce(v.timestamp, made) AS seen,
           v.position.latitude::DOUBLE AS lat, v.position.longitude::DOUBLE AS lon
    FROM vehicle_reports WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
), places AS (
    SELECT stop_id, {parse_coordinate("stop_lat", 90)} AS north, {parse_coordinate("stop_lon", 180)} AS east
    FROM stops WHERE north <> 0 OR east <> 0
), matches AS (
    SELECT *, {scheduled_unix_seconds("start_date", "arrival_time")} AS planned
    FROM sightings JOIN stop_times USING (trip_id) JOIN places USING (stop_id)
    WHERE seen - planned IS NOT NULL AND 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(north - lat) / 2) ** 2
        + cos(radians(north)) * cos(radians(lat)) * sin(radians(east - lon) / 2) ** 2))) <= 50
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, entity_pos ORDER BY abs(seen - planned), stop_sequence) = 1
)
SELECT trip_id, start_date, stop_sequence, stop_id, {from_unix_seconds("min(planned)")} AS scheduled_at,
       {from_unix_seconds("min(seen)")} AS observed_at, min(seen - planned) AS delay_s,
       count(DISTINCT seen) AS n_sightings
FROM matches GROUP BY ALL
"""
