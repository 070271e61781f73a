"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.routes`."""

from stoplag.sources.inputs_sql import CALLS, TRIP_UPDATES

ROUTE_PUNCTUALITY = f"""
WITH {CALLS}
SELECT route_id, coalesce(direction_id, -1) AS direction_id, agency_id, route_short_name,
       count(DISTINCT (trip_id, start_date)) AS n_trips, count(*) AS n_calls,
       avg(final_delay) AS avg_delay, max(final_delay) AS max_delay,
       avg((final_delay BETWEEN -60 AND 180)::INTEGER) AS on_time_share
FROM finals JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id) GROUP BY ALL
"""

CANCELLATIONS_AND_SKIPS = f"""
WITH {TRIP_UPDATES}, runs AS (
    SELECT *, report.trip.schedule_relationship AS relationship FROM trip_reports
    WHERE made IS NOT NULL AND trip_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, start_date ORDER BY made DESC, snapshot_id DESC, entity_pos DESC) = 1
), skips AS (
    SELECT snapshot_id, entity_pos, count(DISTINCT (u.stop_sequence, u.stop_id)) AS n
    FROM stop_reports WHERE u.schedule_relationship = 'SKIPPED' GROUP BY ALL
)
SELECT coalesce(trips.route_id, report.trip.route_id, 'unknown') AS route_id, count(*) AS n_runs,
       count(*) FILTER (relationship = 'CANCELED') AS n_canceled,
       count(*) FILTER (relationship = 'ADDED') AS n_added,
       count(*) FILTER (relationship = 'UNSCHEDULED') AS n_unscheduled,
       coalesce(sum(n) FILTER (relationship IS DISTINCT FROM 'CANCELED'), 0)::BIGINT
           AS n_skipped_stops
FROM runs LEFT JOIN trips USING (trip_id) LEFT JOIN skips USING (snapshot_id, entity_pos)
GROUP BY ALL
"""

SEGMENT_DELAY_GAIN = f"""
WITH {CALLS}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS call_no
    FROM stop_times
), calls AS (
    SELECT * FROM finals JOIN numbered USING (trip_id, stop_sequence)
), passages AS (
    SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
           b.final_delay::BIGINT - a.final_delay AS gain
    FROM calls a JOIN calls b
        ON a.trip_id = b.trip_id AND a.start_date = b.start_date AND a.call_no + 1 = b.call_no
)
SELECT from_stop_id, to_stop_id, count(*) AS n_passages,
       sum(gain)::BIGINT AS total_gain, avg(gain) AS avg_gain, max(gain) AS max_gain
FROM passages GROUP BY ALL
"""

PREDICTION_ERROR_BY_HORIZON = f"""
WITH {CALLS}, predictions AS (
    SELECT feed_name, u.arrival.time - made AS ahead, u.arrival.delay::BIGINT - final_delay AS miss
    FROM call_reports JOIN finals USING (trip_id, start_date, stop_sequence)
    WHERE u.arrival.delay IS NOT NULL AND u.arrival.time > made AND made < final_time
)
SELECT feed_name,
       CASE WHEN ahead < 120 THEN 0 WHEN ahead < 300 THEN 2 WHEN ahead < 600 THEN 5
            WHEN ahead < 1200 THEN 10 ELSE 20 END AS horizon_min,
       count(*) AS n_predictions, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error
FROM predictions GROUP BY ALL
"""
