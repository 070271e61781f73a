"""DuckDB SQL equivalents of the queries in :mod:`stoplag.streaming.windows`."""

from stoplag.functions.expressions_sql import (
    parse_coordinate,
    from_unix_seconds,
    floor_to_period,
)
from stoplag.sources.inputs_sql import TRIP_UPDATES, UPDATES, WINDOW_AVERAGES

_WATERMARK = "(SELECT max(sec) - 20 FROM updates)"

SLIDING_STOP_DELAYS = f"""
WITH {UPDATES}, slid AS (
    SELECT *, {floor_to_period("sec", 60)} - 60 * unnest(range(5)) AS opens FROM updates
)
SELECT stop_id, {from_unix_seconds("opens")} AS window_start, {from_unix_seconds("opens + 300")} AS window_end,
       count(*) AS n_updates, avg(arrival_delay) AS avg_delay, max(arrival_delay) AS max_delay
FROM slid WHERE stop_id IS NOT NULL AND opens + 300 <= {_WATERMARK} GROUP BY ALL
"""

HOURLY_DELAY_ROLLUP = f"""
WITH {WINDOW_AVERAGES}
SELECT stop_id, {from_unix_seconds(floor_to_period("win", 3600))} AS hour_start, count(*) AS n_windows,
       avg(averages.avg_delay) AS avg_of_windows, max(averages.avg_delay) AS max_of_windows,
       sum(total) / sum(delays) AS avg_delay
FROM averages WHERE {floor_to_period("win", 3600)} + 3600 <= {_WATERMARK} GROUP BY ALL
"""

HEAT_GRID_TIMELINE = f"""
WITH {UPDATES}, weights AS (
    SELECT stop_id, win, coalesce(avg(arrival_delay), 0) + 1 AS weight FROM updates GROUP BY ALL
), points AS (
    SELECT stop_id, {parse_coordinate("stop_lat", 90)} AS lat, {parse_coordinate("stop_lon", 180)} AS lon
    FROM stops WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT {from_unix_seconds("win")} AS window_start,
       floor(64 * lat)::INTEGER AS cell_y, floor(64 * lon)::INTEGER AS cell_x,
       count(*) AS n_points, sum(weight) AS weight_sum
FROM weights JOIN points USING (stop_id) WHERE win + 30 <= {_WATERMARK} GROUP BY ALL
"""

DELAY_EPISODES = f"""
WITH {WINDOW_AVERAGES}, bad AS (
    SELECT *, win - 30 * row_number() OVER (PARTITION BY stop_id ORDER BY win) AS episode
    FROM averages WHERE avg_delay >= 300
)
SELECT stop_id, {from_unix_seconds("min(win)")} AS episode_start, {from_unix_seconds("max(win) + 30")} AS episode_end,
       count(*) AS n_windows, max(avg_delay) AS peak_delay
FROM bad GROUP BY stop_id, episode HAVING count(*) > 1 AND max(win) + 60 <= {_WATERMARK}
"""

SILENT_STOPS = """
WITH marked AS (
    SELECT stop_id, epoch_us(ts) AS micros,
           micros - lag(micros) OVER (PARTITION BY stop_id ORDER BY micros) > 600000000 AS resumes
    FROM stop_updates WHERE stop_id IS NOT NULL
), spells AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY stop_id ORDER BY micros) AS spell
    FROM marked
)
SELECT stop_id, make_timestamp(min(micros)) AS first_seen, make_timestamp(max(micros)) AS last_seen,
       make_timestamp(max(micros) + 600000000) AS silent_at, count(*) AS n_updates
FROM spells GROUP BY stop_id, spell
HAVING max(micros) + 620000000 < (SELECT epoch_us(max(ts)) FROM stop_updates)
"""

DEDUP_SNAPSHOT_DELAYS = f"""
WITH {TRIP_UPDATES}
SELECT u.stop_id AS stop_id, {from_unix_seconds(floor_to_period("made", 30))} AS window_start, count(*) AS n_updates,
       avg(coalesce(u.arrival.delay, 0)) FILTER (u.arrival IS NOT NULL) AS avg_arrival_delay
FROM stop_reports
WHERE u.stop_id IS NOT NULL
  AND snapshot_id IN (
      SELECT min(snapshot_id) FROM trip_snapshots GROUP BY feed_name, header.timestamp)
  AND {floor_to_period("made", 30)} + 30 + 20 <= (SELECT max(header.timestamp) FROM trip_snapshots)
GROUP BY ALL
"""
