"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.heat`."""

from stoplag.sources.inputs_sql import POINTS

HEAT_POINTS = f"""
WITH {POINTS}
SELECT stop_id, lat, lon, weight, least(greatest(weight / 1000, 0), 1) AS intensity FROM points
"""

HEAT_GRID = f"""
WITH {POINTS}
SELECT floor(64 * lat)::INTEGER AS cell_y, floor(64 * lon)::INTEGER AS cell_x,
       count(*) AS n_stops, sum(weight) AS weight_sum, max(weight) AS max_weight,
       least(greatest(sum(weight) / 1000, 0), 1) AS intensity
FROM points GROUP BY ALL
"""

HEAT_TILE_PYRAMID = f"""
WITH {POINTS}, zoomed AS (SELECT *, unnest(range(6, 15))::INTEGER AS zoom FROM points)
SELECT zoom,
       least(greatest(floor(2 ** zoom * (lon + 180) / 360), 0), 2 ** zoom - 1)::INTEGER AS tile_x,
       least(greatest(floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2), 0),
             2 ** zoom - 1)::INTEGER AS tile_y,
       count(*) AS n_stops, sum(weight) AS weight_sum, max(weight) AS max_weight
FROM zoomed GROUP BY ALL
"""

HEAT_SURFACE = f"""
WITH {POINTS},
in_rows AS (SELECT *, unnest(range(-2, 3)) AS dy FROM points WHERE weight > 0),
in_cells AS (SELECT *, unnest(range(-2, 3)) AS dx FROM in_rows)
SELECT (floor(256 * lat) + dy)::INTEGER AS cell_y, (floor(256 * lon) + dx)::INTEGER AS cell_x,
       count(*) AS n_stops, sum(weight * (3 - abs(dy)) * (3 - abs(dx)) / 9) AS heat,
       least(heat / 1000, 1) AS intensity
FROM in_cells GROUP BY cell_y, cell_x
"""
