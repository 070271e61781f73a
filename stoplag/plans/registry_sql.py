"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.registry`."""

from stoplag.functions.expressions_sql import parse_coordinate
from stoplag.schemas import STOPS
from stoplag.sources.inputs_sql import STOP_LINES

_CHANGED_PREDICATE = " OR ".join(
    f"nullif(stops.{name}, '') IS DISTINCT FROM edition.{name}"
    for name in STOPS.fieldNames()
)

LOAD_STOPS_CSV = f"WITH {STOP_LINES} SELECT * FROM stop_lines"

MERGE_STOPS_REGISTRY = f"""
WITH {STOP_LINES}, edition AS (
    SELECT * EXCLUDE (line_id, status) FROM stop_lines WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY line_id DESC) = 1
)
SELECT *, CASE
    WHEN stop_id NOT IN (SELECT stop_id FROM stops) THEN 'insert'
    WHEN EXISTS (SELECT 1 FROM stops WHERE stops.stop_id = edition.stop_id AND ({_CHANGED_PREDICATE}))
        THEN 'update'
    ELSE 'unchanged' END AS change_type
FROM edition
UNION ALL BY NAME
SELECT DISTINCT stop_id, 'delete' AS change_type FROM stops ANTI JOIN edition USING (stop_id)
"""

VALIDATE_STOPS = f"""
SELECT stop_id, problem, count(*) AS n_rows FROM (
    SELECT stop_id, 'repeated_id' AS problem FROM stops
    QUALIFY count(*) OVER (PARTITION BY stop_id) > 1
    UNION ALL
    SELECT stop_id, 'conflicting_rows' FROM stops WHERE stop_id IN (
        SELECT stop_id FROM (SELECT DISTINCT * FROM stops) GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT stop_id, 'bad_coordinates' FROM stops
    WHERE {parse_coordinate("stop_lat", 90)} IS NULL OR {parse_coordinate("stop_lon", 180)} IS NULL
    UNION ALL
    SELECT stop_id, 'no_name' FROM stops WHERE trim(coalesce(stop_name, ''), ' ') = ''
    UNION ALL
    SELECT stop_id, 'unlabelled_type' FROM stops
    WHERE coalesce(vehicle_type, '') NOT IN ('0', '1', '2', '3', '4')
    UNION ALL
    SELECT stop_id, 'unknown_parent' FROM stops
    WHERE parent_station <> '' AND parent_station NOT IN (SELECT stop_id FROM stops)
) GROUP BY ALL
"""

STATION_ROOTS = """
WITH RECURSIVE parents AS (
    SELECT stop_id, min(nullif(parent_station, '')) AS parent FROM stops GROUP BY ALL
), descendants AS (
    SELECT stop_id, stop_id AS root_id, 0 AS depth,
           CASE WHEN parent IS NULL THEN 'ok' ELSE 'dangling' END AS status
    FROM parents WHERE parent IS NULL OR parent NOT IN (SELECT stop_id FROM stops)
    UNION ALL
    SELECT parents.stop_id, root_id, depth + 1, status
    FROM parents JOIN descendants ON parents.parent = descendants.stop_id
)
SELECT stop_id, root_id, depth, coalesce(status, 'cycle') AS status
FROM parents LEFT JOIN descendants USING (stop_id)
"""
