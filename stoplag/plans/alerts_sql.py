"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.alerts`."""

from stoplag.functions.expressions_sql import from_unix_seconds
from stoplag.sources.inputs_sql import UPDATES, entities_subquery

_ALERTS = f"""
alerts AS (
    SELECT feed_name, e.id AS alert_id, e.alert AS alert FROM {entities_subquery("alert_snapshots")}
    WHERE e.id IS NOT NULL AND e.alert IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_name, alert_id ORDER BY snapshot_id DESC, entity_pos DESC) = 1
)"""


def _is_active_sql(unix_seconds: str) -> str:
    return f"""(coalesce(len(alert.active_period), 0) = 0 OR len(list_filter(
        alert.active_period,
        lambda p: coalesce(p.start <= {unix_seconds}, true)
              AND coalesce({unix_seconds} < p."end", true))) > 0)"""


def _translation_sql(text_field: str) -> str:
    return f"""
    SELECT feed_name, alert_id, ui_language, t.text AS {text_field}, CASE
        WHEN lower(t.language) = ui_language THEN 1 WHEN lower(t.language) = 'en' THEN 2
        WHEN t IS NOT NULL AND t.language IS NULL THEN 3 END AS choice
    FROM (SELECT *, unnest(alert.{text_field}.translation) AS t,
                 generate_subscripts(alert.{text_field}.translation, 1) AS pos FROM shown)
    WHERE choice IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_name, alert_id, ui_language ORDER BY choice, pos) = 1
    """


ACTIVE_ALERTS = f"""
WITH quarters AS (
    SELECT unnest(range(
        ceil(min(header.timestamp) / 900)::BIGINT * 900, max(header.timestamp) + 1, 900)) AS shown
    FROM alert_snapshots
), applied AS (
    SELECT shown, snapshot_id FROM quarters JOIN alert_snapshots ON header.timestamp <= shown
    QUALIFY count(*) FILTER (header.incrementality IS DISTINCT FROM 'DIFFERENTIAL') OVER (
        PARTITION BY shown, feed_name ORDER BY header.timestamp, snapshot_id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0
), held AS (
    SELECT *, e.alert AS alert FROM applied JOIN {entities_subquery("alert_snapshots")} USING (snapshot_id)
    WHERE e.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shown, feed_name, e.id
        ORDER BY made DESC, snapshot_id DESC, entity_pos DESC) = 1
)
SELECT {from_unix_seconds("shown")} AS shown_at, feed_name, e.id AS alert_id,
       coalesce(alert.cause, 'UNKNOWN_CAUSE') AS cause,
       coalesce(alert.effect, 'UNKNOWN_EFFECT') AS effect
FROM held WHERE alert IS NOT NULL AND (is_full OR e.is_deleted IS NOT TRUE) AND {_is_active_sql("shown")}
"""

ALERT_DISPLAY_TEXTS = f"""
WITH {_ALERTS}, shown AS (SELECT *, unnest(['de', 'en', 'fr']) AS ui_language FROM alerts),
headers AS ({_translation_sql("header_text")}), descriptions AS ({_translation_sql("description_text")})
SELECT feed_name, alert_id, ui_language, header_text, description_text,
       coalesce(['language', 'default', 'untagged'][headers.choice], 'none') AS header_choice
FROM shown
LEFT JOIN headers USING (feed_name, alert_id, ui_language)
LEFT JOIN descriptions USING (feed_name, alert_id, ui_language)
"""

ALERT_AFFECTED_STOPS = f"""
WITH {_ALERTS}, selectors AS (
    SELECT feed_name, alert_id, unnest(alert.informed_entity) AS s FROM alerts
), calls AS (
    SELECT * FROM stop_times LEFT JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id)
)
SELECT feed_name, alert_id, stop_id,
       count(DISTINCT (trip_id, stop_sequence)) AS n_calls, count(DISTINCT route_id) AS n_routes
FROM selectors JOIN calls
    ON (s.agency_id IS NULL OR s.agency_id = calls.agency_id)
    AND (s.route_id IS NULL OR s.route_id = calls.route_id)
    AND (s.route_type IS NULL OR s.route_type = calls.route_type)
    AND (s.trip.trip_id IS NULL OR s.trip.trip_id = calls.trip_id)
    AND (s.stop_id IS NULL OR s.stop_id = calls.stop_id)
WHERE coalesce(s.agency_id, s.route_id, s.route_type::VARCHAR, s.trip.trip_id, s.stop_id)
      IS NOT NULL
GROUP BY ALL
"""

DELAYS_UNDER_ALERTS = f"""
WITH {_ALERTS}, {UPDATES}, named AS (
    SELECT *, unnest(list_distinct(list_transform(alert.informed_entity, lambda s: s.stop_id)))
        AS stop_id
    FROM alerts
), compared AS (
    SELECT feed_name, alert_id, stop_id, arrival_delay AS delay, {_is_active_sql("sec")} AS during
    FROM named LEFT JOIN updates USING (stop_id)
)
SELECT feed_name, alert_id, stop_id,
       count(delay) FILTER (during) AS n_during, avg(delay) FILTER (during) AS avg_during,
       count(delay) FILTER (NOT during) AS n_outside, avg(delay) FILTER (NOT during) AS avg_outside
FROM compared GROUP BY ALL
"""
