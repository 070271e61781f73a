"""DuckDB SQL equivalents of the queries in :mod:`stoplag.plans.delays`."""

from stoplag.functions.expressions_sql import from_unix_seconds
from stoplag.sources.inputs_sql import TOPIC_RECORDS, UPDATES


def _stop_delays_sql(updates_table: str) -> str:
    return f"""
SELECT stop_id, stop_name, stop_lat, stop_lon, location_type, vehicle_type,
       avg_departure_delay, avg_arrival_delay,
       {from_unix_seconds("win")} AS window_start, {from_unix_seconds("win + 30")} AS window_end
FROM (
    SELECT stop_id, win,
           avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay
    FROM {updates_table} GROUP BY ALL
) JOIN stops USING (stop_id)
"""


STOP_DELAYS = f"WITH {UPDATES} {_stop_delays_sql('updates')}"

TOPIC_STOP_DELAYS = f"WITH {TOPIC_RECORDS} {_stop_delays_sql('records')}"

EXTRACT_EVENT_DELAYS = f"""
WITH {UPDATES} SELECT update_id, stop_id, ts, arrival_delay, departure_delay FROM updates
"""

STOP_WINDOW_INTEGER_AVERAGES = f"""
WITH {UPDATES}
SELECT stop_id, {from_unix_seconds("win")} AS window_start, {from_unix_seconds("win + 30")} AS window_end,
       count(*) AS n_updates,
       trunc(avg(departure_delay))::BIGINT AS avg_departure_delay,
       trunc(avg(arrival_delay))::BIGINT AS avg_arrival_delay
FROM updates GROUP BY stop_id, win
"""
