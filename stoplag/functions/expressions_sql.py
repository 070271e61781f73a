"""DuckDB SQL equivalents of the column expressions, used to build the ``*_sql`` module queries."""

from __future__ import annotations


def is_json_object(text: str) -> str:
    """Return SQL that checks whether a string is a single, complete JSON object."""
    return f"(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END)"


def event_delay(event: str, on_empty: str = "0") -> str:
    """Return SQL that extracts the delay from a JSON event."""
    return f"""(CASE WHEN {is_json_object(event)} THEN CASE
        WHEN coalesce(json_type({event}, '$.delay'), 'NULL') = 'NULL' THEN {on_empty}
        WHEN regexp_full_match(json_extract_string({event}, '$.delay'), '-?[0-9]+')
            THEN try_cast(json_extract_string({event}, '$.delay') AS INTEGER) END END)"""


def to_unix_seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to whole Unix seconds."""
    return f"floor(epoch_us({timestamp}) / 1000000)::BIGINT"


def from_unix_seconds(seconds: str) -> str:
    """Return SQL that converts Unix seconds to a UTC timestamp."""
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


def floor_to_period(seconds: str, period_seconds: int) -> str:
    """Return SQL that rounds Unix seconds down to the start of their period."""
    return f"(floor(({seconds}) / {period_seconds})::BIGINT * {period_seconds})"


def parse_coordinate(text: str, limit: int) -> str:
    """Return SQL that parses a decimal coordinate; null if it is malformed or out of range."""
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"""(CASE WHEN regexp_full_match(trim({text}, ' '), '{decimal_pattern}')
        AND abs({number}) <= {limit} THEN {number} END)"""


def vehicle_label(code: str) -> str:
    """Return SQL that maps a vehicle type code to its label."""
    return f"""(CASE {code} WHEN '0' THEN 'Tram' WHEN '1' THEN 'Subway/metro' WHEN '2' THEN 'Rail'
        WHEN '3' THEN 'Bus' WHEN '4' THEN 'Ferry' ELSE 'Unknown' END)"""


def delay_text(delay: str) -> str:
    """Return SQL that formats a delay as a human-readable duration."""
    seconds = f"abs(coalesce({delay}, 0))"
    return f"""(CASE
        WHEN {seconds} < 44.5 THEN 'a few seconds'
        WHEN {seconds} < 1.5 * 60 THEN 'a minute'
        WHEN {seconds} < 44.5 * 60 THEN floor({seconds} / 60 + 0.5)::BIGINT || ' minutes'
        WHEN {seconds} < 1.5 * 3600 THEN 'an hour'
        WHEN {seconds} < 21.5 * 3600 THEN floor({seconds} / 3600 + 0.5)::BIGINT || ' hours'
        WHEN {seconds} < 1.5 * 86400 THEN 'a day'
        WHEN {seconds} < 25.5 * 86400 THEN floor({seconds} / 86400 + 0.5)::BIGINT || ' days'
        WHEN {seconds} < 1.5 * 2628000 THEN 'a month'
        WHEN {seconds} < 10.5 * 2628000 THEN floor({seconds} / 2628000 + 0.5)::BIGINT || ' months'
        WHEN {seconds} < 1.5 * 31536000 THEN 'a year'
        ELSE floor({seconds} / 31536000 + 0.5)::BIGINT || ' years' END)"""


def scheduled_unix_seconds(start_date: str, time: str) -> str:
    """Return SQL that converts a service date and scheduled time to Unix seconds."""
    units = enumerate((3600, 60, 1), 1)
    parts = (
        f"try_cast(split_part({time}, ':', {n}) AS BIGINT) * {unit}"
        for n, unit in units
    )
    return f"""(CASE WHEN regexp_full_match({start_date}, '[0-9]{{8}}')
        AND regexp_full_match({time}, '[0-9]{{1,6}}:[0-5][0-9]:[0-5][0-9]')
        THEN {to_unix_seconds(f"try_strptime({start_date}, '%Y%m%d')")} + {" + ".join(parts)} END)"""
