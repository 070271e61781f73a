"""Extract delays from arrival and departure events, which the processor receives as JSON."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import ColumnOrName, to_column
from stoplag.functions.json_text import (
    SENTINEL_FIELD,
    extract_json_int,
    extract_json_field,
)

# Fast path: almost every event uses one of the producer's two formats. A full regex match is
# several times cheaper than starting a JSON parser, which is the fallback for all other input.
_PLAIN_DELAY_PATTERN = (
    r'\A\{"delay":-?+(?:0|[1-9]\d{0,8}+)'
    r'(?:,"time":"\d++")?+(?:,"uncertainty":(?:0|[1-9]\d*+))?+\}\z'
)
_PLAIN_TIME_PATTERN = r'\A\{"time":"\d++"\}\z'

_SENTINEL_PATH = f"parsed.{SENTINEL_FIELD}"
_EVENT_DELAY_FUNCTION = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION event_delay(event STRING) RETURNS INT
RETURN CASE
    WHEN event RLIKE r'{_PLAIN_DELAY_PATTERN}'
        THEN int(substring_index(substring_index(substring_index(event, ',', 1), '}}', 1), ':', -1))
    WHEN event RLIKE r'{_PLAIN_TIME_PATTERN}' THEN 0
    WHEN event IS NOT NULL THEN transform(
        array(from_json(
            '{{"{SENTINEL_FIELD}":{{"value":' || event || ',"{SENTINEL_FIELD}":null}}}}',
            '{SENTINEL_FIELD} MAP<STRING, STRUCT<delay STRING>>, error STRING',
            map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                'columnNameOfCorruptRecord', 'error')
        )),
        parsed -> CASE
            WHEN parsed.error IS NULL AND map_keys({_SENTINEL_PATH}) = array('value', '{SENTINEL_FIELD}') THEN CASE
                WHEN {_SENTINEL_PATH}.value IS NULL THEN NULL
                WHEN {_SENTINEL_PATH}.value.delay IS NULL THEN 0
                WHEN {_SENTINEL_PATH}.value.delay RLIKE r'\A-?\d+\z'
                    THEN try_cast({_SENTINEL_PATH}.value.delay AS INT)
            END
        END
    )[0]
END"""


def event_delay(event: ColumnOrName, on_empty: int | None = 0) -> Column:
    """Extract an event's delay in seconds.

    An event without a delay returns ``on_empty``, which defaults to 0 (on time). Null or malformed
    events, and delays that are not 32-bit integers, return null so that averages exclude them.
    """
    event = to_column(event)
    first_field = F.substring_index(F.substring_index(event, ",", 1), "}", 1)
    return (
        F.when(
            event.rlike(_PLAIN_DELAY_PATTERN),
            F.substring_index(first_field, ":", -1).cast("int"),
        )
        .when(event.rlike(_PLAIN_TIME_PATTERN), on_empty)
        .when(event.isNotNull(), extract_json_int(event, "delay", on_empty))
    )


def missing_delay_reason(event: ColumnOrName) -> Column:
    """Return the reason code for an event that has no valid delay.

    The codes are ``no_event``, ``not_object``, ``defaulted`` (no delay given) and ``bad_value``.
    """
    event = to_column(event)
    field_reason = extract_json_field(
        event, "delay", lambda _: F.lit("bad_value"), F.lit("defaulted")
    )
    return (
        F.when(event.isNull(), "no_event")
        .when(event.rlike(_PLAIN_TIME_PATTERN), "defaulted")
        .otherwise(F.coalesce(field_reason, F.lit("not_object")))
    )


def register_event_delay(spark: SparkSession) -> None:
    """Register the equivalent of :func:`event_delay` as a temporary SQL function of that name."""
    spark.sql(_EVENT_DELAY_FUNCTION)
