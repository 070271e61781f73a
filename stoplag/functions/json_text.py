"""Strict JSON parsing.

On its own, ``from_json`` ignores trailing text, returns partial results for malformed values and
accepts an object where an array is expected. The input is therefore wrapped in an envelope that
ends in a sentinel field, which the parser only reaches after consuming the whole value. The
sentinel key is random, so input cannot close the envelope early and spoof it. The envelope is
parsed as a map, so injected keys are detected.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from stoplag.functions.common import ColumnOrName, to_column, to_integer
from stoplag.schemas import TEXT, record

SENTINEL_FIELD = f"s{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_in_envelope(text: ColumnOrName, schema: DataType) -> Column:
    """Wrap and parse ``text`` for :func:`unwrap_envelope`, which reads the result several times."""
    prefix = f'{{"{SENTINEL_FIELD}":{{"value":'
    suffix = f',"{SENTINEL_FIELD}":null}}}}'
    envelope_schema = record(**{SENTINEL_FIELD: MapType(TEXT, schema)}, error=TEXT)
    return F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )


def unwrap_envelope(envelope: ColumnOrName) -> Column:
    """Return the parsed value; null unless the input was one JSON value matching the schema."""
    envelope = to_column(envelope)
    is_valid = envelope["error"].isNull() & (
        F.map_keys(envelope[SENTINEL_FIELD]) == F.lit(["value", SENTINEL_FIELD])
    )
    return F.when(is_valid, F.map_values(envelope[SENTINEL_FIELD])[0])


def extract_json_field(
    text: ColumnOrName,
    field_name: str,
    convert: Callable[[Column], Column],
    on_empty: Column,
) -> Column:
    """Extract a top-level JSON field of any type as a string and apply ``convert`` to it.

    Return ``on_empty`` if the field is missing or null, and null if the input is not a JSON object.
    """

    def extract_from_envelope(envelope: Column) -> Column:
        parsed = unwrap_envelope(envelope)
        value = parsed[field_name]
        return F.when(value.isNotNull(), convert(value)).when(
            parsed.isNotNull(), on_empty
        )

    # Use a single-element array so the JSON is parsed once, however often the result is referenced.
    parsed_once = F.array(parse_in_envelope(text, record(**{field_name: TEXT})))
    return F.transform(parsed_once, extract_from_envelope)[0]


def extract_json_int(
    text: ColumnOrName, field_name: str, on_empty: int | None = None
) -> Column:
    """Extract a 32-bit integer, quoted or not, with :func:`extract_json_field`; null if invalid."""
    return extract_json_field(text, field_name, to_integer, F.lit(on_empty))
