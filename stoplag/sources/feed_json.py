"""Decode feed responses in JSON format."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from stoplag.functions.common import to_integer
from stoplag.operators.columns import with_column_evaluated_once, with_parsed_json
from stoplag.schemas import TEXT, TRIP_FEED, record

# 64-bit integer fields, which JSON feeds encode as strings.
_QUOTED_INTEGER_FIELDS = ("time", "timestamp", "start", "end")
# Float fields, which JSON feeds encode as strings when they are NaN or infinite.
_FLOAT_FIELDS = ("latitude", "longitude", "bearing", "odometer", "speed")


def decode_json_polls(polls: DataFrame, schema: StructType = TRIP_FEED) -> DataFrame:
    """Return polls that have a ``body_json``, adding the parsed ``feed`` or a rejection ``reason``.

    Validation is all-or-nothing: the body must be a single JSON object whose fields match the types
    in ``schema``. Unknown fields are ignored.

    Spark's parser accepts any JSON value for a string field. The few bodies that may be affected
    are parsed again with their string fields as variants, which preserve the JSON type.
    """
    body = F.col("body_json")
    parse_failed = F.col("feed").isNull()
    parsed = with_parsed_json(
        polls.filter(body.isNotNull()), "feed", body, _to_wire_type(schema, TEXT)
    )
    suspect_body = F.when(body.rlike(_build_suspect_json_pattern(schema)), body)
    parsed = with_parsed_json(
        parsed, "typed", suspect_body, _to_wire_type(schema, VariantType())
    )
    parsed = with_parsed_json(
        parsed, "any_object", F.when(parse_failed, body), record()
    )
    reason = (
        F.when(body == "", "empty")
        .when(parse_failed & F.col("any_object").isNull(), "not_json_object")
        .when(parse_failed | ~_is_well_typed(F.col("typed"), schema), "wrong_type")
    )
    feed = F.when(F.col("reason").isNull(), F.col("feed").cast(schema)).alias("feed")
    return with_column_evaluated_once(parsed, "reason", reason).select(
        *polls.columns, feed, "reason"
    )


def _build_suspect_json_pattern(schema: StructType) -> str:
    """Build a regex for possible type errors: unexpected values in known fields or escaped keys."""
    text_fields = "|".join(sorted(set(_iter_text_fields(schema))))
    integer_fields = "|".join(_QUOTED_INTEGER_FIELDS)
    unquoted_text = rf'(?:{text_fields})"\s*+:\s*+(?!")'
    suspect_integer = rf'(?:{integer_fields})"\s*+:\s*+(?!"\d{{1,18}}")'
    suspect_float = rf'(?:{"|".join(_FLOAT_FIELDS)})"\s*+:\s*+(?![-\d])'
    return (
        rf'"(?=[a-z])(?:{unquoted_text}|{suspect_integer}|{suspect_float})|\\u00[5-7]'
    )


def _iter_text_fields(dtype: DataType, name: str = "") -> Iterator[str]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_text_fields(field.dataType, field.name)
    elif isinstance(dtype, ArrayType):
        yield from _iter_text_fields(dtype.elementType)
    elif dtype == TEXT:
        yield name


def _to_wire_type(dtype: DataType, text_type: DataType, name: str = "") -> DataType:
    """Return the type used to parse a field, substituting ``text_type`` for string fields."""
    if isinstance(dtype, StructType):
        return record(
            **{
                field.name: _to_wire_type(field.dataType, text_type, field.name)
                for field in dtype
            }
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_to_wire_type(dtype.elementType, text_type))
    if name in _QUOTED_INTEGER_FIELDS + _FLOAT_FIELDS:
        return TEXT
    return text_type if dtype == TEXT else dtype


def _is_well_typed(value: Column, dtype: DataType, name: str = "") -> Column:
    """Check that fields the parser cannot validate are null or match their declared type."""
    if isinstance(dtype, StructType):
        checks = (
            _is_well_typed(value[field.name], field.dataType, field.name)
            for field in dtype
            if _to_wire_type(field.dataType, VariantType(), field.name)
            != field.dataType
        )
        return reduce(operator.and_, checks)
    if isinstance(dtype, ArrayType):
        return value.isNull() | F.forall(
            value, lambda item: _is_well_typed(item, dtype.elementType)
        )
    if name in _QUOTED_INTEGER_FIELDS:
        return value.isNull() | to_integer(value, "long").isNotNull()
    if name in _FLOAT_FIELDS:
        return value.isNull() | value.try_cast("float").isNotNull()
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
