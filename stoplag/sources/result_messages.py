"""Encode and decode result topic JSON messages, and parse the frames that consumers receive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from stoplag.functions.common import to_integer, to_number
from stoplag.functions.json_text import SENTINEL_FIELD
from stoplag.functions.times import WINDOW_BOUND_FORMAT, parse_window_bound
from stoplag.operators.columns import with_parsed_json
from stoplag.schemas import DOUBLE, INSTANT, STOP_DELAYS, TEXT, prune_schema, record

RESULT_COLUMNS = tuple(STOP_DELAYS.fieldNames())

_JSON_FIELD_NAMES = {name: name for name in RESULT_COLUMNS} | {"stop_id": "stopId"}
_FRAME_SCHEMA = ArrayType(record(offset=TEXT, message=TEXT))


def encode_result_message() -> Column:
    """Serialize the stop delay result columns as single-line JSON, including null fields."""
    result_struct = F.struct(
        *(F.col(name).alias(json_name) for name, json_name in _JSON_FIELD_NAMES.items())
    )
    json_options = {"ignoreNullFields": "false", "timestampFormat": WINDOW_BOUND_FORMAT}
    return F.to_json(result_struct, json_options | {"timeZone": "UTC"})


def decode_result_messages(records: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed result columns, dropping any that is not a JSON object."""
    parsed_df = with_parsed_json(
        records, "read", "payload", _message_schema(RESULT_COLUMNS)
    )
    return parsed_df.filter(F.col("read").isNotNull()).select(
        *_cast_message_fields("read", RESULT_COLUMNS)
    )


def parse_wire_format(records: DataFrame) -> DataFrame:
    """Return each raw ``message`` and its JSON-typed fields. Window bounds remain strings."""
    field_types = (
        DOUBLE if field.dataType == DOUBLE else TEXT for field in STOP_DELAYS
    )
    schema = record(**dict(zip(_JSON_FIELD_NAMES.values(), field_types)))
    return records.withColumn("read", F.from_json("payload", schema)).select(
        *(
            F.col("read")[json_name].alias(name)
            for name, json_name in _JSON_FIELD_NAMES.items()
        ),
        F.col("payload").alias("message"),
    )


def decode_frames(
    frames: DataFrame, columns: Sequence[str] = RESULT_COLUMNS, offsets: bool = False
) -> DataFrame:
    """Explode frames into one row per message, with a zero-based ``frame_pos`` and ``columns``.

    Each frame is accepted or skipped as a whole. A skipped frame yields a single row with its
    ``reason`` and ``payload``; both are null for valid rows. Fields outside ``columns`` are
    validated but not materialized, and ``msg_offset`` is included only if ``offsets`` is true.

    To avoid creating a parser per message, a frame's messages are parsed as one JSON object, each
    under an unguessable sentinel key. Newline separators stop an unterminated string from running
    into the next message. Spark coerces JSON objects to strings, so the few frames with an
    object-valued field are parsed again as variants to check their JSON types.
    """
    joined_messages = F.array_join("entries.message", f',\n"{SENTINEL_FIELD}":')
    combined_json = F.concat(
        F.lit(f'{{"{SENTINEL_FIELD}":'), joined_messages, F.lit("}")
    )
    ambiguous_payload = F.when(F.col("payload").rlike(r":\s*+\{"), F.col("payload"))
    parsed_df = with_parsed_json(
        frames,
        "entries",
        "payload",
        _FRAME_SCHEMA if offsets else prune_schema(_FRAME_SCHEMA, "message"),
    )
    parsed_df = with_parsed_json(
        parsed_df, "typed", ambiguous_payload, ArrayType(record(message=VariantType()))
    )
    parsed_df = with_parsed_json(
        parsed_df, "read", combined_json, MapType(TEXT, _message_schema(columns))
    )
    n_entries = F.array_size("entries")
    parsed_messages = F.map_values("read")
    all_strings = F.forall(
        "typed", lambda entry: F.schema_of_variant(entry.message) == "STRING"
    )
    all_messages_valid = (
        (F.map_keys("read") == F.array_repeat(F.lit(SENTINEL_FIELD), n_entries))
        & F.forall(parsed_messages, lambda message: message.isNotNull())
        & (F.isnull("typed") | all_strings)
    )
    reason = (
        F.when(n_entries.isNull(), "not_message_array")
        .when((n_entries == 0) | all_messages_valid, None)
        .otherwise("unreadable_message")
    )
    is_skipped = F.col("reason").isNotNull()
    messages = F.when(is_skipped, F.array(F.lit(None))).otherwise(parsed_messages)
    position = F.when(~is_skipped, F.col("position"))
    offset = to_integer(F.get("offsets", position), "long").alias("msg_offset")
    return (
        parsed_df.withColumn("reason", reason)
        .withColumn("payload", F.when(is_skipped, F.col("payload")))
        .withColumns({"offsets": F.col("entries.offset")} if offsets else {})
        .select("*", F.posexplode(messages).alias("position", "message"))
        .select(
            "frame_id",
            position.alias("frame_pos"),
            *([offset] if offsets else []),
            *_cast_message_fields("message", columns),
            "reason",
            "payload",
        )
    )


def select_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`decode_frames` to messages from valid frames."""
    return decoded_df.filter(F.col("reason").isNull()).drop("reason", "payload")


def extract_frame_messages(
    frames: DataFrame, columns: Sequence[str] = RESULT_COLUMNS
) -> DataFrame:
    """Return the given result ``columns`` for every message in a valid frame."""
    return select_valid_messages(decode_frames(frames, columns))


def find_skipped_frames(frames: DataFrame) -> DataFrame:
    """Return invalid frames with the ``reason`` they were skipped."""
    decoded_df = decode_frames(frames, columns=["stop_id"])
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        "frame_id", "reason", "payload"
    )


def _message_schema(columns: Sequence[str]) -> StructType:
    """Build an all-string schema. Casting later keeps one bad value from invalidating a frame."""
    return record(**{_JSON_FIELD_NAMES[name]: TEXT for name in columns})


def _cast_message_fields(message_col: str, columns: Sequence[str]) -> list[Column]:
    converters = {
        DOUBLE: to_number,
        INSTANT: parse_window_bound,
        TEXT: lambda text: text,
    }
    return [
        converters[STOP_DELAYS[name].dataType](
            F.col(message_col)[_JSON_FIELD_NAMES[name]]
        ).alias(name)
        for name in columns
    ]
