"""JSON records for the update and position topics, each with one stop update or position report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stoplag.functions.common import ColumnOrName, to_column, null_if_empty
from stoplag.operators.columns import with_parsed_json
from stoplag.schemas import INT, LONG, TEXT, VEHICLE_REPORT, record

# Records follow the protobuf JSON mapping: camelCase names and 64-bit integers as strings.
_EVENT_RECORD_SCHEMA = record(delay=INT, time=TEXT, uncertainty=INT)
UPDATE_RECORD_SCHEMA = record(
    stopSequence=LONG,
    arrival=_EVENT_RECORD_SCHEMA,
    departure=_EVENT_RECORD_SCHEMA,
    stopId=TEXT,
    scheduleRelationship=TEXT,
)
POSITION_RECORD_SCHEMA = record(
    trip=record(tripId=TEXT, routeId=TEXT, startDate=TEXT),
    vehicle=VEHICLE_REPORT["vehicle"].dataType,
    position=VEHICLE_REPORT["position"].dataType,
    currentStopSequence=LONG,
    stopId=TEXT,
    currentStatus=TEXT,
    timestamp=TEXT,
    congestionLevel=TEXT,
    occupancyStatus=TEXT,
)

_UPDATE_FIELDS = (
    "stop_sequence",
    "arrival",
    "departure",
    "stop_id",
    "schedule_relationship",
)
# The update fields the processor reads. Events are kept as raw JSON, regardless of their content.
_PROCESSOR_READ_SCHEMA = record(stopId=TEXT, arrival=TEXT, departure=TEXT)


def encode_update_record(update: ColumnOrName) -> Column:
    """Serialize a stop update as a JSON record, omitting null fields."""
    update = to_column(update)
    return _to_json_record(
        [update[name] for name in _UPDATE_FIELDS], UPDATE_RECORD_SCHEMA
    )


def encode_position_record() -> Column:
    """Serialize the position report columns as a JSON record, omitting null fields."""
    return _to_json_record(VEHICLE_REPORT.fieldNames(), POSITION_RECORD_SCHEMA)


def decode_update_records(records: DataFrame) -> DataFrame:
    """Add a ``status`` and, for ``ok`` records, ``stop_id``, ``arrival`` and ``departure``.

    The other statuses are ``empty`` and ``malformed`` (the payload is not a JSON object).
    """
    return with_parsed_json(records, "read", "payload", _PROCESSOR_READ_SCHEMA).select(
        *records.columns,
        F.when(F.col("read").isNotNull(), "ok")
        .otherwise(_rejection_reason())
        .alias("status"),
        F.col("read.stopId").alias("stop_id"),
        "read.arrival",
        "read.departure",
    )


def get_valid_updates(records: DataFrame) -> DataFrame:
    """Return successfully decoded records with ``stop_id``, ``arrival`` and ``departure``."""
    return decode_update_records(records).filter(F.col("status") == "ok")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return records that fail to decode, with the rejection ``reason``."""
    rejected_df = with_parsed_json(records, "read", "payload", record()).filter(
        F.col("read").isNull()
    )
    return rejected_df.select(*records.columns, _rejection_reason().alias("reason"))


def _rejection_reason() -> Column:
    return F.when(null_if_empty("payload").isNull(), "empty").otherwise("malformed")


def _to_json_record(fields: list[ColumnOrName], schema: StructType) -> Column:
    return F.to_json(F.struct(*fields).cast(schema), {"ignoreNullFields": "true"})
