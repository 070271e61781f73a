"""Decode feed responses in protocol buffer wire format.

Parsing uses the ``protobuf`` package, which must be installed on the executors. It is imported
lazily, only when protobuf polls are decoded.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from stoplag.operators.columns import with_column_evaluated_once
from stoplag.schemas import DOUBLE, FLAG, FLOAT, INT, LONG, TEXT, TRIP_FEED

# Pickle this module's functions by value so executors do not need stoplag installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Field(NamedTuple):
    number: int
    fields: dict[str, _Field] | None = None
    names: dict[int, str] | None = None


def _message(number: int, **fields: int | _Field) -> _Field:
    field_specs = {
        name: _Field(f) if isinstance(f, int) else f for name, f in fields.items()
    }
    return _Field(number, fields=field_specs)


def _enum(number: int, names: str, first: int = 0) -> _Field:
    return _Field(number, names=dict(enumerate(names.split(), first)))


# GTFS Realtime enum value names, in numeric order.
_INCREMENTALITY = "FULL_DATASET DIFFERENTIAL"
_TRIP_RELATIONSHIP = "SCHEDULED ADDED UNSCHEDULED CANCELED"
_STOP_RELATIONSHIP = "SCHEDULED SKIPPED NO_DATA"
_STOP_STATUS = "INCOMING_AT STOPPED_AT IN_TRANSIT_TO"
_CONGESTION = (
    "UNKNOWN_CONGESTION_LEVEL RUNNING_SMOOTHLY STOP_AND_GO CONGESTION SEVERE_CONGESTION"
)
_OCCUPANCY = """EMPTY MANY_SEATS_AVAILABLE FEW_SEATS_AVAILABLE STANDING_ROOM_ONLY
    CRUSHED_STANDING_ROOM_ONLY FULL NOT_ACCEPTING_PASSENGERS"""
_CAUSE = """UNKNOWN_CAUSE OTHER_CAUSE TECHNICAL_PROBLEM STRIKE DEMONSTRATION ACCIDENT HOLIDAY
    WEATHER MAINTENANCE CONSTRUCTION POLICE_ACTIVITY MEDICAL_EMERGENCY"""
_EFFECT = """NO_SERVICE REDUCED_SERVICE SIGNIFICANT_DELAYS DETOUR ADDITIONAL_SERVICE
    MODIFIED_SERVICE OTHER_EFFECT UNKNOWN_EFFECT STOP_MOVED"""

# GTFS Realtime field numbers for every field in the declared feed schemas.
_TRIP = {
    "trip_id": 1,
    "start_time": 2,
    "start_date": 3,
    "schedule_relationship": _enum(4, _TRIP_RELATIONSHIP),
    "route_id": 5,
    "direction_id": 6,
}
_VEHICLE = {"id": 1, "label": 2, "license_plate": 3}
_EVENT = {"delay": 1, "time": 2, "uncertainty": 3}
_TRANSLATION = _message(1, text=1, language=2)
_TRIP_UPDATE = _message(
    3,
    trip=_message(1, **_TRIP),
    stop_time_update=_message(
        2,
        stop_sequence=1,
        arrival=_message(2, **_EVENT),
        departure=_message(3, **_EVENT),
        stop_id=4,
        schedule_relationship=_enum(5, _STOP_RELATIONSHIP),
    ),
    vehicle=_message(3, **_VEHICLE),
    timestamp=4,
    delay=5,
)
_VEHICLE_REPORT = _message(
    4,
    trip=_message(1, **_TRIP),
    position=_message(2, latitude=1, longitude=2, bearing=3, odometer=4, speed=5),
    current_stop_sequence=3,
    current_status=_enum(4, _STOP_STATUS),
    timestamp=5,
    congestion_level=_enum(6, _CONGESTION),
    stop_id=7,
    vehicle=_message(8, **_VEHICLE),
    occupancy_status=_enum(9, _OCCUPANCY),
)
_ALERT = _message(
    5,
    active_period=_message(1, start=1, end=2),
    informed_entity=_message(
        5, agency_id=1, route_id=2, route_type=3, trip=_message(4, **_TRIP), stop_id=5
    ),
    cause=_enum(6, _CAUSE, first=1),
    effect=_enum(7, _EFFECT, first=1),
    url=_message(8, translation=_TRANSLATION),
    header_text=_message(10, translation=_TRANSLATION),
    description_text=_message(11, translation=_TRANSLATION),
)
_FEED_MESSAGE = _message(
    0,
    header=_message(
        1,
        gtfs_realtime_version=1,
        incrementality=_enum(2, _INCREMENTALITY),
        timestamp=3,
    ),
    entity=_message(
        2,
        id=1,
        is_deleted=2,
        trip_update=_TRIP_UPDATE,
        vehicle=_VEHICLE_REPORT,
        alert=_ALERT,
    ),
)

_WIRE_TYPES = {
    TEXT: "TYPE_BYTES",
    INT: "TYPE_INT32",
    LONG: "TYPE_INT64",
    FLOAT: "TYPE_FLOAT",
    DOUBLE: "TYPE_DOUBLE",
    FLAG: "TYPE_BOOL",
}


def parse_feed(body_col: str, schema: StructType) -> Column:
    """Parse a binary column as a feed message; null or malformed input yields all-null fields.

    Only the fields in ``schema`` are decoded, so a narrower schema is faster. Unset fields and
    unknown enum values are null.
    """
    arrow_type = to_arrow_type(schema)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse_body = _make_body_parser(schema)
        for batch in batches:
            # Convert one poll at a time to limit the Python objects held in memory.
            yield pa.concat_arrays(
                [pa.array([parse_body(body.as_py())], arrow_type) for body in batch]
            )

    return F.arrow_udf(decode, schema)(body_col)


def decode_protobuf_polls(
    polls: DataFrame, schema: StructType = TRIP_FEED
) -> DataFrame:
    """Return polls that have a ``body_protobuf``, adding the ``feed`` or a rejection ``reason``."""
    protobuf_polls = polls.where(F.col("body_protobuf").isNotNull())
    decoded = with_column_evaluated_once(
        protobuf_polls, "feed", parse_feed("body_protobuf", schema)
    )
    return decoded.withColumn(
        "reason", F.when(F.col("feed.entity").isNull(), "not_protobuf")
    )


def _make_body_parser(schema: StructType) -> Callable[[bytes | None], dict]:
    """Build a parser from protobuf bytes to a dict. Valid bodies always get an ``entity`` list."""
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
        from google.protobuf.message import DecodeError
    except ImportError as error:
        raise ImportError(
            "decoding binary feed polls needs the protobuf package"
        ) from error

    file_proto = descriptor_pb2.FileDescriptorProto(name="feed.proto", syntax="proto2")
    _add_message_descriptor(file_proto, "feed", schema, _FEED_MESSAGE)
    file_descriptor = descriptor_pool.DescriptorPool().AddSerializedFile(
        file_proto.SerializeToString()
    )
    feed_class = message_factory.GetMessageClass(
        file_descriptor.message_types_by_name["feed"]
    )
    convert = _make_arrow_converter(schema, _FEED_MESSAGE)

    def parse_body(body: bytes | None) -> dict:
        if body is None:
            return {}
        try:
            return {"entity": []} | convert(feed_class.FromString(body))
        except (DecodeError, UnicodeDecodeError):
            return {}

    return parse_body


def _add_message_descriptor(
    file_proto, name: str, schema: StructType, spec: _Field
) -> None:
    """Add a message type with the fields of ``schema`` to a ``FileDescriptorProto``."""
    message_proto = file_proto.message_type.add(name=name)
    for field in schema:
        is_repeated = isinstance(field.dataType, ArrayType)
        dtype = field.dataType.elementType if is_repeated else field.dataType
        field_spec = spec.fields[field.name]
        if field_spec.fields:
            _add_message_descriptor(
                file_proto, f"{name}_{field.name}", dtype, field_spec
            )
            type_kwargs = {"type_name": f".{name}_{field.name}"}
        else:
            type_kwargs = {"type": _WIRE_TYPES[INT if field_spec.names else dtype]}
        label = "LABEL_REPEATED" if is_repeated else "LABEL_OPTIONAL"
        message_proto.field.add(
            name=field.name, number=field_spec.number, label=label, **type_kwargs
        )


def _make_arrow_converter(dtype: DataType, spec: _Field) -> Callable | None:
    """Return a converter from protobuf values to Arrow-compatible values, or None if not needed."""
    if isinstance(dtype, ArrayType):
        convert_item = _make_arrow_converter(dtype.elementType, spec)
        return lambda items: list(map(convert_item, items))
    if spec.names:
        return spec.names.get
    if not spec.fields:
        return bytes.decode if dtype == TEXT else None

    fields_by_number = {}
    for field in dtype:
        field_spec = spec.fields[field.name]
        fields_by_number[field_spec.number] = field.name, _make_arrow_converter(
            field.dataType, field_spec
        )

    def convert_message(message) -> dict:
        row = {}
        for descriptor, value in message.ListFields():
            name, convert = fields_by_number[descriptor.number]
            row[name] = convert(value) if convert else value
        return row

    return convert_message
