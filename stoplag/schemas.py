"""Explicit schemas for every table and message. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT, DOUBLE = FloatType(), DoubleType()
FLAG = BooleanType()
BYTES = BinaryType()
INSTANT = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct type in which every field is nullable."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def _extend_struct(struct: StructType, **fields: DataType) -> StructType:
    return record(**{field.name: field.dataType for field in struct} | fields)


def _feed_schema(entity_schema: StructType) -> StructType:
    return record(header=FEED_HEADER, entity=ArrayType(entity_schema))


def _snapshots(feed_schema: StructType) -> StructType:
    return StructType(
        [*record(snapshot_id=LONG, feed_name=TEXT, fetched_at=INSTANT), *feed_schema]
    )


# GTFS Realtime messages. Times are POSIX seconds; delays are signed seconds (positive means late).
FEED_HEADER = record(gtfs_realtime_version=TEXT, incrementality=TEXT, timestamp=LONG)
STOP_EVENT = record(delay=INT, time=LONG, uncertainty=INT)
STOP_TIME_UPDATE = record(
    stop_sequence=LONG,
    stop_id=TEXT,
    arrival=STOP_EVENT,
    departure=STOP_EVENT,
    schedule_relationship=TEXT,
)
TRIP_ENTITY = record(
    id=TEXT,
    is_deleted=FLAG,
    trip_update=record(
        trip=record(
            trip_id=TEXT, route_id=TEXT, start_date=TEXT, schedule_relationship=TEXT
        ),
        stop_time_update=ArrayType(STOP_TIME_UPDATE),
        timestamp=LONG,
        delay=INT,
    ),
    vehicle=record(stop_id=TEXT),
    alert=record(cause=TEXT),
)
VEHICLE_REPORT = record(
    trip=record(trip_id=TEXT, route_id=TEXT, start_date=TEXT),
    vehicle=record(id=TEXT, label=TEXT),
    position=record(latitude=FLOAT, longitude=FLOAT, bearing=FLOAT, speed=FLOAT),
    current_stop_sequence=LONG,
    stop_id=TEXT,
    current_status=TEXT,
    timestamp=LONG,
    congestion_level=TEXT,
    occupancy_status=TEXT,
)
ALERT_SELECTOR = record(
    agency_id=TEXT,
    route_id=TEXT,
    route_type=INT,
    trip=record(trip_id=TEXT),
    stop_id=TEXT,
)
TRANSLATED_TEXT = record(translation=ArrayType(record(text=TEXT, language=TEXT)))
ALERT = record(
    active_period=ArrayType(record(start=LONG, end=LONG)),
    informed_entity=ArrayType(ALERT_SELECTOR),
    cause=TEXT,
    effect=TEXT,
    header_text=TRANSLATED_TEXT,
    description_text=TRANSLATED_TEXT,
)
TRIP_FEED = _feed_schema(TRIP_ENTITY)
VEHICLE_FEED = _feed_schema(record(id=TEXT, vehicle=VEHICLE_REPORT))
ALERT_FEED = _feed_schema(record(id=TEXT, is_deleted=FLAG, alert=ALERT))

# The full feed message schema. The three feed schemas above are the subsets that jobs read.
_TRIP = record(
    trip_id=TEXT,
    route_id=TEXT,
    direction_id=INT,
    start_time=TEXT,
    start_date=TEXT,
    schedule_relationship=TEXT,
)
_VEHICLE = record(id=TEXT, label=TEXT, license_plate=TEXT)
_POSITION = _extend_struct(VEHICLE_REPORT["position"].dataType, odometer=DOUBLE)
_SELECTORS = ArrayType(_extend_struct(ALERT_SELECTOR, trip=_TRIP))
COMPLETE_FEED = _feed_schema(
    _extend_struct(
        TRIP_ENTITY,
        trip_update=_extend_struct(
            TRIP_ENTITY["trip_update"].dataType, trip=_TRIP, vehicle=_VEHICLE
        ),
        vehicle=_extend_struct(
            VEHICLE_REPORT, trip=_TRIP, vehicle=_VEHICLE, position=_POSITION
        ),
        alert=_extend_struct(ALERT, informed_entity=_SELECTORS, url=TRANSLATED_TEXT),
    )
)

# Stop registry columns, in CSV file order.
STOPS = record(
    stop_id=TEXT,
    stop_name=TEXT,
    stop_lat=TEXT,
    stop_lon=TEXT,
    stop_desc=TEXT,
    location_type=TEXT,
    parent_station=TEXT,
    wheelchair_boarding=TEXT,
    stop_timezone=TEXT,
    vehicle_type=TEXT,
    platform_code=TEXT,
)

# The main output: average delays per stop and window, enriched with stop registry attributes.
STOP_DELAYS = record(
    stop_id=TEXT,
    stop_name=TEXT,
    stop_lat=TEXT,
    stop_lon=TEXT,
    location_type=TEXT,
    vehicle_type=TEXT,
    avg_departure_delay=DOUBLE,
    avg_arrival_delay=DOUBLE,
    window_start=INSTANT,
    window_end=INSTANT,
)

TOPIC_RECORD = record(ts=INSTANT, payload=TEXT)

TABLES = {
    "stop_updates": record(
        update_id=LONG,
        stop_id=TEXT,
        stop_sequence=LONG,
        arrival=TEXT,
        departure=TEXT,
        schedule_relationship=TEXT,
        ts=INSTANT,
        received_at=INSTANT,
    ),
    "update_messages": record(
        msg_offset=LONG, topic_partition=INT, ts=INSTANT, payload=TEXT
    ),
    "trip_snapshots": _snapshots(TRIP_FEED),
    "vehicle_snapshots": _snapshots(VEHICLE_FEED),
    "alert_snapshots": _snapshots(ALERT_FEED),
    "feed_polls": record(
        poll_id=LONG,
        feed_name=TEXT,
        fetched_at=INSTANT,
        body_json=TEXT,
        body_protobuf=BYTES,
    ),
    "delay_frames": record(frame_id=LONG, payload=TEXT),
    "stops": STOPS,
    "stop_file_lines": record(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "routes": record(
        route_id=TEXT, agency_id=TEXT, route_short_name=TEXT, route_type=INT
    ),
    "trips": record(trip_id=TEXT, route_id=TEXT, direction_id=INT),
    "stop_times": record(
        trip_id=TEXT,
        stop_sequence=LONG,
        stop_id=TEXT,
        arrival_time=TEXT,
        departure_time=TEXT,
    ),
}


def prune_schema(dtype: DataType, *paths: str) -> DataType:
    """Keep only the fields selected by the dotted ``paths``, which may traverse arrays."""
    if not paths or "" in paths:
        return dtype
    if isinstance(dtype, ArrayType):
        return ArrayType(prune_schema(dtype.elementType, *paths))
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        subpaths.setdefault(name, []).append(rest)
    return record(
        **{
            name: prune_schema(dtype[name].dataType, *rest)
            for name, rest in subpaths.items()
        }
    )


def require_schema(df: DataFrame, expected_schema: StructType, name: str) -> DataFrame:
    """Return ``df``, or raise ValueError if an expected column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{name} does not match its schema: {'; '.join(mismatches)}")
    return df
