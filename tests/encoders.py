"""Encoders that mimic transit operators' feed responses, implemented independently of the library."""

from __future__ import annotations

import io
import json
import math
import random
import struct

# Protobuf numbers for the enum values used in the synthetic snapshots.
ENUM_VALUES = {
    **{"FULL_DATASET": 0, "DIFFERENTIAL": 1},
    **{
        "SCHEDULED": 0,
        "SKIPPED": 1,
        "NO_DATA": 2,
        "ADDED": 1,
        "UNSCHEDULED": 2,
        "CANCELED": 3,
    },
    **{"STOPPED_AT": 1, "EMPTY": 0, "FULL": 5},
    **{"STRIKE": 4, "WEATHER": 8, "NO_SERVICE": 1, "DETOUR": 4},
}


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value >> 7)
    )


def encode_message(*fields: tuple[int, int | float | str | bytes | None]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. None leaves a field unset."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        elif isinstance(value, float):
            encoded += encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        elif value is not None:
            content = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(content))
                + content
            )
    return encoded


def unwire(encoded: bytes) -> dict[int, list[int | bytes]]:
    """Decode a protobuf message into values keyed by field number. Raise ValueError if malformed."""
    stream, fields = io.BytesIO(encoded), {}

    def read_bytes(count: int) -> bytes:
        if not 0 <= count <= len(encoded) - stream.tell():
            raise ValueError("the message ends inside a field")
        return stream.read(count)

    def read_varint() -> int:
        varint_bytes = read_bytes(1)
        while varint_bytes[-1] > 127:
            varint_bytes += read_bytes(1)
        unsigned = sum(byte % 128 << 7 * i for i, byte in enumerate(varint_bytes))
        return (unsigned + 2**63) % 2**64 - 2**63

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while stream.tell() < len(encoded):
        field_number, wire_type = divmod(read_varint(), 8)
        if field_number < 1 or wire_type not in readers:
            raise ValueError("no field starts here")
        fields.setdefault(field_number, []).append(readers[wire_type]())
    return fields


def make_encoder(**field_specs):
    """Build a message encoder from field specs, each a field number or a (number, encoder) pair.

    The encoder adds an unknown field and shuffles the field order. Decoders must tolerate both.
    """

    def encode(values: dict) -> bytes:
        fields = [encode_message((1001, "an extension"))]
        for name, spec in field_specs.items():
            field_number, encode_item = (
                spec if isinstance(spec, tuple) else (spec, lambda item: item)
            )
            value = values.get(name)
            items = value if isinstance(value, list) else [value]
            fields.append(
                encode_message(
                    *(
                        (field_number, encode_item(item))
                        for item in items
                        if item is not None
                    )
                )
            )
        return b"".join(random.Random(b"".join(fields)).sample(fields, len(fields)))

    return encode


_encode_event = make_encoder(delay=1, time=2, uncertainty=3)
_encode_trip = make_encoder(
    trip_id=1, start_date=3, schedule_relationship=(4, ENUM_VALUES.get), route_id=5
)
_encode_text = make_encoder(translation=(1, make_encoder(text=1, language=2)))
encode_stop_update = make_encoder(
    stop_sequence=1,
    arrival=(2, _encode_event),
    departure=(3, _encode_event),
    stop_id=4,
    schedule_relationship=(5, ENUM_VALUES.get),
)
_encode_trip_update = make_encoder(
    trip=(1, _encode_trip), stop_time_update=(2, encode_stop_update), delay=5
)
_report = make_encoder(
    trip=(1, _encode_trip),
    position=(2, make_encoder(latitude=1, longitude=2, speed=5)),
    current_stop_sequence=3,
    current_status=(4, ENUM_VALUES.get),
    timestamp=5,
    stop_id=7,
    vehicle=(8, make_encoder(id=1, label=2)),
    occupancy_status=(9, ENUM_VALUES.get),
)
_encode_alert = make_encoder(
    active_period=(1, make_encoder(start=1, end=2)),
    informed_entity=(
        5,
        make_encoder(
            agency_id=1, route_id=2, route_type=3, trip=(4, _encode_trip), stop_id=5
        ),
    ),
    cause=(6, ENUM_VALUES.get),
    effect=(7, ENUM_VALUES.get),
    header_text=(10, _encode_text),
    description_text=(11, _encode_text),
)
_encode_entity = make_encoder(
    id=1,
    is_deleted=2,
    trip_update=(3, _encode_trip_update),
    vehicle=(4, _report),
    alert=(5, _encode_alert),
)
encode_feed = make_encoder(
    header=(1, make_encoder(incrementality=(2, ENUM_VALUES.get), timestamp=3)),
    entity=(2, _encode_entity),
)


def json_feed(feed: dict) -> str:
    """Encode a feed as JSON, omitting unset fields and quoting int64 and non-finite values."""

    def to_json_value(value, field_name=""):
        if isinstance(value, dict):
            return {
                key: to_json_value(item, key)
                for key, item in value.items()
                if item is not None
            }
        if isinstance(value, list):
            return [to_json_value(item) for item in value]
        non_finite = isinstance(value, float) and not math.isfinite(value)
        should_quote = non_finite or field_name in ("time", "timestamp", "start", "end")
        return json.dumps(value) if should_quote else value

    return json.dumps(to_json_value(feed))


def snapshots_to_polls(snapshots: list[dict], encoding: str) -> list[dict]:
    """Serialize snapshots into ``feed_polls`` rows."""
    encode = {"json": json_feed, "protobuf": encode_feed}[encoding]
    return [
        {
            "poll_id": snapshot["snapshot_id"],
            "feed_name": snapshot["feed_name"],
            "fetched_at": snapshot["fetched_at"],
            f"body_{encoding}": encode(
                {"header": snapshot["header"], "entity": snapshot["entity"]}
            ),
        }
        for snapshot in snapshots
    ]
