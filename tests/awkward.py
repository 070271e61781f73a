"""Synthetic input tables dominated by edge cases.

Low-cardinality keys and timestamps force ties and duplicates, timestamps fall on window boundaries,
every optional field is often null, and many strings are deliberately malformed.
"""

from __future__ import annotations

import json
import random

from stoplag.schemas import STOPS
from tests.builders import START_EPOCH_SECONDS, at, event, frame, message
from tests.encoders import json_feed

STOP_IDS = [
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "a",
    " A",
    "",
    'q"\\',
    "Ø,⛴",
    "😀",
    "ﬁ",
    "G",
    "H",
    "I",
]
TRIP_IDS = ["t1", "t2", "t3", "t4", "t5", "added"]
ROUTE_IDS = ["r1", "r2", "r3", "gone"]
NAMES = [
    "Ask",
    "ask",
    "Ask, North",
    'The "Old" Gate',
    "Back \\ Yard\\",
    " ",
    "",
    "東口",
    "a\nb",
]
LATITUDES = ["60.0", "60.001", " 59.99 ", "-0.001", "90", "-90.0"]
LATITUDES += ["90.01", "NaN", "60,1", "n/a", ""]
LONGITUDES = [
    "10.0",
    "10.002",
    "-0.5",
    "180",
    "-180",
    "+3.",
    ".5",
    "412.5",
    "1d",
    "Infinity",
]
VEHICLE_TYPES = ["0", "1", "2", "3", "4", "700", "03", " 3", ""]
DELAYS = [
    0,
    0,
    -7,
    -60,
    -61,
    45,
    180,
    181,
    299,
    300,
    300,
    301,
    900,
    900,
    2**31 - 1,
    -(2**31),
]
EDGE_CASE_DELAYS = [
    "12",
    "-5",
    "007",
    "",
    "x",
    " 1",
    "+1",
    None,
    3.7,
    60.0,
    True,
    [1],
    {"z": 1},
    2**31,
]
EDGE_CASE_EVENTS = [
    *(
        "{}",
        '{"time":"1655"}',
        '{"Delay":5}',
        '{"ext":{"delay":5}}',
        ' { "a" : 1 , "delay" : 8 } ',
    ),
    *(
        "",
        "unknown",
        "null",
        "7",
        '"x"',
        '[{"delay":5}]',
        '{"delay":5',
        '{"delay":5} x',
    ),
    *(
        '{"delay":5}{"delay":6}',
        "{'delay':5}",
        '{"delay":007}',
        '{"note":"\\"delay\\":9"}',
    ),
]
AVERAGES = [None, 0.0, -1.0, -300.0, 44.5, 89.9, 90.0, 180.0, 300.0, 300.0]
AVERAGES += [2670.0, 77400.0, 4e7, 1e9]


class EdgeCaseTables:
    """Generates all input tables from a single random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        records = [self.topic_record(offset) for offset in range(300)]
        return {
            "stop_updates": [self.stop_update(i) for i in range(1500)],
            "update_messages": records + self.random.choices(records, k=40),
            "trip_snapshots": self.snapshots(self.trip_entity),
            "vehicle_snapshots": self.snapshots(self.vehicle_entity),
            "alert_snapshots": self.snapshots(self.alert_entity),
            "feed_polls": [self.feed_poll(i) for i in range(30)],
            "delay_frames": [self.frame(i * 20_000) for i in range(-3, 40)],
            "stops": [self.stop() for _ in range(26)] + [{"stop_id": "B"}] * 2,
            "stop_file_lines": [self.stop_line(i) for i in range(40)],
            "routes": [self.route(route_id) for route_id in ROUTE_IDS[:-1]],
            "trips": [self.trip(trip_id) for trip_id in TRIP_IDS[:-2]],
            "stop_times": [
                row for trip_id in TRIP_IDS[:-1] for row in self.calls(trip_id)
            ],
        }

    def maybe(self, value, probability: float = 0.85):
        return value if self.random.random() < probability else None

    def some(self, factory, max_size: int):
        return self.maybe(
            [factory() for _ in range(self.random.randint(0, max_size))], 0.93
        )

    def gappy(self, **fields) -> dict:
        return {name: self.maybe(value) for name, value in fields.items()}

    def second(self) -> int:
        burst_start = self.pick(
            [-7200, -3600, -3570, -2940, -1800, -900, -60, 0, 600, 1260, 3600]
        )
        return burst_start + self.pick([0, 0, 1, 19, 20, 29, 30, 49, 50, 60, 61, 80])

    def stop_id(self) -> str:
        return self.pick(STOP_IDS[: self.pick([2, 6, len(STOP_IDS)])])

    def event(self) -> str | None:
        valid_events = [event(self.pick(DELAYS))] * 5
        return self.maybe(
            self.pick(
                [
                    *valid_events,
                    event(self.pick(EDGE_CASE_DELAYS)),
                    self.pick(EDGE_CASE_EVENTS),
                ]
            )
        )

    def stop_update(self, update_id: int) -> dict:
        seconds = self.second() + self.pick([0, 0, 0, -0.001])
        lag = self.pick([0, 1, 1, 19.999, 20, 50, 140.0005, 3000, -0.0005])
        row = {
            "update_id": update_id,
            "ts": at(seconds),
            "received_at": at(seconds + lag),
        }
        return row | self.gappy(
            stop_id=self.stop_id(),
            arrival=self.event(),
            departure=self.event(),
            schedule_relationship=self.pick(["SCHEDULED", "SKIPPED", "NO_DATA"]),
        )

    def topic_record(self, offset: int) -> dict:
        events = [{"delay": self.pick(DELAYS + EDGE_CASE_DELAYS)}] * 8 + [
            {},
            "unknown",
            [],
            5,
        ]
        stop_id = self.stop_id()
        arrival = self.pick(events)
        departure = self.pick(events)
        fields = self.gappy(
            stopId=stop_id, arrival=arrival, departure=departure, StopId="B"
        )
        sampled_fields = {
            name: value for name, value in fields.items() if self.maybe(True)
        }
        payload = json.dumps(
            sampled_fields, indent=2, ensure_ascii=self.pick([True, False])
        )
        corrupt_payloads = [payload[:-1], payload + "}", f"[{payload}]"]
        invalid_payload = self.pick(
            [None, "", " ", "[]", "null", "ping", *corrupt_payloads]
        )
        row = {
            "topic_partition": offset % 3,
            "msg_offset": offset // 3,
            "ts": at(self.second()),
        }
        return row | {"payload": self.pick([payload] * 4 + [invalid_payload])}

    def snapshots(self, entity_factory) -> list[dict]:
        return [
            {
                "snapshot_id": snapshot_id,
                "feed_name": self.pick(["north", "north", "south", ""]),
                "fetched_at": at(seconds + self.pick([0, 0.5, 1800])),
                "header": self.gappy(
                    timestamp=START_EPOCH_SECONDS + seconds,
                    incrementality=self.pick(["FULL_DATASET", *["DIFFERENTIAL"] * 8]),
                ),
                "entity": self.some(entity_factory, 5),
            }
            for snapshot_id, seconds in enumerate(self.second() for _ in range(120))
        ]

    def trip_descriptor(self) -> dict | None:
        relationships = ["SCHEDULED", None, "ADDED", "UNSCHEDULED", "CANCELED"]
        fields = self.gappy(
            trip_id=self.pick(TRIP_IDS),
            route_id=self.pick(ROUTE_IDS),
            start_date=self.pick(
                [*["20240101", "20231231"] * 3, "20240230", "2024-01-01", ""]
            ),
            schedule_relationship=self.pick(relationships),
        )
        return self.maybe(fields, 0.95)

    def stop_time_update(self) -> dict:
        arrival, departure = (
            self.gappy(
                delay=self.pick(DELAYS),
                time=START_EPOCH_SECONDS + self.second(),
                uncertainty=0,
            )
            for _ in range(2)
        )
        return self.gappy(
            stop_sequence=self.pick([0, 1, 2, 3, 5, 8, 70_000, 2**32 - 1]),
            stop_id=self.stop_id(),
            arrival=arrival,
            departure=departure,
            schedule_relationship=self.pick(
                ["SCHEDULED", None, None, "SKIPPED", "NO_DATA"]
            ),
        )

    def trip_entity(self) -> dict:
        trip = self.trip_descriptor()
        updates = self.some(self.stop_time_update, 6)
        trip_update = {"trip": trip, "stop_time_update": updates}
        return self.gappy(
            id=self.pick("123456"),
            is_deleted=self.pick([False, False, True]),
            trip_update=trip_update | self.gappy(delay=self.pick(DELAYS)),
            vehicle=self.maybe({}, 0.1),
            alert=self.maybe({"cause": "STRIKE"}, 0.1),
        )

    def vehicle_entity(self) -> dict:
        vehicle_position = self.gappy(
            trip=self.trip_descriptor(),
            vehicle=self.gappy(id=self.pick(["v1", "v2", "v3", ""]), label="x"),
            position=self.gappy(
                latitude=self.pick([0.0, 59.9139, -90.0, 90.5, float("nan")]),
                longitude=self.pick([0.0, 10.7522, 180.0, -181.0]),
                speed=self.pick([0.0, 13.3, float("inf")]),
            ),
            current_stop_sequence=self.pick([0, 4]),
            stop_id=self.stop_id(),
            current_status=self.pick([None, "STOPPED_AT"]),
            timestamp=START_EPOCH_SECONDS + self.second(),
            occupancy_status=self.pick(["EMPTY", "FULL"]),
        )
        return self.gappy(id=self.pick("123"), vehicle=vehicle_position)

    def selector(self) -> dict:
        fields = {
            "agency_id": self.pick(["x", "y"]),
            "route_id": self.pick(ROUTE_IDS),
            "route_type": self.pick([0, 3]),
            "trip": self.gappy(trip_id=self.pick(TRIP_IDS)),
            "stop_id": self.stop_id(),
        }
        return {name: self.maybe(value, 0.35) for name, value in fields.items()}

    def alert_entity(self) -> dict:
        def make_period():
            return self.gappy(
                start=START_EPOCH_SECONDS + self.second(),
                end=START_EPOCH_SECONDS + self.second(),
            )

        def make_translation():
            language = self.pick(
                ["de", "DE", "de-AT", "en", "EN", "fr", "no", "", None]
            )
            return self.gappy(text=self.pick(NAMES), language=language)

        alert = self.gappy(
            active_period=self.some(make_period, 4),
            informed_entity=self.some(self.selector, 5),
            cause=self.pick(["STRIKE", "WEATHER"]),
            effect=self.pick(["DETOUR", "NO_SERVICE"]),
            header_text={"translation": self.some(make_translation, 4)},
            description_text={"translation": self.some(make_translation, 3)},
        )
        alert_id = self.pick("abcdefghi")
        is_deleted = self.pick([False, True])
        return self.gappy(id=alert_id, is_deleted=is_deleted, alert=alert)

    def feed_poll(self, poll_id: int) -> dict:
        header = self.gappy(timestamp=START_EPOCH_SECONDS + self.second())
        feed = self.gappy(
            header=header, entity=self.some(self.trip_entity, 4), extra={"id": [1]}
        )
        valid_body = json_feed(feed)
        invalid_bodies = [
            None,
            "",
            "<html>",
            valid_body[:-1],
            valid_body + valid_body,
            f"[{valid_body}]",
        ]
        body = self.pick([valid_body] * 12 + invalid_bodies)
        return {
            "poll_id": poll_id,
            "feed_name": "f",
            "fetched_at": at(poll_id),
            "body_json": body,
        }

    def message(self) -> dict:
        fields = message(
            self.pick(STOP_IDS),
            self.pick(AVERAGES),
            self.pick([0, 30, 60]),
            stop_name=self.pick(NAMES),
            stop_lat=self.pick(LATITUDES[: self.pick([6, None])]),
            stop_lon=self.pick(LONGITUDES[: self.pick([7, None])]),
            vehicle_type=self.pick(VEHICLE_TYPES),
            avg_departure_delay=self.pick([12, 0.1, "soon"]),
            unknown={"stopId": "Z"},
        )
        fields |= self.maybe({"window_start": "yesterday"}, 0.1) or {}
        sampled_names = (name for name in fields if self.maybe(True, 0.95))
        return {name: self.maybe(fields[name], 0.95) for name in sampled_names}

    def frame(self, frame_id: int) -> dict:
        messages = self.some(self.message, 8) or []
        invalid_message = self.pick(['{"stopId":"A"', "[]", "null", "", "{} {}"])
        messages += self.maybe([invalid_message], 0.15) or []
        row = frame(frame_id, *messages)
        payload = row["payload"]
        corrupt_payloads = [payload[:-1], payload + "]", payload[1:-1]]
        invalid_payload = self.pick(["", "null", "[1]", "[null]", *corrupt_payloads])
        return row | (self.maybe({"payload": invalid_payload}, 0.2) or {})

    def stop(self) -> dict:
        return {"stop_id": self.pick(STOP_IDS[:-1])} | self.gappy(
            stop_name=self.pick(NAMES),
            stop_lat=self.pick(LATITUDES),
            stop_lon=self.pick(LONGITUDES),
            location_type=self.pick(["0", "1", ""]),
            parent_station=self.pick([*STOP_IDS, *[""] * 8, "unregistered"]),
            vehicle_type=self.pick(VEHICLE_TYPES),
        )

    def stop_line(self, line_id: int) -> dict:
        def format_csv_field(value: str | None) -> str:
            text = (value or "").replace("\n", " ")
            should_quote = "," in text or '"' in text or self.maybe(True, 0.2)
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        stop = self.pick([self.stop()] * 4 + [{"stop_id": "B"}, {"stop_id": "new"}])
        line = ",".join(format_csv_field(stop.get(name)) for name in STOPS.fieldNames())
        header = ",".join(STOPS.fieldNames())
        invalid_line = self.pick(
            ["", " ", header, line + ",", "A,B", '"' + line, line + '"']
        )
        return {
            "line_id": line_id,
            "file_name": "f",
            "line_text": self.pick([line] * 3 + [invalid_line]),
        }

    def route(self, route_id: str) -> dict:
        details = self.gappy(agency_id=self.pick(["x", "y"]), route_short_name="1")
        return {"route_id": route_id, "route_type": self.pick([0, 3])} | details

    def trip(self, trip_id: str) -> dict:
        direction = self.pick([0, 1, None])
        return {
            "trip_id": trip_id,
            "route_id": self.pick(ROUTE_IDS),
            "direction_id": direction,
        }

    def calls(self, trip_id: str) -> list[dict]:
        times = ["0:00:00", "00:10:30", "23:59:59", "25:00:00", "100:00:00"]
        times += [None, "", "1:60:00", "7:5"]
        return [
            {"trip_id": trip_id, "stop_sequence": sequence}
            | {"stop_id": self.pick(STOP_IDS), "arrival_time": self.pick(times)}
            for sequence in self.random.sample(
                [0, 1, 2, 3, 4, 5, 8, 9, 70_000, 2**32 - 1], 7
            )
        ]
