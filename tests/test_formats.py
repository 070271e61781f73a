"""Test wire formats with exact examples and round trips. All malformed input is synthetic."""

import json
import struct
from collections import Counter
from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from stoplag.plans import decoding, decoding_sql, delays, delays_sql
from stoplag.schemas import ALERT_FEED, COMPLETE_FEED, STOPS, TRIP_FEED, VEHICLE_FEED
from stoplag.sources import topics
from stoplag.sources.feed_json import decode_json_polls
from stoplag.sources.polls import ENCODINGS, select_accepted_snapshots, decode_polls
from stoplag.sources.stops_csv import parse_stop_lines, read_stops_csv, write_stops_csv
from stoplag.sources.tables import read_table
from stoplag.streaming.producer_sql import PUBLISH_STOP_UPDATES
from tests.awkward import EdgeCaseTables
from tests.builders import (
    START_EPOCH_SECONDS,
    at,
    call,
    frame,
    message,
    make_snapshot,
    table,
    trip_entity,
    write_tables,
)
from tests.encoders import (
    snapshots_to_polls,
    unwire,
    encode_message,
    encode_stop_update,
)
from tests.support import assert_same_rows, to_sorted_rows, run_sql, sort_key


def test_snapshot_flattens_to_one_record_per_stop_update(spark, tmp_path):
    entities = [
        trip_entity(
            "t1",
            call(1, "S1", 60),
            {"stop_id": "S2", "schedule_relationship": "SKIPPED"},
        ),
        {"vehicle": {"stop_id": "S1"}},
        trip_entity("t2"),
        trip_entity("t3", {"stop_sequence": 0, "departure": {}}, {}),
        trip_entity(
            "t4", {"stop_id": "S1", "arrival": {"time": 1655, "uncertainty": 0}}
        ),
    ]
    input_dir = write_tables(tmp_path, trip_snapshots=[make_snapshot(7, 0, *entities)])
    assert [
        row[1:]
        for row in to_sorted_rows(decoding.flatten_trip_snapshots(spark, input_dir))
    ] == [
        (
            0,
            0,
            START_EPOCH_SECONDS * 1000,
            '{"stopSequence":1,"arrival":{"delay":60},"stopId":"S1"}',
        ),
        (
            0,
            1,
            START_EPOCH_SECONDS * 1000,
            '{"stopId":"S2","scheduleRelationship":"SKIPPED"}',
        ),
        (3, 0, START_EPOCH_SECONDS * 1000, '{"stopSequence":0,"departure":{}}'),
        (3, 1, START_EPOCH_SECONDS * 1000, "{}"),
        (
            4,
            0,
            START_EPOCH_SECONDS * 1000,
            '{"arrival":{"time":"1655","uncertainty":0},"stopId":"S1"}',
        ),
    ]


def test_invalid_json_rejects_entire_poll_with_reason(spark):
    def make_body(**fields):
        updates = [{"stop_id": "fine"}, fields]
        return json.dumps({"entity": [{"trip_update": {"stop_time_update": updates}}]})

    expected_reasons = {
        "{}": None,
        make_body(
            stop_id=None, arrival={"time": "12", "delay": -1}, extra={"stop_id": 5}
        ): None,
        make_body(arrival={"time": 12}): None,
        "": "empty",
        "<html>Try later</html>": "not_json_object",
        make_body()[:-2]: "not_json_object",
        f"[{make_body()}]": "not_json_object",
        make_body(stop_id=5): "wrong_type",
        make_body(stop_id={"id": "A"}): "wrong_type",
        make_body(stop_sequence="first"): "wrong_type",
        make_body(arrival="soon"): "wrong_type",
        make_body(arrival={"delay": 1.5}): "wrong_type",
        make_body(arrival={"delay": 2**31}): "wrong_type",
        make_body(arrival={"time": "noon"}): "wrong_type",
        '{"entity":{}}': "wrong_type",
        '{"entity":[{"is_deleted":"no"}]}': "wrong_type",
        '{"header":{"timestamp":true}}': "wrong_type",
    }
    polls_df = table(
        spark, "feed_polls", [{"body_json": text} for text in expected_reasons]
    )
    assert (
        dict(decode_json_polls(polls_df).select("body_json", "reason").collect())
        == expected_reasons
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize(
    ("kind", "declared"),
    [("trip", TRIP_FEED), ("vehicle", VEHICLE_FEED), ("alert", ALERT_FEED)],
)
def test_every_feed_type_round_trips_in_each_encoding(spark, encoding, kind, declared):
    def nullify_empty_lists(value):
        """Replace empty lists with None, since protobuf treats empty and missing lists alike."""
        if isinstance(value, dict):
            return {name: nullify_empty_lists(item) for name, item in value.items()}
        if isinstance(value, list):
            return [nullify_empty_lists(item) for item in value] or None
        return value

    generated = nullify_empty_lists(
        EdgeCaseTables(seed=3).tables()[f"{kind}_snapshots"]
    )
    snapshots = [
        snapshot | {"entity": snapshot["entity"] or []} for snapshot in generated
    ]
    polls_df = table(spark, "feed_polls", snapshots_to_polls(snapshots, encoding))
    decoded_df = select_accepted_snapshots(decode_polls(polls_df, encoding, declared))
    expected_df = table(spark, f"{kind}_snapshots", snapshots)
    assert sorted(decoded_df.toJSON().collect()) == sorted(
        expected_df.toJSON().collect()
    )


def test_protobuf_polls_with_unknown_enum_or_invalid_utf8(spark, tmp_path):
    def make_body(*fields):
        return encode_message(
            (2, encode_message((3, encode_message((2, encode_message(*fields))))))
        )

    unknown_relationship = make_body((4, "A"), (5, 99))
    invalid_utf8 = make_body((4, b"\xff"))
    polls = [
        {"poll_id": 1, "body_protobuf": body}
        for body in (unknown_relationship, invalid_utf8)
    ]
    input_dir = write_tables(tmp_path, feed_polls=polls)
    published_df = decoding.publish_stop_updates_protobuf(spark, input_dir)
    assert to_sorted_rows(published_df, "ts", "stop_id", "schedule_relationship") == [
        (0, "A", None)
    ]


def test_protobuf_polls_round_trip(spark, tmp_path, folder):
    generator = EdgeCaseTables(seed=2)
    bodies = []
    expected = []
    scalar_fields = ("stop_id", "stop_sequence", "schedule_relationship")
    for poll_id in range(25):
        feed_ts = generator.maybe(START_EPOCH_SECONDS + poll_id)
        entities = [
            generator.some(generator.stop_time_update, 6) for _ in range(poll_id % 5)
        ]
        encoded_trips = [
            encode_message(
                *((2, encode_stop_update(update)) for update in updates or [])
            )
            or None
            for updates in entities
        ]
        header = (1, encode_message((1, "2.0"), (3, feed_ts)))
        bodies.append(
            encode_message(
                header,
                *((2, encode_message((1, "id"), (3, trip))) for trip in encoded_trips),
            )
        )
        for entity_pos, updates in enumerate(entities):
            for update_pos, update in enumerate(updates or []):
                values = [update[name] for name in scalar_fields]
                for name in ("arrival", "departure"):
                    values += [
                        (update[name] or {}).get(field) for field in ("delay", "time")
                    ]
                expected.append(
                    (poll_id, entity_pos, update_pos, feed_ts or 0, *values)
                )
    malformed_bodies = [
        bodies[4][:-1],
        bodies[4] + b"\x08",
        b"<html>Try later</html>",
        b"\x00\x00",
    ]
    polls = [
        {"poll_id": poll_id, "body_protobuf": body}
        for poll_id, body in enumerate([*bodies, *malformed_bodies, b"", None])
    ]

    input_dir = write_tables(tmp_path / "data", feed_polls=polls)
    published_df = decoding.publish_stop_updates_protobuf(
        spark, input_dir, folder("out")
    )
    assert to_sorted_rows(published_df) == sorted(expected, key=sort_key)
    quarantined_df = spark.read.parquet(folder("out/polls/outcome=quarantined"))
    assert to_sorted_rows(quarantined_df, "body_protobuf", "reason") == [
        (body, "not_protobuf") for body in sorted(malformed_bodies)
    ]


def test_recorded_protobuf_polls_match_reference_decoder(spark, recorded):
    def get_last_value(fields, field_number, default=None):
        return fields.get(field_number, [default])[-1]

    def decode_rows(body):
        feed = unwire(body)
        feed_ts = get_last_value(unwire(get_last_value(feed, 1, b"")), 3, 0)
        for entity_pos, entity in enumerate(feed.get(2, [])):
            updates = unwire(get_last_value(unwire(entity), 3, b"")).get(2, [])
            for update_pos, update in enumerate(map(unwire, updates)):
                stop_id = get_last_value(update, 4).decode() if 4 in update else None
                relationship = {0: "SCHEDULED", 1: "SKIPPED", 2: "NO_DATA"}.get(
                    get_last_value(update, 5)
                )
                events = (
                    unwire(get_last_value(update, field_number, b""))
                    for field_number in (2, 3)
                )
                event_values = (
                    get_last_value(event, field_number)
                    for event in events
                    for field_number in (1, 2)
                )
                yield entity_pos, update_pos, feed_ts, stop_id, get_last_value(
                    update, 1
                ), relationship, *event_values

    polls_query = (
        "SELECT poll_id, body_protobuf FROM feed_polls WHERE body_protobuf IS NOT NULL"
    )
    expected = []
    for poll_id, body in to_sorted_rows(run_sql(recorded, polls_query)):
        with suppress(ValueError):
            expected += [(poll_id, *row) for row in decode_rows(body)]
    published_df = decoding.publish_stop_updates_protobuf(spark, recorded)
    assert expected
    assert to_sorted_rows(published_df) == sorted(expected, key=sort_key)


def test_every_protobuf_poll_is_accepted_or_quarantined(spark, data_dir, folder):
    published_df = decoding.publish_stop_updates_protobuf(
        spark, data_dir, folder("out")
    )
    polls_df = spark.read.schema("poll_id long, reason string").parquet(
        folder("out/polls")
    )
    input_poll_ids = run_sql(
        data_dir, "SELECT poll_id FROM feed_polls WHERE body_protobuf IS NOT NULL"
    )
    assert to_sorted_rows(polls_df, "poll_id") == to_sorted_rows(input_poll_ids)
    assert published_df.join(polls_df.filter("reason IS NOT NULL"), "poll_id").isEmpty()


def test_decoded_update_counts_match_published_counts(spark, data_dir):
    decoded_df = decoding.decode_feed_polls(spark, data_dir)
    input_poll_ids = run_sql(data_dir, "SELECT poll_id FROM feed_polls")
    assert to_sorted_rows(decoded_df, "poll_id") == to_sorted_rows(input_poll_ids)

    published_rows = to_sorted_rows(
        decoding.publish_stop_updates_protobuf(spark, data_dir), "poll_id"
    )
    published_rows += to_sorted_rows(run_sql(data_dir, PUBLISH_STOP_UPDATES), "poll_id")
    update_counts = to_sorted_rows(
        decoded_df.filter("n_stop_updates > 0"), "poll_id", "n_stop_updates"
    )
    assert dict(update_counts) == Counter(poll_id for (poll_id,) in published_rows)


def test_polls_without_feed_message_are_reported_and_not_accepted(
    spark, tmp_path, folder
):
    polls = [
        {"poll_id": 1},
        {"poll_id": 2, "body_json": ""},
        {"poll_id": 3, "body_protobuf": b""},
        {"poll_id": 4, "body_json": '{"error":"rate limited"}'},
        {"poll_id": 5, "body_protobuf": b"\x12\x00"},
        {"poll_id": 6, "body_json": '{"header":{}}'},
        {"poll_id": 7, "body_protobuf": b"\x0a\x00"},
    ]
    input_dir = write_tables(tmp_path / "data", feed_polls=polls)
    report = to_sorted_rows(
        decoding.decode_feed_polls(spark, input_dir, folder("out")), "poll_id", "status"
    )
    statuses = ["no_body", "empty", "empty", "no_header", "no_header", "ok", "ok"]
    assert report == list(enumerate(statuses, 1))
    accepted_df = spark.read.parquet(folder("out/outcome=accepted"))
    assert to_sorted_rows(accepted_df, "snapshot_id") == [(6,), (7,)]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_complete_schema_decodes_fields_unused_by_jobs(spark, encoding):
    entity = {
        "trip_update": {
            "trip": {"start_time": "25:15:00", "direction_id": 1},
            "vehicle": {"license_plate": "XX 1"},
        },
        "vehicle": {"position": {"odometer": 1234.1}},
        "alert": {"url": {"translation": [{"text": "https://example.org"}]}},
    }
    encoded_entity = encode_message(
        (
            3,
            encode_message(
                (1, encode_message((2, "25:15:00"), (6, 1))),
                (3, encode_message((3, "XX 1"))),
            ),
        ),
        (4, encode_message((2, b"\x21" + struct.pack("<d", 1234.1)))),
        (
            5,
            encode_message(
                (8, encode_message((1, encode_message((1, "https://example.org")))))
            ),
        ),
    )
    poll = {
        "body_json": json.dumps({"entity": [entity]}),
        "body_protobuf": encode_message((2, encoded_entity)),
    }
    decoded_df = decode_polls(
        table(spark, "feed_polls", [poll]), encoding, COMPLETE_FEED
    )
    assert json.loads(decoded_df.select(F.to_json("feed")).first()[0]) == {
        "entity": [entity]
    }


def test_reprocessing_writes_rejected_records_idempotently(
    spark, tmp_path, folder, caplog
):
    records = [{"ts": at(0), "payload": text} for text in (None, "{", "{", "{}")]
    input_dir = write_tables(tmp_path / "data", update_messages=records)
    for _ in range(2):
        delays.reprocess_update_topic(spark, input_dir, folder("out"))
    rejected_rows = to_sorted_rows(
        spark.read.parquet(folder("out-rejected")), "reason", "payload"
    )
    assert rejected_rows == [("empty", None), ("malformed", "{"), ("malformed", "{")]
    assert "3 rows were set aside" in caplog.text


def test_decoded_polls_are_readable_as_snapshot_table(spark, awkward, tmp_path, folder):
    snapshots = EdgeCaseTables(seed=1).tables()["trip_snapshots"]
    polls = snapshots_to_polls(snapshots[::2], "json") + snapshots_to_polls(
        snapshots[1::2], "protobuf"
    )
    input_dir = write_tables(
        tmp_path / "polls", feed_polls=[*polls, {"poll_id": -1, "body_json": "{"}]
    )
    decoding.decode_feed_polls(spark, input_dir, folder("out"))
    (tmp_path / "trip_snapshots.parquet").symlink_to(
        tmp_path / "out" / "outcome=accepted"
    )
    records_df = decoding.flatten_trip_snapshots(spark, str(tmp_path))
    assert_same_rows(records_df, run_sql(awkward, decoding_sql.FLATTEN_TRIP_SNAPSHOTS))


def test_exported_messages_round_trip(spark, data_dir):
    exported_df = delays.export_stop_delays_json(spark, data_dir)
    varchar_casts = ", ".join(
        f"{name}::VARCHAR AS {name}" for name in ("window_start", "window_end")
    )
    expected = run_sql(
        data_dir, f"SELECT * REPLACE ({varchar_casts}) FROM ({delays_sql.STOP_DELAYS})"
    )
    assert_same_rows(exported_df.drop("message"), expected)
    json_keys = ["stopId", *expected.column_names[1:]]
    for *values, text in to_sorted_rows(exported_df):
        assert list(json.loads(text).items()) == list(zip(json_keys, values))


def test_malformed_records_and_frames_are_quarantined_with_full_payload(
    spark, tmp_path, folder
):
    records = [{"msg_offset": 1, "payload": text} for text in (None, "{", "{}")]
    frames = [
        frame(1, message("A")),
        frame(2, message("A"), "{"),
        {"frame_id": 3, "payload": "{}"},
    ]
    input_dir = write_tables(
        tmp_path / "data", update_messages=records, delay_frames=frames
    )
    decoding.decode_update_messages(spark, input_dir, folder("records"))
    decoding.decode_delay_frames(spark, input_dir, folder("frames"))

    quarantined_df = spark.read.parquet(folder("records/outcome=quarantined"))
    assert to_sorted_rows(quarantined_df, "status", "payload") == [
        ("empty", None),
        ("malformed", "{"),
    ]
    quarantined_df = spark.read.parquet(folder("frames/outcome=quarantined"))
    assert to_sorted_rows(quarantined_df, "frame_id", "reason", "payload") == [
        (2, "unreadable_message", frames[1]["payload"]),
        (3, "not_message_array", "{}"),
    ]


def test_stops_csv_round_trip(spark, data_dir, folder):
    stops_df = read_table(spark, data_dir, "stops")
    assert_same_rows(
        read_stops_csv(spark, write_stops_csv(stops_df, folder("stops"))).stops,
        stops_df,
    )


def test_malformed_stops_file_preserves_valid_rows(spark, tmp_path):
    padding = "," * 9
    header = ",".join(STOPS.fieldNames())
    lines = [
        "\ufeff" + header,
        f'A,"Open{padding}',
        f'B,""{padding}',
        "stop_id,stop_name",
        "",
    ]
    (tmp_path / "first.txt").write_text("\r\n".join([*lines, f'C,"Shut"{padding}']))
    (tmp_path / "second.txt").write_text(f"D,{padding}\n,Nameless{padding}\n")
    stops_df, bad_lines_df = read_stops_csv(spark, str(tmp_path))
    assert to_sorted_rows(stops_df, "stop_id", "stop_name") == [
        ("B", ""),
        ("C", "Shut"),
        ("D", None),
    ]
    assert to_sorted_rows(bad_lines_df, "reason", "line_text") == [
        ("malformed", f'A,"Open{padding}'),
        ("malformed", "stop_id,stop_name"),
        ("no_id", f",Nameless{padding}"),
    ]


@pytest.mark.parametrize(
    "columns", [STOPS.fieldNames()[::-1], ['"stop_id"', '"stop_name"']]
)
def test_stops_file_with_mismatched_header_is_rejected(spark, tmp_path, columns):
    (tmp_path / "stops.txt").write_text(",".join(columns) + "\nA" + "," * 10)
    with pytest.raises(ValueError, match="header of .*stops.txt"):
        read_stops_csv(spark, str(tmp_path))


def test_large_stops_file_is_read_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "stops.txt").write_text(
        "".join(f"{stop_id}{',' * 10}\n" for stop_id in range(1000))
    )
    stops_df = read_stops_csv(spark, str(tmp_path)).stops
    assert stops_df.count() == 1000 and len(stops_df.inputFiles()) > 2


def test_stop_lines_are_validated_independently(spark):
    padding = "," * 9
    long_name = 'a,"' * 50_000
    expected = {
        f'A,"Ask, North"{padding}': ("ok", "A", "Ask, North"),
        f'" A ","The ""Old"" Gate"{padding}': ("ok", " A ", 'The "Old" Gate'),
        f'A,"Yard\\"{padding}': ("ok", "A", "Yard\\"),
        f'A,5" gauge{padding}': ("ok", "A", '5" gauge'),
        f'A,""{padding}': ("ok", "A", None),
        'A,"' + long_name.replace('"', '""') + f'"{padding}': ("ok", "A", long_name),
        "": ("blank", None, None),
        f'"stop_id",stop_name{padding}': ("header", None, None),
        f'"",Nameless{padding}': ("no_id", None, None),
        f'A,"Open{padding}': ("malformed", None, None),
        f"A,Too many,{padding}": ("malformed", None, None),
        "stop_id,Too few": ("malformed", None, None),
    }
    lines_df = table(
        spark, "stop_file_lines", [{"line_text": text} for text in expected]
    )
    parsed_rows = to_sorted_rows(
        parse_stop_lines(lines_df), "line_text", "status", "stop_id", "stop_name"
    )
    assert {row[0]: row[1:] for row in parsed_rows} == expected


def test_kafka_round_trip_preserves_event_time(spark):
    records_df = spark.createDataFrame(
        [(at(1.5), '{"stopId":"Ø"}')], "ts timestamp, payload string"
    )
    kafka_df = topics.to_kafka_rows(records_df).withColumns(
        {
            "value": F.col("value").cast("binary"),
            "partition": F.lit(2),
            "offset": F.lit(9),
            "timestamp": F.lit(at(500)),
        }
    )
    assert to_sorted_rows(topics.from_kafka_rows(kafka_df)) == [
        (9, 2, START_EPOCH_SECONDS + 1.5, '{"stopId":"Ø"}')
    ]
    external_producer_df = kafka_df.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert to_sorted_rows(topics.from_kafka_rows(external_producer_df), "ts") == [
        (START_EPOCH_SECONDS + 500,)
    ]


@pytest.mark.parametrize(
    ("location", "topic"),
    [
        (
            "kafka://one:9092,two:9092/updates",
            topics.KafkaTopic("one:9092,two:9092", "updates"),
        ),
        ("hdfs://names/updates", None),
        ("/data/updates", None),
    ],
)
def test_parse_kafka_topic(location, topic):
    assert topics.parse_kafka_topic(location) == topic


def test_record_topic_resolves_from_location_and_feed_name():
    kafka_topic = topics.KafkaTopic("one:9092", "updates", {"minPartitions": "64"})
    assert (
        topics.resolve_record_topic("kafka://one:9092?minPartitions=64", "updates")
        == kafka_topic
    )
    assert topics.resolve_record_topic("/data", "updates") == topics.RecordFileTopic(
        "/data/updates"
    )
