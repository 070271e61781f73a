"""Compare the JSON readers with Python's parser on systematically corrupted synthetic input."""

import json
import re

from stoplag.functions.events import event_delay, register_event_delay
from stoplag.plans.delays import with_delays
from stoplag.sources.feed_json import decode_json_polls
from stoplag.sources.result_messages import extract_frame_messages, find_skipped_frames
from stoplag.sources.update_records import get_valid_updates, get_rejected_records
from tests.builders import frame, table
from tests.support import to_sorted_rows, sort_key

# Suffixes that try to close and reopen any JSON wrapper a reader may add around its input.
INJECTION_SUFFIXES = [
    *(
        '],"x":[1',
        '],"closed":true} junk',
        '],"values":[{}',
        ',"x":null',
        ',"value":{}',
        "}}",
    ),
    *(',"x":null}}', '},"x":{"value":{}', ',"x":null},"y":{"value":{}', "],[{}"),
]


def generate_corrupted_variants(text: str) -> list[str]:
    """Return variants with a truncation, single-character edit or injection suffix applied."""
    variants = {text + suffix for suffix in INJECTION_SUFFIXES}
    for pos in range(len(text) + 1):
        head, tail = text[:pos], text[pos:]
        variants |= {head, tail, head + tail[1:]}
        variants |= {
            head + char + rest
            for char in '{}[]",:\\ \n0-.e'
            for rest in (tail, tail[1:])
        }
    return sorted(variants)


def parsed(text, expected_type: type = dict):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def reference_event_delay(event) -> int | None:
    if not isinstance(event, dict):
        return None
    if event.get("delay") is None:
        return 0
    text = str(event["delay"])
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def test_event_delay_matches_python_parser(spark):
    events = generate_corrupted_variants(
        '{"delay":-214748364,"time":"17","uncertainty":30}'
    ) + generate_corrupted_variants('{"time":"17"}')
    events += generate_corrupted_variants('{"a":[{"delay":1}],"delay":"12"}')
    updates_df = table(spark, "stop_updates", [{"arrival": text} for text in events])
    expected = {text: reference_event_delay(parsed(text)) for text in events}
    register_event_delay(spark)
    assert (
        dict(to_sorted_rows(updates_df.select("arrival", event_delay("arrival"))))
        == expected
    )
    assert (
        dict(to_sorted_rows(updates_df.selectExpr("arrival", "event_delay(arrival)")))
        == expected
    )


def test_update_record_parsing_matches_python_parser(spark):
    payloads = generate_corrupted_variants(
        '{"n":[1],"arrival":{"delay":61,"time":"17"},"departure":{},"stopId":"A"}'
    )
    records_df = table(
        spark, "update_messages", [{"payload": text} for text in payloads]
    )
    valid_updates = {
        text: value for text in payloads if (value := parsed(text)) is not None
    }
    expected = [
        (
            text,
            update.get("stopId"),
            reference_event_delay(update.get("arrival")),
            reference_event_delay(update.get("departure")),
        )
        for text, update in valid_updates.items()
    ]
    valid_df = with_delays(get_valid_updates(records_df))
    assert (
        to_sorted_rows(
            valid_df, "payload", "stop_id", "arrival_delay", "departure_delay"
        )
        == expected
    )
    rejected_rows = to_sorted_rows(get_rejected_records(records_df), "payload")
    assert [text for (text,) in rejected_rows] == [
        text for text in payloads if text not in valid_updates
    ]


def test_frame_parsing_matches_python_parser(spark):
    valid_json = '{"stopId":"A","n":[[1],{}]}'
    payloads = generate_corrupted_variants(frame(0, valid_json, "{}")["payload"])
    for text in generate_corrupted_variants(valid_json):
        payloads += [
            frame(0, *texts)["payload"]
            for texts in ([text], [text, valid_json], [text, text])
        ]
    payloads += ['[{"message":{"stopId":"A"}}]', '[{"message":"{}","more":{}}]']
    for texts in (["{}],[{}", '{"x":[[1', "2]]}"], ['{},"x":{}', '{"x":1', "2}"]):
        payloads.append(frame(0, *texts)["payload"])
    expected, expected_skipped = [], []
    for frame_id, payload in enumerate(payloads):
        entries = parsed(payload, list)
        messages = [
            parsed(entry.get("message")) if isinstance(entry, dict) else None
            for entry in entries or []
        ]
        if entries is None or None in messages:
            expected_skipped.append((frame_id,))
        else:
            expected += [
                (frame_id, pos, msg.get("stopId")) for pos, msg in enumerate(messages)
            ]

    rows = [{"frame_id": index, "payload": text} for index, text in enumerate(payloads)]
    frames_df = table(spark, "delay_frames", rows)
    assert to_sorted_rows(extract_frame_messages(frames_df, ["stop_id"])) == sorted(
        expected, key=sort_key
    )
    assert (
        to_sorted_rows(find_skipped_frames(frames_df), "frame_id") == expected_skipped
    )


def test_poll_parsing_matches_python_parser(spark):
    update = '{"stop_id":"A","arrival":{"delay":5}}'
    bodies = generate_corrupted_variants(
        '{"n":[{}],"entity":[{"trip_update":{"stop_time_update":[' + update + "]}}]}"
    )
    decoded_df = decode_json_polls(
        table(spark, "feed_polls", [{"body_json": b} for b in bodies])
    )
    for body, reason in to_sorted_rows(decoded_df.select("body_json", "reason")):
        assert (reason in (None, "wrong_type")) == (parsed(body) is not None), body
