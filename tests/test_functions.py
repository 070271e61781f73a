"""Test column expressions against hand-written expected values. Malformed input is synthetic."""

import pytest
from pyspark.sql import functions as F

from stoplag.functions import common, display, events, geo, times
from stoplag.functions.json_text import extract_json_int
from tests.builders import START_EPOCH_SECONDS

EVENT_DELAYS = {
    None: None,
    '{"delay":60}': 60,
    '{"delay":-5,"time":"1655","uncertainty":30}': -5,
    '{"delay":-0}': 0,
    '{"delay":2147483647}': 2**31 - 1,
    '{"delay":-2147483648}': -(2**31),
    '{"delay":"12"}': 12,
    '{"delay":"007"}': 7,
    '\n{ "uncertainty" : 1,\t"delay" : 8 }\n': 8,
    '{"\\u0064elay":9}': 9,
    '{"note":"' + "x" * 100_000 + '","delay":4}': 4,
    "{}": 0,
    '{"time":"1655"}': 0,
    '{"delay":null}': 0,
    '{"Delay":5}': 0,
    '{"ext":{"delay":5}}': 0,
    '{"delay":2147483648}': None,
    '{"delay":3.7}': None,
    '{"delay":60.0}': None,
    '{"delay":1e2}': None,
    '{"delay":"x"}': None,
    '{"delay":""}': None,
    '{"delay":" 1"}': None,
    '{"delay":"1\\n"}': None,
    '{"delay":true}': None,
    '{"delay":[1]}': None,
    '{"delay":{"z":1}}': None,
    '{"delay":007}': None,
    '{"delay":5': None,
    '{"delay":5,}': None,
    '{"delay":5,"x":NaN}': None,
    '{"delay":5} x': None,
    '{"delay":5},{"delay":6}': None,
    '{"delay":5}]}': None,
    "{'delay':5}": None,
    '[{"delay":5}]': None,
    "null": None,
    "": None,
}


def evaluate(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def test_event_delay(spark):
    assert evaluate(spark, events.event_delay("value"), EVENT_DELAYS) == EVENT_DELAYS


def test_json_parser_matches_event_delay_fast_path(spark):
    assert (
        evaluate(spark, extract_json_int("value", "delay", 0), EVENT_DELAYS)
        == EVENT_DELAYS
    )


def test_event_delay_in_sql(spark):
    events.register_event_delay(spark)
    assert evaluate(spark, F.expr("event_delay(value)"), EVENT_DELAYS) == EVENT_DELAYS


def test_missing_event_delay_can_default_to_null(spark):
    expected = {"{}": None, '{"time":"1"}': None, '{"delay":0}': 0}
    assert (
        evaluate(spark, events.event_delay("value", on_empty=None), expected)
        == expected
    )


def test_delay_text_changes_unit_at_each_threshold(spark):
    minute, hour, day = 60.0, 3600.0, 86400.0
    expected = {
        None: "a few seconds",
        44.49: "a few seconds",
        44.5: "a minute",
        89.9: "a minute",
        -90.0: "2 minutes",
        44.49 * minute: "44 minutes",
        44.5 * minute: "an hour",
        1.5 * hour: "2 hours",
        21.49 * hour: "21 hours",
        21.5 * hour: "a day",
        25.49 * day: "25 days",
        25.5 * day: "a month",
        46 * day: "2 months",
        319 * day: "10 months",
        320 * day: "a year",
        1_710_450_060.0: "54 years",
    }
    assert evaluate(spark, display.delay_text("value"), expected, "double") == expected


def test_vehicle_label_requires_exact_code_match(spark):
    expected = {"0": "Tram", "1": "Subway/metro", "2": "Rail", "3": "Bus", "4": "Ferry"}
    expected |= dict.fromkeys(["5", "700", "03", " 3", "", None], "Unknown")
    assert evaluate(spark, display.vehicle_label("value"), expected) == expected


def test_heat_intensity_is_clamped(spark):
    expected = {None: 0.01, -50.0: 0.0, 49.0: 0.5, 5000.0: 1.0}
    intensity = display.heat_intensity(display.heat_weight("value"), 100)
    assert evaluate(spark, intensity, expected, "double") == expected


@pytest.mark.parametrize("setting", [0, 5, 15, 1000.5, 5010, -10])
def test_invalid_max_intensity_is_rejected(setting):
    with pytest.raises(ValueError, match="multiple of 10 from 10 to 5000"):
        display.validate_max_intensity(setting)


def test_parse_geo_point_validates_latitude(spark):
    expected = {"59.5": 59.5, " -90 ": -90.0, "+.5": 0.5, "3e-05": 0.00003}
    expected |= dict.fromkeys(
        ["90.01", "NaN", "Infinity", "59,5", "1d", "0x1p3", "5\n", "", None]
    )
    assert (
        evaluate(spark, geo.parse_geo_point("value", F.lit("10"))["lat"], expected)
        == expected
    )


def test_mercator_cell_clamps_poles_to_edge_rows(spark):
    expected = {90.0: 0, 0.0: 32, -90.0: 63}
    _, row = geo.mercator_cell("value", F.lit(0), 64)
    assert evaluate(spark, row, expected, "double") == expected


def test_parse_service_seconds(spark):
    expected = {"0:00:01": 1, "25:10:30": 90_630} | dict.fromkeys(
        ["7:5", "1:60:00", "", None]
    )
    assert evaluate(spark, times.parse_service_seconds("value"), expected) == expected


def test_parse_service_day(spark):
    expected = {
        "20240101": START_EPOCH_SECONDS // times.DAY,
        "20240230": None,
        "2024011": None,
        None: None,
    }
    assert evaluate(spark, times.parse_service_day("value"), expected) == expected


def test_period_start_rounds_down_before_and_after_epoch(spark):
    expected = {-1: -30, 0: 0, 29: 0, 30: 30, 2**62: None}
    start = F.unix_seconds(times.period_start(times.from_unix_seconds("value"), 30))
    assert evaluate(spark, start, expected, "long") == expected


def test_binary_search_count_matches_linear_scan(spark):
    arrays = [None, *([item // 2 for item in range(length)] for length in range(35))]
    cases = [(items, limit) for items in arrays for limit in range(-1, 18)]
    df = spark.createDataFrame(cases, "items array<int>, limit int")
    for items, limit, count in df.select(
        "*", common.count_at_most("items", "limit")
    ).collect():
        assert count == sum(item <= limit for item in items or [])
