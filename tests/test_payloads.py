import json

import pytest

from airshed.operators import feeds
from airshed.schema import GASES
from airshed.sources.forecasts import decode_forecasts
from airshed.sources.payloads import (
    AIR,
    WEATHER,
    parse_feeds,
    parse_payloads,
    split_feeds,
)
from tests.support import (
    INF,
    body,
    timestamp_at_hour,
    get_optimized_plan,
    make_payload_record,
    table,
    values,
)

VALID_PAYLOAD = body(AIR, [0, 1])

# Synthetic API responses that are either deliberately invalid, or valid but unusually formatted.
VALIDATION_CASES = [
    (VALID_PAYLOAD, "ok"),
    (json.dumps({"extra": [{"a": None}], **json.loads(VALID_PAYLOAD)}, indent=2), "ok"),
    (body(AIR, [0, 0], ozone=[None, None], pollen=["low"]), "ok"),
    (None, "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ("<html>busy</html>", "malformed"),
    (VALID_PAYLOAD[:-1], "malformed"),
    (VALID_PAYLOAD + " x", "malformed"),
    (VALID_PAYLOAD + VALID_PAYLOAD, "malformed"),
    (f"{VALID_PAYLOAD}, {VALID_PAYLOAD}", "malformed"),
    (VALID_PAYLOAD + "]", "malformed"),
    (f"[{VALID_PAYLOAD}]", "malformed"),
    (VALID_PAYLOAD.replace('"', "'"), "malformed"),
    (body(AIR, [0], ozone=[float("nan")]), "malformed"),
    ("{}", "empty"),
    (body(AIR, []), "empty"),
    (VALID_PAYLOAD.replace("hourly", "Hourly"), "empty"),
    (json.dumps({"hourly": json.dumps(json.loads(VALID_PAYLOAD)["hourly"])}), "empty"),
    (VALID_PAYLOAD.replace("ozone", "Ozone"), "missing_field"),
    (body(AIR, [0], ozone=None, us_aqi=[]), "missing_field"),
    (body(AIR, [0], ozone="[1]"), "missing_field"),
    (body(AIR, [0, 1], ozone=[1]), "ragged"),
    (body(AIR, [0], ozone=["x", "y"]), "ragged"),
    (body(AIR, [0], ozone=["1"]), "bad_value"),
    (body(AIR, [0], ozone=["NaN"]), "bad_value"),
    (body(AIR, [0], ozone=[True]), "bad_value"),
    (body(AIR, [0], ozone=[[1]]), "bad_value"),
    (body(AIR, [0], time=["2023-02-29T00:00"]), "bad_value"),
    (body(AIR, [0], time=[None]), "bad_value"),
]


def parse_payload_records(spark, weather_records, air_records):
    return parse_feeds(
        table(spark, "weather_payloads", weather_records),
        table(spark, "air_payloads", air_records),
    )


def test_verdict_comes_from_first_matching_validation_rule(spark):
    records = [
        make_payload_record(fetch_id, text)
        for fetch_id, (text, _) in enumerate(VALIDATION_CASES)
    ]
    parsed_df = parse_payloads(table(spark, "air_payloads", records), AIR)
    assert values(parsed_df, "verdict", "fetch_id") == [
        verdict for _, verdict in VALIDATION_CASES
    ]


def test_skipped_payloads_include_reason_and_rejected_payloads_include_body(spark):
    weather_records = [
        make_payload_record(fetch_id, body(WEATHER, [0])) for fetch_id in (1, 1, 2, 3)
    ]
    air_records = [
        make_payload_record(1, VALID_PAYLOAD),
        make_payload_record(2, VALID_PAYLOAD, http_status=None),
        make_payload_record(3, VALID_PAYLOAD, station=9),
    ]
    skipped_df = feeds.skipped_payloads(
        parse_payload_records(spark, weather_records, air_records)
    )
    assert sorted(
        map(tuple, skipped_df.select("fetch_id", "feed", "reason", "body").collect())
    ) == [
        (2, "air", "failed", VALID_PAYLOAD),
        (2, "weather", "unpaired", None),
        (3, "air", "unpaired", None),
        (3, "weather", "unpaired", None),
    ]


def test_join_fans_out_duplicate_timestamps_and_drops_unmatched_ones(spark):
    parsed_df = parse_payload_records(
        spark,
        [make_payload_record(1, body(WEATHER, [0, 1, 1]))],
        [make_payload_record(1, body(AIR, [1, 2, 1]))],
    )
    combined_df = feeds.combine_feeds(*split_feeds(parsed_df))
    pairs = combined_df.select("weather_position", "air_position", "datetime").collect()
    assert sorted(map(tuple, pairs)) == [
        (w, a, timestamp_at_hour(1)) for w in (1, 2) for a in (0, 2)
    ]


def test_imputes_nulls_with_median_of_matched_hours_only(spark):
    weather_body = body(
        WEATHER,
        range(6),
        temperature_2m=[4, 1, None, 3, 2, 1000],
        rain=[None] * 5 + [7],
        visibility=[None, 5, 5, 5, 5, 5],
    )
    parsed_df = parse_payload_records(
        spark,
        [make_payload_record(1, weather_body)],
        [make_payload_record(1, body(AIR, range(5)))],
    )
    combined_pdf = (
        feeds.combine_feeds(*split_feeds(parsed_df)).toPandas().sort_values("datetime")
    )
    assert combined_pdf.temperature.tolist() == [4, 1, 2.5, 3, 2]
    assert combined_pdf.rain.tolist() == [0] * 5
    assert combined_pdf.visibility.tolist() == [10000, 5, 5, 5, 5]


@pytest.mark.parametrize("pair_up", [feeds.combine_feeds, feeds.fetched_hours])
def test_plan_parses_each_body_once_and_joins_each_fetch_once(spark, pair_up):
    weather_df = parse_payloads(
        table(spark, "weather_payloads", [make_payload_record(1, "{}")]), WEATHER
    )
    air_df = parse_payloads(
        table(spark, "air_payloads", [make_payload_record(1, VALID_PAYLOAD)]), AIR
    )
    plan = get_optimized_plan(pair_up(weather_df, air_df))
    assert plan.count("from_json") == 2
    assert plan.count("sort_array(concat(") == 1
    assert "parseJson" not in plan


def test_decode_forecasts_requires_valid_timestamps_and_equal_length_arrays(spark):
    gases = dict.fromkeys(GASES, [1, 2])
    valid_hourly = {"time": ["2024-03-01T00:00"] * 2, "us_aqi": [5, INF], **gases}
    invalid_overrides = [{"ozone": [1]}, {"ozone": None}, {"time": ["a", "b"]}]
    variants = [
        valid_hourly,
        *(valid_hourly | override for override in invalid_overrides),
        None,
    ]
    records = [
        {"forecast_id": forecast_id, "hourly": hourly}
        for forecast_id, hourly in enumerate(variants)
    ]
    decoded_df = decode_forecasts(table(spark, "forecast_payloads", records * 2))
    assert values(decoded_df, "provider_aqi", "forecast_id", "hour_position") == [
        5,
        None,
    ]


@pytest.mark.parametrize("hours", [[0, 1, 2], [2, 0, 1], [0, 1, 1]])
def test_identical_timestamp_arrays_yield_all_matching_pairs(spark, hours):
    weather_body = body(WEATHER, hours, rain=[0, 1, 2])
    air_body = body(AIR, hours, ozone=[0, 1, 2])
    parsed_df = parse_payload_records(
        spark,
        [make_payload_record(1, weather_body)],
        [make_payload_record(1, air_body)],
    )
    combined_df = feeds.combine_feeds(*split_feeds(parsed_df))
    actual = combined_df.select(
        "weather_position", "air_position", "rain", "ozone"
    ).collect()
    expected_pairs = [
        (w, a) for w in range(3) for a in range(3) if hours[w] == hours[a]
    ]
    assert sorted(actual) == [pair * 2 for pair in expected_pairs]
