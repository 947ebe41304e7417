"""Tests for hourly resampling, time-based rolling windows and time zone conversion."""

import random
import re
import statistics
from datetime import UTC, datetime
from zoneinfo import ZoneInfo, available_timezones

import pytest

from airshed.jobs.clocks import run_timezone_conversion, run_grid_build
from airshed.operators.grid import resample_hourly, add_rolling_hour_features
from airshed.operators.histories import Histories
from airshed.plans.clocks import station_clock_conversion
from tests.support import (
    get_data_dir,
    get_final_plan,
    timestamp_at_hour,
    make_observation_records,
    query_duckdb_arrow,
    table,
    values,
)


def test_grid_fills_hourly_gaps_and_averages_only_observed_values(spark, store):
    records = [
        *make_observation_records(temperature=[None, 10.0], wind_direction=[350, None]),
        *make_observation_records(first_hour=4, first_id=9, temperature=[99.0]),
        *make_observation_records(
            first_hour=4.5,
            first_id=2,
            temperature=[None, 18.0],
            wind_direction=[10, None],
        ),
        *make_observation_records(first_hour=6, first_id=4, temperature=[5.0]),
        *make_observation_records(first_hour=6, first_id=5, temperature=[None]),
    ]
    run = run_grid_build(
        store, table(spark, "observations", records), [2, 5]
    ).or_raise()
    grid_df = run.outputs["grid"]
    assert run.facts == {"hours": 7, "added_hours": 2}
    assert values(grid_df, "datetime") == [timestamp_at_hour(hour) for hour in range(7)]
    assert values(grid_df, "temperature") == [None, 10, 12, 14, 16, 18, None]
    assert values(grid_df, "wind_direction") == [350] * 4 + [10] * 3
    assert values(grid_df, "temperature_roll_2h") == [None, 10, 10, None, None, 18, 18]
    assert values(grid_df, "temperature_std_5h") == [
        *[None] * 5,
        pytest.approx(32**0.5),
        None,
    ]


def test_resample_shuffles_unskewed_stations_once(spark):
    df = table(spark, "observations", make_observation_records(ozone=[1.0, 2.0]))
    plan = get_final_plan(resample_hourly(df, [3, 24]))
    assert (plan.count("Exchange"), "Arrow" in plan) == (1, False)
    with pytest.raises(ValueError):
        resample_hourly(df, [0])


def test_rolling_windows_match_brute_force_across_gaps(spark, either_layout):
    rng = random.Random(0)
    ozone = {
        hour: rng.uniform(0, 99)
        for hour in range(400)
        if hour % 90 < 40 and rng.random() < 0.8
    }
    records = [
        record
        for hour, value in ozone.items()
        for record in make_observation_records(1, hour, hour, ozone=[value])
    ]
    histories = Histories.current(table(spark, "observations", records))
    actual_rows = (
        add_rolling_hour_features(histories, [3, 60], {"o3": "ozone"})
        .rows()
        .orderBy("datetime")
        .collect()
    )
    for hour, row in zip(ozone, actual_rows, strict=True):
        for hours in (3, 60):
            window = [
                value
                for other_hour, value in ozone.items()
                if hour - hours < other_hour <= hour
            ]
            expected = statistics.mean(window), (
                statistics.stdev(window) if window[1:] else None
            )
            assert (row[f"o3_roll_{hours}h"], row[f"o3_std_{hours}h"]) == pytest.approx(
                expected
            )


# Each case is (time zone, input timestamp, expected local time, expected UTC time).
TIMEZONE_CASES = [
    ("Europe/Berlin", "2023-03-26T00:59Z", "2023-03-26 01:59", "2023-03-26 00:59"),
    ("Europe/Berlin", " 2023-03-26 01:00:00Z ", "2023-03-26 03:00", "2023-03-26 01:00"),
    ("Europe/Berlin", "2023-03-26 02:30", "2023-03-26 02:30", "2023-03-26 01:30"),
    ("Europe/Berlin", "2023-10-29 02:30", "2023-10-29 02:30", "2023-10-29 00:30"),
    ("Etc/GMT-3", "2023-12-31T23:45-00:30", "2024-01-01 03:15", "2024-01-01 00:15"),
    ("ROC", "2024-01-01 08:00", "2024-01-01 08:00", "2024-01-01 00:00"),
    ("auto", "2024-01-01 05:00+05:00", "2024-01-01 05:00", "2024-01-01 00:00"),
    *(
        (zone, "2024-01-01 05:00", "2024-01-01 05:00", None)
        for zone in ("utc", " UTC", "PST")
    ),
    *(
        (zone, "2024-01-01 05:00", "2024-01-01 05:00", None)
        for zone in ("+01:00", None, "UTC")
    ),
]


def test_timezone_conversion_handles_dst_unknown_zones_and_unlisted_stations(
    spark, store, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    stations = [
        {"station_id": n, "time_zone": case[0]}
        for n, case in enumerate(TIMEZONE_CASES[:-1])
    ]
    times = [case[1] for case in TIMEZONE_CASES] + ["2023-02-30 00:00Z"]
    lines = [
        {"line_id": n, "station_id": n, "datetime": time}
        for n, time in enumerate(times)
    ]
    input_dfs = table(spark, "snapshot_rows", lines), table(spark, "stations", stations)
    outputs = run_timezone_conversion(store, *input_dfs).or_raise().outputs
    format_exprs = (
        f"left(string({name}), 16)" for name in ("datetime", "utc_datetime")
    )
    converted_df = outputs["converted"].orderBy("line_id").selectExpr(*format_exprs)
    assert converted_df.collect() == [case[2:] for case in TIMEZONE_CASES]
    assert values(outputs["unzoned"], "is_listed", "station_id") == [True] * 6 + [False]
    assert values(store.rejected_lines.read(), "line_id") == [len(TIMEZONE_CASES)]


def test_snapshot_timezone_conversion_matches_zoneinfo(spark):
    data_dir = get_data_dir("sf0.01")
    valid_zones = available_timezones()
    expected = []
    sql = """select line_id, station_id, time_zone, trim(datetime, ' ') as text
        from snapshot_rows natural left join stations order by line_id"""
    for line_id, station_id, zone_name, text in map(
        dict.values, query_duckdb_arrow(sql, data_dir).to_pylist()
    ):
        try:
            parsed = datetime.fromisoformat(
                re.fullmatch(r"[-\d]{10}[ T]\d\d:\d\d[-+:Z\d]*", text)[0]
            )
        except (TypeError, ValueError):
            continue
        zone = ZoneInfo(zone_name) if zone_name in valid_zones else None
        localized = parsed.replace(tzinfo=parsed.tzinfo or zone)
        local_time = (
            parsed.astimezone(zone) if zone and parsed.tzinfo else parsed
        ).replace(tzinfo=None)
        utc_time = localized.tzinfo and localized.astimezone(UTC).replace(tzinfo=None)
        expected.append(
            (
                line_id,
                station_id,
                zone and zone_name,
                bool(parsed.tzinfo),
                local_time,
                utc_time,
            )
        )
    assert any(row[3] for row in expected)
    assert (
        station_clock_conversion(spark, data_dir).orderBy("line_id").collect()
        == expected
    )


def test_resample_avoids_extra_sort_of_nearest_readings(spark):
    plan = get_final_plan(
        resample_hourly(
            table(spark, "observations", make_observation_records(ozone=[1.0, 2.0]))
        )
    )
    assert plan.split("Exchange")[0].count("Sort [") == 2


def test_vectorized_rolling_features_match_window_functions_exactly(
    spark, either_layout
):
    rng, records = random.Random(1), []
    for station in (1, 2, 3):
        for hour in {
            rng.randrange(200) / 4 + rng.choice([0, 0.0001])
            for _ in range(20 * station)
        }:
            records += make_observation_records(
                station,
                hour,
                len(records),
                ozone=[rng.choice([None, 0.1, rng.random()])],
            )
    histories = Histories.current(table(spark, "observations", records)).select("ozone")
    actual_df = add_rolling_hour_features(histories, [1, 24], {"o3": "ozone"}).rows()
    expected_df = add_rolling_hour_features(
        histories, [1, 24], {"o3": "ozone"}, vectorized=False
    ).rows()
    assert "stddev" not in get_final_plan(actual_df)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
