from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from airshed.functions import aqi, clock, metrics, text
from airshed.functions.numbers import clip, finite_or_null, round_to_one_decimal
from airshed.session import create_small_df
from tests.support import INF, NAN


def apply(spark, function, inputs, data_type="double"):
    df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def read(spark, parser_sql, raw_values):
    return apply(spark, lambda _: expr(parser_sql("x")), raw_values, "string")


BOUNDARY_VALUES = [-1.0, 50.0, 50.5, 150.0, 150.5, 300.0, 300.5, 301.0, None]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (aqi.severity, [0, 0, 1, 2, 3, 4, 5, 5, None]),
        (aqi.is_hazardous, [False] * 4 + [True] * 4 + [False]),
        (aqi.advisory, ["good"] * 3 + ["caution"] + ["alert"] * 4 + [None]),
        (aqi.status_color, ["green", "green", "orange"] + ["red"] * 5 + [None]),
    ],
)
def test_aqi_bands_have_inclusive_upper_bounds(spark, function, expected):
    assert apply(spark, function, BOUNDARY_VALUES) == expected


def test_strict_category_is_unknown_outside_bands(spark):
    categories = dict(
        zip(
            BOUNDARY_VALUES,
            apply(spark, aqi.strict_category, BOUNDARY_VALUES),
            strict=True,
        )
    )
    assert {value: name for value, name in categories.items() if name != "unknown"} == {
        50.0: "good",
        150.0: "unhealthy_sensitive",
        300.0: "very_unhealthy",
        301.0: "hazardous",
    }


def test_numeric_helpers_return_null_for_missing_values(spark):
    assert apply(spark, finite_or_null, [1.0, NAN, INF, -INF, None]) == [
        1.0,
        None,
        None,
        None,
        None,
    ]
    assert apply(spark, lambda x: clip(x, 0.0, 5.0), [-1.0, 2.0, 9.0, None]) == [
        0,
        2,
        5,
        None,
    ]


def test_rounds_half_to_even(spark):
    assert apply(spark, round_to_one_decimal, [0.25, 0.75, -0.25]) == [0.2, 0.8, -0.2]


def test_number_parser_accepts_only_ascii_decimals(spark):
    valid_values = [" 2.7 ", "+3", "-.5", "1.", "1.5E2"]
    assert read(spark, text.parse_csv_number_sql, valid_values) == [
        2.7,
        3,
        -0.5,
        1,
        150,
    ]
    # Synthetic values that a plain cast would accept or that only look numeric.
    invalid_values = [
        "nan",
        "inf",
        "12,5",
        "−3",
        "1d",
        "0x10",
        "1e18",
        "1\n",
        "\t1",
        "٣",
        "",
        None,
    ]
    assert read(spark, text.parse_csv_number_sql, invalid_values) == [None] * len(
        invalid_values
    )


def test_csv_timestamp_parser_ignores_utc_offset(spark):
    timestamps = [
        "2024-03-01 05:00",
        " 2024-03-01T05:00:00Z ",
        "2024-03-01 05:00:00+05:30",
    ]
    assert (
        read(spark, text.parse_csv_time_sql, timestamps)
        == [datetime(2024, 3, 1, 5)] * 3
    )


def test_invalid_timestamps_parse_to_null(spark):
    timestamps = [
        "2023-02-29T00:00",
        "2024-03-01T24:00",
        "2024-3-1T05:00",
        "2024-03-01",
        "datetime",
    ]
    assert read(spark, text.parse_csv_time_sql, timestamps) == [None] * 5
    assert (
        read(spark, text.parse_provider_time_sql, [*timestamps, "2024-03-01T05:00:00"])
        == [None] * 6
    )


def test_timestamp_ntz_arithmetic_ignores_session_dst_gap(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    in_gap = clock.timestamp_ntz_literal(datetime(2023, 3, 12, 2, 30))
    before_gap = clock.timestamp_ntz_literal(datetime(2023, 3, 12, 1))
    columns = clock.start_of_hour(in_gap), clock.add_hours(before_gap, lit(1))
    row = (
        spark.range(1).select(*columns, clock.hours_between(before_gap, in_gap)).first()
    )
    assert tuple(row) == (datetime(2023, 3, 12, 2), datetime(2023, 3, 12, 2), 1.5)


def test_correlation_and_r2_are_null_for_constant_column(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "0.1d as constant", "double(id) as rising"
    )
    constant = col("constant")
    rising = col("rising")
    result = df.agg(
        metrics.correlation(constant, rising),
        metrics.r2(constant, rising),
        metrics.correlation(rising, -rising),
    )
    assert tuple(result.first()) == (None, None, pytest.approx(-1))
