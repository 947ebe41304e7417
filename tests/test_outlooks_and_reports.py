from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from airshed.operators import outlooks
from airshed.plans import ingest, reports
from tests.support import (
    INF,
    NAN,
    timestamp_at_hour,
    make_observation_records,
    table,
    values,
    write_tables,
)


def make_outlooks_df(spark, *aqi_lists):
    records = [
        {"outlook_id": outlook_id, "aqi_values": aqi_values}
        for outlook_id, aqi_values in enumerate(aqi_lists)
    ]
    return table(spark, "outlooks", records)


@pytest.mark.parametrize(
    ("estimate", "hours", "expected"),
    [(498, 3, [498, 500, 500]), (-4, 2, [0, 1]), (70, 1, [70])],
)
def test_baseline_trends_upward_within_aqi_range(spark, estimate, hours, expected):
    baseline_col = outlooks.baseline_values(lit(float(estimate)), hours)
    assert spark.range(1).select(baseline_col).first()[0] == expected


def test_warning_requires_more_than_twelve_unhealthy_hours(spark):
    summaries_df = outlooks.summarize(
        make_outlooks_df(spark, [101] * 12 + [NAN, INF], [101] * 12 + [151], None)
    )
    alerts_df = outlooks.build_alerts(summaries_df).select(
        "outlook_id", "alert", "hours"
    )
    assert sorted(map(tuple, alerts_df.collect())) == [
        (1, "hazard", 1),
        (1, "warning", 13),
    ]


def test_short_outlook_reports_only_covered_horizons(spark):
    outlooks_df = make_outlooks_df(spark, [50, 51] * 11 + [None, None], [])
    summary, empty_summary = (
        outlooks.summarize(outlooks_df).orderBy("outlook_id").collect()
    )
    assert summary.next_24h_mean == summary.next_48h_mean == 50.5
    assert summary.next_72h_mean is None
    assert (
        empty_summary.forecast_hours,
        empty_summary.hazardous_hours,
        empty_summary.mean_aqi,
    ) == (0, 0, None)
    horizons_df = outlooks.summarize_horizons(outlooks_df).select(
        "horizon_hours", "mean_aqi", "category"
    )
    expected = [(hours, 50, "moderate") for hours in (6, 12, 24)]
    assert sorted(map(tuple, horizons_df.collect())) == expected


def test_notifies_on_new_worst_category_or_hazardous_aqi(spark, tmp_path):
    records = make_observation_records(
        us_aqi=[80, 120, 130, None, 160, 40, 160, 310, 310]
    )
    notifications_df = reports.alert_notifications(
        spark, write_tables(tmp_path, observations=records)
    )
    assert values(notifications_df, "datetime") == [
        timestamp_at_hour(1),
        timestamp_at_hour(4),
        timestamp_at_hour(7),
        timestamp_at_hour(8),
    ]
    previous_categories = [None, "unhealthy_sensitive", "unhealthy", "hazardous"]
    assert values(notifications_df, "previous_category") == previous_categories


def test_health_advice_skips_retracted_aqi_and_handles_missing_category(
    spark, tmp_path
):
    retracted_records = make_observation_records(
        1, us_aqi=[40, 400]
    ) + make_observation_records(1, first_hour=1, first_id=9, us_aqi=[None])
    data_dir = write_tables(
        tmp_path,
        observations=retracted_records
        + make_observation_records(2, us_aqi=[400])
        + make_observation_records(3, us_aqi=[None]),
        health_advice=[
            {"category": "good", "recommendations": ["walk", "air the rooms"]}
        ],
    )
    advice_df = reports.current_health_advice(spark, data_dir).orderBy(
        "station_id", "advice_no"
    )
    assert list(
        map(
            tuple, advice_df.select("category", "advice_no", "recommendation").collect()
        )
    ) == [
        ("good", 1, "walk"),
        ("good", 2, "air the rooms"),
        ("hazardous", 1, None),
    ]


def test_incremental_range_depends_on_station_staleness(spark, tmp_path):
    latest_hour_by_station = {1: -2000, 2: 80, 3: 83, 4: 84}
    records = [
        make_observation_records(station, hour, ozone=[1.0])[0]
        for station, hour in latest_hour_by_station.items()
    ]
    ranges_df = ingest.incremental_ranges(
        spark, write_tables(tmp_path, observations=records)
    )
    assert sorted(map(tuple, ranges_df.drop("latest").collect())) == [
        (1, "incremental", date(2023, 12, 8), date(2024, 1, 7)),
        (2, "incremental", date(2024, 3, 4), date(2024, 3, 4)),
        (3, "latest", date(2024, 3, 3), date(2024, 3, 4)),
    ]
