"""Test named queries on small inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from airshed.plans import features, ingest, outlooks, reports, scoring, storage
from airshed.schema import KEY
from airshed.sources.payloads import AIR, WEATHER
from tests.support import (
    NAN,
    body,
    timestamp_at_hour,
    make_observation_records,
    make_payload_record,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the test tables and return their directory.

    Station 1 has four hourly observations, with a correction to the third. Station 2 has
    snapshot exports but no observations, and station 3 has no data.
    """
    records = make_observation_records(
        ozone=[10, 20, 0, None], us_aqi=[20, 60, 1, None], temperature=[NAN, 1, 2, 50]
    )
    records += make_observation_records(
        first_hour=2, first_id=9, ozone=[80.0], us_aqi=[160]
    )
    fetches = [(1, [3, 70]), (1, [70, 71]), (2, [1])]
    old_snapshot, new_snapshot = (
        {"station_id": 2, "created_at": timestamp_at_hour(n)} for n in (0, 1)
    )
    snapshot_rows = [
        old_snapshot
        | {"line_id": 1, "file_name": "complete_a.csv", "datetime": "2024-03-02 00:00"},
        new_snapshot
        | {
            "line_id": 2,
            "file_name": "complete_b.csv",
            "datetime": "2024-03-04T12:00+05:00",
        },
    ]
    double_ozone_model = {
        "model_version": 7,
        "model_type": "classical",
        "model_name": "ridge",
        "feature_columns": ["ozone", "humidity", "gone"],
        "feature_means": [0.0] * 3,
        "feature_scales": [1.0] * 3,
        "layers": [{"weights": [[2.0, 1.0, 1.0]], "bias": [0.0]}],
        "target_mean": 0.0,
        "target_scale": 1.0,
    }
    outlook = {
        "outlook_id": 1,
        "station_id": 1,
        "model_type": "network",
        "issued_at": timestamp_at_hour(-0.5),
    }
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        stations=[{"station_id": station_id} for station_id in (1, 2, 3)],
        observations=records,
        weather_payloads=[
            make_payload_record(i, body(WEATHER, hours), station)
            for i, (station, hours) in enumerate(fetches)
        ],
        air_payloads=[
            make_payload_record(i, body(AIR, hours), station)
            for i, (station, hours) in enumerate(fetches)
        ],
        snapshot_rows=[row | {"us_aqi": " 4.5"} for row in snapshot_rows],
        model_versions=[double_ozone_model],
        outlooks=[outlook | {"aqi_values": [9.25, 23.0, 56.0, NAN]}],
        forecast_payloads=[],
    )


@pytest.fixture
def result(spark, folder):
    """Return a function that runs a query and collects the selected columns as sorted tuples."""

    def run_query(query, *columns, where="true"):
        df = query(spark, folder).filter(where).select(*columns)
        return list(map(tuple, df.sort(*columns).collect()))

    return run_query


def test_coverage_counts_each_stored_hour_once(result):
    columns = "range_no", "expected_hours", "stored_hours", "first_missing"
    actual = result(ingest.backfill_coverage, *columns, where="stored_hours > 0")
    assert actual == [(12, 22 * 24, 4, timestamp_at_hour(0) - timedelta(days=21))]


def test_incremental_load_keeps_only_last_day_hours_after_watermark(result):
    actual = result(ingest.newer_than_watermark, *KEY, "stored_latest", "fetch_id")
    assert actual == [
        (1, timestamp_at_hour(70), timestamp_at_hour(3), 1),
        (1, timestamp_at_hour(71), timestamp_at_hour(3), 1),
    ]


def test_merge_audit_counts_duplicates_across_fetches_and_stored_rows(result):
    actual = result(
        ingest.merge_audit, "station_id", "rows_before", "rows_after", "net_new_rows"
    )
    assert actual == [(1, 8, 6, 2), (2, 1, 1, 1)]


def test_missing_loads_fall_back_to_latest_snapshot_only(result):
    actual = result(
        storage.snapshot_fallback_load, *KEY, "us_aqi", where="source = 'snapshot'"
    )
    assert actual == [(2, timestamp_at_hour(84), 4.5)]


def test_freshness_uses_both_loads_and_snapshots(result):
    assert result(storage.station_freshness, "station_id", "age_hours", "action") == [
        (1, pytest.approx(81 + 1 / 3), "update"),
        (2, pytest.approx(1 / 3), "fresh"),
        (3, None, "backfill"),
    ]


def test_profile_summarizes_deduplicated_series_but_counts_all_loaded_rows(result):
    columns = (
        "loaded_rows",
        "series_rows",
        "missing_cells",
        "labelled_rows",
        "min_aqi",
        "max_aqi",
    )
    assert result(storage.dataset_profile, *columns) == [(5, 4, 4 * 21 - 8, 3, 20, 160)]


def test_calendar_features_for_friday_night_in_leap_year(result):
    columns = (
        "day_of_week",
        "day_of_year",
        "season",
        "hour_sin",
        "month_sin",
        "is_night",
    )
    actual = result(features.calendar_features, *columns, where="hour = 2")
    assert actual == [pytest.approx((4, 61, 1, 0.5, 1, 1))]


def test_training_sequence_contains_24_rows_preceding_label(spark, tmp_path):
    records = make_observation_records(
        ozone=[None, *map(float, range(1, 26))], us_aqi=[1] * 24 + [2, None]
    )
    folder = write_tables(tmp_path, observations=records)
    [sample] = features.training_sequences(spark, folder).collect()
    assert (sample.first_datetime, sample.datetime, sample.us_aqi) == (
        timestamp_at_hour(0),
        timestamp_at_hour(24),
        2,
    )
    assert [row[5] for row in sample.history] == [1, *range(1, 24)]


def test_short_sequence_is_left_padded_and_forward_filled(result):
    actual = [ozone for _, ozone in result(features.latest_sequence, "slot", "ozone")]
    assert actual == [0] * 20 + [10, 20, 80, 80]


def test_current_scores_are_capped_and_not_imputed(result):
    actual = result(
        reports.current_conditions, "datetime", "temperature_score", "aqi_score"
    )
    assert actual == [(timestamp_at_hour(3), 100, None)]


def test_recent_trend_ranks_latest_hour_first(result):
    actual = result(reports.recent_trend, "recency", "us_aqi")
    assert actual == [(1, None), (2, 160), (3, 60), (4, 20)]


def test_forecast_verification_matches_steps_to_observed_hours(result):
    actual = result(
        outlooks.forecast_verification, "samples", "mae", "r2", "category_accuracy"
    )
    assert actual == [pytest.approx((2, 3.5, 1 - 12.5 / 400, 1))]


def test_forecast_daily_summary_rounds_half_to_even(result):
    actual = result(
        outlooks.forecast_daily_summary, "forecast_date", "hours", "mean_aqi"
    )
    assert actual == [(date(2024, 2, 29), 1, 9.2), (date(2024, 3, 1), 3, 39.5)]


def test_input_audit_distinguishes_all_null_from_missing_columns(result):
    actual = result(
        scoring.model_input_audit, "feature", "is_available", "zero_filled_rows"
    )
    assert actual == [("gone", False, 4), ("humidity", True, 4), ("ozone", True, 0)]


def test_prediction_summary_includes_unlabelled_hours(result):
    actual = result(
        scoring.prediction_summary, "hours", "mean_aqi", "max_aqi", "hazardous_hours"
    )
    assert actual == [(4, 95, 160, 2)]


def test_model_evaluation_excludes_imputed_labels(result):
    actual = result(
        scoring.model_evaluation, "samples", "mae", "r2", "category_accuracy"
    )
    assert actual == [pytest.approx((3, 20 / 3, 1 - 400 / 10400, 2 / 3))]


def test_model_version_errors_sum_to_total_across_splits(result):
    actual = result(
        scoring.model_version_metrics, "samples", "mae", where="model_version = 7"
    )
    assert sum(samples for samples, _ in actual) == 3
    assert sum(samples * mae for samples, mae in actual) == pytest.approx(20)


def test_empty_model_table_returns_empty_results(spark, tmp_path):
    folder = write_tables(
        tmp_path, observations=make_observation_records(us_aqi=[1]), model_versions=[]
    )
    for query in (scoring.model_version_metrics, scoring.model_registry_publish):
        assert query(spark, folder).collect() == []
