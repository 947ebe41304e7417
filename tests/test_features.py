import numpy as np
import pytest

from airshed.operators.cleaning import leaky_columns, to_storage_types
from airshed.operators.features import engineer_features, engineered_columns
from airshed.plans import features, features_sql, inputs
from airshed.schema import KEY, MEASURES, WHOLE_NUMBER_MEASURES
from airshed.session import create_small_df
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_observation_records,
    query_duckdb_arrow,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    """Write observations with duplicate keys and a third of the values null, non-finite or zero."""
    rng = np.random.default_rng(3)

    def make_readings(measure, count):
        edge_values = (
            [None, 0]
            if measure in WHOLE_NUMBER_MEASURES
            else [None, NAN, INF, -INF, 0.0]
        )
        return [
            (
                edge_values[rng.integers(len(edge_values))]
                if rng.random() < 1 / 3
                else int(rng.integers(99))
            )
            for _ in range(count)
        ]

    def make_station_records(station_id, count, **offsets):
        return make_observation_records(
            station_id,
            **offsets,
            **{name: make_readings(name, count) for name in MEASURES}
        )

    initial = make_station_records(1, 60)
    corrections = make_station_records(1, 10, first_hour=20, first_id=100)
    after_outage = make_station_records(1, 5, first_hour=5000, first_id=200)
    records = [
        *initial,
        *initial[:5],
        *corrections,
        *after_outage,
        *make_station_records(2, 1),
    ]
    records += make_observation_records(3, temperature=[1.0, 2.0, 3.0])
    return write_tables(tmp_path_factory.mktemp("odd"), observations=records)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (features.engineered_stage_build, features_sql.ENGINEERED_STAGE),
        (features.change_features, features_sql.CHANGE_FEATURES),
        (features.gap_fill, features_sql.GAP_FILL),
        (features.median_imputation, features_sql.MEDIAN_IMPUTATION),
        (features.latest_sequence, features_sql.LATEST_SEQUENCE),
    ],
    ids=["engineered", "changes", "gaps", "medians", "sequence"],
)
def test_features_match_reference_sql_on_dirty_data(
    spark, odd_folder, query, statement
):
    assert_same_rows(
        query(spark, odd_folder), query_duckdb_arrow(statement, odd_folder)
    )


def test_feature_subset_matches_full_engineered_stage(spark, odd_folder):
    requested_features = {"is_calm", "ozone_std_12h", "wind_chill", "no_such_feature"}
    subset_df = engineer_features(
        inputs.histories(spark, odd_folder), requested_features
    )
    assert subset_df.columns == [*KEY, "wind_chill", "ozone_std_12h", "is_calm"]
    full_stage = query_duckdb_arrow(features_sql.ENGINEERED_STAGE, odd_folder)
    assert_same_rows(subset_df, full_stage.select(subset_df.columns))


def test_engineering_adds_170_features_and_drops_leaky_columns():
    assert len(engineered_columns([*KEY, *MEASURES, "pm10"])) == 23 + 170
    assert leaky_columns(["PM10_lag", "industry", "ozone"]) == ["PM10_lag", "industry"]


def test_quartile_flags_are_strict_and_per_station(spark, tmp_path):
    records = make_observation_records(
        1, temperature=[1, 2, 3, 4, 5, None]
    ) + make_observation_records(2, temperature=[40, 40])
    flags_df = features.weather_flags(
        spark, write_tables(tmp_path, observations=records)
    )
    assert values(flags_df, "is_hot", *KEY) == [0, 0, 0, 0, 1, 0, 0, 0]
    assert values(flags_df, "is_cold", *KEY) == [1, 0, 0, 0, 0, 0, 0, 0]


def test_interactions_handle_calm_air_missing_inputs_and_zero_divisors(spark, tmp_path):
    records = make_observation_records(
        temperature=[10.0, 10.0, 1e308],
        humidity=[50, 50, 50],
        wind_speed=[0.0, 0.1, None],
        nitrogen_dioxide=[1.0, 1.0, 1.0],
        carbon_monoxide=[0.0, -1e-8, None],
    )
    features_df = features.interaction_features(
        spark, write_tables(tmp_path, observations=records)
    )
    no_wind, low_wind, null_wind = features_df.orderBy("datetime").collect()
    assert no_wind.wind_chill == low_wind.wind_chill
    assert (no_wind.no2_co_ratio, low_wind.no2_co_ratio) == (1e8, None)
    assert (null_wind.wind_chill, null_wind.temp_humidity) == (None, None)


def test_storage_types_truncate_fractions_and_fill_defaults(spark):
    rows = [(2.7, None, NAN), (-0.6, INF, 1.5), (None, 5.0, None)]
    rows = create_small_df(
        spark, rows, "humidity double, visibility double, rain double"
    )
    cast_df = to_storage_types(rows)
    assert dict(cast_df.dtypes) == {
        "humidity": "bigint",
        "visibility": "double",
        "rain": "double",
    }
    assert list(map(tuple, cast_df.collect())) == [
        (2, 10000, 0),
        (0, 10000, 1.5),
        (0, 5, 0),
    ]
