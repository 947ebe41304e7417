"""Weather quartiles that are fitted once and persisted with a model."""

from dataclasses import replace

from airshed.errors import NoModelError
from airshed.jobs.quartiles import run_quartile_fit, run_quartile_scoring
from airshed.models.scoring import ModelSet
from airshed.operators.histories import Histories
from airshed.schema import KEY
from airshed.streaming.estimates import CurrentEstimates
from tests.support import (
    timestamp_at_hour,
    make_linear_model,
    make_observation_records,
    table,
    values,
)

MODEL = replace(make_linear_model(100, ("is_hot", "is_calm")), version=7)
HISTORICAL_RECORDS = [
    *make_observation_records(
        1, first_hour=-40, temperature=list(range(30)), wind_speed=[5.0] * 30
    ),
    *make_observation_records(
        2, first_hour=-40, temperature=[100.0] * 3, wind_speed=[None] * 3
    ),
]


def make_observations_df(spark, records):
    return table(spark, "observations", records)


def fit_model(spark, store, records=HISTORICAL_RECORDS):
    run_quartile_fit(
        store, make_observations_df(spark, records), [MODEL], timestamp_at_hour(0)
    ).or_raise()
    return store.models.newest()


def test_scoring_uses_station_thresholds_with_pooled_fallback(
    spark, store, either_layout
):
    new_records = [
        *make_observation_records(
            1, first_id=50, temperature=[22.0, None, 7.25], wind_speed=[5.0, 4.0, 6.0]
        ),
        *make_observation_records(2, first_id=50, temperature=[99.0], wind_speed=[1.0]),
        *make_observation_records(3, temperature=[24.5], wind_speed=[None]),
    ]
    models = fit_model(spark, store, HISTORICAL_RECORDS + new_records)
    df = make_observations_df(spark, HISTORICAL_RECORDS + new_records)
    flagged_df = (
        run_quartile_scoring(store, df, models, timestamp_at_hour(0))
        .or_raise()
        .outputs["flagged"]
    )
    assert flagged_df.orderBy(*KEY).drop(*KEY).collect() == [
        (7, 7.25, 21.75, 5, 5, False, 1, 0, 0, 0, 101),
        (7, 7.25, 21.75, 5, 5, False, 0, 0, 0, 1, 101),
        (7, 7.25, 21.75, 5, 5, False, 0, 0, 1, 0, 100),
        (7, 100, 100, 5, 5, True, 0, 1, 0, 1, 101),
        (7, 8, 24, 5, 5, True, 1, 0, 0, 0, 101),
    ]


def test_reading_equal_to_interpolated_threshold_is_not_flagged(spark, store):
    models = fit_model(
        spark,
        store,
        make_observation_records(first_hour=-9, temperature=[0.1, 0.2, 0.2]),
    )
    run = run_quartile_scoring(
        store,
        make_observations_df(spark, make_observation_records(temperature=[0.15])),
        models,
        timestamp_at_hour(0),
    )
    assert run.or_raise().outputs["flagged"].first().is_cold == 0


def test_quartiles_are_stored_per_model_version_even_for_empty_input(spark, store):
    fit_model(spark, store)
    [empty_model] = fit_model(spark, store, [])
    assert set(empty_model.quartiles.pooled.values()) == {None}
    assert list(store.models.load("classical", 1).quartiles.pooled.values()) == [
        8,
        24,
        5,
        5,
    ]
    run = run_quartile_scoring(
        store,
        make_observations_df(spark, make_observation_records(temperature=[1.0])),
        [empty_model],
        timestamp_at_hour(0),
    )
    assert run.or_raise().outputs["flagged"].first()[3:] == (
        *[None] * 4,
        True,
        0,
        0,
        0,
        0,
        100,
    )


def test_only_model_without_stored_quartiles_flags_cold_readings_as_hot(spark, store):
    [stored_model] = fit_model(spark, store)
    cold_weather_df = make_observations_df(
        spark, make_observation_records(temperature=[-9.0, -8.0, -7.0, -1.0])
    )
    models = ModelSet([stored_model, replace(MODEL, family="network")])
    scored_df = models.score_history(Histories.current(cold_weather_df))
    assert values(scored_df, "classical_aqi") == [100] * 4
    assert values(scored_df, "network_aqi") == [100, 100, 100, 101]

    stream = CurrentEstimates(store, [stored_model])
    stream.update(stream.prepare(cold_weather_df), "first")
    assert stream.result().first().aqi == 100


def test_fit_and_scoring_jobs_require_a_model(spark, store):
    df = make_observations_df(spark, HISTORICAL_RECORDS)
    assert isinstance(
        run_quartile_fit(store, df, [], timestamp_at_hour(0)).failure, NoModelError
    )
    assert isinstance(
        run_quartile_scoring(store, df, [MODEL], timestamp_at_hour(0)).failure,
        NoModelError,
    )
