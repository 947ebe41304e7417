"""Multi-horizon forecasts, checked against an explicit join and model fit per lead time."""

import numpy as np
import pandas as pd
import pytest

from airshed.errors import NoDataError
from airshed.jobs.training import run_multi_horizon_forecast
from airshed.plans.training import learned_outlook_run
from airshed.schema import KEY, MEASURES
from tests.brute_force import predict_ridge, rmse, load_series_splits, standardize
from tests.support import (
    get_data_dir,
    timestamp_at_hour,
    make_observation_records,
    table,
    values,
)


def test_forecasts_and_errors_match_brute_force(spark, either_layout):
    data_dir = get_data_dir("sf0.001")
    actual_pdf = learned_outlook_run(spark, data_dir).orderBy("station_id").toPandas()
    pdf = load_series_splits(data_dir)
    features = standardize(pdf, pdf[pdf.split == "train"], MEASURES)
    is_latest = ~pdf.duplicated("station_id", keep="last")
    assert len(actual_pdf) == 72 * is_latest.sum()

    for lead_hours, lead_pdf in actual_pdf.groupby("lead_hours"):
        target_keys = pdf[list(KEY)].assign(
            datetime=pdf.datetime + pd.Timedelta(hours=lead_hours)
        )
        labels = target_keys.merge(pdf, "left", list(KEY)).us_aqi.to_numpy(float)
        is_train, is_test = (
            (pdf.split == split) & ~np.isnan(labels) for split in ("train", "test")
        )
        forecasts = predict_ridge(features, labels, is_train).clip(0, 500)
        errors = rmse(labels[is_test], forecasts[is_test]), rmse(
            labels[is_test], pdf.us_aqi[is_test]
        )
        assert lead_pdf.aqi.tolist() == pytest.approx(forecasts[is_latest])
        assert lead_pdf.datetime.tolist() == target_keys.datetime[is_latest].tolist()
        assert lead_pdf.iloc[0, -3:].tolist() == pytest.approx(
            [is_train.sum(), *errors]
        )


def test_fits_only_lead_times_with_training_pairs_and_clips_to_aqi_range(spark, store):
    two_hourly_records = [
        record
        for n in range(40)
        for record in make_observation_records(1, 2 * n, n, us_aqi=[110 + 10 * n])
    ]
    series_df = table(
        spark,
        "observations",
        two_hourly_records + make_observation_records(2, 1, us_aqi=[0, None]),
    )
    assert isinstance(
        run_multi_horizon_forecast(store, series_df, refit=False).failure, NoDataError
    )

    run_multi_horizon_forecast(store, series_df, hours=7).or_raise()
    run = run_multi_horizon_forecast(store, series_df, hours=5, refit=False).or_raise()
    forecasts_df = run.outputs["forecasts"]
    assert values(forecasts_df, "datetime", *KEY) == [
        timestamp_at_hour(80),
        timestamp_at_hour(82),
        timestamp_at_hour(3),
        timestamp_at_hour(5),
    ]
    assert values(forecasts_df, "aqi", *KEY)[:2] == [500, 500]
    assert values(forecasts_df, "category", *KEY) == ["hazardous"] * 2 + ["good"] * 2
    assert run.facts["leads_that_beat_no_change"] == 2


@pytest.mark.parametrize("index", [[], [50]], ids=["no rows", "no pairs"])
def test_returns_no_forecasts_without_training_pairs(spark, store, index):
    run = run_multi_horizon_forecast(
        store, table(spark, "observations", make_observation_records(us_aqi=index))
    )
    assert run.or_raise().outputs["forecasts"].collect() == []
