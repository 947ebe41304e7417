import json
from dataclasses import dataclass, replace

import pytest

from airshed.errors import NoDataError
from airshed.jobs.training import TrainingOptions, run_training
from airshed.models.linear import Ridge
from airshed.plans import training
from airshed.plans.ingest_sql import HOURLY_INGEST
from airshed.plans.inputs_sql import SPLIT_BUCKET, SERIES
from airshed.sources.tables import read_loads
from tests.support import (
    get_data_dir,
    timestamp_at_hour,
    make_linear_model,
    make_observation_records,
    query_duckdb_pandas,
    table,
    values,
    write_tables,
)

NOON = 3 * 24 + 12


@dataclass(frozen=True)
class FailingEstimator:
    name: str = "failing"
    family: str = "network"

    def fit(self, data):
        raise ArithmeticError("cannot learn")


def test_training_continues_when_one_model_family_fails(spark, store):
    options = TrainingOptions(candidates=[FailingEstimator(), Ridge()])
    run = run_training(
        store, read_loads(spark, get_data_dir("sf0.001")), options
    ).or_raise()
    assert (run.status, run.errors) == ("partial_success", ["failing: cannot learn"])
    assert [model.name for model in store.models.newest()] == ["ridge"]
    assert run.facts["classical_test_r2"] > 0.6


def test_incremental_refresh_trains_on_all_merged_rows(spark):
    data_dir = get_data_dir("sf0.001")
    options = TrainingOptions(candidates=[Ridge()])
    [row] = training.incremental_refresh_run(spark, data_dir, options=options).collect()
    merged_pdf = query_duckdb_pandas(
        f"select {SPLIT_BUCKET} < 20 as is_test from ({HOURLY_INGEST})", data_dir
    )
    assert (row.stored_rows, row.merged_rows) == (
        len(query_duckdb_pandas(SERIES, data_dir)),
        len(merged_pdf),
    )
    assert (row.train_rows, row.test_rows) == (
        (~merged_pdf.is_test).sum(),
        merged_pdf.is_test.sum(),
    )
    assert row.test_r2 > 0.6


def test_first_candidate_is_selected_when_scores_tie(spark):
    options = TrainingOptions(candidates=[Ridge(name="first"), Ridge(name="again")])
    results_df = training.daily_training(spark, get_data_dir("sf0.001"), options)
    assert values(results_df.where("is_best"), "model_name", "model_name") == ["first"]


def test_full_run_without_payloads_is_recorded_as_failed(spark, tmp_path):
    data_dir = write_tables(tmp_path, weather_payloads=[], air_payloads=[])
    [row] = training.full_training_run(spark, data_dir).collect()
    assert (row.final_status, row.raw_rows, row.predicted_stations) == ("failed", 0, 0)
    assert (row.first_datetime, row.classical_model) == (None, None)


def test_training_fails_on_an_empty_store(store):
    assert isinstance(run_training(store).failure, NoDataError)


@pytest.fixture
def both_families():
    classical = replace(make_linear_model(40), version=1, metrics={"test_r2": 0.9})
    return [classical, replace(make_linear_model(200), family="network", version=2)]
