"""Test the neural networks and training jobs with all five candidate models at default settings."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from airshed.errors import SchemaError
from airshed.plans import training
from airshed.plans.features_sql import ENGINEERED_STAGE
from airshed.plans.ingest_sql import HISTORICAL_BACKFILL
from tests.brute_force import r2
from tests.support import (
    get_data_dir,
    make_observation_records,
    query_duckdb_pandas,
    write_tables,
)

NETWORK_QUERIES = (
    training.simple_network_regression,
    training.deep_network_regression,
    training.wide_network_regression,
)


@pytest.fixture(scope="module")
def trained(spark):
    """Yield a query result getter. Queries run concurrently, as each is a chain of small jobs."""
    queries = (
        training.daily_training,
        training.full_training_run,
        training.custom_label_run,
        *NETWORK_QUERIES,
    )
    with ThreadPoolExecutor(len(queries)) as pool:
        futures = {
            query: pool.submit(query, spark, get_data_dir("sf0.001"))
            for query in queries
        }
        yield lambda query: futures[query].result()


@pytest.mark.parametrize("query", NETWORK_QUERIES)
def test_each_network_predicts_held_out_hours(trained, query):
    predictions_pdf = trained(query).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert np.isfinite(predictions_pdf.prediction).all()
    assert r2(test_pdf.us_aqi, test_pdf.prediction) > 0.8


def test_daily_training_fits_all_candidates_and_selects_best_per_model_type(trained):
    results_pdf = trained(training.daily_training).toPandas()
    expected_names = [
        "deep_network",
        "lasso",
        "random_forest",
        "ridge",
        "simple_network",
    ]
    assert sorted(results_pdf.model_name) == expected_names
    assert (results_pdf.test_r2 > 0.6).all()
    assert sorted(results_pdf[results_pdf.is_best].model_type) == [
        "classical",
        "network",
    ]
    is_network = results_pdf.model_type == "network"
    assert results_pdf.cv_mean.isna().equals(is_network)
    assert results_pdf.loss_ratio.notna().equals(is_network)


def test_full_run_reports_staging_model_and_prediction_metrics(trained):
    data_dir = get_data_dir("sf0.001")
    [row] = trained(training.full_training_run).collect()
    raw_pdf = query_duckdb_pandas(HISTORICAL_BACKFILL, data_dir)
    assert row.final_status == "success"
    assert (row.raw_rows, row.engineered_rows, row.selected_features) == (
        len(raw_pdf),
        len(raw_pdf),
        25,
    )
    assert (row.first_datetime, row.last_datetime) == (
        raw_pdf.datetime.min(),
        raw_pdf.datetime.max(),
    )
    assert row.station_count == raw_pdf.station_id.nunique()
    assert (
        row.predicted_stations
        == raw_pdf[raw_pdf.datetime >= "2024-03-01"].station_id.nunique()
    )
    assert min(row.classical_test_r2, row.network_test_r2) > 0


def test_both_model_types_fit_a_custom_label(trained):
    data_dir = get_data_dir("sf0.001")
    predictions_pdf = (
        trained(training.custom_label_run).orderBy("station_id", "datetime").toPandas()
    )
    expected_pdf = query_duckdb_pandas(
        f"from ({ENGINEERED_STAGE}) order by station_id, datetime", data_dir
    )
    np.testing.assert_array_equal(predictions_pdf.label, expected_pdf.visibility)
    assert (predictions_pdf.split == "unlabelled").equals(predictions_pdf.label.isna())

    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    estimate_cols = "network_estimate", "classical_estimate"
    scores = {name: r2(test_pdf.label, test_pdf[name]) for name in estimate_cols}
    assert min(scores.values()) > 0.6
    assert np.isfinite(predictions_pdf[list(scores)]).all(axis=None)
    assert predictions_pdf.best_estimate.equals(
        predictions_pdf[max(scores, key=scores.get)]
    )


def test_training_raises_on_missing_label_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, observations=make_observation_records(us_aqi=[1]))
    with pytest.raises(SchemaError, match="pollen"):
        training.custom_label_run(spark, data_dir, "pollen")
