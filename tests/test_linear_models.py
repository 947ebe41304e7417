"""Feature scaling and linear models, checked against NumPy on the collected rows and MLlib."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array, col

from airshed.models.scaler import Scaler
from airshed.operators.ranking import SEGMENT_ROWS_SETTING
from airshed.plans import training
from airshed.schema import KEY, MEASURES, PREDICTORS
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    get_data_dir,
    make_observation_records,
    matrix_to_df,
    write_tables,
)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def examples(folder):
    return brute_force.load_series_splits(folder)


def to_sorted_pandas(df):
    return df.orderBy(*KEY).toPandas()


def fit_mllib_lasso(spark, inputs, labels):
    df = matrix_to_df(spark, np.column_stack([labels, inputs]))
    features = array_to_vector(array(df.columns[1:]))
    lasso = LinearRegression(
        labelCol="c0",
        regParam=0.1,
        elasticNetParam=1,
        standardization=False,
        maxIter=5000,
        tol=1e-14,
    )
    return lasso.fit(df.withColumn("features", features))


def test_standardization_uses_training_rows_only(spark, folder, examples):
    scaled_pdf = to_sorted_pandas(training.feature_standardization(spark, folder))
    expected = brute_force.standardize(
        examples, examples[examples.split == "train"], MEASURES
    )
    np.testing.assert_allclose(scaled_pdf[list(MEASURES)], expected, atol=1e-9)


def test_reloaded_scaler_inverse_transforms_labels(spark, store):
    scaler = Scaler(("us_aqi",), np.array([80.0]), np.array([-100.0]), np.array([1e-5]))
    loaded_scaler = Scaler.from_table(store.publish("scaler", scaler.to_table(spark)))
    labels_df = spark.sql("values (60), (null)").toDF("us_aqi")
    restored_df = loaded_scaler.transform(labels_df).select(
        loaded_scaler.restore("us_aqi", col("us_aqi"))
    )
    assert [row[0] for row in restored_df.collect()] == pytest.approx([60, 80])


def test_ridge_matches_penalized_least_squares(spark, folder, examples):
    actual_pdf = to_sorted_pandas(training.ridge_regression(spark, folder))
    expected = brute_force.predict_ridge_from_measures(
        examples, examples.split == "train"
    )
    np.testing.assert_allclose(actual_pdf.prediction, expected, atol=1e-7)


def test_ridge_handles_missing_constant_and_non_finite_measures(spark, tmp_path):
    ozone = [NAN, INF, None, *map(float, range(27))]
    records = make_observation_records(
        ozone=ozone, snowfall=[0.1] * 30, us_aqi=[None, *range(50, 79)]
    )
    folder = write_tables(tmp_path, observations=records * 2)
    examples = brute_force.load_series_splits(folder)
    expected = brute_force.predict_ridge_from_measures(
        examples, examples.split == "train"
    )
    actual_pdf = to_sorted_pandas(training.ridge_regression(spark, folder))
    np.testing.assert_allclose(actual_pdf.prediction, expected)


def test_lasso_objective_matches_mllib(spark, folder, examples):
    train_pdf = examples[examples.split == "train"]
    inputs = brute_force.standardize(train_pdf, train_pdf)
    labels = train_pdf.us_aqi.to_numpy(float)
    coefficients = (
        training.lasso_regression(spark, folder).toPandas().set_index("term").weight
    )
    mllib_model = fit_mllib_lasso(spark, inputs, labels)

    def compute_loss(weights, intercept):
        residuals = inputs @ weights + intercept - labels
        return np.mean(residuals**2) / 2 + 0.1 * np.abs(weights).sum()

    actual_loss = compute_loss(
        coefficients[list(PREDICTORS)].to_numpy(), coefficients["intercept"]
    )
    assert actual_loss == pytest.approx(
        compute_loss(mllib_model.coefficients.toArray(), mllib_model.intercept), 1e-9
    )
    assert (coefficients == 0).any()


def test_cross_validation_matches_refitting_with_each_fold_held_out(
    spark, folder, examples
):
    train_pdf = examples[examples.split == "train"]
    inputs = brute_force.standardize(train_pdf, train_pdf)
    labels = train_pdf.us_aqi.to_numpy(float)
    actual_pdf = (
        training.cross_validation(spark, folder)
        .toPandas()
        .set_index(["model_name", "fold"])
    )
    for fold in range(5):
        is_holdout = (train_pdf.fold == fold).to_numpy()
        predictions_by_model = {
            "ridge": brute_force.predict_ridge(inputs, labels, ~is_holdout)[is_holdout],
            "lasso": brute_force.predict_lasso(inputs, labels, ~is_holdout)[is_holdout],
        }
        for name, predictions in predictions_by_model.items():
            assert actual_pdf.fold_rows[name, fold] == is_holdout.sum()
            assert actual_pdf.r2[name, fold] == pytest.approx(
                brute_force.r2(labels[is_holdout], predictions)
            )
    ridge_pdf = actual_pdf.loc["ridge"]
    assert ridge_pdf.cv_mean[0] == pytest.approx(ridge_pdf.r2.mean())
    assert ridge_pdf.cv_std[0] == pytest.approx(ridge_pdf.r2.std(ddof=0))


@pytest.mark.parametrize("segment_rows", [50_000, 100])
def test_fits_one_ridge_model_per_station(
    spark, folder, examples, configure, segment_rows
):
    configure(SEGMENT_ROWS_SETTING, segment_rows)
    actual_pdf = (
        training.per_station_ridge(spark, folder).toPandas().set_index("station_id")
    )
    assert len(actual_pdf) == examples.station_id.nunique()
    for station, station_pdf in examples.groupby("station_id"):
        is_train = station_pdf.split == "train"
        predictions = brute_force.predict_ridge_from_measures(station_pdf, is_train)
        train, test = (
            (station_pdf.us_aqi[mask], predictions[mask])
            for mask in (is_train, ~is_train)
        )
        errors = (
            brute_force.rmse(*train),
            brute_force.rmse(*test),
            np.abs(test[0] - test[1]).mean(),
        )
        expected = (is_train.sum(), (~is_train).sum(), *errors, brute_force.r2(*test))
        assert tuple(actual_pdf.loc[station]) == pytest.approx(expected)


def test_backtest_trains_only_on_rows_before_cutoff(spark, folder, examples):
    is_train = examples.datetime < pd.Timestamp("2024-03-01")
    scored_pdf = examples.assign(
        estimate=brute_force.predict_ridge_from_measures(examples, is_train)
    )[~is_train]
    actual_pdf = (
        training.time_cutoff_backtest(spark, folder).toPandas().set_index("test_date")
    )
    assert len(actual_pdf) == 4
    for day, day_pdf in scored_pdf.groupby(scored_pdf.datetime.dt.date):
        labels_and_predictions = day_pdf.us_aqi, day_pdf.estimate
        errors = (
            brute_force.rmse(*labels_and_predictions),
            (day_pdf.us_aqi - day_pdf.estimate).abs().mean(),
        )
        expected = (
            is_train.sum(),
            len(day_pdf),
            *errors,
            brute_force.r2(*labels_and_predictions),
        )
        assert tuple(actual_pdf.loc[day]) == pytest.approx(expected)


@pytest.mark.parametrize(
    "query",
    [
        training.feature_standardization,
        training.ridge_regression,
        training.lasso_regression,
        training.per_station_ridge,
        training.time_cutoff_backtest,
    ],
)
def test_returns_empty_result_without_training_rows(spark, tmp_path, query):
    assert query(
        spark,
        write_tables(tmp_path, observations=make_observation_records(ozone=[1.0, 2.0])),
    ).isEmpty()
