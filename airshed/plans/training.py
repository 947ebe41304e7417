"""Queries that train and evaluate AQI models."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airshed.errors import NoDataError
from airshed.functions.metrics import regression_metrics
from airshed.jobs.combined import run_full, run_refresh
from airshed.jobs.imports import run_load_import
from airshed.jobs.training import (
    TrainingOptions,
    run_multi_horizon_forecast,
    run_single_training,
    run_training,
)
from airshed.models import review
from airshed.models.forest import RandomForest
from airshed.models.linear import Lasso, Ridge, linear_terms
from airshed.models.model import FAMILIES, Model
from airshed.models.network import DEEP_NETWORK, SIMPLE_NETWORK, WIDE_NETWORK
from airshed.models.per_station import evaluate_station_models, fit_station_models
from airshed.models.scaler import Scaler
from airshed.models.scoring import ModelSet
from airshed.models.split import (
    assign_splits,
    split_by_time,
    split_examples,
    training_rows,
)
from airshed.models.training import Candidate, cross_validate_candidates
from airshed.models.training_set import TrainingSet
from airshed.plans import inputs
from airshed.plans.inputs import AS_OF
from airshed.schema import KEY, LABEL, MEASURES, PREDICTORS, STATION, TIME
from airshed.session import materialize, create_small_df
from airshed.sources.tables import read_feeds, read_loads, read_table

_TEST_METRICS = ("test_r2", "test_rmse", "test_mae")
_RUN_SUMMARY_TYPES = {
    "final_status": "string",
    "raw_rows": "bigint",
    "station_count": "bigint",
    "first_datetime": "timestamp_ntz",
    "last_datetime": "timestamp_ntz",
    "engineered_rows": "bigint",
    "selected_features": "int",
    "classical_model": "string",
    "classical_test_r2": "double",
    "network_model": "string",
    "network_test_r2": "double",
    "predicted_stations": "bigint",
}


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled row its train/test split and cross-validation fold."""
    examples_df = split_examples(inputs.series(spark, folder))
    return examples_df.select(*KEY, LABEL, "bucket", "split", "fold")


def feature_standardization(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the labelled rows using a persisted scaler fitted on the training split."""
    examples_df = inputs.examples(spark, folder)
    measures_df = examples_df.select(
        *KEY, "split", *(col(name).cast("double") for name in MEASURES)
    )
    try:
        with TrainingSet.of(training_rows(examples_df), PREDICTORS) as training_set:
            scaler_df = inputs.create_scratch_store(spark).publish(
                "scaler", training_set.scaler.to_table(spark)
            )
    except NoDataError:
        return measures_df.limit(0)
    return Scaler.from_table(scaler_df).transform(measures_df)


def ridge_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train a ridge regression on weather and gas features and score every labelled row."""
    return _predict_examples(inputs.examples(spark, folder), Ridge())


def lasso_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train a lasso regression on weather and gas features and return its sparse coefficients."""
    return linear_terms(
        spark, _train_and_publish(inputs.examples(spark, folder), Lasso())
    )


def random_forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train a random forest and score every labelled row."""
    return _predict_examples(inputs.examples(spark, folder), RandomForest())


def simple_network_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train the small neural network and score every labelled row."""
    return _predict_examples(inputs.examples(spark, folder), SIMPLE_NETWORK)


def deep_network_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train the deep, batch-normalized neural network and score every labelled row."""
    return _predict_examples(inputs.examples(spark, folder), DEEP_NETWORK)


def wide_network_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train the neural network with two wide layers and score every labelled row."""
    return _predict_examples(inputs.examples(spark, folder), WIDE_NETWORK)


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-fold cross-validated R-squared for ridge and lasso on the training split."""
    train_df = training_rows(inputs.examples(spark, folder))
    return cross_validate_candidates(train_df, PREDICTORS, [Ridge(), Lasso()])


def per_station_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and persist one ridge model per station and return each model's error metrics."""
    examples_df = inputs.histories(spark, folder).transform(split_examples)
    models_df = fit_station_models(examples_df, PREDICTORS, Ridge())
    published_models_df = inputs.create_scratch_store(spark).publish(
        "station_models", models_df
    )
    return evaluate_station_models(examples_df, PREDICTORS, published_models_df)


def time_cutoff_backtest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train a ridge model on prior months and return daily error metrics for the current month."""
    examples_df = split_by_time(inputs.series(spark, folder), inputs.month_start(as_of))
    predictions_df = _predict_examples(materialize(examples_df), Ridge())
    train_row_count = lit(training_rows(predictions_df).count()).cast("bigint")
    return (
        predictions_df.filter(col("split") == "test")
        .groupBy(col(TIME).cast("date").alias("test_date"))
        .agg(*regression_metrics(col(LABEL), col("prediction")))
        .withColumn("train_rows", train_row_count)
        .selectExpr(
            "test_date", "train_rows", "samples as test_rows", "rmse", "mae", "r2"
        )
    )


def learned_outlook_run(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast three days per station, one model per horizon, against a persistence baseline."""
    run = run_multi_horizon_forecast(
        inputs.create_scratch_store(spark), inputs.series(spark, folder)
    )
    return run.or_raise().outputs["forecasts"]


def overfit_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overfitting flags for each logged candidate model."""
    base_columns = ("result_id", "training_id", "model_name", "cv_std", "loss_ratio")
    return _read_training_results(spark, folder).select(
        *base_columns, *review.WARNING_SIGNS, "is_healthy"
    )


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the candidates of each logged training run within their model family."""
    id_columns = ("result_id", "training_id", STATION, "model_type", "model_name")
    ranked_df = review.rank_candidates(_read_training_results(spark, folder))
    return ranked_df.select(
        *id_columns, *_TEST_METRICS, "is_healthy", "model_rank", "is_best"
    )


def training_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Flag weak fit, overfitting and high error in each logged training run's classical models."""
    return review.advise(_read_training_results(spark, folder))


def daily_training(
    spark: SparkSession, folder: str, options: TrainingOptions | None = None
) -> DataFrame:
    """Run daily training on the stored series, gaps unfilled, and return all five candidates' metrics."""
    store = inputs.create_scratch_store(spark)
    store.raw.save(inputs.series(spark, folder))
    run = run_training(store, options=options).or_raise()
    metric_columns = ("train_rows", "test_rows", "train_r2", *_TEST_METRICS)
    diagnostic_columns = ("cv_mean", "cv_std", "loss_ratio", "is_healthy", "is_best")
    return run.outputs["results"].select(
        "model_name", "model_type", *metric_columns, *diagnostic_columns
    )


def custom_label_run(
    spark: SparkSession,
    folder: str,
    label: str = "visibility",
    options: TrainingOptions | None = None,
) -> DataFrame:
    """Train on a label other than AQI and score every row, even where that label is never reported."""
    store = inputs.create_scratch_store(spark)
    options = replace(options or TrainingOptions(), label=label)
    features_df = (
        run_training(store, read_loads(spark, folder), options)
        .or_raise()
        .outputs["selected"]
    )
    model_set = ModelSet(store.models.newest(label), label=label)
    scored_df = model_set.score(
        assign_splits(features_df, label, options.test_percent), [*KEY, "split", label]
    )
    estimate_exprs = [f"{name}_aqi as {name}_estimate" for name in (*FAMILIES, "best")]
    model_names = {family: model.name for family, model in model_set.models.items()}
    model_name_columns = {
        f"{family}_model": lit(model_names.get(family)).cast("string")
        for family in FAMILIES
    }
    result_df = scored_df.withColumns(
        model_name_columns | {"label": col(label).cast("double")}
    )
    return result_df.selectExpr(
        *KEY, "split", "label", *model_name_columns, *estimate_exprs
    )


def full_training_run(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    options: TrainingOptions | None = None,
) -> DataFrame:
    """Summarize a full run from payloads to prediction. Counts are 0 for steps that did not run."""
    run = run_full(
        inputs.create_scratch_store(spark),
        *read_feeds(spark, folder),
        as_of,
        options=options,
    )
    summary = run.facts | {"final_status": run.status}
    row = [
        summary.get(name, 0 if "int" in dtype else None)
        for name, dtype in _RUN_SUMMARY_TYPES.items()
    ]
    return create_small_df(
        spark, [row], ", ".join(map(" ".join, _RUN_SUMMARY_TYPES.items()))
    )


def incremental_refresh_run(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    options: TrainingOptions | None = None,
) -> DataFrame:
    """Run an hourly merge into the loaded series, retrain, and return the published models."""
    store = inputs.create_scratch_store(spark)
    run_load_import(store, read_loads(spark, folder), as_of).or_raise()
    run = run_refresh(store, *read_feeds(spark, folder), as_of, options).or_raise()
    count_columns = [
        lit(run.facts[name]).cast("bigint").alias(name)
        for name in ("stored_rows", "merged_rows", "net_new_rows")
    ]
    metric_columns = ("train_rows", "test_rows", *_TEST_METRICS, "is_healthy")
    best_models_df = run.outputs["results"].filter("is_best")
    return best_models_df.select(
        "model_type", "model_name", *count_columns, *metric_columns
    )


def _read_training_results(spark: SparkSession, folder: str) -> DataFrame:
    results_df = read_table(spark, folder, "training_results")
    return review.flag_overfitting(results_df).dropDuplicates(["result_id"])


def _train_and_publish(examples_df: DataFrame, candidate: Candidate) -> Model | None:
    """Train, publish and reload the candidate. Return None if there are no training rows."""
    store = inputs.create_scratch_store(examples_df.sparkSession)
    try:
        run_single_training(store, examples_df, PREDICTORS, candidate).or_raise()
    except NoDataError:
        return None
    return store.models.load(candidate.family)


def _predict_examples(examples_df: DataFrame, candidate: Candidate) -> DataFrame:
    model = _train_and_publish(examples_df, candidate)
    if model is None:
        return examples_df.selectExpr(
            *KEY, "split", LABEL, "double(null) as prediction"
        ).limit(0)
    return model.with_estimate(examples_df, "prediction").select(
        *KEY, "split", LABEL, "prediction"
    )
