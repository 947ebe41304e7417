"""Scoring, evaluation and serving queries for the stored models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.imports import run_model_import
from airshed.jobs.quartiles import run_quartile_fit, run_quartile_scoring
from airshed.jobs.run import Run
from airshed.jobs.serving import (
    run_comparison,
    run_dashboard,
    run_model_choices,
    run_prediction,
)
from airshed.models import scoring
from airshed.models.scoring import ModelSet
from airshed.operators import outlooks
from airshed.operators.features import engineer_features, engineered_columns
from airshed.plans import inputs
from airshed.plans.inputs import AS_OF
from airshed.schema import STATION, TIME
from airshed.sources.registry import (
    describe_models,
    get_used_features,
    iter_model_pages,
)
from airshed.sources.tables import read_loads, read_table

_OUTLOOK_COLUMNS = (
    STATION,
    "model_type",
    "step",
    "base_datetime",
    TIME,
    "aqi",
    "category",
)


def model_registry_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored model to a new registry, then reload and describe each one.

    ``probe_aqi`` is the prediction with every feature one standard deviation above its mean.
    """
    store = inputs.create_scratch_store(spark)
    run = run_model_import(
        store, read_table(spark, folder, "model_versions")
    ).or_raise()
    return describe_models(store.models.table(run.facts["published"]))


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored hour with both model families, their ensemble and the best model."""
    models = ModelSet(inputs.load_serving_models(spark, folder))
    return models.score_history(inputs.histories(spark, folder))


def stored_quartile_scoring(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag and score the current month's rows using quartiles fitted on earlier months."""
    store = inputs.create_scratch_store(spark)
    loads_df = read_loads(spark, folder)
    cutoff = inputs.month_start(as_of)
    run_quartile_fit(
        store, loads_df, inputs.load_serving_models(spark, folder), cutoff
    ).or_raise()
    run = run_quartile_scoring(store, loads_df, store.models.newest(), cutoff)
    return run.or_raise().outputs["flagged"]


def model_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which inputs of each stored model would be zero-filled, and how often."""
    model_versions_df = read_table(spark, folder, "model_versions")
    histories = inputs.histories(spark, folder)
    used_features = get_used_features(
        model_versions_df, engineered_columns(histories.columns)
    )
    return scoring.audit_missing_inputs(
        engineer_features(histories, used_features), model_versions_df
    )


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the best model's predictions over each station's history."""
    best_model_set = ModelSet(inputs.load_serving_models(spark, folder)).best_only()
    return scoring.summarize_predictions(
        best_model_set.score_history(inputs.histories(spark, folder))
    )


def model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the best model's error metrics and AQI category accuracy for each station."""
    best_model = ModelSet(inputs.load_serving_models(spark, folder)).best
    return scoring.evaluate_by_station(inputs.histories(spark, folder), best_model)


def model_version_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for every stored model version on the training and test sets."""
    model_versions_df = read_table(spark, folder, "model_versions")
    histories = inputs.histories(spark, folder)
    used_features = get_used_features(
        model_versions_df, engineered_columns(histories.columns)
    )
    return scoring.compare_models(
        histories, used_features, iter_model_pages(model_versions_df)
    )


def outlook_expansion(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Explode each model's baseline outlook from every station's latest hour into 72 steps."""
    models = ModelSet(inputs.load_serving_models(spark, folder))
    scored_df = models.score_newest(inputs.histories(spark, folder))
    outlooks_df = outlooks.baseline_outlooks(
        scored_df, scoring.PREDICTION_SOURCES, as_of
    )
    return outlooks.explode_outlook_steps(outlooks_df).select(*_OUTLOOK_COLUMNS)


def current_prediction(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the prediction job's estimate and outlook summary per recently observed station."""
    return _run_prediction_job(spark, folder, as_of).outputs["predictions"]


def current_outlook(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the prediction job's outlook as one row per step, with timestamps and categories."""
    return (
        _run_prediction_job(spark, folder, as_of)
        .outputs["outlook"]
        .select(*_OUTLOOK_COLUMNS)
    )


def model_choice_serving(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's prediction, outlook and alerts for every model choice.

    The ensemble weights the classical and network models 3:1.
    """
    loads_df = read_loads(spark, folder)
    models = inputs.load_serving_models(spark, folder)
    weights = {"classical": 3, "network": 1}
    run = run_model_choices(
        inputs.create_scratch_store(spark), loads_df, models, as_of, weights
    )
    return run.or_raise().outputs["choices"]


def forecast_comparison(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each model's three-day outlook with the latest provider forecast, by station."""
    return _run_comparison_job(spark, folder, as_of).outputs["comparison"]


def comparison_by_day(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate the outlooks and forecasts from :func:`forecast_comparison` by calendar day."""
    return _run_comparison_job(spark, folder, as_of).outputs["daily"]


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard table of predictions, status, advice headline and weather per station."""
    run = run_dashboard(
        inputs.create_scratch_store(spark),
        read_table(spark, folder, "stations"),
        read_loads(spark, folder),
        inputs.load_serving_models(spark, folder),
        read_table(spark, folder, "health_advice"),
    )
    return run.or_raise().outputs["dashboard"].drop("aqi")


def _run_prediction_job(spark: SparkSession, folder: str, as_of: datetime) -> Run:
    loads_df = read_loads(spark, folder)
    models = inputs.load_serving_models(spark, folder)
    return run_prediction(
        inputs.create_scratch_store(spark), loads_df, models, as_of
    ).or_raise()


def _run_comparison_job(spark: SparkSession, folder: str, as_of: datetime) -> Run:
    loads_df = read_loads(spark, folder)
    models = inputs.load_serving_models(spark, folder)
    forecasts_df = read_table(spark, folder, "forecast_payloads")
    return run_comparison(
        inputs.create_scratch_store(spark), loads_df, models, forecasts_df, as_of
    ).or_raise()
