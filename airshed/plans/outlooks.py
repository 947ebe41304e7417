"""Queries over issued outlooks and provider forecasts."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import comparison, outlooks
from airshed.operators.reports import summarize_predicted_days
from airshed.plans import inputs
from airshed.schema import STATION, TIME
from airshed.sources.forecasts import parse_aqi_forecasts
from airshed.sources.tables import read_table

_ID_COLUMNS = (STATION, "model_type", "issued_at")
_AQI_STAT_COLUMNS = ("mean_aqi", "min_aqi", "max_aqi")


def outlook_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Label each outlook hour with its standard and strict AQI categories, colour and advisory."""
    steps_df = outlooks.label_steps(
        outlooks.explode_outlook_steps(_read_outlooks(spark, folder))
    )
    label_columns = ("category", "color", "strict_category", "is_hazardous", "advisory")
    return steps_df.select("outlook_id", "step", STATION, TIME, "aqi", *label_columns)


def outlook_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outlook's AQI statistics, threshold exceedance counts and 24/48/72-hour means."""
    exceedance_columns = ("hazardous_hours", "unhealthy_hours")
    horizon_mean_columns = ("next_24h_mean", "next_48h_mean", "next_72h_mean")
    return _read_outlook_summaries(spark, folder).select(
        "outlook_id",
        *_ID_COLUMNS,
        "forecast_hours",
        *_AQI_STAT_COLUMNS,
        *exceedance_columns,
        *horizon_mean_columns
    )


def outlook_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hazard and warning alerts triggered by the outlooks."""
    alerts_df = outlooks.build_alerts(_read_outlook_summaries(spark, folder))
    return alerts_df.select("outlook_id", "alert", *_ID_COLUMNS, "hours")


def horizon_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each outlook over 6, 12, 24, 48 and 72-hour horizons."""
    return outlooks.summarize_horizons(_read_outlooks(spark, folder)).select(
        "outlook_id",
        "horizon_hours",
        STATION,
        "model_type",
        *_AQI_STAT_COLUMNS,
        "category"
    )


def provider_advisory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the health advisory for each valid provider forecast."""
    return comparison.summarize_forecast_advisories(
        _read_forecasts(spark, folder)
    ).select(
        "forecast_id", STATION, "landed_at", "hours", "mean_aqi", "max_aqi", "advisory"
    )


def forecast_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each forecast and outlook by calendar day."""
    hourly_df = comparison.union_hourly_predictions(
        _read_outlooks(spark, folder), _read_forecasts(spark, folder)
    )
    daily_df = summarize_predicted_days(hourly_df, ["source", "source_id", STATION])
    summary_columns = ("hours", "min_aqi", "max_aqi", "mean_aqi", "category")
    return daily_df.select(
        "source", "source_id", "forecast_date", STATION, *summary_columns
    )


def outlook_vs_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each outlook with the latest provider forecast as of its issue time."""
    comparison_df = comparison.compare_as_of_issue_time(
        _read_outlooks(spark, folder), _read_forecasts(spark, folder)
    )
    return comparison_df.select(
        "outlook_id",
        *_ID_COLUMNS,
        "forecast_id",
        "model_mean",
        "provider_mean",
        "difference"
    )


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate outlooks and forecasts against the observed AQI, by lead day."""
    series_df = inputs.series(spark, folder)
    metrics_df = comparison.evaluate_predictions(
        _read_outlooks(spark, folder), _read_forecasts(spark, folder), series_df
    )
    return metrics_df.select(
        "source", "lead_day", "samples", "rmse", "mae", "r2", "category_accuracy"
    )


def _read_outlooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outlooks").dropDuplicates(["outlook_id"])


def _read_outlook_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the outlooks before deduplicating them to avoid shuffling the AQI arrays."""
    return outlooks.summarize(read_table(spark, folder, "outlooks")).dropDuplicates(
        ["outlook_id"]
    )


def _read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return parse_aqi_forecasts(read_table(spark, folder, "forecast_payloads"))
