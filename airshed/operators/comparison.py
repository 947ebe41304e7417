"""Comparison of model outlooks with provider forecasts and observed values.

Forecasts must have the schema returned by :func:`airshed.sources.forecasts.parse_aqi_forecasts`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, lit, posexplode, when

from airshed.functions import aqi, arrays
from airshed.functions.clock import start_of_hour
from airshed.functions.metrics import band_agreement, regression_metrics
from airshed.functions.numbers import finite_or_null
from airshed.operators.joins import join_as_of, join_lookup
from airshed.operators.outlooks import explode_outlook_steps, summarize
from airshed.schema import KEY, LABEL, STATION, TIME

PROVIDER = "provider"


def summarize_forecast_advisories(forecasts_df: DataFrame) -> DataFrame:
    """Summarize each forecast and add its advisory."""
    advisory = aqi.period_advisory(col("mean_aqi"), col("max_aqi"))
    return summarize(forecasts_df).withColumn("advisory", advisory)


def union_hourly_predictions(
    outlooks_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Explode outlooks and forecasts to hourly rows and union them.

    Each row has ``source``, ``source_id``, station, step, time and ``aqi``.
    """
    model_df = explode_outlook_steps(outlooks_df).selectExpr(
        "model_type as source", "outlook_id as source_id", STATION, "step", TIME, "aqi"
    )
    entries = posexplode(arrays_zip("times", "aqi_values")).alias("step", "entry")
    aqi_value = finite_or_null(col("entry.aqi_values"))
    provider_df = forecasts_df.select("forecast_id", STATION, entries).select(
        lit(PROVIDER), "forecast_id", STATION, "step", "entry.times", aqi_value
    )
    return model_df.union(provider_df)


def compare_aqi_levels(outlooks_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Summarize AQI per station and source, with the difference from the provider's mean.

    Expects at most one forecast per station, and one outlook per station and model.
    """
    combined_df = outlooks_df.selectExpr(
        STATION, "model_type as source", "aqi_values"
    ).union(forecasts_df.select(STATION, lit(PROVIDER), "aqi_values"))
    is_provider = col("source") == PROVIDER
    mean_aqi = col("mean_aqi")
    provider_mean = F.max(when(is_provider, mean_aqi)).over(Window.partitionBy(STATION))
    return summarize_forecast_advisories(combined_df).select(
        STATION,
        "source",
        "hours",
        "mean_aqi",
        "min_aqi",
        "max_aqi",
        (mean_aqi - provider_mean).alias("difference"),
        when(is_provider, col("advisory")).alias("advisory"),
    )


def compare_as_of_issue_time(
    outlooks_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Compare each outlook's mean AQI with the station's latest forecast as of its issue time."""
    mean_aqi = arrays.mean(arrays.filter_finite(col("aqi_values")))
    outlook_means_df = outlooks_df.select(
        "outlook_id", STATION, "model_type", "issued_at", mean_aqi.alias("model_mean")
    )
    forecast_means_df = forecasts_df.select(
        STATION, "landed_at", "forecast_id", mean_aqi.alias("provider_mean")
    )
    return join_as_of(
        outlook_means_df, forecast_means_df, STATION, "issued_at", "landed_at"
    ).withColumn("difference", col("model_mean") - col("provider_mean"))


def evaluate_predictions(
    outlooks_df: DataFrame, forecasts_df: DataFrame, series_df: DataFrame
) -> DataFrame:
    """Evaluate outlooks and forecasts against the observed AQI, by source and lead day."""
    hour_aligned_df = outlooks_df.withColumn(
        "issued_at", start_of_hour(col("issued_at"))
    )
    predictions_df = union_hourly_predictions(hour_aligned_df, forecasts_df).dropna(
        subset="aqi"
    )
    joined_df = join_lookup(
        predictions_df, series_df.select(*KEY, LABEL).dropna(subset=LABEL), KEY, "inner"
    )
    observed, prediction = col(LABEL), col("aqi")
    return joined_df.groupBy("source", expr("int(step div 24)").alias("lead_day")).agg(
        *regression_metrics(observed, prediction),
        band_agreement(observed, prediction, aqi.severity).alias("category_accuracy"),
    )
