"""Validate and flatten the provider's forecasts, which are ingested already parsed."""

from pyspark.sql import DataFrame

from airshed.operators.cleaning import nullify_non_finite
from airshed.schema import GASES, LABEL, STATION, TIME
from airshed.sources.payloads import explode_readings, with_readings


def _filter_valid_forecasts(payloads: DataFrame) -> DataFrame:
    readings_df = with_readings(payloads, [LABEL, *GASES])
    return readings_df.select("forecast_id", STATION, "landed_at", "readings").dropna(
        subset="readings"
    )


def parse_aqi_forecasts(payloads: DataFrame) -> DataFrame:
    """Return one row per valid forecast, with its ``times`` and ``aqi_values`` arrays."""
    return (
        _filter_valid_forecasts(payloads)
        .selectExpr(
            "forecast_id",
            STATION,
            "landed_at",
            "readings.times",
            "readings.lists[0] as aqi_values",
        )
        .dropDuplicates(["forecast_id"])
    )


def decode_forecasts(payloads: DataFrame) -> DataFrame:
    """Explode valid forecasts into hourly rows with the provider's AQI and four gas measures."""
    measures = ["provider_aqi", *GASES]
    hourly_df = explode_readings(
        _filter_valid_forecasts(payloads).dropDuplicates(["forecast_id"]), measures
    )
    return nullify_non_finite(
        hourly_df.select(
            "forecast_id", "hour_position", STATION, "landed_at", TIME, *measures
        )
    )
