"""Reporting queries over observed air quality and weather."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import reports
from airshed.operators.notifications import find_due_notifications
from airshed.operators.ranking import get_latest_rows
from airshed.plans import inputs
from airshed.schema import KEY, LABEL, STATION
from airshed.sources.tables import read_loads, read_table


def daily_air_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report AQI statistics and the peak rolling NO2 mean for each station and day."""
    report_df = reports.daily_report(
        inputs.histories(spark, folder, (LABEL, "nitrogen_dioxide"))
    )
    aqi_columns = ("unhealthy_hours", "min_aqi", "max_aqi", "mean_aqi", "category")
    return report_df.select(
        STATION, "report_date", "hours", *aqi_columns, "peak_no2_mean"
    )


def current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's latest headline measures and their percentage scores."""
    return reports.conditions(read_loads(spark, folder))


def recent_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 48 rows per station for the trend view."""
    latest_df = get_latest_rows(inputs.series(spark, folder), reports.TREND_ROWS)
    return latest_df.select(*KEY, "recency", LABEL, *reports.TREND_MEASURES)


def weather_vs_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each station's AQI with temperature, humidity, wind speed and pressure."""
    return reports.correlate_with_index(inputs.series(spark, folder))


def current_health_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the health advice for each station's latest non-null AQI."""
    advice_df = read_table(spark, folder, "health_advice")
    return reports.current_advice(inputs.series(spark, folder), advice_df)


def alert_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours in each station's history that trigger a notification."""
    return find_due_notifications(inputs.histories(spark, folder, (LABEL,)))
