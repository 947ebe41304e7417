"""Schemas and readers for the landed input tables."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.cleaning import nullify_non_finite
from airshed.schema import GASES, LABEL, MEASURES, storage_type

# Columns that older exports include in addition to the measures.
_EXPORT_EXTRAS = ("pm10", "pm2_5", "dust", "european_aqi", "aerosol_optical_depth")

_MEASURE_FIELDS = ", ".join(
    f"{measure} {storage_type(measure)}" for measure in MEASURES
)
_EXPORT_FIELDS = ", ".join(
    f"{name} string" for name in ("datetime", *MEASURES, *_EXPORT_EXTRAS)
)
_FORECAST_FIELDS = ", ".join(f"{name} array<double>" for name in (LABEL, *GASES))
_PAYLOAD_SCHEMA = """
    fetch_id bigint, station_id bigint, fetch_kind string, start_date date, end_date date,
    landed_at timestamp_ntz, http_status int, body string"""

SCHEMAS = {
    "stations": """
        station_id bigint, station_name string, latitude double, longitude double,
        time_zone string""",
    "observations": f"""
        row_id bigint, station_id bigint, datetime timestamp_ntz, loaded_at timestamp_ntz,
        {_MEASURE_FIELDS}""",
    "weather_payloads": _PAYLOAD_SCHEMA,
    "air_payloads": _PAYLOAD_SCHEMA,
    "forecast_payloads": f"""
        forecast_id bigint, station_id bigint, landed_at timestamp_ntz, forecast_days int,
        hourly struct<time array<string>, {_FORECAST_FIELDS}>""",
    "snapshot_rows": f"""
        line_id bigint, station_id bigint, file_name string, created_at timestamp_ntz, {_EXPORT_FIELDS}""",
    "outlooks": """
        outlook_id bigint, station_id bigint, model_type string, issued_at timestamp_ntz,
        aqi_values array<double>""",
    "training_results": """
        result_id bigint, training_id bigint, station_id bigint, trained_at timestamp_ntz,
        model_type string, model_name string, train_r2 double, test_r2 double, test_rmse double,
        test_mae double, cv_scores array<double>, train_losses array<double>,
        val_losses array<double>""",
    "model_versions": """
        model_version bigint, model_type string, model_name string, saved_at timestamp_ntz,
        test_r2 double, feature_columns array<string>, feature_means array<double>,
        feature_scales array<double>,
        layers array<struct<weights array<array<double>>, bias array<double>>>,
        target_mean double, target_scale double""",
    "health_advice": """
        category string, title string, message string, color string,
        recommendations array<string>""",
}


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or directory, without cleaning it."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the log of all loaded observations, replacing NaN and infinities with null."""
    return nullify_non_finite(read_table(spark, input_dir, "observations"))


def read_feeds(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw weather and air-quality payloads."""
    return read_table(spark, input_dir, "weather_payloads"), read_table(
        spark, input_dir, "air_payloads"
    )


def read_stream(
    spark: SparkSession, input_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a table's directory as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(table_path(input_dir, name))
