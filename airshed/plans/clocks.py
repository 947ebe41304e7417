"""Queries for hourly resampling, time-based rolling windows and time zone conversion."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.clocks import run_timezone_conversion, run_grid_build
from airshed.operators.features import ROLLING_ROWS
from airshed.operators.grid import add_rolling_hour_features
from airshed.plans import inputs
from airshed.schema import STATION, TIME, TRACKED_MEASURES
from airshed.sources.tables import read_loads, read_table


def hourly_grid_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample each station to an hourly grid, interpolate gaps and add 24-hour rolling statistics."""
    run = run_grid_build(
        inputs.create_scratch_store(spark), read_loads(spark, input_dir)
    )
    return run.or_raise().outputs["grid"]


def rolling_hour_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute rolling means and standard deviations over the last 3, 6, 12 and 24 hours.

    The windows are time-based, so an outage leaves them with fewer rows.
    """
    histories = inputs.histories(spark, input_dir, TRACKED_MEASURES)
    with_features = add_rolling_hour_features(
        histories, ROLLING_ROWS, {name: name for name in TRACKED_MEASURES}
    )
    return with_features.rows().drop(*TRACKED_MEASURES)


def station_clock_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the timestamp of each parseable exported line to station local time and UTC."""
    lines_df, stations_df = (
        read_table(spark, input_dir, name) for name in ("snapshot_rows", "stations")
    )
    run = run_timezone_conversion(
        inputs.create_scratch_store(spark), lines_df, stations_df
    ).or_raise()
    output_cols = "line_id", STATION, "time_zone", "is_instant", TIME, "utc_datetime"
    return run.outputs["converted"].select(*output_cols)
