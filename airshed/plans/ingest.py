"""Queries that ingest provider payloads into the raw stage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.imports import run_load_import
from airshed.jobs.ingest import run_backfill, run_hourly
from airshed.operators import feeds, merging, ranges
from airshed.plans import inputs
from airshed.plans.inputs import AS_OF
from airshed.schema import KEY, MEASURES, STATION
from airshed.sources.forecasts import decode_forecasts
from airshed.sources.payloads import AIR, WEATHER, decode_payloads, parse_feeds
from airshed.sources.tables import read_feeds, read_loads, read_table


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landed payload and quarantine rejected payloads with their bodies."""
    store = inputs.create_scratch_store(spark)
    validated_df = feeds.validate_fetches(parse_feeds(*read_feeds(spark, folder)))
    validated_df = store.publish("payload_verdicts", validated_df)
    store.rejected_payloads.upsert(feeds.rejected_payloads(validated_df))
    return validated_df.select(
        "feed", "fetch_id", STATION, "deliveries", "verdict", "hours", "paired"
    )


def decode_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid weather payloads into hourly rows."""
    return decode_payloads(read_table(spark, folder, "weather_payloads"), WEATHER)


def decode_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid air-quality payloads into hourly rows."""
    return decode_payloads(read_table(spark, folder, "air_payloads"), AIR)


def decode_provider_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid provider forecasts into hourly rows."""
    return decode_forecasts(read_table(spark, folder, "forecast_payloads"))


def combine_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Join the hourly weather and air-quality rows of each fetch and impute nulls."""
    return feeds.combine_feeds(*inputs.read_parsed_feeds(spark, folder))


def backfill_ranges(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the date ranges to request for a one-year backfill of every station."""
    return ranges.plan_backfill(
        read_table(spark, folder, "stations").drop("station_name"), as_of
    )


def backfill_coverage(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the coverage of each planned backfill range to identify ranges to refetch."""
    stations_df = read_table(spark, folder, "stations")
    return ranges.backfill_gaps(stations_df, read_loads(spark, folder), as_of)


def incremental_ranges(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the next date range to request for each station with stale data."""
    return ranges.plan_increments(
        ranges.high_watermarks(read_loads(spark, folder)), as_of
    )


def newer_than_watermark(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return fetched rows from the last 24 hours that are past their station's high watermark."""
    recent_df = ranges.recent_hours(
        combine_feeds(spark, folder), as_of, ranges.FALLBACK_HOURS, ranges.NEW_DAY_DELAY
    )
    new_rows_df = merging.filter_newer_than_stored(recent_df, read_loads(spark, folder))
    return new_rows_df.select(*KEY, "stored_latest", "fetch_id", *MEASURES)


def merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that merging the incremental fetches would add and remove per station."""
    weather_df, air_df = inputs.read_parsed_feeds(spark, folder)
    incoming_df = feeds.fetched_hours(
        weather_df.filter("fetch_kind = 'incremental'"), air_df
    )
    return merging.audit_merge(read_loads(spark, folder), incoming_df)


def historical_backfill(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the backfill job on a year of payloads and return the raw stage."""
    run = run_backfill(
        inputs.create_scratch_store(spark), *read_feeds(spark, folder), as_of
    )
    return run.or_raise().outputs["raw"]


def hourly_ingest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Seed the store with the loaded series, run the hourly job once and return the raw stage."""
    store = inputs.create_scratch_store(spark)
    run_load_import(store, read_loads(spark, folder), as_of).or_raise()
    run = run_hourly(store, *read_feeds(spark, folder), as_of)
    return run.or_raise().outputs["raw"].drop("fetch_id")


def raw_stage_recovery(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the hourly job with the raw stage missing and return it as rebuilt from CSV exports."""
    store = inputs.create_scratch_store(spark)
    csv_lines_df = read_table(spark, folder, "snapshot_rows")
    run = run_hourly(
        store, *read_feeds(spark, folder), as_of, exported_lines=csv_lines_df
    )
    return run.or_raise().outputs["raw"].drop("fetch_id")
