"""Queries that store, export, import and profile the hourly time series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airshed.functions.clock import timestamp_ntz_literal
from airshed.jobs.imports import run_export_import, run_export_merge, run_load_import
from airshed.operators import merging, profiles
from airshed.operators.cleaning import to_storage_types
from airshed.operators.ranking import current_series, keep_last
from airshed.plans import inputs
from airshed.plans.inputs import AS_OF
from airshed.schema import KEY, MEASURES
from airshed.session import create_small_df
from airshed.sources import exports
from airshed.sources.stages import add_row_ids
from airshed.sources.tables import read_loads, read_table


def raw_stage_write(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the series to the raw stage and read it back with per-station row IDs."""
    run = run_load_import(
        inputs.create_scratch_store(spark), read_loads(spark, folder), as_of
    )
    return add_row_ids(run.or_raise().outputs["raw"])


def snapshot_export(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export CSV snapshots at the start of the month and at ``as_of``, and return the latest."""
    snapshots = inputs.create_scratch_store(spark).snapshots
    loads_df = read_loads(spark, folder)
    for cutoff in (inputs.month_start(as_of), as_of):
        snapshot_df = current_series(
            loads_df.filter(col("loaded_at") <= timestamp_ntz_literal(cutoff))
        )
        snapshots.write(snapshot_df.select(*KEY, *MEASURES), cutoff)
    return snapshots.read().select(
        lit(snapshots.names()[-1]).alias("snapshot_name"), "*"
    )


def snapshot_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import rows from legacy CSV exports and cast them to storage types."""
    run = run_export_import(
        inputs.create_scratch_store(spark), read_table(spark, folder, "snapshot_rows")
    )
    return run.or_raise().outputs["imported"]


def snapshot_fallback_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read each station's history from the load log, falling back to its latest full export."""
    export_df = exports.newest_full_export(read_table(spark, folder, "snapshot_rows"))
    history_df = merging.load_with_fallback(read_loads(spark, folder), export_df)
    return history_df.select(*KEY, "source", *MEASURES)


def snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each station's latest full export with its loads, preferring loads on key conflicts."""
    export_df = read_table(spark, folder, "snapshot_rows")
    run = run_export_merge(
        inputs.create_scratch_store(spark), export_df, read_loads(spark, folder)
    )
    return run.or_raise().outputs["merged"]


def stage_schema_change(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Save three batches to a stage and return the schema of each stage version.

    Loads from prior months and the current month have the same schema, so they share a version.
    The CSV export rows add a column, which creates a new version.
    """
    stage = inputs.create_scratch_store(spark).stage("history")
    loads_df = read_loads(spark, folder)
    is_prior_month = col("loaded_at") < timestamp_ntz_literal(inputs.month_start(as_of))
    for batch_df in (loads_df.filter(is_prior_month), loads_df.filter(~is_prior_month)):
        stage.save(to_storage_types(current_series(batch_df).select(*KEY, *MEASURES)))
    export_df = exports.import_lines(read_table(spark, folder, "snapshot_rows"))
    stage.save(keep_last(export_df, KEY, [exports.LINE_ORDER]).drop(exports.LINE_ORDER))

    column_metadata, previous_columns = [], []
    for version in stage.versions():
        version_df = stage.table(version).read()
        row_count = version_df.count()
        column_metadata += [
            (version, name, dtype, row_count, name not in previous_columns)
            for name, dtype in version_df.dtypes
        ]
        previous_columns = version_df.columns
    schema = """
        stage_version int, column_name string, data_type string, row_count bigint, is_new boolean"""
    return create_small_df(spark, column_metadata, schema)


def station_freshness(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's latest timestamp, its age, and whether to backfill, update or skip."""
    stations_df = read_table(spark, folder, "stations")
    export_df = exports.newest_full_export(read_table(spark, folder, "snapshot_rows"))
    return profiles.check_freshness(
        stations_df, read_loads(spark, folder), export_df, as_of
    )


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts, time range, null count and label range for each station."""
    return profiles.profile_stations(read_loads(spark, folder))


def load_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows loaded per day with approximate distinct counts of stations and station-hours."""
    return profiles.profile_loads(read_loads(spark, folder))


def pooled_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate quartiles of each measure across all stations."""
    return profiles.pooled_quartiles(inputs.series(spark, folder))
