"""Data profiling: volume, completeness and freshness of the stored data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from airshed.functions.clock import hours_between, timestamp_ntz_literal
from airshed.operators.ranges import high_watermarks, next_action
from airshed.schema import KEY, LABEL, LOAD_ORDER, MEASURES, STATION, TIME
from airshed.session import create_small_df

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14


def check_freshness(
    stations_df: DataFrame,
    stored_df: DataFrame,
    exported_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each station's store and export high watermarks, data age and next action."""
    latest = greatest("store_latest", "snapshot_latest")
    status_cols = {
        "latest": latest,
        "age_hours": hours_between(latest, timestamp_ntz_literal(as_of)),
        "action": next_action(latest, as_of),
    }
    return (
        stations_df.select(STATION)
        .join(high_watermarks(stored_df, "store_latest"), STATION, "left")
        .join(high_watermarks(exported_df, "snapshot_latest"), STATION, "left")
        .withColumns(status_cols)
    )


def profile_stations(loads_df: DataFrame) -> DataFrame:
    """Profile each station: loaded rows, series length, time range, null count and label statistics.

    Nulls are counted before the shuffle, so only a few values per station-hour are shuffled.
    """
    null_count = expr(" + ".join(f"int({measure} is null)" for measure in MEASURES))
    hourly_df = loads_df.groupBy(*KEY).agg(
        count("*").alias("loads"),
        max_by(null_count, LOAD_ORDER).alias("missing"),
        max_by(LABEL, LOAD_ORDER).alias(LABEL),
    )
    return hourly_df.groupBy(STATION).agg(
        F.sum("loads").alias("loaded_rows"),
        count("*").alias("series_rows"),
        F.min(TIME).alias("first_datetime"),
        F.max(TIME).alias("last_datetime"),
        F.sum("missing").alias("missing_cells"),
        count(LABEL).alias("labelled_rows"),
        F.min(LABEL).alias("min_aqi"),
        F.max(LABEL).alias("max_aqi"),
    )


def profile_loads(loads_df: DataFrame) -> DataFrame:
    """Count loaded rows and approximate distinct stations and station-hours, per day and overall.

    The ``all`` row merges the daily HyperLogLog sketches, so the load log is scanned once and its
    raw rows are never shuffled.
    """
    sketches_df = loads_df.groupBy(col("loaded_at").cast("date").alias("day")).agg(
        count("*").alias("rows"),
        F.min(TIME).alias("first"),
        F.max(TIME).alias("last"),
        hll_sketch_agg(STATION, _SKETCH_BITS).alias("stations"),
        hll_sketch_agg(xxhash64(*KEY), _SKETCH_BITS).alias("hours"),
    )
    agg_exprs = [
        zeroifnull(F.sum("rows")).alias("loaded_rows"),
        F.min("first").alias("first_datetime"),
        F.max("last").alias("last_datetime"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
        hll_sketch_estimate(hll_union_agg("hours")).alias("approx_station_hours"),
    ]
    daily_df = (
        sketches_df.groupBy("day")
        .agg(*agg_exprs)
        .withColumn("day", col("day").cast("string"))
    )
    return sketches_df.agg(lit("all").alias("load_day"), *agg_exprs).union(daily_df)


def pooled_quartiles(
    series_df: DataFrame, measures: Sequence[str] = MEASURES, accuracy: int = 4000
) -> DataFrame:
    """Compute each measure's count, min, max and approximate quartiles (rank error 1 / accuracy)."""
    values_df = series_df.select(*(col(name).cast("double") for name in measures))
    summary_df = (
        values_df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure")
        .agg(
            count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
            F.max("value").alias("max_value"),
        )
    )
    measures_df = create_small_df(
        series_df.sparkSession, [(name,) for name in measures], "measure string"
    )
    return measures_df.join(summary_df, "measure", "left").selectExpr(
        "measure",
        "coalesce(value_count, 0) as value_count",
        "min_value",
        "quartiles[0] as q25",
        "quartiles[1] as q50",
        "quartiles[2] as q75",
        "max_value",
    )
