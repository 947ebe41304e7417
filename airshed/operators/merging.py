"""Merge and deduplicate fetched, stored and exported rows into each station's series."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from airshed.operators import ranges
from airshed.operators.cleaning import (
    double_cast_expressions,
    shared_measures,
    to_storage_types,
)
from airshed.operators.feeds import FETCH_ORDER, combine_feeds
from airshed.operators.joins import join_lookup
from airshed.operators.ranking import keep_first, keep_last
from airshed.schema import KEY, LOAD_ORDER, MEASURES, STATION, TIME
from airshed.sources.exports import LINE_ORDER


def stored_to_raw(series_df: DataFrame, origin: str = "stored") -> DataFrame:
    """Convert an existing series to the raw stage schema."""
    raw_df = series_df.selectExpr(
        *KEY, *MEASURES, f"'{origin}' as origin", "bigint(null) as fetch_id"
    )
    return to_storage_types(raw_df)


def exported_to_raw(export_df: DataFrame) -> DataFrame:
    """Convert parsed export lines to the raw stage schema, keeping the last line per station-hour."""
    deduplicated_df = keep_last(export_df, KEY, [LINE_ORDER])
    return stored_to_raw(
        deduplicated_df.selectExpr(
            *KEY, *double_cast_expressions(deduplicated_df, MEASURES)
        ),
        "snapshot",
    )


def fetched_to_raw(fetched_df: DataFrame) -> DataFrame:
    """Convert combined feeds to the raw stage schema."""
    return to_storage_types(
        fetched_df.selectExpr(*KEY, *MEASURES, "fetch_kind as origin", "fetch_id")
    )


def backfill_rows(
    weather: DataFrame,
    air: DataFrame,
    as_of: datetime,
    years_back: int = 1,
    recent: bool = True,
) -> DataFrame:
    """Return the payloads' hours within the backfill calendar, keeping the first fetch of each."""
    calendar = ranges.backfill_calendar(as_of, years_back, recent)
    fetched_df = combine_feeds(weather.filter(col("fetch_kind") == "backfill"), air)
    in_range_df = ranges.within_days(fetched_df, calendar[0].start, calendar[-1].end)
    return keep_first(in_range_df, KEY, FETCH_ORDER)


def deduplicate_fetched(fetched_df: DataFrame) -> DataFrame:
    """Deduplicate combined feeds by station and hour, keeping the last fetch."""
    return keep_last(fetched_df, KEY, FETCH_ORDER)


def select_incremental_rows(
    weather: DataFrame, air: DataFrame, watermarks: DataFrame, as_of: datetime
) -> DataFrame:
    """Select rows for an hourly load: a backfill for new stations and increments for stale ones."""
    with_watermarks_df = join_lookup(weather, watermarks, [STATION])
    action = ranges.next_action(col("latest"), as_of)
    backfill_df = backfill_rows(
        with_watermarks_df.filter(action == "backfill"), air, as_of, recent=False
    )
    incremental_df = with_watermarks_df.filter(
        (action == "update") & (col("fetch_kind") == "incremental")
    )
    return backfill_df.unionByName(
        deduplicate_fetched(combine_feeds(incremental_df, air))
    )


def filter_newer_than_stored(fetched_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the latest version of each fetched hour after its station's stored high watermark."""
    watermark = col("stored_latest")
    with_watermarks_df = join_lookup(
        fetched_df, ranges.high_watermarks(stored_df, "stored_latest"), [STATION]
    )
    return deduplicate_fetched(
        with_watermarks_df.filter(watermark.isNull() | (col(TIME) > watermark))
    )


def audit_merge(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Count, per station, the rows that merging the incoming data would add and deduplicate."""
    keys_df = stored_df.select(*KEY, lit(0).alias("incoming"))
    keys_df = keys_df.union(incoming_df.select(*KEY, lit(1)))
    hourly_counts_df = keys_df.groupBy(*KEY).agg(
        (F.min("incoming") == 0).alias("is_stored"), F.sum("incoming").alias("incoming")
    )
    station_counts_df = hourly_counts_df.groupBy(STATION).agg(
        count_if("is_stored").alias("stored_rows"),
        F.sum("incoming").alias("incoming_rows"),
        count("*").alias("rows_after"),
    )
    return station_counts_df.selectExpr(
        STATION,
        "stored_rows",
        "incoming_rows",
        "stored_rows + incoming_rows as rows_before",
        "rows_after",
        "stored_rows + incoming_rows - rows_after as duplicates_removed",
        "rows_after - stored_rows as net_new_rows",
    )


def merge_export(export_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    """Merge export lines and a load log into one row per station and hour, preferring the log.

    Only shared measures are kept, cast to double; ``source`` records each row's origin.

    Raises:
        LayoutError: If the inputs share too few columns.
    """
    measures = shared_measures(export_df.columns, load_log_df.columns)

    def tag_source(
        df: DataFrame, source: str, priority: int, order_col: str
    ) -> DataFrame:
        precedence_exprs = f"{priority} as _rank", f"{order_col} as _order"
        measure_exprs = double_cast_expressions(df, measures)
        return df.selectExpr(
            *KEY, *measure_exprs, f"'{source}' as source", *precedence_exprs
        )

    combined_df = tag_source(export_df, "snapshot", 0, LINE_ORDER).union(
        tag_source(load_log_df, "store", 1, LOAD_ORDER)
    )
    return keep_last(combined_df, KEY, ["_rank", "_order"]).select(
        *sorted([*KEY, *measures]), "source"
    )


def load_with_fallback(load_log_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return each station's series from the load log, or from the export if the log lacks it."""
    fallback_df = join_lookup(
        export_df, load_log_df.select(STATION).distinct(), [STATION], "left_anti"
    )
    return merge_export(fallback_df, load_log_df)
