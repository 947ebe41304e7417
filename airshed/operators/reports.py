"""Transformations that build the daily report and dashboard tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from airshed.functions import aqi
from airshed.functions.metrics import correlation
from airshed.functions.numbers import round_to_one_decimal
from airshed.operators.histories import Histories
from airshed.operators.ranking import get_latest_row
from airshed.schema import KEY, LABEL, STATION, TIME

HEADLINE_MEASURES = (
    "temperature",
    "humidity",
    "wind_speed",
    "wind_direction",
    "pressure_msl",
    "cloud_cover",
    "visibility",
    "uv_index",
)
TREND_MEASURES = ("temperature", "humidity", "wind_speed", "pressure_msl")
TREND_ROWS = 48

# Gauge scales: score column -> (measure, value at 0%, value at 100%, whether to cap at 100%).
_GAUGES = {
    "temperature_score": ("temperature", 0, 40, True),
    "wind_score": ("wind_speed", 0, 20, True),
    "pressure_score": ("pressure_msl", 980, 1040, False),
    "uv_score": ("uv_index", 0, 11, True),
    "aqi_score": (LABEL, 0, 300, True),
}

_NO2_WINDOW_ROWS = 24


def summarize_days(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    date_col: str,
    *extra_aggs: Column
) -> DataFrame:
    """Aggregate by group and calendar day: hour count, min, max and mean AQI, and category.

    The mean is rounded to one decimal, and the category is derived from the rounded mean.
    """
    daily_df = df.groupBy(*group_cols, col(TIME).cast("date").alias(date_col)).agg(
        count("*").alias("hours"),
        F.min(value_col).alias("min_aqi"),
        F.max(value_col).alias("max_aqi"),
        round_to_one_decimal(avg(value_col)).alias("mean_aqi"),
        *extra_aggs,
    )
    return daily_df.withColumn("category", aqi.category(col("mean_aqi")))


def summarize_predicted_days(
    hourly_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Apply :func:`summarize_days` to predictions in ``aqi``, rounding statistics to one decimal."""
    daily_df = summarize_days(hourly_df, group_cols, "aqi", "forecast_date")
    rounded_cols = {
        name: round_to_one_decimal(col(name)) for name in ("min_aqi", "max_aqi")
    }
    return daily_df.withColumns({"hours": col("hours").cast("int"), **rounded_cols})


def daily_report(histories: Histories) -> DataFrame:
    """Summarize each station by day, including unhealthy hours and the peak rolling NO2 mean."""

    def build_rolling_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            "no2_mean": avg("nitrogen_dioxide").over(
                window.rowsBetween(1 - _NO2_WINDOW_ROWS, 0)
            )
        }

    return summarize_days(
        histories.with_lookback(_NO2_WINDOW_ROWS - 1, build_rolling_cols).rows(),
        [STATION],
        LABEL,
        "report_date",
        count_if(col(LABEL) > aqi.UNHEALTHY_ABOVE).alias("unhealthy_hours"),
        F.max("no2_mean").alias("peak_no2_mean"),
    )


def conditions(df: DataFrame) -> DataFrame:
    """Return each station's latest headline measures and AQI, plus gauge scores in percent."""
    score_cols = {}
    for name, (measure, scale_min, scale_max, is_capped) in _GAUGES.items():
        score = (
            100 * (col(measure).cast("double") - scale_min) / (scale_max - scale_min)
        )
        score_cols[name] = (
            when(score > 100, 100.0).otherwise(score) if is_capped else score
        )
    return (
        get_latest_row(df)
        .select(*KEY, *HEADLINE_MEASURES, LABEL)
        .withColumns(score_cols)
    )


def correlate_with_index(
    series_df: DataFrame, measures: Sequence[str] = TREND_MEASURES
) -> DataFrame:
    """Compute the correlation with AQI and the non-null pair count per station and measure."""
    label = col(LABEL)
    measure_stats = [
        struct(
            lit(measure).alias("measure"),
            count_if(isnotnull(measure) & label.isNotNull()).alias("pairs"),
            correlation(col(measure), label).alias("correlation"),
        )
        for measure in measures
    ]
    station_stats_df = series_df.groupBy(STATION).agg(
        array(*measure_stats).alias("results")
    )
    return station_stats_df.select(STATION, inline("results"))


def attach_advice(df: DataFrame, advice_df: DataFrame) -> DataFrame:
    """Left join advice on ``category``. The lookup has at most six rows, so it is broadcast."""
    valid_advice_df = advice_df.filter(col("category").isin(*aqi.CATEGORIES))
    return df.join(broadcast(valid_advice_df), "category", "left")


def current_advice(series_df: DataFrame, advice_df: DataFrame) -> DataFrame:
    """Return one row per station and recommendation, based on the latest non-null AQI."""
    latest_df = get_latest_row(series_df.select(*KEY, LABEL).dropna(subset=LABEL))
    joined_df = attach_advice(
        latest_df.withColumn("category", aqi.category(col(LABEL))), advice_df
    )
    recommendations = posexplode_outer("recommendations").alias(
        "place", "recommendation"
    )
    return joined_df.select("*", recommendations).select(
        STATION,
        coalesce(col("place") + 1, lit(1)).alias("advice_no"),
        TIME,
        LABEL,
        "category",
        "title",
        "message",
        "color",
        "recommendation",
    )


def build_dashboard(
    stations_df: DataFrame,
    readings_df: DataFrame,
    scored_df: DataFrame,
    advice_df: DataFrame,
) -> DataFrame:
    """Return every station's latest AQI estimates, status, advice title and unimputed weather."""
    aqi_value = col("aqi")
    status_cols = {
        "category": aqi.category(aqi_value),
        "status_color": aqi.status_color(aqi_value),
        "advisory": aqi.advisory(aqi_value),
    }
    estimate_cols = [name for name in scored_df.columns if name.endswith("aqi")]
    joined_df = (
        stations_df.select(STATION, "station_name")
        .join(
            get_latest_row(readings_df).select(*KEY, *HEADLINE_MEASURES),
            STATION,
            "left",
        )
        .join(scored_df.select(STATION, *estimate_cols), STATION, "left")
    )
    return attach_advice(joined_df.withColumns(status_cols), advice_df).select(
        STATION,
        "station_name",
        TIME,
        *estimate_cols,
        *status_cols,
        "title",
        *HEADLINE_MEASURES,
    )
