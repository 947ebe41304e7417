"""Hourly AQI forecasts (outlooks). Each outlook is one row, with its steps in ``aqi_values``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    explode,
    inline,
    lit,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from airshed.functions import aqi, arrays
from airshed.functions.clock import add_hours, timestamp_ntz_literal
from airshed.functions.numbers import clip, finite_or_null
from airshed.schema import STATION, TIME

OUTLOOK_HOURS = 72
HORIZONS = (6, 12, 24, 48, 72)

# Total baseline increase in AQI points from the first step to the last, clipped to AQI_RANGE.
BASELINE_DRIFT = 5
AQI_RANGE = (0.0, 500.0)

# An outlook with more unhealthy hours than this threshold triggers a warning alert.
WARNING_HOURS = 12


def baseline_values(estimate: Column, hours: int = OUTLOOK_HOURS) -> Column:
    """Build the baseline forecast array: the current estimate plus a small linear upward drift."""
    if hours < 1:
        raise ValueError("an outlook has at least one step")
    steps = sequence(lit(0), lit(hours - 1))
    return transform(
        steps,
        lambda step: clip(
            estimate + BASELINE_DRIFT * step / max(hours - 1, 1), *AQI_RANGE
        ),
    )


def baseline_outlooks(
    scored_df: DataFrame,
    sources: Sequence[str],
    as_of: datetime,
    hours: int = OUTLOOK_HOURS,
) -> DataFrame:
    """Build one baseline outlook per scored row and source with a non-null ``<source>_aqi``."""
    stack_args = ", ".join(f"'{source}', {source}_aqi" for source in sources)
    return (
        scored_df.selectExpr(
            STATION, TIME, f"stack({len(sources)}, {stack_args}) as (model_type, base)"
        )
        .filter("base is not null")
        .select(
            STATION,
            "model_type",
            col(TIME).alias("base_datetime"),
            timestamp_ntz_literal(as_of).alias("issued_at"),
            baseline_values(col("base"), hours).alias("aqi_values"),
        )
    )


def explode_outlook_steps(outlooks_df: DataFrame) -> DataFrame:
    """Explode outlooks into one row per step, with its timestamp, ``aqi`` and category."""
    passthrough_cols = [name for name in outlooks_df.columns if name != "aqi_values"]
    aqi_value = finite_or_null(col("aqi"))
    return outlooks_df.select(
        *passthrough_cols, posexplode("aqi_values").alias("step", "aqi")
    ).withColumns(
        {
            TIME: add_hours(col("issued_at"), col("step")),
            "aqi": aqi_value,
            "category": aqi.category(aqi_value),
        }
    )


def label_steps(steps_df: DataFrame) -> DataFrame:
    """Add each step's color, strict category, hazard flag and advisory."""
    aqi_value = col("aqi")
    return steps_df.withColumns(
        {
            "color": aqi.color(aqi_value),
            "strict_category": aqi.strict_category(aqi_value),
            "is_hazardous": aqi.is_hazardous(aqi_value),
            "advisory": aqi.advisory(aqi_value),
        }
    )


def summarize(outlooks_df: DataFrame) -> DataFrame:
    """Add each outlook's mean, min and max AQI, exceedance counts, alerts and 24/48/72-hour means.

    Statistics use only finite values; ``hours`` is the number of such values.
    """
    values = col("aqi_values")
    finite_values = col("_known")
    stat_cols = {
        "forecast_hours": arrays.length(values),
        "hours": arrays.length(finite_values),
        "mean_aqi": arrays.mean(finite_values),
        "min_aqi": array_min(finite_values),
        "max_aqi": array_max(finite_values),
        "hazardous_hours": arrays.count_above(finite_values, aqi.HAZARDOUS_ABOVE),
        "unhealthy_hours": arrays.count_above(finite_values, aqi.UNHEALTHY_ABOVE),
        "next_24h_mean": arrays.mean(_first_steps(24)),
        "next_48h_mean": arrays.mean(_first_steps(48)),
        "next_72h_mean": when(array_size(values) >= 72, arrays.mean(_first_steps(72))),
    }
    alert_cols = {
        "hazard_alert": col("hazardous_hours") > 0,
        "warning_alert": col("unhealthy_hours") > WARNING_HOURS,
    }
    cleaned_df = outlooks_df.withColumn("_known", arrays.filter_finite(values))
    return cleaned_df.withColumns(stat_cols).withColumns(alert_cols).drop("_known")


def build_alerts(summaries_df: DataFrame) -> DataFrame:
    """Return one row per outlook summary and triggered ``alert``, with its exceedance ``hours``."""

    def build_alert(name: str, hours_col: str) -> Column:
        details = struct(lit(name).alias("alert"), col(hours_col).alias("hours"))
        return when(col(f"{name}_alert"), details)

    alerts = array(
        build_alert("hazard", "hazardous_hours"),
        build_alert("warning", "unhealthy_hours"),
    )
    return summaries_df.drop("hours").select("*", inline(array_compact(alerts)))


def summarize_horizons(
    outlooks_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row per outlook and horizon it covers, with AQI statistics rounded to whole points.

    The category is derived from the unrounded mean.
    """
    horizon = col("horizon_hours")
    finite_values = col("_known")
    stat_cols = {
        "mean_aqi": rint("_mean"),
        "min_aqi": rint(array_min(finite_values)),
        "max_aqi": rint(array_max(finite_values)),
        "category": aqi.category(col("_mean")),
    }
    return (
        outlooks_df.withColumn("horizon_hours", explode(lit(list(horizons))))
        .filter(array_size("aqi_values") >= horizon)
        .withColumn("_known", _first_steps(horizon))
        .withColumn("_mean", arrays.mean(finite_values))
        .withColumns(stat_cols)
        .drop("_known", "_mean")
    )


def _first_steps(hours: int | Column) -> Column:
    return arrays.filter_finite(F.slice("aqi_values", 1, hours))
