"""Resample each station to a regular hourly grid and compute time-based rolling statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, desc, expr, stddev_samp, struct

from airshed.functions.clock import add_hours, wall_clock_seconds, start_of_hour
from airshed.operators.histories import Histories
from airshed.operators.trailing import add_hour_statistics
from airshed.schema import KEY, LOAD_ORDER, MEASURES, STATION, TIME, TRACKED_MEASURES

FRAME_HOURS = (24,)

# Linear interpolation is meaningless for a categorical code or an angle.
FORWARD_FILLED_MEASURES = ("weather_code", "wind_direction")


def resample_hourly(
    df: DataFrame, frame_hours: Sequence[int] = FRAME_HOURS
) -> DataFrame:
    """Resample a series or load log to one row per hour, from each station's first to its last.

    Each hour takes the readings of its latest row, and ``is_observed`` marks hours that have one.
    Missing measures are linearly interpolated across gaps of any length, and stay null before the
    first reading and after the last. ``FORWARD_FILLED_MEASURES`` are forward-filled instead. Rolling
    statistics use only observed values. Non-skewed stations need only one shuffle in total.
    """
    hourly = _with_nearest_readings(_latest_hourly_readings(df)).transform(
        _fill_missing_hours
    )
    observed_cols = {measure: f"_read_{measure}" for measure in TRACKED_MEASURES}
    with_rolling = add_rolling_hour_features(
        hourly, frame_hours, observed_cols, vectorized=False
    )
    rolling_cols = [name for name in with_rolling.columns if name not in hourly.columns]
    return with_rolling.rows().select(*KEY, "is_observed", *MEASURES, *rolling_cols)


def add_rolling_hour_features(
    histories: Histories,
    frame_hours: Sequence[int],
    measures: Mapping[str, str],
    vectorized: bool = True,
) -> Histories:
    """Add ``<name>_roll_<n>h`` and ``<name>_std_<n>h`` for each named column and frame length.

    These are the mean and sample standard deviation over the last n hours. Unlike a frame of n
    rows, a time-based frame does not stretch further back when there is an outage.

    Args:
        vectorized: Compute all frames in one pass over arrays. If False, use Spark windows,
            which give the same values and cost more per frame, but keep the rows in the JVM.

    Raises:
        ValueError: If ``frame_hours`` is empty or contains a length of less than one hour.
    """
    if min(frame_hours, default=0) < 1:
        raise ValueError("a frame covers at least one hour")
    if vectorized:
        frames = {
            (f"{name}_roll_{hours}h", f"{name}_std_{hours}h"): (column, hours)
            for hours in frame_hours
            for name, column in measures.items()
        }
        return add_hour_statistics(histories, frames)

    def build_rolling_columns(hours: int, frame: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{kind}_{hours}h": statistic(column).over(frame)
            for name, column in measures.items()
            for kind, statistic in (("roll", avg), ("std", stddev_samp))
        }

    return histories.with_hour_frames(frame_hours, build_rolling_columns)


def _latest_hourly_readings(df: DataFrame) -> Histories:
    hour = start_of_hour(col(TIME))
    recency = struct(*(name for name in (TIME, LOAD_ORDER) if name in df.columns))
    hourly_df = df.select(
        STATION,
        hour.alias(TIME),
        (wall_clock_seconds(hour) / 3600).cast("int").alias("_hour"),
        recency.alias("_recency"),
        *(col(measure).cast("double") for measure in MEASURES),
    )
    return Histories.of(hourly_df, prefer=[desc("_recency")]).select("_hour", *MEASURES)


def _reading_struct_sql(measure: str) -> str:
    return f"if({measure} is null, null, struct(_hour as hour, {measure} as value))"


def _with_nearest_readings(hourly: Histories) -> Histories:
    """Add the previous and next readings before upsampling, since all hours in a gap share them."""
    previous_exprs = {f"_last_{name}": _reading_struct_sql(name) for name in MEASURES}
    next_exprs = {
        f"_next_{name}": _reading_struct_sql(name)
        for name in MEASURES
        if name not in FORWARD_FILLED_MEASURES
    }
    return hourly.with_nearest(previous_exprs, {"_next_hour": "_hour"} | next_exprs)


def _fill_missing_hours(observed: DataFrame) -> DataFrame:
    """Explode each observed hour into one row per hour until the next, and fill missing measures."""

    def build_fill_sql(measure: str) -> str:
        previous = f"coalesce({_reading_struct_sql(measure)}, _last_{measure})"
        following = f"_next_{measure}"
        if measure in FORWARD_FILLED_MEASURES:
            return f"{previous}.value"
        weight = (
            f"(_hour + _step - {previous}.hour) / ({following}.hour - {previous}.hour)"
        )
        interpolated = (
            f"{previous}.value + ({following}.value - {previous}.value) * {weight}"
        )
        return f"coalesce(if(_step = 0, {measure}, null), {interpolated})"

    expressions = {
        f"_read_{name}": f"if(_step = 0, {name}, null)" for name in TRACKED_MEASURES
    }
    expressions |= {name: build_fill_sql(name) for name in MEASURES} | {
        "is_observed": "_step = 0"
    }
    hour_offsets = expr("explode(sequence(0, coalesce(_next_hour - _hour - 1, 0)))")
    return observed.withColumn("_step", hour_offsets).withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
        | {TIME: add_hours(col(TIME), col("_step"))}
    )
