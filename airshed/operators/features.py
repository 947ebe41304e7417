"""Model features: calendar fields, interactions, trailing-window statistics and flags."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, try_divide, when

from airshed.functions.numbers import finite_or_null, finite_or_null_sql
from airshed.operators.cleaning import leaky_columns
from airshed.operators.histories import Histories
from airshed.operators.trailing import (
    TrailingWindow,
    TrailingFeature,
    add_trailing_features,
    fill_gaps,
    get_latest_filled_rows,
)
from airshed.schema import KEY, TRACKED_MEASURES, quote_identifier

# Rolling window sizes and lag offsets, in rows.
ROLLING_ROWS = (3, 6, 12, 24)
LAG_ROWS = (1, 3, 6, 12, 24)


def _finite_expressions(**expressions: str) -> dict[str, str]:
    return {
        name: finite_or_null_sql(expression) for name, expression in expressions.items()
    }


def _flag_expressions(**conditions: str) -> dict[str, str]:
    """Build SQL expressions that return 1 if the condition is true and 0 if it is false or null."""
    return {name: f"if({condition}, 1, 0)" for name, condition in conditions.items()}


# Monday is day 0 and winter is season 0.
CALENDAR_FEATURES = {
    "hour": "hour(datetime)",
    "day_of_week": "weekday(datetime)",
    "month": "month(datetime)",
    "day_of_year": "dayofyear(datetime)",
    "season": "int(month(datetime) % 12 div 3)",
    "hour_sin": "sin(2 * pi() * hour(datetime) / 24)",
    "hour_cos": "cos(2 * pi() * hour(datetime) / 24)",
    "day_sin": "sin(2 * pi() * weekday(datetime) / 7)",
    "day_cos": "cos(2 * pi() * weekday(datetime) / 7)",
    "month_sin": "sin(2 * pi() * month(datetime) / 12)",
    "month_cos": "cos(2 * pi() * month(datetime) / 12)",
}

# Model inputs, not physical quantities: the wind chill applies Fahrenheit constants to Celsius.
_WIND_FACTOR = "pow(if(wind_speed < 0.1d, 0.1d, wind_speed), 0.16d)"
INTERACTIONS = _finite_expressions(
    temp_humidity="temperature * humidity",
    wind_pressure="wind_speed * pressure_msl",
    temp_wind="temperature * wind_speed",
    humidity_pressure="humidity * surface_pressure",
    cloud_wind="cloud_cover * wind_speed",
    temp_pressure="temperature * pressure_msl",
    heat_index="temperature + 0.5d * (humidity - 50d)",
    pressure_diff="pressure_msl - surface_pressure",
    wind_chill=(
        f"35.74d + 0.6215d * temperature - 35.75d * {_WIND_FACTOR}"
        f" + 0.4275d * temperature * {_WIND_FACTOR}"
    ),
    dew_point_spread="temperature - dew_point",
    temp_range="apparent_temperature - temperature",
    no2_co_ratio="try_divide(nitrogen_dioxide, carbon_monoxide + 1e-8)",
    temp_ozone="temperature * ozone",
    humidity_no2="humidity * nitrogen_dioxide",
    wind_so2="wind_speed * sulphur_dioxide",
    pressure_co="pressure_msl * carbon_monoxide",
)

# What counts as hot or windy depends on location, so those thresholds are per-station quartiles.
QUARTILE_MEASURES = {
    "_temperature_quartiles": "temperature",
    "_wind_quartiles": "wind_speed",
}
WEATHER_FLAGS = _flag_expressions(
    is_hot="temperature > _temperature_quartiles[1]",
    is_cold="temperature < _temperature_quartiles[0]",
    is_humid="humidity > 70",
    is_dry="humidity < 30",
    is_windy="wind_speed > _wind_quartiles[1]",
    is_calm="wind_speed < _wind_quartiles[0]",
    is_rainy="precipitation > 0",
    is_cloudy="cloud_cover > 75",
    is_clear="cloud_cover < 25",
)

# Time-of-day and weekend flags. Hour ranges are inclusive, and hour 6 is both night and morning.
TIME_FLAGS = _flag_expressions(
    is_rush_hour="hour(datetime) in (7, 8, 9, 17, 18, 19)",
    is_weekend="weekday(datetime) >= 5",
    is_night="hour(datetime) >= 22 or hour(datetime) <= 6",
    is_morning="hour(datetime) between 6 and 11",
    is_afternoon="hour(datetime) between 12 and 17",
    is_evening="hour(datetime) between 18 and 21",
)

_POST_WINDOW_EXPRESSIONS = CALENDAR_FEATURES | WEATHER_FLAGS | TIME_FLAGS

ROLLING_FEATURES = tuple(
    TrailingFeature(f"{measure}_{kind}_{num_rows}h", measure, statistic, num_rows)
    for num_rows in ROLLING_ROWS
    for measure in TRACKED_MEASURES
    for kind, statistic in (
        ("roll", TrailingWindow.mean),
        ("std", TrailingWindow.deviation),
    )
)
LAG_FEATURES = tuple(
    TrailingFeature(f"{measure}_lag_{offset}h", measure, TrailingWindow.lag, offset)
    for offset in LAG_ROWS
    for measure in TRACKED_MEASURES
)
CHANGE_FEATURES = tuple(
    TrailingFeature(f"{measure}_{kind}_{offset}h", measure, statistic, offset)
    for measure in TRACKED_MEASURES
    for kind, statistic, offset in (
        ("change", TrailingWindow.change, 1),
        ("change", TrailingWindow.change, 3),
        ("pct_change", TrailingWindow.relative_change, 1),
    )
)
TRAILING_FEATURES = {
    feature.name: feature
    for feature in (*ROLLING_FEATURES, *LAG_FEATURES, *CHANGE_FEATURES)
}

# High-cardinality features: products, ratios and rolling statistics.
VARIED_FEATURES = (
    *INTERACTIONS,
    *(
        name
        for name, feature in TRAILING_FEATURES.items()
        if feature.statistic not in (TrailingWindow.lag, TrailingWindow.change)
    ),
)


def calendar_features(df: DataFrame) -> DataFrame:
    """Return the key columns with calendar fields, cyclical encodings and time-of-day flags."""
    return df.selectExpr(*KEY, *_alias_expressions(CALENDAR_FEATURES | TIME_FLAGS))


def interaction_features(df: DataFrame) -> DataFrame:
    """Return the key columns with row-wise products, comfort indices and ratios of the measures."""
    return df.selectExpr(*KEY, *_alias_expressions(INTERACTIONS))


def weather_flags(histories: Histories) -> DataFrame:
    """Return the key columns with flags for unusual weather."""
    return _with_row_features(histories, WEATHER_FLAGS).rows()


def lag_features(histories: Histories) -> DataFrame:
    """Return the key columns with lagged values of the tracked measures."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            lag.name: F.lag(lag.measure, lag.rows).over(window).cast("double")
            for lag in LAG_FEATURES
        }

    lagged = histories.with_lookback(max(LAG_ROWS), build_lag_columns)
    return lagged.select(*(lag.name for lag in LAG_FEATURES)).rows()


def change_features(histories: Histories) -> DataFrame:
    """Return the key columns with absolute and relative changes of the tracked measures.

    For relative changes, nulls are forward-filled and a change from zero is reported as 0.
    """

    def build_change_column(feature: TrailingFeature, window: WindowSpec) -> Column:
        value = col(feature.measure).cast("double")
        if feature.statistic is TrailingWindow.change:
            return value - F.lag(value, feature.rows).over(window)
        previous = last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        relative_change = try_divide(coalesce(value, previous), previous) - 1
        return when((previous == 0) & (value != 0), 0.0).otherwise(relative_change)

    with_changes = histories.with_lookback(
        max(feature.rows for feature in CHANGE_FEATURES),
        lambda window: {
            feature.name: build_change_column(feature, window)
            for feature in CHANGE_FEATURES
        },
        remembered=TRACKED_MEASURES,
    )
    return with_changes.rows().select(
        *KEY, *(finite_or_null(col(c.name)).alias(c.name) for c in CHANGE_FEATURES)
    )


def engineered_columns(raw_columns: Sequence[str]) -> list[str]:
    """Return the ordered output columns of feature engineering for the given raw columns.

    Order matters: when two features are highly correlated, feature selection keeps the first.
    """
    excluded = {*KEY, *leaky_columns(raw_columns)}
    measures = [name for name in raw_columns if name not in excluded]
    trailing_names = [
        name
        for name, feature in TRAILING_FEATURES.items()
        if feature.measure in measures
    ]
    return [
        *KEY,
        *measures,
        *CALENDAR_FEATURES,
        *INTERACTIONS,
        *trailing_names,
        *WEATHER_FLAGS,
        *TIME_FLAGS,
    ]


def engineer_features(
    histories: Histories, only: Collection[str] | None = None, latest_only: bool = False
) -> DataFrame:
    """Compute all features, then fill the nulls in every column within each station.

    Args:
        histories: A series without NaN or infinite values.
        only: Compute only these columns in addition to the key. Unknown names are ignored.
        latest_only: Return only each station's latest row, still computed from the full history.
    """
    columns = engineered_columns(histories.columns)[len(KEY) :]
    selected = [name for name in columns if only is None or name in only]
    prepared, trailing_features = _prepare_feature_inputs(histories, selected)
    if latest_only:
        filled_df = get_latest_filled_rows(prepared, 1, trailing_features)
    else:
        filled_df = fill_gaps(prepared, trailing_features, [*KEY, *selected]).rows()
    return filled_df.selectExpr(*KEY, *map(quote_identifier, selected))


def unfilled_features(histories: Histories, names: Sequence[str]) -> DataFrame:
    """Return the named features and columns without filling nulls.

    If ``histories`` holds only the tail of a series, it must already include the columns
    returned by :func:`required_quartiles`.
    """
    return add_trailing_features(*_prepare_feature_inputs(histories, names)).rows()


def required_quartiles(names: Collection[str]) -> dict[str, str]:
    """Map each quartile column (Q1 and Q3) required by the named features to its measure."""
    flag_sql = " ".join(WEATHER_FLAGS.get(name, "") for name in names)
    return {
        name: measure for name, measure in QUARTILE_MEASURES.items() if name in flag_sql
    }


def _prepare_feature_inputs(
    histories: Histories, names: Sequence[str]
) -> tuple[Histories, list[TrailingFeature]]:
    """Return the row-wise columns and source measures for ``names``, and the trailing features."""
    inputs = dict.fromkeys(
        TRAILING_FEATURES[name].measure if name in TRAILING_FEATURES else name
        for name in names
    )
    trailing_features = [
        TRAILING_FEATURES[name] for name in names if name in TRAILING_FEATURES
    ]
    return _with_row_features(histories, inputs), trailing_features


def _with_row_features(histories: Histories, names: Collection[str]) -> Histories:
    """Select the key columns and the named measures and row-wise features.

    Interactions are projected before the quartile window and the rest after it. A single projection
    would generate a method too large for the JVM to JIT-compile, which runs several times slower.
    """
    pre_window_exprs = _alias_expressions(
        {name: INTERACTIONS[name] for name in names if name in INTERACTIONS}
    )
    histories = histories.transform(lambda df: df.selectExpr("*", *pre_window_exprs))
    post_window_exprs = _alias_expressions(
        {
            name: _POST_WINDOW_EXPRESSIONS.get(name, quote_identifier(name))
            for name in names
        }
    )
    missing_quartiles = {
        name: measure
        for name, measure in required_quartiles(names).items()
        if name not in histories.columns
    }
    return (
        histories.with_quantiles(missing_quartiles, [0.25, 0.75])
        if missing_quartiles
        else histories
    ).select(*post_window_exprs)


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} as {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]
