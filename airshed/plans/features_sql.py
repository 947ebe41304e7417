"""DuckDB reference SQL for the queries in :mod:`airshed.plans.features`."""

from airshed.plans.inputs_sql import (
    STATION_WINDOW,
    SERIES,
    expand_template,
    finite_or_null,
)
from airshed.schema import MEASURES, TRACKED_MEASURES

_CALENDAR = """
    hour(datetime)::int as hour, (isodow(datetime) - 1)::int as day_of_week,
    month(datetime)::int as month, dayofyear(datetime)::int as day_of_year,
    case when month in (12, 1, 2) then 0 when month <= 5 then 1 when month <= 8 then 2 else 3 end
    as season,
    sin(2 * pi() * hour / 24) as hour_sin, cos(2 * pi() * hour / 24) as hour_cos,
    sin(2 * pi() * day_of_week / 7) as day_sin, cos(2 * pi() * day_of_week / 7) as day_cos,
    sin(2 * pi() * month / 12) as month_sin, cos(2 * pi() * month / 12) as month_cos"""

_TIME_FLAGS = """
    (hour between 7 and 9 or hour between 17 and 19)::int as is_rush_hour,
    (day_of_week >= 5)::int as is_weekend, (hour >= 22 or hour <= 6)::int as is_night,
    (hour between 6 and 11)::int as is_morning, (hour between 12 and 17)::int as is_afternoon,
    (hour between 18 and 21)::int as is_evening"""

_INTERACTIONS = f"""
    temperature * humidity as temp_humidity, wind_speed * pressure_msl as wind_pressure,
    temperature * wind_speed as temp_wind, humidity * surface_pressure as humidity_pressure,
    cloud_cover * wind_speed as cloud_wind, temperature * pressure_msl as temp_pressure,
    temperature + (humidity - 50) / 2 as heat_index,
    pressure_msl - surface_pressure as pressure_diff,
    case when wind_speed is not null then 35.74 + 0.6215 * temperature
        + (0.4275 * temperature - 35.75) * greatest(wind_speed, 0.1) ** 0.16 end as wind_chill,
    temperature - dew_point as dew_point_spread, apparent_temperature - temperature as temp_range,
    {finite_or_null("nitrogen_dioxide / nullif(carbon_monoxide + 1e-8, 0)")} as no2_co_ratio,
    temperature * ozone as temp_ozone, humidity * nitrogen_dioxide as humidity_no2,
    wind_speed * sulphur_dioxide as wind_so2, pressure_msl * carbon_monoxide as pressure_co"""

_STATION_WINDOW = "over (partition by station_id)"
_WEATHER_FLAGS = f"""
    if(temperature > quantile_cont(temperature, 0.75) {_STATION_WINDOW} + 1e-9, 1, 0) as is_hot,
    if(temperature < quantile_cont(temperature, 0.25) {_STATION_WINDOW} - 1e-9, 1, 0) as is_cold,
    if(humidity > 70, 1, 0) as is_humid, if(humidity < 30, 1, 0) as is_dry,
    if(wind_speed > quantile_cont(wind_speed, 0.75) {_STATION_WINDOW} + 1e-9, 1, 0) as is_windy,
    if(wind_speed < quantile_cont(wind_speed, 0.25) {_STATION_WINDOW} - 1e-9, 1, 0) as is_calm,
    if(precipitation > 0, 1, 0) as is_rainy,
    if(cloud_cover > 75, 1, 0) as is_cloudy, if(cloud_cover < 25, 1, 0) as is_clear"""

_ROLLING = ", ".join(
    expand_template(
        f"""avg(@) over ({STATION_WINDOW} rows {window_size - 1} preceding) as @_roll_{window_size}h,
        stddev_samp(@) over ({STATION_WINDOW} rows {window_size - 1} preceding) as @_std_{window_size}h""",
        TRACKED_MEASURES,
    )
    for window_size in (3, 6, 12, 24)
)

_LAGS = ", ".join(
    expand_template(
        f"lag(@::double, {offset}) over ({STATION_WINDOW}) as @_lag_{offset}h",
        TRACKED_MEASURES,
    )
    for offset in (1, 3, 6, 12, 24)
)

_PREVIOUS_NON_NULL = f"lag(@ ignore nulls) over ({STATION_WINDOW})"
_CHANGES = expand_template(
    f"""@::double - lag(@, 1) over ({STATION_WINDOW}) as @_change_1h,
    @::double - lag(@, 3) over ({STATION_WINDOW}) as @_change_3h,
    case when {_PREVIOUS_NON_NULL} <> 0 then coalesce(@, {_PREVIOUS_NON_NULL}) / {_PREVIOUS_NON_NULL} - 1
        when {_PREVIOUS_NON_NULL} = 0 and @ <> 0 then 0 end as @_pct_change_1h""",
    TRACKED_MEASURES,
)

_GAP_FILL_EXPR = f"""coalesce(
    @, lag(@ ignore nulls) over ({STATION_WINDOW}), lead(@ ignore nulls) over ({STATION_WINDOW}))"""

_FILLED_TRACKED = f"""
select station_id, datetime, us_aqi, {expand_template(f"{_GAP_FILL_EXPR}::double as @", TRACKED_MEASURES)}
from ({SERIES})"""


def engineered(series_sql: str) -> str:
    """Build a query that adds all features to ``series_sql`` and fills gaps in the result."""
    return rf"""
    select {expand_template(_GAP_FILL_EXPR, ["columns(*)"])} as "\0"
    from (
        select *, {_CALENDAR}, {_INTERACTIONS}, {_ROLLING}, {_LAGS}, {_CHANGES}, {_WEATHER_FLAGS},
            {_TIME_FLAGS}
        from ({series_sql}))"""


CALENDAR_FEATURES = (
    f"select station_id, datetime, {_CALENDAR}, {_TIME_FLAGS} from ({SERIES})"
)

INTERACTION_FEATURES = f"select station_id, datetime, {_INTERACTIONS} from ({SERIES})"

WEATHER_FLAGS = f"select station_id, datetime, {_WEATHER_FLAGS} from ({SERIES})"

ROLLING_FEATURES = f"select station_id, datetime, {_ROLLING} from ({SERIES})"

LAG_FEATURES = f"select station_id, datetime, {_LAGS} from ({SERIES})"

CHANGE_FEATURES = f"select station_id, datetime, {_CHANGES} from ({SERIES})"

GAP_FILL = f"""
select station_id, datetime, {expand_template(f"{_GAP_FILL_EXPR} as @", MEASURES)},
    {expand_template(f"(s.@ is null and count(s.@) {_STATION_WINDOW} > 0)::int", MEASURES, " + ")} as filled_cells
from ({SERIES}) s"""

MEDIAN_IMPUTATION = f"""
select station_id, datetime,
    {expand_template(f"coalesce(@, median(@) {_STATION_WINDOW}, median(@) over ()) as @", MEASURES)}
from ({SERIES})"""

ENGINEERED_STAGE = engineered(SERIES)

TRAINING_SEQUENCES = f"""
select station_id, datetime, lag(datetime, 24) over ({STATION_WINDOW}) as first_datetime,
    list([{expand_template("@", TRACKED_MEASURES)}])
        over ({STATION_WINDOW} rows between 24 preceding and 1 preceding) as history,
    us_aqi
from ({_FILLED_TRACKED})
qualify first_datetime is not null and us_aqi is not null"""

LATEST_SEQUENCE = f"""
select station_id, slot::int as slot, datetime,
    {expand_template("if(datetime is null, 0, @) as @", TRACKED_MEASURES)}
from (select distinct station_id, unnest(range(24)) as slot from observations)
left join (
    select *, 24 - row_number() over ({STATION_WINDOW} desc) as slot from ({_FILLED_TRACKED})
) using (station_id, slot)"""
