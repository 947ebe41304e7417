"""DuckDB reference SQL for the queries in :mod:`airshed.plans.reports`."""

from airshed.plans.inputs_sql import (
    STATION_WINDOW,
    SERIES,
    aqi_category,
    expand_template,
    round_one_decimal,
)

_IS_LATEST = f"row_number() over ({STATION_WINDOW} desc) = 1"


def _cap_at_100(expr: str) -> str:
    return f"if({expr} > 100, 100, {expr})"


def notifications_sql(readings_sql: str) -> str:
    """Build a query for the readings that trigger a notification.

    Each row includes its AQI category and that of the station's previous notification.
    """
    return f"""
    select * exclude (peak), lag(category) over ({STATION_WINDOW}) as previous_category
    from (
        select *, {aqi_category("us_aqi")} as category,
            max(us_aqi) over ({STATION_WINDOW} rows between unbounded preceding and 1 preceding) as peak
        from ({readings_sql}))
    where us_aqi > 300
        or us_aqi > greatest(peak, 100) and category is distinct from {aqi_category("peak")}"""


DAILY_AIR_REPORT = f"""
select station_id, datetime::date as report_date, count(*) as hours,
    count(*) filter (us_aqi > 100) as unhealthy_hours, min(us_aqi) as min_aqi,
    max(us_aqi) as max_aqi, {round_one_decimal("avg(us_aqi::double)")} as mean_aqi,
    {aqi_category("mean_aqi")} as category, max(no2_mean) as peak_no2_mean
from (
    select *, avg(nitrogen_dioxide) over ({STATION_WINDOW} rows 23 preceding) as no2_mean from ({SERIES}))
group by station_id, report_date"""

CURRENT_CONDITIONS = f"""
select station_id, datetime, temperature, humidity, wind_speed, wind_direction, pressure_msl,
    cloud_cover, visibility, uv_index, us_aqi,
    {_cap_at_100("100 * temperature / 40")} as temperature_score,
    {_cap_at_100("100 * wind_speed / 20")} as wind_score,
    100 * (pressure_msl - 980) / 60 as pressure_score,
    {_cap_at_100("100 * uv_index / 11")} as uv_score,
    {_cap_at_100("100 * us_aqi / 300")} as aqi_score
from ({SERIES}) qualify {_IS_LATEST}"""

RECENT_TREND = f"""
select station_id, datetime, row_number() over ({STATION_WINDOW} desc)::int as recency, us_aqi,
    temperature, humidity, wind_speed, pressure_msl
from ({SERIES}) qualify recency <= 48"""

WEATHER_VS_AQI = expand_template(
    f"""
    select station_id, '@' as measure, count(@ + us_aqi) as pairs,
        case when count(distinct @) filter (us_aqi is not null) > 1
            and count(distinct us_aqi) filter (@ is not null) > 1 then corr(@, us_aqi) end
        as correlation
    from ({SERIES}) group by all""",
    ("temperature", "humidity", "wind_speed", "pressure_msl"),
    " union all ",
)

CURRENT_HEALTH_ADVICE = f"""
select station_id, advice_no::int as advice_no, datetime, us_aqi, category, title, message, color,
    recommendations[advice_no] as recommendation
from (
    select *, unnest(generate_series(1, greatest(len(recommendations), 1))) as advice_no
    from (
        select *, {aqi_category("us_aqi")} as category
        from ({SERIES}) where us_aqi is not null qualify {_IS_LATEST})
    left join health_advice using (category))"""

ALERT_NOTIFICATIONS = notifications_sql(
    f"select station_id, datetime, us_aqi from ({SERIES})"
)
