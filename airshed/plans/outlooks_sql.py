"""DuckDB reference SQL for the queries in :mod:`airshed.plans.outlooks`."""

from airshed.plans.ingest_sql import DECODE_PROVIDER_FORECAST
from airshed.plans.inputs_sql import (
    CATEGORY_ACCURACY,
    FORECASTS,
    OUTLOOKS,
    R2,
    RMSE_AND_MAE,
    SERIES,
    aqi_category,
    count_above,
    finite_or_null,
    filter_finite,
    round_one_decimal,
    strict_aqi_category,
)

DAY_SUMMARY = f"""
    count(*)::int as hours, {round_one_decimal("min(aqi)")} as min_aqi,
    {round_one_decimal("max(aqi)")} as max_aqi, {round_one_decimal("avg(aqi)")} as mean_aqi,
    {aqi_category("mean_aqi")} as category"""

PERIOD_ADVISORY = """case when max_aqi > 150 then 'high' when mean_aqi > 100 then 'elevated'
    when hours > 0 then 'good' end"""

_OUTLOOK_STEPS = f"""
select * replace (step::int as step, {finite_or_null("aqi")} as aqi), issued_at + to_hours(step) as datetime
from (
    select * exclude (aqi_values), unnest(aqi_values) as aqi,
        generate_subscripts(aqi_values, 1) - 1 as step
    from ({OUTLOOKS}))"""

_PREDICTIONS = f"""
select model_type as source, outlook_id as source_id, station_id, step, datetime, aqi
from ({_OUTLOOK_STEPS})
union all
select 'provider', forecast_id, station_id, hour_position, datetime, provider_aqi
from ({DECODE_PROVIDER_FORECAST})"""

OUTLOOK_CATEGORIES = f"""
select outlook_id, step, station_id, datetime, aqi, {aqi_category("aqi")} as category,
    case category when 'good' then '#00E400' when 'moderate' then '#FFFF00'
        when 'unhealthy_sensitive' then '#FF7E00' when 'unhealthy' then '#FF0000'
        when 'very_unhealthy' then '#8F3F97' when 'hazardous' then '#7E0023' end as color,
    {strict_aqi_category("aqi")} as strict_category, coalesce(aqi > 150, false) as is_hazardous,
    case when aqi > 150 then 'alert' when aqi > 100 then 'caution' when aqi <= 100 then 'good' end
    as advisory
from ({_OUTLOOK_STEPS})"""

OUTLOOK_SUMMARY = f"""
select outlook_id, station_id, model_type, issued_at,
    coalesce(len(aqi_values), 0)::int as forecast_hours,
    list_avg({filter_finite("aqi_values")}) as mean_aqi,
    list_min({filter_finite("aqi_values")}) as min_aqi,
    list_max({filter_finite("aqi_values")}) as max_aqi,
    {count_above("aqi_values", 150)} as hazardous_hours,
    {count_above("aqi_values", 100)} as unhealthy_hours,
    list_avg({filter_finite("aqi_values[:24]")}) as next_24h_mean,
    list_avg({filter_finite("aqi_values[:48]")}) as next_48h_mean,
    case when forecast_hours >= 72 then list_avg({filter_finite("aqi_values[:72]")}) end
    as next_72h_mean
from ({OUTLOOKS})"""

OUTLOOK_ALERTS = f"""
select outlook_id, 'hazard' as alert, station_id, model_type, issued_at, hazardous_hours as hours
from ({OUTLOOK_SUMMARY}) where hazardous_hours > 0
union all
select outlook_id, 'warning', station_id, model_type, issued_at, unhealthy_hours
from ({OUTLOOK_SUMMARY}) where unhealthy_hours > 12"""

HORIZON_SUMMARY = f"""
select outlook_id, horizon_hours, station_id, model_type, round_even(avg(aqi), 0) as mean_aqi,
    round_even(min(aqi), 0) as min_aqi, round_even(max(aqi), 0) as max_aqi,
    {aqi_category("avg(aqi)")} as category
from (select *, unnest([6, 12, 24, 48, 72]) as horizon_hours from ({_OUTLOOK_STEPS}))
where step < horizon_hours group by all having count(*) = horizon_hours"""

PROVIDER_ADVISORY = f"""
select forecast_id, station_id, landed_at, count(provider_aqi)::int as hours,
    avg(provider_aqi) as mean_aqi, max(provider_aqi) as max_aqi, {PERIOD_ADVISORY} as advisory
from ({DECODE_PROVIDER_FORECAST}) group by forecast_id, station_id, landed_at"""

FORECAST_DAILY_SUMMARY = f"""
select source, source_id, datetime::date as forecast_date, station_id, {DAY_SUMMARY}
from ({_PREDICTIONS}) group by source, source_id, forecast_date, station_id"""

OUTLOOK_VS_PROVIDER = f"""
select outlook_id, o.station_id, model_type, issued_at, forecast_id,
    list_avg({filter_finite("aqi_values")}) as model_mean, provider_mean,
    model_mean - provider_mean as difference
from ({OUTLOOKS}) o asof left join (
    select station_id, landed_at, forecast_id,
        list_avg({filter_finite("hourly.us_aqi")}) as provider_mean
    from ({FORECASTS})
    qualify row_number() over (partition by station_id, landed_at order by forecast_id desc) = 1
) f on o.station_id = f.station_id and issued_at >= landed_at"""

FORECAST_VERIFICATION = f"""
select source, step // 24 as lead_day, count(*) as samples, {RMSE_AND_MAE}, {R2},
    {CATEGORY_ACCURACY}
from (
    select source, step, station_id, aqi as estimate,
        if(source = 'provider', datetime, date_trunc('hour', datetime)) as datetime
    from ({_PREDICTIONS}))
join ({SERIES}) using (station_id, datetime)
where estimate is not null and us_aqi is not null group by all"""
