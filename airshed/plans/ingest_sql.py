"""DuckDB reference SQL for the queries in :mod:`airshed.plans.ingest`."""

from airshed.plans.inputs_sql import (
    AIR_HOURS,
    VALIDATED_AIR,
    FORECASTS,
    KEY_PARTITION,
    NOW,
    SERIES,
    TODAY,
    WATERMARKS,
    WEATHER_HOURS,
    VALIDATED_WEATHER,
    expand_template,
    finite_or_null,
    cast_measures,
)
from airshed.plans.storage_sql import EXPORTED_HISTORY
from airshed.schema import GASES, MEASURES

IS_FIRST_FETCH = f"row_number() over ({KEY_PARTITION} order by fetch_id, weather_position, air_position) = 1"
IS_LAST_FETCH = f"""
    row_number() over ({KEY_PARTITION} order by fetch_id desc, weather_position desc, air_position desc) = 1
"""

PAYLOAD_VALIDATION = f"""
select feed, fetch_id, station_id, deliveries, verdict,
    case when verdict = 'ok' then hours end as hours,
    count(*) filter (verdict = 'ok') over (partition by fetch_id, station_id) = 2 as paired
from (
    select 'weather' as feed, * from ({VALIDATED_WEATHER})
    union all select 'air', * from ({VALIDATED_AIR}))"""

DECODE_WEATHER = f"select * exclude (fetch_kind) from ({WEATHER_HOURS})"

DECODE_AIR_QUALITY = f"select * exclude (fetch_kind) from ({AIR_HOURS})"

DECODE_PROVIDER_FORECAST = f"""
select forecast_id, i::int as hour_position, station_id, landed_at,
    strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') as datetime,
    {finite_or_null("hourly.us_aqi[i + 1]")} as provider_aqi,
    {expand_template(f"{finite_or_null('hourly.@[i + 1]')} as @", GASES)}
from (select *, unnest(range(len(hourly.time))) as i from ({FORECASTS}))"""

COMBINE_FEEDS = f"""
select fetch_id, w.hour_position as weather_position, a.hour_position as air_position,
    w.fetch_kind, station_id, datetime,
    {expand_template("coalesce(@, median(@) over (partition by fetch_id), 0) as @", MEASURES)}
from (select * replace (coalesce(visibility, 10000) as visibility) from ({WEATHER_HOURS})) w
join ({AIR_HOURS}) a using (fetch_id, station_id, datetime)"""

BACKFILL_RANGES = f"""
select station_id, (n + 1)::int as range_no, if(n < 12, 'archive', 'recent') as range_kind,
    if(n < 12, {TODAY} - 365 + 31 * n, {TODAY} - 2) as start_date,
    if(n < 12, least(start_date + 30, {TODAY} - 3), {TODAY} - 1) as end_date,
    latitude, longitude, time_zone
from (select *, unnest(range(13))::int as n from stations)"""

BACKFILL_COVERAGE = f"""
select station_id, range_no, start_date, end_date, count(*)::int as expected_hours,
    count(is_stored)::int as stored_hours, expected_hours - stored_hours as missing_hours,
    min(hour) filter (is_stored is null) as first_missing
from (
    select *,
        unnest(range(start_date::timestamp, (end_date + 1)::timestamp, interval 1 hour)) as hour
    from ({BACKFILL_RANGES}))
left join (
    select distinct station_id, date_trunc('hour', datetime) as hour, true as is_stored
    from observations) using (station_id, hour)
group by station_id, range_no, start_date, end_date"""

INCREMENTAL_RANGES = f"""
select station_id, latest, if(since < until, 'incremental', 'latest') as range_kind,
    if(since < until, since, {NOW} - interval 24 hour)::date as start_date,
    if(since < until, until, {NOW} - interval 2 hour)::date as end_date
from (
    select *, latest + interval 1 hour as since,
        least({NOW} - interval 3 hour, since + interval 30 day) as until
    from ({WATERMARKS}) where latest <= {NOW} - interval 30 minute)"""

NEWER_THAN_WATERMARK = f"""
select station_id, datetime, latest as stored_latest, fetch_id, {expand_template("@", MEASURES)}
from ({COMBINE_FEEDS}) left join ({WATERMARKS}) using (station_id)
where datetime >= {NOW} - interval 24 hour and datetime::date <= ({NOW} - interval 2 hour)::date
    and (latest is null or datetime > latest)
qualify {IS_LAST_FETCH}"""

MERGE_AUDIT = f"""
select station_id, count(*) filter (is_stored) as stored_rows,
    count(*) filter (not is_stored) as incoming_rows, count(*) as rows_before,
    count(distinct datetime) as rows_after, rows_before - rows_after as duplicates_removed,
    rows_after - stored_rows as net_new_rows
from (
    select distinct station_id, datetime, true as is_stored from observations
    union all
    select station_id, datetime, false from ({COMBINE_FEEDS}) where fetch_kind = 'incremental')
group by station_id"""

HISTORICAL_BACKFILL = f"""
select station_id, datetime, {cast_measures()}
from ({COMBINE_FEEDS})
where fetch_kind = 'backfill' and datetime::date between {TODAY} - 365 and {TODAY} - 1
qualify {IS_FIRST_FETCH}"""


def _hourly_ingest_sql(stored_sql: str, origin: str) -> str:
    return f"""
    with stored as ({stored_sql}),
    fetched as (
        from ({COMBINE_FEEDS})
        left join (select station_id, max(datetime) as latest from stored group by all)
        using (station_id)),
    bootstrap as (
        from fetched
        where latest is null and fetch_kind = 'backfill'
            and datetime::date between {TODAY} - 365 and {TODAY} - 3
        qualify {IS_FIRST_FETCH}),
    increments as (
        from fetched where latest <= {NOW} - interval 30 minute and fetch_kind = 'incremental'
        qualify {IS_LAST_FETCH})
    select station_id, datetime, {cast_measures()}, coalesce(fetch_kind, '{origin}') as origin
    from (from bootstrap union all by name from increments union all by name from stored)
    qualify row_number() over ({KEY_PARTITION} order by fetch_kind is null) = 1"""


HOURLY_INGEST = _hourly_ingest_sql(SERIES, "stored")

RECOVERED_STAGE = _hourly_ingest_sql(EXPORTED_HISTORY, "snapshot")
