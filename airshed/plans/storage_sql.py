"""DuckDB SQL equivalents of the queries in :mod:`airshed.plans.storage`."""

from airshed.plans.inputs_sql import (
    STATION_WINDOW,
    KEY_PARTITION,
    LOADS,
    NOW,
    SERIES,
    WATERMARKS,
    expand_template,
    cast_measures,
)
from airshed.schema import KEY, MEASURES, WHOLE_NUMBER_MEASURES

_PARSE_NUMBER = r"""
    case when regexp_full_match(trim(@, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        and abs(try_cast(@ as double)) < 1e18 then try_cast(@ as double) end"""

_VALID_LINES = r"""
from (
    select * replace (
        try_strptime(
            replace(regexp_extract(
                datetime, '^ *(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d)?)(Z|[+-]\d\d:\d\d)? *$', 1
            ), 'T', ' '),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) as datetime)
    from snapshot_rows)
where datetime is not null"""

_LATEST_FULL_EXPORT_LINES = f"""
from ({_VALID_LINES}) semi join (
    from snapshot_rows
    where (starts_with(file_name, 'historical_') or starts_with(file_name, 'complete_'))
        and ends_with(file_name, '.csv')
    qualify rank() over (partition by station_id order by created_at desc, file_name desc) = 1
) using (line_id)"""

EXPORTED_HISTORY = f"""
select station_id, datetime, 'snapshot' as source, {expand_template(f"{_PARSE_NUMBER} as @", MEASURES)}
from ({_LATEST_FULL_EXPORT_LINES}) qualify row_number() over ({KEY_PARTITION} order by line_id desc) = 1"""

_STORED_SERIES = f"""
select station_id, datetime, 'store' as source, {expand_template("@::double as @", MEASURES)} from ({SERIES})
"""

RAW_STAGE_WRITE = f"""
select station_id, datetime, row_number() over ({STATION_WINDOW}) - 1 as id, {cast_measures()}
from ({SERIES})"""

SNAPSHOT_EXPORT = f"""
select strftime({NOW}, '%Y%m%d_%H%M%S') as snapshot_name, * exclude (row_id, loaded_at)
from ({LOADS}) where loaded_at <= {NOW}
qualify row_number() over ({KEY_PARTITION} order by row_id desc) = 1"""

SNAPSHOT_IMPORT = f"""
select line_id, station_id, datetime,
    {cast_measures(f"case when trim(@, ' ') <> '' then coalesce({_PARSE_NUMBER}, 0) end")},
    {expand_template(f"coalesce({_PARSE_NUMBER}, 0) as @", ["aerosol_optical_depth"])}
from ({_VALID_LINES})"""

SNAPSHOT_FALLBACK_LOAD = f"""
{_STORED_SERIES} union all from ({EXPORTED_HISTORY}) anti join observations using (station_id)"""

SNAPSHOT_MERGE = f"""
select {expand_template("@", sorted([*KEY, *MEASURES]))}, source
from (
    {_STORED_SERIES}
    union all from ({EXPORTED_HISTORY}) anti join observations using (station_id, datetime))"""

STAGE_SCHEMA_CHANGE = f"""
select stage_version, column_name,
    case when column_name = 'datetime' then 'timestamp_ntz'
        when column_name in {("station_id", *WHOLE_NUMBER_MEASURES)} then 'bigint'
        else 'double' end as data_type,
    row_count, stage_version = 1 or column_name = 'aerosol_optical_depth' as is_new
from (
    select 1 as stage_version, count(distinct (station_id, datetime)) as row_count,
        unnest({[*KEY, *MEASURES]}) as column_name
    from observations
    union all
    select 2, count(distinct (station_id, datetime)),
        unnest({[*KEY, *MEASURES, "aerosol_optical_depth"]})
    from ({_VALID_LINES}))"""

STATION_FRESHNESS = f"""
select *, (epoch({NOW}) - epoch(latest)) / 3600 as age_hours,
    case when latest is null then 'backfill' when age_hours < 0.5 then 'fresh' else 'update' end
    as action
from (
    select station_id, w.latest as store_latest, snapshot_latest,
        greatest(w.latest, snapshot_latest) as latest
    from stations
    left join ({WATERMARKS}) w using (station_id)
    left join (
        select station_id, max(datetime) as snapshot_latest
        from ({_LATEST_FULL_EXPORT_LINES}) group by all) using (station_id))"""

DATASET_PROFILE = f"""
select station_id, loaded_rows, count(*) as series_rows, min(datetime) as first_datetime,
    max(datetime) as last_datetime,
    {expand_template("count(*) - count(@)", MEASURES, " + ")} as missing_cells,
    count(us_aqi) as labelled_rows, min(us_aqi) as min_aqi, max(us_aqi) as max_aqi
from ({SERIES})
join (select station_id, count(*) as loaded_rows from observations group by all) using (station_id)
group by all"""
