"""DuckDB reference SQL for the :mod:`airshed.plans.clocks` queries that need no time zone rules."""

from airshed.plans.inputs_sql import STATION_WINDOW, SERIES, expand_template
from airshed.schema import MEASURES, TRACKED_MEASURES

_READINGS = f"""
select station_id, date_trunc('hour', s.datetime) as datetime, true as is_observed,
    {expand_template("@::double as @", MEASURES)}
from ({SERIES}) s
qualify s.datetime = max(s.datetime) over (partition by station_id, date_trunc('hour', s.datetime))
"""

_HOURS = f"""
select station_id, unnest(generate_series(min(datetime), max(datetime), to_hours(1))) as datetime
from ({_READINGS}) group by station_id"""


def _nearest_reading_sql(window_func: str, value_expr: str = "@") -> str:
    return f"{window_func}(if(@ is null, null, {value_expr}) ignore nulls) over ({STATION_WINDOW})"


def _fill_measure_sql(measure: str) -> str:
    fill_expr = _nearest_reading_sql("lag")
    if measure not in ("weather_code", "wind_direction"):
        prev_time, next_time = (
            _nearest_reading_sql(window_func, "epoch(datetime)")
            for window_func in ("lag", "lead")
        )
        weight = f"(epoch(datetime) - {prev_time}) / ({next_time} - {prev_time})"
        fill_expr += f" + ({_nearest_reading_sql('lead')} - {fill_expr}) * {weight}"
    return expand_template(f"coalesce(@, {fill_expr}) as @", [measure])


_DAY_WINDOW = f"over ({STATION_WINDOW} rows 23 preceding)"

HOURLY_GRID = f"""
select station_id, datetime, is_observed is not null as is_observed,
    {", ".join(map(_fill_measure_sql, MEASURES))},
    {expand_template(f"avg(@) {_DAY_WINDOW} as @_roll_24h, stddev_samp(@) {_DAY_WINDOW} as @_std_24h", TRACKED_MEASURES)}
from ({_HOURS}) natural left join ({_READINGS})"""


def _rolling_stats_sql(hours: int) -> str:
    over_clause = (
        f"over ({STATION_WINDOW} range interval {hours * 3600 - 1} seconds preceding)"
    )
    stats_template = f"avg(@) {over_clause} as @_roll_{hours}h, stddev_samp(@) {over_clause} as @_std_{hours}h"
    return expand_template(stats_template, TRACKED_MEASURES)


ROLLING_HOUR_FEATURES = f"""
select station_id, datetime, {", ".join(map(_rolling_stats_sql, (3, 6, 12, 24)))} from ({SERIES})"""
