"""Shared DuckDB queries and SQL fragments for the other ``*_sql`` modules.

They favour readability over performance and share only column names with the Spark code.
"""

from collections.abc import Iterable, Mapping

from airshed.schema import (
    AIR_MEASURES,
    GASES,
    MEASURES,
    WEATHER_FIELDS,
    WHOLE_NUMBER_MEASURES,
)

NOW = "timestamp '2024-03-04 12:20'"
TODAY = "date '2024-03-04'"

AIR_FIELDS = {measure: measure for measure in AIR_MEASURES}


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, substituting the name for ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"case when isfinite({expr}) then {expr} end"


def filter_finite(values: str) -> str:
    return f"list_filter({values}, lambda entry: isfinite(entry))"


def count_above(values: str, threshold: int) -> str:
    return f"coalesce(len(list_filter({values}, lambda x: isfinite(x) and x > {threshold})), 0)::int"


def round_one_decimal(expr: str) -> str:
    return f"round_even({expr} * 10, 0) / 10"


def aqi_category(expr: str) -> str:
    return f"""case when {expr} <= 50 then 'good' when {expr} <= 100 then 'moderate'
        when {expr} <= 150 then 'unhealthy_sensitive' when {expr} <= 200 then 'unhealthy'
        when {expr} <= 300 then 'very_unhealthy' when {expr} > 300 then 'hazardous' end"""


def strict_aqi_category(expr: str) -> str:
    return f"""case when {expr} between 0 and 50 then 'good'
        when {expr} between 51 and 100 then 'moderate'
        when {expr} between 101 and 150 then 'unhealthy_sensitive'
        when {expr} between 151 and 200 then 'unhealthy'
        when {expr} between 201 and 300 then 'very_unhealthy'
        when {expr} >= 301 then 'hazardous' else 'unknown' end"""


def cast_measures(template: str = "@") -> str:
    """Build a select list that fills null measures with defaults and casts them to storage types.

    Each measure is read from ``template``, with its name substituted for ``@``.
    """

    def cast_measure(measure: str) -> str:
        default = 10000 if measure == "visibility" else 0
        filled_expr = f"coalesce({template.replace('@', measure)}, {default})"
        cast_expr = (
            f"trunc({filled_expr})::bigint"
            if measure in WHOLE_NUMBER_MEASURES
            else filled_expr
        )
        return f"{cast_expr} as {measure}"

    return ", ".join(map(cast_measure, MEASURES))


def _is_valid_provider_time(expr: str) -> str:
    return rf"""coalesce(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d')
        and try_strptime({expr}, '%Y-%m-%dT%H:%M') is not null, false)"""


def _validate_payloads_sql(table: str, fields: Mapping[str, str]) -> str:
    field_names = fields.values()
    has_missing_array = expand_template(
        "json_type(body, '$.hourly.@') is distinct from 'ARRAY'", field_names, " or "
    )
    has_length_mismatch = expand_template(
        "json_array_length(body, '$.hourly.@') <> hours", field_names, " or "
    )
    element_types = expand_template("json_type(body, '$.hourly.@[*]')", field_names)
    return f"""
    select *, case
        when http_status is distinct from 200 then 'failed'
        when json_type(body) is distinct from 'OBJECT' then 'malformed'
        when coalesce(hours, 0) = 0 then 'empty'
        when {has_missing_array} then 'missing_field'
        when {has_length_mismatch} then 'ragged'
        when list_has_any(flatten([{element_types}]), ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
            or not list_bool_and([{_is_valid_provider_time("t")} for t in times]) then 'bad_value'
        else 'ok' end as verdict
    from (
        select *, json_array_length(body, '$.hourly.time')::int as hours,
            json_extract_string(body, '$.hourly.time[*]') as times
        from (
            select fetch_id, station_id, fetch_kind, http_status, count(*) as deliveries,
                case when json_valid(body) then body end as body
            from {table} group by all))"""


def _explode_hours_sql(validated_sql: str, fields: Mapping[str, str]) -> str:
    unnest_exprs = ", ".join(
        f"unnest(json_extract(body, '$.hourly.{field}')::double[]) as {measure}"
        for measure, field in fields.items()
    )
    return f"""
    select fetch_id, unnest(range(hours))::int as hour_position, station_id, fetch_kind,
        strptime(unnest(times), '%Y-%m-%dT%H:%M') as datetime, {unnest_exprs}
    from ({validated_sql}) where verdict = 'ok'"""


VALIDATED_WEATHER = _validate_payloads_sql("weather_payloads", WEATHER_FIELDS)
VALIDATED_AIR = _validate_payloads_sql("air_payloads", AIR_FIELDS)
WEATHER_HOURS = _explode_hours_sql(VALIDATED_WEATHER, WEATHER_FIELDS)
AIR_HOURS = _explode_hours_sql(VALIDATED_AIR, AIR_FIELDS)

KEY_PARTITION = "partition by station_id, datetime"
STATION_WINDOW = "partition by station_id order by datetime"

LOADS = f"""
select station_id, datetime, row_id, loaded_at, {expand_template(f"{finite_or_null('@')} as @", MEASURES)}
from observations"""

LATEST_LOADS = f"from ({LOADS}) qualify row_number() over ({KEY_PARTITION} order by row_id desc) = 1"

SERIES = f"select * exclude (row_id, loaded_at) from ({LATEST_LOADS})"

WATERMARKS = "select station_id, max(datetime) as latest from observations group by all"

SPLIT_BUCKET = """
    (('0x' || md5('42:' || station_id || ':' || strftime(datetime, '%Y-%m-%d %H'))[:8])::bigint
    % 100)::int"""

OUTLOOKS = "from outlooks qualify row_number() over (partition by outlook_id) = 1"

FORECASTS = f"""
from forecast_payloads
where len(hourly.time) > 0 and list_bool_and([{_is_valid_provider_time("t")} for t in hourly.time])
    and {expand_template("len(hourly.@) = len(hourly.time)", ("us_aqi", *GASES), " and ")}
qualify row_number() over (partition by forecast_id) = 1"""

# Evaluation metrics that compare the ``estimate`` column with ``us_aqi``.
R2 = """case when min(us_aqi) < max(us_aqi)
    then 1 - avg((estimate - us_aqi) ** 2) / var_pop(us_aqi) end as r2"""
RMSE_AND_MAE = (
    "sqrt(avg((estimate - us_aqi) ** 2)) as rmse, avg(abs(estimate - us_aqi)) as mae"
)
CATEGORY_ACCURACY = f"""
    avg(({aqi_category("estimate")} = {aqi_category("us_aqi")})::int) as category_accuracy"""
