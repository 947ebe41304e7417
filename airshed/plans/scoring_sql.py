"""DuckDB SQL equivalents of the queries in :mod:`airshed.plans.scoring`."""

from airshed.plans.features_sql import ENGINEERED_STAGE, engineered
from airshed.plans.inputs_sql import (
    SPLIT_BUCKET,
    CATEGORY_ACCURACY,
    FORECASTS,
    STATION_WINDOW,
    NOW,
    R2,
    RMSE_AND_MAE,
    SERIES,
    TODAY,
    aqi_category,
    expand_template,
    finite_or_null,
    strict_aqi_category,
)
from airshed.plans.outlooks_sql import DAY_SUMMARY, PERIOD_ADVISORY

_SERVING_MODELS = """
from model_versions
qualify row_number() over (partition by model_type order by model_version desc) = 1"""

_BEST_VERSION = f"""(
    select model_version from ({_SERVING_MODELS})
    order by if(test_r2 is null or isnan(test_r2), 0, test_r2) desc, model_type = 'classical'
    limit 1)"""


def _latest_per_station_sql(source_sql: str) -> str:
    return f"from ({source_sql}) qualify row_number() over ({STATION_WINDOW} desc) = 1"


def _unpivot_features_sql(features_sql: str) -> str:
    return f"""
    from (
        select station_id as station, datetime, columns(* exclude (datetime))::double from ({features_sql}))
    unpivot include nulls (x for feature in (columns(* exclude (station, datetime))))"""


def _model_inputs_sql(models: str) -> str:
    return f"""
    select model_version, unnest(feature_columns) as feature, unnest(feature_means) as mean,
        unnest(feature_scales) as scale,
        generate_subscripts(feature_columns, 1)::int as feature_position
    from ({models})"""


def _forward_pass_sql(scaled_inputs_sql: str) -> str:
    """Build SQL for a forward pass over rows of ``item``, ``model_version`` and scaled ``signal``."""
    return f"""
    with recursive pass as (
        select item, model_version, 0 as depth, signal from ({scaled_inputs_sql})
        union all
        select item, model_version, depth + 1,
            list(greatest(bias + list_dot_product(weights, signal), floor) order by unit)
        from pass join (
            select model_version, depth, floor, unnest(layer.weights) as weights,
                unnest(layer.bias) as bias, generate_subscripts(layer.bias, 1) as unit
            from (
                select *, if(depth + 1 < len(layers), 0, null) as floor
                from (
                    select *, unnest(layers) as layer, generate_subscripts(layers, 1) - 1 as depth
                    from model_versions))
        ) using (model_version, depth)
        group by all)
    select item, model_version, model_type, model_name,
        signal[1] * target_scale + target_mean as estimate
    from pass join model_versions using (model_version) where depth = len(layers)"""


def _predict_sql(features_sql: str, models: str) -> str:
    scaled_inputs_sql = f"""
    with cells as ({_unpivot_features_sql(features_sql)})
    select {{station_id: station, datetime: datetime}} as item, model_version,
        list((coalesce(x, 0) - mean) / scale order by feature_position) as signal
    from (
        select station, datetime,
            unnest((select list(i) from ({_model_inputs_sql(models)}) i), max_depth := 2)
        from cells where feature = 'station_id')
    left join cells using (station, datetime, feature)
    group by all"""
    return (
        f"select item.*, * exclude (item) from ({_forward_pass_sql(scaled_inputs_sql)})"
    )


def _score_sql(features_sql: str) -> str:
    return f"""
    select station_id, datetime, max(estimate) filter (model_type = 'classical') as classical_aqi,
        max(estimate) filter (model_type = 'network') as network_aqi, avg(estimate) as ensemble_aqi,
        max(estimate) filter (model_version = {_BEST_VERSION}) as best_aqi,
        {_BEST_VERSION} as best_version
    from ({_predict_sql(features_sql, _SERVING_MODELS)}) group by station_id, datetime"""


def _outlook_steps_sql(base_predictions_sql: str) -> str:
    return f"""
    select station_id, model_type, step::int as step, b.datetime as base_datetime,
        {NOW} + to_hours(step) as datetime, least(greatest(base + 5 * step / 71, 0), 500) as aqi,
        {aqi_category("aqi")} as category
    from (select *, unnest(range(72)) as step from ({base_predictions_sql})) b"""


def _all_model_outlooks_sql(features_sql: str) -> str:
    return _outlook_steps_sql(
        f"""
    from ({_score_sql(_latest_per_station_sql(features_sql))}) unpivot (base for model_type in (
        classical_aqi as classical, network_aqi as network, ensemble_aqi as ensemble))"""
    )


_PROBE_INPUTS = """
select 0 as item, model_version, [1e0 for f in feature_columns] as signal from model_versions"""

MODEL_REGISTRY = f"""
select m.model_type,
    row_number() over (partition by m.model_type order by model_version)::int as registry_version,
    model_version as source_version, m.model_name, test_r2,
    len(feature_columns)::int as feature_count,
    list_sum([len(flatten(l.weights)) + len(l.bias) for l in layers])::bigint as parameter_count,
    estimate as probe_aqi,
    model_version = max(model_version) over (partition by m.model_type) as is_latest
from model_versions m join ({_forward_pass_sql(_PROBE_INPUTS)}) using (model_version)"""

BATCH_SCORE = _score_sql(ENGINEERED_STAGE)

LATEST_SCORES = _score_sql(_latest_per_station_sql(ENGINEERED_STAGE))

MODEL_INPUT_AUDIT = f"""
select model_version, feature_position, feature, unfilled_rows is not null as is_available,
    coalesce(unfilled_rows, (select count(*) from ({SERIES}))) as zero_filled_rows,
    coalesce(unfilled_stations, (select count(distinct station_id) from observations))
    as zero_filled_stations,
    (select count(*) from ({SERIES})) as total_rows
from ({_model_inputs_sql("from model_versions")}) left join (
    select feature, count(*) filter (x is null) as unfilled_rows,
        count(distinct station) filter (x is null) as unfilled_stations
    from ({_unpivot_features_sql(ENGINEERED_STAGE)}) group by all) using (feature)"""

PREDICTION_SUMMARY = f"""
select station_id, best_version as model_version, count(*) as hours, avg(best_aqi) as mean_aqi,
    min(best_aqi) as min_aqi, max(best_aqi) as max_aqi,
    count(*) filter (best_aqi > 150) as hazardous_hours, max(best_aqi) > 150 as is_hazardous
from ({BATCH_SCORE}) group by all"""

MODEL_EVALUATION = f"""
select station_id, count(*) as samples, {R2}, {RMSE_AND_MAE}, {CATEGORY_ACCURACY},
    avg(({strict_aqi_category("estimate")} = {strict_aqi_category("us_aqi")})::int) as strict_accuracy
from (select *, best_aqi as estimate from ({BATCH_SCORE}))
join ({SERIES}) using (station_id, datetime)
where us_aqi is not null group by all"""

MODEL_VERSION_METRICS = f"""
select model_version, if({SPLIT_BUCKET} < 20, 'test', 'train') as split, model_type, model_name,
    count(*) as samples, {R2}, {RMSE_AND_MAE}
from ({_predict_sql(ENGINEERED_STAGE, "from model_versions")})
join ({SERIES}) using (station_id, datetime)
where us_aqi is not null group by all"""

OUTLOOK_EXPANSION = _all_model_outlooks_sql(ENGINEERED_STAGE)

_LAST_DAYS = f"from ({SERIES}) where datetime::date between {TODAY} - 3 and {TODAY} - 1"
_CURRENT_ESTIMATES = f"""
select *, estimate as base from ({_predict_sql(_latest_per_station_sql(engineered(_LAST_DAYS)), _SERVING_MODELS)})
where model_version = {_BEST_VERSION}"""

CURRENT_OUTLOOK = _outlook_steps_sql(_CURRENT_ESTIMATES)

CURRENT_PREDICTION = f"""
with estimates as ({_CURRENT_ESTIMATES})
select station_id, e.datetime, model_version, base as aqi, {aqi_category("base")} as category,
    base > 150 as is_hazardous, avg(s.aqi) as outlook_mean, min(s.aqi) as outlook_min,
    max(s.aqi) as outlook_max, count(*) filter (s.aqi > 150)::int as hazardous_hours,
    count(*) filter (s.aqi > 100)::int as unhealthy_hours,
    hazardous_hours > 0 as hazard_alert, unhealthy_hours > 12 as warning_alert
from estimates e join ({_outlook_steps_sql("from estimates")}) s using (station_id)
group by station_id, e.datetime, model_version, base"""

MODEL_CHOICES = f"""
with shares (model_choice, model_type, share) as (
    values ('classical', 'classical', 1), ('network', 'network', 1), ('ensemble', 'classical', 1),
        ('ensemble', 'network', 1), ('weighted', 'classical', 3), ('weighted', 'network', 1)
    union all
    select 'best', model_type, 1 from model_versions where model_version = {_BEST_VERSION}),
chosen as (
    select station_id, model_choice, datetime,
        max(model_version) filter (model_type = 'classical') as classical_version,
        max(model_version) filter (model_type = 'network') as network_version,
        sum(share * estimate) / sum(share) as aqi
    from ({_predict_sql(_latest_per_station_sql(ENGINEERED_STAGE), _SERVING_MODELS)}) join shares using (model_type)
    group by all)
select station_id, model_choice, datetime, classical_version, network_version, aqi,
    {aqi_category("aqi")} as category, aqi > 150 as is_hazardous,
    avg(level) as outlook_mean, max(level) as outlook_max,
    avg(level) filter (step < 24) as next_24h_mean, avg(level) filter (step < 48) as next_48h_mean,
    count(*) filter (level > 150)::int as hazardous_hours,
    count(*) filter (level > 100)::int as unhealthy_hours,
    hazardous_hours > 0 as hazard_alert, unhealthy_hours > 12 as warning_alert
from (
    select *, least(greatest(aqi + 5 * step / 71, 0), 500) as level
    from (select *, unnest(range(72)) as step from chosen))
group by station_id, model_choice, datetime, classical_version, network_version, aqi"""

_LAST_HOURS = f"""
from ({SERIES}) where datetime >= {NOW} - interval 48 hour and datetime::date <= {TODAY}"""
_COMPARED_HOURS = f"""
select station_id, model_type as source, datetime, aqi from ({_all_model_outlooks_sql(engineered(_LAST_HOURS))})
union all
select station_id, 'provider', strptime(time, '%Y-%m-%dT%H:%M'), {finite_or_null("aqi")}
from (
    select station_id, unnest(hourly.time) as time, unnest(hourly.us_aqi) as aqi
    from (
        from ({FORECASTS})
        qualify row_number() over (partition by station_id order by forecast_id desc) = 1))"""

FORECAST_COMPARISON = f"""
select *,
    mean_aqi - max(mean_aqi) filter (source = 'provider') over (partition by station_id)
    as difference,
    case when source = 'provider' then {PERIOD_ADVISORY} end as advisory
from (
    select station_id, source, count(aqi)::int as hours, avg(aqi) as mean_aqi, min(aqi) as min_aqi,
        max(aqi) as max_aqi
    from ({_COMPARED_HOURS}) group by all)"""

COMPARISON_BY_DAY = f"""
select station_id, source, datetime::date as forecast_date, {DAY_SUMMARY}
from ({_COMPARED_HOURS}) group by station_id, source, forecast_date"""

DASHBOARD = f"""
select station_id, station_name, datetime, classical_aqi, network_aqi, ensemble_aqi, best_aqi,
    category,
    case when best_aqi <= 50 then 'green' when best_aqi <= 100 then 'orange'
        when best_aqi > 100 then 'red' end as status_color,
    case when best_aqi > 150 then 'alert' when best_aqi > 100 then 'caution'
        when best_aqi <= 100 then 'good' end as advisory,
    title, temperature, humidity, wind_speed, wind_direction, pressure_msl, cloud_cover,
    visibility, uv_index
from stations
left join (select *, {aqi_category("best_aqi")} as category from ({LATEST_SCORES})) using (station_id)
left join ({SERIES}) using (station_id, datetime)
left join health_advice using (category)"""

_QUARTILE_COLUMNS = (
    "temperature_q25",
    "temperature_q75",
    "wind_speed_q25",
    "wind_speed_q75",
)
_QUARTILES = expand_template(
    "quantile_cont(@, 0.25) as @_q25, quantile_cont(@, 0.75) as @_q75",
    ("temperature", "wind_speed"),
)
_PRIOR_MONTHS = f"from ({SERIES}) where datetime < '2024-03-01'"

_QUARTILE_FLAGS = f"""
select station_id, datetime, {expand_template("@", _QUARTILE_COLUMNS)}, is_pooled,
    if(temperature > temperature_q75 + 1e-9, 1, 0) as is_hot,
    if(temperature < temperature_q25 - 1e-9, 1, 0) as is_cold,
    if(wind_speed > wind_speed_q75 + 1e-9, 1, 0) as is_windy,
    if(wind_speed < wind_speed_q25 - 1e-9, 1, 0) as is_calm
from (
    select later.*, {expand_template("coalesce(own.@, pooled.@) as @", _QUARTILE_COLUMNS)},
        own.temperature_q25 + own.wind_speed_q25 is null as is_pooled
    from ({SERIES}) later
    left join (select station_id, {_QUARTILES} {_PRIOR_MONTHS} group by all) own using (station_id),
        (select {_QUARTILES} {_PRIOR_MONTHS}) pooled
    where datetime >= '2024-03-01')"""

SCORES_BY_STORED_QUARTILES = f"""
with flagged as materialized ({_QUARTILE_FLAGS}),
    engineered as materialized ({ENGINEERED_STAGE}),
    reflagged as materialized (
        from (select * exclude (is_hot, is_cold, is_windy, is_calm) from engineered)
        natural join flagged)
select station_id, datetime, best_version as model_version,
    flagged.* exclude (station_id, datetime), best_aqi as aqi
from flagged natural join ({_score_sql("from reflagged")})"""
