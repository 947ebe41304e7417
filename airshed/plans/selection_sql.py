"""DuckDB SQL equivalents of the queries in :mod:`airshed.plans.selection`."""

from airshed.plans.features_sql import ENGINEERED_STAGE

_SELECTION_CTES = f"""
with engineered as ({ENGINEERED_STAGE}),
candidates as (
    select unnest(names) as feature, generate_subscripts(names, 1)::int as feature_position
    from (
        select json_keys(to_json(first_row)) as names
        from (select * exclude (station_id, datetime, us_aqi) from engineered limit 1) first_row)),
cells as (
    from (
        select row_number() over () as line, columns(* exclude (station_id, datetime))::double
        from engineered)
    unpivot include nulls (known for feature in (columns(* exclude (line))))),
filled as (
    select line, feature, known, coalesce(known, middle) as x
    from cells join (select feature, median(known) as middle from cells group by all)
    using (feature)),
spreads as (
    select feature, count(x) - count(known) as imputed_rows, var_pop(x) as variance,
        min(x) as low, max(x) as high, avg(x) as mean
    from filled group by all),
directions as (
    select feature, variance, list(x - mean order by line) as direction
    from filled join spreads using (feature) where low < high group by all),
varying as (from directions join candidates using (feature) where variance > 0.01),
pairs as (
    select a.feature as feature_a, a.feature_position as position_a, b.feature as feature_b,
        abs(list_cosine_similarity(a.direction, b.direction)) as abs_correlation
    from varying a join varying b on a.feature_position < b.feature_position),
pruned as (
    select feature, feature_position, max(abs_correlation) as max_earlier_correlation,
        coalesce(max(abs_correlation) <= 0.95, true) as kept,
        arg_min(feature_a, position_a) filter (abs_correlation > 0.95) as dropped_for
    from varying left join pairs on feature_b = feature group by all),
remaining as (
    select feature, feature_position,
        abs(list_cosine_similarity(
            direction, (select direction from directions where feature = 'us_aqi')
        )) as target_correlation
    from varying semi join (from pruned where kept) using (feature)),
bins as (
    select line, feature,
        if(low < high, least(floor(16 * (x - low) / (high - low) + 1e-9), 15), 0) as bin
    from filled join spreads using (feature)),
joint as (
    select f.feature, count(*) / (select count(*) from engineered) as p,
        f.bin as feature_bin, l.bin as label_bin
    from bins f join (from bins where feature = 'us_aqi') l using (line)
    group by f.feature, f.bin, l.bin),
information as (
    select feature, greatest(sum(p * ln(p / (px * py))), 0) as mutual_information
    from (
        select *, sum(p) over (partition by feature, feature_bin) as px,
            sum(p) over (partition by feature, label_bin) as py
        from joint semi join candidates using (feature))
    group by all)"""

VARIANCE_FILTER = f"""{_SELECTION_CTES}
select feature, feature_position, imputed_rows, variance, coalesce(variance > 0.01, false) as kept
from candidates join spreads using (feature)"""

CORRELATION_MATRIX = (
    f"{_SELECTION_CTES} select feature_a, feature_b, abs_correlation from pairs"
)

CORRELATED_FEATURE_PRUNING = f"{_SELECTION_CTES} from pruned"

LEAKAGE_SCREEN = f"""{_SELECTION_CTES}
select feature, target_correlation,
    row_number() over (order by target_correlation desc, feature_position)::int as correlation_rank,
    coalesce(target_correlation > 0.85, false) as is_suspicious,
    coalesce(target_correlation > 0.7, false) as is_penalized
from remaining"""

MUTUAL_INFORMATION_BINNED = f"{_SELECTION_CTES} from information"

SELECTED_FEATURES = f"""{_SELECTION_CTES}
select feature, row_number() over (order by score desc, mi_rank)::int as feature_position, mi_rank,
    mutual_information, target_correlation,
    coalesce(target_correlation > 0.85, false) as leak_warning, score
from (
    select *, 25 - mi_rank - if(target_correlation > 0.7, 5, 0) as score
    from (
        select *, row_number() over (order by mutual_information desc, feature_position)::int - 1
            as mi_rank
        from remaining join information using (feature))
    where mi_rank < 25)"""
