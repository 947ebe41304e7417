"""DuckDB SQL equivalents of :mod:`airshed.plans.streams`, run as one batch over all input."""

from airshed.plans.features_sql import CHANGE_FEATURES, LAG_FEATURES, ROLLING_FEATURES
from airshed.plans.ingest_sql import COMBINE_FEEDS, IS_LAST_FETCH
from airshed.plans.inputs_sql import (
    LATEST_LOADS,
    aqi_category,
    expand_template,
    cast_measures,
)
from airshed.plans.outlooks_sql import OUTLOOK_SUMMARY
from airshed.plans.reports_sql import DAILY_AIR_REPORT, notifications_sql
from airshed.plans.scoring_sql import LATEST_SCORES
from airshed.schema import TRACKED_MEASURES

INGESTED_HOURS = f"""
select station_id, datetime, fetch_id, {cast_measures()}
from ({COMBINE_FEEDS}) qualify {IS_LAST_FETCH}"""

CURRENT_OBSERVATIONS = LATEST_LOADS

LIVE_FEATURES = f"""
select station_id, datetime,
    {expand_template("@_roll_24h, @_std_24h, @_lag_24h, @_change_1h", TRACKED_MEASURES)}
from ({ROLLING_FEATURES}) natural join ({LAG_FEATURES}) natural join ({CHANGE_FEATURES})"""

CURRENT_ESTIMATES = f"""
select station_id, datetime, best_version as model_version, best_aqi as aqi,
    {aqi_category("aqi")} as category, aqi > 150 as is_hazardous
from ({LATEST_SCORES})"""

SENT_NOTIFICATIONS = notifications_sql("""
from (select distinct station_id, datetime, row_id, us_aqi from observations)
where us_aqi is not null
qualify coalesce(
    datetime > max(datetime) over (
        partition by station_id order by row_id rows between unbounded preceding and 1 preceding),
    true)""")

DAILY_SUMMARIES = (
    f"select * exclude (unhealthy_hours, peak_no2_mean) from ({DAILY_AIR_REPORT})"
)

ALERT_BOARD = f"""
select station_id, model_type, outlook_id, issued_at, hazardous_hours, unhealthy_hours,
    hazardous_hours > 0 as hazard_alert, unhealthy_hours > 12 as warning_alert
from ({OUTLOOK_SUMMARY})
qualify row_number() over (partition by station_id, model_type order by outlook_id desc) = 1"""
