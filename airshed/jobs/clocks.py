"""Time alignment jobs: hourly resampling and time zone conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.jobs.run import Run, record_run
from airshed.operators.grid import FRAME_HOURS, resample_hourly
from airshed.operators.zones import convert_time_zones, stations_without_zone
from airshed.sources.exports import unreadable_lines
from airshed.sources.store import Store


def run_grid_build(
    store: Store, df: DataFrame, window_hours: Sequence[int] = FRAME_HOURS
) -> Run:
    """Rebuild the ``grid`` stage from a time series or load log.

    Changing the window lengths creates a new version of the stage.
    """
    with record_run(store, "grid") as run:
        stage = store.stage("grid", monthly=False)
        run.outputs["grid"] = grid_df = stage.rebuild(resample_hourly(df, window_hours))
        counts_df = grid_df.selectExpr(
            "count(*) as hours", "count_if(not is_observed) as added_hours"
        )
        run.completed("build", **counts_df.first().asDict())
    return run


def run_timezone_conversion(
    store: Store, csv_df: DataFrame, stations_df: DataFrame
) -> Run:
    """Convert CSV export timestamps to station local time and UTC.

    Outputs the ``converted`` rows and the ``unzoned`` stations, which have no time zone. Rows with
    an unparseable timestamp are quarantined. Neither case fails the job.
    """
    with record_run(store, "clock-conversion") as run:
        store.rejected_lines.upsert(unreadable_lines(csv_df))
        converted_df = store.publish(
            "converted_lines", convert_time_zones(csv_df, stations_df)
        )
        missing_tz_df = store.publish(
            "unzoned_stations", stations_without_zone(converted_df, stations_df)
        )
        run.outputs |= {"converted": converted_df, "unzoned": missing_tz_df}
        run.completed("convert", unzoned_stations=missing_tz_df.count())
    return run
