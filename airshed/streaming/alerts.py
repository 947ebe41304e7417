"""Stateful streaming jobs that generate notifications and alerts using Spark's state store."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airshed.functions import aqi
from airshed.operators.notifications import ALWAYS_NOTIFY_SEVERITY, build_notifications
from airshed.operators.outlooks import summarize
from airshed.schema import KEY, LABEL, LOAD_ORDER, STATION, TIME
from airshed.session import ship_package
from airshed.streaming.job import StatefulJob

_STATE_SCHEMA = "newest_hour bigint, worst_severity int"


class Notifications(StatefulJob):
    """Writes a notification exactly once for each reading that triggers one.

    Input must arrive in load order. A reading is processed only if its hour is later than all
    previous hours for its station, so corrections and late data never add or retract a
    notification. These rows are filtered out before the shuffle, and again per chunk after it, so
    even for a skewed station a task holds at most one narrow row per new hour.
    """

    name, table_name = "notifications", "notices"

    def prepare(self, loads_df: DataFrame) -> DataFrame:
        ship_package(loads_df.sparkSession)
        severity = aqi.severity(col(LABEL)).alias("severity")
        readings_df = loads_df.dropna(subset=LABEL).select(
            *KEY, LOAD_ORDER, LABEL, severity
        )
        schema_ddl = readings_df.schema.toDDL()
        on_time_df = readings_df.mapInPandas(
            lambda chunks: map(_drop_late_readings, chunks), schema_ddl
        )
        peaks_df = on_time_df.groupBy(STATION).applyInPandasWithState(
            _track_peak_severity,
            f"{schema_ddl}, worst int",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return build_notifications(peaks_df, col("worst")).drop("severity", "worst")


class AlertBoard(StatefulJob):
    """Tracks alerts from the latest outlook per station and model; one with none clears them."""

    name = table_name = "alert_board"
    key = (STATION, "model_type")
    inputs = ("outlooks",)
    output_mode = "update"

    def prepare(self, outlooks_df: DataFrame) -> DataFrame:
        alert_struct = struct(
            "outlook_id",
            "issued_at",
            "hazardous_hours",
            "unhealthy_hours",
            "hazard_alert",
            "warning_alert",
        )
        latest_df = (
            summarize(outlooks_df)
            .groupBy(*self.key)
            .agg(F.max(alert_struct).alias("newest"))
        )
        return latest_df.select(*self.key, "newest.*")


def _drop_late_readings(readings: pd.DataFrame) -> pd.DataFrame:
    """Sort by load order and keep only readings that advance their station's latest hour."""
    deduplicated = readings.sort_values(LOAD_ORDER, ignore_index=True).drop_duplicates(
        list(KEY)
    )
    return deduplicated[
        deduplicated[TIME] == deduplicated.groupby(STATION)[TIME].cummax()
    ]


def _track_peak_severity(
    _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a station's notification candidates, with the previous max severity as ``worst``."""
    latest_hour, max_severity = state.getOption or (np.iinfo(np.int64).min, 0)
    readings = None
    for chunk in chunks:
        readings = _drop_late_readings(pd.concat([readings, chunk]))
    hours = readings[TIME].to_numpy("datetime64[us]").view(np.int64)
    readings = readings[hours > latest_hour]
    running_max = np.maximum.accumulate(
        [max_severity, *readings.severity], dtype=np.int32
    )
    state.update((int(hours.max(initial=latest_hour)), int(running_max[-1])))
    is_peak = (readings.severity > running_max[:-1]) | (
        readings.severity == ALWAYS_NOTIFY_SEVERITY
    )
    if is_peak.any():
        yield readings.assign(worst=running_max[:-1])[is_peak]
