"""Streaming jobs that maintain the hourly series and its derived tables as corrections arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, dense_rank, desc, lit

from airshed.operators.cleaning import nullify_non_finite
from airshed.operators.features import TRAILING_FEATURES
from airshed.operators.histories import Histories
from airshed.operators.joins import join_lookup
from airshed.operators.ranking import current_series
from airshed.operators.reports import summarize_days
from airshed.operators.trailing import (
    TrailingWindow,
    TrailingFeature,
    add_trailing_features,
)
from airshed.schema import (
    KEY,
    LABEL,
    LOAD_ORDER,
    MEASURES,
    STATION,
    TIME,
    TRACKED_MEASURES,
)
from airshed.session import cached
from airshed.sources.keyed_table import month_number
from airshed.sources.store import Store
from airshed.streaming.job import StreamJob

LIVE_FEATURES = tuple(
    TRAILING_FEATURES[f"{measure}_{suffix}"]
    for measure in TRACKED_MEASURES
    for suffix in ("roll_24h", "std_24h", "lag_24h", "change_1h")
)
_MAX_WINDOW_ROWS = max(feature.rows for feature in LIVE_FEATURES)
_AFFECTED_ROWS_FEATURE = TrailingFeature(
    "affected", "changed", TrailingWindow.mean, _MAX_WINDOW_ROWS + 1
)


class SeriesUpsert(StreamJob):
    """Upserts the latest load for each station and hour, regardless of arrival order."""

    name = "observations"
    columns: Sequence[str] = ("loaded_at", *MEASURES)
    station_buckets = 0

    def __init__(self, store: Store):
        super().__init__(store)
        partitioning = {"monthly": True, "station_buckets": self.station_buckets}
        self.series = store.table(
            f"{self.name}_series", KEY, [LOAD_ORDER], **partitioning
        )

    def prepare(self, loads: DataFrame) -> DataFrame:
        return nullify_non_finite(loads.select(*KEY, LOAD_ORDER, *self.columns))

    def update(self, batch: DataFrame, label: str) -> None:
        self.series.upsert(current_series(batch), label)

    def result(self) -> DataFrame:
        return self.series.read()


class DailySummary(SeriesUpsert):
    """Maintains each station's daily air quality index summary.

    A correction may remove a day's minimum or maximum, which a running aggregate cannot retract,
    so the days affected by a batch are re-aggregated from their stored hourly rows.
    """

    name = "daily_summary"
    columns = (LABEL,)

    def __init__(self, store: Store):
        super().__init__(store)
        self.summaries = store.table(self.name, [STATION, "report_date"])

    def update(self, batch: DataFrame, label: str) -> None:
        super().update(batch, label)
        day = col(TIME).cast("date")
        affected_days = (
            self.series.read_write(label).select(STATION, day.alias("day")).distinct()
        )
        stored = self.series.read_months(self.series.months_of(label)).withColumn(
            "day", day
        )
        hourly_df = stored.join(affected_days, [STATION, "day"], "left_semi")
        self.summaries.upsert(
            summarize_days(hourly_df, [STATION], LABEL, "report_date"), label
        )

    def result(self) -> DataFrame:
        return self.summaries.read()


class RollingFeatures(SeriesUpsert):
    """Maintains trailing features, recomputing rows whose windows include a new or corrected hour.

    Window frames are row-based, so after an outage they can extend arbitrarily far back in time. A
    small table of row counts per station and month determines which partitions a batch must read.
    """

    name = "rolling_features"
    columns = TRACKED_MEASURES

    def __init__(self, store: Store):
        super().__init__(store)
        self.features = store.table(self.name, KEY, monthly=True, gathered=False)
        self.month_sizes = store.table(f"{self.name}_months", [STATION, "month"])

    def update(self, batch: DataFrame, label: str) -> None:
        super().update(batch, label)
        incoming = self.series.read_write(label)
        with cached(
            self._loads_around(incoming, label).withColumn("changed", lit(0))
        ) as context:
            loads = incoming.withColumn("changed", lit(1)).unionByName(context)
            histories = Histories.of(loads, prefer=[desc(LOAD_ORDER), desc("changed")])
            flagged = histories.select(*self.columns, "changed")
            recomputed = add_trailing_features(
                flagged, [*LIVE_FEATURES, _AFFECTED_ROWS_FEATURE]
            ).rows()
            feature_names = [feature.name for feature in LIVE_FEATURES]
            self.features.upsert(
                recomputed.filter("affected > 0").select(*KEY, *feature_names), label
            )

    def result(self) -> DataFrame:
        return self.features.read()

    def _loads_around(self, incoming: DataFrame, label: str) -> DataFrame:
        """Return each station's prior loads within ``_MAX_WINDOW_ROWS`` rows of the batch range."""
        stored = self.series.read_all_before(
            label, self._months_in_reach(incoming, label)
        )
        if stored is None:
            return incoming.limit(0)
        df = join_lookup(
            stored,
            incoming.groupBy(STATION).agg(*_time_range_aggs()),
            [STATION],
            "inner",
        )

        time = col(TIME)
        first = col("first")
        last = col("last")
        distance_window = Window.partitionBy(STATION, time > last).orderBy(
            F.abs(time - first)
        )
        margins = df.filter(~time.between(first, last))
        margins = margins.withColumn("nearness", dense_rank().over(distance_window))
        margins = margins.filter(col("nearness") <= _MAX_WINDOW_ROWS).drop("nearness")
        return (
            df.filter(time.between(first, last))
            .unionByName(margins)
            .select(incoming.columns)
        )

    def _months_in_reach(self, incoming: DataFrame, label: str) -> list[int]:
        """Update row counts for the batch's months and return the months its windows can span."""
        time = col(TIME)
        month = month_number(TIME).alias("month")
        key = self.month_sizes.key
        ranges = incoming.groupBy(STATION, month).agg(*_time_range_aggs())
        month_rows = self.series.read_months(self.series.months_of(label)).select(
            *KEY, month
        )
        margin_aggs = count_if(time < col("first")), count_if(time > col("last"))
        counts = (
            join_lookup(month_rows, ranges, key, "inner")
            .groupBy(key)
            .agg(count("*"), *margin_aggs)
        )
        self.month_sizes.upsert(counts.toDF(*key, "count", "before", "after"), label)

        margin_counts = self.month_sizes.read_write(label).drop("count")
        months = (
            self.month_sizes.read()
            .select(*key, "count")
            .join(margin_counts, key, "left")
        )
        for name, order, margin in (
            ("follows", asc, "after"),
            ("precedes", desc, "before"),
        ):
            window = Window.partitionBy(STATION).orderBy(order("month"))
            months = months.withColumn("through", F.sum("count").over(window))
            last_change_offset = F.max(col("through") - col(margin)).over(window)
            rows_between = col("through") - col("count") - last_change_offset
            months = months.withColumn(name, rows_between < _MAX_WINDOW_ROWS)
        required_months = (
            months.filter("follows or precedes").select("month").distinct()
        )
        return [row.month for row in required_months.collect()]


def _time_range_aggs() -> tuple[Column, Column]:
    return F.min(TIME).alias("first"), F.max(TIME).alias("last")
