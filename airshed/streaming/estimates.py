"""Streaming job that updates each station's current estimate without rereading its history."""

import zlib
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from airshed.functions.numbers import null_to_false
from airshed.models.model import Model
from airshed.models.scoring import ModelSet, categorize_predictions
from airshed.operators.features import (
    TRAILING_FEATURES,
    engineered_columns,
    required_quartiles,
    unfilled_features,
)
from airshed.operators.histories import Histories
from airshed.operators.joins import join_lookup
from airshed.operators.ranking import current_series, get_latest_rows
from airshed.schema import (
    KEY,
    LOAD_ORDER,
    MEASURES,
    STATION,
    TIME,
    TRACKED_MEASURES,
    storage_type,
)
from airshed.session import cached, create_small_df
from airshed.sources.store import Store
from airshed.streaming.series import SeriesUpsert

# Hours within this window of a station's latest can be corrected without reading the stored series.
CORRECTION_WINDOW = timedelta(hours=72)

# The longest window frame, plus one row to forward-fill the last known values into it.
_CONTEXT_ROWS = max(feature.rows for feature in TRAILING_FEATURES.values()) + 1
_MEASURE_FIELDS = ", ".join(
    f"{measure} {storage_type(measure)}" for measure in MEASURES
)
_STATE_COLUMNS = ("layout", "closed_until", "known", "recent")
_STATE_SCHEMA = f"""
    {STATION} bigint, {TIME} timestamp_ntz, layout bigint, closed_until timestamp_ntz,
    known array<double>,
    recent array<struct<{TIME} timestamp_ntz, {LOAD_ORDER} bigint, {_MEASURE_FIELDS}, recency int>>"""


class CurrentEstimates(SeriesUpsert):
    """Maintains the best model's estimate for each station's latest hour.

    Features depend on a station's full series, but closed hours (those older than
    ``CORRECTION_WINDOW``) contribute only their last rows, each feature's last known value and, for
    the quartile flags, the value counts of temperature and wind speed. This state is stored with
    the estimate, along with the newer, open rows. The stored series is read only when a station's
    closed hours change or the model changes, and then only for the affected stations.

    Args:
        models: Candidate models. Defaults to the latest in the store's registry.

    Raises:
        NoModelError: If no model is available.
    """

    name = "current_estimates"
    columns = MEASURES
    station_buckets = 32

    def __init__(self, store: Store, models: Sequence[Model] | None = None):
        super().__init__(store)
        self.model = ModelSet(
            store.models.newest() if models is None else models
        ).best_only()
        self.estimates = store.table(self.name, [STATION])
        self.counts = store.table(f"{self.name}_counts", [STATION, "measure", "value"])
        required = {*self.model.features, *TRACKED_MEASURES}.difference(KEY)
        self._features = [
            name for name in engineered_columns(MEASURES) if name in required
        ]
        # Models with stored quartiles skip the counts, so other models cannot reuse their state.
        layout = [
            *self._features,
            *(["uncounted"] if self.model.best.quartiles else []),
        ]
        self._layout = lit(zlib.crc32(" ".join(layout).encode())).cast("bigint")

    def update(self, batch: DataFrame, label: str) -> None:
        super().update(batch, label)
        incoming = self.series.read_write(label)
        with (
            cached(self._touched_stations(incoming, label)) as stations,
            cached(self._rows_in_play(incoming, stations)) as df,
        ):
            histories = Histories.of(df)
            if stored_quartiles := self.model.best.quartiles:
                histories = stored_quartiles.attach(histories)
            elif required_quartiles(self._features):
                histories = histories.join(self._quartiles(df, stations, label))
            features_df = unfilled_features(
                histories, [*self._features, "was_open", "is_open"]
            )
            latest = self._last_known(features_df, stations).join(
                _select_recent_rows(df), STATION
            )
            self.estimates.upsert(
                self.model.score(latest, [*KEY, *_STATE_COLUMNS]), label
            )

    def result(self) -> DataFrame:
        return categorize_predictions(self.estimates.read())

    def _touched_stations(self, incoming: DataFrame, label: str) -> DataFrame:
        """Return the batch's stations with their saved state, omitting ``outdated`` state."""
        state = self.estimates.read_before(label)
        if state is None:
            state = create_small_df(self.store.spark, [], _STATE_SCHEMA)
        ranges = incoming.groupBy(STATION).agg(
            F.min(TIME).alias("first"), F.max(TIME).alias("last")
        )
        is_valid = (col("layout") == self._layout) & (
            col("first") > col("closed_until")
        )
        return ranges.join(state, STATION, "left").select(
            STATION,
            null_to_false(~is_valid).alias("outdated"),
            when(is_valid, col("closed_until")).alias("was_closed_until"),
            when(is_valid, col("known")).otherwise(array()).alias("was_known"),
            when(is_valid, col("recent")).alias("recent"),
            (greatest("last", TIME) - CORRECTION_WINDOW).alias("closed_until"),
        )

    def _rows_in_play(self, incoming: DataFrame, stations: DataFrame) -> DataFrame:
        """Return the current rows needed for scoring, with ``was_open`` and ``is_open`` flags."""

        def fill_from_state(measure: str) -> Column:
            known = get("was_known", self._features.index(measure)).cast(
                storage_type(measure)
            )
            return coalesce(measure, when(col("recency") == _CONTEXT_ROWS, known))

        recent = stations.select(STATION, "was_known", inline("recent"))
        recent = recent.withColumns(
            {measure: fill_from_state(measure) for measure in TRACKED_MEASURES}
        )
        loads = incoming.unionByName(recent.drop("was_known", "recency"))
        if not (outdated := stations.filter("outdated").select(STATION)).isEmpty():
            loads = loads.unionByName(self.series.read_stations(outdated))
        cutoffs = stations.select(STATION, "was_closed_until", "closed_until")
        return join_lookup(current_series(loads), cutoffs, [STATION]).select(
            *incoming.columns,
            (~null_to_false(col(TIME) <= col("was_closed_until"))).alias("was_open"),
            (col(TIME) > col("closed_until")).alias("is_open"),
        )

    def _quartiles(self, df: DataFrame, stations: DataFrame, label: str) -> DataFrame:
        """Add newly closed hours to the value counts and return each station's exact quartiles."""
        measures = required_quartiles(self._features)
        uncounted = df.filter("was_open")
        values = uncounted.unpivot(
            [STATION, "is_open"], list(measures.values()), "measure", "value"
        )
        values = values.dropna().withColumn("n", lit(1).cast("bigint"))
        changes = values.filter("not is_open").selectExpr(
            *self.counts.key, "n", "true as changed"
        )
        if (previous := self.counts.read_before(label)) is not None:
            previous = join_lookup(
                previous, stations.select(STATION, "outdated"), [STATION], "inner"
            )
            base_counts = previous.selectExpr(
                *self.counts.key, "if(outdated, 0, n)", "outdated"
            )
            changes = changes.union(base_counts)
        aggs = F.sum("n").alias("n"), bool_or("changed").alias("changed")
        updated_counts = changes.groupBy(*self.counts.key).agg(*aggs).filter("changed")
        self.counts.upsert(updated_counts.drop("changed"), label)

        closed_counts = join_lookup(
            self.counts.read(), stations.select(STATION), [STATION], "left_semi"
        )
        quartile_exprs = [
            f"percentile(value, array(0.25d, 0.75d), n) filter (where measure = '{measure}') as {name}"
            for name, measure in measures.items()
        ]
        all_counts = closed_counts.unionByName(values.filter("is_open").drop("is_open"))
        return all_counts.groupBy(STATION).agg(*map(expr, quartile_exprs))

    def _last_known(self, features_df: DataFrame, stations: DataFrame) -> DataFrame:
        """Return the latest hour's forward-filled features and ``known`` values at the cutoff."""

        def last_non_null_values(condition: str) -> Column:
            exprs = (
                f"double(max_by({name}, if({condition} and {name} is not null, {TIME}, null)))"
                for name in self._features
            )
            return expr(f"array({', '.join(exprs)})")

        def coalesce_with_state(name: str) -> Column:
            return zip_with(name, "was_known", lambda new, old: coalesce(new, old))

        aggs = {
            "filled": last_non_null_values("true"),
            "known": last_non_null_values("not is_open"),
        }
        return (
            features_df.filter("was_open")
            .groupBy(STATION)
            .agg(
                F.max(TIME).alias(TIME),
                *(agg.alias(name) for name, agg in aggs.items()),
            )
            .join(stations.select(STATION, "was_known", "closed_until"), STATION)
            .withColumns(
                {name: coalesce_with_state(name) for name in aggs}
                | {"layout": self._layout}
            )
            .selectExpr(
                "*",
                *(f"filled[{i}] as {name}" for i, name in enumerate(self._features)),
            )
        )


def _select_recent_rows(df: DataFrame) -> DataFrame:
    """Collect each station's open rows and its latest closed rows, ranked by ``recency``."""
    context = get_latest_rows(df.filter("not is_open"), _CONTEXT_ROWS)
    recent = collect_list(struct(TIME, LOAD_ORDER, *MEASURES, "recency")).alias(
        "recent"
    )
    state_rows = context.unionByName(df.filter("is_open"), allowMissingColumns=True)
    return state_rows.groupBy(STATION).agg(recent)
