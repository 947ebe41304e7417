"""Skew-aware, time-ordered operations on each station's rows.

A plain window partitioned by station would send a station holding a third of the table to a single
task. :class:`Histories` first counts the rows per station. Non-skewed stations are shuffled once
and not split. Skewed stations are first deduplicated across all tasks. If still too large, they are
split into segments of consecutive rows, and each operation carries the minimal state it needs from
one segment to the next, so results are exact and identical on both paths.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile,
    row_number,
    when,
)

from airshed.functions.clock import wall_clock_seconds
from airshed.operators.batches import repartition_by_key, map_groups
from airshed.operators.ranking import (
    SEGMENT_ROWS_SETTING,
    keep_first,
    add_row_number_by_slice,
    find_oversized_groups,
    segment_rows,
)
from airshed.operators.spans import IS_SPAN_OVERLAP, SPAN, SPAN_KEY, overlapping_spans
from airshed.schema import KEY, LOAD_ORDER, STATION, TIME
from airshed.session import cached, materialize

POSITION = "_position"
SEGMENT = "_segment"
IS_OVERLAP = "_borrowed"
SECONDS = "_seconds"
SEGMENT_KEY = (STATION, SEGMENT)

# Target rows per task. Rows get several times wider after the shuffle; this many sort without spill.
TASK_ROWS = 250_000

_SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class Histories:
    """An hourly series, unique by station and time, partitioned for time-ordered operations.

    Attributes:
        whole: Rows of the stations that have at most ``segment_rows`` rows.
        segmented: Rows of the skewed stations, with their position within the station and their
            segment number; None if no station is skewed.
        segment_rows: Maximum number of rows of one station that a task has to hold.
        tasks: Number of partitions for ``whole``; None if the session's setting is sufficient.
    """

    whole: DataFrame
    segmented: DataFrame | None
    segment_rows: int
    tasks: int | None = None

    @classmethod
    def of(cls, df: DataFrame, prefer: Sequence[str | Column] = ()) -> Histories:
        """Partition rows by station. If ``prefer`` is set, keep each hour's first row in that order."""
        segment_size = segment_rows(df.sparkSession)

        def deduplicate(subset_df: DataFrame) -> DataFrame:
            return keep_first(subset_df, KEY, prefer) if prefer else subset_df

        def build_histories(
            whole: DataFrame, segmented: DataFrame | None = None
        ) -> Histories:
            required_partitions = (total_rows or 0) // TASK_ROWS + 1
            default_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            tasks = (
                required_partitions
                if required_partitions > default_partitions
                else None
            )
            return cls(
                deduplicate(repartition_by_key(whole, [STATION], tasks)),
                segmented,
                segment_size,
                tasks,
            )

        with cached(df.groupBy(STATION).count()) as counts_df:
            total_rows, max_station_rows = counts_df.agg(
                F.sum("count"), F.max("count")
            ).first()
            if (max_station_rows or 0) <= segment_size:
                return build_histories(df)
            skewed_keys_df = materialize(
                counts_df.filter(col("count") > segment_size).select(STATION)
            )

        non_skewed_df = df.join(skewed_keys_df, STATION, "left_anti")
        skewed_df = df.join(skewed_keys_df, STATION, "left_semi")
        if prefer:
            skewed_df = materialize(deduplicate(skewed_df))
            if find_oversized_groups(skewed_df, [STATION]).isEmpty():
                return build_histories(non_skewed_df.unionByName(skewed_df))

        dated_df = skewed_df.withColumn("_day", col(TIME).cast("date"))
        numbered_df = add_row_number_by_slice(
            dated_df, [STATION], "_day", [TIME], POSITION
        )
        segmented = numbered_df.withColumn(
            SEGMENT, expr(f"{POSITION} div {segment_size}")
        )
        return build_histories(non_skewed_df, materialize(segmented))

    @classmethod
    def current(cls, df: DataFrame) -> Histories:
        """Build histories from a stored series or a load log, keeping each hour's latest load."""
        if LOAD_ORDER not in df.columns:
            return cls.of(df)
        histories = cls.of(df.drop("loaded_at"), prefer=[desc(LOAD_ORDER)])
        return histories.transform(lambda subset_df: subset_df.drop(LOAD_ORDER))

    @property
    def columns(self) -> list[str]:
        return self.whole.columns

    def rows(self) -> DataFrame:
        """Return the rows of all stations as a single DataFrame."""
        if self.segmented is None:
            return self.whole
        return self.whole.unionByName(self.segmented.drop(POSITION, SEGMENT))

    def transform(
        self,
        whole_fn: Callable[[DataFrame], DataFrame],
        segmented_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Histories:
        """Apply a function on both paths. Dropping rows invalidates later row-based frames."""
        segmented_fn = segmented_fn or whole_fn
        segmented = None if self.segmented is None else segmented_fn(self.segmented)
        return replace(self, whole=whole_fn(self.whole), segmented=segmented)

    def select(self, *expressions: str) -> Histories:
        """Select the key columns and the given row-wise SQL expressions."""
        return self.transform(
            lambda df: df.selectExpr(*KEY, *expressions),
            lambda df: df.selectExpr(*KEY, *expressions, POSITION, SEGMENT),
        )

    def join(self, lookup_df: DataFrame, how: str = "left") -> Histories:
        """Join a lookup table that has at most one row per station."""
        return self.transform(
            lambda df: df.join(lookup_df, STATION, how),
            lambda df: _salted_join_by_segment(df, lookup_df, how),
        )

    def with_position(self, name: str) -> Histories:
        """Add a zero-based row number within each station."""
        position = row_number().over(Window.partitionBy(STATION).orderBy(TIME)) - 1
        return self.transform(
            lambda df: df.withColumn(name, position.cast("bigint")),
            lambda df: df.withColumn(name, col(POSITION)),
        )

    def with_lookback(
        self,
        lookback_rows: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        remembered: Sequence[str] = (),
    ) -> Histories:
        """Add window columns over ``lookback_rows`` rows or the last non-null ``remembered`` values."""
        station_window = Window.partitionBy(STATION).orderBy(TIME)
        segment_window = Window.partitionBy(*SEGMENT_KEY).orderBy(TIME)

        def transform_segments(_: DataFrame) -> DataFrame:
            extended_df = self.overlapping_segments(
                lookback_rows, remembered
            ).withColumns(build_columns(segment_window))
            return extended_df.filter(~col(IS_OVERLAP)).drop(IS_OVERLAP)

        return self.transform(
            lambda df: df.withColumns(build_columns(station_window)), transform_segments
        )

    def with_hour_frames(
        self,
        frame_hours: Sequence[int],
        build_columns: Callable[[int, WindowSpec], dict[str, Column]],
    ) -> Histories:
        """Add ``build_columns(hours, frame)`` for range frames of rows less than ``hours`` back."""

        def add_frame_columns(df: DataFrame, *partition_cols: str) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(SECONDS)
            new_columns = {}
            for hours in frame_hours:
                new_columns |= build_columns(
                    hours, window.rangeBetween(1 - hours * 3600, 0)
                )
            return df.withColumns(new_columns)

        return self.along_clock(max(frame_hours), add_frame_columns)

    def along_clock(
        self, lookback_hours: int, func: Callable[..., DataFrame]
    ) -> Histories:
        """Apply ``func(df, *partition_cols)``, which looks back ``lookback_hours`` by ``SECONDS``."""

        def apply_with_seconds(df: DataFrame, *partition_cols: str) -> DataFrame:
            return func(
                df.withColumn(SECONDS, wall_clock_seconds(col(TIME))), *partition_cols
            ).drop(SECONDS)

        def transform_spans(df: DataFrame) -> DataFrame:
            spans_df = apply_with_seconds(
                overlapping_spans(df, lookback_hours), *SPAN_KEY
            )
            return spans_df.filter(~col(IS_SPAN_OVERLAP)).drop(SPAN, IS_SPAN_OVERLAP)

        return self.transform(
            lambda df: apply_with_seconds(df, STATION), transform_spans
        )

    def with_earlier_max(self, **values: Column) -> Histories:
        """Add the maximum of each named value over all preceding rows of the station."""
        return self._with_extremes(values, F.max, greatest, asc)

    def with_later_min(self, **values: Column) -> Histories:
        """Add the minimum of each named value over all following rows of the station."""
        return self._with_extremes(values, F.min, least, desc)

    def with_nearest(
        self, lag_exprs: Mapping[str, str], lead_exprs: Mapping[str, str]
    ) -> Histories:
        """Add the previous or next non-null value of named SQL expressions that increase with time.

        Unlike :meth:`with_later_min`, this needs no descending sort for unsegmented stations.
        """
        over_clause = f"over (partition by {STATION} order by {TIME})"
        nearest_exprs = [
            f"{offset_fn}({value}) ignore nulls {over_clause} as {name}"
            for offset_fn, values in (("lead", lead_exprs), ("lag", lag_exprs))
            for name, value in values.items()
        ]

        def transform_segments(_: DataFrame) -> DataFrame:
            lag_cols, lead_cols = (
                {name: expr(exprs[name]) for name in exprs}
                for exprs in (lag_exprs, lead_exprs)
            )
            return (
                self.with_later_min(**lead_cols).with_earlier_max(**lag_cols).segmented
            )

        return self.transform(
            lambda df: df.selectExpr("*", *nearest_exprs), transform_segments
        )

    def with_quantiles(
        self, values: Mapping[str, str], probabilities: Sequence[float]
    ) -> Histories:
        """Add an array of exact per-station quantiles for each named SQL expression."""
        probabilities_sql = ", ".join(f"{p}d" for p in probabilities)
        window_exprs = [
            f"percentile({value}, array({probabilities_sql})) over (partition by {STATION}) as {name}"
            for name, value in values.items()
        ]
        return self.transform(
            lambda df: df.selectExpr("*", *window_exprs),
            lambda df: _salted_join_by_segment(
                df, _bracketed_quantiles(df, values, probabilities)
            ),
        )

    def quantiles(
        self, values: Mapping[str, str], probabilities: Sequence[float]
    ) -> DataFrame:
        """Return the same arrays as :meth:`with_quantiles`, with one row per station."""
        aggregations = [
            percentile(expr(value), probabilities).alias(name)
            for name, value in values.items()
        ]
        quantiles_df = self.whole.groupBy(STATION).agg(*aggregations)
        if self.segmented is None:
            return quantiles_df
        return quantiles_df.unionByName(
            _bracketed_quantiles(self.segmented, values, probabilities)
        )

    def summarize(self, func: Callable, schema: str) -> DataFrame:
        """Apply a :func:`map_groups` function to each unsegmented station and each segment."""
        summary_df = map_groups(self.whole, [STATION], [TIME], func, schema, self.tasks)
        if self.segmented is None:
            return summary_df
        return summary_df.union(
            map_groups(self.segmented, SEGMENT_KEY, [TIME], func, schema)
        )

    def overlapping_segments(
        self, lookback_rows: int, remembered: Sequence[str] = ()
    ) -> DataFrame:
        """Prefix each segment with the earlier rows it needs, flagged with ``IS_OVERLAP``.

        The overlap is the previous ``lookback_rows`` rows. Just before them, outside the lookback,
        a row with a null timestamp holds the last non-null value of each ``remembered`` column,
        regardless of its age.
        """
        segment_size = self.segment_rows
        if lookback_rows > segment_size:
            raise ValueError(f"{SEGMENT_ROWS_SETTING} must be at least {lookback_rows}")
        is_segment_tail = col(POSITION) % segment_size >= segment_size - lookback_rows
        overlap_flags = when(is_segment_tail, lit([False, True])).otherwise(
            lit([False])
        )
        extended_df = self.segmented.withColumn(
            IS_OVERLAP, explode(overlap_flags)
        ).withColumn(SEGMENT, col(SEGMENT) + col(IS_OVERLAP).cast("int"))
        if not remembered:
            return extended_df
        last_non_null = [
            expr(f"max_by({c}, if({c} is null, null, {TIME})) as {c}")
            for c in remembered
        ]
        over_clause = f"over (partition by {STATION} order by {SEGMENT})"
        forward_fill_exprs = [
            f"last({name}) ignore nulls {over_clause} as {name}" for name in remembered
        ]
        carryover_df = (
            self.segmented.groupBy(*SEGMENT_KEY)
            .agg(*last_non_null)
            .selectExpr(
                STATION,
                f"{SEGMENT} + 1 as {SEGMENT}",
                f"true as {IS_OVERLAP}",
                *forward_fill_exprs,
            )
        )
        return extended_df.unionByName(carryover_df, allowMissingColumns=True)

    def _with_extremes(
        self,
        values: Mapping[str, Column],
        agg_fn: Callable,
        combine_fn: Callable,
        order_fn: Callable,
    ) -> Histories:
        def aggregate_preceding(
            columns: Mapping[str, Column], partition_cols: Sequence[str], order_col: str
        ) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(order_fn(order_col))
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return {name: agg_fn(value).over(frame) for name, value in columns.items()}

        def transform_segments(df: DataFrame) -> DataFrame:
            carryover_df = (
                df.groupBy(*SEGMENT_KEY)
                .agg(*(agg_fn(value).alias(name) for name, value in values.items()))
                .withColumns(
                    aggregate_preceding(
                        {name: col(name) for name in values}, [STATION], SEGMENT
                    )
                )
            )
            segment_extremes = aggregate_preceding(values, SEGMENT_KEY, TIME)
            joined_df = df.join(carryover_df, list(SEGMENT_KEY))
            return joined_df.withColumns(
                {name: combine_fn(name, segment_extremes[name]) for name in values}
            )

        station_extremes = aggregate_preceding(values, [STATION], TIME)
        return self.transform(
            lambda df: df.withColumns(station_extremes), transform_segments
        )


def _salted_join_by_segment(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a per-station lookup, replicating its rows once per segment to avoid hot keys."""
    salted_lookup_df = df.select(*SEGMENT_KEY).distinct().join(lookup_df, STATION)
    return df.join(materialize(salted_lookup_df), list(SEGMENT_KEY), how)


def _bracketed_quantiles(
    df: DataFrame, values: Mapping[str, str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles for stations with too many distinct values for an aggregation buffer.

    An approximate sketch finds bounds guaranteed to enclose the quantile. Clamping every value to
    those bounds preserves the quantile and leaves ``percentile`` only a few distinct values.
    The margin covers the sketch's error and the adjacent value needed for interpolation, provided
    the value count exceeds the sketch's accuracy; smaller inputs need no clamping.
    """
    margin = 3 / _SKETCH_ACCURACY
    bounds_sql = ", ".join(
        f"{max(p - margin, 0)}d, {min(p + margin, 1)}d" for p in probabilities
    )

    def estimate_bounds(name: str, value: str) -> Column:
        sketch = f"percentile_approx({value}, array({bounds_sql}), {_SKETCH_ACCURACY})"
        return expr(
            f"if(count({value}) > {_SKETCH_ACCURACY}, {sketch}, null) as {name}"
        )

    def compute_exact_quantiles(name: str, value: str) -> Column:
        quantiles = []
        for i, p in enumerate(probabilities):
            low = f"{name}[{2 * i}]"
            high = f"{name}[{2 * i + 1}]"
            clamped = (
                f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"
            )
            quantiles.append(f"percentile({clamped}, {p}d)")
        return expr(f"array({', '.join(quantiles)}) as {name}")

    bounds_df = df.groupBy(STATION).agg(*starmap(estimate_bounds, values.items()))
    return (
        _salted_join_by_segment(df, bounds_df)
        .groupBy(STATION)
        .agg(*starmap(compute_exact_quantiles, values.items()))
    )
