"""Vectorized trailing-window statistics and gap filling over each station's history.

Spark's window operator evaluates every frame one value at a time. That is fine for a few columns
(:meth:`Histories.with_lookback`), but for over a hundred rolling, lagged and filled columns it is
an order of magnitude more expensive than array operations. Here Spark partitions, segments and
sorts the histories, and each task computes all columns in one vectorized pass.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, StructField, StructType

from airshed.operators.batches import Batches, as_floats, map_each_group, map_groups
from airshed.operators.histories import (
    IS_OVERLAP,
    SECONDS,
    SEGMENT,
    SEGMENT_KEY,
    Histories,
)
from airshed.operators.ranking import get_latest_rows
from airshed.schema import STATION, TIME

_FILL_SEED = "_seed"
_SINGLE_GROUP_STARTS = np.array([0])


class TrailingWindow:
    """Window statistics for one measure over concatenated histories, with NaN for missing values.

    ``age`` is each row's zero-based position within its history, and ``reach`` is the largest
    window size that will be requested. Window sizes are in rows, not hours.
    """

    def __init__(self, values: np.ndarray, age: np.ndarray, reach: int):
        self.values = values
        self.age = age
        self.reach = reach
        self._summed: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def lag(self, periods: int) -> np.ndarray:
        return self._shift(self.values, periods)

    def change(self, periods: int) -> np.ndarray:
        return self.values - self.lag(periods)

    def relative_change(self, periods: int) -> np.ndarray:
        """Return the fractional change of forward-filled values. A change from zero yields 0."""
        current = self._last_known
        previous = self._shift(self._last_known, periods)
        return np.where((previous == 0) & (current != 0), 0.0, current / previous - 1)

    def mean(self, window_size: int) -> np.ndarray:
        """Return the mean of non-missing values in the current and ``window_size - 1`` prior rows."""
        count, total = self._sums(window_size)
        return self._last_known + total / count

    def deviation(self, window_size: int) -> np.ndarray:
        """Return the rolling sample standard deviation, which requires at least two values."""
        (count, total), offsets = self._sums(window_size), self._frames[1][:window_size]
        sum_sq_dev = np.einsum("ij,ij->j", offsets, offsets) - total**2 / count
        return np.sqrt(np.maximum(sum_sq_dev, 0) / (count - 1))

    def _sums(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each frame's count of non-missing values and the sum of their offsets."""
        if window_size not in self._summed:
            is_missing, offsets = (frame[:window_size] for frame in self._frames)
            missing_count = is_missing.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(window_size)
            )
            self._summed[window_size] = len(is_missing) - missing_count.astype(
                float
            ), offsets.sum(axis=0)
        return self._summed[window_size]

    def _shift(self, values: np.ndarray, periods: int) -> np.ndarray:
        return np.where(self.age >= periods, np.roll(values, periods), np.nan)

    @cached_property
    def _last_known(self) -> np.ndarray:
        is_fill_source = ~np.isnan(self.values) | (self.age == 0)
        return self.values[
            np.maximum.accumulate(np.arange(len(self.values)) * is_fill_source)
        ]

    @cached_property
    def _frames(self) -> tuple[np.ndarray, np.ndarray]:
        """The missing-value mask and offsets from the last known value, indexed by lag and row.

        Centering on a value inside the frame avoids catastrophic cancellation in the sum of
        squares, so a constant window has a standard deviation of exactly zero.
        """
        padded = np.concatenate([np.full(self.reach - 1, np.nan), self.values])
        offsets = sliding_window_view(padded, len(self.values))[::-1] - self._last_known
        lags = np.arange(self.reach, dtype=np.min_scalar_type(self.reach))
        is_missing = lags[:, None] > np.minimum(self.age, self.reach).astype(lags.dtype)
        is_missing |= np.isnan(offsets)
        np.copyto(offsets, 0.0, where=is_missing)
        return is_missing, offsets


@dataclass(frozen=True)
class TrailingFeature:
    """Defines column ``name`` as a statistic of ``measure`` over the trailing ``rows`` rows."""

    name: str
    measure: str
    statistic: Callable[[TrailingWindow, int], np.ndarray]
    rows: int


def add_trailing_features(
    histories: Histories, features: Sequence[TrailingFeature]
) -> Histories:
    """Append trailing feature columns. Undefined or non-finite results become null."""

    def process_batch(batch: pa.RecordBatch, group_starts: np.ndarray) -> Batches:
        yield _compute_batch_features(batch, group_starts, features)

    def process_segment(segment: pa.RecordBatch) -> Batches:
        yield _compute_segment_features(segment, features)

    def transform_unsegmented(df: DataFrame) -> DataFrame:
        schema = _extend_schema(df, features)
        return map_groups(df, [STATION], [TIME], process_batch, schema, histories.tasks)

    def transform_segmented(df: DataFrame) -> DataFrame:
        segments_df = _with_lookback_rows(histories, features)
        return map_each_group(
            segments_df,
            SEGMENT_KEY,
            [TIME],
            process_segment,
            _extend_schema(df, features),
        )

    return histories.transform(transform_unsegmented, transform_segmented)


def fill_gaps(
    histories: Histories,
    features: Sequence[TrailingFeature] = (),
    order: Sequence[str] = (),
) -> Histories:
    """Forward-fill nulls within each station, then backfill any leading nulls.

    Trailing ``features`` are computed from the unfilled values, then filled like any other column.
    Columns in ``order`` are placed first, because reordering them afterwards would copy every row.
    """
    return _fill_histories(histories, features, order=order)


def get_latest_filled_rows(
    histories: Histories, count: int, features: Sequence[TrailingFeature] = ()
) -> DataFrame:
    """Return each station's latest ``count`` rows of :func:`fill_gaps`, pruning within each task."""
    tails = _fill_histories(histories, features, newest=count)
    return tails.transform(
        _identity, lambda df: get_latest_rows(df, count).drop("recency")
    ).rows()


def add_hour_statistics(
    histories: Histories, window_specs: Mapping[tuple[str, str], tuple[str, int]]
) -> Histories:
    """Append rolling means and sample standard deviations over time-based windows.

    Args:
        window_specs: Maps (mean column, standard deviation column) to (source column, hours).
            Each window excludes rows that are ``hours`` or more before the current row.
    """
    output_cols = [name for names in window_specs for name in names]

    def process_batch(batch: pa.RecordBatch, group_starts: np.ndarray) -> Batches:
        seconds, (rows_before, _) = batch[SECONDS].to_numpy(), _group_positions(
            len(batch), group_starts
        )
        window_hours = {hours for _, hours in window_specs.values()}
        bounds = {
            hours: _frame_bounds(seconds, rows_before, hours * 3600)
            for hours in window_hours
        }
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        for names, (measure, hours) in window_specs.items():
            columns |= zip(
                names, _frame_moments(batch[measure], *bounds[hours]), strict=True
            )
        yield pa.record_batch(columns)

    def add_statistics(df: DataFrame, *key: str) -> DataFrame:
        fields = {field.name: field for field in df.schema.toNullable()}
        fields |= {name: StructField(name, DoubleType()) for name in output_cols}
        schema = StructType(list(fields.values()))
        return map_groups(df, key, [TIME], process_batch, schema, histories.tasks)

    return histories.along_clock(
        max((hours for _, hours in window_specs.values()), default=0), add_statistics
    )


def _frame_bounds(
    seconds: np.ndarray, rows_before: np.ndarray, window_seconds: int
) -> list[np.ndarray]:
    """Return frame start and end indices. Groups are spaced a window apart so no frame spans two."""
    timeline = np.where(
        rows_before > 0, np.diff(seconds, prepend=0), window_seconds
    ).cumsum()
    return [
        np.searchsorted(timeline, bound, "right")
        for bound in (timeline - window_seconds, timeline)
    ]


def _frame_moments(
    column: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> list[pa.Array]:
    """Compute each frame's mean and sample standard deviation using Welford's algorithm (1962)."""
    is_valid = column.is_valid().to_numpy(zero_copy_only=False)
    values = np.where(is_valid, as_floats(column), 0.0)
    count, total, mean, sum_sq_dev = np.zeros((4, len(column)))
    with np.errstate(all="ignore"):
        for step in range((ends - starts).max(initial=0)):
            is_included = (starts + step < ends) & is_valid.take(
                starts + step, mode="clip"
            )
            value = np.where(is_included, values.take(starts + step, mode="clip"), 0.0)
            count += is_included
            total += value
            delta = np.where(is_included, value - mean, 0.0)
            mean_delta = delta / np.maximum(count, 1)
            mean += mean_delta
            sum_sq_dev += delta * (delta - mean_delta)
        stddev = np.sqrt(sum_sq_dev / (count - 1))
        return [
            pa.array(total / count, mask=count < 1),
            pa.array(stddev, mask=count < 2),
        ]


def _identity[T](value: T) -> T:
    return value


def _fill_histories(
    histories: Histories,
    features: Sequence[TrailingFeature],
    newest: int | None = None,
    order: Sequence[str] = (),
) -> Histories:
    def reorder_columns(names: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*order, *names]))

    def build_schema(df: DataFrame) -> StructType:
        schema = _extend_schema(df, features)
        return StructType([schema[name] for name in reorder_columns(schema.names)])

    def process_batch(batch: pa.RecordBatch, group_starts: np.ndarray) -> Batches:
        filled = _fill_batch_gaps(
            _compute_batch_features(batch, group_starts, features), group_starts, newest
        )
        yield filled.select(reorder_columns(filled.schema.names))

    def process_segment(segment: pa.RecordBatch) -> Batches:
        if len(
            batch := _compute_segment_features(
                segment.drop_columns(_FILL_SEED), features
            )
        ):
            seed = pickle.loads(segment[_FILL_SEED].drop_null()[0].as_py())
            row_limit = min(newest or len(batch), len(batch))
            filled = _fill_batch_gaps(
                pa.concat_batches([seed, batch]), _SINGLE_GROUP_STARTS, row_limit
            )
            yield filled.select(reorder_columns(filled.schema.names))

    def transform_unsegmented(df: DataFrame) -> DataFrame:
        return map_groups(
            df, [STATION], [TIME], process_batch, build_schema(df), histories.tasks
        )

    def transform_segmented(df: DataFrame) -> DataFrame:
        segments_df = _with_lookback_rows(histories, features)
        seeded_df = segments_df.unionByName(
            _compute_fill_seeds(segments_df, features), allowMissingColumns=True
        )
        return map_each_group(
            seeded_df, SEGMENT_KEY, [TIME], process_segment, build_schema(df)
        )

    return histories.transform(transform_unsegmented, transform_segmented)


def _with_lookback_rows(
    histories: Histories, features: Sequence[TrailingFeature]
) -> DataFrame:
    return histories.overlapping_segments(
        _max_lookback_rows(features), _required_measures(features)
    )


def _compute_fill_seeds(
    segments_df: DataFrame, features: Sequence[TrailingFeature]
) -> DataFrame:
    """Compute one pickled seed row per segment, holding the values that fill its leading nulls.

    Each segment is reduced to an all-null placeholder followed by its first and last filled rows.
    Filling these boundary rows across the station turns each placeholder into its segment's seed.
    """
    schema = f"{STATION} bigint, {SEGMENT} bigint, {_FILL_SEED} binary"

    def extract_boundary_rows(segment: pa.RecordBatch) -> Batches:
        if len(batch := _compute_segment_features(segment, features)):
            boundary_rows = _fill_batch_gaps(batch, _SINGLE_GROUP_STARTS).take(
                [None, 0, len(batch) - 1]
            )
            yield batch.select(SEGMENT_KEY)[:1].append_column(
                _FILL_SEED, [pickle.dumps(boundary_rows)]
            )

    def fill_placeholders(station_batch: pa.RecordBatch) -> Batches:
        boundary_batches = [
            pickle.loads(payload) for payload in station_batch[_FILL_SEED].to_pylist()
        ]
        filled = _fill_batch_gaps(
            pa.concat_batches(boundary_batches), _SINGLE_GROUP_STARTS
        )
        seeds = [
            pickle.dumps(filled.take([placeholder_idx]))
            for placeholder_idx in range(0, len(filled), 3)
        ]
        yield station_batch.select(SEGMENT_KEY).append_column(_FILL_SEED, seeds)

    boundaries_df = map_each_group(
        segments_df, SEGMENT_KEY, [TIME], extract_boundary_rows, schema
    )
    seeds_df = map_each_group(
        boundaries_df, [STATION], [SEGMENT], fill_placeholders, schema
    )
    return seeds_df.withColumn(IS_OVERLAP, lit(True))


def _compute_batch_features(
    batch: pa.RecordBatch, group_starts: np.ndarray, features: Sequence[TrailingFeature]
) -> pa.RecordBatch:
    rows_before, _ = _group_positions(len(batch), group_starts)
    columns = dict(zip(batch.schema.names, batch.columns, strict=True))
    feature_cols = dict.fromkeys(feature.name for feature in features)
    for measure in _required_measures(features):
        measure_features = [
            feature for feature in features if feature.measure == measure
        ]
        window = TrailingWindow(
            as_floats(columns[measure]),
            rows_before,
            _max_lookback_rows(measure_features),
        )
        for feature in measure_features:
            with np.errstate(all="ignore"):
                values = feature.statistic(window, feature.rows)
            feature_cols[feature.name] = _to_double_array(values, np.isfinite(values))
    return pa.record_batch(columns | feature_cols)


def _compute_segment_features(
    segment: pa.RecordBatch, features: Sequence[TrailingFeature]
) -> pa.RecordBatch:
    overlap_count = segment[IS_OVERLAP].true_count
    return _compute_batch_features(
        segment.drop_columns(IS_OVERLAP), _SINGLE_GROUP_STARTS, features
    )[overlap_count:]


def _fill_batch_gaps(
    batch: pa.RecordBatch, group_starts: np.ndarray, newest: int | None = None
) -> pa.RecordBatch:
    """Fill nulls within each group, keeping only its last ``newest`` rows if specified."""
    rows_before, rows_after = _group_positions(len(batch), group_starts)
    output_indices = np.flatnonzero(rows_after < (newest or len(batch)))

    def fill_column(column: pa.Array) -> pa.Array:
        if column.null_count in (0, len(column)):
            return (
                column
                if len(output_indices) == len(column)
                else column.take(output_indices)
            )
        is_valid = _validity_mask(column)
        buffer_slice = slice(column.offset, column.offset + len(column))
        null_indices = np.flatnonzero(~is_valid)
        fill_indices = _nearest_valid_indices(null_indices, rows_before, rows_after)
        if column.type != pa.float64() or len(output_indices) < len(column):
            source_indices = np.arange(len(column))
            source_indices[null_indices] = fill_indices
            return column.take(source_indices[output_indices])
        # Nulls are sparse, so patching a copy is much cheaper than a take() over every row.
        values = np.frombuffer(column.buffers()[1], np.float64, buffer_slice.stop)[
            buffer_slice
        ].copy()
        values[null_indices], is_valid[null_indices] = (
            values[fill_indices],
            is_valid[fill_indices],
        )
        return _to_double_array(values, is_valid)

    return pa.record_batch(
        [fill_column(column) for column in batch.columns], names=batch.schema.names
    )


def _nearest_valid_indices(
    null_indices: np.ndarray, rows_before: np.ndarray, rows_after: np.ndarray
) -> np.ndarray:
    """Map each null to the previous valid index in its group, else the next, else its own index."""
    run_bounds = np.concatenate(
        [
            [0],
            np.flatnonzero(null_indices[1:] - null_indices[:-1] > 1) + 1,
            [len(null_indices)],
        ]
    )
    run_starts = run_bounds[:-1]
    run_ends = run_bounds[1:]
    prev_valid = (null_indices[run_starts] - 1).repeat(run_ends - run_starts)
    next_valid = (null_indices[run_ends - 1] + 1).repeat(run_ends - run_starts)
    fallback = np.where(
        next_valid - null_indices <= rows_after[null_indices], next_valid, null_indices
    )
    return np.where(
        null_indices - prev_valid <= rows_before[null_indices], prev_valid, fallback
    )


def _validity_mask(column: pa.Array) -> np.ndarray:
    """Unpack the Arrow validity bitmap into a boolean mask. The column must contain nulls."""
    bits = np.unpackbits(
        np.frombuffer(column.buffers()[0], np.uint8), bitorder="little"
    )
    return bits[column.offset : column.offset + len(column)].view(bool)


def _to_double_array(values: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    """Wrap the values in a zero-copy Arrow array. ``pa.array`` would process a mask row by row."""
    buffers = np.packbits(is_valid, bitorder="little"), np.ascontiguousarray(
        values, np.float64
    )
    return pa.Array.from_buffers(
        pa.float64(), len(values), list(map(pa.py_buffer, buffers))
    )


def _group_positions(
    num_rows: int, group_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of preceding and following rows in each row's group."""
    group_sizes = np.diff(group_starts, append=num_rows)
    rows_before = np.arange(num_rows) - np.repeat(group_starts, group_sizes)
    return rows_before, np.repeat(group_sizes, group_sizes) - 1 - rows_before


def _extend_schema(df: DataFrame, features: Sequence[TrailingFeature]) -> StructType:
    feature_fields = [StructField(feature.name, DoubleType()) for feature in features]
    return StructType([*df.schema.toNullable(), *feature_fields])


def _required_measures(features: Sequence[TrailingFeature]) -> list[str]:
    return list(dict.fromkeys(feature.measure for feature in features))


def _max_lookback_rows(features: Sequence[TrailingFeature]) -> int:
    return max((feature.rows for feature in features), default=0)
