"""Statistics for many numeric columns across all rows. NaN and infinities are treated as null.

Columns are unpivoted and grouped by column index. When every cell of a wide table is needed, each
task instead aggregates its rows as matrices, and Spark merges the partial results by column. Each
pass reads only the columns it needs, so the input should be a stored table. The amount of data
collected to the driver depends only on the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import batched, chain, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, first, sort_array, var_pop

from airshed.functions.numbers import finite_or_null_sql, double_array_sql
from airshed.operators.batches import Batches, as_floats, map_batches
from airshed.schema import quote_identifier

QUANTILE_BINS = 1024
PARTITION_STATS_SCHEMA = (
    "column bigint, n double, mean double, scatter double, low double, high double"
)

# Spark only uses vectorized reads and whole-stage codegen for rows of up to 100 columns.
_MAX_COLUMNS_PER_SCAN = 48
# Matrices of this size fit in a core's CPU cache.
_CELLS_PER_CHUNK = 1 << 16
# Scales for equal-width binning, cycled across passes. The log scale handles any magnitude.
_LINEAR_SCALE = "{0} / 2"
_SCALES = (
    _LINEAR_SCALE,
    _LINEAR_SCALE,
    "if({0} = 0, 0, signum({0}) * (ln(abs({0})) + 746))",
)


@dataclass(frozen=True)
class ColumnStats:
    """Per-column non-null count, mean, population variance, minimum and maximum.

    A constant column has its exact value as the mean and zero variance. All statistics of an empty
    column are zero.
    """

    count: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> ColumnStats:
        stats_df = (_compute_wide_stats if is_wide(columns) else _compute_narrow_stats)(
            rows, columns
        )
        table = np.zeros((len(columns), len(stats_df.columns) - 1))
        for col_idx, *stats in stats_df.collect():
            table[col_idx] = stats if stats[0] else 0
        return cls.from_figures(table)

    @classmethod
    def from_figures(cls, table: np.ndarray) -> ColumnStats:
        """Build from a matrix with one (count, mean, variance, min, max) row per column."""
        return cls._exact(table[:, 0].astype(np.int64), *table.T[1:])

    def filled(self, values: np.ndarray, rows: int) -> ColumnStats:
        """Return the statistics after imputing nulls with ``values``, given ``rows`` total rows.

        Each fill value must be within its column's range.
        """
        non_null_fraction = self.count / max(rows, 1)
        delta = values - self.mean
        mean = self.mean + (1 - non_null_fraction) * delta
        variance = non_null_fraction * (
            self.variance + (1 - non_null_fraction) * delta**2
        )
        return self._exact(
            np.full_like(self.count, rows), mean, variance, self.low, self.high
        )

    def __getitem__(self, columns: Sequence[int]) -> ColumnStats:
        return ColumnStats(*(stat[columns] for stat in astuple(self)))

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation of each column, or 1 for constant columns."""
        return np.sqrt(np.where(self.variance > 0, self.variance, 1.0))

    @classmethod
    def _exact(cls, *parts: np.ndarray) -> ColumnStats:
        count, mean, variance, low, high = parts
        return cls(
            count, np.where(low == high, low, mean), variance * (low < high), low, high
        )


class _ValueRange(NamedTuple):
    """An inclusive range of a column's values. Both bounds occur in the data."""

    column: int
    low: float
    high: float


def cells(rows: DataFrame, columns: Sequence[str], **kept: str) -> DataFrame:
    """Unpivot to one row per cell: ``column`` index, ``value`` and any ``kept`` SQL expressions."""
    extra_exprs = [f"{expr} as {name}" for name, expr in kept.items()]

    def unpivot(group_idx: int, names: Sequence[str]) -> DataFrame:
        values_sql = ", ".join(f"double({quote_identifier(name)})" for name in names)
        array_df = rows.selectExpr(f"array({values_sql}) as list", *extra_exprs)
        return array_df.selectExpr("posexplode(list)", *kept).selectExpr(
            f"pos + {group_idx * _MAX_COLUMNS_PER_SCAN} as column",
            f"{finite_or_null_sql('col')} as value",
            *kept,
        )

    column_groups = enumerate(batched(columns, _MAX_COLUMNS_PER_SCAN))
    return reduce(DataFrame.union, (unpivot(*group) for group in column_groups))


def sample_columns(
    rows: DataFrame, columns: Sequence[str], fraction: float
) -> DataFrame:
    """Return a sorted ``sample`` per ``column``, omitting columns with no sampled values."""
    sampled_df = cells(rows.sample(fraction, seed=0), columns).filter(
        "value is not null"
    )
    return sampled_df.groupBy("column").agg(
        sort_array(collect_list("value")).alias("sample")
    )


def map_matrices(
    rows: DataFrame,
    columns: Sequence[str],
    func: Callable[[Iterator[np.ndarray]], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of matrices, with NaN for missing values.

    Each row is sent to Python as a single array, which is much cheaper than separate columns.
    """
    num_cols = len(columns)

    def to_matrices(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            matrix = as_floats(batch[0].flatten()).reshape(-1, num_cols)
            for start in range(
                0, len(matrix), chunk_rows := _CELLS_PER_CHUNK // num_cols + 1
            ):
                chunk = matrix[start : start + chunk_rows]
                yield np.where(np.isinf(chunk), np.nan, chunk)

    values_sql = ", ".join(f"double({quote_identifier(name)})" for name in columns)
    array_df = rows.selectExpr(f"array({values_sql}) as list")
    return map_batches(array_df, lambda batches: func(to_matrices(batches)), schema)


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    stats: ColumnStats | None = None,
    bins: int = QUANTILE_BINS,
) -> np.ndarray:
    """Compute interpolated quantiles by column and probability, with NaN for empty columns.

    ``percentile`` would collect all distinct values of a column in one task. Instead, each pass
    builds a histogram over a range, then narrows the range to the bin containing the target rank.
    """
    stats = stats or ColumnStats.of(rows, columns)
    positions = np.outer(stats.count - 1, probabilities)
    pending = {
        (col_idx, rank): (
            _ValueRange(col_idx, stats.low[col_idx], stats.high[col_idx]),
            rank,
        )
        for col_idx in np.flatnonzero(stats.count)
        for position in positions[col_idx]
        for rank in (math.floor(position), math.ceil(position))
    }
    refinements = (
        partial(_compute_histograms, scale=scale) for scale in cycle(_SCALES)
    )
    resolved = {}
    passes = chain(
        [_compute_full_range_histograms] if is_wide(columns) else [], refinements
    )
    while pending:
        ranges = sorted({bounds for bounds, _ in pending.values()})
        histograms = next(passes)(rows, columns, ranges, bins)
        for target, (bounds, rank) in list(pending.items()):
            counts, lows, highs = histograms[bounds]
            bin_idx = np.searchsorted(counts.cumsum(), rank, "right")
            rank -= int(counts[:bin_idx].sum())
            pending[target] = (
                _ValueRange(bounds.column, lows[bin_idx], highs[bin_idx]),
                rank,
            )
            if lows[bin_idx] == highs[bin_idx] or rank in (0, counts[bin_idx] - 1):
                resolved[target] = highs[bin_idx] if rank else lows[bin_idx]
                del pending[target]

    quantiles = np.full(positions.shape, np.nan)
    for (col_idx, prob_idx), position in np.ndenumerate(positions):
        if stats.count[col_idx]:
            lower = resolved[col_idx, math.floor(position)]
            upper = resolved[col_idx, math.ceil(position)]
            interpolated = lower * (1 - position % 1) + upper * (position % 1)
            quantiles[col_idx, prob_idx] = lower if lower == upper else interpolated
    return quantiles


def median_fill_values(
    rows: DataFrame, columns: Sequence[str], stats: ColumnStats | None = None
) -> np.ndarray:
    """Return each column's exact median, or 0 for empty columns."""
    return np.nan_to_num(exact_quantiles(rows, columns, [0.5], stats)[:, 0])


def correlations(
    rows: DataFrame,
    columns: Sequence[str],
    fill_values: np.ndarray,
    filled: ColumnStats,
) -> np.ndarray:
    """Compute the Pearson correlation matrix of the imputed columns, with NaN for constant ones.

    One ``corr`` per pair would need thousands of aggregates, so each task computes a partial
    scatter matrix and Spark sums them elementwise.
    """
    upper_indices = np.triu_indices(len(columns))

    def compute_cross_products(matrices: Iterator[np.ndarray]) -> Batches:
        total = np.zeros((len(columns),) * 2)
        for matrix in matrices:
            centred = np.where(np.isfinite(matrix), matrix, fill_values) - filled.mean
            total += centred.T @ centred
        yield pa.record_batch(
            {"cell": np.arange(len(upper_indices[0])), "product": total[upper_indices]}
        )

    partials_df = map_matrices(
        rows, columns, compute_cross_products, "cell bigint, product double"
    )
    sums = (
        partials_df.groupBy("cell")
        .sum("product")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    scatter = np.zeros((len(columns),) * 2)
    scatter[upper_indices] = scatter.T[upper_indices] = sums if len(sums) else 0
    return pearson(scatter, filled)


def pearson(scatter: np.ndarray, filled: ColumnStats) -> np.ndarray:
    """Compute Pearson correlations from a scatter matrix, with NaN for constant columns."""
    norms = np.sqrt(np.where(filled.variance > 0, np.diag(scatter), np.nan))
    return np.clip(scatter / np.outer(norms, norms), -1.0, 1.0)


def is_wide(columns: Sequence[str]) -> bool:
    """Return whether :func:`cells` would need more than one scan."""
    return len(columns) > _MAX_COLUMNS_PER_SCAN


def _compute_narrow_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    agg_exprs = [func("value") for func in (F.count, avg, var_pop, F.min, F.max)]
    return cells(rows, columns).groupBy("column").agg(*agg_exprs)


def _compute_wide_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return merge_partition_stats(
        map_matrices(rows, columns, compute_partition_stats, PARTITION_STATS_SCHEMA)
    )


def merge_partition_stats(partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge the output of :func:`compute_partition_stats` by column and append ``extra_aggs``."""
    n = col("n")
    mean = col("mean")
    window = Window.partitionBy("column")
    partials_df = partials_df.filter(n > 0)
    partials_df = partials_df.withColumn(
        "pooled", F.sum(n * mean).over(window) / F.sum(n).over(window)
    )
    variance = F.sum(col("scatter") + n * (mean - col("pooled")) ** 2) / F.sum(n)
    agg_exprs = F.sum(n), first("pooled"), variance, F.min("low"), F.max("high")
    return partials_df.groupBy("column").agg(*agg_exprs, *extra_aggs)


def compute_partition_stats(matrices: Iterator[np.ndarray]) -> Batches:
    """Compute per-column count, mean, sum of squared deviations, min and max (Chan et al., 1979)."""
    n = 0.0
    mean = 0.0
    scatter = 0.0
    low = np.inf
    high = -np.inf
    with np.errstate(all="ignore"):
        for matrix in matrices:
            is_valid = ~np.isnan(matrix)
            count = is_valid.sum(axis=0)
            chunk_mean = np.where(is_valid, matrix, 0).sum(axis=0) / np.maximum(
                count, 1
            )
            deviations = np.where(is_valid, matrix - chunk_mean, 0)
            delta, weight = chunk_mean - mean, count / np.maximum(n + count, 1)
            scatter = (
                scatter
                + np.einsum("ij,ij->j", deviations, deviations)
                + n * weight * delta * delta
            )
            n, mean = n + count, mean + weight * delta
            low, high = np.fmin(low, np.fmin.reduce(matrix)), np.fmax(
                high, np.fmax.reduce(matrix)
            )
    if np.any(n):
        stats = {"n": n, "mean": mean, "scatter": scatter, "low": low, "high": high}
        yield pa.record_batch({"column": np.arange(len(n))} | stats)


def _compute_full_range_histograms(
    rows: DataFrame, columns: Sequence[str], ranges: Sequence[_ValueRange], bins: int
) -> dict[_ValueRange, np.ndarray]:
    """Like :func:`_compute_histograms` on a linear scale, for ranges that span whole columns."""
    col_indices, lows, highs = map(np.array, zip(*ranges, strict=True))
    spans = highs / 2 - lows / 2
    bin_offsets = np.arange(len(ranges)) * (bins + 1)
    spans[spans == 0] = 1

    def compute_partial_histograms(matrices: Iterator[np.ndarray]) -> Batches:
        n, low, high = np.repeat(
            [[0], [np.inf], [-np.inf]], len(spans) * (bins + 1), axis=1
        )
        for matrix in matrices:
            is_valid = ~np.isnan(matrix)
            bin_indices = np.floor((matrix / 2 - lows / 2) / spans * bins)
            flat_indices = (bin_indices + bin_offsets)[is_valid].astype(np.intp)
            values = matrix[is_valid]
            np.add.at(n, flat_indices, 1.0)
            np.minimum.at(low, flat_indices, values)
            np.maximum.at(high, flat_indices, values)
        non_empty = np.flatnonzero(n)
        arrays = (
            *np.divmod(non_empty, bins + 1),
            n[non_empty],
            low[non_empty],
            high[non_empty],
        )
        yield pa.record_batch(list(arrays), ["column", "bin", "n", "low", "high"])

    schema = "column bigint, bin bigint, n double, low double, high double"
    partials_df = map_matrices(
        rows, [columns[i] for i in col_indices], compute_partial_histograms, schema
    )
    agg_exprs = F.sum("n"), F.min("low"), F.max("high")
    return _histograms_by_range(
        ranges, partials_df.groupBy("column", "bin").agg(*agg_exprs)
    )


def _compute_histograms(
    rows: DataFrame,
    columns: Sequence[str],
    ranges: Sequence[_ValueRange],
    bins: int,
    scale: str,
) -> dict[_ValueRange, np.ndarray]:
    """Compute the count, min and max per bin for each range. The upper bound gets its own bin."""
    col_indices, lows, highs = zip(*ranges, strict=True)
    low_sql, high_sql = (
        f"{double_array_sql(bounds)}[column]" for bounds in (lows, highs)
    )
    value, start, end = map(scale.format, ("value", "low", "high"))
    bin_sql = (
        f"coalesce(int(try_divide({value} - {start}, {end} - {start}) * {bins}), 0)"
    )
    bins_df = (
        cells(rows, [columns[i] for i in col_indices])
        .selectExpr("*", f"{low_sql} as low", f"{high_sql} as high")
        .filter("value between low and high")
        .groupBy("column", F.expr(f"if(value = high, {bins + 1}, {bin_sql}) as bin"))
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    return _histograms_by_range(ranges, bins_df)


def _histograms_by_range(
    ranges: Sequence[_ValueRange], bins_df: DataFrame
) -> dict[_ValueRange, np.ndarray]:
    sorted_bins = bins_df.toArrow().sort_by(
        [("column", "ascending"), ("bin", "ascending")]
    )
    range_indices, _, *bin_stats = (column.to_numpy() for column in sorted_bins.columns)
    histograms = np.split(
        np.array(bin_stats), np.flatnonzero(np.diff(range_indices)) + 1, axis=1
    )
    return dict(zip(ranges, histograms, strict=True))
