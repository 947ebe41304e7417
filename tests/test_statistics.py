"""Test pooled statistics against brute-force reference results."""

import numpy as np
import pytest
from hypothesis import settings

from airshed.plans import inputs_sql, storage
from airshed.session import materialize
from airshed.stats import blocks as blocks_module
from airshed.stats import columns as columns_module
from airshed.stats.blocks import RowBlocks
from airshed.stats.columns import ColumnStats, cells, correlations, exact_quantiles
from airshed.stats.draws import uniform
from airshed.stats.moments import Moments
from tests.support import (
    get_data_dir,
    get_final_plan,
    matrix_to_df,
    get_optimized_plan,
    query_duckdb_pandas,
)


def make_row_blocks(spark, matrix):
    df = matrix_to_df(spark, matrix).repartition(7)
    return RowBlocks.cached(df, df.columns)


@pytest.mark.parametrize("bins", [16, 1024])
def test_medians_are_exact_for_any_distribution(spark, bins):
    rng, num_rows = np.random.default_rng(0), 6000
    normal = rng.normal(size=num_rows)
    matrix = np.column_stack(
        [
            normal,
            np.where(np.arange(num_rows) % 7 == 0, np.nan, normal),
            np.where(np.arange(num_rows) < num_rows // 2, -9.0, normal),
            np.where(np.arange(num_rows) < num_rows // 2 - 40, 9.0, normal),
            2.0 ** rng.uniform(-900, 900, num_rows),
            np.full(num_rows, 0.1),
        ]
    )
    df = materialize(
        matrix_to_df(spark, np.column_stack([matrix, np.full(num_rows, np.nan)]))
    )
    actual = exact_quantiles(df, df.columns, [0.5, 0, 0.25, 1], bins=bins)
    np.testing.assert_array_equal(actual[:, 0], [*np.nanmedian(matrix, axis=0), np.nan])
    np.testing.assert_allclose(
        actual[:6, 1:].T, np.nanquantile(matrix, [0, 0.25, 1], 0), rtol=1e-14
    )
    counts = ColumnStats.of(df, df.columns).count
    np.testing.assert_array_equal(counts, [*np.sum(~np.isnan(matrix), axis=0), 0])


def test_imputed_variances_and_correlations_are_numerically_stable(spark):
    matrix = np.random.default_rng(1).normal(size=(500, 3)) + [0, 1e9, 0]
    matrix[:, 2], matrix[::9, 0] = 0.1, np.inf
    df = matrix_to_df(spark, matrix).repartition(7)
    fill_values = np.array([0.5, 1e9, 0.1])
    stats = ColumnStats.of(df, df.columns).filled(fill_values, 500)
    matrix[::9, 0] = 0.5
    assert (stats.mean[2], stats.variance[2], stats.scale[2]) == (0.1, 0, 1)
    np.testing.assert_allclose(stats.variance[:2], matrix[:, :2].var(axis=0), atol=1e-7)
    actual = correlations(df, df.columns, fill_values, stats)
    np.testing.assert_allclose(actual[:2, :2], np.corrcoef(matrix[:, :2].T), atol=1e-7)
    assert np.isnan(actual[2]).all()


def test_tree_reduce_of_moments_is_numerically_stable(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "MERGE_FAN_IN", 2)
    matrix = np.random.default_rng(1).normal(size=(500, 3)) + [0, 1e9, 0]
    matrix[:, 2] = 0.1
    with make_row_blocks(spark, matrix) as blocks:
        moments = blocks.reduce(Moments.of, Moments.merge)
    assert moments.count == 500
    assert (moments.mean[2], moments.variance[2], moments.scale[2]) == (0.1, 0, 1)
    np.testing.assert_allclose(
        moments.scatter[:2, :2] / 499, np.cov(matrix[:, :2].T), atol=1e-7
    )
    assert not moments.scatter[2].any()


def test_reduce_works_with_caching_disabled(spark, configure):
    configure(blocks_module.STORAGE_SETTING, "NONE")
    with make_row_blocks(spark, np.arange(10.0)[:, None]) as blocks:
        assert "InMemory" not in get_optimized_plan(blocks.packed)
        assert blocks.reduce(np.sum, sum) == 45


def test_scan_of_materialized_data_prunes_unused_columns(spark):
    df = materialize(matrix_to_df(spark, np.arange(12.0).reshape(4, 3)))
    plan = get_final_plan(cells(df, ["c2"]))
    assert "ReadSchema: struct<c2:double>" in plan
    assert "Arrow" not in plan
    assert exact_quantiles(df, ["c2"], [0.5]) == [[6.5]]


def test_empty_input_returns_no_statistics(spark):
    with make_row_blocks(spark, np.empty((0, 2))) as blocks:
        assert blocks.reduce(len, sum) is None
    empty_df = matrix_to_df(spark, np.empty((0, 2)))
    assert np.isnan(exact_quantiles(empty_df, empty_df.columns, [0.5])).all()


def test_random_draws_are_uniform_and_independent_across_streams():
    first, second = (uniform(np.arange(50_000), stream) for stream in (1, 2))
    assert np.abs(np.sort(first) - np.linspace(0, 1, len(first))).max() < 0.01
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_approximate_quartiles_are_within_rank_error_tolerance(spark):
    data_dir = get_data_dir("sf0.01")
    series_pdf = query_duckdb_pandas(inputs_sql.SERIES, data_dir)
    rows = storage.pooled_quartiles_approx(spark, data_dir).collect()
    assert len(rows) == 21
    for row in rows:
        non_null = series_pdf[row.measure].dropna()
        assert row.value_count == len(non_null)
        assert (row.min_value, row.max_value) == (non_null.min(), non_null.max())
        for probability, actual in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (non_null < actual).mean() <= probability + 0.001
            assert (non_null <= actual).mean() >= probability - 0.001


def test_approximate_distinct_counts_are_within_five_percent(spark):
    data_dir = get_data_dir("sf0.01")
    statement = """
        select coalesce(day, 'all') as load_day, count(*) as loaded_rows,
            min(datetime) as first_datetime, max(datetime) as last_datetime,
            count(distinct station_id) as stations, count(distinct (station_id, datetime)) as hours
        from (select *, strftime(loaded_at, '%Y-%m-%d') as day from observations)
        group by rollup (day) order by load_day"""
    expected = query_duckdb_pandas(statement, data_dir)
    actual = (
        storage.load_profile_approx(spark, data_dir)
        .orderBy("load_day")
        .toArrow()
        .to_pandas()
    )
    assert actual.iloc[:, :4].equals(expected.iloc[:, :4])
    np.testing.assert_allclose(actual.iloc[:, 4:], expected.iloc[:, 4:], rtol=0.05)


@pytest.fixture
def passes(monkeypatch):
    """Record the input column count and output row count of each `map_batches` call."""
    calls, original = [], columns_module.map_batches

    def spy_map_batches(df, function, schema):
        result_df = original(df, function, schema)
        calls.append((len(df.columns), result_df.count()))
        return result_df

    monkeypatch.setattr(columns_module, "map_batches", spy_map_batches)
    return calls


@pytest.fixture(scope="module")
def wide(spark):
    """Return a wide matrix with drift and missing values, and its two-partition DataFrame."""
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(3000, 60)) + np.linspace(0, 5, 3000)[:, None]
    matrix[rng.random(matrix.shape) < 0.1] = matrix[:2900, 0] = np.nan
    return matrix, matrix_to_df(spark, matrix).repartition(2)


def test_correlations_send_rows_to_python_as_one_array_column(wide, passes):
    matrix, df = wide
    filled = np.nan_to_num(matrix)
    stats = ColumnStats(
        np.full(60, 3000), filled.mean(0), filled.var(0), filled.min(0), filled.max(0)
    )
    actual = correlations(df, df.columns, np.zeros(60), stats)
    np.testing.assert_allclose(actual, np.corrcoef(filled.T), atol=1e-12)
    assert passes == [(1, 60 * 61)]


def test_tasks_preaggregate_to_one_row_per_column_or_bin(wide, passes):
    matrix, df = wide
    stats = ColumnStats.of(df, df.columns)
    np.testing.assert_allclose(stats.mean, np.nanmean(matrix, 0), rtol=1e-12)
    np.testing.assert_allclose(stats.variance, np.nanvar(matrix, 0), rtol=1e-12)
    assert passes == [(1, 2 * 60)]
    medians = exact_quantiles(df, df.columns, [0.5], stats, bins=16)[:, 0]
    np.testing.assert_array_equal(medians, np.nanmedian(matrix, 0))
    assert 60 < passes[1][1] <= 2 * 60 * 17


def test_wide_and_narrow_tables_give_the_same_statistics(spark):
    normal = np.random.default_rng(8).normal(size=500)
    with_inf = np.where(np.arange(500) % 9 == 0, np.inf, normal)
    columns = [
        with_inf,
        normal + 1e9,
        2.0 ** (90 * normal),
        np.full(500, 0.1),
        np.full(500, np.nan),
    ]
    df = matrix_to_df(spark, np.column_stack(columns)).repartition(3)
    narrow_cols = df.columns
    wide_cols = df.columns * 10
    narrow_stats = ColumnStats.of(df, narrow_cols)
    wide_stats = ColumnStats.of(df, wide_cols)
    for name, expected in vars(narrow_stats).items():
        np.testing.assert_allclose(getattr(wide_stats, name)[:5], expected, rtol=1e-6)
    quantiles = [
        exact_quantiles(df, cols, [0.25, 0.5])[:5] for cols in (narrow_cols, wide_cols)
    ]
    np.testing.assert_array_equal(*quantiles)
