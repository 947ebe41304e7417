"""Per-station window operations, segmented and unsegmented, checked against pandas and Spark SQL."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last

from airshed.operators import trailing
from airshed.operators.batches import map_groups
from airshed.operators.features import (
    change_features,
    engineer_features,
    engineered_columns,
    lag_features,
)
from airshed.operators.histories import SEGMENT_KEY, Histories
from airshed.operators.ranking import SEGMENT_ROWS_SETTING
from airshed.operators.trailing import (
    TrailingWindow,
    TrailingFeature,
    add_trailing_features,
    fill_gaps,
    get_latest_filled_rows,
)
from tests.support import (
    NAN,
    assert_same_rows,
    get_final_plan,
    timestamp_at_hour,
    make_observation_records,
    table,
    values,
)

FEATURES = [
    TrailingFeature("mean", "ozone", TrailingWindow.mean, 24),
    TrailingFeature("deviation", "ozone", TrailingWindow.deviation, 3),
    TrailingFeature("lagged", "ozone", TrailingWindow.lag, 24),
    TrailingFeature("relative", "ozone", TrailingWindow.relative_change, 1),
]
STATION_WINDOW_SQL = "partition by station_id order by datetime"
PREVIOUS_OZONE_SQL = f"lag(ozone) ignore nulls over ({STATION_WINDOW_SQL})"
FEATURE_SQL_EXPRESSIONS = [
    f"avg(ozone) over ({STATION_WINDOW_SQL} rows 23 preceding) as mean",
    f"stddev(ozone) over ({STATION_WINDOW_SQL} rows 2 preceding) as deviation",
    f"lag(ozone, 24) over ({STATION_WINDOW_SQL}) as lagged",
    f"coalesce(ozone, {PREVIOUS_OZONE_SQL}) / {PREVIOUS_OZONE_SQL} - 1 as relative",
]


@pytest.fixture(scope="module")
def series(spark):
    """Stations of uneven sizes, with leading, interior and trailing gaps longer than a segment."""
    readings = np.random.default_rng(1).uniform(1, 90, 30).tolist()
    outage = [None] * 70
    records = [
        *make_observation_records(
            1, ozone=outage + readings + outage + readings[:3] + outage
        ),
        *make_observation_records(2, ozone=[None] * 60),
        *make_observation_records(3, ozone=readings[:25] * 2),
        *make_observation_records(4, ozone=[None, 7.0, None]),
        *make_observation_records(5, ozone=[3.0]),
    ]
    return table(spark, "observations", records).select(
        "station_id", "datetime", "ozone"
    )


def fill_with_pandas(df):
    pdf = df.toPandas().sort_values(["station_id", "datetime"]).set_index("station_id")
    filled_pdf = pdf.groupby(level=0).ffill().groupby(level=0).bfill()
    return filled_pdf.reset_index().astype({"datetime": "datetime64[us]"})


def test_trailing_features_match_window_functions(series, either_layout):
    actual_df = add_trailing_features(Histories.of(series), FEATURES).rows()
    assert_same_rows(actual_df, series.selectExpr("*", *FEATURE_SQL_EXPRESSIONS))


def test_fills_gaps_of_any_length(series, either_layout):
    histories = Histories.of(series)
    expected_pdf = fill_with_pandas(series.selectExpr("*", *FEATURE_SQL_EXPRESSIONS))
    assert_same_rows(fill_gaps(histories, FEATURES).rows(), pa.table(expected_pdf))
    latest_pdf = expected_pdf.groupby("station_id").tail(30).reset_index(drop=True)
    assert_same_rows(
        get_latest_filled_rows(histories, 30, FEATURES), pa.table(latest_pdf)
    )


def test_position_lookback_and_running_min_max_match_window_functions(
    series, either_layout
):
    histories = (
        Histories.of(series)
        .with_position("id")
        .with_lookback(5, lambda window: {"lagged": lag("ozone", 5).over(window)})
        .with_earlier_max(highest=col("ozone"))
        .with_later_min(lowest=col("ozone"))
    )
    expected_df = series.selectExpr(
        "*",
        f"bigint(row_number() over ({STATION_WINDOW_SQL}) - 1) as id",
        f"lag(ozone, 5) over ({STATION_WINDOW_SQL}) as lagged",
        f"max(ozone) over ({STATION_WINDOW_SQL} rows between unbounded preceding and 1 preceding) highest",
        f"min(ozone) over ({STATION_WINDOW_SQL} rows between 1 following and unbounded following) lowest",
    )
    assert_same_rows(histories.rows(), expected_df)


def test_quantiles_are_exact_for_skewed_station(spark, configure):
    configure(SEGMENT_ROWS_SETTING, 4000)
    df = spark.range(0, 30_002, 1, 5).selectExpr(
        "1L as station_id",
        "timestamp_ntz'2020-01-01' + make_dt_interval(0, int(id)) as datetime",
        "if(id % 9 = 0, null, exp(sin(id) * 9)) as smooth",
        "id % 3 as stepped",
    )
    probabilities = [0.25, 0.5, 0.75]
    quantiles = Histories.of(df).with_quantiles(
        {"a": "smooth", "b": "stepped"}, probabilities
    )
    [actual] = quantiles.rows().select("a", "b").distinct().collect()
    pdf = df.toPandas()
    assert actual.a == pytest.approx(
        pdf.smooth.quantile(probabilities).tolist(), rel=1e-14
    )
    assert actual.b == pdf.stepped.quantile(probabilities).tolist()


def test_only_skewed_stations_are_segmented_and_segments_respect_row_limit(
    spark, configure
):
    configure(SEGMENT_ROWS_SETTING, 40)
    hourly_records = make_observation_records(1, ozone=[1.0] * 100)
    same_day_records = [
        record | {"datetime": timestamp_at_hour(n / 60)}
        for n, record in enumerate(hourly_records)
    ]
    duplicates = [
        make_observation_records(2, first_id=n, ozone=[float(n)])[0] for n in range(90)
    ]
    df = table(
        spark,
        "observations",
        [
            *same_day_records,
            *duplicates,
            *make_observation_records(3, ozone=[1.0] * 40),
        ],
    )
    histories = Histories.current(df)
    segment_stats = (
        histories.segmented.groupBy(*SEGMENT_KEY)
        .agg(count("*"), F.max("ozone"))
        .collect()
    )
    assert sorted(map(tuple, segment_stats)) == [
        (1, 0, 40, 1),
        (1, 1, 40, 1),
        (1, 2, 20, 1),
        (2, 0, 1, 89),
    ]
    assert histories.whole.count() == 40


def test_station_skewed_only_by_duplicates_is_not_segmented(spark, configure):
    configure(SEGMENT_ROWS_SETTING, 40)
    duplicates = [
        make_observation_records(1, first_id=n, ozone=[float(n)])[0] for n in range(90)
    ]
    histories = Histories.current(
        table(
            spark, "observations", duplicates + make_observation_records(2, ozone=[1.0])
        )
    )
    assert histories.segmented is None
    assert values(histories.rows(), "ozone", "station_id") == [89, 1]


def test_unsegmented_stations_are_shuffled_once(spark):
    histories = Histories.current(
        table(spark, "observations", make_observation_records(ozone=[1.0, 2.0]))
    )
    filled = fill_gaps(histories.with_quantiles({"middle": "ozone"}, [0.5]), FEATURES)
    assert get_final_plan(filled.rows()).count("Exchange") == 1


def test_lookback_carries_last_non_null_value_across_gaps_of_any_length(
    series, either_layout
):
    def build_previous_column(window):
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {"previous": last("ozone", True).over(preceding_window)}

    actual_df = (
        Histories.of(series)
        .with_lookback(1, build_previous_column, remembered=["ozone"])
        .rows()
    )
    assert_same_rows(
        actual_df, series.selectExpr("*", f"{PREVIOUS_OZONE_SQL} as previous")
    )


def test_lag_and_change_features_run_in_the_jvm(spark, either_layout):
    histories = Histories.current(
        table(spark, "observations", make_observation_records(ozone=[1.0] * 30))
    )
    for feature_fn in (lag_features, change_features):
        plan = get_final_plan(feature_fn(histories))
        assert "Window" in plan
        assert "Arrow" not in plan


def test_rejects_window_frame_longer_than_segment(series, configure):
    configure(SEGMENT_ROWS_SETTING, 10)
    with pytest.raises(ValueError, match="at least 24"):
        add_trailing_features(Histories.of(series), FEATURES)


@pytest.mark.parametrize("group_rows", [3, 10, 25])
def test_map_groups_passes_complete_groups_in_bounded_batches(
    spark, configure, group_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)

    def report_sizes(batch, group_starts):
        group_sizes = np.diff(group_starts, append=len(batch))
        yield pa.record_batch(
            {"group": group_sizes, "held": np.full(len(group_sizes), len(batch))}
        )

    df = spark.range(group_rows * 20).selectExpr("id", f"id div {group_rows} as key")
    sizes_pdf = map_groups(
        df, ["key"], ["id"], report_sizes, "group bigint, held bigint"
    ).toPandas()
    assert sizes_pdf.group.tolist() == [group_rows] * 20
    assert sizes_pdf.held.max() <= group_rows + 10


def make_trail(readings, max_lookback=3):
    return TrailingWindow(
        np.array(readings, dtype=float), np.arange(len(readings)), max_lookback
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.integers(-50, 50), min_size=1, max_size=40),
    st.integers(1, 8),
)
def test_rolling_statistics_skip_missing_values(readings, window_size):
    window_ends = range(1, len(readings) + 1)
    windows = [
        pd.Series(readings[max(end - window_size, 0) : end], dtype=float)
        for end in window_ends
    ]
    with np.errstate(all="ignore"):
        means = make_trail(readings, 8).mean(window_size)
        stddevs = make_trail(readings, 8).deviation(window_size)
    np.testing.assert_allclose(means, [window.mean() for window in windows], atol=1e-12)
    np.testing.assert_allclose(
        stddevs, [window.std() for window in windows], atol=1e-12
    )


def test_constant_window_of_large_values_has_zero_stddev():
    with np.errstate(all="ignore"):
        assert make_trail([5e9, 1013.7, 1013.7, 1013.7]).deviation(3)[-1] == 0


def test_relative_change_handles_zeros_and_nulls():
    with np.errstate(all="ignore"):
        changes = make_trail([1, 0, 0, 5, None, 10]).relative_change(1)
    np.testing.assert_array_equal(changes, [NAN, -1, NAN, 0, 0, 1])


def test_partition_count_scales_with_row_count_without_extra_shuffle(
    spark, monkeypatch
):
    records = [
        record
        for station in range(40)
        for record in make_observation_records(station, ozone=[1.0, None, 3.0])
    ]
    df = table(spark, "observations", records)
    expected_df = fill_gaps(Histories.current(df), FEATURES).rows()
    monkeypatch.setattr("airshed.operators.histories.TASK_ROWS", 10)
    filled_df = fill_gaps(Histories.current(df), FEATURES).rows()
    assert get_final_plan(filled_df).count("Exchange") == 1
    assert filled_df.rdd.getNumPartitions() == 13
    assert_same_rows(filled_df, expected_df)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-9, 9), min_size=1), min_size=1, max_size=5
    ),
    st.integers(0, 11),
    st.none() | st.integers(1, 3),
)
def test_fills_gaps_within_each_group_of_a_sliced_batch(groups, offset, tail_rows):
    readings = [7] * offset + [reading for group in groups for reading in group]
    batch = pa.record_batch(
        {dtype: pa.array(readings, dtype) for dtype in ("double", "int64")}
    )
    group_starts = np.cumsum([0, *map(len, groups[:-1])])
    filled_groups = [pd.Series(group, dtype=float).ffill().bfill() for group in groups]
    tail_values = np.concatenate(
        [filled.tail(tail_rows or len(filled)) for filled in filled_groups]
    )
    expected = [None if np.isnan(value) else value for value in tail_values]
    for column in trailing._fill_batch_gaps(
        batch[offset:], group_starts, tail_rows
    ).columns:
        assert column.to_pylist() == expected


def test_engineer_features_emits_columns_in_order_without_extra_projection(spark):
    df = table(
        spark, "observations", make_observation_records(1, ozone=[1.0, None, 3.0])
    )
    histories = Histories.current(df)
    features_df = engineer_features(histories)
    assert features_df.columns == engineered_columns(histories.columns)
    assert "Project" not in get_final_plan(features_df).partition("MapInArrow")[0]
    assert [row.ozone for row in sorted(features_df.collect())] == [1, 1, 3]
