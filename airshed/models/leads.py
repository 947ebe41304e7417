"""Direct multi-step forecasting with one ridge model per lead time in hours.

Each row is paired with its station's AQI at every lead time, but the pairs are never materialized
as rows. Spark sorts each span of a station's history together with its lookahead overlap, tasks
reduce their spans to sums of cross products per lead time, and Spark aggregates those sums.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, inline, lit, sqrt

from airshed.functions import aqi
from airshed.functions.clock import add_hours
from airshed.functions.numbers import clip
from airshed.ml.standardizer import Standardizer
from airshed.models.linear import Ridge
from airshed.models.scaler import Scaler
from airshed.models.split import training_rows
from airshed.operators.batches import Batches, as_floats, as_matrix, map_groups
from airshed.operators.outlooks import OUTLOOK_HOURS, AQI_RANGE
from airshed.operators.ranking import get_latest_row
from airshed.operators.spans import IS_SPAN_OVERLAP, SPAN_KEY, overlapping_spans
from airshed.schema import KEY, LABEL, MEASURES, STATION, TIME
from airshed.session import create_small_df

_MICROS_PER_HOUR = 3_600_000_000
# Each pair is a vector of a constant 1 for the intercept, the scaled measures and the target AQI.
_TRIU_INDICES = np.triu_indices(len(MEASURES) + 2)
_METRICS = ("train_pairs", "test_rmse", "persistence_rmse")
_LEAD_SCHEMA = """lead_hours int, weights array<double>, intercept double, train_pairs bigint,
    test_pairs bigint, test_rmse double, persistence_rmse double"""
_SCALING_SCHEMA = """feature_columns array<string>, fill_values array<double>,
    feature_means array<double>, feature_scales array<double>"""


def fit_lead_models(examples_df: DataFrame, hours: int = OUTLOOK_HOURS) -> DataFrame:
    """Fit a model for each lead time that has training pairs.

    Returns one row per model with its weights, scaling, features and metrics.

    ``examples_df`` is a stored series with a train/test split. All measures are features, including
    the current AQI, and a pair belongs to the split of its earlier row. ``persistence_rmse`` is the
    error of the persistence (no-change) baseline, which a model has to beat.

    Raises:
        ValueError: If ``hours`` is less than 1.
    """
    if hours < 1:
        raise ValueError("an outlook has at least one step")
    spark = examples_df.sparkSession
    schema = f"{_LEAD_SCHEMA}, {_SCALING_SCHEMA}"
    if training_rows(examples_df).isEmpty():
        return create_small_df(spark, [], schema)
    scaler = (
        Standardizer(inputCols=list(MEASURES)).fit(training_rows(examples_df)).scaler
    )
    input_df = examples_df.selectExpr(*KEY, "split", f"{LABEL} as _index", *MEASURES)
    spans_df = overlapping_spans(scaler.transform(input_df), -hours)

    fits = _fit_leads(spans_df, hours)
    errors = _evaluate_leads(spans_df, hours, fits)
    scaling = [
        values.tolist() for values in (scaler.fill_values, scaler.means, scaler.scales)
    ]
    models = [
        (
            lead,
            weights.tolist(),
            *rest,
            *errors.get(lead, (0, None, None)),
            [*MEASURES],
            *scaling,
        )
        for lead, (weights, *rest) in fits.items()
    ]
    return create_small_df(spark, models, schema)


def issue_forecasts(models: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return forecasts and metrics per lead time from each station's latest row with an AQI.

    The models (one small row per lead time) are collected into an array literal, which is exploded
    against each station's row.
    """
    model_rows = models.collect()
    latest_df = get_latest_row(series_df.dropna(subset=LABEL))
    if model_rows:
        columns, *scaler_params = model_rows[0][-4:]
        latest_df = Scaler(tuple(columns), *map(np.array, scaler_params)).transform(
            latest_df
        )
    leads = json.dumps([row.asDict() for row in model_rows])
    leads = inline(from_json(lit(leads), f"array<struct<{_LEAD_SCHEMA}>>"))
    terms = "".join(f" + weights[{i}] * {name}" for i, name in enumerate(MEASURES))
    forecasts_df = latest_df.select("*", leads).withColumn(
        "aqi", expr(f"intercept{terms}")
    )
    return forecasts_df.withColumn("aqi", clip(col("aqi"), *AQI_RANGE)).select(
        STATION,
        "lead_hours",
        add_hours(col(TIME), col("lead_hours")).alias(TIME),
        "aqi",
        aqi.category(col("aqi")).alias("category"),
        *_METRICS,
    )


def _fit_leads(
    spans_df: DataFrame, hours: int
) -> dict[int, tuple[np.ndarray, float, int]]:
    """Return the weights, intercept and pair count for each lead time that has training pairs."""

    def sum_cross_products(batch: pa.RecordBatch, group_starts: np.ndarray) -> Batches:
        for lead, features, _, target in _iter_lead_pairs(batch, group_starts, hours):
            pairs = np.column_stack([np.ones(len(target)), features, target])
            sums = (pairs.T @ pairs)[_TRIU_INDICES]
            yield pa.record_batch(
                {"cell": lead * len(sums) + np.arange(len(sums)), "sum": sums}
            )

    partials_df = _make_pair_mapper(spans_df, "train")(
        sum_cross_products, "cell bigint, sum double"
    )
    totals = np.zeros((hours + 1, len(_TRIU_INDICES[0])))
    totals.put(*partials_df.groupBy("cell").sum("sum").toArrow().columns)

    fits = {}
    sums = np.empty((len(MEASURES) + 2,) * 2)
    for lead in np.flatnonzero(totals[:, 0]).tolist():
        sums[_TRIU_INDICES] = sums.T[_TRIU_INDICES] = totals[lead]
        count = int(sums[0, 0])
        means = sums[0, 1:] / sums[0, 0]
        scatter = sums[1:, 1:] - count * np.outer(means, means)
        weights = Ridge().solve(scatter[:-1, :-1], scatter[:-1, -1], count)
        fits[lead] = weights, float(means[-1] - means[:-1] @ weights), count
    return fits


def _evaluate_leads(
    spans_df: DataFrame, hours: int, fits: dict[int, tuple]
) -> dict[int, list]:
    """Return the test pair count, model RMSE and persistence RMSE for each lead time."""

    def sum_squared_errors(batch: pa.RecordBatch, group_starts: np.ndarray) -> Batches:
        results = []
        for lead, features, current, target in _iter_lead_pairs(
            batch, group_starts, hours
        ):
            if lead in fits:
                weights, intercept, _ = fits[lead]
                predictions = (
                    np.clip(features @ weights + intercept, *AQI_RANGE),
                    current,
                )
                results.append(
                    (lead, len(target), *np.square(predictions - target).sum(axis=1))
                )
        if results:
            yield pa.record_batch(
                list(zip(*results)), ["lead", "pairs", "model", "persistence"]
            )

    schema = "lead bigint, pairs bigint, model double, persistence double"
    rmse_cols = (
        sqrt(F.sum(name) / F.sum("pairs")) for name in ("model", "persistence")
    )
    errors = _make_pair_mapper(spans_df, "test")(sum_squared_errors, schema).groupBy(
        "lead"
    )
    return {
        lead: rest for lead, *rest in errors.agg(F.sum("pairs"), *rmse_cols).collect()
    }


def _make_pair_mapper(spans_df: DataFrame, split: str) -> partial:
    """Bind ``map_groups`` to the spans, flagging non-overlap rows in ``split`` as pair origins."""
    flagged_df = spans_df.withColumn(
        "_starts", (col("split") == split) & ~col(IS_SPAN_OVERLAP)
    )
    return partial(
        map_groups, flagged_df.drop("split", IS_SPAN_OVERLAP), SPAN_KEY, [TIME]
    )


def _iter_lead_pairs(
    batch: pa.RecordBatch, group_starts: np.ndarray, hours: int
) -> Iterator[tuple]:
    """Yield (lead, features, current AQI, target AQI) for each lead time that has pairs."""
    # Put all spans in the batch on one monotonic timeline. The gap between spans exceeds the
    # longest lead time, so pairs never cross a span boundary.
    max_gap = hours * _MICROS_PER_HOUR + 1
    gaps = np.minimum(
        np.diff(batch[TIME].cast(pa.int64()).to_numpy(), prepend=0), max_gap
    )
    gaps[group_starts] = max_gap
    timeline = gaps.cumsum()
    aqi_values = as_floats(batch["_index"])
    origins = np.flatnonzero(batch["_starts"].to_numpy(zero_copy_only=False))
    features = np.ascontiguousarray(as_matrix(batch.select(MEASURES))[origins])
    for lead in range(1, hours + 1):
        target_times = timeline[origins] + lead * _MICROS_PER_HOUR
        targets = np.searchsorted(timeline[:-1], target_times)
        if (matched := timeline[targets] == target_times).any():
            yield lead, features[matched], aqi_values[origins[matched]], aqi_values[
                targets[matched]
            ]
