"""Fit and evaluate a separate linear model for each station."""

import pickle
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from airshed.functions import metrics
from airshed.models.linear import LinearCandidate
from airshed.operators.batches import Batches, as_floats, as_matrix, map_groups
from airshed.operators.histories import Histories
from airshed.schema import LABEL, STATION, quote_identifier
from airshed.stats.blocks import fill_missing
from airshed.stats.moments import Moments

_SEGMENT_MOMENTS_SCHEMA = f"{STATION} bigint, fill_values array<double>, moments binary"
_MODEL_SCHEMA = f"""
    {STATION} bigint, fill_values array<double>, feature_means array<double>,
    feature_scales array<double>, weights array<double>, intercept double"""


def fit_station_models(
    examples: Histories, features: Sequence[str], candidate: LinearCandidate
) -> DataFrame:
    """Fit a model for each station that has training rows.

    Returns one row per model with its fill values, scaling, weights and intercept. Moments are
    computed per segment and then merged, so no task has to load all rows of a large station.
    """
    train_exprs = {
        f"_median_{i}": f"if(split = 'train', {quote_identifier(name)}, null)"
        for i, name in enumerate(features)
    }
    medians = [f"coalesce({name}[0], 0d) as {name}" for name in train_exprs]
    prepared = examples.with_quantiles(train_exprs, [0.5]).select(
        *map(quote_identifier, features), LABEL, "split = 'train' as _trains", *medians
    )

    def compute_moments(batch: pa.RecordBatch, group_starts: np.ndarray) -> Batches:
        fill_values = as_matrix(batch.select(list(train_exprs)))
        inputs = fill_missing(as_matrix(batch.select(list(features))), fill_values)
        rows = np.column_stack([inputs, as_floats(batch[LABEL])])
        is_train = batch["_trains"].to_numpy(zero_copy_only=False)
        segments = zip(
            np.split(rows, group_starts[1:]),
            np.split(is_train, group_starts[1:]),
            strict=True,
        )
        moments = [
            pickle.dumps(Moments.of(segment[mask])) for segment, mask in segments
        ]
        columns = [
            batch[STATION].take(group_starts),
            fill_values[group_starts].tolist(),
            moments,
        ]
        yield pa.record_batch(columns, names=[STATION, "fill_values", "moments"])

    def fit_models(batch: pa.RecordBatch, group_starts: np.ndarray) -> Batches:
        partials = [pickle.loads(payload) for payload in batch["moments"].to_pylist()]
        station_moments = [
            Moments.merge(partials[start:end])
            for start, end in pairwise([*group_starts, None])
        ]
        models = {
            STATION: batch[STATION].take(group_starts),
            "fill_values": batch["fill_values"].take(group_starts),
            "feature_means": [moments.mean[:-1] for moments in station_moments],
            "feature_scales": [moments.scale[:-1] for moments in station_moments],
            "weights": [
                candidate.weights(moments, moments.scale[:-1])
                for moments in station_moments
            ],
            "intercept": [moments.mean[-1] for moments in station_moments],
        }
        yield pa.record_batch(models).filter(
            [moments.count > 0 for moments in station_moments]
        )

    moments_df = prepared.summarize(compute_moments, _SEGMENT_MOMENTS_SCHEMA)
    models_df = map_groups(moments_df, [STATION], [], fit_models, _MODEL_SCHEMA)
    return models_df.withColumn("feature_columns", lit(list(features)))


def evaluate_station_models(
    examples: Histories, features: Sequence[str], models: DataFrame
) -> DataFrame:
    """Return train and test metrics for each station, scored with its own model."""
    inputs = ", ".join(f"double({quote_identifier(name)})" for name in features)
    term = "weights[i] * (coalesce(x, fill_values[i]) - feature_means[i]) / feature_scales[i]"
    terms = f"transform(array({inputs}), (x, i) -> {term})"
    estimate_expr = (
        f"aggregate({terms}, intercept, (so_far, term) -> so_far + term) as estimate"
    )
    scored = examples.join(models, "inner").select("split", LABEL, estimate_expr)
    train_label, test_label = (
        when(col("split") == split, col(LABEL)) for split in ("train", "test")
    )
    estimate = col("estimate")
    return (
        scored.rows()
        .groupBy(STATION)
        .agg(
            count(train_label).alias("train_rows"),
            count(test_label).alias("test_rows"),
            metrics.rmse(train_label, estimate).alias("train_rmse"),
            metrics.rmse(test_label, estimate).alias("test_rmse"),
            metrics.mae(test_label, estimate).alias("test_mae"),
            metrics.r2(test_label, estimate).alias("test_r2"),
        )
    )
