"""Training and comparison of candidate models on a shared train/test split."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.errors import NoDataError
from airshed.functions.metrics import regression_metrics
from airshed.models.forest import RandomForest
from airshed.models.linear import Lasso, LinearCandidate, Ridge
from airshed.models.model import FAMILIES, Model
from airshed.models.network import DEEP_NETWORK, MAX_EPOCHS, SIMPLE_NETWORK
from airshed.models.own import OwnModel
from airshed.models.review import flag_overfitting, rank_candidates
from airshed.models.split import NUM_FOLDS, training_rows
from airshed.models.training_set import FitResult, TrainingSet
from airshed.schema import LABEL
from airshed.session import create_small_df

logger = logging.getLogger(__name__)

# Tasks per core shared by all concurrent fits, and the approximate maximum rows per task.
_TASKS_PER_CORE = 2
_TASK_ROWS = 500_000

_SPLITS = ("train", "test")
_METRICS = ("r2", "rmse", "mae")
_RESULT_SCHEMA = """
    training_id bigint, result_id bigint, model_name string, model_type string, origin string,
    train_rows bigint, train_r2 double, train_rmse double, train_mae double,
    test_rows bigint, test_r2 double, test_rmse double, test_mae double,
    cv_scores array<double>, train_losses array<double>, val_losses array<double>,
    epochs_trained int"""


class Candidate(Protocol):
    """A model type and its hyperparameters."""

    name: str
    family: str

    def fit(self, data: TrainingSet) -> FitResult: ...

    def cross_validate(self, data: TrainingSet) -> dict[int, float]: ...


@dataclass(frozen=True)
class TrainingResults:
    """The fitted models, their evaluation results, and the exceptions of failed candidates."""

    models: dict[str, Model]
    results: DataFrame
    failures: dict[str, Exception]

    def winners(self) -> list[Model]:
        """Return the best model of each family, with its metrics attached."""
        metric_names = (
            "train_r2",
            "test_r2",
            "test_rmse",
            "test_mae",
            "is_healthy",
            "epochs_trained",
        )
        best_df = self.results.filter("is_best").select(
            "result_id", "model_name", *metric_names
        )
        return [
            replace(
                self.models[row.model_name],
                metrics={name: row[name] for name in metric_names},
            )
            for row in sorted(best_df.collect())
        ]


def default_candidates(
    epochs: int = MAX_EPOCHS, families: Collection[str] = FAMILIES
) -> list[Candidate]:
    """Return the candidates for a standard training run. Ties go to the earlier candidate."""
    networks = [
        replace(network, epochs=epochs) for network in (SIMPLE_NETWORK, DEEP_NETWORK)
    ]
    candidates = [RandomForest(), Ridge(), Lasso(), *networks]
    return [candidate for candidate in candidates if candidate.family in families]


def prepare(
    df: DataFrame,
    features: Sequence[str],
    candidates: Sequence[Candidate],
    label: str = LABEL,
) -> AbstractContextManager[TrainingSet]:
    """Build the candidates' training set. Linear and user-supplied models need no shuffle."""
    needs_shuffle = not all(
        isinstance(candidate, LinearCandidate | OwnModel) for candidate in candidates
    )
    return TrainingSet.of(df, features, label, needs_shuffle)


def evaluate(model: Model, examples_df: DataFrame) -> dict[str, float | None]:
    """Return a model's row count, R-squared, RMSE and MAE per split, with keys like ``test_r2``."""
    scored_df = model.with_estimate(examples_df, "estimate")
    metrics_df = scored_df.groupBy("split").agg(
        *regression_metrics(col(model.label), col("estimate"))
    )
    metrics_by_split = {row["split"]: row.asDict() for row in metrics_df.collect()}
    scores = {}
    for split in _SPLITS:
        scores[f"{split}_rows"] = metrics_by_split.get(split, {}).get("samples", 0)
        scores |= {
            f"{split}_{name}": metrics_by_split.get(split, {}).get(name)
            for name in _METRICS
        }
    return scores


def train_candidates(
    examples_df: DataFrame,
    features: Sequence[str],
    candidates: Sequence[Candidate],
    cross_validate: bool = True,
    training_id: int = 1,
    label: str = LABEL,
) -> TrainingResults:
    """Fit candidates on the training split and evaluate them on the training and test splits.

    Candidates run concurrently, so the many short Spark jobs of one use the capacity another
    leaves idle. Failed candidates are skipped.

    Raises:
        NoDataError: If there are no training rows.
    """
    spark = examples_df.sparkSession

    def train_and_evaluate(
        candidate: Candidate, data: TrainingSet
    ) -> tuple[Model, tuple]:
        fit_result, cv_scores = _fit_and_validate(candidate, data, cross_validate)
        model = replace(fit_result.model, label=label)
        scores = evaluate(model, examples_df)
        logger.info("%s: %s", candidate.name, scores)
        metric_arrays = (
            list(cv_scores.values()),
            list(fit_result.train_losses),
            list(fit_result.val_losses),
        )
        return model, (*scores.values(), *metric_arrays, fit_result.epochs)

    models, rows, failures = {}, [], {}
    with (
        prepare(training_rows(examples_df), features, candidates, label) as data,
        ThreadPoolExecutor(max(len(candidates), 1)) as pool,
    ):
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(train_and_evaluate), candidate, data
            )
            for candidate in candidates
        ]
        for result_id, (candidate, future) in enumerate(
            zip(candidates, futures, strict=True), 1
        ):
            if error := future.exception():
                logger.error("%s failed and is skipped", candidate.name, exc_info=error)
                failures[candidate.name] = error
                continue
            models[candidate.name], scores = future.result()
            origin = "caller" if isinstance(candidate, OwnModel) else "built_in"
            rows.append(
                (
                    training_id,
                    result_id,
                    candidate.name,
                    candidate.family,
                    origin,
                    *scores,
                )
            )
    results_df = rank_candidates(
        flag_overfitting(create_small_df(spark, rows, _RESULT_SCHEMA))
    )
    return TrainingResults(models, results_df, failures)


def cross_validate_candidates(
    df: DataFrame, features: Sequence[str], candidates: Sequence[Candidate]
) -> DataFrame:
    """Return each candidate's R-squared per training fold, with the mean and standard deviation."""
    try:
        with prepare(df, features, candidates) as data:
            fold_sizes = [moments.count for moments in data.fold_moments]
            scores = {
                candidate.name: candidate.cross_validate(data)
                for candidate in candidates
            }
    except NoDataError:
        fold_sizes, scores = [0] * NUM_FOLDS, {
            candidate.name: {} for candidate in candidates
        }

    rows = []
    for name, fold_scores in scores.items():
        values = list(fold_scores.values())
        cv_stats = (
            (float(np.mean(values)), float(np.std(values))) if values else (None, None)
        )
        rows += [
            (name, fold, size, fold_scores.get(fold), *cv_stats)
            for fold, size in enumerate(fold_sizes)
        ]
    schema = """
        model_name string, fold int, fold_rows bigint, r2 double, cv_mean double, cv_std double"""
    return create_small_df(df.sparkSession, rows, schema)


def _fit_and_validate(
    candidate: Candidate, data: TrainingSet, cross_validate: bool
) -> tuple[FitResult, dict[int, float]]:
    """Fit a candidate on all rows and optionally compute its R-squared per fold.

    MLlib fits run concurrently because they spend most of their time waiting on short jobs.
    """
    if not (cross_validate and isinstance(candidate, OwnModel)):
        return candidate.fit(data), (
            candidate.cross_validate(data) if cross_validate else {}
        )
    data = _limit_partitions(data, fits=min(candidate.parallelism, NUM_FOLDS) + 1)
    with ThreadPoolExecutor(1) as pool:
        fit_future = pool.submit(
            inheritable_thread_target(data.rows.sparkSession)(candidate.fit), data
        )
        cv_scores = candidate.cross_validate(data)
    return fit_future.result(), cv_scores


def _limit_partitions(data: TrainingSet, fits: int) -> TrainingSet:
    """Coalesce to just enough partitions to keep the cores busy with ``fits`` concurrent fits.

    Boosting launches two tasks per partition for every level of every tree, and each task first
    deserializes the earlier trees.
    """
    num_cores = data.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(_TASKS_PER_CORE * num_cores / fits, data.blocks.row_count / _TASK_ROWS)
    )
    return replace(data, rows=data.rows.coalesce(num_partitions))
