"""Ridge and lasso regression fitted from second moments.

The moments are sufficient statistics for both models, and the training set has already computed
them per fold. Fitting and cross-validation therefore do not scan the data.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from airshed.models.model import CLASSICAL, DenseLayers, Model
from airshed.models.training_set import FitResult, TrainingSet
from airshed.session import create_small_df
from airshed.stats.moments import Moments


class LinearCandidate(ABC):
    """Base class for linear models with standardized features and an unpenalized intercept."""

    name: str
    family = CLASSICAL

    @abstractmethod
    def solve(self, gram: np.ndarray, xty: np.ndarray, count: int) -> np.ndarray:
        """Solve for the weights, given X^T X and X^T y of ``count`` centred rows."""

    def weights(self, moments: Moments, scales: np.ndarray) -> np.ndarray:
        """Return the weights for features divided by ``scales``. The last column is the label."""
        gram = moments.scatter[:-1, :-1] / np.outer(scales, scales)
        return self.solve(gram, moments.scatter[:-1, -1] / scales, moments.count)

    def fit(self, data: TrainingSet) -> FitResult:
        moments = Moments.merge(data.fold_moments)
        layer = self.weights(moments, data.inputs.scales)[None, :], moments.mean[-1:]
        return FitResult(
            Model(self.name, self.family, data.inputs, DenseLayers((layer,)))
        )

    def cross_validate(self, data: TrainingSet) -> dict[int, float]:
        """Return the R-squared on each usable fold of a model trained on the other folds."""
        scores, scales = {}, data.inputs.scales
        for fold in data.usable_folds():
            held_out = data.fold_moments[fold]
            train_moments = Moments.merge(
                [m for m in data.fold_moments if m is not held_out]
            )
            residual_coefs = np.append(
                self.weights(train_moments, scales) / scales, -1.0
            )
            bias = (held_out.mean - train_moments.mean) @ residual_coefs
            mse = (
                bias**2
                + residual_coefs @ held_out.scatter @ residual_coefs / held_out.count
            )
            scores[fold] = float(1 - mse / held_out.variance[-1])
        return scores


@dataclass(frozen=True)
class Ridge(LinearCandidate):
    """Minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights."""

    penalty: float = 1.0
    name: str = "ridge"

    def solve(self, gram: np.ndarray, xty: np.ndarray, count: int) -> np.ndarray:
        return np.linalg.solve(gram + self.penalty * np.eye(len(gram)), xty)


@dataclass(frozen=True)
class Lasso(LinearCandidate):
    """Minimizes half the mean squared error plus ``penalty`` times the sum of absolute weights."""

    penalty: float = 0.1
    name: str = "lasso"
    tolerance: float = 1e-10
    max_sweeps: int = 10_000

    def solve(self, gram: np.ndarray, xty: np.ndarray, count: int) -> np.ndarray:
        """Solve by cyclic coordinate descent (Friedman, Hastie and Tibshirani, 2010)."""
        weights = np.zeros(len(gram))
        threshold = self.penalty * count
        nonconstant_features = np.flatnonzero(np.diag(gram) > 0)
        for _ in range(self.max_sweeps):
            prev_weights = weights.copy()
            for j in nonconstant_features:
                weights[j] = 0.0
                rho = xty[j] - gram[j] @ weights
                weights[j] = (rho - min(max(rho, -threshold), threshold)) / gram[j, j]
            if np.abs(weights - prev_weights).max(initial=0.0) <= self.tolerance:
                break
            _take_active_set_step(weights, gram, xty - threshold * np.sign(weights))
        return weights


def _take_active_set_step(
    weights: np.ndarray, gram: np.ndarray, penalized_xty: np.ndarray
) -> None:
    """Move the non-zero weights toward their joint optimum, stopping before any changes sign.

    Coordinate descent alone converges slowly when features are nearly collinear.
    """
    active = np.flatnonzero(weights)
    step = np.linalg.lstsq(
        gram[np.ix_(active, active)], (penalized_xty - gram @ weights)[active]
    )[0]
    weights[active] += step / np.max(-step / weights[active], initial=1.0)


def linear_terms(spark: SparkSession, model: Model | None) -> DataFrame:
    """Return each feature's fill value, scaling and standardized weight, plus an intercept row."""
    rows = []
    if model is not None:
        [([weights], [intercept])] = model.regressor.layers
        scaler = model.inputs
        params = np.column_stack(
            [scaler.fill_values, scaler.means, scaler.scales, weights]
        )
        rows = [
            (name, *row)
            for name, row in zip(model.features, params.tolist(), strict=True)
        ]
        rows.append(("intercept", None, None, None, float(intercept)))
    schema = """
        term string, fill_value double, feature_mean double, feature_scale double, weight double"""
    return create_small_df(spark, rows, schema)
