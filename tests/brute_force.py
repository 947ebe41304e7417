"""Brute-force reference implementations of the library's distributed computations."""

import numpy as np
import pandas as pd

from airshed.plans.inputs_sql import SERIES
from airshed.plans.training_sql import TRAIN_TEST_SPLIT
from airshed.schema import PREDICTORS
from tests.support import query_duckdb_pandas


def knn_mutual_information(x: np.ndarray, y: np.ndarray) -> float:
    """Estimate mutual information with k-nearest neighbours (k=3), using all pairwise distances."""
    rng, n = np.random.default_rng(0), len(x)
    x, y = (values / values.std() + rng.normal(0, 1e-10, n) for values in (x, y))
    x_dist = np.abs(x - x[:, None])
    y_dist = np.abs(y - y[:, None])
    radius = np.partition(np.maximum(x_dist, y_dist), 3, axis=1)[:, 3:4]
    digamma = np.cumsum([0, -np.euler_gamma, *(1 / np.arange(1, n))])
    marginal_terms = (
        digamma[(x_dist < radius).sum(axis=1)] + digamma[(y_dist < radius).sum(axis=1)]
    )
    return max(digamma[n] + digamma[3] - marginal_terms.mean(), 0.0)


def load_series_splits(data_dir: str) -> pd.DataFrame:
    """Load the labelled series rows with their train/test split and fold, sorted by key."""
    return query_duckdb_pandas(
        f"from ({TRAIN_TEST_SPLIT}) natural join ({SERIES}) order by 1, 2", data_dir
    )


def standardize(
    df: pd.DataFrame, train_df: pd.DataFrame, columns=PREDICTORS
) -> np.ndarray:
    df, train_df = (frame[list(columns)].astype(float) for frame in (df, train_df))
    fill_values = train_df.apply(lambda values: values.dropna().median()).fillna(0)
    train_df = train_df.fillna(fill_values)
    scales = train_df.std(ddof=0).where(train_df.nunique() > 1, 1)
    return ((df.fillna(fill_values) - train_df.mean()) / scales).to_numpy()


def predict_ridge(
    features: np.ndarray, labels: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Fit ridge as least squares with one extra penalty row per weight, and predict all rows."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.eye(design.shape[1])[:-1]
    targets = np.append(labels[is_train], np.zeros(len(penalty)))
    return design @ np.linalg.lstsq(np.vstack([design[is_train], penalty]), targets)[0]


def predict_lasso(
    features: np.ndarray, labels: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Fit a lasso with penalty 0.1 using ADMM, assert optimality, and predict all rows."""
    centred = features - features[is_train].mean(axis=0)
    intercept = labels[is_train].mean()
    gram = centred[is_train].T @ centred[is_train] / is_train.sum()
    xty = centred[is_train].T @ labels[is_train] / is_train.sum()
    rho = 0.01
    inverse = np.linalg.inv(gram + rho * np.eye(len(gram)))
    weights = dual = np.zeros(len(gram))
    for _ in range(20_000):
        unthresholded = inverse @ (xty + rho * (weights - dual)) + dual
        dual = np.clip(unthresholded, -0.1 / rho, 0.1 / rho)
        weights = unthresholded - dual
    np.testing.assert_allclose(xty - gram @ weights, rho * dual, atol=1e-9)
    return centred @ weights + intercept


def predict_ridge_from_measures(df: pd.DataFrame, is_train: pd.Series) -> np.ndarray:
    labels = df.us_aqi.to_numpy(float)
    return predict_ridge(standardize(df, df[is_train]), labels, is_train.to_numpy())


def r2(y_true, y_pred) -> float:
    y_true = np.asarray(y_true, float)
    return 1 - np.mean((y_true - y_pred) ** 2) / y_true.var()


def rmse(y_true, y_pred) -> float:
    return np.sqrt(np.mean((np.asarray(y_true, float) - y_pred) ** 2))
