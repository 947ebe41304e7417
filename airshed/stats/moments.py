"""Single-pass means, variances and cross products for many columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Moments:
    """The row count, scatter matrix and per-column mean, minimum and maximum of a matrix.

    Merging partial results is numerically stable (Chan, Golub and LeVeque, 1979). A constant column
    has its exact value as the mean and exactly zero variance.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        low = matrix.min(axis=0, initial=np.inf)
        high = matrix.max(axis=0, initial=-np.inf)
        mean = np.where(low == high, low, matrix.sum(axis=0) / max(len(matrix), 1))
        centred = matrix - mean
        return cls(len(matrix), mean, centred.T @ centred, low, high)

    @classmethod
    def merge(cls, partials: Sequence[Moments]) -> Moments:
        counts = np.array([moments.count for moments in partials])
        means = np.array([moments.mean for moments in partials])
        low = np.min([moments.low for moments in partials], axis=0)
        high = np.max([moments.high for moments in partials], axis=0)
        mean = np.where(low == high, low, counts @ means / max(counts.sum(), 1))
        between_scatter = (counts * (means - mean).T) @ (means - mean)
        within_scatter = sum(moments.scatter for moments in partials)
        return cls(int(counts.sum()), mean, within_scatter + between_scatter, low, high)

    @property
    def variance(self) -> np.ndarray:
        """The population variance of each column."""
        return np.diag(self.scatter) / max(self.count, 1)

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation of each column, or 1 for constant columns."""
        return np.sqrt(np.where(self.variance > 0, self.variance, 1.0))
