"""Aggregate expressions that evaluate predictions against observed values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from airshed.functions.numbers import clip


def _has_variance(value: Column) -> Column:
    """Compare min and max, since merging partial variances of a constant can round above zero."""
    return F.min(value) < F.max(value)


def mse(observed: Column, predicted: Column) -> Column:
    error = predicted - observed
    return avg(error * error)


def rmse(observed: Column, predicted: Column) -> Column:
    return sqrt(mse(observed, predicted))


def mae(observed: Column, predicted: Column) -> Column:
    return avg(F.abs(predicted - observed))


def r2(observed: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the observed values are constant."""
    unexplained_ratio = try_divide(mse(observed, predicted), var_pop(observed))
    return when(_has_variance(observed), 1 - unexplained_ratio)


def regression_metrics(observed: Column, predicted: Column) -> list[Column]:
    """Return the aggregate columns ``samples``, ``r2``, ``rmse`` and ``mae``."""
    return [
        count(observed).alias("samples"),
        r2(observed, predicted).alias("r2"),
        rmse(observed, predicted).alias("rmse"),
        mae(observed, predicted).alias("mae"),
    ]


def band_agreement(
    observed: Column, predicted: Column, to_band: Callable[[Column], Column]
) -> Column:
    """Return the fraction of rows whose observed and predicted values fall in the same band."""
    return avg((to_band(observed) == to_band(predicted)).cast("int"))


def correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r over rows where both values are non-null.

    Returns null if either column is constant, a case in which ``corr`` fails.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(_has_variance(x) & _has_variance(y), clip(r, -1.0, 1.0))
