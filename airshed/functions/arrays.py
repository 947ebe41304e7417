"""Per-row statistics on array columns, which avoid exploding and shuffling the elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, lit, try_divide

from airshed.functions.numbers import is_finite


def length(values: Column) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def filter_finite(values: Column) -> Column:
    return F.filter(values, is_finite)


def count_above(values: Column, threshold: float) -> Column:
    return length(F.filter(values, lambda x: x > threshold))


def mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty. Elements must be non-null."""
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, array_size(values))
