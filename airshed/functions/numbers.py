"""Null-preserving numeric expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when


def is_finite(value: Column) -> Column:
    """Check for a finite value. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def finite_or_null_sql(expression: str) -> str:
    """Return :func:`finite_or_null` as a SQL string, which builds much faster for wide tables."""
    return f"if(abs(double({expression})) < double('inf'), {expression}, null)"


def clip(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clip to ``[low, high]``. Avoids ``least`` and ``greatest``, which turn null into a bound."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_to_one_decimal(value: Column) -> Column:
    """Round to one decimal place using half-even rounding."""
    return rint(value * 10) / 10


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return coalesce(condition, lit(False))


def double_array_sql(values: Iterable[float]) -> str:
    """Format finite numbers as a SQL ``array<double>`` literal."""
    return f"array({', '.join(f'{float(value)}d' for value in values)})"
