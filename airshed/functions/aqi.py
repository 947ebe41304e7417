"""US air quality index (AQI) categories, colors and advisories. Nulls propagate unless noted."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

# The six AQI categories from best to worst, with their inclusive upper bounds and colors.
CATEGORIES = (
    "good",
    "moderate",
    "unhealthy_sensitive",
    "unhealthy",
    "very_unhealthy",
    "hazardous",
)
UPPER_BOUNDS = (50, 100, 150, 200, 300)
COLORS = ("#00E400", "#FFFF00", "#FF7E00", "#FF0000", "#8F3F97", "#7E0023")

# Thresholds for flags and alerts. HAZARDOUS_ABOVE is well below the "hazardous" AQI category.
UNHEALTHY_ABOVE = 100
HAZARDOUS_ABOVE = 150


def severity(aqi: Column) -> Column:
    """Return the AQI category as an ordinal from 0 (good) to 5 (hazardous)."""
    return reduce(add, ((aqi > bound).cast("int") for bound in UPPER_BOUNDS))


def severity_name(level: Column) -> Column:
    return get(lit(list(CATEGORIES)), level)


def category(aqi: Column) -> Column:
    return severity_name(severity(aqi))


def strict_category(aqi: Column) -> Column:
    """Return the AQI category using the published integer breakpoints.

    Values between two categories (e.g. 50.5), negative values and nulls map to ``unknown``.
    """
    level = severity(aqi)
    lower_bounds = lit([0, *(bound + 1 for bound in UPPER_BOUNDS)])
    return when(aqi >= get(lower_bounds, level), severity_name(level)).otherwise(
        "unknown"
    )


def color(aqi: Column) -> Column:
    return get(lit(list(COLORS)), severity(aqi))


def status_color(aqi: Column) -> Column:
    """Return green for good, orange for moderate and red for any worse category."""
    level = severity(aqi)
    return when(level == 0, "green").when(level == 1, "orange").when(level > 1, "red")


def is_hazardous(aqi: Column) -> Column:
    """Return whether the AQI exceeds the alert threshold, or false if it is null."""
    return coalesce(aqi > HAZARDOUS_ABOVE, lit(False))


def advisory(aqi: Column) -> Column:
    """Return the advisory level for an hourly AQI value."""
    return (
        when(aqi > HAZARDOUS_ABOVE, "alert")
        .when(aqi > UNHEALTHY_ABOVE, "caution")
        .when(aqi.isNotNull(), "good")
    )


def period_advisory(mean_aqi: Column, max_aqi: Column) -> Column:
    """Return the advisory level for a forecast period. The peak takes precedence over the mean."""
    return (
        when(max_aqi > HAZARDOUS_ABOVE, "high")
        .when(mean_aqi > UNHEALTHY_ABOVE, "elevated")
        .when(mean_aqi.isNotNull(), "good")
    )
