"""Determine when a station's air quality triggers a notification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from airshed.functions import aqi
from airshed.operators.histories import Histories
from airshed.schema import LABEL

ALWAYS_NOTIFY_SEVERITY = aqi.CATEGORIES.index("hazardous")
_MIN_NOTIFY_SEVERITY = aqi.CATEGORIES.index("unhealthy_sensitive")


def find_due_notifications(histories: Histories) -> DataFrame:
    """Return rows that trigger a notification, with their category and the last notified category.

    A notification is due for every hazardous hour, and whenever unhealthy air reaches a worse
    category than the station's last notification. Improvements do not reset this, so the last
    notification always has the worst category so far, and a running maximum replaces a row-by-row
    state machine.
    """
    df = histories.with_earlier_max(_worst=aqi.severity(col(LABEL))).rows()
    return build_notifications(df, col("_worst")).drop("_worst")


def build_notifications(df: DataFrame, prior_max_severity: Column) -> DataFrame:
    """Return the due notifications, given the station's maximum severity before each row."""
    severity = aqi.severity(col(LABEL))
    is_due = (severity == ALWAYS_NOTIFY_SEVERITY) | (
        severity > greatest(prior_max_severity, lit(_MIN_NOTIFY_SEVERITY - 1))
    )
    category_cols = {
        "category": aqi.severity_name(severity),
        "previous_category": when(
            prior_max_severity >= _MIN_NOTIFY_SEVERITY,
            aqi.severity_name(prior_max_severity),
        ),
    }
    return df.filter(is_due).withColumns(category_cols)
