"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup with one row per key, letting AQE use either a broadcast or a skew join.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, but a lookup just aggregated by
    the join key would reuse its existing partitioning. The rebalance hint prevents that.
    """
    return df.join(lookup_df.hint("rebalance"), list(on), how)


def join_as_of(
    df: DataFrame, events_df: DataFrame, key: str, time_col: str, event_time_col: str
) -> DataFrame:
    """Join each row to its key's latest event at or before the row's time, with no age limit.

    Ties are broken by the remaining event columns, in order, keeping the greatest. To avoid
    joining each row to every event of its key, the distinct timestamps of both sides are
    partitioned by day, and each day is seeded with the latest event from the preceding days.
    """
    value_cols = [
        name for name in events_df.columns if name not in (key, event_time_col)
    ]
    event = struct(event_time_col, *value_cols).alias("_event")
    timeline_df = (
        events_df.select(key, col(event_time_col).alias(time_col), event)
        .unionByName(df.select(key, time_col), allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(F.max("_event").alias("_event"))
        .withColumn("_day", col(time_col).cast("date"))
    )
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        timeline_df.groupBy(key, "_day")
        .agg(F.max("_event").alias("_event"))
        .select(key, "_day", F.max("_event").over(prior_days_window).alias("_carried"))
    )
    same_day_event = F.max("_event").over(
        Window.partitionBy(key, "_day").orderBy(time_col)
    )
    latest_events_df = timeline_df.join(carryover_df, [key, "_day"]).select(
        key, time_col, coalesce(same_day_event, "_carried").alias("_event")
    )
    return join_lookup(df, latest_events_df, [key, time_col]).select(
        *df.columns, "_event.*"
    )
