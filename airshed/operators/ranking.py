"""Deduplication, top-N selection and row numbering within groups.

Deduplication and top-N selection filter on ``row_number``, a limit that Spark also applies before
the shuffle. Each map task therefore shuffles only its top rows per group, whatever the group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from airshed.schema import KEY, LOAD_ORDER, STATION, TIME
from airshed.session import materialize

SEGMENT_ROWS_SETTING = "spark.airshed.segmentRows"
DEFAULT_SEGMENT_ROWS = 50_000


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    row_num = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the order columns."""
    return keep_first(rows, key, [desc(name) for name in order])


def current_series(loads_df: DataFrame) -> DataFrame:
    """Deduplicate a load log into an hourly series, keeping the latest load per station and hour."""
    return keep_last(loads_df, KEY, [LOAD_ORDER])


def get_latest_row(rows: DataFrame) -> DataFrame:
    """Return each station's latest row from either a series or a raw load log."""
    return keep_last(
        rows, [STATION], [name for name in (TIME, LOAD_ORDER) if name in rows.columns]
    )


def get_latest_rows(series_df: DataFrame, count: int) -> DataFrame:
    """Return each station's latest ``count`` rows, ranked by ``recency`` (1 is the most recent)."""
    recency = row_number().over(Window.partitionBy(STATION).orderBy(desc(TIME)))
    return series_df.withColumn("recency", recency).filter(col("recency") <= count)


def segment_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def find_oversized_groups(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the skewed keys, whose row count exceeds the per-task limit."""
    counts_df = rows.groupBy(*key).count()
    return counts_df.filter(col("count") > segment_rows(rows.sparkSession)).select(*key)


def add_row_number(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, using range partitioning if any group is oversized."""
    if find_oversized_groups(rows, key).isEmpty():
        row_num = row_number().over(Window.partitionBy(*key).orderBy(*order))
        return rows.withColumn(output_col, row_num.cast("bigint") - 1)
    partitioned_df = rows.repartitionByRange(*key, *order).withColumn(
        "_range", spark_partition_id()
    )
    return add_row_number_by_slice(
        materialize(partitioned_df), key, "_range", order, output_col
    )


def add_row_number_by_slice(
    rows: DataFrame,
    key: Sequence[str],
    slice_col: str,
    order: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per group, sorting each slice of a group separately.

    Slice order must be consistent with ``order``. ``slice_col`` is dropped from the result.
    """
    slice_key = [*key, slice_col]
    running_count = F.sum("count").over(Window.partitionBy(*key).orderBy(slice_col))
    counts_df = rows.groupBy(slice_key).count()
    offsets_df = counts_df.select(
        *slice_key, (running_count - col("count")).alias(output_col)
    )
    slice_row_num = row_number().over(Window.partitionBy(slice_key).orderBy(*order)) - 1
    return (
        rows.join(offsets_df, slice_key)
        .withColumn(output_col, col(output_col) + slice_row_num)
        .drop(slice_col)
    )
