"""Deterministic train/test splits of labelled hourly data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    isnotnull,
    isnull,
    lit,
    md5,
    substring_index,
    when,
)

from airshed.functions.clock import timestamp_ntz_literal
from airshed.schema import LABEL, STATION, TIME

SEED = 42
TEST_PERCENT = 20
NUM_FOLDS = 5

SPLIT_COLUMNS = ("bucket", "split", "fold")


def split_examples(
    series: DataFrame,
    label: str = LABEL,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows with ``bucket``, ``split`` and, for training rows, ``fold``.

    The split is derived from a hash of each row's station and hour, so it is stable when data is
    added or a task is retried. As a result, split sizes only approximate the requested proportions.
    """
    return _split(
        series.filter(isnotnull(label)), seed, trains=col("bucket") >= test_percent
    )


def assign_splits(
    df: DataFrame, label: str = LABEL, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Add the hash-based ``split`` to all rows, using ``unlabelled`` where the label is null."""
    split_df = _split(df, SEED, trains=col("bucket") >= test_percent)
    split_name = when(isnull(label), "unlabelled").otherwise(col("split"))
    return split_df.withColumn("split", split_name).drop("bucket", "fold")


def split_by_time(series: DataFrame, cutoff: datetime, label: str = LABEL) -> DataFrame:
    """Split labelled rows at ``cutoff``, training on the past to avoid leakage from adjacent hours."""
    return _split(
        series.filter(isnotnull(label)),
        SEED,
        trains=col(TIME) < timestamp_ntz_literal(cutoff),
    )


def training_rows(examples_df: DataFrame) -> DataFrame:
    return examples_df.filter(col("split") == "train")


def _split(series: DataFrame, seed: int, trains: Column) -> DataFrame:
    hour = substring_index(col(TIME).cast("string"), ":", 1)
    digest = md5(concat_ws(":", lit(str(seed)), col(STATION).cast("string"), hour))
    bucket = (conv(digest.substr(1, 8), 16, 10).cast("bigint") % 100).cast("int")
    split_columns = {
        "split": when(trains, "train").otherwise("test"),
        "fold": when(trains, col("bucket") % NUM_FOLDS),
    }
    return series.withColumn("bucket", bucket).withColumns(split_columns)
