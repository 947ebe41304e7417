"""Shared inputs for the named queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.models.model import Model
from airshed.models.split import split_examples
from airshed.operators.histories import Histories
from airshed.operators.ranking import current_series
from airshed.schema import KEY, LOAD_ORDER, MEASURES
from airshed.session import materialize, scratch_folder
from airshed.sources.payloads import AIR, WEATHER, parse_payloads
from airshed.sources.registry import load_latest_models
from airshed.sources.store import Store
from airshed.sources.tables import read_feeds, read_loads, read_table

# Default timestamp that the named queries treat as the current time.
AS_OF = datetime(2024, 3, 4, 12, 20)


def month_start(as_of: datetime) -> datetime:
    return datetime(as_of.year, as_of.month, 1)


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "store"))


def series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key and measure columns of the latest load for each station and hour."""
    return current_series(read_loads(spark, folder)).drop(LOAD_ORDER, "loaded_at")


def examples(spark: SparkSession, folder: str) -> DataFrame:
    """Split the series and materialize it, since training, evaluation and scoring all read it."""
    return materialize(split_examples(series(spark, folder)))


def histories(
    spark: SparkSession, folder: str, measures: Sequence[str] = MEASURES
) -> Histories:
    """Return the deduplicated series as per-station histories for time-ordered processing."""
    return Histories.current(
        read_loads(spark, folder).selectExpr(*KEY, LOAD_ORDER, *measures)
    )


def read_parsed_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    weather_df, air_df = read_feeds(spark, folder)
    return parse_payloads(weather_df, WEATHER), parse_payloads(air_df, AIR)


def load_serving_models(spark: SparkSession, folder: str) -> list[Model]:
    return load_latest_models(read_table(spark, folder, "model_versions"))
