"""Queries that replay the input tables through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from airshed.plans import inputs
from airshed.schema import KEY, MEASURES
from airshed.streaming.alerts import AlertBoard, Notifications
from airshed.streaming.estimates import CurrentEstimates
from airshed.streaming.ingest import PayloadIngest
from airshed.streaming.replay import replay
from airshed.streaming.series import DailySummary, RollingFeatures, SeriesUpsert


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both payload feeds into the raw stage and return its contents."""
    raw_df = replay(PayloadIngest(inputs.create_scratch_store(spark)), folder)
    return raw_df.select(*KEY, "fetch_id", *MEASURES)


def stream_observation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert observations, keeping the latest load for each station and hour."""
    return replay(SeriesUpsert(inputs.create_scratch_store(spark)), folder)


def stream_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling, lag and change features, updating them for late and corrected records."""
    return replay(RollingFeatures(inputs.create_scratch_store(spark)), folder)


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's current prediction from the best stored model."""
    models = inputs.load_serving_models(spark, folder)
    return replay(CurrentEstimates(inputs.create_scratch_store(spark), models), folder)


def stream_alert_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert notifications emitted as readings arrive."""
    num_partitions = spark.sparkContext.defaultParallelism
    return replay(
        Notifications(
            inputs.create_scratch_store(spark), state_partitions=num_partitions
        ),
        folder,
    )


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily AQI summaries per station, updating them for late and corrected records."""
    return replay(DailySummary(inputs.create_scratch_store(spark)), folder)


def stream_outlook_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts from the latest outlook for each station and model."""
    num_partitions = spark.sparkContext.defaultParallelism
    return replay(
        AlertBoard(inputs.create_scratch_store(spark), state_partitions=num_partitions),
        folder,
    )
