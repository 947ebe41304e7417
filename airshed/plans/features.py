"""Feature engineering and imputation queries over the hourly time series."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.training import run_feature_engineering
from airshed.operators import features, sequences
from airshed.operators.imputation import impute_medians
from airshed.operators.trailing import add_trailing_features, fill_gaps
from airshed.plans import inputs
from airshed.schema import KEY, LABEL, MEASURES, TRACKED_MEASURES
from airshed.sources.tables import read_loads


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute calendar fields, cyclical encodings and time-of-day flags per station and hour."""
    return features.calendar_features(read_loads(spark, folder).select(*KEY).distinct())


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weather interaction terms, comfort indices and pollutant interactions."""
    return features.interaction_features(inputs.series(spark, folder))


def weather_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag unusual weather using per-station quartiles and fixed thresholds."""
    measures = ("temperature", "humidity", "wind_speed", "precipitation", "cloud_cover")
    return features.weather_flags(inputs.histories(spark, folder, measures))


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling means and standard deviations of tracked measures (3, 6, 12 and 24 rows)."""
    histories = inputs.histories(spark, folder, TRACKED_MEASURES)
    return (
        add_trailing_features(histories, features.ROLLING_FEATURES)
        .rows()
        .drop(*TRACKED_MEASURES)
    )


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lag the tracked measures by 1, 3, 6, 12 and 24 rows."""
    return features.lag_features(inputs.histories(spark, folder, TRACKED_MEASURES))


def change_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute absolute and relative changes in the tracked measures."""
    return features.change_features(inputs.histories(spark, folder, TRACKED_MEASURES))


def gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill, then backward-fill nulls, and count the filled cells in each row."""
    null_count_expr = " + ".join(f"int({measure} is null)" for measure in MEASURES)
    with_null_counts = inputs.histories(spark, folder).select(
        *MEASURES, f"{null_count_expr} as gaps"
    )
    return (
        fill_gaps(with_null_counts)
        .select(*MEASURES, f"gaps - ({null_count_expr}) as filled_cells")
        .rows()
    )


def median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute nulls with the station median, falling back to the global median."""
    return impute_medians(inputs.histories(spark, folder), MEASURES)


def engineered_stage_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the stored engineered stage: the gap-filled series with all 170 features."""
    run = run_feature_engineering(
        inputs.create_scratch_store(spark), read_loads(spark, folder)
    )
    return run.or_raise().outputs["engineered"]


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build training samples that pair the previous 24 feature rows with the current label."""
    return sequences.training_samples(
        inputs.histories(spark, folder, (*TRACKED_MEASURES, LABEL))
    )


def latest_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 24 feature rows for each station, left-padded with zeros."""
    return sequences.scoring_sequence(inputs.histories(spark, folder, TRACKED_MEASURES))
