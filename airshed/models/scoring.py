"""AQI scoring with stored models, and evaluation of their predictions."""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from airshed.errors import NoModelError
from airshed.functions import aqi
from airshed.functions.metrics import band_agreement, regression_metrics
from airshed.models.model import FAMILIES, NETWORK, Model, predict_all, numeric_columns
from airshed.models.quartiles import QUARTILE_FLAGS
from airshed.models.split import split_examples
from airshed.operators.features import engineer_features
from airshed.operators.histories import Histories
from airshed.schema import KEY, LABEL, STATION, TIME, quote_identifier
from airshed.session import materialize, create_small_df

logger = logging.getLogger(__name__)

# Scored rows have one <source>_aqi column per prediction source.
PREDICTION_SOURCES = (*FAMILIES, "ensemble")
MODEL_CHOICES = (*PREDICTION_SOURCES, "best")

_ERRORS_SCHEMA = """
    model_version bigint, split string, model_type string, model_name string, samples bigint,
    r2 double, rmse double, mae double"""


class ModelSet:
    """The serving model for each model family.

    Args:
        weights: Ensemble weight per family. Omitted families default to 1.
        label: The target column. Models trained on any other label are ignored.

    Raises:
        NoModelError: If there is no model for the label.
        ValueError: If the weights name an unknown family, are negative or sum to zero.
    """

    def __init__(
        self,
        models: Iterable[Model],
        weights: Mapping[str, float] | None = None,
        label: str = LABEL,
    ):
        self.models = {model.family: model for model in models if model.label == label}
        self.label, weights = label, weights or {}
        if not self.models:
            raise NoModelError("no model is stored")
        if unknown_families := set(weights).difference(FAMILIES):
            raise ValueError(
                f"ensemble weights name no family: {sorted(unknown_families)}"
            )
        self.weights = {
            family: weights.get(family, 1.0) for family in sorted(self.models)
        }
        if (
            min(self.weights.values()) < 0
            or not 0 < sum(self.weights.values()) < math.inf
        ):
            raise ValueError(
                "ensemble weights must be finite, not negative and not all zero"
            )

    @property
    def choices(self) -> list[str]:
        """The values accepted by :meth:`choose`."""
        return [
            choice
            for choice in MODEL_CHOICES
            if choice in self.models or choice not in FAMILIES
        ]

    @property
    def ensemble(self) -> Column:
        """The weighted mean of the models' prediction columns in a scored DataFrame."""
        weighted_sum = sum(
            col(f"{family}_aqi") * weight for family, weight in self.weights.items()
        )
        return weighted_sum / sum(self.weights.values())

    @property
    def best(self) -> Model:
        """The model with the highest test R-squared (0 if missing). Ties go to the network."""

        def ranking_key(model: Model) -> tuple[float, bool]:
            score = model.metrics.get("test_r2") or 0.0
            return 0.0 if math.isnan(score) else score, model.family == NETWORK

        return max(self.models.values(), key=ranking_key)

    @property
    def features(self) -> set[str]:
        return {name for model in self.models.values() for name in model.features}

    def best_only(self) -> "ModelSet":
        return self.choose("best")

    def choose(self, choice: str) -> "ModelSet":
        """Return the subset of models whose ensemble gives the prediction for ``choice``.

        Raises:
            ValueError: If the choice is unknown or names a family that has no model.
        """
        if choice not in self.choices:
            raise ValueError(f"the model must be one of {self.choices}, not {choice!r}")
        if choice == "ensemble":
            return self
        return ModelSet([self.models.get(choice, self.best)], label=self.label)

    def score(
        self, features_df: DataFrame, keep_columns: Sequence[str] = KEY
    ) -> DataFrame:
        """Return ``keep_columns`` with the per-family, ensemble and best-model predictions."""
        scored_df = features_df.withColumns(
            {f"{f}_aqi": lit(None).cast("double") for f in FAMILIES}
        )
        # Score models with their own quartile flags last, since they overwrite the shared flags.
        for family, model in sorted(
            self.models.items(), key=lambda item: bool(item[1].quartiles)
        ):
            overrides = {
                flag: col(name)
                for flag, name in _model_flag_columns(model, scored_df.columns).items()
            }
            scored_df = scored_df.withColumns(overrides)
            if missing := model.missing_features(scored_df):
                logger.warning(
                    "%s model %s gets no input for %s", family, model.version, missing
                )
            scored_df = model.with_estimate(scored_df, f"{family}_aqi")

        return scored_df.select(
            *keep_columns, *(f"{family}_aqi" for family in FAMILIES)
        ).withColumns(
            {
                "ensemble_aqi": self.ensemble,
                "best_aqi": col(f"{self.best.family}_aqi"),
                "best_version": lit(self.best.version).cast("bigint"),
            }
        )

    def score_history(self, histories: Histories) -> DataFrame:
        """Score every hour, computing only the features that the models require."""
        return self.score(self._engineer(histories))

    def score_newest(self, histories: Histories) -> DataFrame:
        """Score each station's latest hour, using features computed over its full history."""
        return self.score(self._engineer(histories, newest_only=True))

    def _engineer(self, histories: Histories, newest_only: bool = False) -> DataFrame:
        """Compute the features, plus model-specific flags for models with stored quartiles."""
        required_features = self.features
        for model in self.models.values():
            if flag_columns := _model_flag_columns(model):
                histories = model.quartiles.flag(histories, flag_columns)
                required_features.update(flag_columns.values())
        return engineer_features(histories, required_features, newest_only)


def _model_flag_columns(
    model: Model, available: Sequence[str] | None = None
) -> dict[str, str]:
    """Map each flag a model derives from its stored quartiles to a model-specific column name."""
    used_flags = (
        flag for flag in QUARTILE_FLAGS if model.quartiles and flag in model.features
    )
    columns = {flag: f"_{model.family}_{flag}" for flag in used_flags}
    return {
        flag: name
        for flag, name in columns.items()
        if available is None or name in available
    }


def categorize_predictions(scored_df: DataFrame) -> DataFrame:
    """Return the selected models' prediction as ``aqi``, with its category and hazard flag.

    ``model_version`` is null when more than one model contributes to the prediction.
    """
    is_single_model = (
        array_size(array_compact(array(*(f"{f}_aqi" for f in FAMILIES)))) == 1
    )
    version = when(is_single_model, col("best_version")).alias("model_version")
    return scored_df.select(*KEY, version, *_aqi_columns(col("ensemble_aqi")))


def categorize_model_choices(
    scored_df: DataFrame, model_sets: Mapping[str, ModelSet]
) -> DataFrame:
    """Return the categorized prediction and model versions for each named ``model_choice``."""

    def build_choice_struct(name: str, model_set: ModelSet) -> Column:
        versions = {family: model.version for family, model in model_set.models.items()}
        version_columns = [
            lit(versions.get(f)).cast("bigint").alias(f"{f}_version") for f in FAMILIES
        ]
        return struct(
            lit(name).alias("model_choice"),
            TIME,
            *version_columns,
            *_aqi_columns(model_set.ensemble),
        )

    return scored_df.select(
        STATION, inline(array(*starmap(build_choice_struct, model_sets.items())))
    )


def _aqi_columns(prediction: Column) -> list[Column]:
    return [
        prediction.alias("aqi"),
        aqi.category(prediction).alias("category"),
        aqi.is_hazardous(prediction).alias("is_hazardous"),
    ]


def summarize_predictions(scored_df: DataFrame) -> DataFrame:
    """Aggregate the best model's predictions per station: mean, min, max and hazardous hours."""
    prediction = col("best_aqi")
    return scored_df.groupBy(STATION, col("best_version").alias("model_version")).agg(
        count("*").alias("hours"),
        avg(prediction).alias("mean_aqi"),
        F.min(prediction).alias("min_aqi"),
        F.max(prediction).alias("max_aqi"),
        count_if(aqi.is_hazardous(prediction)).alias("hazardous_hours"),
        bool_or(aqi.is_hazardous(prediction)).alias("is_hazardous"),
    )


def labelled_features(histories: Histories, features: Iterable[str]) -> DataFrame:
    """Return the feature rows whose label was observed rather than imputed."""
    flagged_histories = histories.transform(
        lambda df: df.withColumn("_observed", isnotnull(LABEL))
    )
    features_df = engineer_features(flagged_histories, {*features, LABEL, "_observed"})
    return features_df.filter("_observed").drop("_observed")


def evaluate_by_station(histories: Histories, model: Model) -> DataFrame:
    """Compute a model's error metrics and category accuracy against each station's observed AQI."""
    model_histories = (
        model.quartiles.attach(histories) if model.quartiles else histories
    )
    labelled_df = labelled_features(model_histories, model.features)
    observed = col(LABEL)
    prediction = col("estimate")
    return (
        model.with_estimate(labelled_df, "estimate")
        .groupBy(STATION)
        .agg(
            *regression_metrics(observed, prediction),
            band_agreement(observed, prediction, aqi.severity).alias(
                "category_accuracy"
            ),
            band_agreement(observed, prediction, aqi.strict_category).alias(
                "strict_accuracy"
            ),
        )
    )


def compare_models(
    histories: Histories,
    features: Iterable[str],
    model_batches: Iterable[Sequence[Model]],
) -> DataFrame:
    """Compute train and test error metrics for any number of models.

    Features are computed once. Each batch of models is then evaluated in one pass and released.
    """
    labelled_df = materialize(labelled_features(histories, features))
    metrics_df = create_small_df(labelled_df.sparkSession, [], _ERRORS_SCHEMA)
    for models in model_batches:
        metrics_df = metrics_df.unionByName(
            materialize(_compute_error_metrics(labelled_df, models))
        )
    return metrics_df


def _compute_error_metrics(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    observed = col(LABEL)
    prediction = col("estimate")
    metadata_df = create_small_df(
        df.sparkSession,
        [
            (index, model.version, model.family, model.name)
            for index, model in enumerate(models)
        ],
        "place int, model_version bigint, model_type string, model_name string",
    )
    metrics_df = (
        split_examples(df)
        .select(
            "split",
            LABEL,
            posexplode(predict_all(models, df)).alias("place", "estimate"),
        )
        .groupBy("place", "split")
        .agg(*regression_metrics(observed, prediction))
    )
    return metrics_df.join(metadata_df, "place").drop("place")


def audit_missing_inputs(features_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Count the rows and stations with missing values for each feature of each stored model."""
    available_columns = numeric_columns(features_df)
    null_counts = [
        count_if(isnull(quote_identifier(name))) for name in available_columns
    ]
    station_nulls_df = features_df.groupBy(STATION).agg(
        array(count("*"), *null_counts).alias("unfilled")
    )

    # Slot 0 holds the total row count and is used for unavailable columns, which every row lacks.
    slot_totals_df = (
        station_nulls_df.select(posexplode("unfilled").alias("slot", "rows"))
        .groupBy("slot")
        .agg(F.sum("rows"), count_if(col("rows") > 0))
    )
    totals = {slot: counts for slot, *counts in slot_totals_df.collect()}
    row_counts, station_counts = zip(
        *(totals.get(s, (0, 0)) for s in range(len(null_counts) + 1)), strict=True
    )

    slot = coalesce(
        array_position(lit(available_columns), col("feature")), lit(0)
    ).cast("int")
    model_inputs_df = models_df.select(
        "model_version", posexplode("feature_columns").alias("place", "feature")
    )
    return model_inputs_df.select(
        "model_version",
        (col("place") + 1).alias("feature_position"),
        "feature",
        (slot > 0).alias("is_available"),
        lit(list(row_counts))[slot].cast("bigint").alias("zero_filled_rows"),
        lit(list(station_counts))[slot].cast("bigint").alias("zero_filled_stations"),
        lit(row_counts[0]).cast("bigint").alias("total_rows"),
    )
