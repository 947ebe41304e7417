"""A trained model with the preprocessing and metadata needed for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import NumericType

from airshed.models.quartiles import Quartiles
from airshed.models.scaler import Scaler
from airshed.operators.batches import as_floats
from airshed.schema import LABEL, quote_identifier
from airshed.session import share, ship_package

CLASSICAL = "classical"
NETWORK = "network"
FAMILIES = (CLASSICAL, NETWORK)

# MLlib's default column names for a regressor's feature vector and prediction.
FEATURES, PREDICTION = "features", "prediction"


class Regressor(Protocol):
    def predict(self, inputs: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class DenseLayers:
    """Dense layers with a ReLU after each hidden layer. A linear model is a single layer.

    Each layer is a (weights, bias) pair, where the weights have shape (outputs, inputs).
    """

    layers: tuple[tuple[np.ndarray, np.ndarray], ...]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        *hidden, (output_weights, output_bias) = self.layers
        for weights, bias in hidden:
            inputs = np.maximum(inputs @ weights.T + bias, 0)
        return inputs @ output_weights[0] + output_bias[0]


@dataclass(frozen=True)
class Model:
    """A regressor wrapped with input scaling and inverse scaling of its output.

    Attributes:
        regressor: A built-in regressor, or a fitted MLlib pipeline that does its own scaling.
        version: The version number in the model store, or None if not yet saved.
        metrics: Metrics recorded at training time, such as ``test_r2``.
        label: The target column.
        source_version: The version number in the store it was published from, if any.
        quartiles: Weather flag thresholds. If None, they are computed from the rows being scored.
    """

    name: str
    family: str
    inputs: Scaler
    regressor: Regressor | PipelineModel
    label_mean: float = 0.0
    label_scale: float = 1.0
    version: int | None = None
    metrics: Mapping[str, float | bool | None] = field(default_factory=dict)
    label: str = LABEL
    source_version: int | None = None
    quartiles: Quartiles | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.inputs.columns

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        scaled = self.regressor.predict(self.inputs.apply(matrix))
        return scaled * self.label_scale + self.label_mean

    def missing_features(self, df: DataFrame) -> list[str]:
        """Return the features that have no numeric column of exactly the same name in ``df``."""
        numeric_cols = numeric_columns(df)
        return [name for name in self.features if name not in numeric_cols]

    def with_estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column. Null or missing features are imputed with their fill values."""
        if not isinstance(self.regressor, PipelineModel):
            return df.withColumn(output_col, self.estimate(df))
        # Pipeline stages drop and replace columns, so pass them copies of the features and
        # preserve the original row in a struct.
        inputs = map(
            "{} as {}".format,
            _input_expressions(df, self.features),
            map(quote_identifier, self.features),
        )
        scored_df = self.regressor.transform(
            df.drop(output_col).selectExpr("struct(*) as _row", *inputs)
        )
        return scored_df.select("_row.*", col(PREDICTION).alias(output_col))

    def estimate(self, df: DataFrame) -> Column:
        """Return a built-in regressor's prediction as a column expression over ``df``.

        Linear models use a native SQL expression; all others run in an Arrow UDF.
        """
        if (
            not isinstance(self.regressor, DenseLayers)
            or len(self.regressor.layers) > 1
        ):
            return predict_all([self], df)[0]
        [([weights], [bias])] = self.regressor.layers
        scaler = self.inputs
        params = scaler.fill_values, scaler.means, weights / scaler.scales
        terms = "".join(
            f" + (coalesce({value}, {fill}d) - ({mean}d)) * ({slope}d)"
            for value, fill, mean, slope in zip(
                _input_expressions(df, self.features), *params, strict=True
            )
        )
        return expr(f"({bias}d{terms}) * {self.label_scale}d + ({self.label_mean}d)")


def predict_all(models: Sequence[Model], df: DataFrame) -> Column:
    """Return an array column of the models' predictions, sending each feature to Python once."""
    models_bc = share(
        df.sparkSession, [replace(model, quartiles=None) for model in models]
    )
    features = list(dict.fromkeys(name for model in models for name in model.features))
    feature_indices = [
        [features.index(name) for name in model.features] for model in models
    ]

    def predict(inputs: pa.Array) -> pa.Array:
        matrix = as_floats(inputs.flatten()).reshape(len(inputs), len(features))
        pairs = zip(models_bc.value, feature_indices, strict=True)
        predictions = [model.predict(matrix[:, indices]) for model, indices in pairs]
        offsets = np.arange(len(inputs) + 1, dtype=np.int32) * len(feature_indices)
        return pa.ListArray.from_arrays(offsets, np.column_stack(predictions).ravel())

    ship_package(df.sparkSession)
    inputs = expr(
        f"cast(array({', '.join(_input_expressions(df, features))}) as array<double>)"
    )
    return arrow_udf(predict, "array<double>")(inputs)


def _input_expressions(df: DataFrame, features: Sequence[str]) -> list[str]:
    numeric_cols = numeric_columns(df)
    return [
        f"double({quote_identifier(name) if name in numeric_cols else 'null'})"
        for name in features
    ]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        column.name for column in df.schema if isinstance(column.dataType, NumericType)
    ]
