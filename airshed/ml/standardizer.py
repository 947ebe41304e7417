"""Median imputation and standardization as an MLlib pipeline stage.

MLlib's ``Imputer`` uses an approximate median and its ``StandardScaler`` divides by the sample
standard deviation, so they would not reproduce the inputs that the built-in models receive.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from airshed.errors import SchemaError, NoDataError
from airshed.ml.selector import selected_features
from airshed.models.scaler import Scaler
from airshed.stats.columns import ColumnStats, median_fill_values


class _StandardizerParams(
    HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """``inputCols`` are scaled in place and, if ``outputCol`` is set, also assembled into a vector."""


class Standardizer(Estimator, _StandardizerParams):
    """Fits each column's exact median, then its mean and population stddev after imputation.

    If ``inputCols`` is not set, it defaults to the features chosen by an upstream selector. A column
    with no values is imputed with 0, and a constant column gets a scale of 1.
    """

    @keyword_only
    def __init__(
        self, *, inputCols: list[str] | None = None, outputCol: str | None = None
    ):
        super().__init__()
        self._set(
            **{name: value for name, value in self._input_kwargs.items() if value}
        )

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        columns = (
            self.getInputCols()
            if self.isSet(self.inputCols)
            else selected_features(dataset)
        )
        if not (row_count := dataset.count()):
            raise NoDataError("there are no rows to learn a scaling from")
        if not columns:
            raise SchemaError(
                "there is nothing to scale: no inputCols, and no selected feature"
            )
        observed_stats = ColumnStats.of(dataset, columns)
        fill_values = median_fill_values(dataset, columns, observed_stats)
        imputed_stats = observed_stats.filled(fill_values, row_count)
        scaler = Scaler(
            tuple(columns), fill_values, imputed_stats.mean, imputed_stats.scale
        )
        return self._copyValues(StandardizerModel.of(scaler))


class StandardizerModel(Model, _StandardizerParams):
    """Imputes missing values, then replaces each column with ``(value - mean) / scale``."""

    fillValues = Param(
        Params._dummy(), "fillValues", "by column", TypeConverters.toListFloat
    )
    means = Param(Params._dummy(), "means", "by column", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "by column", TypeConverters.toListFloat)

    @classmethod
    def of(cls, scaler: Scaler, output_col: str | None = None) -> StandardizerModel:
        """Create a model from a fitted scaler, setting ``outputCol`` if one is given."""
        model = cls()._set(
            inputCols=list(scaler.columns),
            fillValues=scaler.fill_values.tolist(),
            means=scaler.means.tolist(),
            scales=scaler.scales.tolist(),
        )
        return model._set(outputCol=output_col) if output_col else model

    @property
    def scaler(self) -> Scaler:
        param_values = map(
            self.getOrDefault, (self.fillValues, self.means, self.scales)
        )
        return Scaler(tuple(self.getInputCols()), *map(np.array, param_values))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = self.scaler.transform(dataset)
        if not self.isSet(self.outputCol):
            return scaled
        assembler = VectorAssembler(
            inputCols=self.getInputCols(), outputCol=self.getOutputCol()
        )
        return assembler.transform(scaled)
