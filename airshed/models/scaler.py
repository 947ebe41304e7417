"""Null imputation and standardization using statistics fitted on the training data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from airshed.functions.numbers import finite_or_null_sql
from airshed.schema import quote_identifier
from airshed.session import create_small_df
from airshed.stats.blocks import fill_missing

_SCHEMA = "position int, name string, fill_value double, mean double, scale double"


@dataclass(frozen=True)
class Scaler:
    """Per-column fill value, mean and scale used for imputation and standardization."""

    columns: tuple[str, ...]
    fill_values: np.ndarray
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> Scaler:
        arrow_table = df.toArrow().sort_by("position")
        stats = (
            arrow_table[name].to_numpy() for name in ("fill_value", "mean", "scale")
        )
        return cls(tuple(arrow_table["name"].to_pylist()), *stats)

    def to_table(self, spark: SparkSession) -> DataFrame:
        stats = np.column_stack([self.fill_values, self.means, self.scales]).tolist()
        rows = [(index, name, *stats[index]) for index, name in enumerate(self.columns)]
        return create_small_df(spark, rows, _SCHEMA)

    def __getitem__(self, part: slice) -> Scaler:
        stats = self.fill_values[part], self.means[part], self.scales[part]
        return Scaler(self.columns[part], *stats)

    def fill_only(self) -> Scaler:
        """Return a scaler that imputes missing values without standardizing."""
        num_columns = len(self.columns)
        return Scaler(
            self.columns, self.fill_values, np.zeros(num_columns), np.ones(num_columns)
        )

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return (fill_missing(matrix, self.fill_values) - self.means) / self.scales

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the scaler's columns with their imputed, standardized values."""
        column_stats = zip(
            self.columns, self.fill_values, self.means, self.scales, strict=True
        )
        scaled_exprs = {}
        for name, fill_value, mean, scale in column_stats:
            imputed = (
                f"coalesce({finite_or_null_sql(quote_identifier(name))}, {fill_value}d)"
            )
            scaled_exprs[name] = (
                f"({imputed} - ({mean}d)) / {scale}d as {quote_identifier(name)}"
            )
        return df.selectExpr(
            *(scaled_exprs.get(name, quote_identifier(name)) for name in df.columns)
        )

    def restore(self, name: str, scaled: Column) -> Column:
        """Convert a standardized column back to its original units."""
        index = self.columns.index(name)
        return scaled * float(self.scales[index]) + float(self.means[index])
