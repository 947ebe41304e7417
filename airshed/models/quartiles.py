"""Thresholds for the hot, cold, windy and calm flags, fitted once and stored with a model.

Thresholds computed from a three-day scoring window would flag a quarter of any cold spell as hot.
Storing them keeps the flags consistent between training and scoring.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, greatest, isnull, lit

from airshed.operators.features import (
    QUARTILE_MEASURES,
    WEATHER_FLAGS,
    required_quartiles,
)
from airshed.operators.histories import Histories
from airshed.schema import STATION
from airshed.session import materialize, create_small_df
from airshed.stats.columns import exact_quantiles

_QUANTILE_PROBABILITIES = {"q25": 0.25, "q75": 0.75}
QUARTILE_COLUMNS = tuple(
    map("_".join, product(QUARTILE_MEASURES.values(), _QUANTILE_PROBABILITIES))
)
QUARTILE_FLAGS = tuple(flag for flag in WEATHER_FLAGS if required_quartiles([flag]))

# A new reading can equal an interpolated threshold, and floating-point error must not flag it.
_TOLERANCE = 1e-9
_QUARTILES_SCHEMA = ", ".join(f"{name} double" for name in QUARTILE_COLUMNS)


@dataclass(frozen=True)
class Quartiles:
    """The exact first and third quartiles of temperature and wind speed.

    Attributes:
        stations: The ``QUARTILE_COLUMNS`` of each fitted station, kept as a DataFrame to support
            any number of stations.
        pooled: Quartiles over all rows, used as a fallback for stations that are new or have no
            readings for a measure.
    """

    stations: DataFrame
    pooled: Mapping[str, float | None]

    @classmethod
    def fit(cls, histories: Histories) -> Quartiles:
        measures = list(QUARTILE_MEASURES.values())
        probs = list(_QUANTILE_PROBABILITIES.values())
        readings_df = materialize(histories.select(*measures).rows())
        pooled = exact_quantiles(readings_df, measures, probs).ravel().tolist()
        quartile_cols = (
            col(name)[i] for name, i in product(QUARTILE_MEASURES, range(len(probs)))
        )
        stations_df = (
            Histories.of(readings_df)
            .quantiles(QUARTILE_MEASURES, probs)
            .select(STATION, *quartile_cols)
        )
        pooled_values = (None if math.isnan(value) else value for value in pooled)
        return cls(
            stations_df.toDF(STATION, *QUARTILE_COLUMNS),
            dict(zip(QUARTILE_COLUMNS, pooled_values, strict=True)),
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Quartiles:
        pooled_row = df.filter(isnull(STATION)).select(*QUARTILE_COLUMNS).first()
        return cls(df.dropna(subset=STATION), pooled_row.asDict())

    def to_table(self) -> DataFrame:
        """Return the per-station rows, plus the pooled quartiles as a row with a null station."""
        pooled_df = create_small_df(
            self.stations.sparkSession, [[*self.pooled.values()]], _QUARTILES_SCHEMA
        )
        return self.stations.unionByName(pooled_df, allowMissingColumns=True)

    def attach(self, histories: Histories) -> Histories:
        """Add ``QUARTILE_COLUMNS`` and ``is_pooled``.

        Feature engineering then uses these thresholds to compute the weather flags.
        """
        thresholds = {
            name: coalesce(name, lit(value)) for name, value in self.pooled.items()
        }
        thresholds["is_pooled"] = greatest(*map(isnull, QUARTILE_COLUMNS))
        bounds = {
            name: array(
                col(f"{measure}_q25") - _TOLERANCE, col(f"{measure}_q75") + _TOLERANCE
            )
            for name, measure in QUARTILE_MEASURES.items()
        }
        joined = histories.join(self.stations)
        return joined.transform(
            lambda df: df.withColumns(thresholds).withColumns(bounds)
        )

    def flag(self, histories: Histories, aliases: Mapping[str, str]) -> Histories:
        """Add the selected ``QUARTILE_FLAGS`` under the given aliases.

        The threshold columns are dropped so that other thresholds can be attached afterwards.
        """
        flags = {alias: expr(WEATHER_FLAGS[flag]) for flag, alias in aliases.items()}
        temp_cols = *QUARTILE_COLUMNS, *QUARTILE_MEASURES, "is_pooled"
        return self.attach(histories).transform(
            lambda df: df.withColumns(flags).drop(*temp_cols)
        )
