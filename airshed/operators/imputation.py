"""Median imputation of missing measures."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.operators.histories import Histories
from airshed.schema import quote_identifier
from airshed.session import cached
from airshed.stats.columns import exact_quantiles


def impute_medians(histories: Histories, measures: Sequence[str]) -> DataFrame:
    """Return the key columns and measures as doubles, filling nulls with the exact station median.

    If a station has no values for a measure, fall back to the exact median over all stations.
    """
    with cached(
        histories.rows().select(*map(quote_identifier, measures))
    ) as measures_df:
        global_medians = exact_quantiles(measures_df, measures, [0.5])[:, 0]

    median_cols, imputed_exprs = {}, []
    for i, name in enumerate(map(quote_identifier, measures)):
        median_cols[f"_median_{i}"] = name
        fallback = "null" if math.isnan(global_medians[i]) else f"{global_medians[i]}d"
        imputed_exprs.append(
            f"coalesce(double({name}), _median_{i}[0], {fallback}) as {name}"
        )
    return histories.with_quantiles(median_cols, [0.5]).select(*imputed_exprs).rows()
