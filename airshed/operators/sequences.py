"""Fixed-length feature sequences used as input to sequence models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    collect_list,
    concat,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
)

from airshed.operators.histories import Histories
from airshed.operators.trailing import fill_gaps, get_latest_filled_rows
from airshed.schema import KEY, LABEL, STATION, TIME, TRACKED_MEASURES, quote_identifier

SEQUENCE_LENGTH = 24


def training_samples(
    histories: Histories,
    features: Sequence[str] = TRACKED_MEASURES,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pair each labeled row with the gap-filled features of its preceding rows, oldest first.

    Rows with fewer than ``length`` preceding rows are dropped.
    """

    def build_lookback_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            "first_datetime": lag(TIME, length).over(window),
            "history": collect_list("_step").over(window.rowsBetween(-length, -1)),
        }

    flagged = histories.select(
        *_double_cast_expressions(features), LABEL, f"{LABEL} is not null as _observed"
    )
    step_expr = f"array({', '.join(map(quote_identifier, features))}) as _step"
    return (
        fill_gaps(flagged)
        .select(step_expr, LABEL, "_observed")
        .with_lookback(length, build_lookback_cols)
        .rows()
        .filter("_observed and first_datetime is not null")
        .select(*KEY, "first_datetime", "history", LABEL)
    )


def scoring_sequence(
    histories: Histories,
    features: Sequence[str] = TRACKED_MEASURES,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return each station's latest gap-filled rows, left-padded with zeros to exactly ``length``."""
    latest_df = get_latest_filled_rows(
        histories.select(*_double_cast_expressions(features)), length
    )
    steps = sort_array(collect_list(struct(TIME, *map(quote_identifier, features))))
    zero_cols = [lit(0.0).alias(name) for name in features]
    padding_step = struct(lit(None).cast("timestamp_ntz").alias(TIME), *zero_cols)
    padded_steps = concat(
        array_repeat(padding_step, length - array_size("steps")), "steps"
    )
    return (
        latest_df.groupBy(STATION)
        .agg(steps.alias("steps"))
        .select(STATION, posexplode(padded_steps).alias("slot", "step"))
        .select(STATION, "slot", "step.*")
    )


def _double_cast_expressions(features: Sequence[str]) -> list[str]:
    return [f"double({name}) as {name}" for name in map(quote_identifier, features)]
