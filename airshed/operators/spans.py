"""Partition histories into overlapping time spans, for windows defined in hours rather than rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from airshed.functions.clock import wall_clock_seconds
from airshed.operators.ranking import segment_rows
from airshed.schema import STATION, TIME

SPAN = "_span"
IS_SPAN_OVERLAP = "_lent"
SPAN_KEY = (STATION, SPAN)


def overlapping_spans(df: DataFrame, lookback_hours: int) -> DataFrame:
    """Assign hourly rows to a ``SPAN`` and duplicate those within the next span's lookback.

    Duplicates are flagged with ``IS_SPAN_OVERLAP``. A negative ``lookback_hours`` is a lookahead
    and duplicates rows into the previous span. The span length in hours is the per-task row limit
    (or the lookback, if longer), regardless of the length of the station's history.
    """
    span_seconds = max(segment_rows(df.sparkSession), abs(lookback_hours)) * 3600
    seconds = wall_clock_seconds(col(TIME))
    base_span = floor(seconds / span_seconds)
    overlap_span = floor((seconds + lookback_hours * 3600) / span_seconds)
    spans_df = df.withColumn(SPAN, explode(sequence(base_span, overlap_span)))
    return spans_df.withColumn(IS_SPAN_OVERLAP, col(SPAN) != base_span)
