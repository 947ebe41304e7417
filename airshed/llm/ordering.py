"""Globally ordered operations that avoid shuffling the whole table into a single partition."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    spark_partition_id,
    when,
)

from airshed.session import materialize

MAX_SHARDS = 1 << 16


def add_running_total(
    df: DataFrame, order_by: Sequence[str | Column], value: Column, output_column: str
) -> DataFrame:
    """Add a global running total of an integer value, including the current row.

    Range partitions are summed independently, and only one total per partition is collected. The
    input is read twice, so it should be cheap to compute.
    """
    partitioned = df.repartitionByRange(*order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = [
        0,
        *accumulate(
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0))
        ),
    ]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _array_literal(offsets)[col("_range")] + F.sum(value).over(window)
    return partitioned.withColumn(output_column, running_total).drop("_range")


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from one JSON string to avoid a JVM call per value."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


@dataclass(frozen=True)
class ShardBoundaries:
    """Contiguous id ranges of roughly equal weight, each defined by its last id.

    The boundaries depend only on the data, not on its partitioning, and handle skewed ids.
    """

    last_ids: list[int]

    @classmethod
    def of(cls, df: DataFrame, id_column: str, weight: Column, capacity: int) -> Self:
        """Compute shards of about ``capacity`` weight, enlarged if needed to fit ``MAX_SHARDS``."""
        weight = coalesce(weight, lit(0)).cast("bigint").alias("weight")
        weights = materialize(df.select(col(id_column).alias("id"), weight).dropna())
        total_weight = weights.agg(F.sum("weight")).first()[0] or 0
        capacity = max(capacity, total_weight // MAX_SHARDS + 1)
        cumulative = add_running_total(weights, ["id"], col("weight"), "through")
        upper_bounds = cumulative.groupBy(expr(f"through div {capacity}")).agg(
            F.max("id").alias("id")
        )
        return cls(sorted({row.id for row in upper_bounds.collect()}))

    def __len__(self) -> int:
        return max(len(self.last_ids), 1)

    def locate(self, id_column: str) -> Column:
        """Find each id's zero-based shard index by binary search. Null ids map to shard 0."""
        boundaries = _array_literal(self.last_ids[:-1])
        steps = [1 << bit for bit in reversed(range(len(self).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            is_past_boundary = get(boundaries, index + step - 1) < col(id_column)
            return when(is_past_boundary, index + step).otherwise(index)

        return aggregate(lit(steps), lit(0), advance)

    def last_id(self, shard: Column) -> Column:
        """Return the largest id in a shard."""
        return get(_array_literal(self.last_ids), shard)
