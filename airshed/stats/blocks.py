"""Dense matrix blocks of numeric columns, with map-reduce aggregation over the blocks."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from airshed.operators.batches import Batches, as_matrix, map_batches
from airshed.schema import quote_identifier

# Config key for the storage level of cached blocks. NONE rereads the input on every pass; use it
# when the blocks would not fit on the executors' disks.
STORAGE_SETTING = "spark.airshed.blockStorage"

_BLOCK_SCHEMA = "height int, block binary"
_BLOCK_ROWS = 20_000
# Starting a Python task costs more than scanning a small partition, so partitions are coalesced to
# about this many records, while keeping at least one task per core.
_RECORDS_PER_TASK = 300_000

# Maximum number of summaries merged at once, in a task or on the driver.
MERGE_FAN_IN = 16


@dataclass(frozen=True)
class RowBlocks:
    """Rows packed into matrices of doubles, with nulls represented as NaN.

    Each pass reads whole blocks, avoiding per-row serialization between the JVM and Python. The
    cache retains its lineage, so blocks on a lost executor are recomputed.
    """

    packed: DataFrame
    width: int
    row_count: int
    partitions: int
    steps: tuple[Callable[[np.ndarray], np.ndarray], ...] = ()

    @classmethod
    @contextmanager
    def cached(cls, rows: DataFrame, columns: Sequence[str]) -> Iterator[RowBlocks]:
        """Pack and cache a small set of columns for the duration of a ``with`` block."""
        numeric_df = _cast_to_double(rows, columns)
        packed = map_batches(
            numeric_df, lambda batches: map(_pack_blocks, batches), _BLOCK_SCHEMA
        )
        with _unpersist_on_exit(packed):
            sizes_df = packed.select("height", spark_partition_id().alias("part"))
            row_count, max_partition_id = sizes_df.agg(
                F.sum("height"), F.max("part")
            ).first()
            yield cls(
                packed.select("block"),
                len(columns),
                row_count or 0,
                (max_partition_id or 0) + 1,
            )

    def view(self, transform: Callable[[np.ndarray], np.ndarray]) -> RowBlocks:
        """Return a view of the same cache that applies ``transform`` to each block on read."""
        return replace(self, steps=(*self.steps, transform))

    def emit(self, func: Callable[[np.ndarray], Batches], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the output as a DataFrame."""
        return self.emit_partitions(
            lambda blocks: chain.from_iterable(map(func, blocks)), schema
        )

    def emit_partitions(
        self, func: Callable[[Iterator[np.ndarray]], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks and return the output as a DataFrame."""
        read_blocks = self._reader()
        return map_batches(
            self.packed, lambda batches: func(read_blocks(batches)), schema
        )

    def reduce[T](
        self, summarize: Callable[[np.ndarray], T], merge: Callable[[list[T]], T]
    ) -> T | None:
        """Summarize each block and merge the summaries. Return None if there are no rows."""
        return self.reduce_partitions(
            lambda blocks: _reduce_summaries(map(summarize, blocks), merge), merge
        )

    def reduce_partitions[T](
        self,
        summarize: Callable[[Iterator[np.ndarray]], T],
        merge: Callable[[list[T]], T],
        fan_in: int | None = None,
    ) -> T | None:
        """Summarize each partition's blocks and merge the summaries, ``fan_in`` at a time."""
        read_blocks = self._reader()
        fan_in = fan_in or MERGE_FAN_IN

        def summarize_partition(batches: Batches) -> Batches:
            blocks = read_blocks(batches)
            if (first_block := next(blocks, None)) is not None:
                summary = pickle.dumps(summarize(chain([first_block], blocks)))
                yield pa.record_batch({"summary": [summary]})

        def combine(left: list[T], right: list[T]) -> list[T]:
            return [merge(left + right)] if left and right else left + right

        summaries_df = map_batches(self.packed, summarize_partition, "summary binary")
        if self.partitions > fan_in:
            summaries_rdd = summaries_df.rdd.map(
                lambda row: [pickle.loads(row.summary)]
            )
            depth = math.ceil(math.log(self.partitions, fan_in))
            summaries = summaries_rdd.treeAggregate([], combine, combine, depth)
        else:
            summaries = [pickle.loads(row.summary) for row in summaries_df.collect()]
        return merge(summaries) if summaries else None

    @staticmethod
    def _decode(batch: pa.RecordBatch, width: int) -> Iterable[np.ndarray]:
        return (
            np.frombuffer(blob.as_buffer()).reshape(width, -1).T
            for blob in batch["block"]
        )

    def _reader(self) -> Callable[[Batches], Iterator[np.ndarray]]:
        decode = self._decode
        width = self.width
        transforms = self.steps

        def read_blocks(batches: Batches) -> Iterator[np.ndarray]:
            for block in chain.from_iterable(decode(batch, width) for batch in batches):
                for transform in transforms:
                    block = transform(block)
                if len(block):
                    yield block

        return read_blocks


class StoredColumns(RowBlocks):
    """Uncached blocks, read from a stored table on every pass with column pruning."""

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> StoredColumns:
        partition_ids_df = rows.select(spark_partition_id().alias("part"))
        row_count, max_partition_id = partition_ids_df.agg(
            count("*"), F.max("part")
        ).first()
        return cls(
            _cast_to_double(rows, columns),
            len(columns),
            row_count,
            (max_partition_id or 0) + 1,
        )

    @staticmethod
    def _decode(batch: pa.RecordBatch, width: int) -> Iterable[np.ndarray]:
        return [_to_finite_matrix(batch)]


class RecordBlocks(RowBlocks):
    """Blocks of encoded records, which can be much smaller than the source doubles."""

    @classmethod
    @contextmanager
    def encoded(
        cls,
        blocks: RowBlocks,
        encode: Callable[[np.ndarray], np.ndarray],
        dtype: np.dtype,
    ) -> Iterator[RecordBlocks]:
        """Encode each row once and cache the records for the duration of a ``with`` block."""

        def encode_block(block: np.ndarray) -> Batches:
            yield pa.record_batch({"block": [encode(block).tobytes()]})

        num_cores = blocks.packed.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            max(num_cores, math.ceil(blocks.row_count / _RECORDS_PER_TASK)),
            blocks.partitions,
        )
        coalesced = replace(blocks, packed=blocks.packed.coalesce(num_tasks))
        with _unpersist_on_exit(packed := coalesced.emit(encode_block, "block binary")):
            to_records = partial(np.frombuffer, dtype=dtype)
            yield cls(packed, len(dtype), blocks.row_count, num_tasks, (to_records,))

    @staticmethod
    def _decode(batch: pa.RecordBatch, width: int) -> Iterable[np.ndarray]:
        return (np.frombuffer(blob.as_buffer(), np.uint8) for blob in batch["block"])


def elementwise_merge[T](
    merge: Callable[[list[T]], T],
) -> Callable[[list[Sequence[T]]], list[T]]:
    """Return a function that applies ``merge`` elementwise to equal-length lists of summaries."""
    return lambda partials: [
        merge(list(summaries)) for summaries in zip(*partials, strict=True)
    ]


def fill_missing(block: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(block), values, block)


@contextmanager
def _unpersist_on_exit(packed: DataFrame) -> Iterator[None]:
    storage_level = packed.sparkSession.conf.get(
        STORAGE_SETTING, "MEMORY_AND_DISK_DESER"
    )
    packed.persist(getattr(StorageLevel, storage_level))
    try:
        yield
    finally:
        packed.unpersist()


def _cast_to_double(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        *(f"double({name}) as {name}" for name in map(quote_identifier, columns))
    )


def _to_finite_matrix(batch: pa.RecordBatch) -> np.ndarray:
    matrix = as_matrix(batch)
    matrix[np.isinf(matrix)] = np.nan
    return matrix


def _pack_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Split a batch of numeric columns into evenly sized, serialized blocks."""
    blocks = np.array_split(_to_finite_matrix(batch), len(batch) // _BLOCK_ROWS + 1)
    row_counts = pa.array(map(len, blocks), pa.int32())
    return pa.record_batch(
        {"height": row_counts, "block": [b.T.tobytes() for b in blocks]}
    )


def _reduce_summaries[T](summaries: Iterable[T], merge: Callable[[list[T]], T]) -> T:
    buffer = []
    for summary in summaries:
        buffer = (
            [merge(buffer), summary]
            if len(buffer) == MERGE_FAN_IN
            else [*buffer, summary]
        )
    return merge(buffer)
