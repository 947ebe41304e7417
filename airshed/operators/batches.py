"""Helpers for applying vectorized functions to the Arrow batches of a partition."""

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airshed.session import ship_package

Batches = Iterator[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]

PACKED_SCHEMA = "key bigint, records binary"


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, shipping this package to the executors first."""

    def process_partition(batches: Batches) -> Batches:
        _freeze_gc()
        return function(batches)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: StructType | str,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``function(batch, starts)`` on batches of complete, sorted groups.

    ``starts`` holds the index of each group's first row. One call handles many small groups, which
    avoids the per-group overhead of ``applyInArrow``. Callers must bound the group size, and the
    key columns must be numeric and non-null.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, key):
            yield from function(batch, _group_starts(batch, key))

    return map_batches(
        repartition_by_key(rows, key, tasks).sortWithinPartitions(*key, *order),
        process_partition,
        schema,
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition by key into ``tasks`` partitions, or let Spark choose the number by default."""
    return rows.repartition(tasks, *key) if tasks else rows.repartition(*key)


def map_each_group(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.RecordBatch], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_groups`, but call ``function`` once per sorted group."""

    def process_batch(batch: pa.RecordBatch, starts: np.ndarray) -> Batches:
        for start, end in pairwise([*starts, batch.num_rows]):
            yield from function(batch.slice(start, end - start))

    return map_groups(rows, key, order, process_batch, schema)


def as_floats(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a float64 array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert numeric columns to a column-major matrix, with nulls as NaN."""
    return np.stack([as_floats(column) for column in batch.columns]).T


def pack_by_key(keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_SCHEMA`` row per key to reduce the number of shuffled rows."""
    sort_indices = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[sort_indices], return_index=True)
    offsets = (np.append(starts, len(keys)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(sort_indices).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(unique_keys), buffers)
    return pa.record_batch({"key": unique_keys.astype(np.int64), "records": packed})


def unpack(packed: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack rows produced by :func:`pack_by_key` into a single array of records."""
    return np.frombuffer(
        b"".join(value.as_buffer() for value in packed["records"]), dtype
    )


@cache
def _freeze_gc() -> None:
    """Freeze existing objects so the worker's GC run after each task skips imported modules."""
    gc.freeze()


def _group_starts(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(batch.num_rows, dtype=bool)
    is_group_start[:1] = True
    for name in key:
        values = batch[name].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_group_start)


def _align_batches_to_groups(batches: Batches, key: Sequence[str]) -> Batches:
    """Align batches to group boundaries, buffering the last group as it may span the next batch."""
    buffered, buffered_key = [], None
    for batch in filter(len, batches):
        last_key = [batch[name][-1].as_py() for name in key]
        last_group_start = _group_starts(batch, key)[-1]
        if last_key != buffered_key and (buffered or last_group_start):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
        buffered_key = last_key
    if buffered:
        yield pa.concat_batches(buffered)
