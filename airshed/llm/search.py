"""Exact top-k search by inner product, with block-max pruning (Mallia et al., 2024).

Each vector dimension is treated as a term. Rows are reordered so that similar vectors are adjacent,
then split into small blocks. Each block stores the maximum and minimum weight of every term, which
give an upper bound on a query's scores in that block. Each query scores blocks in descending order
of upper bound and stops once a bound falls below its k-th best score.

The blocks are built and materialized once. The query set grows with the table, so it is split into
sweeps that are small enough to broadcast. Each sweep scans the blocks and merges the per-task
top-k results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
)

from airshed.operators.batches import Batches, map_batches
from airshed.operators.ranking import keep_last
from airshed.session import materialize, scratch_folder, share

BLOCK_ROWS = 16
SHARD_ROWS = 16_384
QUERY_BATCH_SIZE = 4096
SWEEP_BYTES = 32 << 20

# Each search wave goes this many times deeper into every query's ranked list of blocks.
_WAVE_GROWTH = 4
_MAX_BUFFERED_CANDIDATES = 1 << 18
_INT64_INFO = np.iinfo(np.int64)
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_BLOCK_SCHEMA = "ids array<bigint>, forward array<bigint>, greatest array<bigint>, least array<bigint>"


@dataclass
class BlockIndex:
    """A block-max index: a forward index and the maximum and minimum term weights per block."""

    ids: list[np.ndarray]
    forward: list[np.ndarray]
    greatest: np.ndarray
    least: np.ndarray
    blocks_scored: int = 0

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        blocks = list(
            _bisect_into_blocks(np.argsort(ids), vectors.astype(float), BLOCK_ROWS)
        )
        forward = [vectors[rows] for rows in blocks]
        extrema = (
            np.stack([agg(block, axis=0) for block in forward])
            for agg in (np.max, np.min)
        )
        return cls([ids[rows] for rows in blocks], forward, *extrema)

    @classmethod
    def from_rows(cls, blocks: pa.RecordBatch, dtype: type) -> Self:
        """Load an index from serialized blocks, casting the weights to ``dtype``."""
        ids, *weights = (column.flatten().to_numpy() for column in blocks.columns)
        width = len(weights[-1]) // len(blocks)
        forward, greatest, least = (
            flat.reshape(-1, width).astype(dtype) for flat in weights
        )
        offsets = blocks["ids"].value_lengths().to_numpy().cumsum()[:-1]
        return cls(np.split(ids, offsets), np.split(forward, offsets), greatest, least)

    def to_rows(self) -> pa.RecordBatch:
        names = "ids", "forward", "greatest", "least"
        return pa.record_batch(
            {name: list(map(np.ravel, getattr(self, name))) for name in names}
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top k, best first, as three rows: query ids, vector ids and scores.

        A query never matches its own id. Queries advance through their own block rankings in
        waves, and those that reach a block in the same wave share one matrix multiplication.
        """
        positive = np.maximum(queries, 0).T
        negative = np.minimum(queries, 0).T
        bounds = _to_int64_scores(self.greatest @ positive + self.least @ negative)
        ranks = np.empty(bounds.shape, np.int32)
        np.put_along_axis(
            ranks, np.argsort(~bounds, axis=0), np.arange(len(bounds))[:, None], 0
        )

        top_k = _TopKBuffer(query_ids, k)
        start = 0
        end = 1
        while start < len(bounds):
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            should_score = (
                (ranks >= start) & (ranks < end) & (bounds >= top_k.last_score)
            )
            for block in np.flatnonzero(should_score.any(axis=1)):
                active_queries = np.flatnonzero(should_score[block])
                scores = _to_int64_scores(
                    queries[active_queries] @ self.forward[block].T
                )
                top_k.offer(active_queries, self.ids[block], scores)
                self.blocks_scored += len(active_queries)
            top_k.settle()
            start, end = end, end * _WAVE_GROWTH
        return np.vstack([query_ids[top_k.best[0]], top_k.best[1:]])


class _TopKBuffer:
    """The running top k per query, stored as three rows: query indices, vector ids and scores."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.best = np.zeros((3, 0), np.int64)
        self.last_score = np.full(len(query_ids), _INT64_INFO.min)
        self._last_id = np.full(len(query_ids), _INT64_INFO.max)
        self._query_ids, self._k = query_ids, k
        self._offers, self._held = [], 0

    def offer(
        self, active_queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer candidates that beat the k-th best. ``scores`` has one row per active query."""
        rows, columns = np.divmod(
            np.flatnonzero(scores >= self.last_score[active_queries, None]), len(ids)
        )
        if not len(rows):
            return
        query_idx, vec_id, score = candidates = np.stack(
            [active_queries[rows], ids[columns], scores[rows, columns]]
        )
        beats_kth = (score > self.last_score[query_idx]) | (
            vec_id <= self._last_id[query_idx]
        )
        self._offers.append(
            candidates[:, beats_kth & (vec_id != self._query_ids[query_idx])]
        )
        self._held += self._offers[-1].shape[1]
        if self._held > _MAX_BUFFERED_CANDIDATES:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into the top k and update the pruning thresholds."""
        query_idx, vec_id, score = merged = np.hstack([self.best, *self._offers])
        merged = merged[:, np.lexsort((vec_id, ~score, query_idx))]
        rank = np.arange(len(query_idx)) - np.searchsorted(merged[0], merged[0]) + 1
        full_queries, kth_id, kth_score = merged[:, rank == self._k]
        self._last_id[full_queries], self.last_score[full_queries] = kth_id, kth_score
        self.best, self._offers, self._held = merged[:, rank <= self._k], [], 0


def _bisect_into_blocks(
    rows: np.ndarray, vectors: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Group similar rows by recursively splitting near the median of the highest-variance axis.

    The grouping only affects how tight the bounds are, never the search results.
    """
    if len(rows) <= block_rows:
        yield rows
        return
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    projection = centred @ centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    projection = centred @ (projection @ centred)
    order = np.argsort(projection, kind="stable")
    splits = np.arange(block_rows, len(rows), block_rows)
    splits = splits[len(splits) // 4 : len(splits) - len(splits) // 4]
    best_split = splits[
        (projection[order[splits]] - projection[order[splits - 1]]).argmax()
    ]
    for half in np.split(rows[order], [best_split]):
        yield from _bisect_into_blocks(half, vectors, block_rows)


def quantize(vector: str | Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    sweep_bytes: int = SWEEP_BYTES,
) -> DataFrame:
    """Return the top k rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Rows with a null id, vector or component are dropped, and duplicate
    ids keep the greatest vector. Short vectors are zero-padded and scores are clamped to the bigint
    range. Other columns are ignored regardless of name, and empty input gives an empty result.
    """
    spark = rows.sparkSession
    rows = materialize(_clean_vectors(rows))
    queries = materialize(_clean_vectors(queries))
    width, dtype = _infer_width_and_dtype(rows.union(queries))
    blocks = materialize(
        map_batches(rows, partial(_build_blocks, width, shard_rows), _BLOCK_SCHEMA)
    )

    num_sweeps = max(math.ceil(queries.count() * 8 * (width + 1) / sweep_bytes), 1)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    hits_dir = scratch_folder(spark, "hits")
    for sweep in range(num_sweeps):
        sweep_queries = queries.filter(
            pmod(F.hash("vec_id"), lit(num_sweeps)) == sweep
        ).toArrow()
        matrix = _to_matrix(sweep_queries["vector"].combine_chunks(), width).astype(
            dtype
        )
        broadcast = share(spark, (sweep_queries["vec_id"].to_numpy(), matrix))
        hits = map_batches(
            blocks, partial(_search_blocks, broadcast, k, shard_rows), _HIT_SCHEMA
        )
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        ranked.filter(col("rank") <= k).write.parquet(hits_dir, mode="append")
        broadcast.destroy()
    return spark.read.schema(ranked.schema).parquet(hits_dir)


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    non_null = typed.dropna().filter(
        forall("vector", lambda weight: weight.isNotNull())
    )
    return keep_last(non_null, ["vec_id"], ["vector"])


def _infer_width_and_dtype(rows: DataFrame) -> tuple[int, type]:
    """Return the maximum vector length and the fastest dtype that keeps inner products exact."""
    aggregates = (
        F.max(F.size("vector")),
        F.max(array_max("vector")),
        F.min(array_min("vector")),
    )
    width, max_weight, min_weight = (
        value or 0 for value in rows.agg(*aggregates).first()
    )
    max_score = max(max_weight, -min_weight) ** 2 * width
    return max(width, 1), (
        float
        if max_score <= 2**53
        else np.int64 if max_score <= _INT64_INFO.max else object
    )


def _slice_batches(batches: Batches, size: int) -> Batches:
    return (
        batch[i : i + size] for batch in batches for i in range(0, len(batch), size)
    )


def _build_blocks(width: int, shard_rows: int, rows: Batches) -> Batches:
    for shard in _slice_batches(rows, shard_rows):
        yield BlockIndex.of(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width)
        ).to_rows()


def _search_blocks(
    shared: Broadcast, k: int, shard_rows: int, blocks: Batches
) -> Batches:
    query_ids, queries = shared.value
    for shard in _slice_batches(blocks, math.ceil(shard_rows / BLOCK_ROWS)):
        index = BlockIndex.from_rows(shard, queries.dtype)
        for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
            query_slice = slice(start, start + QUERY_BATCH_SIZE)
            hits = index.search(query_ids[query_slice], queries[query_slice], k)
            yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _to_int64_scores(products: np.ndarray) -> np.ndarray:
    clipped = (
        products.clip(_INT64_INFO.min, _INT64_INFO.max)
        if products.dtype == object
        else products
    )
    return clipped.astype(np.int64)
