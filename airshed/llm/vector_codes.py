"""Product quantization (Jégou, Douze and Schmid, 2011) in exact integer arithmetic.

Vectors are split into subvectors, and each subvector is encoded as the index of its nearest
centroid (codebook entry). The subvectors of each subspace are sorted once along a Hilbert curve and
stored as flat blocks with their bounding box and sum. Each k-means iteration then computes
distances only to the candidate centroids that a block's bounding box cannot rule out, and a block
with a single candidate contributes its precomputed sum. The sort order affects how tight the
bounding boxes are, but never the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    flatten,
    from_json,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    stddev_pop,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from airshed.llm.boxes import (
    hilbert_keys,
    find_nearest_candidates,
    build_candidate_mask,
)
from airshed.llm.groups import join_members_to_groups
from airshed.operators.batches import Batches, map_batches
from airshed.schema import quote_identifier
from airshed.session import materialize

NUM_SUBVECTORS = 8
CODEBOOK_SIZE = 16
NUM_ITERATIONS = 6
BLOCK_ROWS = 64

# Components are clamped to this magnitude so that a block's sum fits in a bigint.
MAX_COMPONENT = 1 << 56

_LONG_MAX = (1 << 63) - 1
_MAX_CELLS_PER_CHUNK = 1 << 19
# The Hilbert curve spans this many standard deviations, centred on the mean of all components.
_CURVE_SPAN = 6
_POINT_SCHEMA = "part int, place bigint, row bigint, point array<bigint>"
_BLOCK_SCHEMA = """part int, rows array<bigint>, points array<bigint>,
    low array<bigint>, high array<bigint>, sums array<bigint>"""
_ASSIGNMENT_SCHEMA = "row bigint, part int, entry int, error bigint"
_SUM_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class QuantizationResult:
    """Trained codebooks, indexed by (subspace, centroid, dimension), and the code of every vector.

    ``codes`` has the columns ``vec_id``, ``code`` (one byte per subvector) and ``error`` (the
    squared distance between the vector and its reconstruction).
    """

    codebooks: np.ndarray
    codes: DataFrame

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from its code."""
        codebooks_col = from_json(
            lit(str(self.codebooks.tolist())), "array<array<array<bigint>>>"
        )

        def lookup_centroid(codebook: Column, subspace: Column) -> Column:
            return codebook[
                conv(F.hex(substring(code, subspace + 1, 1)), 16, 10).cast("int")
            ]

        return flatten(transform(codebooks_col, lookup_centroid))


def quantize_vectors(
    vectors: DataFrame,
    parts: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    passes: int = NUM_ITERATIONS,
    keep: Sequence[str] = (),
) -> QuantizationResult:
    """Train codebooks on all rows of ``vec_id`` and integer ``vector``, then encode each row.

    Codebooks are initialized from the vectors with the smallest ids (nulls last, ties broken by
    vector) and have fewer than ``entries`` centroids if there are too few rows. Each iteration
    assigns subvectors to their nearest centroid, breaking ties by lowest index, and moves each
    centroid to the floor of its cluster's mean. Centroids of empty clusters are left unchanged.

    Rows with a null vector or component are dropped. All other rows are encoded, including those
    with null or duplicate ids, and duplicate rows each count in training. Vectors are zero-padded
    to the maximum length, rounded up to a multiple of ``parts``. Components are clamped to
    ``MAX_COMPONENT`` in magnitude, and errors saturate at the bigint maximum. Extra columns not in
    ``keep`` are ignored regardless of name. Empty input produces empty codebooks.

    Raises:
        ValueError: If ``entries`` is not between 1 and 256, as a centroid index must fit in a byte.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook holds from 1 to 256 entries")
    rows = materialize(_with_row_ids(vectors, keep))
    max_length = rows.agg(F.max(size("vector"))).first()[0] or 0
    shape = parts, max(-(-max_length // parts), 1)
    seeds = rows.orderBy(asc_nulls_last("given.vec_id"), "vector").limit(entries)
    codebooks = _split_subvectors(
        seeds.select("vector").toArrow()["vector"].combine_chunks(), shape
    )

    blocks = materialize(_build_blocks(rows, shape))
    for _ in range(passes):
        codebooks = _update_codebooks(blocks, codebooks)
    codes = rows.select("row", "given").join(_encode_blocks(blocks, codebooks), "row")
    return QuantizationResult(codebooks, codes.select("given.*", "code", "error"))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` per ``label``. Null labels form a single group."""
    members = materialize(codes.withColumn("_label", struct("label")))
    agg_exprs = _saturating_sum("error").alias("label_error"), count("*").alias(
        "group_size"
    )
    label_totals = members.groupBy("_label").agg(*agg_exprs)
    return join_members_to_groups(members, label_totals, "_label").drop(
        "_label", "group_size"
    )


class _Shortlisted(NamedTuple):
    """Blocks from one subspace, with its centroids and a mask of each block's candidate centroids."""

    part: int
    blocks: pa.RecordBatch
    entries: np.ndarray
    listed: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.blocks["rows"].value_lengths().to_numpy()

    def only(self, mask: np.ndarray) -> "_Shortlisted":
        return self._replace(blocks=self.blocks.filter(mask), listed=self.listed[mask])

    def matrix(self, column: str) -> np.ndarray:
        values = (
            self.blocks[column]
            .flatten()
            .to_numpy()
            .astype(self.entries.dtype, copy=False)
        )
        return values.reshape(-1, self.entries.shape[1])

    def nearest(self) -> tuple[np.ndarray, np.ndarray]:
        return find_nearest_candidates(
            self.matrix("points"), self.sizes, self.listed, self.entries
        )


def _with_row_ids(vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
    clamp_expr = (
        f"transform(vector, x -> greatest(least(x, {MAX_COMPONENT}), -{MAX_COMPONENT}))"
    )
    return vectors.filter("forall(vector, x -> x is not null)").select(
        monotonically_increasing_id().alias("row"),
        struct("vec_id", *map(quote_identifier, keep)).alias("given"),
        expr(clamp_expr).alias("vector"),
    )


def _split_subvectors(vectors: pa.ListArray, shape: tuple[int, int]) -> np.ndarray:
    """Zero-pad and split vectors into an array indexed by (subspace, row, dimension)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), shape[0] * shape[1]), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix.reshape(len(vectors), *shape).swapaxes(0, 1)


def _to_list_array(
    values: np.ndarray, starts: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to one flat list per row, or per row range delimited by ``starts``."""
    starts = np.arange(len(values)) if starts is None else starts
    offsets = np.append(starts, len(values)) * values[0].size
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.ravel())


def _build_blocks(rows: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """Sort subvectors by Hilbert key and pack them into blocks.

    Range partitioning includes the row id, so identical subvectors spread across partitions.
    """
    components = rows.select(explode("vector").alias("x"))
    mean, stddev = components.agg(avg("x"), stddev_pop("x")).first()
    span = _CURVE_SPAN * (stddev or 1)

    def add_hilbert_keys(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            for subspace, points in enumerate(
                _split_subvectors(batch["vector"], shape)
            ):
                keys = hilbert_keys((points - mean) / span + 0.5)
                columns = (
                    np.full(len(keys), subspace, np.int32),
                    keys,
                    batch["row"],
                    _to_list_array(points),
                )
                yield pa.record_batch(list(columns), ["part", "place", "row", "point"])

    def pack_blocks(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            subspaces = batch["part"].to_numpy()
            points = batch["point"].flatten().to_numpy().reshape(len(subspaces), -1)
            index_in_subspace = np.arange(len(subspaces)) - subspaces.searchsorted(
                subspaces
            )
            starts = np.flatnonzero(index_in_subspace % BLOCK_ROWS == 0)
            columns = {
                "part": subspaces[starts],
                "rows": _to_list_array(batch["row"].to_numpy(), starts),
            }
            columns["points"] = _to_list_array(points, starts)
            for name, ufunc in (
                ("low", np.minimum),
                ("high", np.maximum),
                ("sums", np.add),
            ):
                columns[name] = _to_list_array(ufunc.reduceat(points, starts))
            yield pa.record_batch(columns)

    sort_cols = "part", "place", "row"
    keyed = map_batches(
        rows.select("row", "vector"), add_hilbert_keys, _POINT_SCHEMA
    ).repartitionByRange(*sort_cols)
    return map_batches(
        keyed.sortWithinPartitions(*sort_cols), pack_blocks, _BLOCK_SCHEMA
    )


def _shortlist_centroids(
    batches: Batches, codebooks: np.ndarray
) -> Iterator[_Shortlisted]:
    """Yield chunks of blocks with their candidate centroids, using int64 unless it could overflow."""
    _, num_centroids, dim = codebooks.shape
    chunk_size = _MAX_CELLS_PER_CHUNK // (max(BLOCK_ROWS, num_centroids) * dim) + 1
    for chunk in (
        batch[i : i + chunk_size]
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        for subspace in np.unique(chunk["part"]):
            blocks = chunk.filter(chunk["part"].to_numpy() == subspace)
            bounds = [
                blocks[name].flatten().to_numpy().reshape(-1, dim)
                for name in ("low", "high")
            ]
            max_abs = max(
                int(np.abs(values).max()) for values in (*bounds, codebooks[subspace])
            )
            dtype = np.int64 if (2 * max_abs) ** 2 * dim <= _LONG_MAX else object
            low, high, centroids = (
                values.astype(dtype) for values in (*bounds, codebooks[subspace])
            )
            yield _Shortlisted(
                subspace, blocks, centroids, build_candidate_mask(low, high, centroids)
            )


def _sum_by_centroid(codebooks: np.ndarray, batches: Batches) -> Batches:
    """Yield one partition's sum and count of the subvectors assigned to each centroid."""
    num_subspaces, num_centroids, dim = codebooks.shape
    totals = np.zeros((num_subspaces, num_centroids, dim + 1), object)
    for chunk in _shortlist_centroids(batches, codebooks):
        has_single_candidate = chunk.listed.sum(axis=1) == 1
        resolved = chunk.only(has_single_candidate)
        ambiguous = chunk.only(~has_single_candidate)
        points = ambiguous.matrix("points")
        assignments = np.append(resolved.listed.argmax(axis=1), ambiguous.nearest()[0])
        counts = np.append(resolved.sizes, np.ones(len(points), np.int64))
        partial_sums = np.column_stack(
            [np.vstack([resolved.matrix("sums"), points]), counts]
        )
        for centroid_id in np.unique(assignments):
            totals[chunk.part, centroid_id] += (
                partial_sums[assignments == centroid_id].sum(axis=0).astype(object)
            )
    flat_totals = pa.array(totals.ravel().tolist(), pa.decimal128(38, 0))
    yield pa.record_batch({"cell": np.arange(len(flat_totals)), "total": flat_totals})


def _update_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, collecting only codebook-sized aggregates to the driver."""
    num_subspaces, num_centroids, dim = codebooks.shape
    partial_sums = map_batches(
        blocks, partial(_sum_by_centroid, codebooks), f"cell bigint, total {_SUM_TYPE}"
    )
    totals = np.zeros((num_subspaces, num_centroids, dim + 1), object)
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        totals.flat[flat_index] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _encode_blocks(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def assign_centroids(batches: Batches) -> Batches:
        for chunk in _shortlist_centroids(batches, codebooks):
            centroid_ids, errors = chunk.nearest()
            errors = np.minimum(errors, _LONG_MAX).astype(np.int64)
            columns = (
                chunk.blocks["rows"].flatten(),
                np.full_like(centroid_ids, chunk.part),
                centroid_ids,
                errors,
            )
            yield pa.record_batch(list(columns), ["row", "part", "entry", "error"])

    def centroid_id_to_hex(subspace: int) -> Column:
        return lpad(F.hex(F.max(when(col("part") == subspace, col("entry")))), 2, "0")

    assignments = map_batches(blocks.drop("sums"), assign_centroids, _ASSIGNMENT_SCHEMA)
    code = unhex(concat(*map(centroid_id_to_hex, range(len(codebooks)))))
    return assignments.groupBy("row").agg(
        code.alias("code"), _saturating_sum("error").alias("error")
    )


def _saturating_sum(column: str) -> Column:
    return least(F.sum(col(column).cast(_SUM_TYPE)), lit(_LONG_MAX)).cast("bigint")
