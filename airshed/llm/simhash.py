"""Near-duplicate detection by SimHash and deletion-variant signatures.

When split into ``distance // 2 + 1`` segments, two fingerprints within Hamming distance
``distance`` have a segment that differs in at most one bit. Each segment is indexed once per bit,
with that bit as a wildcard, so an equi-join finds every candidate pair. Candidates are then
verified against the full distance.

No step is quadratic in the size of a duplicate group. Fingerprints are deduplicated before the
join. Those that share a segment are grouped into tiles of bounded size, tile pairs are distributed
across tasks, and each task emits only the edges needed to connect its matches. With billions of
texts, thousands collide on each segment by chance, so large tiles are blocked on additional bits
before comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from airshed.llm.components import to_star_edges, connected_components
from airshed.llm.labels import filter_by_doc_id
from airshed.llm.text import apply_text_udf, shingle_hashes
from airshed.operators.joins import join_lookup
from airshed.session import materialize, ship_package

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 8192

# Tile pairs with more comparisons than this skip the SQL prefilter and go straight to NumPy.
_SMALL_PAIR_COUNT = 64
_PAIR_BATCH_SIZE = 1 << 18
# Minimum pair count for sort-based blocking to pay off, and its per-pair cost relative to a scan.
_MANY_PAIRS, _SORTED_PAIR_COST = 1 << 21, 10
_MAX_BUFFERED_EDGES = 1 << 19


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a bigint SimHash with the bits that are set in over half of the shingle hashes."""
    return apply_text_udf(partial(_compute_simhash, shingle_words), "bigint", text)


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for hashes in shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if all of
    the component's ids are null. Texts without words have fingerprint 0 and are matched as usual.
    Duplicate rows each produce an output row. Other columns are ignored regardless of name, and
    empty input gives an empty result.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return filter_by_doc_id(docs, groups, expr("doc_id <=> component_id"), once=True)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Tables with one row per fingerprint are never broadcast: as hash tables they take several times
    the on-disk size that Spark uses for its estimate.
    """
    ship_package(fingerprints.sparkSession)
    tiles = _build_tiles(
        fingerprints.select("fingerprint").distinct(), max_distance // 2 + 1, tile_size
    )
    edges = _join_candidate_tiles(tiles, max_distance).mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "node bigint, parent bigint"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(roots.hint("merge"), "fingerprint", "left").select(
        "doc_id", "fingerprint", coalesce("parent", "fingerprint").alias("root")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(with_roots, component_ids.hint("merge"), ["root"]).drop("root")


def _build_tiles(
    fingerprints: DataFrame, num_segments: int, tile_size: int
) -> DataFrame:
    """Bucket distinct fingerprints by segment ``value``, in numbered tiles of ``members``."""

    def extract_segment(index: int) -> Column:
        first = FINGERPRINT_BITS * index // num_segments
        width = FINGERPRINT_BITS * (index + 1) // num_segments - first
        value = shiftrightunsigned(
            shiftleft("fingerprint", FINGERPRINT_BITS - first - width),
            FINGERPRINT_BITS - width,
        )
        return struct(lit(first), lit(width), value)

    bucket_keys = ["first", "width", "value"]
    segment_cols = inline(array(*map(extract_segment, range(num_segments)))).alias(
        *bucket_keys
    )
    segments = fingerprints.select("fingerprint", segment_cols)
    tile_counts = segments.groupBy(bucket_keys).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tile = pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1))).cast("int")
    tiled = join_lookup(
        segments, tile_counts.filter("tiles > 1"), bucket_keys
    ).withColumn("tile", tile)
    return tiled.groupBy(*bucket_keys, "tile").agg(
        collect_list("fingerprint").alias("members")
    )


def _join_candidate_tiles(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return the members of each pair of tiles whose segments differ in at most one bit.

    ``lane`` salts the join key: each tile is replicated to every lane up to its own number, and two
    tiles are paired in the lane of the lower-numbered one. This spreads a skewed signature over as
    many join keys as it has tiles.

    Spark estimates one variant per tile when there are about twenty, and would broadcast millions
    of rows, so a sort-merge join is forced.
    """
    variants = (
        tiles.withColumn("bit", explode(sequence(lit(0), col("width") - 1)))
        .withColumn("lane", explode(sequence(lit(0), "tile")))
        .selectExpr(
            "first + bit as wildcard",
            "value | shiftleft(1L, bit) as signature",
            "lane",
            "getbit(value, bit) as hidden_bit",
            "bit = 0 as leading",
            "tile",
            "members",
        )
        .hint("merge")
    )
    joined = variants.alias("a").join(
        variants.alias("b"), ["signature", "wildcard", "lane"]
    )
    # Equal segments match on every variant, so pair them on the leading one only. Both sides
    # reference the same columns, which lets Spark reuse one shuffle.
    dedup_filter = """
        lane = least(a.tile, b.tile) and case
            when a.hidden_bit != b.hidden_bit then a.hidden_bit < b.hidden_bit
            when a.tile != b.tile then a.leading and a.tile < b.tile
            else b.leading and size(a.members) > 1 end"""
    distance_prefilter = f"""
        size(a.members) * size(b.members) > {_SMALL_PAIR_COUNT}
        or exists(a.members, x -> exists(b.members, y -> bit_count(x ^ y) <= {max_distance}))"""
    return (
        joined.filter(dedup_filter)
        .filter(distance_prefilter)
        .selectExpr("a.members a", "b.members b")
    )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_buffer = [np.empty((2, 0), np.int64)]
        num_buffered = 0
        for tile_pair in zip(*batch.columns, strict=True):
            left, right = (members.values.to_numpy() for members in tile_pair)
            for edges in find_close_pairs(left, right, max_distance):
                edge_buffer.append(edges)
                num_buffered += edges.shape[1]
                if num_buffered > _MAX_BUFFERED_EDGES:
                    edge_buffer = [to_star_edges(np.hstack(edge_buffer))]
                    num_buffered = 0
        yield pa.record_batch(
            list(to_star_edges(np.hstack(edge_buffer))), ["node", "parent"]
        )


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield every pair within ``max_distance`` at least once, in two-row arrays of bounded size."""
    num_pairs = len(left) * len(right)
    if num_pairs >= _MANY_PAIRS:
        masks = _build_blocking_masks(np.append(left, right), max_distance)
        matches = [_find_match_ranges(mask, left, right) for mask in masks]
        if (
            sum((ends - starts).sum() for *_, starts, ends in matches)
            * _SORTED_PAIR_COST
            < num_pairs
        ):
            for match in matches:
                yield from _find_close_pairs_in_ranges(*match, max_distance)
            return
    step = max(_PAIR_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), step):
        is_close = (
            _hamming_distance(left[start : start + step, None], right) <= max_distance
        )
        rows, columns = np.divmod(np.flatnonzero(is_close), len(right))
        yield np.stack([left[start + rows], right[columns]])


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _build_blocking_masks(
    fingerprints: np.ndarray, max_distance: int
) -> list[np.int64]:
    """Build bit masks such that any two fingerprints within the distance match under at least one.

    The varying bits are split round-robin into ``max_distance + 2`` parts, so by the pigeonhole
    principle at least two parts must match.
    """
    bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    varying_bits = bits[
        bits & np.bitwise_or.reduce(fingerprints ^ fingerprints[0]) != 0
    ]
    num_parts = max_distance + 2
    parts = [np.bitwise_or.reduce(varying_bits[i::num_parts]) for i in range(num_parts)]
    return [first | second for first, second in combinations(parts, 2)]


def _find_match_ranges(
    mask: np.int64, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort both sides by masked bits and find each left value's matching range in ``right``."""
    left, right = (values[np.argsort(values & mask)] for values in (left, right))
    starts, ends = (
        np.searchsorted(right & mask, left & mask, side) for side in ("left", "right")
    )
    return left, right, starts, ends


def _find_close_pairs_in_ranges(
    left: np.ndarray,
    right: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    while len(active := np.flatnonzero(starts < ends)):
        left = left[active]
        starts = starts[active]
        ends = ends[active]
        if (is_close := _hamming_distance(left, right[starts]) <= max_distance).any():
            yield np.stack([left[is_close], right[starts[is_close]]])
        starts += 1
