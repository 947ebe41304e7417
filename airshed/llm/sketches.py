"""Document fingerprints as bottom-k sketches of shingle hashes (Broder, 1997).

A sketch is a sorted array of the ``size`` smallest distinct 63-bit hashes. It is a uniform sample
of the shingles that is consistent across texts, and contains all of them if there are fewer than
``size``. Sketches can be compared or merged only if they were built with the same settings.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    row_number,
    sort_array,
    transform,
    try_divide,
    when,
)

from airshed.llm.text import apply_text_udf, shingle_hashes

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(
    text: str | Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, which is empty if the text is null or has no words."""
    return apply_text_udf(
        partial(_bottom_k_hashes, size, shingle_words), "array<bigint>", text
    )


def _bottom_k_hashes(size: int, shingle_words: int, text: bytes) -> np.ndarray:
    bottom_k = np.zeros(0, np.int64)
    for hashes in shingle_hashes(text, shingle_words):
        merged = np.sort(np.concatenate([bottom_k, (hashes >> 1).view(np.int64)]))
        bottom_k = merged[np.flatnonzero(np.diff(merged, prepend=-1))[:size]]
    return bottom_k


def sketch_documents(
    docs: DataFrame, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``sketch`` and estimated number of distinct ``shingles``.

    A text that is null or has no words gets an empty sketch. Duplicate rows each produce an output
    row. Other columns are ignored regardless of name, and empty input gives an empty result.
    """
    sketches = docs.select(
        "doc_id", sketch("text", size, shingle_words).alias("sketch")
    )
    return sketches.withColumn(
        "shingles", estimate_distinct_shingles(col("sketch"), size)
    )


def merge(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(sort_array(array_union(left, right)), 1, size)


def merge_sketches_by_key(
    sketches: DataFrame, key: str, size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge into one ``sketch`` per key, such as a source or a multi-part document.

    Null keys form their own group. Spark applies the rank limit before the window's shuffle, so
    each task sends at most ``size`` hashes per key.
    """
    hashes = sketches.select(
        col(key).alias("key"), explode_outer("sketch").alias("hash")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.distinct().withColumn("rank", rank).filter(col("rank") <= size)
    merged = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.withColumnRenamed("key", key)


def estimate_distinct_shingles(sketch_col: Column, size: int = SKETCH_SIZE) -> Column:
    """Count distinct shingles: exact below ``size``, else estimated from the k-th smallest hash."""
    estimate = try_divide(lit((size - 1) * 2.0**63), get(sketch_col, size - 1))
    return coalesce(estimate, F.size(sketch_col).cast("double"))


def jaccard_similarity(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    num_shared = F.size(array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, size)
        + _count_comparable_hashes(right, left, size)
        - num_shared
    )
    return when(union_size == 0, 1.0).otherwise(num_shared / union_size)


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in ``part`` that also occur in ``whole``.

    Returns 1 if ``part`` has no shingles, and null if ``whole`` is so much larger that none of the
    hashes in ``part`` fall within the range its sketch covers.
    """
    num_shared = F.size(array_intersect(part, whole))
    return when(F.size(part) == 0, 1.0).otherwise(
        try_divide(num_shared, _count_comparable_hashes(part, whole, size))
    )


def _count_comparable_hashes(hashes: Column, other: Column, size: int) -> Column:
    """Count the hashes within the range that the other sketch fully covers."""
    threshold = get(other, size - 1)
    position = array_position(sort_array(array_append(hashes, threshold)), threshold)
    num_in_range = position - 1 + array_contains(hashes, threshold).cast("int")
    return when(threshold.isNull(), F.size(hashes)).otherwise(num_in_range)


def sketch_to_hex(sketch_col: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return lower(
        array_join(transform(sketch_col, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
