"""Group rare spelling variants under a frequent word at edit distance 1.

Two words at edit distance 1 match on one half of the longer word, so the halves serve as blocking
keys for sharding. Each task builds an FM-index over its shard and queries it with the shard's own
words. No task holds the whole vocabulary, and no pairwise comparison is needed.
"""

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from airshed.llm.fm_index import LEFT, RIGHT, WordIndex
from airshed.operators.joins import join_lookup
from airshed.session import materialize, ship_package

MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5
SHARD_LETTERS = 1 << 18

# Word characters: ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"

_MAX_TASKS = 1 << 16
_EDGE_SCHEMA = "word string, n bigint, other string, other_n bigint"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only ASCII letters are lowercased. Null and empty texts produce no words, duplicate rows produce
    duplicate words, and other columns are ignored regardless of name.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    token = col("run")
    lowercased = when(octet_length(token) == length(token), lower(token))
    lowercased = lowercased.otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    tokens = docs.select("doc_id", explode(matches).alias("run"))
    return tokens.select("doc_id", lowercased.alias("word"))


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets the length and frequency thresholds, with its count ``n``."""
    counts = words.groupBy("word").agg(count("*").alias("n"))
    # Tying the length check to the count prevents pushdown, so it runs per word, not per occurrence.
    return counts.filter(when(length("word") >= min_length, col("n")) >= min_count)


def group_variants(
    vocabulary: DataFrame,
    min_ratio: float = MIN_RATIO,
    shard_letters: int = SHARD_LETTERS,
) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to each ``word`` with a count ``n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    ``form`` is its most frequent neighbour, with ties broken by code-point order, if that neighbour
    is at least ``min_ratio`` times as frequent; otherwise it is null. ``root`` is the result of
    following forms transitively.

    Counts of duplicate words are summed. Null words, empty words and words without a positive count
    are dropped. Words may have any length. Other columns are ignored regardless of name, and empty
    input gives an empty result.

    Raises:
        ValueError: If ``min_ratio`` is not greater than 1, which would allow cycles between forms.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more common than its variants")
    counts = vocabulary.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    words = materialize(counts.filter("if(word <> '', n, 0) > 0"))
    best = F.min(struct((-col("other_n")).alias("rarity"), "other")).alias("best")
    neighbours = (
        find_similar_words(words, shard_letters)
        .groupBy("word")
        .agg(count("*").alias("n_near"), best)
    )
    meets_ratio = -col("best.rarity") >= col("n") * min_ratio
    forms = materialize(
        words.join(neighbours, "word", "left").select(
            "word",
            when(meets_ratio, col("best.other")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(meets_ratio, -col("best.rarity")).alias("form_n"),
        )
    )
    with_roots = forms.join(_resolve_root_forms(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) root", "n", "n_near", "form_n"
    )


def find_similar_words(
    words: DataFrame, shard_letters: int = SHARD_LETTERS
) -> DataFrame:
    """Return all ``word``/``other`` pairs at edit distance 1, in both orders, with their counts.

    ``words`` must be a materialized table of distinct, non-null, non-empty words with counts ``n``.
    """
    keyed = _blocking_keys(words, shard_letters)
    total_letters = keyed.agg(F.sum("length")).first()[0] or 1
    is_query = length("word") == col("length")
    side = when(col("start") < expr("length div 2"), LEFT).otherwise(RIGHT)
    num_shards = math.ceil(total_letters / shard_letters)
    shard = pmod("key", lit(num_shards)).cast("int").alias("shard")
    sharded = keyed.select(
        shard, "word", "n", when(is_query, side).otherwise(-1).alias("side")
    )
    # Partition explicitly, since a shard needs far more compute than its size in bytes suggests.
    partitioned = sharded.repartitionById(min(num_shards, _MAX_TASKS), "shard")
    ship_package(words.sparkSession)
    return (
        partitioned.groupBy("shard")
        .applyInArrow(_find_pairs_in_shard, _EDGE_SCHEMA)
        .distinct()
    )


def _blocking_keys(words: DataFrame, shard_letters: int) -> DataFrame:
    """Assign blocking keys so that words at edit distance 1 share at least one ``key``.

    A block represents an edit in the span from ``start`` up to ``end`` in a word of a given
    ``length``. It contains the words of that length, or one shorter, with the same prefix and
    suffix around the span. The initial spans are the two halves. Oversized blocks are split by
    halving the span again, down to one letter, where a block has at most one word per letter of
    the alphabet.
    """
    lengths = "explode(array(length(word), length(word) + 1)) as length"
    to_split = words.selectExpr("word", "n", lengths).selectExpr(
        "*", "0 as start", "length as end"
    )
    midpoint = "int((start + end) div 2)"
    halves = f"inline(array((start, {midpoint} as end), ({midpoint} as start, end)))"
    key = "xxhash64(length, start, end, left(word, start), right(word, length - end)) as key"
    result = None
    while True:
        keyed = to_split.selectExpr("word", "n", "length", halves).filter("start < end")
        keyed = keyed.selectExpr("*", key)
        sizes = keyed.filter("end - start > 1").groupBy("key")
        sizes = sizes.agg((F.sum("length") - 2 * F.max("length")).alias("letters"))
        hot_keys = materialize(
            sizes.filter(col("letters") > shard_letters).select("key")
        )
        within_limit = (
            keyed
            if (is_done := hot_keys.isEmpty())
            else join_lookup(keyed, hot_keys, ["key"], "anti")
        )
        result = within_limit if result is None else result.unionByName(within_limit)
        if is_done:
            return result
        to_split = materialize(join_lookup(keyed, hot_keys, ["key"], "semi"))


def _find_pairs_in_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield pairs at edit distance 1. Insertions are found as deletions from the longer word."""
    shard = pa.concat_batches(list(batches))
    encoded = shard["word"].dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    counts = np.empty(len(words), np.int64)
    counts[word_ids] = shard["n"].to_numpy()
    index = WordIndex(words.to_pylist())
    for side in (LEFT, RIGHT):
        queries = np.unique(word_ids[shard["side"].to_numpy() == side])
        for pairs in index.one_edit_away(queries, side):
            src_ids, dst_ids = np.hstack([pairs, pairs[::-1]])
            columns = (
                words.take(src_ids),
                counts[src_ids],
                words.take(dst_ids),
                counts[dst_ids],
            )
            yield pa.record_batch(list(columns), ["word", "n", "other", "other_n"])


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Resolve the root of each word that has a form. Pointer jumping doubles the hops each pass."""
    roots = forms.selectExpr("word", "form as root").dropna()
    while True:
        joined = join_lookup(roots, roots.toDF("root", "further"), ["root"])
        updated = materialize(
            joined.selectExpr("word", "coalesce(further, root) as root", "further")
        )
        roots = updated.drop("further")
        if updated.dropna().isEmpty():
            return roots
