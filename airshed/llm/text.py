"""Text feature hashing, with Spark helpers for per-row UDFs and grouped feature counts.

Texts are passed to Python as UTF-8 bytes and processed in chunks, so a very long text needs little
more memory than its own size.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

from airshed.session import ship_package

PIECE_BYTES = 1 << 18
NUM_HASH_FEATURES = 1 << 21
SHINGLE_SEED = 42

# Character classes, ordered so that words are runs of DIGIT or above. LOWER is any letter that
# is not uppercase, and MARK is a combining mark.
SPACE, SYMBOL, DIGIT, MARK, LOWER, UPPER = range(6)

_WHITESPACE_PATTERN = re.compile(rb"\s")
_HASH_BASE = 0x9E3779B97F4A7C15
# Unicode has no letters or digits beyond its first four planes.
_TABLE_SIZE = 0x40000


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield the text in chunks of about ``PIECE_BYTES``, splitting only at whitespace."""
    start = 0
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + PIECE_BYTES)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all ``size``-word shingles, space-joined and ASCII-lowercased.

    Words are split on ASCII whitespace. A text with fewer than ``size`` words is a single shingle,
    and a text without words has none.
    """
    words, has_full_shingle = [], False
    for chunk in iter_text_chunks(text):
        words = words[max(len(words) - size + 1, 0) :] + chunk.lower().split()
        if len(words) >= size:
            has_full_shingle = True
            shingles = map(b" ".join, zip(*(words[shift:] for shift in range(size))))
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
            )
    if words and not has_full_shingle:
        yield np.array([xxh64_intdigest(b" ".join(words), SHINGLE_SEED)], np.uint64)


def iter_code_points(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's lowercase code points and character classes, space-padded at both ends.

    Scripts without spaces can produce arbitrarily long chunks, which are split between characters.
    """
    lowercase_table, class_table = _character_tables()
    for chunk in iter_text_chunks(text):
        decoded = chunk.decode(errors="replace")
        for start in range(0, len(decoded), 2 * PIECE_BYTES):
            padded = f" {decoded[start : start + 2 * PIECE_BYTES]} "
            codes = np.frombuffer(padded.encode("utf-32-le"), np.int32)
            yield lowercase_table.take(codes, mode="clip"), class_table.take(
                codes, mode="clip"
            )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    def classify(char: str) -> int:
        if char.isalpha():
            return UPPER if char.isupper() else LOWER
        default = SPACE if char.isspace() else SYMBOL
        return {"N": DIGIT, "M": MARK}.get(unicodedata.category(char)[0], default)

    codes = range(_TABLE_SIZE)
    lowercase_table = np.fromiter(
        (ord(chr(code).lower()[0]) for code in codes), np.uint64
    )
    return lowercase_table, np.fromiter(map(classify, map(chr, codes)), np.uint8)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``codes[start:end]`` using prefix sums."""
    powers, inverses = _power_tables(len(codes).bit_length())
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=prefix_sums[1:])
    return mix_hashes((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


@cache
def _power_tables(bits: int) -> list[np.ndarray]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return [np.full(1 << bits, base, np.uint64).cumprod() for base in bases]


def extend(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one value."""
    return hashes * _HASH_BASE + next_values


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche step that diffuses each input bit across all 64 output bits."""
    values = (values ^ (values >> 31)) * 0xBF58476D1CE4E5B9
    return values ^ (values >> 29)


def _as_bytes(text: str | Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def apply_text_udf(
    func: Callable, result_type: str, text: str | Column, *extra_cols: Column
) -> Column:
    """Evaluate ``func(text, *extra_cols)`` for each row using an Arrow UDF."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(cell.as_py() for cell in row)) for row in rows], arrow_type
        )

    return arrow_udf(apply, result_type)(_as_bytes(text), *extra_cols)


def count_features(
    docs: DataFrame, group: str, features: Callable[[bytes], Iterable[np.ndarray]]
) -> DataFrame:
    """Count the occurrences of each hashed ``feature`` in the texts of each group.

    Each task pre-aggregates its counts before the shuffle, so large groups and frequent features
    do not cause skew.
    """
    ship_package(docs.sparkSession)
    group_type = docs.schema[group].dataType

    def flush_counts(
        buffer: dict[object, list[np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        while buffer:
            key, hash_arrays = buffer.popitem()
            values, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
            keys = pa.repeat(pa.scalar(key, to_arrow_type(group_type)), len(values))
            yield pa.record_batch(
                {group: keys, "feature": values.astype(np.int64), "n": counts}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = defaultdict(list), 0
        for batch in batches:
            for key, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                for hashes in features(text.as_py()):
                    buffer[key].append(hashes)
                    buffer_size += len(hashes) + 16
                    if buffer_size > NUM_HASH_FEATURES:
                        yield from flush_counts(buffer)
                        buffer_size = 0
        yield from flush_counts(buffer)

    schema = f"{group} {group_type.simpleString()}, feature bigint, n bigint"
    partial_counts = docs.select(group, _as_bytes("text")).mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy(group, "feature").agg(F.sum("n").alias("n"))
