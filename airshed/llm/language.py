"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved, with one bit per language in each cell, so three lookups return a
bitmask of all languages whose filter contains an n-gram.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
)

from airshed.errors import AirshedError
from airshed.llm.text import (
    LOWER,
    MARK,
    iter_code_points,
    count_features,
    extend,
    apply_text_udf,
    mix_hashes,
)
from airshed.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
ADDRESS_BITS = 21
MIN_SCORE = 0.25

_NGRAM_ORDERS = (2, 4)
# Each of the three probes takes its address from a separate 21-bit slice of the n-gram hash.
_PROBE_SHIFTS = (0, 21, 42)
# An n-gram is characteristic of a language if its relative frequency is at least _MIN_RATE, which
# bounds the filter's load, and no language uses it more than _MAX_RATIO times as often.
_MIN_RATE, _MAX_RATIO = 1e-6, 4
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters in descending order of training size, eight languages per row of ``cells``."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: bytes) -> tuple[str, float]:
        """Return the language matching the largest fraction of n-grams, and that fraction."""
        hits = np.zeros((len(self.cells), 8))
        total_ngrams = 0
        for ngram_hashes in _hash_ngrams(text):
            probes = [
                (ngram_hashes >> shift) & (self.cells.shape[1] - 1)
                for shift in _PROBE_SHIFTS
            ]
            for counts, cells in zip(hits, self.cells, strict=True):
                masks = np.bitwise_and.reduce([cells.take(probe) for probe in probes])
                counts += np.bincount(masks, minlength=256) @ _BYTE_TO_BITS
            total_ngrams += len(ngram_hashes)
        if not total_ngrams or not self.languages:
            return UNDETERMINED, 0.0
        fp_rates = self.false_positive_rates
        scores = (hits.ravel()[: len(fp_rates)] / total_ngrams - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        best_index = scores.clip(0, 1).argmax()
        return self.languages[best_index], min(max(float(scores[best_index]), 0.0), 1.0)

    def guess(self, text: str | Column) -> Column:
        """Predict the language of a text column as a struct of ``lang_pred`` and ``score``."""
        return apply_text_udf(
            self.identify, "struct<lang_pred string, score double>", text
        )


def train_language_filters(
    docs: DataFrame, address_bits: int = ADDRESS_BITS
) -> LanguageFilters:
    """Build Bloom filters of ``2 ** address_bits`` cells from documents with a non-null ``lang``.

    Only the final filters are collected to the driver: 256 kB per language at the default size.
    """
    if not 6 <= address_bits <= ADDRESS_BITS:
        raise ValueError(f"address_bits must be from 6 to {ADDRESS_BITS}")
    ngram_counts = materialize(
        count_features(docs.filter("lang is not null"), "lang", _hash_ngrams)
    )
    lang_totals = ngram_counts.groupBy("lang").agg(F.sum("n").alias("size"))
    languages = [
        row.lang
        for row in lang_totals.orderBy(desc("size"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise AirshedError(f"lang has more than {MAX_LANGUAGES} values")

    rate = col("n") / col("size")
    addresses = [shiftright("feature", shift) for shift in _PROBE_SHIFTS]
    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    bitset_words = (
        ngram_counts.join(broadcast(lang_totals), "lang")
        .withColumn("top_rate", F.max(rate).over(Window.partitionBy("feature")))
        .filter((rate >= _MIN_RATE) & (rate * _MAX_RATIO >= col("top_rate")))
        .select("lang", explode(array(*addresses)).alias("address"))
        .groupBy(lang_index, shiftright(pmod("address", lit(1 << address_bits)), 6))
        .agg(expr("bit_or(shiftleft(1L, int(address & 63)))"))
    )
    lang_indices, word_indices, bits = (
        column.to_numpy() for column in bitset_words.toArrow().columns
    )
    filters = np.zeros((len(languages), 1 << (address_bits - 6)), np.int64)
    filters[lang_indices, word_indices] = bits
    return _interleave_filters(tuple(languages), filters.view(np.uint8))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` between 0 and 1 for each input row.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
    filters contain no languages. Ties go to the language with the most training text. Other columns
    are ignored regardless of their names, and an empty DataFrame yields an empty result.
    """
    return docs.select("doc_id", filters.guess("text").alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language with a score of at least ``min_score``.

    All columns are preserved. ``wanted`` defaults to all trained languages. If it is omitted and
    the filters contain no languages, there is nothing to filter on and all rows are kept.
    """
    if wanted is None and not filters.languages:
        return docs
    wanted = set(filters.languages if wanted is None else wanted)

    def is_wanted_language(text: bytes) -> bool:
        language, score = filters.identify(text)
        return language in wanted and score >= min_score

    return docs.filter(apply_text_udf(is_wanted_language, "boolean", "text"))


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield lowercase character n-gram hashes, collapsing runs of non-letters to one separator."""
    for code_points, char_classes in iter_code_points(text):
        if char_classes.max() < LOWER:
            continue
        in_word = char_classes >= MARK
        letters = (code_points * in_word + 1)[in_word | np.append(True, in_word[:-1])]
        hashes, hashes_by_order = letters, []
        for order in range(2, max(_NGRAM_ORDERS) + 1):
            hashes = extend(hashes[:-1], letters[order - 1 :])
            if order in _NGRAM_ORDERS:
                hashes_by_order.append(hashes)
        yield mix_hashes(np.concatenate(hashes_by_order)).view(np.int64)


def _interleave_filters(
    languages: tuple[str, ...], filters: np.ndarray
) -> LanguageFilters:
    """Interleave the per-language bitsets so that each cell holds one bit per language."""
    num_bits = filters.shape[1] * 8
    cells = np.zeros((-(-len(languages) // 8), num_bits), np.uint8)
    for row in range(len(cells)):
        group_bits = np.unpackbits(
            filters[8 * row : 8 * row + 8], axis=1, bitorder="little"
        )
        cells[row] = np.packbits(group_bits, axis=0)
    fill_ratios = np.bitwise_count(filters).sum(axis=1) / num_bits
    return LanguageFilters(languages, cells, fill_ratios ** len(_PROBE_SHIFTS))
