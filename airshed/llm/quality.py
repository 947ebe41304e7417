"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-gram models are fitted, one to known good documents and one to the whole corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to
their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count_if,
    desc,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from airshed.llm.labels import MAX_EXAMPLES, filter_by_doc_id, sample_labels
from airshed.llm.ordering import add_running_total
from airshed.llm.text import (
    DIGIT,
    SPACE,
    SYMBOL,
    iter_code_points,
    count_features,
    extend,
    apply_text_udf,
    mix_hashes,
    span_hashes,
)
from airshed.session import materialize

NUM_BUCKETS = 1 << 13

_REPEATED_TOKEN = 64
# Log weights are grouped into bins about 5% wide for comparison with the labels.
_BINS_PER_UNIT = 20
# Very short texts give little evidence either way, so keep the threshold at least this far below 0.
_MAX_THRESHOLD = -8.0


@dataclass(frozen=True)
class NgramModels:
    """N-gram counts per hash bucket, for the target documents and for all documents."""

    target: np.ndarray
    raw: np.ndarray

    def log_weight(self, text: bytes, in_target: bool) -> float | None:
        """Return the text's leave-one-out log-likelihood ratio, or None if it has no tokens.

        Excluding the text's own counts puts labelled and unlabelled documents on the same scale.
        The target model is smoothed towards the raw model, so n-grams that are rare in both have
        little effect.
        """
        doc_counts = np.zeros(NUM_BUCKETS, np.int64)
        for buckets in _hash_ngrams(text):
            doc_counts += np.bincount(buckets, minlength=NUM_BUCKETS)
        nonzero = np.flatnonzero(doc_counts > 0)
        doc_counts = doc_counts[nonzero]
        raw_probs = (self.raw[nonzero] - doc_counts + 1) / (
            self.raw.sum() - doc_counts.sum() + NUM_BUCKETS
        )
        smoothed_counts = (
            self.target[nonzero] - in_target * doc_counts + NUM_BUCKETS * raw_probs
        )
        target_probs = smoothed_counts / (
            self.target.sum() - in_target * doc_counts.sum() + NUM_BUCKETS
        )
        return (
            float(doc_counts @ np.log(target_probs / raw_probs))
            if len(doc_counts)
            else None
        )


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    seed: int = 0,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, 1-based ``draw`` rank and ``selected`` flag.

    The target model is fitted to documents with ``labels.quality`` 1, out of at most
    ``max_examples`` labelled ones; the raw model is fitted to every text. The first ``size`` draws
    are selected. ``size`` defaults to the number of rows above the log weight threshold that best
    separates the labels, or to all rows if no label is 0.

    Null, empty and blank texts have log weight 0, are drawn last, and by default are not selected.
    Ties are broken by lowest id, so duplicate rows are drawn consecutively. Extra columns are
    ignored regardless of their names, and empty input produces empty output.
    """
    sampled_labels = sample_labels(labels, "quality", max_examples)
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id", "left")
    labelled = labelled.withColumn("in_target", col("label").eqNullSafe(True))
    models = _fit_models(labelled)
    log_weight = apply_text_udf(models.log_weight, "double", "text", col("in_target"))
    weights = materialize(
        labelled.select("doc_id", "label", log_weight.alias("log_weight"))
    )
    size = (
        _estimate_sample_size(weights.dropna(subset="log_weight"))
        if size is None
        else size
    )
    return gumbel_top_k(weights.drop("label"), size, seed).fillna(0, ["log_weight"])


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, size: int | None = None
) -> DataFrame:
    """Return the rows selected by ``resample_by_quality``, with all their columns.

    Rows with the same ``doc_id`` are kept or dropped together.
    """
    return filter_by_doc_id(
        docs, resample_by_quality(docs, labels, size), col("selected")
    )


def gumbel_top_k(weights: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Add ``draw`` and ``selected`` columns to a DataFrame of ``doc_id`` and ``log_weight``.

    The noise is derived from a hash of the id, so sampling is deterministic across retries and
    reruns.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    keyed = weights.withColumn("key", col("log_weight") - log(-log(uniform)))
    ranked = add_running_total(keyed, [desc("key"), "doc_id"], lit(1), "draw")
    return ranked.drop("key").withColumn("selected", col("draw") <= size)


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's unigrams, bigrams and token shape bigrams.

    Tokens are words and runs of symbols. A word's shape encodes its case, or that it repeats the
    previous token, which captures all-caps text and keyword stuffing regardless of vocabulary.
    """
    last_token = last_shape = np.zeros(1, np.uint64)
    for code_points, char_classes in iter_code_points(text):
        boundaries = np.flatnonzero(np.diff(np.minimum(char_classes, DIGIT)) != 0) + 1
        is_token = char_classes[boundaries[:-1]] != SPACE
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        tokens = np.concatenate([last_token, span_hashes(code_points, starts, ends)])
        shapes = np.where(
            char_classes[starts] == SYMBOL,
            tokens[1:],
            char_classes[starts] * 8 + char_classes[ends - 1],
        )
        shapes[tokens[1:] == tokens[:-1]] = _REPEATED_TOKEN
        shapes = np.concatenate([last_shape, shapes])
        ngrams = [
            tokens[1:],
            extend(tokens[:-1], tokens[1:]),
            extend(shapes[:-1], shapes[1:]),
        ]
        yield (mix_hashes(np.concatenate(ngrams)) % NUM_BUCKETS).astype(np.int32)
        last_token, last_shape = tokens[-1:], shapes[-1:]


def _fit_models(labelled: DataFrame) -> NgramModels:
    counts = np.zeros((2, NUM_BUCKETS), np.int64)
    for in_target, bucket, count in count_features(
        labelled, "in_target", _hash_ngrams
    ).collect():
        counts[int(in_target), bucket] = count
    return NgramModels(counts[1], counts.sum(axis=0))


def _estimate_sample_size(weights: DataFrame) -> int:
    """Count the rows above the threshold that misclassifies the fewest labelled rows."""
    weight_bin = floor(asinh("log_weight") * _BINS_PER_UNIT)
    counts = count_if("label"), count_if(~col("label")), F.count("*")
    histogram = sorted(weights.groupBy(weight_bin).agg(*counts).collect(), reverse=True)
    bin_ids, positives, negatives, row_counts = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    if not positives.any() or not negatives.any():
        return int(row_counts.sum())
    bin_edges = np.append(np.sinh(bin_ids / _BINS_PER_UNIT), -np.inf)
    gain = np.cumsum(positives - negatives)
    best_bins = np.flatnonzero(gain == gain.max())
    threshold = min(
        (bin_edges[best_bins[0]] + bin_edges[best_bins[-1] + 1]) / 2, _MAX_THRESHOLD
    )
    return int(row_counts[bin_edges[:-1] > threshold].sum())
