"""Toxicity scores from a factorization machine over hashed terms (Rendle, 2010).

Besides a weight, every term has a short vector, and each pair of terms in a text adds the inner
product of their vectors. An insult can so count for more next to the name of a group than either
does alone.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    log,
    octet_length,
    pmod,
    sha2,
    shiftright,
    unhex,
    when,
    xxhash64,
)

from airshed.llm.factorization import (
    NUM_BUCKETS,
    Block,
    Point,
    batch_examples,
    fit,
    sigmoid,
    compute_partial_gradient_and_loss,
    large_gradient_bitmap,
)
from airshed.llm.text import (
    DIGIT,
    iter_code_points,
    count_features,
    apply_text_udf,
    span_hashes,
)
from airshed.operators.batches import Batches, map_batches
from airshed.session import materialize

DEFAULT_THRESHOLD = 0.3
NUM_FACTORS = 8

# Words also count by their first letters, so that what is learned of one form serves the others.
_STEM_LENGTHS = np.array([[3], [4], [5], [6], [7], [1 << 40]])
# The likelihood-ratio statistic that one unrelated term in 10,000 reaches by chance.
_MIN_G_STATISTIC = 15.1
# One example speaks for a stem with at most so many different words.
_MAX_TERM_REPEATS = 3
# Penalties on the absolute weights, against the loss summed over examples: for a term that is tied
# to the label, and for any other. The second is just more than a single example can outweigh.
_WEIGHT_PENALTY, _CHANCE_PENALTY = 0.3, 1.0
_ID_SLOTS = 1 << 20
# Every step is a job, so tasks are kept large enough to outweigh the cost of starting them.
TASK_BYTES = 24 << 20
# For the same reason there are more tasks than cores only once each would get more text than this.
MAX_TASK_BYTES = 512 << 20
# Answers of tasks are merged in a tree that brings at most so much together in one place.
_MERGED_BYTES = 8 << 20
_BLOCK_DTYPES = Block(labels=bool, terms=np.int32, sizes=np.int32, rows=np.uint16)


@dataclass(frozen=True)
class FactorizationMachine:
    """A weight and a row of factors for each of the buckets that terms are hashed into."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, text: bytes) -> float:
        present = _term_buckets(text)
        vectors = self.factors.take(present, axis=0)
        pairs = (np.square(vectors.sum(axis=0)).sum() - np.square(vectors).sum()) / 2
        return float(sigmoid(self.bias + self.weights[present].sum() + pairs))

    def __reduce__(self) -> tuple:
        """Only the few buckets in use travel to the tasks."""
        used = np.flatnonzero((self.weights != 0) | self.factors.any(axis=1))
        return _build_model_from_buckets, (
            self.bias,
            used,
            self.weights[used],
            self.factors[used],
        )


def _build_model_from_buckets(
    bias: float, used: np.ndarray, weights: np.ndarray, factors: np.ndarray
) -> FactorizationMachine:
    model = FactorizationMachine(
        bias, np.zeros(NUM_BUCKETS), np.zeros((NUM_BUCKETS, factors.shape[1]))
    )
    model.weights[used], model.factors[used] = weights, factors
    return model


@dataclass(frozen=True)
class CachedExamples:
    """Blocks of examples on the executors. Each question to them is one job with a small answer."""

    blocks: RDD

    @classmethod
    @contextmanager
    def of(cls, blocks: RDD) -> Iterator["CachedExamples"]:
        """Cache blocks for a ``with`` block. Lost ones are rebuilt from the stored examples."""
        try:
            yield cls(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        finally:
            blocks.unpersist()

    def narrowed(self, terms: np.ndarray) -> AbstractContextManager["CachedExamples"]:
        return self.of(self.blocks.map(lambda block: block.only(terms)))

    def sums(
        self, point: Point, places: np.ndarray, unsigned: bool = False
    ) -> np.ndarray:
        question = partial(
            compute_partial_gradient_and_loss, point, places, unsigned=unsigned
        )
        return self._ask(question, np.add, places.nbytes + 8)

    def maybe_steep(
        self, point: Point, limits: np.ndarray, unsigned: bool = False
    ) -> np.ndarray:
        """A sum can pass a limit only if some task's part passes an equal share of that limit."""
        shares = 0.999 * limits / self.blocks.getNumPartitions()
        question = partial(large_gradient_bitmap, point, shares, unsigned=unsigned)
        marks = self._ask(question, np.bitwise_or, len(limits) * NUM_BUCKETS // 8)
        return np.flatnonzero(np.unpackbits(marks))

    def _ask(
        self, question: Callable, merge: Callable, answer_bytes: int
    ) -> np.ndarray:
        fan_in = max(_MERGED_BYTES // answer_bytes, 2)
        depth = max(math.ceil(math.log(self.blocks.getNumPartitions(), fan_in)), 1)
        return self.blocks.mapPartitions(lambda held: [question(held)]).treeReduce(
            merge, depth
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, factors: int = NUM_FACTORS
) -> FactorizationMachine:
    """Learn ``labels.toxic`` from all terms of all labelled documents.

    Each distinct text is one example, null as empty, and is toxic if any copy is labelled so. Null
    labels and ids are ignored, as are other columns whatever their names. The examples stay on the
    executors, and how they are partitioned does not change the model. Without any label, as for an
    empty table, the model gives every text a score near 0.
    """
    examples = materialize(_build_examples(docs, labels))
    totals = count_if("label"), count("*"), F.sum(octet_length("text"))
    toxic, texts, size = examples.agg(*totals).first()
    if not texts:
        return FactorizationMachine(
            -10.0, np.zeros(NUM_BUCKETS), np.zeros((NUM_BUCKETS, factors))
        )
    penalties = _weight_penalties(examples, toxic, texts)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(size // TASK_BYTES + 1, cores), size // MAX_TASK_BYTES + 1)
    with CachedExamples.of(_build_example_blocks(examples.coalesce(tasks))) as cached:
        fitted = fit(
            cached, penalties, factors, math.log((toxic + 0.5) / (texts - toxic + 0.5))
        )
    return FactorizationMachine(float(fitted[0, -1]), fitted[0, :-1], fitted[1:, :-1].T)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Each row's ``doc_id``, ``score`` from 0 to 1, and ``predicted``, 1 from the threshold up.

    A null or empty text scores like any other that holds no known term, repeated rows each get a
    score, other columns are ignored whatever their names, and an empty table gives an empty one.
    """
    scored = docs.select(
        "doc_id", apply_text_udf(model.probability, "double", "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _hash_terms(text: bytes) -> Iterator[np.ndarray]:
    """Even hashes, a column per word: its stems from short to long, then the word itself."""
    for codes, kinds in iter_code_points(text):
        starts, ends = (np.flatnonzero(np.diff(kinds >= DIGIT)) + 1).reshape(-1, 2).T
        hashes = span_hashes(codes, starts, np.minimum(starts + _STEM_LENGTHS, ends))
        yield hashes.view(np.int64) & -2


def _hash_term_occurrences(text: bytes) -> list[np.ndarray]:
    """Each term once, and its hash plus one for each of the next few words that have it."""
    words = np.zeros((len(_STEM_LENGTHS), 0), np.int64)
    for hashes in _hash_terms(text):
        words = np.hstack([words, hashes])
        words = words[:, np.unique(words[-1], return_index=True)[1]]
    terms = np.sort(np.append(words[-1], words[:-1][words[:-1] != words[-1]]))
    form = np.arange(len(terms)) - np.searchsorted(terms, terms)
    return [(terms + (form > 0))[form < _MAX_TERM_REPEATS]]


def _term_buckets(text: bytes) -> np.ndarray:
    """The bucket of every term of a text, each once."""
    found = np.zeros(0, np.int32)
    for hashes in _hash_terms(text):
        found = np.sort(
            np.append(found, ((hashes >> 1) & (NUM_BUCKETS - 1)).astype(np.int32))
        )
        found = np.delete(found, np.flatnonzero(found[1:] == found[:-1]))
    return found


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every distinct labelled ``text``, with a boolean ``label``."""
    known = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("label")
    ).dropna()
    # A bounded set of hashed ids keeps most unlabelled texts out of the exact join's shuffle.
    slot = pmod(xxhash64(col("doc_id").cast("string")), lit(_ID_SLOTS)).alias("slot")
    texts = (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"), slot)
        .join(broadcast(known.select(slot).distinct()), "slot", "left_semi")
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    settled = (
        texts.join(known.distinct(), "doc_id").groupBy("digest").agg(F.max("label"))
    )
    distinct = texts.groupBy("digest").agg(first("text"))
    return distinct.join(settled, "digest").drop("digest").toDF("text", "label")


def _build_example_blocks(examples: DataFrame) -> RDD:
    """The hashed examples. As an RDD, they are asked many questions without planning each."""

    def pack(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for block in batch_examples(
            (label.as_py(), _term_buckets(text.as_py())) for label, text in rows
        ):
            yield pa.record_batch(
                [[part.tobytes()] for part in block], list(Block._fields)
            )

    schema = ", ".join(f"{name} binary" for name in Block._fields)
    packed = map_batches(examples.selectExpr("label", "binary(text)"), pack, schema)
    return packed.rdd.map(lambda row: Block(*map(np.frombuffer, row, _BLOCK_DTYPES)))


def _weight_penalties(
    examples: DataFrame, all_toxic: int, all_texts: int
) -> np.ndarray:
    """Each bucket's penalty, which is lower where the G-test ties one of its terms to the label.

    A language with only a handful of toxic examples has no term that enough of them share. Stems
    that toxic examples use in tellingly many different words therefore get the lower penalty too.
    """
    n = col("n")
    is_toxic = col("label")
    is_first = col("feature") % 2 == 0
    tallies = {
        "toxic_texts": is_first & is_toxic,
        "texts": is_first,
        "toxic_forms": is_toxic,
        "forms": lit(True),
    }
    counts = materialize(
        count_features(examples, "label", _hash_term_occurrences)
        .groupBy(col("feature").bitwiseAND(-2).alias("term"))
        .agg(
            *(
                F.sum(n * counted.cast("int")).alias(name)
                for name, counted in tallies.items()
            )
        )
    )
    toxic_texts, texts, toxic_forms, forms = map(col, tallies)
    by_texts = _g_test(toxic_texts, texts, all_toxic, all_texts)
    by_forms = _g_test(
        toxic_forms, forms, *counts.agg(F.sum(toxic_forms), F.sum(forms)).first()
    )
    is_rare_insult = (
        (by_forms >= _MIN_G_STATISTIC) & (2 * toxic_forms >= forms) & (toxic_texts > 1)
    )
    telling = counts.filter((by_texts >= _MIN_G_STATISTIC) | is_rare_insult)
    buckets = telling.select(
        shiftright("term", 1).bitwiseAND(NUM_BUCKETS - 1)
    ).distinct()
    penalties = np.full(NUM_BUCKETS, _CHANCE_PENALTY)
    penalties[buckets.toArrow()[0].to_numpy()] = _WEIGHT_PENALTY
    return penalties


def _g_test(
    toxic: Column, total: Column, all_toxic: int | None, everything: int | None
) -> Column:
    """Twice the log likelihood gained by giving a term a toxic share of its own."""

    def log_likelihood(part: Column, whole: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / whole)).otherwise(0) for n in (part, whole - part)
        )

    overall = lit(all_toxic or 0), lit(everything or 0)
    others = overall[0] - toxic, overall[1] - total
    return 2 * (
        log_likelihood(toxic, total)
        + log_likelihood(*others)
        - log_likelihood(*overall)
    )
