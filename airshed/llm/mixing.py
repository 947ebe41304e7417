"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target word count, entropy balancing picks those
with the lowest relative entropy to one copy of every document. The rates have the form
``exp(tilt * size)``, capped at the repeat limit, with one tilt per source. Short documents therefore
stay close to one copy and long ones absorb most of the change. The tilts are solved with Newton's
method on the convex dual, whose gradient is each source's excess word count. The rates are then
rounded to integer copy counts.

Everything is a DataFrame operation, and only global aggregates are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    nullif,
    regexp_count,
    sequence,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airshed.errors import AirshedError
from airshed.llm.ordering import add_running_total
from airshed.operators.ranking import keep_first
from airshed.session import materialize

MAX_REPEATS = 3

_NEWTON_TOLERANCE, _MAX_NEWTON_STEPS = 1e-5, 100
_ROUNDING_TOLERANCE, _MAX_REPAIRS = 1e-3, 3
# Round rates in fixed point and sum in decimals, so that results are deterministic regardless of
# task completion order.
_ONE_COPY, _EXACT = 1 << 20, "decimal(38, 9)"


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = add_running_total(sources, [asc_nulls_last("source")], lit(1), "place")
    weight = lit(list(map(float, pattern)))[(col("place") - 1) % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Compute each row's copy count so that each source's share of words matches its weight.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the
    balanced ``rate``, and ``copies``, which is the rate rounded up or down. A target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to the other sources.
    Null is treated as a regular source, and a source without a positive weight gets no copies. A
    row with no words gets one copy, unless its source has no weight. Duplicate rows count as
    separate documents. Extra columns are ignored regardless of their names, and empty input
    produces empty output.
    """
    return _build_mix_plan(docs, weights, max_repeats).drop("row_hash")


def mix_documents(
    docs: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Repeat each row, with all its columns, by the copy count from ``plan_mix``."""
    sampled = _build_mix_plan(docs, weights, max_repeats).filter("copies > 0")
    doc_key = struct("doc_id").alias("key")
    join_keys = ["row_hash", "key"]
    copy_counts = sampled.groupBy("row_hash", doc_key).agg(
        F.sum("copies").alias("copies")
    )
    keyed_docs = docs.select(struct("*").alias("row"), _row_hash(), doc_key)
    joined = keep_first(keyed_docs, join_keys, join_keys).join(copy_counts, join_keys)
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _row_hash() -> Column:
    return xxhash64("doc_id", "source", "text").alias("row_hash")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _build_mix_plan(docs: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    size = word_count("text").alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", _null_safe_source_key(), size, _row_hash())
    )
    histogram = materialize(
        doc_sizes.groupBy("origin", "size").agg(F.sum("size").alias("words"))
    )
    sources = _solve_tilts(
        histogram, _compute_source_targets(histogram, weights, max_repeats), max_repeats
    )
    doc_rates = doc_sizes.join(sources, "origin").select(
        *doc_sizes.columns,
        "source_size",
        "target",
        _sampling_rate(max_repeats).alias("rate"),
    )
    columns = (
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )
    return _assign_copy_counts(doc_rates).select(*columns, "row_hash")


def _exact_sum(value: Column) -> Column:
    return coalesce(F.sum(value.cast(_EXACT)).cast("double"), lit(0.0))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    The words per unit of weight are raised until all words are allocated or every weighted source
    is capped.
    """
    size, weight = col("size"), col("weight")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf"))).select(
        _null_safe_source_key(), "weight"
    )
    sources = materialize(
        histogram.groupBy("origin")
        .agg(
            F.sum("words").alias("source_size"),
            F.min(nullif(size, lit(0))).alias("shortest"),
            try_divide(_exact_sum(size * 1.0 * col("words")), F.sum("words")).alias(
                "typical"
            ),
            F.max(size).alias("longest"),
        )
        .join(
            valid_weights.groupBy("origin").agg(F.max("weight").alias("weight")),
            "origin",
            "left",
        )
        .fillna(0, ["weight"])
    )
    max_words = max_repeats * col("source_size")
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        remaining_words = F.sum("source_size") - _exact_sum(when(is_capped, max_words))
        next_level = sources.agg(
            try_divide(remaining_words, _exact_sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(weight * level, max_words).cast("double")
            )
        level = next_level


def _sampling_rate(max_repeats: int) -> Column:
    size = col("size")
    return (
        when(col("weight") == 0, 0.0)
        .when(size == 0, 1.0)
        .when(col("target") >= max_repeats * col("source_size"), max_repeats)
        .otherwise(least(exp(col("tilt") * size), lit(max_repeats)))
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method with a bisection fallback.

    Each iteration updates all sources with one aggregation of the size histogram. Steps are taken
    on the log of the word count, where the dual's gradient is nearly linear. A step that would
    leave the interval bracketing the solution bisects that interval instead.
    """
    tilt, low, high, target = map(col, ("tilt", "low", "high", "target"))
    log_ratio = log(try_divide(target, col("source_size")))
    bounds = [
        try_divide(log_ratio, col(size_col)) for size_col in ("shortest", "longest")
    ]
    source_cols = ["origin", "weight", "source_size", "target"]
    initial_values = (
        try_divide(log_ratio, col("typical")),
        least(*bounds),
        greatest(*bounds),
    )
    state = sources.select(*source_cols, *initial_values).toDF(
        *source_cols, "tilt", "low", "high"
    )

    rate = _sampling_rate(max_repeats)
    total_words = col("reached")
    expected_words = rate * col("words")
    curvature = _exact_sum(when(rate < max_repeats, expected_words * col("size")))
    converged = F.abs(total_words - target) <= _NEWTON_TOLERANCE * greatest(
        target, lit(1)
    )
    newton_tilt = tilt + try_divide(
        log(try_divide(target, total_words)) * total_words, col("curvature")
    )
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    for _ in range(_MAX_NEWTON_STEPS):
        state = materialize(
            histogram.join(state, "origin")
            .groupBy(*source_cols, tilt, low, high)
            .agg(
                _exact_sum(expected_words).alias("reached"),
                curvature.alias("curvature"),
            )
            .withColumn("low", when(total_words < target, tilt).otherwise(low))
            .withColumn("high", when(total_words > target, tilt).otherwise(high))
            .withColumns(
                {
                    "solved": converged,
                    "tilt": when(converged, tilt).otherwise(next_tilt),
                }
            )
        )
        if state.filter("not solved").isEmpty():
            return state.select(*source_cols, "tilt")
    raise AirshedError("entropy balancing did not converge")


def _assign_copy_counts(doc_rates: DataFrame) -> DataFrame:
    """Add ``copies`` by systematic sampling over each source's documents, ordered by size.

    Each source then misses its target by at most the size of its longest document. If the gap
    exceeds the tolerance, the rounding decision that reduces it most is flipped, up to
    ``_MAX_REPAIRS`` times.
    """
    scaled_rate, running_total, copies, gap = map(
        col, ("share", "through", "copies", "gap")
    )
    scaled = doc_rates.withColumn(
        "share", F.round(col("rate") * _ONE_COPY).cast("bigint")
    )
    cumulative = add_running_total(
        scaled, ["origin.source", "size", "row_hash"], scaled_rate, "through"
    )
    initial_copies = expr(
        f"int(through div {_ONE_COPY} - (through - share) div {_ONE_COPY})"
    )
    plan = materialize(cumulative.withColumn("copies", initial_copies))

    adjustment = signum(scaled_rate - copies * _ONE_COPY).cast("int")
    remaining_gap = F.abs(gap - adjustment * col("size"))
    for _ in range(_MAX_REPAIRS):
        gaps = materialize(
            plan.groupBy("origin", "target")
            .agg((col("target") - F.sum(copies * col("size"))).alias("gap"))
            .filter(F.abs(gap) > _ROUNDING_TOLERANCE * col("target"))
            .drop("target")
        )
        candidates = plan.join(gaps, "origin").filter(remaining_gap < F.abs(gap))
        best_flip = F.min(struct(remaining_gap, running_total))["through"].alias(
            "reversed"
        )
        flips = materialize(candidates.groupBy("origin").agg(best_flip))
        if flips.isEmpty():
            break
        adjusted_copies = when(
            running_total == col("reversed"), copies + adjustment
        ).otherwise(copies)
        joined = plan.join(flips, "origin", "left")
        plan = materialize(
            joined.withColumn("copies", adjusted_copies).drop("reversed")
        )
    return plan
