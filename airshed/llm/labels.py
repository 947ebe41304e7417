"""Helpers for joining labels and filter decisions to documents by ``doc_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, struct, xxhash64

from airshed.operators.ranking import keep_first
from airshed.session import materialize

MAX_EXAMPLES = 50_000
MAX_BROADCAST_IDS = 1 << 20


def sample_labels(labels: DataFrame, column: str, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id`` and a boolean ``label`` by ``doc_id`` hash.

    Null labels are ignored, and a document with conflicting labels is treated as positive. The
    sample is bounded in size, so it is broadcast to avoid shuffling document text in joins.
    """
    non_null_labels = labels.select(
        "doc_id", (col(column).cast("int") > 0).alias("label")
    ).dropna()
    deduped_labels = non_null_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    return broadcast(
        materialize(deduped_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    )


def filter_by_doc_id(
    docs: DataFrame, decisions: DataFrame, keep_condition: Column, once: bool = False
) -> DataFrame:
    """Keep documents whose ``doc_id`` has a row in ``decisions`` that satisfies ``keep_condition``.

    All columns are preserved. If ``once`` is set, the result is deduplicated by ``doc_id``.
    ``decisions`` must have a row for every row of ``docs``, and null is treated as a regular ID. If
    at most ``MAX_BROADCAST_IDS`` IDs are dropped, they are broadcast to avoid shuffling the text.
    """
    join_key = struct("doc_id").alias("key")
    id_stats = decisions.groupBy(join_key).agg(
        bool_or(keep_condition).alias("stays"), count("*").alias("rows")
    )
    affected_ids = materialize(
        id_stats.filter(~col("stays") | ((col("rows") > 1) & once))
    )
    affected_count, has_duplicates = affected_ids.agg(
        count("*"), bool_or("stays")
    ).first()
    dropped_ids = affected_ids.filter("not stays").select("key")
    keyed_docs = docs.select(struct("*").alias("row"), join_key)
    keyed_docs = (
        keep_first(keyed_docs, ["key"], ["row.text"]) if has_duplicates else keyed_docs
    )
    dropped_ids = (
        broadcast(dropped_ids)
        if affected_count <= MAX_BROADCAST_IDS
        else dropped_ids.hint("merge")
    )
    return keyed_docs.join(dropped_ids, "key", "left_anti").select("row.*")
