"""Incremental exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to the best record
per digest, sort-merge anti-joined against the index, and the remaining records are appended. Only
the batch's digests are shuffled, never the index, and everything uses the DataFrame API.

Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank texts
are all duplicates of each other. The best (canonical) record is the one with the most code points,
with ties broken by lowest id, nulls last.
"""

import json
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    percentile_approx,
    replace,
    sha2,
    struct,
    unhex,
)

from airshed import files
from airshed.llm.groups import join_members_to_groups
from airshed.operators.joins import join_lookup
from airshed.operators.ranking import keep_first
from airshed.session import materialize

WHITESPACE = " \t\n\v\f\r"

_INDEX_COLUMNS = ["digest", "doc_id", "n_chars"]


class DigestIndex:
    """Index of each text's ``digest`` and the ``doc_id`` and ``n_chars`` of its canonical record.

    The index is stored in a single directory that any later session can reopen. Concurrent writers
    are not supported.

    Args:
        buckets: Number of buckets, which bounds the parallelism of joins against the index.
            Defaults to the session's shuffle partition count and is fixed at index creation.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        path = files.qualify_path(spark, path)
        if not files.exists(spark, layout_path := f"{path}/_layout.json"):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.create(spark, layout_path, json.dumps({"buckets": buckets}).encode())
        self.spark = spark
        self.buckets = json.loads(files.read_text(spark, layout_path))["buckets"]
        self.table = f"digests_{sha256(path.encode()).hexdigest()[:24]}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""create table if not exists {self.table} (digest binary, doc_id bigint, n_chars int)
            using parquet options ('parquet.enable.dictionary' 'false')
            clustered by (digest) sorted by (digest) into {self.buckets} buckets
            location '{location}'"""
        )

    def entries(self) -> DataFrame:
        """Return all index entries, including superseded ones."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def keepers(self) -> DataFrame:
        """Return the canonical record for each digest."""
        return _select_best_per_digest(self.entries())

    def unseen(self, digests: DataFrame, supersede: bool = False) -> DataFrame:
        """Return the best record for each digest that is not yet indexed.

        With ``supersede``, also return those that outrank the indexed record.
        """
        # Materializing drops the batch's partitioning, so the join must use the index's bucketing.
        best = materialize(_select_best_per_digest(digests)).alias("new")
        join_condition = col("new.digest") == col("old.digest")
        if supersede:
            join_condition &= _dedup_sort_key("old.") <= _dedup_sort_key("new.")
        return best.join(
            self.entries().alias("old").hint("merge"), join_condition, "left_anti"
        )

    def add(self, digests: DataFrame, supersede: bool = False) -> None:
        """Append the :meth:`unseen` records. Idempotent, so safe to retry after a failure.

        Args:
            supersede: Allow a better record to replace the canonical one, making the result
                independent of batch order. Otherwise the first record indexed stays canonical.
        """
        self.unseen(digests, supersede).select(_INDEX_COLUMNS).write.insertInto(
            self.table
        )


def digest_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_chars`` and ``digest`` (SHA-256 ignoring whitespace)."""
    return docs.select(_index_entry_columns())


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Index a batch and return its full rows, deduplicated within the batch and against the index.

    Identical rows collapse to one. Rerunning a batch returns the same rows, so a job that failed
    before writing its output can be retried. All columns pass through regardless of name, and empty
    input produces empty output.
    """
    digests = materialize(digest_documents(docs))
    index.add(digests)
    batch_digests = digests.select("digest").distinct().hint("merge")
    canonical = index.keepers().join(batch_digests, "digest", "left_semi")
    rows = docs.select(
        struct("*").alias("row"), struct(_index_entry_columns()).alias("entry")
    )
    deduplicated = keep_first(rows, ["entry"], ["row.text"])
    canonical_entries = canonical.select(struct(_INDEX_COLUMNS).alias("entry"))
    return join_lookup(deduplicated, canonical_entries, ["entry"], "left_semi").select(
        "row.*"
    )


def exact_duplicate_groups(
    docs: DataFrame, index: DigestIndex, deliveries: int = 1
) -> DataFrame:
    """Index documents with ``supersede`` enabled and return each row's duplicate group.

    The output has ``doc_id``, ``keep_id`` (the text's current canonical id in the index),
    ``group_size`` (the number of input rows with that text), ``kept`` and ``digest``. Identical
    rows are counted separately and get the same result. Other input columns are ignored regardless
    of name, and empty input produces empty output.

    Args:
        deliveries: Number of id-range batches to append, each deduplicated against the previous
            ones. Completed batches survive a job failure. Does not affect the result.
    """
    digests = materialize(digest_documents(docs))
    for batch in _split_by_id_range(digests, deliveries):
        index.add(batch, supersede=True)
    sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
    canonical = index.keepers().toDF("digest", "keep_id", "keep_chars")
    rows = join_members_to_groups(
        digests, canonical.join(sizes.hint("merge"), "digest"), "digest"
    )
    is_canonical = expr("doc_id <=> keep_id and n_chars = keep_chars").alias("kept")
    return rows.select("doc_id", "keep_id", "group_size", is_canonical, "digest")


def _index_entry_columns() -> list[Column]:
    text = coalesce("text", lit(""))
    # Literal replacement operates on bytes, whereas a regex would decode and re-encode every text.
    normalized = reduce(replace, map(lit, WHITESPACE), text)
    return [
        unhex(sha2(normalized, 256)).alias("digest"),
        col("doc_id").cast("bigint").alias("doc_id"),
        length(text).alias("n_chars"),
    ]


def _dedup_sort_key(prefix: str = "") -> Column:
    """Build a sort key that orders the best record first."""
    doc_id = col(f"{prefix}doc_id")
    negated_length = (-col(f"{prefix}n_chars")).alias("shortness")
    return struct(
        negated_length, doc_id.isNull().alias("nameless"), doc_id.alias("doc_id")
    )


def _select_best_per_digest(entries: DataFrame) -> DataFrame:
    best = entries.groupBy("digest").agg(F.min(_dedup_sort_key()).alias("best"))
    return best.selectExpr("digest", "best.doc_id", "-best.shortness as n_chars")


def _split_by_id_range(df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield disjoint ``doc_id`` ranges of roughly equal size that together cover all rows."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        quantiles and df.agg(percentile_approx("doc_id", quantiles, 100)).first()[0]
    )
    above_bounds = [
        coalesce(col("doc_id") > bound, lit(False)) for bound in bounds or ()
    ]
    for above_lower, above_upper in pairwise([lit(True), *above_bounds, lit(False)]):
        yield df.filter(above_lower & ~above_upper)
