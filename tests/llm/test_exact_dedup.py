from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from airshed.llm import groups
from airshed.llm.exact_dedup import (
    DigestIndex,
    digest_documents,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from airshed.llm.queries import exact_duplicates
from airshed.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, get_data_dir, get_final_plan


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=4)


def ids(df):
    return sorted(row.doc_id for row in df.collect())


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    connection = duckdb.connect()
    connection.execute(f"create view documents as from '{data_dir}/documents.parquet'")
    assert_same_rows(
        exact_duplicates(spark, data_dir), pa.table(connection.sql(EXACT_DUPLICATES))
    )


@pytest.mark.parametrize("deliveries", [1, 4])
def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(
    spark, index, deliveries
):
    texts = ["ab", "a b", "A b", "a b", "a\v\fb", "\ta\rb", LONG_TEXT, LONG_TEXT + "."]
    result = exact_duplicate_groups(
        make_documents(spark, enumerate(texts)), index, deliveries
    )
    assert [row[1:4] for row in sorted(result.collect())] == [
        (4, 4, False),
        (4, 4, False),
        (2, 1, True),
        (3, 1, True),
        (4, 4, True),
        (4, 4, False),
        (6, 1, True),
        (7, 1, True),
    ]


def test_reopened_index_deduplicates_against_earlier_batches(spark, index, tmp_path):
    first_batch = make_documents(spark, [(5, "a b"), (6, "ab"), (7, "c")])
    second_batch = make_documents(spark, [(1, "a    b"), (8, "d"), (9, "d")])
    assert ids(drop_exact_duplicates(first_batch, index)) == [5, 7]

    spark.sql(f"drop table {index.table}")
    reopened = DigestIndex(spark, str(tmp_path / "it's an index"), buckets=99)
    assert reopened.buckets == 4
    for _ in range(2):
        assert ids(drop_exact_duplicates(second_batch, reopened)) == [8]
        assert ids(reopened.entries()) == [5, 7, 8]


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, index, tmp_path):
    digests_df = digest_documents(
        spark.range(300).selectExpr("id as doc_id", "string(id) as text")
    )
    index.add(digests_df.filter("doc_id < 200"))
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in Path(tmp_path).rglob("part-*")
    ]
    assert len(buckets) == 4
    assert all(digests == sorted(digests) for digests in buckets)

    unseen = index.unseen(digests_df)
    assert ids(unseen) == list(range(200, 300))
    plan = get_final_plan(unseen)
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert (
        plan.index("Exchange")
        < plan.index("FileScan")
        < plan.index("FileScan parquet spark_")
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_members_of_large_groups_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_LARGE_GROUPS", 10)
    members = spark.range(0, 900, 1, 6).selectExpr(
        "if(id % 3 = 0, -1, id div 9) as key"
    )
    sizes = members.groupBy("key").agg(count("*").alias("group_size"))
    joined = groups.join_members_to_groups(members, sizes, "key").withColumn(
        "task", spark_partition_id()
    )
    rows = joined.collect()
    assert sorted(row.group_size for row in rows) == [6] * 600 + [300] * 300
    assert len({row.task for row in rows if row.key == -1}) == 6


def test_handles_edge_case_rows(spark, index):
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["digest", "entry", "n_chars"], lit(1))
    )
    rows = exact_duplicate_groups(docs, index, deliveries=2).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    results_by_id = {row.doc_id: row[1:4] for row in rows}
    assert [results_by_id[doc_id] for doc_id in (1, 3, 7, None)] == [
        (3, 3, False),
        (3, 3, True),
        (7, 2, True),
        (None, 1, True),
    ]
    deduplicated = drop_exact_duplicates(docs, index)
    assert (deduplicated.columns, deduplicated.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS) - 3,
    )


def test_handles_empty_input(spark, index):
    assert (
        exact_duplicate_groups(make_documents(spark, []), index, deliveries=2).collect()
        == []
    )
    assert drop_exact_duplicates(make_documents(spark, []), index).collect() == []
