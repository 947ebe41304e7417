import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from airshed.llm.queries import nearest_embeddings
from airshed.llm.queries_sql import NEAREST_EMBEDDINGS
from airshed.llm.search import BlockIndex, quantize, top_k_search
from airshed.session import create_small_df
from tests.support import INF, NAN, assert_same_rows, get_data_dir


def best(vectors, query_id, k):
    scores = [
        (-int(row @ vectors[query_id]), n)
        for n, row in enumerate(vectors)
        if n != query_id
    ]
    return [
        (query_id, rank, n, -score)
        for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
    ]


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.001")
    connection = duckdb.connect()
    connection.execute(
        f"create view embeddings as from '{data_dir}/embeddings.parquet'"
    )
    expected = pa.table(connection.sql(NEAREST_EMBEDDINGS))
    assert_same_rows(nearest_embeddings(spark, data_dir), expected)


def test_tie_breaking_is_consistent_across_blocks_shards_and_query_batches(spark):
    vectors = np.random.default_rng(0).integers(-1, 2, (300, 3))
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, vector array<int>"
    )
    result_df = top_k_search(
        df, df.filter("vec_id % 10 = 0"), 7, shard_rows=90, sweep_bytes=400
    )
    expected = [
        hit for query_id in range(0, 300, 10) for hit in best(vectors, query_id, 7)
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("shuffled", [False, True])
def test_prunes_most_blocks_for_clustered_vectors(shuffled):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-99, 99, (50, 8)).repeat(64, axis=0)
    vectors += rng.integers(5, size=vectors.shape)
    vectors = rng.permutation(vectors) if shuffled else vectors
    index = BlockIndex.of(np.arange(3200), vectors)
    _, ids, _ = index.search(np.array([100]), vectors[[100]], 10)
    assert ids.tolist() == [hit[2] for hit in best(vectors, 100, 10)]
    assert index.blocks_scored < len(index.forward) / 10


def test_heavily_duplicated_vector_returns_lowest_ids():
    vectors = np.random.default_rng(2).integers(0, 9, (4000, 4))
    vectors[::2] = 9
    query_ids = np.arange(0, 4000, 7)
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -1
    _, ids, _ = BlockIndex.of(np.arange(4000), vectors).search(
        query_ids, vectors[query_ids], 10
    )
    assert ids.tolist() == np.argsort(-scores, kind="stable")[:, :10].ravel().tolist()


@pytest.mark.parametrize("bits", [25, 26, 30])
def test_scores_are_exact_beyond_double_precision(spark, bits):
    vectors = (1 << bits) - np.random.default_rng(bits).integers(9, size=(40, 4))
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, vector array<bigint>"
    )
    assert sorted(top_k_search(df, df.filter("vec_id = 0"), 5).collect()) == best(
        vectors, 0, 5
    )


def test_handles_edge_case_rows(spark):
    embeddings = [
        (0, [1.0, -0.0001]),
        (1, None),
        (2, [1.0, None]),
        (3, [NAN, 1.0]),
        (4, [-INF, 1.0]),
        (None, [1.0, 1.0]),
        (5, []),
        (6, [0.5]),
        (6, [0.5]),
        (7, [1e30, 0.0, 9.0]),
        (8, [-1.0, 1.0]),
    ]
    df = create_small_df(spark, embeddings, "vec_id bigint, embedding array<float>")
    df = df.withColumns({"vector": quantize("embedding", 1024), "shard": lit("x")})
    assert sorted(top_k_search(df, df.filter("vec_id < 5"), 10).collect()) == [
        (0, 1, 7, 2**63 - 1),
        (0, 2, 6, 1024 * 512),
        (0, 3, 5, 0),
        (0, 4, 8, -1024 * 1025),
    ]
    assert top_k_search(df.limit(0), df, 10).collect() == []
