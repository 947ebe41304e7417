from itertools import chain

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit
from xxhash import xxh64_intdigest

from airshed.llm import text
from airshed.llm.components import to_star_edges, connected_components
from airshed.llm.labels import filter_by_doc_id, sample_labels
from airshed.llm.ordering import ShardBoundaries, add_running_total
from airshed.session import create_small_df
from tests.llm.support import make_documents, generate_text, shingles
from tests.support import get_final_plan


@pytest.mark.parametrize("words", [0, 1, 3, 4, 5, 200])
def test_shingles_span_chunk_boundaries(monkeypatch, words):
    monkeypatch.setattr(text, "PIECE_BYTES", 5)
    sample = generate_text(words, words).replace("a ", "A \r\n\t ")
    hashes = list(chain.from_iterable(text.shingle_hashes(sample.encode(), 4)))
    assert hashes == [xxh64_intdigest(shingle, 42) for shingle in shingles(sample, 4)]


def test_span_hashes_ignore_position_and_case():
    [(codes, _)] = text.iter_code_points("Äbc äbc äcb".encode() + b"\xff")
    first, second, third = text.span_hashes(
        codes, np.array([1, 5, 9]), np.array([4, 8, 12])
    )
    assert first == second != third


def test_text_without_spaces_is_split_losslessly_into_bounded_chunks(monkeypatch):
    monkeypatch.setattr(text, "PIECE_BYTES", 4)
    chunks = [
        codes[1:-1].tolist() for codes, _ in text.iter_code_points("漢".encode() * 20)
    ]
    assert chunks == [[ord("漢")] * size for size in (8, 8, 4)]


def test_running_total_spans_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    totals = add_running_total(spark.range(100), [desc("id")], col("id"), "total")
    assert dict(totals.collect()) == {n: sum(range(n, 100)) for n in range(100)}


def test_shards_are_balanced_and_ordered_with_skewed_ids(spark):
    ids = [None, *range(-5, 15), *(2**62 + n for n in range(20))]
    df = create_small_df(spark, zip(ids), "id bigint")
    shards = ShardBoundaries.of(df, "id", lit(1), 7)
    shard_by_id = dict(df.select("id", shards.locate("id")).collect())
    assert [shard_by_id[row_id] for row_id in ids] == [
        position // 7 for position in range(41)
    ]


def test_long_paths_collapse_to_stars_rooted_at_smallest_node(spark):
    paths = np.random.default_rng(0).permutation(60).reshape(2, 30) - 20
    edges = np.hstack([np.stack([path[1:], path[:-1]]) for path in paths])
    expected = {
        node: path.min() for path in paths for node in path if node != path.min()
    }
    assert dict(to_star_edges(edges).T.tolist()) == expected
    edges_df = create_small_df(
        spark, np.sort(edges, axis=0).T.tolist(), "parent bigint, node bigint"
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def test_label_sample_is_bounded_and_has_one_label_per_document(spark):
    rows = [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (4, 0)]
    labels = create_small_df(spark, rows, "doc_id bigint, toxic int")
    assert sorted(sample_labels(labels, "toxic", 9).collect()) == [
        (1, True),
        (3, False),
        (4, False),
    ]
    assert sample_labels(labels, "toxic", 2).count() == 2


def test_filter_by_doc_id_deduplicates_with_at_most_one_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = make_documents(spark, [(1, "b"), (1, "a"), (2, "c"), (None, "d")])
    filtered = filter_by_doc_id(docs, docs, expr("text in ('b', 'd')"), once=True)
    assert sorted(row.text for row in filtered.collect()) == ["a", "d"]
    assert get_final_plan(filtered).count("Exchange hash") == 1

    unique_docs = docs.filter("text <> 'a'")
    filtered = filter_by_doc_id(
        unique_docs, unique_docs, expr("text <> 'd'"), once=True
    )
    assert sorted(row.text for row in filtered.collect()) == ["b", "c"]
    assert "Exchange hash" not in get_final_plan(filtered)
