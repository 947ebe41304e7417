import math

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from airshed.llm import labels as id_filters
from airshed.llm import quality
from airshed.llm.quality import (
    NUM_BUCKETS,
    gumbel_top_k,
    filter_by_quality,
    resample_by_quality,
)
from airshed.llm.queries import quality_sample
from airshed.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_table,
)


def make_quality_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_separates_held_out_documents_by_quality(spark, tmp_path):
    labels = read_parquet_table("labels", "sf0.01")
    labels[::2].to_parquet(tmp_path / "labels.parquet")
    read_parquet_table("documents", "sf0.01").to_parquet(tmp_path / "documents.parquet")
    sample = quality_sample(spark, str(tmp_path)).toPandas()
    selection_rate = sample.merge(labels[1::2]).groupby("quality").selected.mean()
    assert selection_rate[0] < 0.1
    assert selection_rate[1] > 0.99
    assert sorted(sample.draw) == list(range(1, len(sample) + 1))


def test_weights_and_sample_match_brute_force_when_gumbel_noise_affects_selection(
    spark,
):
    texts = [generate_text(n, 4, "abc") for n in range(80)]
    labels = make_quality_labels(spark, [(n, 1) for n in range(30)])
    actual = sorted(
        resample_by_quality(
            make_documents(spark, enumerate(texts)), labels, 25
        ).collect()
    )

    grams = [np.concatenate([*quality._hash_ngrams(text.encode())]) for text in texts]
    counts = np.array([np.bincount(g, minlength=NUM_BUCKETS) for g in grams])
    weights = []
    keys = []
    for n, buckets in enumerate(grams):
        other_docs = np.arange(80) != n
        raw = counts[other_docs].sum(axis=0) + 1
        target = (
            counts[:30][other_docs[:30]].sum(axis=0) + NUM_BUCKETS * raw / raw.sum()
        )
        weights.append(
            np.log(target[buckets] / target.sum() / (raw[buckets] / raw.sum())).sum()
        )
        id_hash = xxh64_intdigest(
            bytes(4), xxh64_intdigest(n.to_bytes(8, "little"), 42)
        )
        keys.append(weights[-1] - math.log(-math.log(id_hash / 2**64)))
    assert [row.log_weight for row in actual] == pytest.approx(weights)
    selected_ids = {row.doc_id for row in actual if row.selected}
    assert set(np.argsort(keys)[-25:]) == selected_ids != set(np.argsort(weights)[-25:])


def test_sampling_follows_weights_regardless_of_partitioning(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id as doc_id", f"id % 2 * {math.log(3)} log_weight"
    )
    samples = [
        {row.doc_id for row in gumbel_top_k(df, 1000).where("selected").collect()}
        for df in (weights_df, weights_df.repartition(3))
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 1000
    assert sum(doc_id % 2 for doc_id in samples[0]) == pytest.approx(750, abs=45)


def test_edge_case_rows_are_weighted_and_sample_size_is_exact(spark):
    labels = make_quality_labels(spark, [(1, 0), (5, 1), (7, 1), (6, None), (None, 1)])
    rows = resample_by_quality(
        make_edge_case_documents(spark), labels, size=3
    ).collect()
    assert (len(rows), sum(row.selected for row in rows)) == (len(EDGE_CASE_ROWS), 3)
    assert [row.log_weight for row in rows if row.doc_id in (1, 2, 3)] == [0] * 3
    assert [row.doc_id for row in sorted(rows, key=lambda row: row.draw)[-3:]] == [
        1,
        2,
        3,
    ]
    assert all(math.isfinite(row.log_weight) for row in rows)


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_rejects_only_empty_texts_without_negative_labels(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(id_filters, "MAX_BROADCAST_IDS", most_broadcast)
    docs = make_edge_case_documents(spark)
    filtered_df = filter_by_quality(docs, make_quality_labels(spark, [(7, 1)]))
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS) - 3,
    )
    assert filtered_df.where("doc_id <= 3").isEmpty()
    assert (
        filter_by_quality(
            make_documents(spark, []), make_quality_labels(spark, [])
        ).collect()
        == []
    )
