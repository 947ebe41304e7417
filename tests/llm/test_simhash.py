import numpy as np
import pytest
from xxhash import xxh64_intdigest

from airshed.llm import components, simhash
from airshed.llm.components import connected_components
from airshed.llm.queries import near_duplicates
from airshed.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from airshed.session import materialize, create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    shingles,
    read_parquet_table,
)
from tests.support import get_data_dir, get_final_plan


def fingerprint(text):
    hashes = np.array(
        [xxh64_intdigest(shingle, 42) for shingle in shingles(text, 4)], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_component_ids(fingerprints, distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 512), (4, 3), (1, 512)])
def test_groups_match_all_pairs_comparison(spark, distance, tile_size):
    rng, fingerprints = np.random.default_rng(tile_size), []
    for base in rng.integers(1 << 64, size=150, dtype=np.uint64).tolist():
        for num_flips in (0, distance, distance + 1):
            fingerprints.append(
                base ^ sum(1 << int(bit) for bit in rng.choice(64, num_flips, False))
            )
    # Add skew: these fingerprints share their upper two segments, so their signatures collide.
    fingerprints += [
        fingerprints[0] ^ mask for mask in rng.integers(1 << 21, size=120).tolist()
    ]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_small_df(spark, enumerate(signed), "doc_id bigint, fingerprint bigint")
    actual = sorted(group_fingerprints(df, distance, tile_size).collect())
    assert [row.component_id for row in actual] == brute_force_component_ids(
        fingerprints, distance
    )


@pytest.mark.parametrize("free_bits", [13, 30, 43, 64])
@pytest.mark.parametrize("distance", [0, 3, 4])
def test_finds_all_close_pairs_in_large_tiles(free_bits, distance):
    rng = np.random.default_rng(free_bits)
    left = rng.integers(1 << free_bits, size=2000, dtype=np.uint64)
    flips = [
        rng.choice(free_bits, n % 7, replace=False).tolist() for n in range(len(left))
    ]
    right = left ^ np.array(
        [sum(1 << bit for bit in bits) for bits in flips], np.uint64
    )
    left_idx, right_idx = np.nonzero(
        np.bitwise_count(left[:, None] ^ right) <= distance
    )
    actual = np.hstack(
        list(find_close_pairs(left.view(np.int64), right.view(np.int64), distance))
    )
    expected = set(zip(left[left_idx].tolist(), right[right_idx].tolist(), strict=True))
    assert set(zip(*actual.view(np.uint64).tolist(), strict=True)) == expected


def test_query_matches_brute_force(spark):
    docs = read_parquet_table("documents").sort_values("doc_id")
    fingerprints = [fingerprint(text) for text in docs.text]
    component_ids = docs.doc_id.to_numpy()[brute_force_component_ids(fingerprints, 4)]
    expected = list(
        zip(
            docs.doc_id,
            (f"{fp:016x}" for fp in fingerprints),
            component_ids,
            strict=True,
        )
    )
    assert sorted(near_duplicates(spark, get_data_dir("sf0.001")).collect()) == expected


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = collect_by_doc_id(near_duplicate_groups(docs))
    assert {doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()} == {
        row[0]: fingerprint(row[1]) for row in EDGE_CASE_ROWS
    }
    assert [actual[doc_id].component_id for doc_id in (2, 3, 2**62, None)] == [
        1,
        1,
        7,
        None,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        4,
        5,
        6,
        7,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.fixture
def signature_joins(monkeypatch):
    """Capture the signature joins in the final physical plan of the edge query."""
    joins = []

    def spy_connected_components(edges):
        plan_lines = get_final_plan(edges).splitlines()
        joins.extend(
            line for line in plan_lines if "Join" in line and "signature" in line
        )
        return connected_components(edges)

    monkeypatch.setattr(simhash, "connected_components", spy_connected_components)
    return joins


def test_drop_near_duplicates_does_not_broadcast_signatures(spark, signature_joins):
    docs = make_documents(spark, [(1, "a b c d e"), (2, "A B C D E"), (3, "v w x y z")])
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [1, 3]
    assert ["SortMergeJoin" in join for join in signature_joins] == [True]


def test_signatures_use_sort_merge_join_despite_high_broadcast_threshold(
    spark, configure, signature_joins
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1g")
    fingerprints = spark.range(400).selectExpr(
        "id as doc_id", "xxhash64(id div 2) as fingerprint"
    )
    groups = group_fingerprints(fingerprints).select("doc_id", "component_id")
    assert sorted(groups.collect()) == [(n, n - n % 2) for n in range(400)]
    assert ["SortMergeJoin" in join for join in signature_joins] == [True]


def test_per_fingerprint_tables_are_not_broadcast(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "1g")
    plans = []

    def spy_materialize(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(components, "materialize", spy_materialize)
    fingerprints = spark.range(40).selectExpr(
        "id doc_id", "xxhash64(id div 2) ^ (id % 2) fingerprint"
    )
    groups = group_fingerprints(fingerprints).select("doc_id", "component_id")
    assert sorted(groups.collect()) == [(n, n - n % 2) for n in range(40)]
    assert "Broadcast" not in "".join([*plans[1:], get_final_plan(groups)])
