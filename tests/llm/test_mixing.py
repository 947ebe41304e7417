from collections import Counter

import numpy as np
import pytest

from airshed.llm.mixing import cyclic_weights, mix_documents, plan_mix
from airshed.llm.queries import source_mix
from airshed.session import create_small_df
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    read_parquet_table,
)
from tests.support import get_data_dir


def solve_rates_by_bisection(sizes, target):
    """Return the exponentially tilted sampling rates that yield ``target`` words.

    Uses bisection as an independent reference for Newton's method.
    """
    low, high = -2.0, 2.0
    for _ in range(80):
        tilt = (low + high) / 2
        rates = np.exp(np.minimum(tilt * sizes.to_numpy(), np.log(3)))
        low, high = (tilt, high) if rates @ sizes < target else (low, tilt)
    return rates


def test_tilted_sampling_rates_approximate_source_targets(spark):
    mix = (
        source_mix(spark, get_data_dir("sf0.01"))
        .toPandas()
        .merge(read_parquet_table("documents", "sf0.01"))
    )
    assert mix["size"].tolist() == [len(text.encode().split()) for text in mix.text]
    assert ((mix.copies - mix.rate).abs() < 1).all()
    assert mix.copies.between(0, 3).all()
    weights = np.resize([5, 2, 1], mix.source.nunique())
    for weight, (_, group) in zip(weights, mix.groupby("source"), strict=True):
        target = mix["size"].sum() * weight / weights.sum()
        assert group.target.tolist() == pytest.approx([target] * len(group))
        assert group.rate @ group["size"] == pytest.approx(target, rel=1e-4)
        assert group.taken.sum() == pytest.approx(target, rel=0.01)
        tilts = (np.log(group.rate) / group["size"])[group.rate < 3]
        assert tilts.min() == pytest.approx(tilts.max())
        assert group.rate.tolist() == pytest.approx(
            solve_rates_by_bisection(group["size"], target), abs=1e-3
        )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes_by_source = {
        "a": [1],
        "b": [5, 5],
        "c": [1, 2, 3, 80],
        "unweighted": [3, 0],
        "empty": [0],
    }
    rows = [
        ("w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    docs = make_documents(
        spark, [(doc_id, *fields) for doc_id, fields in enumerate(rows)]
    )
    weights = [("a", 9), ("b", 1), ("c", 1), ("empty", 1), ("absent", 1)]
    plan = plan_mix(
        docs, create_small_df(spark, weights, "source string, weight int")
    ).toPandas()
    targets = plan.groupby("source").target.max().to_dict()
    assert targets == {"a": 3, "b": 30, "c": 67, "unweighted": 0, "empty": 0}
    copies = plan.sort_values("doc_id").copies.tolist()
    assert (copies[:3], copies[-3:]) == ([3, 3, 3], [0, 0, 1])


def test_edge_case_rows_are_replicated_as_planned_regardless_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    weights_df = cyclic_weights(docs, [5, 2, 1])
    assert dict(weights_df.collect()) == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    planned_copies = Counter()
    for row in plan_mix(docs, weights_df).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = mix_documents(docs.repartition(3), weights_df)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert (planned_copies[1], planned_copies[7]) == (1, 6)


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert mix_documents(docs, cyclic_weights(docs, [1])).collect() == []
