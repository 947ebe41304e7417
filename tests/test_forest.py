from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from pyspark import SparkContext

from airshed import session
from airshed.errors import AirshedError
from airshed.models import forest as forest_module
from airshed.models.forest import RandomForest
from airshed.models.split import split_examples
from airshed.models.training_set import TrainingSet
from airshed.plans import training
from tests.brute_force import r2
from tests.support import get_data_dir, make_hourly_df

SMALL_FOREST = RandomForest(trees=6, max_depth=5)


def make_training_set(spark, label, **features):
    df = split_examples(make_hourly_df(spark, **features, us_aqi=label), test_percent=0)
    return TrainingSet.of(df, list(features), shuffled=True)


@pytest.fixture(scope="module")
def inputs():
    return np.random.default_rng(0).integers(0, 40, (800, 4)).astype(float)


@pytest.fixture(scope="module")
def data(spark, inputs):
    label = inputs[:, 0] * inputs[:, 1] // 10 + 50 * (inputs[:, 2] > 20)
    with make_training_set(
        spark, label, **dict(zip("abcd", inputs.T, strict=True))
    ) as training_set:
        yield training_set


def test_trees_are_independent_of_batching_and_local_training_threshold(
    data, monkeypatch
):
    expected = SMALL_FOREST.fit(data).model.regressor
    monkeypatch.setattr(forest_module, "_NODES_PER_PASS", 50)
    monkeypatch.setattr(forest_module, "_WAVE_TREES", 2)
    monkeypatch.setattr(forest_module, "_WAVE_ROWS", 0)
    for task_rows in (SMALL_FOREST.task_rows, 100, 0):
        actual = replace(SMALL_FOREST, task_rows=task_rows).fit(data).model.regressor
        for attr in ("roots", "feature", "value", "step"):
            np.testing.assert_array_equal(
                getattr(actual, attr), getattr(expected, attr)
            )


def test_trees_are_distinct_and_respect_max_depth_and_min_leaf_size(data, inputs):
    forest = SMALL_FOREST.fit(data).model.regressor
    leaves = [forest.leaves(inputs, tree) for tree in range(SMALL_FOREST.trees)]
    for leaf_ids in leaves:
        _, sizes = np.unique(leaf_ids, return_counts=True)
        assert 8 < len(sizes) <= 2**SMALL_FOREST.max_depth
        assert sizes.min() >= SMALL_FOREST.min_leaf_rows
    assert (
        len({forest.value[leaf_ids].tobytes() for leaf_ids in leaves})
        == SMALL_FOREST.trees
    )


def test_fits_step_function_exactly_without_splitting_pure_nodes(spark):
    x = np.tile(np.arange(10.0), 30)
    with make_training_set(spark, np.where(x > 6, 200.0, 20.0), x=x) as data:
        model = SMALL_FOREST.fit(data).model
    assert len(model.regressor.step) == 3 * SMALL_FOREST.trees
    assert model.predict(np.array([[-5.0], [6.0], [7.0], [np.nan]])).tolist() == [
        20,
        20,
        200,
        20,
    ]


def test_single_training_row_yields_constant_prediction(spark):
    with make_training_set(spark, [70.0], x=[np.nan]) as data:
        assert SMALL_FOREST.fit(data).model.predict(np.array([[3.0]])) == 70
        assert SMALL_FOREST.cross_validate(data) == {}


def test_cross_validation_scores_held_out_rows(spark, inputs):
    noise = np.random.default_rng(1).normal(100, 20, len(inputs))
    forest = RandomForest(trees=5, min_leaf_rows=1)
    with make_training_set(spark, noise, a=inputs[:, 0], b=inputs[:, 1]) as data:
        assert r2(noise, forest.fit(data).model.predict(inputs[:, :2])) > 0.2
        scores = forest.cross_validate(data)
    assert len(scores) == 5
    assert max(scores.values()) < 0.1


def test_forest_round_trips_through_model_store(store, data, inputs):
    model = replace(SMALL_FOREST, trees=60).fit(data).model
    store.models.publish(model)
    loaded = store.models.load("classical")
    np.testing.assert_array_equal(loaded.predict(inputs), model.predict(inputs))


def test_rejects_forest_exceeding_broadcast_size_limit(spark, data, monkeypatch):
    model = SMALL_FOREST.fit(data).model
    monkeypatch.setattr(session, "MAX_SHARED_BYTES", model.regressor.value.nbytes)
    with pytest.raises(AirshedError, match="too large"):
        model.estimate(make_hourly_df(spark, a=[1.0]))


def test_full_forest_generalizes_to_test_split(spark):
    predictions = training.random_forest_regression(
        spark, get_data_dir("sf0.001")
    ).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert r2(test.us_aqi, test.prediction) > 0.8
    assert predictions.prediction.between(train.us_aqi.min(), train.us_aqi.max()).all()


def test_frees_shuffle_files_after_each_tree_batch(data, monkeypatch):
    cleanup_calls = []
    monkeypatch.setattr(forest_module, "_WAVE_TREES", 2)
    monkeypatch.setattr(forest_module, "_WAVE_ROWS", 0)
    monkeypatch.setattr(forest_module, "_ROWS_ON_DISK", 2 * data.blocks.row_count)
    monkeypatch.setattr(forest_module, "free_shuffle_files", cleanup_calls.append)
    SMALL_FOREST.fit(data)
    assert len(cleanup_calls) == 3


def test_partition_emits_one_shuffle_record_per_node_not_per_block(
    spark, inputs, configure, monkeypatch
):
    record_counts = []
    original_map_each_group = forest_module.map_each_group

    def spy_map_each_group(df, *args):
        record_counts.append(df.count())
        return original_map_each_group(df, *args)

    monkeypatch.setattr(forest_module, "map_each_group", spy_map_each_group)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    with make_training_set(spark, 10.0 * (inputs[:, 0] > 20), x=inputs[:, 0]) as data:
        assert SMALL_FOREST.fit(data).model.predict(
            np.array([[20.0], [21.0]])
        ).tolist() == [0, 10]
    assert record_counts == [2 * SMALL_FOREST.trees]


def test_rows_are_binned_once_across_training_passes(spark, data):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(block):
        rows_read.add(len(block))
        return block

    replace(SMALL_FOREST, task_rows=100).fit(
        replace(data, blocks=data.blocks.view(count_rows))
    )
    # One pass computes the bin thresholds, and one applies them.
    assert rows_read.value == 2 * data.blocks.row_count


def test_coalescing_small_shards_yields_identical_trees(spark, monkeypatch):
    partition_counts = []
    original_map_each_group = forest_module.map_each_group

    def spy_map_each_group(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_map_each_group(df, *args)

    monkeypatch.setattr(forest_module, "map_each_group", spy_map_each_group)
    forests, (a, b) = [], np.random.default_rng(2).integers(0, 40, (2, 5000)).astype(
        float
    )
    with make_training_set(spark, a * b, a=a, b=b) as data:
        for cores in (1, 64):
            monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
            forests.append(
                replace(SMALL_FOREST, task_rows=1000).fit(data).model.regressor
            )
    assert partition_counts == [1, 3]
    for attr in ("roots", "feature", "value", "step"):
        np.testing.assert_array_equal(*(getattr(forest, attr) for forest in forests))


def test_tree_batches_train_concurrently(data, monkeypatch):
    barrier = Barrier(3, timeout=30)
    original_map_each_group = forest_module.map_each_group

    def map_after_barrier(*args):
        barrier.wait()
        return original_map_each_group(*args)

    monkeypatch.setattr(forest_module, "_WAVE_TREES", 2)
    monkeypatch.setattr(forest_module, "_WAVE_ROWS", 0)
    monkeypatch.setattr(forest_module, "map_each_group", map_after_barrier)
    assert len(SMALL_FOREST.fit(data).model.regressor.roots) == SMALL_FOREST.trees
