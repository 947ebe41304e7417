"""Query plan checks that work stays evenly distributed under key skew."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from airshed.errors import AirshedError
from airshed.operators.joins import join_as_of, join_lookup
from airshed.operators.ranking import SEGMENT_ROWS_SETTING, add_row_number
from airshed.plans import inputs
from airshed.session import scratch_folder, create_small_df
from tests.support import (
    assert_same_rows,
    get_data_dir,
    get_final_plan,
    timestamp_at_hour,
)


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 20 = 0, id, 1) as key", "id")
    lookup_df = df.groupBy("key").agg(F.max("id").alias("newest"))
    assert "skew=true" not in get_final_plan(df.join(lookup_df, "key", "left"))
    assert "skew=true" in get_final_plan(join_lookup(df, lookup_df, ["key"]))


def test_skewed_group_is_ranked_with_range_partitioning(spark, configure):
    configure(SEGMENT_ROWS_SETTING, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, id % 7, 9) as key", "id % 2 as score"
    )
    ranked_df = add_row_number(df, ["key"], [desc("score"), "id"], "place")
    row_number_sql = (
        "row_number() over (partition by key order by score desc, id) - 1L as place"
    )
    assert_same_rows(
        ranked_df.select("id", "place"), df.selectExpr("id", row_number_sql)
    )
    assert len(ranked_df.inputFiles()) == 8


def test_superseded_records_are_dropped_before_shuffle(spark):
    plan = get_final_plan(inputs.series(spark, get_data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_as_of_join_matches_brute_force(spark):
    rng = np.random.default_rng(5)

    def make_random_records(count):
        keys, steps = rng.integers([[3], [40]], size=(2, count)).tolist()
        return [(i, keys[i], timestamp_at_hour(steps[i] * 7)) for i in range(count)]

    rows = make_random_records(120)
    events = make_random_records(30)
    joined_df = join_as_of(
        create_small_df(spark, rows, "row int, key int, at timestamp_ntz"),
        create_small_df(spark, events, "event int, key int, since timestamp_ntz"),
        "key",
        "at",
        "since",
    )

    def find_latest_event(key, as_of):
        candidates = [
            (since, event_id)
            for event_id, event_key, since in events
            if event_key == key and since <= as_of
        ]
        return max(candidates)[1] if candidates else None

    actual = sorted(map(tuple, joined_df.select("row", "event").collect()))
    assert actual == [
        (row_id, find_latest_event(key, as_of)) for row_id, key, as_of in rows
    ]


class FakeClusterSession:
    """Minimal stub of a SparkSession running on a cluster."""

    master = "yarn"

    def __init__(self, conf):
        self.conf, self.sparkContext = conf, self

    def getCheckpointDir(self):
        return None


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir():
    session = FakeClusterSession({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert scratch_folder(session, "rows").startswith("hdfs:///scratch/rows-")
    with pytest.raises(AirshedError, match="spark.checkpoint.dir"):
        scratch_folder(FakeClusterSession({}), "rows")
