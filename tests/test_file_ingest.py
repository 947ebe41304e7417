"""Tests for batch and streaming ingestion of JSON response files into the raw stage."""

import json

import pytest
from airshed.sources.landing import stream_landed, read_landed
from airshed.sources.payloads import AIR, WEATHER
from tests.support import body, timestamp_at_hour, values

# Synthetic payloads in arrival order. Some are deliberately invalid.
FILES = {
    "air/1/2.json": body(AIR, [1, 2], us_aqi=[20.9, 30]),
    "weather/1/2.json": json.dumps(json.loads(body(WEATHER, [2, 1])), indent=2),
    "weather/1/1.json": body(
        WEATHER, [0, 1], temperature_2m=[None, 4], rain=[None, None]
    ),
    "air/1/3.json": "",
    "weather/1/3.json": body(WEATHER, [5]),
    "2024-03-04/air/1/1.json": body(AIR, [0, 1], us_aqi=[10, 11]),
    "air/2/4.json": body(AIR, [0]) + "<html>",
    "weather/2/4.json": body(WEATHER, [0], rain=[]),
    "weather/2/04.json": body(WEATHER, [0]),
    "weather/2/_5.json": '{"hourly": ',
}
REJECTED_REPORT_FIELDS = (None, False, None, None, None, 0, None)
EXPECTED_REPORT = [
    ("air", 1, 1, "ok", 2, True, timestamp_at_hour(0), timestamp_at_hour(1), 0, 1, 10),
    ("air", 2, 1, "ok", 2, True, timestamp_at_hour(1), timestamp_at_hour(2), 0, 2, 25),
    ("air", 3, 1, "malformed", *REJECTED_REPORT_FIELDS),
    ("air", 4, 2, "malformed", *REJECTED_REPORT_FIELDS),
    (
        "weather",
        1,
        1,
        "ok",
        2,
        True,
        timestamp_at_hour(0),
        timestamp_at_hour(1),
        3,
        1,
        4,
    ),
    (
        "weather",
        2,
        1,
        "ok",
        2,
        True,
        timestamp_at_hour(1),
        timestamp_at_hour(2),
        0,
        2,
        1,
    ),
    (
        "weather",
        3,
        1,
        "ok",
        1,
        False,
        timestamp_at_hour(5),
        timestamp_at_hour(5),
        0,
        0,
        None,
    ),
    ("weather", 4, 2, "ragged", *REJECTED_REPORT_FIELDS),
]


@pytest.fixture
def land(tmp_path):
    def write_files(names):
        for name in names:
            (path := tmp_path / "landed answers" / name).parent.mkdir(
                parents=True, exist_ok=True
            )
            path.write_text(FILES[name])
        return str(tmp_path / "landed answers")

    return write_files


def assert_all_loaded(store, report_df):
    assert report_df.orderBy("feed", "fetch_id").collect() == EXPECTED_REPORT
    assert values(store.raw.read(), "us_aqi") == [10, 20, 30]
    rejected = store.rejected_files.read().orderBy("path").collect()
    assert [row.reason for row in rejected] == [
        "malformed",
        "malformed",
        "misnamed",
        "ragged",
    ]
    assert all(FILES[row.path.partition("answers/")[2]] == row.body for row in rejected)


@pytest.fixture
def many_stations(spark, tmp_path, configure):
    """Write one synthetic response per station and return the directory and the station count."""
    configure("spark.sql.files.maxPartitionBytes", "1m")
    count = 40 + 30 * spark.sparkContext.defaultParallelism
    for station in range(count):
        (station_dir := tmp_path / "many" / "air" / str(station)).mkdir(parents=True)
        (station_dir / f"{station}.json").write_text(body(AIR, [0]))
    return str(tmp_path / "many"), count


def get_max_stage_tasks(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_stream_lists_and_reads_small_files_in_few_tasks(
    spark, many_stations, tmp_path
):
    (landing_dir, count), collected = many_stations, []
    writer = stream_landed(spark, landing_dir).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: collected.extend(batch_df.select("fetch_id").collect())
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert sorted(collected) == [(fetch_id,) for fetch_id in range(count)]
    assert (
        get_max_stage_tasks(spark, str(query.runId))
        <= 2 * spark.sparkContext.defaultParallelism
    )


def test_batch_read_packs_small_files_into_few_partitions(spark, many_stations):
    landing_dir, count = many_stations
    landed_df = read_landed(spark, landing_dir)
    assert values(landed_df, "fetch_id", "fetch_id") == list(range(count))
    assert landed_df.rdd.getNumPartitions() < count / 4
