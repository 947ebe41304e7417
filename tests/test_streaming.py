"""Test streaming jobs against batch results, with out-of-order input and failed micro-batches."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airshed.errors import NoModelError
from airshed.models.scoring import ModelSet, categorize_predictions
from airshed.plans import inputs, streams_sql
from airshed.sources import folders
from airshed.sources.store import Store
from airshed.sources.tables import read_stream, table_path
from airshed.streaming.alerts import AlertBoard, Notifications
from airshed.streaming.estimates import CurrentEstimates
from airshed.streaming.series import DailySummary, RollingFeatures, SeriesUpsert
from tests.support import (
    NAN,
    assert_same_rows,
    body,
    timestamp_at_hour,
    make_linear_model,
    make_observation_records,
    get_optimized_plan,
    query_duckdb_arrow,
    table,
    corrupt_partition,
    corrupt_month_partition,
    values,
    write_table,
    write_tables,
)


def run_with_restarts(job_type, store, input_batches, failing_batch=1):
    """Run a job over the input batches, restarting for each and failing one before its commit."""
    landing_dir = f"{store.root}-landing"

    def run_job(fail=False):
        job = job_type(Store(store.spark, store.root))
        update = job.update

        def update_then_fail(batch_df, label):
            update(batch_df, label)
            raise InterruptedError("stopped before the batch was committed")

        job.update = update_then_fail if fail else update
        streams = [read_stream(store.spark, landing_dir, name) for name in job.inputs]
        job.start(*streams).awaitTermination()
        return job

    for batch_id, input_batch in enumerate(input_batches):
        for name in job_type(store).inputs:
            path = Path(table_path(landing_dir, name), f"{batch_id}.parquet")
            write_table(path, name, input_batch.get(name, []))
        if batch_id == failing_batch:
            with pytest.raises(StreamingQueryException, match="stopped before"):
                run_job(fail=True)
        job = run_job()
    return job.result()


@pytest.fixture(scope="module")
def load_log():
    """Return months of observations for two stations, with corrections, late data and duplicates."""
    rng = random.Random(0)

    def make_readings(station_id, count, **kwargs):
        aqi = [rng.choice([None, *range(20, 330, 15)]) for _ in range(count)]
        ozone = [rng.choice([None, NAN, *map(float, range(9))]) for _ in range(count)]
        return make_observation_records(station_id, **kwargs, us_aqi=aqi, ozone=ozone)

    records = [
        *make_readings(1, 40, first_hour=-3000),
        *make_readings(1, 90, first_hour=-30, first_id=100),
        *make_readings(1, 3, first_hour=-2990, first_id=200),
        *make_readings(1, 2, first_hour=-1500, first_id=300),
        *make_readings(1, 30, first_hour=50, first_id=400),
        *make_readings(2, 30),
    ]
    return sorted(records + records[::9], key=lambda record: record["row_id"])


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (SeriesUpsert, streams_sql.CURRENT_OBSERVATIONS),
        (DailySummary, streams_sql.DAILY_SUMMARIES),
        (RollingFeatures, streams_sql.LIVE_FEATURES),
    ],
    ids=["series", "days", "features"],
)
def test_result_is_independent_of_arrival_order_and_restarts(
    store, tmp_path, load_log, job_type, statement
):
    def make_batch(*id_blocks):
        rows = [row for row in load_log if row["row_id"] % 1000 // 100 in id_blocks]
        return {"observations": rows}

    result_df = run_with_restarts(
        job_type, store, [make_batch(2, 4), make_batch(0, 1), make_batch(3)]
    )
    assert_same_rows(
        result_df,
        query_duckdb_arrow(statement, write_tables(tmp_path, observations=load_log)),
    )


@pytest.mark.parametrize("chunk_rows", [7, 10_000])
def test_notifications_are_sent_exactly_once_across_restarts(
    store, tmp_path, load_log, configure, chunk_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", chunk_rows)
    batches = (
        load_log[:4],
        random.Random(1).sample(load_log[2:170], 168),
        load_log[170:],
    )
    notifications_df = run_with_restarts(
        Notifications, store, [{"observations": batch} for batch in batches]
    )
    data_dir = write_tables(tmp_path, observations=load_log)
    assert_same_rows(
        notifications_df, query_duckdb_arrow(streams_sql.SENT_NOTIFICATIONS, data_dir)
    )


def test_newer_outlook_clears_alerts_and_stale_outlook_is_ignored(store):
    def make_outlook(outlook_id, station_id, aqi_values):
        key_fields = {
            "outlook_id": outlook_id,
            "station_id": station_id,
            "model_type": "network",
        }
        return key_fields | {
            "issued_at": timestamp_at_hour(outlook_id),
            "aqi_values": aqi_values,
        }

    input_batches = [
        {"outlooks": [make_outlook(1, 1, [200.0] * 20), make_outlook(5, 2, [160.0])]},
        {"outlooks": [make_outlook(3, 1, None)]},
        {"outlooks": [make_outlook(2, 1, [400.0]), make_outlook(4, 2, [])]},
    ]
    alerts_df = run_with_restarts(AlertBoard, store, input_batches)
    alerts_df = alerts_df.select("outlook_id", "hazard_alert", "warning_alert")
    assert sorted(map(tuple, alerts_df.collect())) == [
        (3, False, False),
        (5, True, False),
    ]


def test_stream_scoring_raises_without_a_model(store):
    with pytest.raises(NoModelError):
        CurrentEstimates(store)


def process_batch(job, batch_id, records):
    job.update(
        job.prepare(table(job.store.spark, "observations", records)),
        f"batch-{batch_id}",
    )


# Includes one feature of each type that depends on earlier rows.
TRAILING_FEATURES_MODEL = make_linear_model(
    100,
    (
        "ozone",
        "us_aqi",
        "ozone_lag_24h",
        "ozone_std_24h",
        "ozone_pct_change_1h",
        "ozone_change_3h",
    ),
)


def test_estimates_match_batch_scores_after_late_data_and_failed_commit(
    store, tmp_path, load_log
):
    def make_batch(*id_blocks):
        return {
            "observations": [
                r for r in load_log if r["row_id"] % 1000 // 100 in id_blocks
            ]
        }

    job_factory = partial(CurrentEstimates, models=[TRAILING_FEATURES_MODEL])
    result_df = run_with_restarts(
        job_factory, store, [make_batch(0, 1), make_batch(4), make_batch(2, 3)]
    )
    histories = inputs.histories(
        store.spark, write_tables(tmp_path, observations=load_log)
    )
    assert_same_rows(
        result_df,
        categorize_predictions(
            ModelSet([TRAILING_FEATURES_MODEL]).score_newest(histories)
        ),
    )


def test_scoring_new_and_recently_corrected_hours_skips_old_month_partitions(store):
    features = ("ozone", "ozone_lag_24h", "ozone_pct_change_1h", "is_hot")
    job = CurrentEstimates(store, [make_linear_model(0, features)])
    # Simulate a cold January in which the ozone sensor fails after 30 hours.
    ozone = [float(value) for value in range(1, 31)] + [None] * 370
    process_batch(
        job,
        0,
        make_observation_records(
            first_hour=-1400, ozone=ozone, temperature=[0.0] * 400
        ),
    )
    with corrupt_month_partition(job.series.path, 202401):
        process_batch(
            job,
            1,
            make_observation_records(
                first_id=500, ozone=[None, 90.0], temperature=[9.0, 9.0]
            ),
        )
        assert job.result().first().aqi == 90 + 30 + 2 + 1
        process_batch(
            job,
            2,
            make_observation_records(
                first_hour=1, first_id=600, ozone=[None], temperature=[1.0]
            ),
        )
        assert job.result().first().aqi == 30 + 30 + 0 + 1

    process_batch(
        job,
        3,
        make_observation_records(
            first_hour=-1371, first_id=700, temperature=[20.0] * 200
        ),
    )
    assert job.result().first().aqi == 29 + 29 + 0 + 0
    new_model_job = CurrentEstimates(
        store, [make_linear_model(0, ("ozone_change_3h",))]
    )
    process_batch(
        new_model_job,
        4,
        make_observation_records(first_hour=2, first_id=900, ozone=[None]),
    )
    assert new_model_job.result().first().aqi == 3


def test_correction_to_old_data_reads_only_its_station_bucket(spark, store):
    job = CurrentEstimates(store, [make_linear_model(0)])
    ozone = [5.0] + [None] * 199
    process_batch(
        job,
        0,
        make_observation_records(1, ozone=ozone)
        + make_observation_records(2, ozone=ozone),
    )
    [(other_bucket,)] = spark.sql(
        f"select pmod(hash(2L), {job.station_buckets})"
    ).collect()
    with corrupt_partition(job.series.path, f"station_bucket={other_bucket}"):
        process_batch(job, 1, make_observation_records(1, first_id=900, ozone=[8.0]))
    assert values(job.result(), "aqi", "station_id") == [8, 5]


def test_late_data_rewrites_only_rows_with_affected_window_frames(store):
    job = RollingFeatures(store)
    process_batch(
        job, 0, make_observation_records(first_hour=-1000, ozone=[1.0] * 1200)
    )
    late_records = make_observation_records(first_hour=-900, first_id=2000, ozone=[2.0])
    with corrupt_month_partition(job.series.path, 202402):
        process_batch(
            job,
            1,
            late_records
            + make_observation_records(first_hour=100, first_id=2001, ozone=[2.0]),
        )
    rewritten_hours = values(job.features.read_write("batch-1"), "datetime")
    assert rewritten_hours == [
        timestamp_at_hour(start + offset)
        for start in (-900, 100)
        for offset in range(25)
    ]


def test_features_are_not_rebalanced_before_write(store, monkeypatch):
    plans, original_save = {}, folders.save

    def spy_save(spark, writer, schema, path):
        plans[path.rpartition("/")[0]] = get_optimized_plan(writer._df)
        original_save(spark, writer, schema, path)

    monkeypatch.setattr(folders, "save", spy_save)
    job = RollingFeatures(store)
    process_batch(job, 0, make_observation_records(ozone=[1.0, 3.0]))
    assert values(job.result(), "ozone_roll_24h") == [1, 2]
    assert "Rebalance" not in plans[job.features.path].split("MapInArrow")[0]


def test_window_frames_deduplicate_reloaded_hours_and_ignore_stale_loads(store):
    job = RollingFeatures(store)
    process_batch(job, 0, make_observation_records(first_id=100, ozone=[1.0] * 30))
    process_batch(
        job, 1, make_observation_records(first_hour=10, first_id=200, ozone=[2.0] * 20)
    )
    process_batch(job, 2, make_observation_records(first_hour=29, ozone=[9.0, 5.0]))
    assert values(job.result(), "ozone_lag_24h")[-1] == 1
    assert values(job.result(), "ozone_change_1h")[-2:] == [0, 3]
