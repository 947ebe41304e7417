"""Rebuild a streaming job's tables by replaying stored input in arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from airshed.session import scratch_folder
from airshed.sources.tables import read_stream, read_table, table_path
from airshed.streaming.job import StreamJob

# The column that defines arrival order for each table.
ARRIVAL_ORDER_COLUMNS = {
    "observations": "row_id",
    "weather_payloads": "landed_at",
    "air_payloads": "landed_at",
    "outlooks": "issued_at",
}


def replay(job: StreamJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Replay all rows of a job's input tables in batches and return the job's result.

    The stream stops after each batch and restarts from its checkpoint for the next, as it does
    when a scheduler runs it.
    """
    spark = job.store.spark
    landing_dir = scratch_folder(spark, "landing")
    batches = {
        name: _split_by_arrival(
            read_table(spark, data_dir, name), ARRIVAL_ORDER_COLUMNS[name], num_batches
        )
        for name in job.inputs
    }
    for batch_index in range(num_batches):
        for name in job.inputs:
            batches[name][batch_index].write.mode("append").parquet(
                table_path(landing_dir, name)
            )
        streams = [read_stream(spark, landing_dir, name) for name in job.inputs]
        job.start(*streams).awaitTermination()
    return job.result()


def _split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches of roughly equal size, with each row in exactly one."""
    if num_batches == 1:
        return [df]
    quantiles = percentile_approx(
        arrival_col, [i / num_batches for i in range(1, num_batches)], 100
    )
    cutoffs = df.agg(quantiles.cast("array<string>")).first()[0] or [None] * (
        num_batches - 1
    )
    data_type = df.schema[arrival_col].dataType
    arrived_by = [col(arrival_col) <= lit(cutoff).cast(data_type) for cutoff in cutoffs]
    bounds = pairwise([lit(False), *arrived_by, lit(True)])
    return [df.filter(by_end & ~by_start) for by_start, by_end in bounds]
