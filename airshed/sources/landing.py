"""Batch and streaming readers for the landing zone, which has one JSON file per provider response.

Responses are stored as ``<feed>/<station_id>/<fetch_id>.json`` at any depth under the root. Files
must appear atomically: write to a name starting with ``.`` or ``_``, then rename.

Files are read as whole text and then parsed against each feed's schema. Spark's JSON source would
accept trailing content after the first value and could not report why a response is invalid.

By default, Spark uses one listing task per station directory and reads about thirty files per task.
This module limits both to a few tasks per core. The listing limit is a session config, which is
set only if the caller has not already set it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace, when

from airshed import files
from airshed.schema import STATION
from airshed.sources.payloads import AIR, WEATHER, validate_payloads

MISNAMED = "misnamed"

_ID_PATTERN = r"(0|-?[1-9]\d*)"
_PAYLOAD_PATH_PATTERN = (
    rf"/({WEATHER.name}|{AIR.name})/{_ID_PATTERN}/{_ID_PATTERN}\.json\z"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TASKS_PER_CORE = 2


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as a payload row with its ``path``. ``feed`` is null for misnamed files."""
    files_df = _scan(spark, folder)
    text_df = files_df.select(
        _normalize_path(), col("content").cast("string").alias("value")
    )
    return _to_payloads(
        text_df.coalesce(_target_parallelism(spark)).union(
            _find_skipped_files(files_df)
        )
    )


def stream_landed(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream non-empty files as payload rows, with at most ``max_files`` per micro-batch."""
    _limit_listing_tasks(spark)
    reader = spark.readStream.options(
        **{"maxFilesPerTrigger": max_files} if max_files else {}
    )
    text_df = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    return _to_payloads(
        text_df.select(_normalize_path(), "value").coalesce(_target_parallelism(spark))
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-byte files, which Spark lists but emits no rows for. No files are opened."""
    return _to_payloads(_find_skipped_files(_scan(spark, folder)))


def parse_files(landed_df: DataFrame) -> DataFrame:
    """Return each file's ``verdict``, with its ``readings`` if valid or its raw ``body`` if not."""
    feed_col = col("feed")
    feed_dfs = [
        validate_payloads(landed_df.filter(feed_col == feed.name), feed, ["path"])
        for feed in (WEATHER, AIR)
    ]
    misnamed_df = landed_df.filter(feed_col.isNull()).select(
        "path", "body", lit(MISNAMED).alias("verdict")
    )
    return reduce(DataFrame.union, feed_dfs).unionByName(
        misnamed_df, allowMissingColumns=True
    )


def _target_parallelism(spark: SparkSession) -> int:
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def _limit_listing_tasks(spark: SparkSession) -> None:
    """Cap listing parallelism if unset. The config stays set, as streams re-list on every batch."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, _target_parallelism(spark))


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    _limit_listing_tasks(spark)
    return spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)


def _find_skipped_files(files_df: DataFrame) -> DataFrame:
    listed_df = files.list_input_files(files_df).select(
        _normalize_path("path"), lit("").alias("value")
    )
    scanned_df = files_df.select(_normalize_path()).coalesce(
        _target_parallelism(files_df.sparkSession)
    )
    return listed_df.join(scanned_df, "path", "left_anti")


def _normalize_path(column: str = "_metadata.file_path") -> Column:
    """Normalize URIs without a host, which listings and scans format differently."""
    return replace(column, lit(":///"), lit(":/")).alias("path")


def _to_payloads(text_df: DataFrame) -> DataFrame:
    """Convert file contents to payload rows, extracting the feed and IDs from the path.

    Only successful responses are landed and later ones correct earlier ones, so every row is
    marked as an incremental fetch with HTTP status 200.
    """
    feed, *ids = (
        regexp_extract("path", _PAYLOAD_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    station_id, fetch_id = (raw_id.try_cast("bigint") for raw_id in ids)
    return text_df.select(
        when(station_id.isNotNull() & fetch_id.isNotNull(), feed).alias("feed"),
        fetch_id.alias("fetch_id"),
        station_id.alias(STATION),
        lit("incremental").alias("fetch_kind"),
        lit(200).alias("http_status"),
        "path",
        col("value").alias("body"),
    )
