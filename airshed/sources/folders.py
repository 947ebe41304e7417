"""Write-once output directories, considered committed only if they have a ``_SUCCESS`` marker."""

import json

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from airshed import files

# Write the ``_SUCCESS`` marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def save(
    spark: SparkSession, writer: DataFrameWriter, schema: StructType, path: str
) -> None:
    """Write a new directory with a schema file, since CSV and empty writes do not store one."""
    files.create(spark, f"{path}/_schema.json", schema.toNullable().json().encode())
    writer.options(**SUCCESS_MARKER_OPTIONS).save(path, mode="append")


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SUCCESS")


def read_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/_schema.json"))
    )
