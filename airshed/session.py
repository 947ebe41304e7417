"""Spark session setup, shared scratch storage, and package distribution to executors."""

import gc
import io
import pickle
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed import files
from airshed.errors import AirshedError

# Spark tuning defaults for this library. None of them affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which wide projections can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Shuffle files from completed jobs are only cleaned up when the driver runs garbage collection.
    "spark.cleaner.periodicGC.interval": "2min",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_SHARED_BYTES = 512 << 20

_ship_lock = threading.Lock()
_shipped_contexts = weakref.WeakSet()


def build_session(name: str = "airshed") -> SparkSession:
    """Get or create the CLI session. Master, memory and partitions come from spark-submit."""
    return SparkSession.builder.appName(name).config(map=SETTINGS).getOrCreate()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise AirshedError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="airshed-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory, if unset, so long-running MLlib fits can truncate lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_folder(spark, "checkpoints"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    Unlike a cache, the copy survives executor loss, supports column pruning, and gives the
    planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, leaving no files behind."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up shuffle files from completed jobs."""
    gc.collect()
    spark._jvm.System.gc()


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model to the executors.

    Raises:
        AirshedError: If the model is too large for each Python worker to hold a copy.
    """
    buffers = []
    size = len(pickle.dumps(value, 5, buffer_callback=buffers.append))
    if (
        size := size + sum(buffer.raw().nbytes for buffer in buffers)
    ) > MAX_SHARED_BYTES:
        raise AirshedError(
            f"a model of {size:,} bytes is too large to send to every task"
        )
    return spark.sparkContext.broadcast(value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as one row per feature or model."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        package = Path(__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        path = scratch_folder(spark, package.name) + ".zip"
        files.create(spark, path, zip_buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(sc)
