"""Merge-on-read Parquet tables that store upserts as append-only batches."""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, unix_date, year
from pyspark.sql.types import StructType

from airshed import files
from airshed.errors import SchemaError, NoDataError
from airshed.operators.joins import join_lookup
from airshed.operators.ranking import keep_last
from airshed.schema import STATION, TIME
from airshed.session import materialize
from airshed.sources import folders

_BATCH = "batch"
_PERIOD = "period"
_BUCKET = "station_bucket"
_BATCH_ID_DIGITS = 9
# A cell is a (day, station hash bucket) pair. Days are taken modulo _CELL_DAYS to cap cardinality.
_CELL = "_cell"
_CELL_DAYS = 1024
_CELL_BUCKETS = 512
_MAX_PUSHED_STATIONS = 1000
# Snappy, Spark's default, has no entropy coding and barely compresses double columns.
_CODEC = "zstd"


def month_number(time_col: str) -> Column:
    """Return the month of a timestamp column as a ``yyyyMM`` integer, such as 202403."""
    return year(time_col) * 100 + F.month(time_col)


class KeyedTable:
    """A plain Parquet table, partitioned by batch and deduplicated by key on read.

    Each batch is a directory such as ``batch=000000012.upsert.hourly-20240304_122000``, named by
    its ID, write mode and label. The label is an idempotency key, so reruns and replays are no-ops.
    Reads start at the latest non-upsert batch. Concurrent writers are not supported.

    Args:
        key: Primary key columns. If empty, the table is an append-only log that keeps all rows.
        version: Columns whose highest values take precedence, regardless of write order. On a tie,
            or if empty, the later batch takes precedence.
        monthly: Also partition by the month of ``datetime``, which must be part of the key. Months
            present in only one batch are then read without a shuffle.
        station_buckets: Also partition by station hash bucket, for :meth:`read_stations`.
        varied: High-cardinality columns to write without dictionary encoding.
        gathered: Rebalance by the partition columns before writing to avoid small files. For wide
            rows from well-sized tasks, it is cheaper to skip this shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        version: Sequence[str] = (),
        monthly: bool = False,
        station_buckets: int = 0,
        varied: Collection[str] = (),
        gathered: bool = True,
    ):
        self.spark, self.path = spark, path
        self.key = key
        self.version = version
        self.monthly = monthly
        self.gathered = gathered
        self._options = {
            f"parquet.enable.dictionary#{name}": "false" for name in varied
        }
        self._partitions = {_PERIOD: month_number(TIME)} if monthly else {}
        if station_buckets:
            self._partitions[_BUCKET] = pmod(F.hash(STATION), lit(station_buckets))
        # Committed batches are immutable, so their directory listings are safe to cache.
        self._scan, self._months = lru_cache(4)(self._scan), lru_cache(4096)(
            self._months
        )

    @property
    def schema(self) -> StructType | None:
        """The table schema, or None before the first write."""
        latest_batch = next(self._batches(), None)
        return latest_batch and folders.read_schema(
            self.spark, self._folder(latest_batch)
        )

    def has_write(self, label: str) -> bool:
        return self._batch_of(label) is not None

    def label_before(self, label: str) -> str:
        """Return the label, if any, of the last write that changed data before the given one."""
        return _label(next(self._batches(self._batch_of(label)), ""))

    def is_empty(self) -> bool:
        """Check whether the table is missing or empty. Monthly tables only list directories."""
        active_batches = self._live()
        if self.monthly:
            return not any(map(self._months, active_batches))
        return not active_batches or self._scan(active_batches).isEmpty()

    def read(self) -> DataFrame:
        """Read the current rows.

        A monthly table scans its keys first and shuffles only the cells where batches overlap,
        so upserting one hour does not cause a shuffle of the entire month.

        Raises:
            NoDataError: If the table has never been written to.
        """
        return self._winners(self._live(), pick=_deduplicate_overlapping_batches)

    def read_if_any(self) -> DataFrame | None:
        """Read the current rows, or return None if the table is missing or empty."""
        return None if self.is_empty() else self.read()

    def read_since(self, start_date: date) -> DataFrame:
        """Read the current rows from ``start_date`` onward, pruning earlier month partitions."""
        start_month = start_date.year * 100 + start_date.month
        df = self._winners(self._live(), lambda period: period >= start_month)
        return df.filter(col(TIME) >= lit(start_date).cast("timestamp_ntz"))

    def read_months(self, months: Collection[int]) -> DataFrame:
        """Read the current rows for the given months, pruning all other partitions."""
        return self._winners(self._live(), lambda period: period in months)

    def read_stations(self, stations: DataFrame) -> DataFrame:
        """Read the given stations without deduplicating, for callers that shuffle anyway.

        Only the matching buckets are read. A short list of station IDs is also pushed down to the
        scan, enabling data skipping in the sorted files. A longer list is materialized before the
        join: otherwise Spark would estimate its size from its source table and shuffle the rows
        of all stations.
        """
        df = self._scan(self._live())
        if _BUCKET in self._partitions:
            buckets = stations.select(self._partitions[_BUCKET]).distinct().collect()
            df = df.filter(col(_BUCKET).isin([bucket for (bucket,) in buckets]))
        df = df.drop(_BATCH, *self._partitions)
        ids = [
            station
            for (station,) in stations.select(STATION).take(_MAX_PUSHED_STATIONS + 1)
        ]
        if len(ids) > _MAX_PUSHED_STATIONS:
            return join_lookup(
                df, materialize(stations.select(STATION)), [STATION], "left_semi"
            )
        return df.filter(col(STATION).isin(ids))

    def read_before(
        self, label: str, months: Collection[int] | None = None
    ) -> DataFrame | None:
        """Read the table as of just before a labelled write, or return None if it is the first.

        If the label has not been written yet, this reads the current state.
        """
        if not (prior_batches := self._live(self._batch_of(label))):
            return None
        return self._winners(
            prior_batches, lambda period: months is None or period in months
        )

    def read_all_before(self, label: str, months: Collection[int]) -> DataFrame | None:
        """Like :meth:`read_before`, but keep superseded rows, for callers that shuffle anyway."""
        if not (prior_batches := self._live(self._batch_of(label))):
            return None
        return self._winners(
            prior_batches, lambda period: period in months, lambda rows, *_: rows
        )

    def read_write(self, label: str) -> DataFrame:
        """Read the rows of the batch with the given label."""
        return self._winners((self._batch_of(label),))

    def months_of(self, label: str) -> list[int]:
        """Return the months affected by a labelled write, in :func:`month_number` format."""
        return self._months(self._batch_of(label))

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert rows, which must be unique by key."""
        if not self.has_write(label):
            self._write(rows, "upsert", label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table's contents with the given rows."""
        if not self.has_write(label):
            self._write(rows, "replace", label)

    def compact(self) -> None:
        """Compact the table into a single batch so that reads need no shuffle."""
        if len(active_batches := self._live()) > 1:
            self._write(
                self._winners(active_batches), "compact", _label(active_batches[0])
            )

    def _write(self, rows: DataFrame, mode: str, label: str) -> None:
        if not all(char.isalnum() or char in "-_" for char in label):
            raise ValueError(
                f"a label may hold only letters, digits, - and _, not {label!r}"
            )
        if conflicts := {_BATCH, *self._partitions}.intersection(rows.columns):
            raise SchemaError(
                f"{self.path} is partitioned by columns named {sorted(conflicts)}"
            )
        writer = rows.write
        if partition_cols := list(self._partitions):
            df = rows.withColumns(self._partitions)
            df = df.hint("rebalance", *partition_cols) if self.gathered else df
            writer = df.sortWithinPartitions(
                *partition_cols, *self.key
            ).write.partitionBy(*partition_cols)
        batch_id = int(max(self._names(), default="0")[:_BATCH_ID_DIGITS]) + 1
        folder = self._folder(
            f"{batch_id:0{_BATCH_ID_DIGITS}d}.{mode}.{label}".rstrip(".")
        )
        writer = writer.format("parquet").options(compression=_CODEC, **self._options)
        folders.save(self.spark, writer, rows.schema, folder)

    def _folder(self, batch: str) -> str:
        return f"{self.path}/{_BATCH}={batch}"

    def _names(self) -> list[str]:
        return _list_partition_values(self.spark, self.path, _BATCH)

    def _is_finished(self, batch: str) -> bool:
        return folders.has_success_marker(self.spark, self._folder(batch))

    def _batch_of(self, label: str) -> str | None:
        matches = (batch for batch in self._names() if label and _label(batch) == label)
        return next(filter(self._is_finished, matches), None)

    def _batches(self, before: str | None = None) -> Iterator[str]:
        """Iterate over committed batches, newest first."""
        candidates = (
            batch for batch in reversed(self._names()) if not before or batch < before
        )
        return filter(self._is_finished, candidates)

    def _live(self, before: str | None = None) -> tuple[str, ...]:
        active_batches = []
        for batch in self._batches(before):
            active_batches.append(batch)
            if batch.split(".")[1] != "upsert":
                break
        return tuple(active_batches)

    def _months(self, batch: str) -> list[int]:
        return list(
            map(int, _list_partition_values(self.spark, self._folder(batch), _PERIOD))
        )

    def _scan(self, batches: tuple[str, ...]) -> DataFrame:
        paths = list(map(self._folder, batches))
        schema = folders.read_schema(self.spark, paths[0]).add(_BATCH, "string")
        for name in self._partitions:
            schema.add(name, "integer")
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.withColumn(
            _BATCH, col(_BATCH).substr(1, _BATCH_ID_DIGITS).cast("int")
        )

    def _winners(
        self,
        batches: tuple[str, ...],
        month_filter: Callable[[int], bool] = lambda period: True,
        pick: Callable[
            [DataFrame, Sequence[str], Sequence[str]], DataFrame
        ] = keep_last,
    ) -> DataFrame:
        if not batches:
            raise NoDataError(f"nothing is stored in {self.path}")
        df = self._scan(batches)
        order = [*self.version, _BATCH]
        if self.monthly:
            batch_counts = Counter(
                month for batch in batches for month in self._months(batch)
            )
            months = sorted(filter(month_filter, batch_counts))
            current_df = df.filter(
                col(_PERIOD).isin([m for m in months if batch_counts[m] == 1])
            )
            if overlapping_months := [
                month for month in months if batch_counts[month] > 1
            ]:
                overlap_df = df.filter(col(_PERIOD).isin(overlapping_months))
                current_df = current_df.unionByName(pick(overlap_df, self.key, order))
        else:
            current_df = (
                keep_last(df, self.key, order) if self.key and len(batches) > 1 else df
            )
        return current_df.drop(_BATCH, *self._partitions)


def _deduplicate_overlapping_batches(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply :func:`keep_last`, shuffling only cells where a station-day spans multiple batches."""
    station_cols = [name for name in key if name != TIME]
    day = unix_date(col(TIME).cast("date"))
    bucket = pmod(F.hash(*station_cols, day), lit(_CELL_BUCKETS))
    df = rows.withColumn(_CELL, pmod(day, lit(_CELL_DAYS)) * _CELL_BUCKETS + bucket)
    daily_df = df.groupBy(*station_cols, _CELL).agg(
        (F.min(_BATCH) < F.max(_BATCH)).alias("_shared")
    )
    overlap_cells = broadcast(daily_df.filter("_shared").select(_CELL).distinct())
    unique_df, overlap_df = (
        df.join(overlap_cells, _CELL, how) for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(keep_last(overlap_df, key, order)).drop(_CELL)


def _label(batch: str) -> str:
    return "".join(batch.split(".")[2:])


def _list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    entries = (name.partition("=") for name in files.list_names(spark, folder))
    return [value for name, _, value in entries if name == column]
