"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airshed.sources.keyed_table import KeyedTable
from airshed.sources.store import Store

# Compaction interval, in batches, for tables that are not partitioned by month.
COMPACT_EVERY = 64

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into a store's tables.

    Corrections can arrive arbitrarily late, so there is no watermark and state is persisted in
    those tables. Every write is labelled with its batch. A batch replayed after a restart skips
    the writes it already completed, so each write takes effect exactly once.

    Attributes:
        name: The job name, used in the checkpoint path and write labels.
        inputs: The tables that :meth:`start` takes as streams, in order.
    """

    name: str
    inputs: tuple[str, ...] = ("observations",)
    output_mode = "append"

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the single stream whose micro-batches are passed to :meth:`update`."""

    @abstractmethod
    def update(self, batch: DataFrame, label: str) -> None:
        """Merge a micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, at an interval such as ``5 minutes`` or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/checkpoints/{self.name}")
            .foreachBatch(self._take)
            .trigger(**trigger)
            .start()
        )

    def tables(self) -> list[KeyedTable]:
        """Return the job's ``KeyedTable`` attributes."""
        return [value for value in vars(self).values() if isinstance(value, KeyedTable)]

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self.update(batch, f"{self.name}-{batch_id}")
        for table in self.tables():
            if (batch_id + 1) % COMPACT_EVERY == 0 and not table.monthly:
                table.compact()


class StatefulJob(StreamJob):
    """A streaming job with one small row per key in Spark's state store and one output table.

    Args:
        state_partitions: Number of state store partitions, fixed at the first start. Each partition
            writes files in every batch, so the session's shuffle partition count may be far too
            high.
    """

    table_name: str
    key: tuple[str, ...] = ()

    def __init__(self, store: Store, state_partitions: int | None = None):
        super().__init__(store)
        self.table = store.table(self.table_name, self.key)
        self.state_partitions = state_partitions

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        conf = self.store.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, self.state_partitions or original_partitions)
        try:
            return super().start(*streams, every=every)
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def update(self, batch: DataFrame, label: str) -> None:
        if self.table.has_write(label):
            # A replayed batch must still be computed, or the state store would miss its version.
            batch.write.format("noop").mode("append").save()
        self.table.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.table.read()
