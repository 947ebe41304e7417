"""Timestamped CSV snapshots of a time series, for data exchange and as a raw stage fallback."""

from collections.abc import Iterator
from datetime import datetime
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from airshed import files
from airshed.errors import NoDataError
from airshed.sources import folders

_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class _SnapshotName(NamedTuple):
    """A parsed snapshot directory name. ``kind`` is ``full`` or ``partial``."""

    number: str
    name: str
    kind: str


class Snapshots:
    """A directory of snapshots named by timestamp. All snapshots are retained."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def names(self) -> list[str]:
        """Return the names of committed snapshots in ascending timestamp order."""
        return sorted({snapshot.name for snapshot in self._newest_first()})

    def write(
        self,
        df: DataFrame,
        taken_at: datetime,
        stand_in: bool = False,
        compressed: bool = False,
    ) -> str:
        """Write a CSV snapshot with a header and empty fields for nulls, and return its name.

        Args:
            stand_in: Mark the snapshot as partial, holding only the rows of a failed stage write.
            compressed: Write ``.csv.gz`` files, which are decompressed transparently on read.
        """
        next_number = (
            max((int(snapshot.number) for snapshot in self._begun()), default=0) + 1
        )
        kind = "partial" if stand_in else "full"
        snapshot = _SnapshotName(
            f"{next_number:09d}", f"{taken_at:%Y%m%d_%H%M%S}", kind
        )
        writer = df.write.format("csv").options(
            **_CSV_OPTIONS, **(_GZIP_OPTIONS if compressed else {})
        )
        folders.save(self.spark, writer, df.schema, self._folder(snapshot))
        return snapshot.name

    def stand_ins(self) -> dict[int, DataFrame]:
        """Read partial snapshots written since the last full one, keyed by number, oldest first."""
        partials = list(takewhile(lambda s: s.kind == "partial", self._newest_first()))
        return {
            int(snapshot.number): self._read(snapshot)
            for snapshot in reversed(partials)
        }

    def last_full(self) -> DataFrame | None:
        """Read the most recently written full snapshot, or return None if there is none."""
        full_snapshots = (
            snapshot for snapshot in self._newest_first() if snapshot.kind == "full"
        )
        return next(map(self._read, full_snapshots), None)

    def read(self, name: str | None = None) -> DataFrame:
        """Read a snapshot using its stored schema, defaulting to the latest.

        Raises:
            NoDataError: If the snapshot does not exist.
        """
        if not (matches := [s for s in self._newest_first() if name in (None, s.name)]):
            raise NoDataError(f"no such snapshot in {self.path}")
        return self._read(max(matches, key=lambda snapshot: snapshot.name))

    def _folder(self, snapshot: _SnapshotName) -> str:
        return f"{self.path}/{'-'.join(snapshot)}"

    def _begun(self) -> list[_SnapshotName]:
        entries = (name.split("-") for name in files.list_names(self.spark, self.path))
        return [
            _SnapshotName(*parts)
            for parts in entries
            if len(parts) == 3 and parts[0].isdigit()
        ]

    def _newest_first(self) -> Iterator[_SnapshotName]:
        for snapshot in reversed(self._begun()):
            if folders.has_success_marker(self.spark, self._folder(snapshot)):
                yield snapshot

    def _read(self, snapshot: _SnapshotName) -> DataFrame:
        reader = self.spark.read.schema(
            folders.read_schema(self.spark, self._folder(snapshot))
        )
        return reader.options(mode="failfast", **_CSV_OPTIONS).csv(
            self._folder(snapshot)
        )
