"""Stages: named, versioned tables keyed by station and hour."""

import logging
from collections.abc import Collection
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.cleaning import SchemaDiff, conform_to_schema
from airshed.operators.histories import Histories
from airshed.schema import KEY, quote_identifier
from airshed.sources.keyed_table import KeyedTable

logger = logging.getLogger(__name__)


class Stage:
    """A versioned table. Changing the columns creates a new version; old versions stay readable.

    Args:
        monthly: Partition by month. Use this for stages that are upserted or filtered by date.
            Stages that are always overwritten and read in full can skip the extra shuffle.
        varied: High-cardinality columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        monthly: bool = True,
        varied: Collection[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.monthly = monthly
        self.varied = varied
        self._tables: dict[int, KeyedTable] = {}

    def versions(self) -> list[int]:
        return list(
            takewhile(lambda version: self.table(version).schema is not None, count(1))
        )

    def table(self, version: int | None = None) -> KeyedTable:
        """Return the table for a version, defaulting to the latest."""
        version = version or max(self.versions(), default=1)
        if version not in self._tables:
            self._tables[version] = KeyedTable(
                self.spark,
                f"{self.path}/v{version}",
                KEY,
                monthly=self.monthly,
                varied=self.varied,
            )
        return self._tables[version]

    def read(
        self, version: int | None = None, with_id: bool = False
    ) -> DataFrame | None:
        """Read a version, or return None if it is missing or empty.

        ``id`` numbers each station's rows in time order. It is computed on read because a
        late-arriving row would shift every stored ID after it.
        """
        df = self.table(version).read_if_any()
        return add_row_ids(df) if with_id and df is not None else df

    def save(self, df: DataFrame, label: str = "") -> SchemaDiff:
        """Upsert rows that are unique by station and hour, and return the schema diff."""
        table, df, schema_diff = self._place(df)
        table.upsert(df, label)
        return schema_diff

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Overwrite the stage with ``df`` and return the stored rows."""
        table, df, _ = self._place(df)
        table.replace(df)
        return table.read()

    def start_afresh(self) -> None:
        """Create a new, empty version, leaving earlier versions unchanged."""
        if versions := self.versions():
            self.table(versions[-1] + 1).replace(self.table().read().limit(0))

    def _place(self, df: DataFrame) -> tuple[KeyedTable, DataFrame, SchemaDiff]:
        """Return the target table, ``df`` conformed to its schema, and the schema diff."""
        latest_table = self.table()
        schema = latest_table.schema
        if schema is None:
            return latest_table, df, SchemaDiff()
        schema_diff = SchemaDiff.between(schema.names, df.columns)
        if not schema_diff:
            return latest_table, conform_to_schema(df, schema), schema_diff
        logger.warning("%s starts a new version: %s", self.path, schema_diff)
        return self.table(self.versions()[-1] + 1), df, schema_diff


def add_row_ids(series_df: DataFrame) -> DataFrame:
    """Add ``id``, a zero-based row number within each station, after the key columns."""
    value_cols = [
        quote_identifier(name) for name in series_df.columns if name not in KEY
    ]
    return Histories.of(series_df).with_position("id").select("id", *value_cols).rows()
