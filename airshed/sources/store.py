"""Access to all data stored under a deployment's root directory."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from airshed.errors import SchemaError, NoDataError
from airshed.operators.cleaning import SchemaDiff
from airshed.operators.features import VARIED_FEATURES
from airshed.operators.feeds import combine_feeds, summarize_responses
from airshed.operators.merging import fetched_to_raw, deduplicate_fetched, stored_to_raw
from airshed.schema import KEY, PROVENANCE, TIME
from airshed.session import cached
from airshed.sources.keyed_table import KeyedTable, month_number
from airshed.sources.payloads import FETCH_KEY, split_feeds
from airshed.sources.registry import ModelRegistry
from airshed.sources.snapshots import Snapshots
from airshed.sources.stages import Stage

logger = logging.getLogger(__name__)


class Store:
    """The stages, snapshots, models, result tables and run records under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = self.stage("raw")
        self.engineered = self.stage("engineered", monthly=False)
        self.selected = self.stage("selected", monthly=False)
        self.snapshots = Snapshots(spark, f"{root}/snapshots")
        self.models = ModelRegistry(spark, f"{root}/models")
        self.rejected_payloads = KeyedTable(
            spark, f"{root}/quarantine/payloads", ["feed", "fetch_id"]
        )
        self.rejected_lines = KeyedTable(spark, f"{root}/quarantine/lines", ["line_id"])
        self.rejected_files = KeyedTable(spark, f"{root}/quarantine/files", ["path"])
        self.landed_files = self.table("landed_files", ["feed", *FETCH_KEY])
        self.runs = f"{root}/runs"

    def stage(self, name: str, monthly: bool = True) -> Stage:
        return Stage(self.spark, f"{self.root}/stages/{name}", monthly, VARIED_FEATURES)

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        version: Sequence[str] = (),
        **partitioning: int,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/tables/{name}", key, version, **partitioning
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table with ``df`` and return the stored rows."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def save_raw(self, df: DataFrame, as_of: datetime) -> bool:
        """Upsert into the raw stage. On failure, write a fallback snapshot and return False."""
        try:
            self._merge_stand_ins()
            self.raw.save(df)
        except (PySparkException, Py4JJavaError, OSError):
            logger.exception(
                "the raw stage cannot be written; keeping a CSV snapshot instead"
            )
            self.snapshots.write(df, as_of, stand_in=True)
            return False
        return True

    def merge_raw(
        self, df: DataFrame, label: str, keep_stored_if: str | None = None
    ) -> None:
        """Upsert into the raw stage. The write is idempotent per label.

        Args:
            keep_stored_if: A SQL condition on ``stored`` and ``incoming`` under which the stored
                row is kept. Each job supplies its own; by default, incoming rows take precedence.

        Raises:
            SchemaError: If the columns differ, since a new version would lack the existing history.
        """
        table = self.raw.table()
        if has_rows := not table.is_empty():
            if schema_diff := SchemaDiff.between(table.schema.names, df.columns):
                raise SchemaError(
                    f"incoming rows do not fit the raw stage: {schema_diff}"
                )
        if not has_rows or not keep_stored_if or table.has_write(label):
            self.raw.save(df, label)
            return
        with cached(df):
            months = [
                month for (month,) in df.select(month_number(TIME)).distinct().collect()
            ]
            key_condition = " and ".join(
                f"stored.{name} = incoming.{name}" for name in KEY
            )
            is_superseded = expr(f"{key_condition} and ({keep_stored_if})")
            stored_df = table.read_months(months).alias("stored")
            self.raw.save(
                df.alias("incoming").join(stored_df, is_superseded, "left_anti"), label
            )

    def merge_answers(self, parsed_df: DataFrame, label: str = "") -> None:
        """Upsert paired responses, keeping the highest ``fetch_id`` regardless of arrival order."""
        raw_df = fetched_to_raw(
            deduplicate_fetched(combine_feeds(*split_feeds(parsed_df)))
        )
        self.merge_raw(raw_df, label, "stored.fetch_id > incoming.fetch_id")

    def record_files(self, parsed_df: DataFrame, label: str = "") -> None:
        """Record landed file summaries and quarantine invalid files with path, body and reason."""
        invalid_df = parsed_df.filter("verdict <> 'ok'").selectExpr(
            "path", "verdict as reason", "body"
        )
        self.rejected_files.upsert(invalid_df, label)
        self.landed_files.upsert(summarize_responses(parsed_df), label)

    def restore_raw(self) -> None:
        """Restore a missing or empty raw stage from its snapshot, then merge fallback snapshots."""
        if (
            self.raw.table().is_empty()
            and (snapshot_df := self.snapshots.last_full()) is not None
        ):
            self.raw.save(stored_to_raw(snapshot_df, "snapshot"))
        self._merge_stand_ins()

    def load_series(self) -> DataFrame:
        """Read the key and measures from the raw stage, or from the latest snapshot if it is empty.

        Raises:
            NoDataError: If neither has rows.
        """
        df = self.raw.read()
        if df is None:
            if not self.snapshots.names() or self.snapshots.read().isEmpty():
                raise NoDataError(
                    f"neither the raw stage nor a snapshot in {self.root} has rows"
                )
            df = self.snapshots.read()
        return df.drop(*PROVENANCE)

    def recent_series(self, as_of: datetime, days: int) -> DataFrame:
        """Read the raw key and measures since ``days`` before ``as_of``, pruning older months."""
        return (
            self.raw.table()
            .read_since(as_of.date() - timedelta(days=days))
            .drop(*PROVENANCE)
        )

    def feature_list(self) -> list[str]:
        """Return the feature names of the selected stage, in order."""
        ranking_df = (
            self.table("selected_features").read().select("feature_position", "feature")
        )
        return [feature for _, feature in sorted(ranking_df.collect())]

    def _merge_stand_ins(self) -> None:
        for snapshot_id, snapshot_df in self.snapshots.stand_ins().items():
            self.merge_raw(snapshot_df, f"stand-in-{snapshot_id}")
