"""Model persistence: model table serialization and a versioned model registry."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, expr

from airshed import files
from airshed.errors import NoModelError
from airshed.ml.pickled import ensure_writable
from airshed.models.forest import Forest
from airshed.models.model import FAMILIES, DenseLayers, Model, Regressor
from airshed.models.quartiles import Quartiles
from airshed.models.scaler import Scaler
from airshed.operators.ranking import keep_last, add_row_number
from airshed.schema import LABEL
from airshed.session import create_small_df
from airshed.sources import folders

_METRICS = (
    "train_r2",
    "test_r2",
    "test_rmse",
    "test_mae",
    "is_healthy",
    "epochs_trained",
)
_MODEL_SCHEMA = """
    model_type string, model_name string, feature_columns array<string>, fill_values array<double>,
    feature_means array<double>, feature_scales array<double>,
    layers array<struct<weights array<array<double>>, bias array<double>>>,
    target_mean double, target_scale double, train_r2 double, test_r2 double, test_rmse double,
    test_mae double, is_healthy boolean, epochs_trained int, label string, registry_version int,
    source_version bigint, saved_at timestamp_ntz"""
_TREE_ARRAYS = ("feature", "value", "step")
_TREE_SCHEMA = (
    "tree bigint, feature array<smallint>, value array<double>, step array<int>"
)

# Forward pass with all scaled inputs set to 1. They are positive, so ReLU can safely be applied to
# the input of every layer, including the first.
_PROBE_PREDICTION_SQL = """
    aggregate(layers, array_repeat(1d, size(feature_columns)), (inputs, layer) ->
        zip_with(layer.weights, layer.bias, (weights, bias) -> aggregate(
            zip_with(weights, inputs, (weight, input) -> weight * greatest(input, 0d)),
            bias, (total, term) -> total + term))
    )[0] * target_scale + target_mean"""


def load_latest_models(models_df: DataFrame) -> list[Model]:
    """Load the latest version of each model family from a model table."""
    supported_df = models_df.filter(col("model_type").isin(*FAMILIES))
    latest_df = keep_last(supported_df, ["model_type"], ["model_version"])
    return [_from_row(row, row.model_version) for row in latest_df.collect()]


def iter_model_pages(
    models_df: DataFrame, page_size: int = 32
) -> Iterator[list[Model]]:
    """Yield all models in a model table in version order, at most ``page_size`` at a time."""
    remaining_df = models_df
    while rows := remaining_df.orderBy("model_version").take(page_size):
        yield [_from_row(row, row.model_version) for row in rows]
        if len(rows) < page_size:
            return
        remaining_df = models_df.filter(col("model_version") > rows[-1].model_version)


def get_used_features(models_df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the subset of ``columns`` used as features by any model in a model table."""
    features_df = models_df.select(explode("feature_columns").alias("name"))
    return {
        row.name
        for row in features_df.filter(col("name").isin(columns)).distinct().collect()
    }


def describe_models(published_df: DataFrame) -> DataFrame:
    """Summarize each published model with its size and a probe prediction.

    The probe sets every feature to one standard deviation above its mean.
    """
    layer_sizes_sql = (
        "transform(layers, layer -> size(flatten(layer.weights)) + size(layer.bias))"
    )
    return published_df.selectExpr(
        "model_type",
        "registry_version",
        "source_version",
        "model_name",
        "test_r2",
        "size(feature_columns) as feature_count",
        f"aggregate({layer_sizes_sql}, 0L, (total, part) -> total + part) as parameter_count",
        f"if(size(layers) > 0, {_PROBE_PREDICTION_SQL}, null) as probe_aqi",
        "is_latest",
    )


class ModelRegistry:
    """A registry of immutable, atomically published model versions, numbered per family.

    A version is a directory containing the model's row, a forest's ``trees`` or a bundle's
    ``pipeline`` in MLlib's native format, and optional ``quartiles``. Models for a label other
    than AQI are stored separately and are loaded only when that label is specified.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self, family: str, label: str = LABEL) -> list[int]:
        return list(range(1, max(self._uploads(family, label), default=0) + 1))

    def publish(self, model: Model) -> int:
        """Publish a model with its label, scaler, features and metrics, and return its version."""
        version = len(self.versions(model.family, model.label)) + 1
        folder = self._new_upload(model.family, model.label, version)
        if isinstance(model.regressor, Forest):
            trees_df = self.spark.createDataFrame(_forest_to_arrow(model.regressor))
            trees_df.write.parquet(f"{folder}/trees")
        elif isinstance(model.regressor, PipelineModel):
            ensure_writable(model.regressor).save(f"{folder}/pipeline")
        if model.quartiles:
            model.quartiles.to_table().write.parquet(f"{folder}/quartiles")
        row = (*_to_row(model), model.label, version, model.version, datetime.now())
        _commit_upload(create_small_df(self.spark, [row], _MODEL_SCHEMA), folder)
        return version

    def publish_table(self, models_df: DataFrame) -> dict[str, int]:
        """Publish a model table's rows as new versions, oldest first, and return counts by family.

        Each family takes a single write, and no models are collected to the driver.
        """
        counts = dict(sorted(models_df.groupBy("model_type").count().collect()))
        ranked_df = add_row_number(
            models_df, ["model_type"], ["model_version"], "registry_version"
        )
        for family, count in counts.items():
            latest_version = len(self.versions(family))
            family_df = (
                ranked_df.filter(col("model_type") == family)
                .withColumn(
                    "registry_version",
                    expr(f"int(registry_version + {latest_version + 1})"),
                )
                .withColumnRenamed("model_version", "source_version")
            )
            _commit_upload(
                family_df, self._new_upload(family, LABEL, latest_version + count)
            )
        return counts

    def table(self, families: Iterable[str] = FAMILIES) -> DataFrame:
        """Return all versions of the given families; ``is_latest`` flags each default version."""
        dfs = [create_small_df(self.spark, [], f"{_MODEL_SCHEMA}, is_latest boolean")]
        for family in families:
            if uploads := self._uploads(family, LABEL):
                is_latest = col("registry_version") == max(uploads)
                dfs.append(
                    self._read(*uploads.values()).withColumn("is_latest", is_latest)
                )
        return reduce(DataFrame.union, dfs)

    def load(
        self, family: str, version: int | None = None, label: str = LABEL
    ) -> Model:
        """Load a version of a family's model, defaulting to the latest.

        Raises:
            NoModelError: If the version does not exist.
        """
        uploads = self._uploads(family, label)
        version = max(uploads, default=0) if version is None else version
        if not 1 <= version <= max(uploads, default=0):
            raise NoModelError(f"{self.path} has no such version of a {family} model")
        folder = uploads[min(last for last in uploads if last >= version)]
        regressor = None
        [row] = self._read(folder).filter(col("registry_version") == version).collect()
        artifacts = files.list_names(self.spark, folder)
        if "trees" in artifacts:
            trees_df = self.spark.read.schema(_TREE_SCHEMA).parquet(f"{folder}/trees")
            regressor = _forest_from_arrow(trees_df.toArrow())
        elif "pipeline" in artifacts:
            regressor = PipelineModel.load(f"{folder}/pipeline")
        model = _from_row(row, version, regressor)
        if "quartiles" not in artifacts:
            return model
        quartiles_df = self.spark.read.parquet(f"{folder}/quartiles")
        return replace(model, quartiles=Quartiles.from_table(quartiles_df))

    def newest(self, label: str = LABEL) -> list[Model]:
        """Load the latest version of each family that has a published model."""
        families = [family for family in FAMILIES if self._uploads(family, label)]
        return [self.load(family, label=label) for family in families]

    def _read(self, *upload_dirs: str) -> DataFrame:
        paths = [f"{folder}/model" for folder in upload_dirs]
        return self.spark.read.schema(_MODEL_SCHEMA).parquet(*paths)

    def _home(self, family: str, label: str) -> str:
        folder = (
            self.path
            if label == LABEL
            else f"{self.path}/labels/{quote(label, safe='')}"
        )
        return f"{folder}/{quote(family, safe='')}-versions"

    def _new_upload(self, family: str, label: str, last_version: int) -> str:
        return f"{self._home(family, label)}/{last_version:06d}-{uuid.uuid4().hex[:8]}"

    def _uploads(self, family: str, label: str) -> dict[int, str]:
        """Return committed upload directories, keyed by the highest version each contains."""
        family_dir = self._home(family, label)
        return {
            int(name.partition("-")[0]): f"{family_dir}/{name}"
            for name in files.list_names(self.spark, family_dir)
            if folders.has_success_marker(self.spark, f"{family_dir}/{name}/model")
        }


def _commit_upload(models: DataFrame, folder: str) -> None:
    """Write the model rows. Call this last, since their success marker commits the upload."""
    models.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(f"{folder}/model")


def _from_row(
    row: Row, version: int, regressor: Regressor | PipelineModel | None = None
) -> Model:
    """Deserialize a model row. Legacy models have no fill values and impute missing inputs as 0."""
    record = row.asDict()
    features = tuple(row.feature_columns)
    fill_values = record.get("fill_values") or [0.0] * len(features)
    scaler_params = fill_values, row.feature_means, row.feature_scales
    layers = tuple(
        (np.array(layer.weights), np.array(layer.bias)) for layer in row.layers
    )
    return Model(
        name=row.model_name,
        family=row.model_type,
        inputs=Scaler(features, *map(np.array, scaler_params)),
        regressor=regressor or DenseLayers(layers),
        label_mean=row.target_mean,
        label_scale=row.target_scale,
        version=version,
        metrics={name: record[name] for name in _METRICS if name in record},
        label=record.get("label") or LABEL,
        source_version=record.get("source_version"),
    )


def _to_row(model: Model) -> tuple:
    layers = model.regressor.layers if isinstance(model.regressor, DenseLayers) else ()
    scaler = model.inputs
    return (
        model.family,
        model.name,
        list(model.features),
        *(
            values.tolist()
            for values in (scaler.fill_values, scaler.means, scaler.scales)
        ),
        [
            {"weights": weights.tolist(), "bias": bias.tolist()}
            for weights, bias in layers
        ],
        model.label_mean,
        model.label_scale,
        *map(model.metrics.get, _METRICS),
    )


def _forest_to_arrow(forest: Forest, trees_per_batch: int = 25) -> pa.Table:
    """Serialize a forest as one row per tree, in record batches small enough to send to a task."""
    offsets = np.append(forest.roots, len(forest.step)).astype(np.int32)
    list_arrays = {
        name: pa.ListArray.from_arrays(offsets, getattr(forest, name))
        for name in _TREE_ARRAYS
    }
    table = pa.table({"tree": np.arange(len(forest.roots)), **list_arrays})
    return pa.Table.from_batches(table.to_batches(trees_per_batch))


def _forest_from_arrow(trees: pa.Table) -> Forest:
    trees = trees.sort_by("tree")
    list_arrays = [trees[name].combine_chunks() for name in _TREE_ARRAYS]
    roots = list_arrays[0].offsets.to_numpy()[:-1].astype(np.intp)
    return Forest(roots, *(values.flatten().to_numpy() for values in list_arrays))
