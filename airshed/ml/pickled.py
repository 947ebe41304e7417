"""Pickle-based persistence for custom Python models that do not implement ``MLWritable``."""

from base64 import b64decode, b64encode

from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable, MLWritable
from pyspark.sql import DataFrame


class PickledStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Wraps any transformer as a pickle. Only load it from a trusted source."""

    pickled = Param(Params._dummy(), "pickled", "the transformer, in Base64")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return cloudpickle.loads(b64decode(self.getOrDefault(self.pickled))).transform(
            dataset
        )


def ensure_writable(stage: Transformer) -> Transformer:
    """Return the stage if MLlib can save it, or an equivalent writable stage otherwise."""
    if isinstance(stage, PipelineModel):
        return PipelineModel(list(map(ensure_writable, stage.stages)))
    if isinstance(stage, MLWritable):
        return stage
    return PickledStage()._set(pickled=b64encode(cloudpickle.dumps(stage)).decode())
