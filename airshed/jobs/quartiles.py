"""Jobs that fit weather quartiles for a model and use them to score later data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from airshed.errors import NoModelError
from airshed.functions.clock import timestamp_ntz_literal
from airshed.jobs.run import Run, record_run
from airshed.models.model import Model
from airshed.models.quartiles import QUARTILE_FLAGS, QUARTILE_COLUMNS, Quartiles
from airshed.models.scoring import ModelSet
from airshed.operators.features import engineer_features
from airshed.operators.histories import Histories
from airshed.schema import KEY, TIME
from airshed.sources.store import Store


def run_quartile_fit(
    store: Store, df: DataFrame, models: Sequence[Model], cutoff: datetime
) -> Run:
    """Fit quartiles on rows before ``cutoff`` and publish them in a new version of the best model.

    Every job that serves that version computes its flags from these quartiles. The run fails if
    there is no model.
    """
    with record_run(store, "quartile-fit") as run:
        best_model = ModelSet(models).best
        train_histories = Histories.current(
            df.filter(col(TIME) < timestamp_ntz_literal(cutoff))
        )
        quartiles = Quartiles.fit(train_histories)
        run.completed("fit", **quartiles.pooled)
        version = store.models.publish(replace(best_model, quartiles=quartiles))
        run.completed("publish", family=best_model.family, version=version)
    return run


def run_quartile_scoring(
    store: Store, df: DataFrame, models: Sequence[Model], cutoff: datetime
) -> Run:
    """Flag and score rows at or after ``cutoff`` using stored quartiles, without refitting.

    Outputs ``flagged``, with the quartile thresholds, flags and predicted AQI. Other features are
    still computed over the full history. ``model_version`` identifies the source model that the
    quartiles were added to. The run fails if no model has quartiles.
    """
    with record_run(store, "quartile-scoring") as run:
        if not (quartile_models := [model for model in models if model.quartiles]):
            raise NoModelError("no model is stored with quartiles")
        model = ModelSet(quartile_models).best
        output_cols = (*QUARTILE_COLUMNS, "is_pooled", *QUARTILE_FLAGS)
        histories = model.quartiles.attach(Histories.current(df))
        engineered_df = engineer_features(histories, {*model.features, *output_cols})
        scored_df = model.with_estimate(
            engineered_df.filter(col(TIME) >= timestamp_ntz_literal(cutoff)), "aqi"
        )
        source_version = coalesce(lit(model.source_version), lit(model.version)).cast(
            "bigint"
        )
        flagged_df = scored_df.select(
            *KEY, source_version.alias("model_version"), *output_cols, "aqi"
        )
        run.outputs["flagged"] = store.publish("flagged_hours", flagged_df)
        run.completed("score", family=model.family, version=model.version)
    return run
