"""Jobs for feature engineering, feature selection, and model training and publishing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame

from airshed.errors import SchemaError, NoDataError
from airshed.jobs.run import PARTIAL_SUCCESS, Run, record_run
from airshed.ml.selector import FeatureSelector
from airshed.ml.standardizer import Standardizer
from airshed.models.leads import fit_lead_models, issue_forecasts
from airshed.models.model import FEATURES
from airshed.models.own import OwnModel
from airshed.models.selection import MAX_FEATURES, FeatureScreen, project_features
from airshed.models.split import TEST_PERCENT, split_examples, training_rows
from airshed.models.training import (
    Candidate,
    default_candidates,
    evaluate,
    train_candidates,
    prepare,
)
from airshed.operators.cleaning import leaky_columns
from airshed.operators.features import engineer_features
from airshed.operators.histories import Histories
from airshed.operators.outlooks import OUTLOOK_HOURS
from airshed.schema import LABEL, quote_identifier
from airshed.session import materialize
from airshed.sources.store import Store


@dataclass(frozen=True)
class TrainingOptions:
    """Configuration for feature selection and candidate models.

    Attributes:
        estimator: The mutual information estimator, ``binned`` or ``neighbours``.
        label: The target column. The registry versions models separately for each label.
    """

    max_features: int = MAX_FEATURES
    estimator: str = "binned"
    test_percent: int = TEST_PERCENT
    candidates: Sequence[Candidate] = field(default_factory=default_candidates)
    cross_validate: bool = True
    label: str = LABEL


def run_feature_engineering(store: Store, df: DataFrame | None = None) -> Run:
    """Rebuild the engineered stage from a time series or load log (default: the stored series)."""
    with record_run(store, "engineering") as run:
        df = store.load_series() if df is None else df
        engineered_df = engineer_features(Histories.current(df))
        run.outputs["engineered"] = store.engineered.rebuild(engineered_df)
        run.completed("engineer", dropped_columns=leaky_columns(df.columns))
    return run


def run_feature_selection(
    store: Store, options: TrainingOptions | None = None, training_only: bool = False
) -> Run:
    """Select features from the engineered stage and rebuild the selected stage and feature list.

    Args:
        training_only: Exclude the test rows when scoring features, to avoid data leakage.
    """
    options = options or TrainingOptions()
    with record_run(store, "selection") as run:
        screening_df = engineered_df = store.engineered.table().read()
        if options.label not in engineered_df.columns:
            raise SchemaError(
                f"the engineered stage has no label column {options.label}"
            )
        if training_only:
            examples_df = split_examples(
                engineered_df, options.label, options.test_percent
            )
            screening_df = training_rows(examples_df).selectExpr(
                *map(quote_identifier, engineered_df.columns)
            )
        screen = FeatureScreen.of(
            screening_df, options.label, binned=options.estimator == "binned"
        )
        selection = screen.select(options.max_features, options.estimator)

        selected_df = project_features(engineered_df, selection.features, options.label)
        ranking_df = selection.to_table(store.spark)
        run.outputs["selected"] = store.selected.rebuild(selected_df)
        run.outputs["features"] = store.publish("selected_features", ranking_df)
        run.completed("select", **selection.remaining)
    return run


def run_training(
    store: Store, df: DataFrame | None = None, options: TrainingOptions | None = None
) -> Run:
    """Engineer and select features, train all candidates and publish the best model per family.

    This is the daily job. Reported metrics are computed on the models reloaded from the registry.
    The run is a partial success if every candidate in a family fails.

    Args:
        df: The time series or load log to train on. Defaults to the raw stage, falling back to
            the latest snapshot.
    """
    options = options or TrainingOptions()
    with record_run(store, "training") as run:
        run.include(run_feature_engineering(store, df))
        run.facts["engineered_rows"] = run.outputs["engineered"].count()
        run.include(run_feature_selection(store, options, training_only=True))
        if not (features := store.feature_list()):
            raise NoDataError("no feature varies enough among the training rows")

        examples_df = split_examples(
            run.outputs["selected"], options.label, options.test_percent
        )
        run.include(run_model_selection(store, examples_df, features, options))
    return run


def run_model_selection(
    store: Store,
    examples_df: DataFrame,
    features: Sequence[str],
    options: TrainingOptions,
) -> Run:
    """Train, cross-validate and evaluate candidates on split data and publish the best per family.

    Custom regressors are passed as :class:`OwnModel` and use the same rows and folds as the other
    candidates. Failed candidates are skipped. Outputs ``results``, with one row per candidate.
    """
    with record_run(store, "contest") as run:
        training_id = int(run.started_at.timestamp() * 1000)
        model_selection = train_candidates(
            examples_df,
            features,
            options.candidates,
            options.cross_validate,
            training_id,
            options.label,
        )
        results_table = store.table("training_results")
        results_table.upsert(model_selection.results, str(training_id))
        run.outputs["results"] = results_table.read_write(str(training_id))
        run.errors += [
            f"{name}: {error}" for name, error in model_selection.failures.items()
        ]

        best_models = model_selection.winners()
        for model in best_models:
            version = store.models.publish(model)
            loaded_model = store.models.load(model.family, version, options.label)
            metrics = evaluate(loaded_model, examples_df.filter("split = 'test'"))
            summary = {"model": model.name, "version": version}
            summary |= {
                name: metrics[name] for name in ("test_r2", "test_rmse", "test_mae")
            }
            summary = {
                f"{model.family}_{name}": value for name, value in summary.items()
            }
            run.completed(f"publish_{model.family}", **summary)
        if len(best_models) < len(
            {candidate.family for candidate in options.candidates}
        ):
            run.status = PARTIAL_SUCCESS
    return run


def run_tuning(
    store: Store,
    examples_df: DataFrame,
    features: Sequence[str],
    custom_model: OwnModel,
    param_grid: Mapping[str, Sequence],
) -> Run:
    """Grid-search the hyperparameters of a custom MLlib estimator and publish the best model.

    Outputs ``search``, with one row per parameter combination. Test rows are used only to evaluate
    the published model.
    """
    with record_run(store, "tuning") as run:
        with prepare(
            training_rows(examples_df), features, [custom_model]
        ) as train_data:
            model, search_df = custom_model.tune(train_data, param_grid)
        run.outputs["search"] = store.publish("settings_search", search_df)
        run.completed("search", **(metrics := evaluate(model, examples_df)))
        run.completed(
            "publish", version=store.models.publish(replace(model, metrics=metrics))
        )
    return run


def run_bundling(
    store: Store,
    models: Sequence[OwnModel],
    df: DataFrame | None = None,
    options: TrainingOptions | None = None,
) -> Run:
    """Publish each custom model, in order, bundled with its feature selector and scaler.

    The selector and scaler are fitted once on the training rows of the engineered stage. No model
    selection is performed. ``versions`` maps each model name to its registry version.
    """
    options = options or TrainingOptions()
    with record_run(store, "bundling") as run:
        run.include(run_feature_engineering(store, df))
        examples_df = split_examples(
            run.outputs["engineered"], options.label, options.test_percent
        )
        selector = FeatureSelector(
            labelCol=options.label,
            maxFeatures=options.max_features,
            information=options.estimator,
        )
        pipeline = Pipeline(stages=[selector, Standardizer(outputCol=FEATURES)])
        stages = pipeline.fit(training_rows(examples_df)).stages
        run.completed("select", **stages[0].selection.remaining)

        versions = {}
        for custom_model in models:
            model = custom_model.fit_after(
                stages, training_rows(examples_df), options.label
            )
            evaluated_model = replace(model, metrics=evaluate(model, examples_df))
            versions[custom_model.name] = store.models.publish(evaluated_model)
        run.completed("publish", versions=versions)
    return run


def run_multi_horizon_forecast(
    store: Store, series_df: DataFrame, hours: int = OUTLOOK_HOURS, refit: bool = True
) -> Run:
    """Train an AQI model for each horizon up to ``hours`` and output per-station ``forecasts``.

    The models are written to ``lead_models`` and read back to generate the forecasts.

    Args:
        refit: If false, reuse the models from a previous run.
    """
    with record_run(store, "learned-outlook") as run:
        if refit:
            series_df = materialize(split_examples(series_df))
            store.publish("lead_models", fit_lead_models(series_df, hours))
            run.completed("train")
        models_df = store.table("lead_models").read().filter(f"lead_hours <= {hours}")
        forecasts_df = store.publish(
            "learned_outlooks", issue_forecasts(models_df, series_df)
        )
        run.outputs |= {"models": models_df, "forecasts": forecasts_df}
        beats_baseline_df = models_df.filter("test_rmse < persistence_rmse")
        run.completed("forecast", leads_that_beat_no_change=beats_baseline_df.count())
    return run


def run_single_training(
    store: Store, examples_df: DataFrame, features: Sequence[str], candidate: Candidate
) -> Run:
    """Train and publish a single model on split data, recording its metrics and losses."""
    with record_run(store, candidate.name) as run:
        with prepare(training_rows(examples_df), features, [candidate]) as train_data:
            fit = candidate.fit(train_data)
        metrics = evaluate(fit.model, examples_df) | {"epochs_trained": fit.epochs}
        run.completed(
            "train", **metrics, train_losses=fit.train_losses, val_losses=fit.val_losses
        )
        run.completed(
            "publish", version=store.models.publish(replace(fit.model, metrics=metrics))
        )
    return run
