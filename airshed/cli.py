"""Command-line interface with one subcommand per job. Exits with 0 only if the job succeeds."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pkgutil import resolve_name

from airshed.jobs import clocks, combined, imports, ingest, quartiles, serving, training
from airshed.jobs.run import SUCCESS, Run, record_run
from airshed.models.model import FAMILIES
from airshed.models.network import MAX_EPOCHS
from airshed.models.own import OwnModel
from airshed.models.scoring import MODEL_CHOICES
from airshed.models.selection import ESTIMATORS, MAX_FEATURES
from airshed.models.training import default_candidates
from airshed.operators.grid import FRAME_HOURS
from airshed.operators.outlooks import OUTLOOK_HOURS
from airshed.schema import LABEL
from airshed.session import build_session
from airshed.sources.landing import stream_landed
from airshed.sources.store import Store
from airshed.sources.tables import read_feeds, read_loads, read_stream, read_table
from airshed.streaming.alerts import AlertBoard, Notifications
from airshed.streaming.estimates import CurrentEstimates
from airshed.streaming.ingest import FileIngest, PayloadIngest
from airshed.streaming.series import DailySummary, RollingFeatures, SeriesUpsert

_STREAMING_JOBS = {
    job.name: job
    for job in (
        PayloadIngest,
        SeriesUpsert,
        RollingFeatures,
        CurrentEstimates,
        DailySummary,
        Notifications,
        AlertBoard,
    )
}

_OPTIONS = {
    "--years": {"type": int, "default": 1, "help": "years to backfill"},
    "--no-snapshot": {
        "action": "store_true",
        "help": "do not export the merged stage as CSV",
    },
    "--from-exports": {
        "action": "store_true",
        "help": "rebuild a lost stage from snapshot_rows",
    },
    "--landing": {
        "required": True,
        "help": "the folder of <feed>/<station>/<fetch>.json files",
    },
    "--max-files": {"type": int, "help": "most files per micro-batch"},
    "--label": {"default": LABEL, "help": "the column to learn"},
    "--model": {
        "choices": MODEL_CHOICES,
        "default": "best",
        "help": "whose estimate to serve",
    },
    "--weights": {
        "type": float,
        "nargs": 2,
        "metavar": FAMILIES,
        "help": "in the ensemble",
    },
    "--features": {"type": int, "default": MAX_FEATURES, "help": "features to select"},
    "--estimator": {
        "choices": ESTIMATORS,
        "default": "binned",
        "help": "of mutual information",
    },
    "--epochs": {
        "type": int,
        "default": MAX_EPOCHS,
        "help": "most epochs of a network",
    },
    "--skip": {"choices": FAMILIES, "help": "a family of models not to train"},
    "--own": {
        "nargs": "+",
        "default": (),
        "metavar": "MODULE:NAME",
        "help": "classes or functions that make your own regressors",
    },
    "--versions": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "by default the newest",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the first later hour",
    },
    "--frames": {
        "type": int,
        "nargs": "+",
        "default": FRAME_HOURS,
        "help": "lengths in hours",
    },
    "--no-refit": {"action": "store_true", "help": "use the models of an earlier run"},
    "--hours-back": {
        "type": int,
        "default": serving.HOURS_BACK,
        "help": "history to read",
    },
    "--outlook-hours": {
        "type": int,
        "default": OUTLOOK_HOURS,
        "help": "steps of the outlook",
    },
    "--days": {
        "type": int,
        "choices": serving.COMPARISON_DAYS,
        "default": 3,
        "help": "to compare",
    },
    "--mode": {
        "choices": combined.MODES,
        "default": "full",
        "help": "which steps to run",
    },
    "--fresh-start": {
        "action": "store_true",
        "help": "start new, empty versions of all stages",
    },
    "--job": {
        "choices": _STREAMING_JOBS,
        "required": True,
        "help": "the stream to run",
    },
    "--stream": {
        "choices": _STREAMING_JOBS,
        "help": "take this stopped stream's tables instead",
    },
    "--every": {
        "help": "an interval such as '5 minutes'; without it, stop once caught up"
    },
    "--max-batch-bytes": {"type": int, "help": "most input bytes per micro-batch"},
}
_TRAINING_OPTIONS = ("--features", "--estimator", "--epochs", "--skip", "--own")

Command = Callable[[Store, Namespace], Run | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    store = Store(build_session(), args.store)
    with record_run(store, f"command-{args.name}") as run:
        if job_run := args.command(store, args):
            run.include(job_run)
    print(run.to_json())
    return 0 if run.status == SUCCESS else 1


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airshed", description="Hourly weather and air-quality jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(name=name, command=command)
        subparser.add_argument(
            "--store", required=True, help="the folder that jobs write to"
        )
        subparser.add_argument(
            "--tables", default=".", help="the folder of landed input tables"
        )
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="the wall time now",
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


@_register_command("backfill", "--years")
def _backfill(store: Store, given: Namespace) -> Run:
    """Build the raw stage from landed backfill payloads."""
    feeds = read_feeds(store.spark, given.tables)
    return ingest.run_backfill(store, *feeds, given.as_of, given.years)


@_register_command("hourly", "--no-snapshot", "--from-exports")
def _hourly(store: Store, given: Namespace) -> Run:
    """Upsert new and corrected hourly records into the raw stage."""
    feeds = read_feeds(store.spark, given.tables)
    csv_df = (
        read_table(store.spark, given.tables, "snapshot_rows")
        if given.from_exports
        else None
    )
    return ingest.run_hourly(store, *feeds, given.as_of, not given.no_snapshot, csv_df)


@_register_command("load-files", "--landing")
def _load_files(store: Store, given: Namespace) -> Run:
    """Load a directory of provider JSON responses into the raw stage and report on each file."""
    return ingest.run_file_ingest(store, given.landing)


@_register_command("follow-files", "--landing", "--every", "--max-files")
def _follow_files(store: Store, given: Namespace) -> None:
    """Stream provider JSON responses from the landing directory, reading each file once."""
    landing_df = stream_landed(store.spark, given.landing, given.max_files)
    job = FileIngest(store, given.landing)
    job.start(landing_df, every=given.every).awaitTermination()
    if not job.described.is_empty():
        store.publish("load_report", job.report())


@_register_command("train", *_TRAINING_OPTIONS, "--label")
def _train(store: Store, given: Namespace) -> Run:
    """Engineer and select features, train all candidates and publish the best model per family."""
    return training.run_training(
        store, options=_build_training_options(given, given.label)
    )


@_register_command("bundle", "--own", "--features", "--estimator", "--label")
def _bundle(store: Store, given: Namespace) -> Run:
    """Publish each custom regressor with its fitted feature selector and scaler."""
    options = training.TrainingOptions(
        given.features, given.estimator, label=given.label
    )
    return training.run_bundling(store, _load_custom_models(given), options=options)


@_register_command("score", "--versions", "--label")
def _score(store: Store, given: Namespace) -> Run:
    """Score every row of the engineered stage with stored classical models."""
    engineered_df = store.engineered.table().read()
    return serving.run_batch_scoring(store, engineered_df, given.versions, given.label)


@_register_command("fit-quartiles", "--cutoff")
def _fit_quartiles(store: Store, given: Namespace) -> Run:
    """Republish the best model with per-station weather quartiles fitted on pre-cutoff data."""
    series_df = store.load_series()
    models = store.models.newest()
    return quartiles.run_quartile_fit(store, series_df, models, given.cutoff)


@_register_command("flag", "--cutoff")
def _flag(store: Store, given: Namespace) -> Run:
    """Flag and score rows at or after the cutoff using the stored quartiles."""
    series_df = store.load_series()
    models = store.models.newest()
    return quartiles.run_quartile_scoring(store, series_df, models, given.cutoff)


@_register_command("refresh", *_TRAINING_OPTIONS)
def _refresh(store: Store, given: Namespace) -> Run:
    """Run the hourly upsert, then the training job."""
    feeds = read_feeds(store.spark, given.tables)
    return combined.run_refresh(
        store, *feeds, given.as_of, _build_training_options(given)
    )


@_register_command(
    "full", "--mode", "--years", *_TRAINING_OPTIONS, "--outlook-hours", "--fresh-start"
)
def _full(store: Store, given: Namespace) -> Run:
    """Run the end-to-end pipeline: ingest payloads, train and publish models, and predict."""
    return combined.run_full(
        store,
        *read_feeds(store.spark, given.tables),
        given.as_of,
        mode=given.mode,
        years_back=given.years,
        options=_build_training_options(given),
        outlook_hours=given.outlook_hours,
        fresh_start=given.fresh_start,
    )


@_register_command("predict", "--hours-back", "--outlook-hours", "--model", "--weights")
def _predict(store: Store, given: Namespace) -> Run:
    """Predict each station's AQI with the selected model and extrapolate a forecast from it."""
    series_df = store.recent_series(given.as_of, serving.days_back(given.hours_back))
    return serving.run_prediction(
        store,
        series_df,
        store.models.newest(),
        given.as_of,
        given.hours_back,
        given.outlook_hours,
        given.model,
        _get_family_weights(given),
    )


@_register_command("forecast", "--outlook-hours", "--no-refit")
def _forecast(store: Store, given: Namespace) -> Run:
    """Train an AQI model for each forecast horizon and generate a forecast for every station."""
    hours = given.outlook_hours
    refit = not given.no_refit
    return training.run_multi_horizon_forecast(store, store.load_series(), hours, refit)


@_register_command("serve", "--weights")
def _serve(store: Store, given: Namespace) -> Run:
    """Compute each station's AQI prediction and forecast for every selectable model."""
    df = store.load_series()
    models = store.models.newest()
    return serving.run_model_choices(
        store, df, models, given.as_of, _get_family_weights(given)
    )


@_register_command("compare", "--days")
def _compare(store: Store, given: Namespace) -> Run:
    """Compare the model forecasts with the provider's latest forecasts."""
    series_df = store.recent_series(given.as_of, serving.MIN_DAYS_BACK)
    forecasts_df = read_table(store.spark, given.tables, "forecast_payloads")
    models = store.models.newest()
    return serving.run_comparison(
        store, series_df, models, forecasts_df, given.as_of, given.days
    )


@_register_command("dashboard", "--model", "--weights")
def _dashboard(store: Store, given: Namespace) -> Run:
    """Refresh the dashboard table."""
    stations_df = read_table(store.spark, given.tables, "stations")
    advice_df = read_table(store.spark, given.tables, "health_advice")
    series_df = store.load_series()
    models = store.models.newest()
    return serving.run_dashboard(
        store,
        stations_df,
        series_df,
        models,
        advice_df,
        given.model,
        _get_family_weights(given),
    )


@_register_command("grid", "--frames")
def _grid(store: Store, given: Namespace) -> Run:
    """Resample each station to a gap-free hourly grid with time-based rolling statistics."""
    return clocks.run_grid_build(store, store.load_series(), given.frames)


@_register_command("convert-clocks")
def _convert_clocks(store: Store, given: Namespace) -> Run:
    """Convert CSV export timestamps to station local time and UTC."""
    tables = (
        read_table(store.spark, given.tables, name)
        for name in ("snapshot_rows", "stations")
    )
    return clocks.run_timezone_conversion(store, *tables)


@_register_command("import-loads")
def _import_loads(store: Store, given: Namespace) -> Run:
    """Import the time series from a load log as the raw stage."""
    return imports.run_load_import(
        store, read_loads(store.spark, given.tables), given.as_of
    )


@_register_command("import-models")
def _import_models(store: Store, given: Namespace) -> Run:
    """Publish the models from a model table to the registry."""
    return imports.run_model_import(
        store, read_table(store.spark, given.tables, "model_versions")
    )


@_register_command("import-exports")
def _import_exports(store: Store, given: Namespace) -> Run:
    """Cast the rows of legacy CSV exports to storage types."""
    return imports.run_export_import(
        store, read_table(store.spark, given.tables, "snapshot_rows")
    )


@_register_command("merge-exports")
def _merge_exports(store: Store, given: Namespace) -> Run:
    """Merge each station's latest full CSV export with the load log."""
    csv_df = read_table(store.spark, given.tables, "snapshot_rows")
    return imports.run_export_merge(
        store, csv_df, read_loads(store.spark, given.tables)
    )


@_register_command("stream", "--job", "--every", "--max-batch-bytes")
def _stream(store: Store, given: Namespace) -> None:
    """Run a streaming job that reads the input table directories as file sources."""
    job = _STREAMING_JOBS[given.job](store)
    streams = [
        read_stream(store.spark, given.tables, name, given.max_batch_bytes)
        for name in job.inputs
    ]
    job.start(*streams, every=given.every).awaitTermination()


@_register_command("compact", "--stream")
def _compact(store: Store, given: Namespace) -> None:
    """Compact the raw stage into a single batch so that reads avoid a shuffle."""
    for table in (
        _STREAMING_JOBS[given.stream](store).tables()
        if given.stream
        else [store.raw.table()]
    ):
        table.compact()


def _get_family_weights(given: Namespace) -> dict[str, float] | None:
    return given.weights and dict(zip(FAMILIES, given.weights, strict=True))


def _load_custom_models(given: Namespace) -> list[OwnModel]:
    return [
        OwnModel(path.rpartition(":")[2], resolve_name(path)()) for path in given.own
    ]


def _build_training_options(
    given: Namespace, label: str = LABEL
) -> training.TrainingOptions:
    families = [family for family in FAMILIES if family != given.skip]
    candidates = [
        *_load_custom_models(given),
        *default_candidates(given.epochs, families),
    ]
    return training.TrainingOptions(
        given.features, given.estimator, candidates=candidates, label=label
    )
