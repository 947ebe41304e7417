import json

import pytest

from airshed.cli import main
from tests.support import get_data_dir, make_observation_records, write_table


@pytest.fixture
def command(store, capsys):
    """Provide a runner that executes a subcommand and returns its exit code and printed record."""

    def run(name, *options, tables=get_data_dir("sf0.001")):
        common_args = [
            "--store",
            store.root,
            "--tables",
            tables,
            "--as-of",
            "2024-03-04T12:20",
        ]
        exit_code = main([name, *common_args, *options])
        return exit_code, json.loads(capsys.readouterr().out)

    return run


def test_predict_succeeds_after_importing_observations_and_models(command, store):
    assert command("import-loads")[0] == 0
    exit_code, record = command("predict")
    assert (exit_code, record["errors"]) == (1, ["NoModelError: no model is stored"])

    assert command("import-models")[0] == 0
    exit_code, record = command("predict", "--outlook-hours", "5")
    assert exit_code == 0
    assert (
        store.table("outlook").read().count()
        == 5 * record["facts"]["predicted_stations"]
    )


def test_empty_store_reports_failed_run(command):
    exit_code, record = command("dashboard")
    assert (exit_code, record["status"]) == (1, "failed")


def test_stream_processes_available_data_and_stops(command, store, tmp_path):
    input_path = tmp_path / "observations.parquet" / "first.parquet"
    write_table(input_path, "observations", make_observation_records(us_aqi=[400]))
    assert command("stream", "--job", "notifications", tables=str(tmp_path))[0] == 0
    assert store.table("notices").read().count() == 1


def test_rejects_out_of_range_options(command):
    with pytest.raises(SystemExit):
        command("compare", "--days", "6")


def test_custom_regressor_is_published_and_used_for_scoring(command, store):
    assert command("import-loads")[0] == 0
    exit_code, record = command(
        "bundle", "--own", "pyspark.ml.regression:DecisionTreeRegressor"
    )
    assert (exit_code, record["facts"]["versions"]) == (0, {"DecisionTreeRegressor": 1})
    assert command("score")[0] == 0
    assert store.table("estimates").read().count() == store.load_series().count()
