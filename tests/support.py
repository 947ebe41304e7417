"""Helpers for comparing results and for building small inputs."""

import json
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.models.model import DenseLayers, Model
from airshed.models.scaler import Scaler
from airshed.sources.payloads import AIR, WEATHER, Feed
from airshed.sources.tables import SCHEMAS

START = datetime(2024, 3, 1)
NAN, INF = float("nan"), float("inf")


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def query_duckdb_arrow(sql: str, folder: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(folder, f"{name}.parquet")).exists():
            connection.execute(f"create view {name} as from '{path}'")
    return pa.table(connection.sql(sql))


def query_duckdb_pandas(sql: str, folder: str) -> pd.DataFrame:
    return query_duckdb_arrow(sql, folder).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"sizes of {name} differ"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    left, right = (
        values.to_numpy(zero_copy_only=False) for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-8, err_msg=name)
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column into a list, ordered by `datetime` by default."""
    return [row[column] for row in df.orderBy(*order_by or ["datetime"]).collect()]


def get_optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def timestamp_at_hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def _to_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(name, records), StructType.fromDDL(SCHEMAS[name])
    )


def write_table(path: Path, name: str, records: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, records), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables as Parquet files in the layout the named queries expect."""
    for name, records in tables.items():
        write_table(folder / f"{name}.parquet", name, records)
    return str(folder)


def make_observation_records(
    station: int = 1, first_hour: int = 0, first_id: int = 0, **measures: Sequence
) -> list:
    """Build one observation record per consecutive hour from equal-length lists of measures."""
    return [
        {
            "row_id": station * 1_000_000 + first_id + offset,
            "station_id": station,
            "datetime": timestamp_at_hour(first_hour + offset),
            "loaded_at": timestamp_at_hour(first_hour + offset + 3),
            **dict(zip(measures, row, strict=True)),
        }
        for offset, row in enumerate(zip(*measures.values(), strict=True))
    ]


def body(feed: Feed, hours: Sequence[int], **overrides: object) -> str:
    """Build a valid JSON response body in which every measure is 1 unless overridden."""
    times = [f"{timestamp_at_hour(hour):%Y-%m-%dT%H:%M}" for hour in hours]
    defaults = {field: [1] * len(hours) for field in feed.fields.values()}
    return json.dumps({"hourly": {"time": times, **defaults, **overrides}})


def make_payload_record(
    fetch_id: int,
    text: str | None,
    station: int = 1,
    kind: str = "incremental",
    **overrides: object,
) -> dict:
    response = {
        "landed_at": timestamp_at_hour(fetch_id),
        "http_status": 200,
        "body": text,
    }
    return {
        "fetch_id": fetch_id,
        "station_id": station,
        "fetch_kind": kind,
        **response,
        **overrides,
    }


def make_feeds(spark: SparkSession, *fetches: tuple) -> tuple[DataFrame, DataFrame]:
    """Build weather and air payloads from (station, kind, hours, AQI) tuples, with IDs from 0."""
    weather, air = [], []
    for fetch_id, (station, kind, hours, aqi) in enumerate(fetches):
        weather.append(
            make_payload_record(fetch_id, body(WEATHER, hours), station, kind)
        )
        air.append(
            make_payload_record(
                fetch_id, body(AIR, hours, us_aqi=[aqi] * len(hours)), station, kind
            )
        )
    return table(spark, "weather_payloads", weather), table(spark, "air_payloads", air)


def corrupt_month_partition(folder: str, month: int) -> AbstractContextManager[None]:
    return corrupt_partition(folder, f"period={month}")


@contextmanager
def corrupt_partition(folder: str, partition: str) -> Iterator[None]:
    """Temporarily overwrite a partition's files with zero bytes so that any read of them fails."""
    originals = {
        path: path.read_bytes()
        for path in Path(folder).rglob(f"{partition}/**/*.parquet")
    }
    assert originals
    for path, content in originals.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in originals.items():
        path.write_bytes(content)


def matrix_to_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    columns = {
        f"c{index}": values for index, values in enumerate(matrix.astype(float).T)
    }
    return spark.createDataFrame(pa.table(columns))


def make_hourly_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build an hourly time series for one station from the given columns. NaN becomes null."""
    pdf = pd.DataFrame(columns)
    pdf.insert(0, "datetime", [timestamp_at_hour(hour) for hour in range(len(pdf))])
    pdf.insert(0, "station_id", 1)
    columns_ddl = ", ".join(f"{name} double" for name in columns)
    schema = StructType.fromDDL(
        f"station_id bigint, datetime timestamp_ntz, {columns_ddl}"
    )
    return spark.createDataFrame(pa.table(pdf).cast(to_arrow_schema(schema)), schema)


def make_linear_model(
    intercept: float, features: tuple[str, ...] = ("ozone",)
) -> Model:
    """Build a model that predicts the intercept plus the sum of its features."""
    zeros = np.zeros(len(features))
    ones = np.ones(len(features))
    layer = ones[None, :], np.zeros(1)
    return Model(
        "sum",
        "classical",
        Scaler(features, zeros, zeros, ones),
        DenseLayers((layer,)),
        intercept,
    )


def make_array_regressor() -> object:
    """Build a NumPy-only least-squares regressor. The class is local so it is pickled by value."""

    class LeastSquares:
        def fit(self, inputs, labels):
            self.weights = np.linalg.lstsq(np.insert(inputs, 0, 1, axis=1), labels)[0]

        def predict(self, inputs):
            return np.insert(inputs, 0, 1, axis=1) @ self.weights

    return LeastSquares()
