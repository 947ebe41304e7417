"""Missing value handling, storage type casts and schema reconciliation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airshed.errors import SchemaError
from airshed.functions.numbers import finite_or_null_sql
from airshed.functions.text import parse_csv_number_sql
from airshed.schema import (
    DEFAULT_VISIBILITY,
    KEY,
    MEASURES,
    quote_identifier,
    storage_type,
)

# The AQI is computed from particulate readings, so columns matching these would leak the target.
LEAKY_NAME_PARTS = ("pm2_5", "pm10", "european_aqi", "dust")

MIN_SHARED_MEASURES = 5


def leaky_columns(columns: Iterable[str]) -> list[str]:
    return [
        name
        for name in columns
        if any(part in name.lower() for part in LEAKY_NAME_PARTS)
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, the only missing value that operators expect."""
    columns = [
        (quote_identifier(name), dtype in ("double", "float"))
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *(
            f"{finite_or_null_sql(name)} as {name}" if is_float else name
            for name, is_float in columns
        )
    )


def to_storage_types(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Cast numeric measures to their storage types, truncating fractions for integer types.

    Missing and non-finite values become 0, or ``DEFAULT_VISIBILITY`` for the visibility column.
    """

    def build_cast_expr(measure: str) -> str:
        name = quote_identifier(measure)
        dtype = storage_type(measure)
        default = DEFAULT_VISIBILITY if measure == "visibility" else 0
        return f"coalesce(try_cast({finite_or_null_sql(name)} as {dtype}), {dtype}({default})) as {name}"

    return df.selectExpr(
        *(
            build_cast_expr(name) if name in measures else quote_identifier(name)
            for name in df.columns
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match a schema. Values that cannot be cast become null."""
    fields = [
        (quote_identifier(field.name), field.dataType.simpleString())
        for field in schema
    ]
    return df.selectExpr(
        *(f"try_cast({name} as {dtype}) as {name}" for name, dtype in fields)
    )


@dataclass(frozen=True)
class SchemaDiff:
    """The missing and extra columns of an incoming schema relative to the stored schema."""

    missing: tuple[str, ...] = ()
    extra: tuple[str, ...] = ()

    @classmethod
    def between(cls, stored: Sequence[str], incoming: Sequence[str]) -> SchemaDiff:
        return cls(
            missing=tuple(name for name in stored if name not in incoming),
            extra=tuple(name for name in incoming if name not in stored),
        )

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra)


def shared_measures(
    old_columns: Sequence[str], new_columns: Sequence[str]
) -> list[str]:
    """Return the measures present in both schemas, sorted by name.

    Raises:
        SchemaError: If the schemas do not share the key columns, or share so few measures that a
            merge would drop too much historical data.
    """
    shared_columns = set(old_columns) & set(new_columns)
    measures = sorted(shared_columns.difference(KEY))
    if not shared_columns.issuperset(KEY) or len(measures) < MIN_SHARED_MEASURES:
        raise SchemaError(
            f"a merge needs the key and {MIN_SHARED_MEASURES} measures on both sides,"
            f" but only {sorted(shared_columns)} are shared"
        )
    return measures


def double_cast_expressions(df: DataFrame, measures: Iterable[str]) -> list[str]:
    """Return SQL expressions that cast numeric or string measure columns to double."""
    dtypes = dict(df.dtypes)

    def build_cast_expr(measure: str) -> str:
        name = quote_identifier(measure)
        return f"double({parse_csv_number_sql(name) if dtypes[measure] == 'string' else name}) as {name}"

    return [build_cast_expr(measure) for measure in measures]
