"""Parse and validate the provider's JSON responses, which contain one array per measure."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, first, from_json, lit

from airshed.functions.text import parse_provider_time_sql
from airshed.schema import AIR_MEASURES, STATION, TIME, WEATHER_FIELDS

FETCH_KEY = ("fetch_id", STATION)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parsers ignore anything after the first value. To detect trailing content, wrap the
# body in an array and append a sentinel, which is second only if the body is exactly one value.
_SENTINEL_FIELD = "_end_of_payload"
_BODY_WITH_SENTINEL = f"""concat('[', body, ', {{"{_SENTINEL_FIELD}": true}}]')"""


@dataclass(frozen=True)
class Feed:
    """A provider feed and its mapping from measure names to JSON field names."""

    name: str
    fields: Mapping[str, str]

    @property
    def json_schema(self) -> str:
        fields_ddl = ", ".join(
            f"{field} array<double>" for field in self.fields.values()
        )
        return f"array<struct<hourly struct<time array<string>, {fields_ddl}>, {_SENTINEL_FIELD} boolean>>"


WEATHER = Feed("weather", WEATHER_FIELDS)
AIR = Feed("air", {measure: measure for measure in AIR_MEASURES})


def parse_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate payloads by fetch, adding a ``deliveries`` count, ``verdict`` and ``readings``.

    Payloads with an ``ok`` verdict have readings; all others keep their raw ``body`` instead.
    A malformed body never raises an error.
    """
    first_values = [
        first(name).alias(name) for name in ("fetch_kind", "http_status", "body")
    ]
    fetches = payloads.groupBy(*FETCH_KEY).agg(
        count("*").alias("deliveries"), *first_values
    )
    return validate_payloads(fetches, feed, kept=["deliveries"])


def validate_payloads(
    fetches: DataFrame, feed: Feed, kept: Iterable[str] = ()
) -> DataFrame:
    """Parse and validate unique payloads without a shuffle, passing through ``kept`` columns."""
    wrapped_body = expr(f"if(http_status = 200, {_BODY_WITH_SENTINEL}, null)")
    parsed_df = fetches.withColumn(
        "_parsed", from_json(wrapped_body, feed.json_schema, _STRICT_JSON_OPTIONS)
    )
    hourly_sql = (
        f"if(get(_parsed, 1).{_SENTINEL_FIELD}, get(_parsed, 0).hourly, null) as hourly"
    )
    variant_sql = (
        f"try_parse_json(if(readings is null, {_BODY_WITH_SENTINEL}, null)) as _tree"
    )
    return (
        with_readings(parsed_df.selectExpr("*", hourly_sql), feed.fields.values())
        .selectExpr("*", variant_sql)
        .selectExpr(
            f"'{feed.name}' as feed",
            *FETCH_KEY,
            "fetch_kind",
            *kept,
            "http_status",
            f"if(readings is null, {_rejection_reason_sql(feed)}, 'ok') as verdict",
            "readings",
            "if(readings is null, body, null) as body",
        )
    )


def parse_feeds(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Parse the payloads of both feeds and union the results."""
    return parse_payloads(weather, WEATHER).union(parse_payloads(air, AIR))


def union_feeds(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Union the raw payloads of both feeds, adding a ``feed`` column."""
    weather = weather.withColumn("feed", lit(WEATHER.name))
    return weather.unionByName(air.withColumn("feed", lit(AIR.name)))


def split_feeds(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into weather and air DataFrames by the ``feed`` column."""
    feed_col = col("feed")
    return payloads.filter(feed_col == WEATHER.name), payloads.filter(
        feed_col == AIR.name
    )


def with_readings(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add a ``readings`` struct with the ``times`` and the fields' ``lists`` from ``hourly``.

    It is null unless ``times`` is non-empty, all timestamps parse, and all array lengths match.
    """
    arrays_sql = ", ".join(f"hourly.{field}" for field in fields)
    times_sql = f"transform(hourly.time, text -> {parse_provider_time_sql('text')})"
    struct_sql = f"struct({times_sql} as times, array({arrays_sql}) as lists)"
    is_valid_sql = """
        array_size(it.times) > 0
        and forall(it.times, moment -> moment is not null)
        and forall(it.lists, list -> array_size(list) <=> array_size(it.times))"""

    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    readings_sql = (
        f"explode_outer(filter(array({struct_sql}), it -> {is_valid_sql})) as readings"
    )
    return df.selectExpr("*", readings_sql)


def explode_readings(df: DataFrame, measures: Collection[str]) -> DataFrame:
    """Explode ``readings`` into one row per element, with ``hour_position``, time and measures."""
    arrays_sql = ", ".join(f"readings.lists[{index}]" for index in range(len(measures)))
    zipped_sql = f"arrays_zip(sequence(0, array_size(readings.times) - 1), readings.times, {arrays_sql})"
    aliases = ", ".join(["hour_position", TIME, *measures])
    passthrough_cols = [name for name in df.columns if name != "readings"]
    return df.selectExpr(*passthrough_cols, f"inline({zipped_sql}) as ({aliases})")


def decode_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Explode valid payloads into hourly rows, without imputing or dropping any values."""
    hourly_df = explode_readings(parse_payloads(payloads, feed), feed.fields)
    return hourly_df.select("fetch_id", "hour_position", STATION, TIME, *feed.fields)


def _rejection_reason_sql(feed: Feed) -> str:
    """Build SQL that derives a payload's rejection reason from the ``_tree`` variant column."""

    def array_size_sql(field: str) -> str:
        return f"array_size(try_variant_get(_tree, '$[0].hourly.{field}', 'array<variant>'))"

    num_hours = array_size_sql("time")
    sizes = f"array({', '.join(map(array_size_sql, feed.fields.values()))})"
    return f"""case
        when http_status is distinct from 200 then 'failed'
        when try_variant_get(_tree, '$[0]', 'map<string, variant>') is null
            or try_variant_get(_tree, '$[1].{_SENTINEL_FIELD}', 'boolean') is not true then 'malformed'
        when coalesce({num_hours}, 0) = 0 then 'empty'
        when exists({sizes}, entries -> entries is null) then 'missing_field'
        when array_distinct({sizes}) <> array({num_hours}) then 'ragged'
        else 'bad_value' end"""
