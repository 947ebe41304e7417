"""Join the weather and air-quality responses of each fetch into complete raw rows.

All functions take payloads as returned by :func:`airshed.sources.payloads.parse_payloads`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    when,
)

from airshed.schema import DEFAULT_VISIBILITY, LABEL, MEASURES, STATION, TIME
from airshed.sources.payloads import FETCH_KEY, WEATHER

# Uniquely identifies and orders fetched rows for the same hour.
FETCH_ORDER = ("fetch_id", "weather_position", "air_position")

# Sort-merge join of the two timestamp arrays within a fetch's row: sort the entries of both, find
# the boundaries between runs of equal timestamps, and pair the weather and air entries of each run.
_ENTRIES_SQL = """sort_array(concat(
    transform(weather.times, (at, i) -> struct(at as time, true as is_weather, i as place)),
    transform(air.times, (at, i) -> struct(at as time, false as is_weather, i as place))))"""

_RUN_BOUNDARIES_SQL = """filter(
    sequence(0, array_size(entries)),
    i -> get(entries, i - 1).time is distinct from get(entries, i).time)"""

_RUNS_SQL = """transform(
    slice(borders, 2, array_size(borders)),
    (until, i) -> slice(entries, borders[i] + 1, until - borders[i]))"""

_RUN_PAIRS_SQL = """flatten(transform(filter(run, w -> w.is_weather), w ->
    transform(filter(run, a -> not a.is_weather), a ->
        struct(w.time as time, w.place as weather_position, a.place as air_position))))"""

# Fast path: both responses usually list the same hours in order, so entries are paired by index.
_IS_ALIGNED_SQL = (
    "weather.times = air.times and air.times = sort_array(array_distinct(air.times))"
)

_ALIGNED_PAIRS_SQL = """transform(air.times, (at, i) ->
    struct(at as time, i as weather_position, i as air_position))"""

# Bind intermediate results as lambda variables. If they were columns, the optimizer could inline
# them into the lambdas that use them, where they would be recomputed for every entry.
_MERGED_PAIRS_SQL = f"""transform(array({_ENTRIES_SQL}), entries ->
    transform(array({_RUN_BOUNDARIES_SQL}), borders ->
        flatten(transform({_RUNS_SQL}, run -> {_RUN_PAIRS_SQL})))[0])[0]"""

_PAIRS_SQL = f"if({_IS_ALIGNED_SQL}, {_ALIGNED_PAIRS_SQL}, {_MERGED_PAIRS_SQL})"

_PAIRED_LISTS_SQL = f"""if({_IS_ALIGNED_SQL}, concat(weather.lists, air.lists), concat(
    transform(weather.lists, list -> transform(pairs, pair -> list[pair.weather_position])),
    transform(air.lists, list -> transform(pairs, pair -> list[pair.air_position]))))"""

# Only sort arrays that contain a null; the others do not need a median.
_MEDIANS_SQL = """transform(
    transform(lists, list ->
        if(exists(list, x -> x is null), array_compact(sort_array(list)), null)),
    known ->
        (get(known, (array_size(known) - 1) div 2) + get(known, array_size(known) div 2)) / 2)"""


def validate_fetches(payloads: DataFrame) -> DataFrame:
    """Return the payloads of both feeds with an ``hours`` count and a per-fetch ``paired`` flag."""
    with_hours_df = payloads.withColumn("hours", array_size("readings.times")).drop(
        "readings"
    )
    return _with_paired_flag(with_hours_df)


def summarize_responses(payloads: DataFrame) -> DataFrame:
    """Return each response's verdict and, if valid, its hour count, time range and null count."""
    return payloads.dropna(subset="feed").selectExpr(
        "feed",
        *FETCH_KEY,
        "verdict",
        "array_size(readings.times) as hours",
        "array_min(readings.times) as first_datetime",
        "array_max(readings.times) as last_datetime",
        "bigint(array_size(filter(flatten(readings.lists), x -> x is null))) as null_entries",
    )


def build_load_report(summary_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Join response summaries to the number of hours each fetch contributed to the raw stage.

    ``stored_mean`` is the mean temperature of those hours for a weather response, and their mean
    AQI otherwise.
    """
    means = (avg(measure).alias(measure) for measure in ("temperature", LABEL))
    stored_stats_df = raw_df.groupBy(*FETCH_KEY).agg(
        count("*").alias("stored_hours"), *means
    )
    responses_df = _with_paired_flag(summary_df).join(
        stored_stats_df, list(FETCH_KEY), "left"
    )
    return responses_df.selectExpr(
        *("feed", *FETCH_KEY, "verdict", "hours", "paired"),
        *("first_datetime", "last_datetime", "null_entries"),
        "coalesce(stored_hours, 0) as stored_hours",
        f"if(feed = '{WEATHER.name}', temperature, {LABEL}) as stored_mean",
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return invalid payloads with their body and rejection ``reason``."""
    return payloads.filter(col("verdict") != "ok").select(
        "feed", *FETCH_KEY, col("verdict").alias("reason"), "http_status", "body"
    )


def skipped_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads of both feeds that are either rejected or valid but unpaired."""
    is_unpaired = (col("verdict") == "ok") & ~col("paired")
    verdict = when(is_unpaired, "unpaired").otherwise(col("verdict"))
    return rejected_payloads(validate_fetches(payloads).withColumn("verdict", verdict))


def fetched_hours(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Return the fetch, station and time of each :func:`combine_feeds` row, without measures."""
    time_col = explode_outer("pairs.time").alias(TIME)
    return (
        _pair_hours(weather, air)
        .select(*FETCH_KEY, "fetch_kind", time_col)
        .dropna(subset=TIME)
    )


def combine_feeds(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Return one row for each hour present in both responses of a fetch, with nulls imputed.

    Nulls are filled with the measure's median within the fetch, or 0 if all its values are null;
    visibility uses its default instead. A fetch spans at most a month, so hours are matched and
    medians computed within a single row, and hourly rows are never shuffled.
    """
    fetches_df = (
        _pair_hours(weather, air)
        .withColumn("lists", expr(_PAIRED_LISTS_SQL))
        .withColumn("medians", expr(_MEDIANS_SQL))
    )
    arrays_sql = ", ".join(f"lists[{i}]" for i in range(len(MEASURES)))
    inline_sql = (
        f"inline(arrays_zip(pairs, {arrays_sql})) as (pair, {', '.join(MEASURES)})"
    )
    fill_values = {measure: f"medians[{i}]" for i, measure in enumerate(MEASURES)}
    fill_values["visibility"] = f"double({DEFAULT_VISIBILITY})"
    return fetches_df.selectExpr(
        *FETCH_KEY, "fetch_kind", "medians", inline_sql
    ).selectExpr(
        "fetch_id",
        "pair.weather_position",
        "pair.air_position",
        "fetch_kind",
        STATION,
        f"pair.time as {TIME}",
        *(
            f"coalesce({measure}, {fill}, 0d) as {measure}"
            for measure, fill in fill_values.items()
        ),
    )


def _with_paired_flag(responses_df: DataFrame) -> DataFrame:
    valid_count = count_if(col("verdict") == "ok").over(Window.partitionBy(*FETCH_KEY))
    return responses_df.withColumn("paired", valid_count == 2)


def _pair_hours(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Return one row per fetch with two valid responses, with entries matched by time in ``pairs``."""
    weather = weather.select(*FETCH_KEY, "fetch_kind", col("readings").alias("weather"))
    air = air.select(*FETCH_KEY, col("readings").alias("air"))
    fetches_df = weather.dropna(subset="weather").join(
        air.dropna(subset="air"), list(FETCH_KEY)
    )
    return fetches_df.withColumn("pairs", expr(_PAIRS_SQL))
