"""Convert exported timestamps to station local time and UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    create_map,
    expr,
    isnotnull,
    lit,
    make_dt_interval,
    try_element_at,
)

from airshed.functions.text import parse_csv_utc_offset_sql, parse_csv_time_sql
from airshed.operators.joins import join_lookup
from airshed.schema import STATION, TIME

# IANA zone names missing from Java's available zone IDs, mapped to supported equivalents.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "MST": "Etc/GMT+7",
    "HST": "Etc/GMT+10",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "ROC": "Asia/Taipei",
}


def zone_names(spark: SparkSession) -> list[str]:
    """List the IANA zones Spark can convert, excluding offsets and abbreviations it also accepts."""
    jvm_zone_ids = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds().toString()[1:-1].split(", ")
    )
    return sorted(
        {
            *_ZONE_ALIASES,
            *(name for name in jvm_zone_ids if not name.startswith("SystemV/")),
        }
    )


def station_zones(stations_df: DataFrame) -> DataFrame:
    """Return each station's raw ``stated_zone`` and ``time_zone`` (null unless an exact IANA name)."""
    zone_literals = ", ".join(map(repr, zone_names(stations_df.sparkSession)))
    valid_zone_expr = (
        f"if(time_zone in ({zone_literals}), time_zone, null) as time_zone"
    )
    return stations_df.selectExpr(STATION, "time_zone as stated_zone", valid_zone_expr)


def convert_time_zones(lines_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Convert ``datetime`` to station local time and add ``utc_datetime``, dropping unparseable rows.

    A timestamp ending in Z or an offset is flagged ``is_instant`` and converted to the station's
    ``time_zone``, or keeps its original clock time if the zone is unknown. Any other timestamp is
    treated as local time and has a null ``utc_datetime`` if the zone is unknown. Local times that
    are ambiguous or nonexistent due to a DST or other transition use the offset from before it.
    Results do not depend on the session or system time zone.
    """
    parsed_cols = {
        TIME: expr(parse_csv_time_sql(TIME)),
        "_offset": expr(parse_csv_utc_offset_sql(TIME)),
    }
    zones_df = station_zones(stations_df).drop("stated_zone")
    joined_df = join_lookup(
        lines_df.withColumns(parsed_cols).dropna(subset=TIME), zones_df, [STATION]
    )

    parsed_time = col(TIME)
    is_instant = isnotnull("_offset")
    utc = lit("UTC")
    alias_map = create_map(
        *(lit(name) for pair in _ZONE_ALIASES.items() for name in pair)
    )
    zone = coalesce(try_element_at(alias_map, col("time_zone")), "time_zone")
    instant = parsed_time - make_dt_interval(mins="_offset")
    converted_cols = {
        "is_instant": is_instant,
        TIME: coalesce(convert_timezone(utc, zone, instant), parsed_time),
        "utc_datetime": coalesce(instant, convert_timezone(zone, utc, parsed_time)),
    }
    return joined_df.withColumns(converted_cols).drop("_offset")


def stations_without_zone(lines_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return stations from either input that have no valid time zone, with their line counts."""
    listed_df = station_zones(stations_df).withColumn("is_listed", lit(True))
    line_counts_df = lines_df.groupBy(STATION).agg(count("*").alias("lines"))
    missing_zone_df = listed_df.join(line_counts_df, STATION, "full").filter(
        "time_zone is null"
    )
    return missing_zone_df.drop("time_zone").fillna({"is_listed": False, "lines": 0})
