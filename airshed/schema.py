"""Column names and types for the hourly time series."""

STATION = "station_id"
TIME = "datetime"
KEY = (STATION, TIME)
LABEL = "us_aqi"

# Sequence number of rows in the load log. It increases with every load.
LOAD_ORDER = "row_id"

# Lineage columns in the raw stage that record each row's source. They are not measures.
PROVENANCE = ("origin", "fetch_id")

# Weather measures in storage order, mapped to the provider's field names.
WEATHER_FIELDS = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "dew_point": "dew_point_2m",
    "apparent_temperature": "apparent_temperature",
    "precipitation": "precipitation",
    "rain": "rain",
    "snowfall": "snowfall",
    "weather_code": "weather_code",
    "pressure_msl": "pressure_msl",
    "surface_pressure": "surface_pressure",
    "cloud_cover": "cloud_cover",
    "visibility": "visibility",
    "wind_speed": "wind_speed_10m",
    "wind_direction": "wind_direction_10m",
    "wind_gusts": "wind_gusts_10m",
}
GASES = ("carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone")
AIR_MEASURES = (*GASES, "uv_index", LABEL)
MEASURES = (*WEATHER_FIELDS, *AIR_MEASURES)
PREDICTORS = tuple(measure for measure in MEASURES if measure != LABEL)

WHOLE_NUMBER_MEASURES = (
    "humidity",
    "weather_code",
    "cloud_cover",
    "wind_direction",
    LABEL,
)

# Measures used for rolling, lag and change features. Excludes the label to prevent target leakage.
TRACKED_MEASURES = (
    "temperature",
    "humidity",
    "wind_speed",
    "pressure_msl",
    "nitrogen_dioxide",
    "ozone",
    "carbon_monoxide",
    "sulphur_dioxide",
)

# Default visibility in metres, used when the provider omits the value.
DEFAULT_VISIBILITY = 10000.0


def storage_type(measure: str) -> str:
    """Return the SQL type used to store a measure in stage tables."""
    return "bigint" if measure in WHOLE_NUMBER_MEASURES else "double"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
