"""Build the daily weather table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dinecast import schemas
from dinecast.functions.dates import parse_date
from dinecast.operators.rows import dedupe_keep_first, nullify_non_finite

# Maps weather archive column names to the names used in this library.
ARCHIVE_COLUMNS = {
    "time": "weather_date",
    "temperature_2m_max": "temp_max",
    "temperature_2m_mean": "temp_avg",
    "temperature_2m_min": "temp_min",
    "precipitation_sum": "precipitation",
}
REQUIRED_COLUMNS = ("weather_date", "temp_avg", "precipitation")


def normalize_archived_weather(weather_days: DataFrame) -> DataFrame:
    """Convert archived rows to the weather file readers' output schema, keeping duplicates and incomplete rows."""
    renamed = nullify_non_finite(weather_days).withColumnsRenamed(ARCHIVE_COLUMNS)
    return renamed.withColumn("weather_date", parse_date("weather_date"))


def prepare_weather(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the first complete reading per day, so a later reading can replace an incomplete one."""
    complete_readings = readings.dropna(subset=list(REQUIRED_COLUMNS))
    return dedupe_keep_first(complete_readings, [*by, "weather_date"]).select(
        *by, *schemas.WEATHER.names
    )
