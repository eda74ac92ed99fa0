"""Precipitation and freezing-temperature flags."""

from pyspark.sql import Column

from dinecast.functions.values import ColumnOrName, as_column, to_flag

# Thresholds for heavy rain (daily total above) and freezing (daily mean temperature below).
HEAVY_RAIN_INCHES = 0.1
FREEZING_FAHRENHEIT = 32


def weather_flags(
    precipitation: ColumnOrName = "precipitation", temp_avg: ColumnOrName = "temp_avg"
) -> dict[str, Column]:
    """Return the three 0/1 weather flags. Nulls and values exactly at the threshold produce 0."""
    return {
        "has_precipitation": to_flag(as_column(precipitation) > 0),
        "heavy_precipitation": to_flag(as_column(precipitation) > HEAVY_RAIN_INCHES),
        "is_freezing": to_flag(as_column(temp_avg) < FREEZING_FAHRENHEIT),
    }
