"""The daily feature table: demand enriched with history, calendar, weather, restaurant and competition features.

Every lookup is a left join to a table with unique join keys, so demand rows are never duplicated or dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dinecast import schemas
from dinecast.functions import dates
from dinecast.functions.cuisines import CUISINE_COLUMNS, cuisine_flags
from dinecast.functions.weather import weather_flags
from dinecast.operators.joins import join_lookup
from dinecast.operators.series import demand_history
from dinecast.spatial.competition import competition_stats
from dinecast.workspace import materialize

_PROFILE_COLUMNS = {
    "name": "restaurant_name",
    "stars": "restaurant_stars",
    "review_count": "total_review_count",
}

# Columns that distinguish rows with the same date.
_PARTITION_KEYS = ("business_id",)


def distinct_dates(demand: DataFrame) -> DataFrame:
    """Return the distinct demand dates as `calendar_date`."""
    return demand.select(col("date").alias("calendar_date")).distinct()


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return the eight calendar feature expressions for a date column."""
    return {
        **dates.date_parts(date_col),
        "day_name": dates.day_name(date_col),
        "is_weekend": dates.is_weekend(date_col),
        "season": dates.season(date_col),
        "is_holiday": dates.is_holiday(date_col),
    }


def build_calendar(demand: DataFrame) -> DataFrame:
    """Build a date dimension with the weekday, month, season and holiday flag for each demand date."""
    return (
        distinct_dates(demand)
        .withColumns(calendar_columns("calendar_date"))
        .select(*schemas.CALENDAR.names)
    )


def join_calendar(demand: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add calendar columns by joining `calendar` if provided, or by deriving them from the date."""
    if calendar is None:
        return demand.withColumns(calendar_columns("date"))
    return join_lookup(
        demand,
        calendar.withColumnRenamed("calendar_date", "date"),
        ["date"],
        "left",
        spread=_PARTITION_KEYS,
    )


def join_weather(
    demand: DataFrame, weather: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add daily weather measurements and flags. Dates without weather get null measurements and zero flags."""
    daily_weather = weather.withColumnRenamed("weather_date", "date")
    return join_lookup(
        demand, daily_weather, [*by, "date"], "left", spread=_PARTITION_KEYS
    ).withColumns(weather_flags())


def join_restaurants(
    demand: DataFrame, restaurants: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add restaurant attributes and cuisine flags. Flags are computed once per restaurant rather than per day."""
    profiles = restaurants.withColumnsRenamed(_PROFILE_COLUMNS).withColumns(
        cuisine_flags("categories")
    )
    return demand.join(profiles, [*by, "business_id"], "left").fillna(
        0, list(CUISINE_COLUMNS)
    )


def join_competition(
    demand: DataFrame, competition: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the count and mean rating of each restaurant's nearby competitors."""
    return demand.join(competition, [*by, "business_id"], "left")


def join_features(
    demand: DataFrame,
    weather: DataFrame,
    restaurants: DataFrame,
    competition: DataFrame,
    calendar: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assemble the 51 feature columns. The history windows and both business joins share one shuffle of `demand`."""
    return (
        demand.transform(join_weather, weather, by)
        .transform(demand_history, by)
        .transform(join_competition, competition, by)
        .transform(join_restaurants, restaurants, by)
        .transform(join_calendar, calendar)
        .select(*by, *schemas.FEATURES.names)
    )


def build_daily_features(
    restaurants: DataFrame,
    demand: DataFrame,
    weather: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the daily feature table for a cohort. Only restaurants in the cohort count as competitors."""
    restaurants = materialize(restaurants)
    return join_features(
        demand, weather, restaurants, competition_stats(restaurants, by), by=by
    )
