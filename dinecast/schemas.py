"""Schema definitions for every table the library reads or writes."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dinecast.functions.cuisines import CUISINE_COLUMNS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()

CITY_KEY = ("city", "state")
BUSINESS_DAY_KEY = ("business_id", "date")
BUSINESS_WEEK_KEY = ("business_id", "year", "week")


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the columns in `column_types`."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Raw record schemas for the delivered JSON Lines files.
BUSINESS_RECORD = columns(
    business_id=TEXT,
    name=TEXT,
    city=TEXT,
    state=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    stars=DOUBLE,
    review_count=LONG,
    categories=TEXT,
)
REVIEW_RECORD = columns(
    review_id=TEXT,
    business_id=TEXT,
    user_id=TEXT,
    stars=DOUBLE,
    date=TEXT,
    useful=INT,
    funny=INT,
    cool=INT,
)

# Parquet input tables in a data directory. `src_pos` is the row's unique position in source file order.
_SOURCE_POSITION = columns(src_pos=LONG)
INPUT_TABLES = {
    "businesses": columns(_SOURCE_POSITION, BUSINESS_RECORD),
    "reviews": columns(
        _SOURCE_POSITION, REVIEW_RECORD, text=TEXT, received_at=TIMESTAMP
    ),
    "weather_days": columns(
        _SOURCE_POSITION,
        time=TEXT,
        temperature_2m_max=DOUBLE,
        temperature_2m_mean=DOUBLE,
        temperature_2m_min=DOUBLE,
        weather_code=INT,
        precipitation_sum=DOUBLE,
    ),
    "business_lines": columns(_SOURCE_POSITION, line=BinaryType()),
    "review_lines": columns(_SOURCE_POSITION, line=TEXT),
    "weather_lines": columns(_SOURCE_POSITION, city=TEXT, state=TEXT, line=TEXT),
}

# Cleaned tables.
RESTAURANTS = columns(
    business_id=TEXT,
    name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    stars=DOUBLE,
    review_count=LONG,
    categories=TEXT,
)
REVIEWS = columns(
    review_id=TEXT,
    business_id=TEXT,
    user_id=TEXT,
    stars=INT,
    date=DATE,
    useful=INT,
    funny=INT,
    cool=INT,
)
STORED_REVIEWS = columns(
    review_id=TEXT,
    business_id=TEXT,
    user_id=TEXT,
    stars=DOUBLE,
    date=DATE,
    useful=INT,
    funny=INT,
    cool=INT,
)
WEATHER_VALUES = columns(
    temp_max=DOUBLE,
    temp_avg=DOUBLE,
    temp_min=DOUBLE,
    weather_code=INT,
    precipitation=DOUBLE,
)
WEATHER_FLAGS = columns(has_precipitation=INT, heavy_precipitation=INT, is_freezing=INT)
WEATHER = columns(columns(weather_date=DATE), WEATHER_VALUES)

# Derived tables.
DAILY_DEMAND = columns(business_id=TEXT, date=DATE, daily_review_count=LONG)
HISTORY = columns(
    previous_day_review_count=LONG,
    moving_avg_7_day=DOUBLE,
    moving_avg_14_day=DOUBLE,
    moving_avg_30_day=DOUBLE,
)
_DATE_PARTS = columns(
    day_of_week=INT,
    day_of_month=INT,
    day_name=TEXT,
    month=INT,
    year=INT,
    is_weekend=INT,
)
CALENDAR = columns(
    columns(calendar_date=DATE), _DATE_PARTS, season=TEXT, is_holiday=INT
)
COMPETITION = columns(
    business_id=TEXT, nearby_restaurant_count=LONG, avg_nearby_stars=DOUBLE
)
FEATURES = columns(
    DAILY_DEMAND,
    columns(_DATE_PARTS, is_holiday=INT, season=TEXT),
    HISTORY,
    WEATHER_VALUES,
    WEATHER_FLAGS,
    restaurant_name=TEXT,
    restaurant_stars=DOUBLE,
    total_review_count=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    categories=TEXT,
    **dict.fromkeys(CUISINE_COLUMNS, INT),
    nearby_restaurant_count=LONG,
    avg_nearby_stars=DOUBLE,
)

# Model input columns, in feature vector order.
MODEL_INPUTS = columns(
    columns(week=INT, month=INT, year=INT),
    columns(
        prev_week_review_count=LONG, moving_avg_14_day=DOUBLE, moving_avg_30_day=DOUBLE
    ),
    WEATHER_VALUES,
    WEATHER_FLAGS,
    is_holiday=INT,
    num_holiday_days=LONG,
    restaurant_stars=DOUBLE,
    total_review_count=LONG,
    nearby_restaurant_count=LONG,
    avg_nearby_stars=DOUBLE,
    **dict.fromkeys(CUISINE_COLUMNS, INT),
    season_spring=INT,
    season_summer=INT,
    season_winter=INT,
)
DESIGN_MATRIX = columns(
    columns(business_id=TEXT, split=TEXT, weekly_review_count=LONG), MODEL_INPUTS
)
PREDICTIONS = columns(
    business_id=TEXT, year=INT, week=INT, actual=LONG, predicted=DOUBLE
)


class KeyedSchema(NamedTuple):
    """A table schema and its primary key columns."""

    schema: StructType
    keys: tuple[str, ...]


STUDY_TABLES = {
    "restaurants": KeyedSchema(RESTAURANTS, ("business_id",)),
    "reviews": KeyedSchema(REVIEWS, ("review_id",)),
    "weather": KeyedSchema(WEATHER, ("weather_date",)),
    "daily_demand": KeyedSchema(DAILY_DEMAND, BUSINESS_DAY_KEY),
    "calendar": KeyedSchema(CALENDAR, ("calendar_date",)),
    "competition": KeyedSchema(COMPETITION, ("business_id",)),
    "features": KeyedSchema(FEATURES, BUSINESS_DAY_KEY),
}
