"""Build the weekly panel and the design matrix used for model training.

Weekly aggregates cover only days with reviews. A week's moving averages therefore include its own
earlier days, and its total precipitation grows with its number of active days. Models trained on this
panel are explanatory; `dinecast.models.forecast` predicts demand using only data available in advance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    when,
    zeroifnull,
)

from dinecast import schemas
from dinecast.functions.cuisines import CUISINE_COLUMNS
from dinecast.functions.dates import SEASONS, iso_year_week
from dinecast.functions.values import to_flag, array_mode
from dinecast.operators.joins import join_lookup
from dinecast.operators.rows import drop_null_rows
from dinecast.schemas import BUSINESS_WEEK_KEY
from dinecast.workspace import materialize

TARGET = "weekly_review_count"
MODEL_FEATURES = tuple(schemas.MODEL_INPUTS.names)

_SEASON_NAMES = sorted(SEASONS)
_ENCODED_SEASONS = _SEASON_NAMES[1:]
_PROFILE_COLUMNS = ("restaurant_stars", "total_review_count")
_COMPETITION_COLUMNS = ("nearby_restaurant_count", "avg_nearby_stars")

# Each feature is in exactly one group.
FEATURE_GROUPS = {
    "history": ("prev_week_review_count", "moving_avg_14_day", "moving_avg_30_day"),
    "calendar": ("week", "month", "year", "is_holiday", "num_holiday_days")
    + tuple(f"season_{season}" for season in _ENCODED_SEASONS),
    "weather": (*schemas.WEATHER_VALUES.names, *schemas.WEATHER_FLAGS.names),
    "profile": _PROFILE_COLUMNS,
    "competition": _COMPETITION_COLUMNS,
    "cuisine": CUISINE_COLUMNS,
}


def group_mode(column: str) -> Column:
    """Return the mode of a numeric column over a week's days, ignoring nulls. Ties resolve to the smallest value.

    Using one aggregate per weekday preserves whole-stage codegen; Spark's `mode` holds a map per group.
    """
    weekday_aggs = ", ".join(
        f"max(if(weekday(date) = {weekday}, `{column}`, NULL))" for weekday in range(7)
    )
    return array_mode(expr(f"array({weekday_aggs})"))


def first_non_null(column: str, order_by: str = "date") -> Column:
    """Return the first non-null value of `column`, ordered by `order_by`."""
    return min_by(column, when(isnotnull(column), col(order_by)))


def weekly_rollup(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily features by business and ISO week. All aggregates ignore nulls."""
    seasons = lit(_SEASON_NAMES)
    aggs = {
        TARGET: F.sum("daily_review_count"),
        "month": first_non_null("month"),
        "season": get(seasons, group_mode("season_number")),
        "temp_max": F.max("temp_max"),
        "temp_avg": avg("temp_avg"),
        "temp_min": F.min("temp_min"),
        "weather_code": group_mode("weather_code"),
        "precipitation": zeroifnull(F.sum("precipitation")),
        **{name: F.max(name) for name in (*schemas.WEATHER_FLAGS.names, "is_holiday")},
        "num_holiday_days": F.sum("is_holiday"),
        "moving_avg_14_day": avg("moving_avg_14_day"),
        "moving_avg_30_day": avg("moving_avg_30_day"),
        # These columns are constant per business.
        **{
            name: F.max(name)
            for name in (*_PROFILE_COLUMNS, *_COMPETITION_COLUMNS, *CUISINE_COLUMNS)
        },
    }
    season_number = array_position(seasons, col("season")).cast("int") - 1
    daily_df = features.withColumns(
        {**iso_year_week("date"), "season_number": season_number}
    )
    return (
        daily_df.groupBy(*by, *BUSINESS_WEEK_KEY)
        .agg(*aggs.values())
        .toDF(*by, *BUSINESS_WEEK_KEY, *aggs)
    )


def add_weekly_lag(weekly_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the review count from each business's previous week with reviews, across gaps and year boundaries."""
    window = Window.partitionBy(*by, "business_id").orderBy("year", "week")
    return weekly_df.withColumn("prev_week_review_count", lag(TARGET).over(window))


def build_weekly_panel(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the weekly panel and drop rows with nulls. A dropped week still supplies the next week's lag value."""
    return drop_null_rows(add_weekly_lag(weekly_rollup(features, by), by))


def summarize_drop_reasons(features: DataFrame) -> DataFrame:
    """Count each business's dropped weeks by first matching reason, along with the total reviews lost."""
    required_columns = {
        "first_weeks": ["prev_week_review_count"],
        "no_neighbor_weeks": ["avg_nearby_stars"],
        "no_profile_weeks": _PROFILE_COLUMNS,
        "no_weather_weeks": schemas.WEATHER_VALUES.names,
    }
    reasons = [
        when(isnull(column), reason)
        for reason, columns in required_columns.items()
        for column in columns
    ]
    status = col("fate")
    weekly_df = add_weekly_lag(weekly_rollup(features)).withColumn(
        "fate", coalesce(*reasons, lit("kept_weeks"))
    )
    return weekly_df.groupBy("business_id").agg(
        count("*").alias("total_weeks"),
        *[
            count_if(status == name).alias(name)
            for name in (*required_columns, "kept_weeks")
        ],
        F.sum(when(status != "kept_weeks", col(TARGET))).alias("lost_reviews"),
    )


def one_hot_encode(
    df: DataFrame,
    column: str,
    levels: Sequence[str],
    by: Sequence[str] = (),
    base_level: str | None = None,
) -> DataFrame:
    """Add a 0/1 indicator column per level. `base_level` (default: the minimum observed value) encodes as all zeros."""
    min_level = F.min(column).alias("_base")
    if base_level is not None:
        with_base = df.withColumn("_base", lit(base_level))
    elif by:
        with_base = join_lookup(
            df, materialize(df.groupBy(*by).agg(min_level)), by, spread=df.columns
        )
    else:
        with_base = df.withColumn("_base", lit(df.agg(min_level).first()[0]))
    is_encoded = col(column) != col("_base")
    dummies = {
        f"{column}_{level}": to_flag(is_encoded & (col(column) == level))
        for level in levels
    }
    return with_base.withColumns(dummies).drop("_base")


def split_by_year(test_year: int) -> Column:
    """Return the split label: 'train' before the ISO test year, 'test' during it and 'unused' after it."""
    return (
        when(col("year") < test_year, "train")
        .when(col("year") == test_year, "test")
        .otherwise("unused")
    )


def design_matrix(
    panel: DataFrame, test_year: int, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the panel and return each week's `split` label, target and 43 unscaled features."""
    return encode_panel(materialize(panel), test_year, by)


def encode_panel(
    panel: DataFrame,
    test_year: int,
    by: Sequence[str] = (),
    base_season: str | None = None,
) -> DataFrame:
    """Build the design matrix from an already materialized panel.

    When scoring with a model trained on another panel, pass the training panel's `base_season`.
    """
    encoded = one_hot_encode(panel, "season", _ENCODED_SEASONS, by, base_season)
    return encoded.withColumn("split", split_by_year(test_year)).select(
        *by, *schemas.DESIGN_MATRIX.names
    )
