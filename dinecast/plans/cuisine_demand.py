"""Cuisine demand by weather, holiday, season and day of the week.

A review counts once for each of its restaurant's cuisines and once for the 'all' rollup. Demand is
aggregated by cuisine before joining to weather or holiday dates, leaving at most 21 rows per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    date_add,
    desc,
    explode,
    lit,
    make_date,
    row_number,
    try_divide,
    when,
    year,
)

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.functions import dates
from dinecast.functions.cuisines import CUISINE_PATTERNS, cuisine_names
from dinecast.functions.weather import weather_flags
from dinecast.operators.rows import filter_year_range

ALL_CUISINES = "all"

# A holiday is compared with the same weekday in the four weeks before and after it.
_COMPARISON_OFFSETS = (-28, -21, -14, -7, 7, 14, 21, 28)


def weather_effect(
    restaurants: DataFrame,
    demand: DataFrame,
    weather: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute reviews per day by cuisine and weather condition, and the lift over dry, non-freezing days."""
    flags = weather_flags()
    rain_level = when(flags["heavy_precipitation"] == 1, "heavy").when(
        flags["has_precipitation"] == 1, "light"
    )
    days = filter_year_range(
        weather, "weather_date", study.first_year, study.last_year
    ).select(
        col("weather_date").alias("date"),
        rain_level.otherwise("dry").alias("rain"),
        flags["is_freezing"].alias("is_freezing"),
    )
    condition_stats = (
        _daily_reviews_per_cuisine(days, restaurants, demand)
        .groupBy("cuisine", "rain", "is_freezing")
        .agg(F.count("*").alias("day_count"), F.sum("reviews").alias("review_count"))
    )
    rate = col("review_count") / col("day_count")
    is_baseline = (col("rain") == "dry") & (col("is_freezing") == 0)
    baseline_rate = F.max(when(is_baseline, rate)).over(Window.partitionBy("cuisine"))
    return condition_stats.withColumns(
        {"reviews_per_day": rate, "lift": try_divide(rate, baseline_rate)}
    )


def holiday_lift(
    restaurants: DataFrame, demand: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute review lift per cuisine and holiday over the mean of nearby non-holidays on the same weekday."""
    years = demand.sparkSession.range(
        study.first_year, study.last_year + 1, numPartitions=1
    )
    holiday_dates = [
        make_date(col("id").cast("int"), lit(month), lit(day))
        for month, day in dates.HOLIDAYS
    ]
    comparison_dates = [
        date_add("holiday_date", offset) for offset in (0, *_COMPARISON_OFFSETS)
    ]
    is_target_holiday = col("date") == col("holiday_date")
    days = (
        years.select(explode(array(*holiday_dates)).alias("holiday_date"))
        .withColumn("date", explode(array(*comparison_dates)))
        .filter(is_target_holiday | (dates.is_holiday("date") == 0))
        .transform(filter_year_range, "date", study.first_year, study.last_year)
    )
    return (
        _daily_reviews_per_cuisine(days, restaurants, demand)
        .groupBy("cuisine", "holiday_date")
        .agg(
            F.sum(when(is_target_holiday, col("reviews"))).alias("review_count"),
            avg(when(~is_target_holiday, col("reviews"))).alias("usual_reviews"),
        )
        .withColumn("lift", try_divide("review_count", "usual_reviews"))
    )


def seasonal_demand(restaurants: DataFrame, demand: DataFrame) -> DataFrame:
    """Aggregate reviews by cuisine, calendar year and season, with the weekend share and a peak season flag."""
    count = col("daily_review_count")
    per_restaurant = demand.groupBy(
        "business_id", year("date").alias("year"), dates.season("date").alias("season")
    )
    totals = per_restaurant.agg(
        F.sum(count).alias("reviews"),
        F.sum(count * dates.is_weekend("date")).alias("weekend"),
    )
    season_stats = (
        _explode_by_cuisine(totals, restaurants)
        .groupBy("cuisine", "year", "season")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.count("*").alias("restaurant_count"),
            (F.sum("weekend") / F.sum("reviews")).alias("weekend_share"),
        )
    )
    year_window = Window.partitionBy("cuisine", "year")
    return season_stats.withColumns(
        {
            "year_share": col("review_count") / F.sum("review_count").over(year_window),
            "is_peak": row_number().over(
                year_window.orderBy(desc("review_count"), "season")
            )
            == 1,
        }
    )


def weekday_demand(restaurants: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute each cuisine's review count and share by day of the week, omitting days without reviews."""
    day_cols = [
        dates.date_parts("date")["day_of_week"].alias("day_of_week"),
        dates.day_name("date").alias("day_name"),
    ]
    totals = demand.groupBy("business_id", *day_cols).agg(
        F.sum("daily_review_count").alias("reviews")
    )
    by_weekday = _explode_by_cuisine(totals, restaurants).groupBy(
        "cuisine", "day_of_week", "day_name"
    )
    share = col("review_count") / F.sum("review_count").over(
        Window.partitionBy("cuisine")
    )
    return by_weekday.agg(F.sum("reviews").alias("review_count")).withColumn(
        "week_share", share
    )


def _cuisine_labels() -> Column:
    return array_append(cuisine_names("categories"), ALL_CUISINES)


def _explode_by_cuisine(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    cuisine_lookup = restaurants.select(
        "business_id", _cuisine_labels().alias("cuisines")
    )
    return df.join(cuisine_lookup, "business_id").withColumn(
        "cuisine", explode("cuisines")
    )


def _daily_reviews_per_cuisine(
    days: DataFrame, restaurants: DataFrame, demand: DataFrame
) -> DataFrame:
    """Repeat each row of `days` per cuisine in `restaurants`, adding that date's `reviews` count (0 if none)."""
    distinct_cuisines = restaurants.select(
        explode(_cuisine_labels()).alias("cuisine")
    ).distinct()
    grouped_demand = _explode_by_cuisine(demand, restaurants).groupBy("cuisine", "date")
    return (
        days.withColumn("cuisine", explode(lit([*CUISINE_PATTERNS, ALL_CUISINES])))
        .join(distinct_cuisines, "cuisine", "left_semi")
        .join(
            grouped_demand.agg(F.sum("daily_review_count").alias("reviews")),
            ["cuisine", "date"],
            "left",
        )
        .fillna(0, "reviews")
    )
