"""Market aggregations: restaurant counts by location and category, and demand by competition level and city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    desc,
    explode,
    median,
    size,
    split,
    transform,
    trim,
    when,
)

from dinecast.functions.cuisines import cuisine_names
from dinecast.functions.values import ascii_lower, is_non_empty
from dinecast.operators.ordering import with_row_number, get_top_rows
from dinecast.operators.profiling import count_by_key
from dinecast.schemas import CITY_KEY
from dinecast.spatial.competition import competition_stats
from dinecast.workspace import materialize

# Maps each bucket label to its minimum neighbour count.
COMPETITION_BUCKETS = {"50+": 50, "20-49": 20, "5-19": 5, "1-4": 1, "0": 0}


def top_locations(df: DataFrame, count: int = 20) -> DataFrame:
    """Return the top cities by row count, without normalising their names. Ties are broken by city and state."""
    return get_top_rows(
        count_by_key(df, CITY_KEY), [desc("row_count"), *CITY_KEY], count
    )


def category_frequencies(restaurants: DataFrame) -> DataFrame:
    """Rank category tags by restaurant count and mark those that map to a cuisine flag."""
    tags = array_distinct(
        transform(split(ascii_lower("categories"), ","), lambda tag: trim(tag))
    )
    exploded_tags = restaurants.select(explode(tags).alias("tag")).filter(
        is_non_empty("tag")
    )
    ranked = with_row_number(
        count_by_key(exploded_tags, ["tag"]), "position", [desc("row_count"), "tag"]
    )
    return ranked.select(
        "tag",
        col("row_count").alias("restaurant_count"),
        (col("row_count") / restaurants.agg(F.count("*")).scalar()).alias("share"),
        col("position").cast("int"),
        (size(cuisine_names("tag")) > 0).alias("is_flagged"),
    )


def demand_by_competition(restaurants: DataFrame, demand: DataFrame) -> DataFrame:
    """Aggregate per-restaurant review counts by competition bucket and rating relative to the neighbour average."""
    restaurants = materialize(
        restaurants.select("business_id", "latitude", "longitude", "stars")
    )
    neighbor_count, stars, avg_stars = map(
        col, ("nearby_restaurant_count", "stars", "avg_nearby_stars")
    )
    bucket = coalesce(
        *[
            when(neighbor_count >= minimum, label)
            for label, minimum in COMPETITION_BUCKETS.items()
        ]
    )
    relative_rating = (
        when(stars > avg_stars, "above")
        .when(stars == avg_stars, "equal")
        .when(stars < avg_stars, "below")
    )
    review_totals = demand.groupBy("business_id").agg(
        F.sum("daily_review_count").alias("reviews")
    )
    return (
        restaurants.join(competition_stats(restaurants), "business_id")
        .join(review_totals, "business_id")
        .groupBy(
            bucket.alias("crowding"),
            relative_rating.otherwise("unknown").alias("standing"),
        )
        .agg(
            F.count("*").alias("restaurant_count"),
            F.sum("reviews").alias("review_count"),
            avg("reviews").alias("mean_reviews"),
            # The median's aggregation buffer holds one entry per distinct count, not per restaurant.
            median("reviews").alias("median_reviews"),
        )
    )


def city_weather_demand(
    restaurants: DataFrame, demand: DataFrame, city_weather: DataFrame
) -> DataFrame:
    """Left-join each city's daily weather to its restaurant demand, filling missing counts with zero."""
    demand_with_city = demand.join(
        restaurants.select("business_id", *CITY_KEY), "business_id"
    )
    city_demand = demand_with_city.groupBy(*CITY_KEY, "date").agg(
        F.sum("daily_review_count").alias("review_count"),
        F.count("*").alias("restaurant_count"),
    )
    daily_weather = city_weather.select(
        *CITY_KEY, col("weather_date").alias("date"), "temp_avg", "precipitation"
    )
    return daily_weather.join(city_demand, [*CITY_KEY, "date"], "left").fillna(
        0, ["review_count", "restaurant_count"]
    )
