"""Queries for selecting a cohort's city and years and building its cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.functions import cuisines
from dinecast.functions.weather import weather_flags
from dinecast.jobs.cities import write_city_cohorts
from dinecast.operators.rows import filter_category
from dinecast.plans import audits, markets
from dinecast.plans.cohort import select_city_listings
from dinecast.plans.records import deduplicate_businesses, deduplicate_restaurants
from dinecast.queries import inputs
from dinecast.sources.tables import read_table, read_tables
from dinecast.workspace import new_output_path


def top_restaurant_cities(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the 20 cities with the most restaurant records, to help choose the study city."""
    restaurants = filter_category(
        read_table(spark, data_dir, "businesses"), study.category
    )
    return markets.top_locations(restaurants).withColumnRenamed(
        "row_count", "restaurant_rows"
    )


def reviews_per_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the city's restaurant reviews per calendar year, including duplicates, to help choose the study years."""
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    return audits.reviews_per_year(reviews, select_city_listings(businesses, study))


def category_frequencies(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank restaurant category tags by frequency to identify common tags with no cuisine flag."""
    return markets.category_frequencies(
        deduplicate_restaurants(read_table(spark, data_dir, "businesses"), study)
    )


def cuisine_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cuisine flags for every business, including non-restaurants."""
    businesses = deduplicate_businesses(read_table(spark, data_dir, "businesses"))
    return businesses.withColumns(cuisines.cuisine_flags("categories")).select(
        "business_id", *cuisines.CUISINE_COLUMNS
    )


def cohort_restaurants(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return cleaned records for the city's restaurants that meet the minimum review count in the study period."""
    return inputs.cohort_demand(spark, data_dir, study).restaurants


def cohort_reviews(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the cleaned reviews of the city's active restaurants, which feed all features and models."""
    return inputs.load_cohort_tables(spark, data_dir, study).reviews


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete weather record per day, with rain and frost flags."""
    return inputs.weather(spark, data_dir).withColumns(weather_flags())


def all_city_cohorts(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and write the cohorts for all cities at once, and return the size of each."""
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    return write_city_cohorts(
        businesses, reviews, output_dir or new_output_path(spark, "city-cohorts"), study
    )
