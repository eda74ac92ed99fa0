"""Loaders that build the study's main tables directly from the archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dinecast.config import Study
from dinecast.operators.series import daily_demand
from dinecast.plans import cohort, features, panel, records
from dinecast.plans.weather import normalize_archived_weather, prepare_weather
from dinecast.sources.tables import read_table, read_tables
from dinecast.sources.weather_files import read_weather_folder, write_weather_folder
from dinecast.workspace import materialize, new_scratch_path


def load_all_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load restaurants from all cities and materialize them for reuse."""
    restaurants = records.deduplicate_restaurants(
        read_table(spark, data_dir, "businesses")
    )
    return materialize(
        restaurants.select(
            "business_id", "latitude", "longitude", "stars", "categories"
        )
    )


def load_all_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily demand for every business ID across all years."""
    return daily_demand(
        records.distinct_reviews(read_table(spark, data_dir, "reviews"))
    )


def load_cohort_tables(
    spark: SparkSession, data_dir: str, study: Study
) -> cohort.Cohort:
    """Load the cohort's restaurants and reviews."""
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    return cohort.prepare_cohort(
        cohort.select_city_listings(businesses, study), reviews, study
    )


def cohort_demand(
    spark: SparkSession, data_dir: str, study: Study
) -> cohort.CohortDemand:
    """Load the cohort's restaurants and daily demand."""
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    return cohort.prepare_cohort_demand(
        cohort.select_city_listings(businesses, study), reviews, study
    )


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the archived weather data."""
    return prepare_weather(
        normalize_archived_weather(read_table(spark, data_dir, "weather_days"))
    )


def load_delivered_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uncleaned readings from each city's delivered weather file."""
    staging_dir = new_scratch_path(spark, "weather-files")
    write_weather_folder(read_table(spark, data_dir, "weather_lines"), staging_dir)
    return read_weather_folder(spark, staging_dir)


def load_daily_features(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Load the cohort's daily features."""
    return features.build_daily_features(
        *cohort_demand(spark, data_dir, study), weather(spark, data_dir)
    )


def design_matrix(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Load the cohort's design matrix: weekly rows without nulls, with encoded features and split labels."""
    return panel.design_matrix(
        panel.build_weekly_panel(load_daily_features(spark, data_dir, study)),
        study.test_year,
    )
