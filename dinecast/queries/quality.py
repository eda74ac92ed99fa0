"""Data quality queries: missing values, duplicates and rows dropped at each step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.operators import profiling
from dinecast.operators.rows import union_all
from dinecast.plans import audits, panel
from dinecast.plans.cohort import (
    select_city_listings,
    join_reviews_to_listings,
    select_study_reviews,
)
from dinecast.plans.features import build_daily_features
from dinecast.plans.weather import normalize_archived_weather
from dinecast.queries import inputs
from dinecast.sources.tables import read_table, read_tables

_ARCHIVE_TABLES = ("businesses", "reviews", "weather_days")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs and empty strings in every column of the three archive tables."""
    profiles = {
        name: profiling.profile_missing_values(
            read_table(spark, data_dir, name).drop("src_pos")
        )
        for name in _ARCHIVE_TABLES
    }
    return union_all(
        profile.select(lit(name).alias("source_table"), "*")
        for name, profile in profiles.items()
    )


def duplicate_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate review IDs, distinguishing harmless duplicates from edits that would affect demand."""
    return audits.classify_duplicate_reviews(read_table(spark, data_dir, "reviews"))


def review_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly demand completeness by arrival delay, to help decide when to publish."""
    return audits.arrival_delays(read_table(spark, data_dir, "reviews"))


def business_activity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Reconcile listings with reviews and classify businesses as active, quiet, unreviewed or unlisted."""
    return audits.business_activity(
        *read_tables(spark, data_dir, "businesses", "reviews"), study
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the row count after each cleaning step and the number of duplicates removed."""
    businesses, reviews, weather_days = read_tables(spark, data_dir, *_ARCHIVE_TABLES)
    listings = select_city_listings(businesses, study)
    yearly_counts = audits.reviews_per_year(reviews, listings)
    study_reviews = select_study_reviews(reviews, listings, study)
    return audits.cleaning_funnel(
        businesses,
        reviews,
        normalize_archived_weather(weather_days),
        yearly_counts,
        study_reviews,
        study,
    )


def date_coverage(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the date ranges of city reviews, cohort demand and weather. Weather should cover the demand range."""
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    tables = {
        "city_reviews": join_reviews_to_listings(
            reviews, select_city_listings(businesses, study)
        ),
        "daily_demand": inputs.cohort_demand(spark, data_dir, study).demand,
        "weather": inputs.weather(spark, data_dir).withColumnRenamed(
            "weather_date", "date"
        ),
    }
    range_aggs = profiling.date_range_aggs("date")
    return union_all(
        df.agg(lit(name).alias("table_name"), *range_aggs)
        for name, df in tables.items()
    )


def weather_gaps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report runs of consecutive days with no weather data in the cohort's date range, and the demand affected."""
    return audits.find_weather_gaps(
        inputs.cohort_demand(spark, data_dir, study).demand,
        inputs.weather(spark, data_dir),
    )


def feature_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise the daily features in one row: table sizes, coverage, rows missing weather and holiday rows."""
    restaurants, demand = inputs.cohort_demand(spark, data_dir, study)
    features = build_daily_features(
        restaurants, demand, inputs.weather(spark, data_dir)
    )
    return audits.feature_audit(restaurants, demand, features)


def weekly_drop_reasons(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the weeks dropped from the model input per restaurant, broken down by which value is missing."""
    return panel.summarize_drop_reasons(
        inputs.load_daily_features(spark, data_dir, study)
    )


def weekly_target_summary(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise the distribution of the target variable, the weekly review count."""
    weekly_panel = panel.build_weekly_panel(
        inputs.load_daily_features(spark, data_dir, study)
    )
    return profiling.describe_counts(weekly_panel, panel.TARGET, "week_count")
