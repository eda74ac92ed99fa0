"""Intermediate pipeline steps, for debugging dropped records and tracing feature lineage."""

from pyspark.sql import DataFrame, SparkSession

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.jobs.feature_build import EXPORT_NAME
from dinecast.operators.ordering import preview
from dinecast.operators.profiling import count_by_key
from dinecast.operators.rows import (
    filter_category,
    filter_year_range,
    nullify_non_finite,
)
from dinecast.plans import cohort, features, panel, records
from dinecast.plans.weather import normalize_archived_weather
from dinecast.queries import inputs
from dinecast.sources.csv_files import read_csv_inferred, write_csv
from dinecast.sources.tables import read_table
from dinecast.spatial.competition import competition_stats
from dinecast.workspace import materialize, new_output_path


def restaurant_listings(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return business records in the restaurant category across all cities, including duplicates."""
    return nullify_non_finite(
        filter_category(read_table(spark, data_dir, "businesses"), study.category)
    )


def city_listings(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the study city's restaurant records that have an ID, including duplicates."""
    return nullify_non_finite(
        cohort.select_city_listings(read_table(spark, data_dir, "businesses"), study)
    )


def usable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a review ID, a business ID and a valid date, including duplicates."""
    return records.filter_valid_reviews(read_table(spark, data_dir, "reviews"))


def city_reviews(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return valid reviews of the city's restaurants across all years, including duplicates."""
    reviews = read_table(spark, data_dir, "reviews").drop("text")
    return cohort.join_reviews_to_listings(
        reviews, city_listings(spark, data_dir, study)
    ).select(*reviews.columns)


def reviews_in_years(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the city's reviews within the study period, including duplicates."""
    reviews = read_table(spark, data_dir, "reviews").drop("text")
    reviews_in_period = filter_year_range(
        reviews, "date", study.first_year, study.last_year
    )
    return cohort.join_reviews_to_listings(
        reviews_in_period, city_listings(spark, data_dir, study)
    ).select(*reviews.columns)


def deduplicated_reviews(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Clean the city's reviews in the study period and deduplicate by ID, keeping low-activity restaurants."""
    return cohort.select_study_reviews(
        read_table(spark, data_dir, "reviews"),
        city_listings(spark, data_dir, study),
        study,
    )


def reviews_per_restaurant(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count reviews for each reviewed restaurant in the city. This count determines cohort eligibility."""
    counts = count_by_key(deduplicated_reviews(spark, data_dir, study), ["business_id"])
    return counts.withColumnRenamed("row_count", "review_count")


def demand_preview(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the five earliest rows of the cohort's daily demand."""
    return preview(
        inputs.cohort_demand(spark, data_dir, study).demand, ["date", "business_id"]
    )


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived weather with normalized column names and types, including incomplete and duplicate records."""
    return normalize_archived_weather(read_table(spark, data_dir, "weather_days"))


def demand_with_calendar(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join the cohort's daily demand with calendar features only."""
    demand = inputs.cohort_demand(spark, data_dir, study).demand
    return _order_feature_columns(
        features.join_calendar(demand, features.build_calendar(demand))
    )


def demand_with_weather(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join the cohort's daily demand with weather features only."""
    demand = inputs.cohort_demand(spark, data_dir, study).demand
    return _order_feature_columns(
        features.join_weather(demand, inputs.weather(spark, data_dir))
    )


def demand_with_restaurants(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join the cohort's daily demand with restaurant attributes and cuisine flags only."""
    restaurants, demand = inputs.cohort_demand(spark, data_dir, study)
    return _order_feature_columns(features.join_restaurants(demand, restaurants))


def demand_with_competition(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join the cohort's daily demand with competition features only."""
    restaurants, demand = inputs.cohort_demand(spark, data_dir, study)
    locations = materialize(
        restaurants.select("business_id", "latitude", "longitude", "stars")
    )
    return features.join_competition(demand, competition_stats(locations))


def reread_features(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Round-trip the daily features through CSV with schema inference to reproduce the training input."""
    output_path = output_dir or new_output_path(spark, "export")
    write_csv(
        inputs.load_daily_features(spark, data_dir, study), output_path, EXPORT_NAME
    )
    return read_csv_inferred(spark, f"{output_path}/{EXPORT_NAME}", schemas.FEATURES)


def weekly_rollup(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate the cohort's daily features by restaurant and week, including incomplete weeks."""
    return panel.weekly_rollup(inputs.load_daily_features(spark, data_dir, study))


def lag_weekly(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add the previous active week's count to the weekly rollup, producing the unfiltered panel."""
    return panel.add_weekly_lag(weekly_rollup(spark, data_dir, study))


def _order_feature_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*sorted(rows.columns, key=schemas.FEATURES.names.index))
