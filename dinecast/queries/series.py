"""Demand time series queries, from daily counts to the design matrix used for training."""

from pyspark.sql import DataFrame, SparkSession

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.operators import series
from dinecast.plans import panel
from dinecast.plans.features import build_calendar
from dinecast.plans.records import distinct_reviews
from dinecast.queries import inputs
from dinecast.schemas import BUSINESS_WEEK_KEY
from dinecast.sources.tables import read_table


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviews per business and day across the whole archive."""
    return inputs.load_all_demand(spark, data_dir)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension (weekday, month, season and holiday flag) for every date with demand."""
    return build_calendar(distinct_reviews(read_table(spark, data_dir, "reviews")))


def demand_trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with its lagged count and moving averages over the last 7, 14 and 30 active days."""
    return series.demand_history(inputs.load_all_demand(spark, data_dir))


def calendar_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with moving averages over 7, 14 and 30 calendar days, counting missing days as zero."""
    return series.add_calendar_day_means(inputs.load_all_demand(spark, data_dir))


def weekly_demand_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per business and ISO week, with the previous active week's count and the weeks elapsed since."""
    return series.weekly_demand(inputs.load_all_demand(spark, data_dir)).select(
        *BUSINESS_WEEK_KEY,
        "week_start",
        "weekly_review_count",
        "active_days",
        "prev_week_review_count",
        "weeks_since_previous",
    )


def dense_weekly_demand(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the cohort's weekly demand with missing weeks zero-filled."""
    return series.fill_missing_weeks(
        series.weekly_demand(inputs.cohort_demand(spark, data_dir, study).demand)
    )


def restaurant_demand_trends(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit a linear trend to each restaurant's zero-filled weekly demand and label it growing, fading or flat."""
    return series.compute_demand_trends(dense_weekly_demand(spark, data_dir, study))


def ratings_as_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's point-in-time review count and mean rating as of the start of each week."""
    reviews = read_table(spark, data_dir, "reviews").drop(
        "user_id", "useful", "funny", "cool"
    )
    return series.ratings_as_of_week(distinct_reviews(reviews))


def weekly_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate the cohort's daily features into a 43-column panel with one row per complete restaurant-week."""
    return panel.build_weekly_panel(inputs.load_daily_features(spark, data_dir, study))


def design_matrix(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the weekly panel as 43 model features and a target, with a train/test split by year."""
    return inputs.design_matrix(spark, data_dir, study)
