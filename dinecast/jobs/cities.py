"""Run the study for multiple cities at once.

City is an additional grouping key rather than a loop variable or unit of work, so a large city's data is
distributed across the cluster. Outputs are partitioned by city; use `read_city_partition` to read one city.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.functions import metrics
from dinecast.functions.values import city_partition_key
from dinecast.models.evaluation import split_train_test
from dinecast.models.least_squares import fit_least_squares, predict_by_group
from dinecast.operators.joins import join_lookup
from dinecast.operators.profiling import date_range_aggs
from dinecast.operators.series import daily_demand
from dinecast.plans.cohort import (
    select_restaurant_listings,
    prepare_cohort,
    prepare_cohort_demand,
)
from dinecast.plans.features import build_daily_features
from dinecast.plans.panel import (
    MODEL_FEATURES,
    TARGET,
    build_weekly_panel,
    design_matrix,
)
from dinecast.plans.weather import prepare_weather
from dinecast.schemas import BUSINESS_WEEK_KEY, CITY_KEY
from dinecast.session import run_concurrently
from dinecast.sources.outputs import write_table
from dinecast.workspace import materialize, scratch_scope

# A training RMSE below this tolerance is treated as an exact fit.
_EXACT_FIT_RMSE = 1e-6


def write_city_cohorts(
    businesses_df: DataFrame,
    reviews_df: DataFrame,
    output_dir: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write cleaned `restaurants/` and `reviews/` for every city, and return one row of summary counts per city."""
    listings_df = select_restaurant_listings(businesses_df, study)
    with scratch_scope(businesses_df.sparkSession):
        cohort = prepare_cohort(listings_df, reviews_df, study, CITY_KEY)
        restaurants_df, cohort_reviews_df = run_concurrently(
            businesses_df.sparkSession,
            partial(_write_by_city, cohort.restaurants, output_dir, "restaurants"),
            partial(_write_by_city, cohort.reviews, output_dir, "reviews"),
        )
    listing_counts_df = listings_df.groupBy(*CITY_KEY).agg(
        count_distinct("business_id").alias("restaurant_count")
    )
    active_counts_df = restaurants_df.groupBy(*CITY_KEY).agg(
        count("*").alias("active_restaurants")
    )
    review_stats_df = (
        daily_demand(cohort_reviews_df, CITY_KEY)
        .groupBy(*CITY_KEY)
        .agg(
            F.sum("daily_review_count").alias("review_rows"),
            count("*").alias("demand_rows"),
            *date_range_aggs("date"),
        )
    )
    return (
        listing_counts_df.join(active_counts_df, list(CITY_KEY), "left")
        .join(review_stats_df, list(CITY_KEY), "left")
        .fillna(0)
    )


def fit_city_models(
    businesses_df: DataFrame,
    reviews_df: DataFrame,
    readings_df: DataFrame,
    output_dir: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit a linear model for each city with weather data in `readings_df`, and return its evaluation metrics.

    The cohort, neighbours and season encoding are computed per city. Writes `models/`, which has one row of
    coefficients per city, and `predictions/`.
    """
    weather_df = materialize(prepare_weather(readings_df, CITY_KEY))
    weather_cities_df = materialize(weather_df.select(*CITY_KEY).distinct())
    listings_df = join_lookup(
        select_restaurant_listings(businesses_df, study),
        weather_cities_df,
        CITY_KEY,
        "left_semi",
    )
    features_df = build_daily_features(
        *prepare_cohort_demand(listings_df, reviews_df, study, CITY_KEY),
        weather_df,
        CITY_KEY,
    )
    matrix_df = design_matrix(
        build_weekly_panel(features_df, CITY_KEY), study.test_year, CITY_KEY
    )
    train_df, test_df = split_train_test(matrix_df)

    fitted_df = fit_least_squares(train_df, MODEL_FEATURES, TARGET, CITY_KEY)
    models_df = _write_by_city(
        fitted_df.withColumn("features", lit(list(MODEL_FEATURES))),
        output_dir,
        "models",
    )
    scored_df = predict_by_group(test_df, models_df, MODEL_FEATURES, CITY_KEY)
    scored_df = scored_df.select(
        *CITY_KEY, *BUSINESS_WEEK_KEY, col(TARGET).alias("actual"), "predicted"
    )
    predictions_df = _write_by_city(scored_df, output_dir, "predictions")

    train_test_df = matrix_df.filter(col("split") != "unused")
    restaurant_counts_df = train_test_df.groupBy(*CITY_KEY).agg(
        count_distinct("business_id").alias("restaurant_count")
    )
    metrics_df = predictions_df.groupBy(*CITY_KEY).agg(
        count("*").alias("test_rows"), *metrics.scores()
    )
    train_rmse = (
        when(col("train_rmse") < _EXACT_FIT_RMSE, 0.0)
        .otherwise(col("train_rmse"))
        .alias("train_rmse")
    )
    return (
        restaurant_counts_df.join(metrics_df, list(CITY_KEY))
        .join(models_df, list(CITY_KEY))
        .select(
            *CITY_KEY,
            "restaurant_count",
            "train_rows",
            "test_rows",
            train_rmse,
            "mae",
            "rmse",
            "r2",
        )
    )


def read_city_partition(
    spark: SparkSession, output_dir: str, name: str, city: str, state: str
) -> DataFrame:
    """Read a single city's partition of an output table."""
    df = spark.read.parquet(f"{output_dir}/{name}")
    return df.filter(col("place") == city_partition_key(lit(city), lit(state))).drop(
        "place"
    )


def _write_by_city(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    return write_table(
        rows.withColumn("place", city_partition_key(*CITY_KEY)),
        output_dir,
        name,
        "place",
    ).drop("place")
