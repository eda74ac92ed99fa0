"""Queries relating demand to weather, holidays, seasons, competition and model features."""

from pyspark.sql import DataFrame, SparkSession

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.models.evaluation import split_train_test
from dinecast.models.weather_effects import estimate_adjusted_effects
from dinecast.operators.profiling import (
    compute_target_correlations,
    compute_feature_drift,
)
from dinecast.plans import cuisine_demand, markets
from dinecast.plans.panel import MODEL_FEATURES, TARGET
from dinecast.plans.records import deduplicate_restaurants
from dinecast.plans.weather import prepare_weather
from dinecast.queries import inputs
from dinecast.schemas import CITY_KEY
from dinecast.sources.tables import read_table


def weather_effect_by_cuisine(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise each cuisine's daily demand by precipitation level (dry, light or heavy) and frost flag."""
    restaurants, demand = inputs.cohort_demand(spark, data_dir, study)
    return cuisine_demand.weather_effect(
        restaurants, demand, inputs.weather(spark, data_dir), study
    )


def adjusted_weather_effects(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the effects of rain, frost and holidays on daily demand, along with their uncertainty.

    The estimates control for restaurant, weekday and month.
    """
    demand = inputs.cohort_demand(spark, data_dir, study).demand
    return estimate_adjusted_effects(demand, inputs.weather(spark, data_dir), study)


def holiday_lift(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each cuisine's demand on every holiday with surrounding non-holidays on the same weekday."""
    return cuisine_demand.holiday_lift(
        *inputs.cohort_demand(spark, data_dir, study), study
    )


def seasonal_cuisine_demand(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each cuisine's demand across seasons per year, including the weekend share, to find its peak season."""
    return cuisine_demand.seasonal_demand(*inputs.cohort_demand(spark, data_dir, study))


def weekday_cuisine_demand(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each cuisine's demand distribution by day of week, which the weekly models do not capture."""
    return cuisine_demand.weekday_demand(*inputs.cohort_demand(spark, data_dir, study))


def demand_by_competition(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate demand by competition bucket and restaurant rating relative to the neighbour average."""
    return markets.demand_by_competition(*inputs.cohort_demand(spark, data_dir, study))


def city_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series of restaurant demand and local weather for each city with a weather file."""
    restaurants = deduplicate_restaurants(read_table(spark, data_dir, "businesses"))
    weather = prepare_weather(inputs.load_delivered_weather(spark, data_dir), CITY_KEY)
    return markets.city_weather_demand(
        restaurants, inputs.load_all_demand(spark, data_dir), weather
    )


def feature_target_correlations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each model feature's dispersion and correlation with weekly demand on the training set."""
    train, _ = split_train_test(inputs.design_matrix(spark, data_dir, study))
    return compute_target_correlations(train, MODEL_FEATURES, TARGET)


def feature_drift(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure each model feature's drift between the training years and the test year."""
    return compute_feature_drift(
        *split_train_test(inputs.design_matrix(spark, data_dir, study)), MODEL_FEATURES
    )
