"""Report tables for the evaluation charts. Scored DataFrames have `model`, `actual` and `predicted` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, row_number, try_divide, zeroifnull

from dinecast.functions import metrics
from dinecast.functions.values import map_labels
from dinecast.schemas import BUSINESS_WEEK_KEY

# Display label for each value of `has_precipitation`.
RAIN_LABELS = {1: "Rainy Week", 0: "Dry Week"}


def actual_vs_predicted(scored_df: DataFrame) -> DataFrame:
    """Return actual and predicted values, with the endpoints of the identity line."""
    line_bounds = {
        "line_min": scored_df.agg(F.min("actual")).scalar(),
        "line_max": scored_df.agg(F.max("actual")).scalar(),
    }
    return scored_df.select(
        "model", *BUSINESS_WEEK_KEY, "actual", "predicted"
    ).withColumns(line_bounds)


def demand_by_month(scored_df: DataFrame) -> DataFrame:
    """Return mean actual and predicted weekly demand per model and month."""
    return _mean_demand(scored_df, col("month"))


def demand_by_weather(scored_df: DataFrame) -> DataFrame:
    """Return mean actual and predicted weekly demand per model, for rainy and dry weeks."""
    return _mean_demand(
        scored_df, map_labels("has_precipitation", RAIN_LABELS).alias("has_rain")
    )


def demand_by_week(scored_df: DataFrame) -> DataFrame:
    """Return mean actual and predicted weekly demand per model and ISO week."""
    return _mean_demand(scored_df, col("week"))


def with_residual(scored_df: DataFrame) -> DataFrame:
    """Add `residual`, which is positive where the model underpredicts."""
    return scored_df.withColumn("residual", col("actual") - col("predicted"))


def restaurant_residuals(scored_df: DataFrame) -> DataFrame:
    """Return a single model's error metrics per restaurant, with each restaurant's share of the total squared error."""
    residuals_df = with_residual(scored_df)
    squared_error = F.sum(col("residual") * col("residual"))
    errors_df = residuals_df.groupBy("business_id").agg(
        F.count("*").alias("week_count"),
        avg("actual").alias("mean_actual"),
        avg("residual").alias("mean_residual"),
        metrics.mae().alias("mae"),
        metrics.rmse().alias("rmse"),
        squared_error.alias("squared_error"),
    )
    error_share = zeroifnull(
        try_divide("squared_error", residuals_df.agg(squared_error).scalar())
    )
    return errors_df.withColumn("error_share", error_share).drop("squared_error")


def top_features(importances_df: DataFrame, count: int = 15) -> DataFrame:
    """Return each model's `count` most important features, ranked in `position`. Ties are broken by feature name."""
    position = row_number().over(
        Window.partitionBy("model").orderBy(desc("importance"), "feature")
    )
    ranked_df = importances_df.select(
        "model", position.alias("position"), "feature", "importance"
    )
    return ranked_df.filter(col("position") <= count)


def _mean_demand(scored_df: DataFrame, group_col: Column) -> DataFrame:
    return scored_df.groupBy("model", group_col).agg(
        F.count("*").alias("week_count"),
        avg("actual").alias("mean_actual"),
        avg("predicted").alias("mean_predicted"),
    )
