"""Forecast next week's demand, including zero-demand weeks, using only data available before its Monday.

The model is linear in the restaurant's rolling mean demand, so it extrapolates to restaurants far
busier than most. Calendar and weather features enter as interactions with the 52-week mean.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    date_add,
    dayofyear,
    greatest,
    isnotnull,
    lit,
    sin,
    zeroifnull,
)

from dinecast.functions import dates
from dinecast.functions.weather import weather_flags
from dinecast.models.evaluation import compare_models
from dinecast.models.regressors import fit_linear, predict
from dinecast.operators.joins import join_lookup
from dinecast.plans.panel import TARGET

_LEVEL_WEEKS = (4, 13, 52)
_KEY_COLUMNS = ("business_id", "week_start", "year")


def build_forecast_features(
    dense_weeks_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Return the ISO `year`, target and features per business-week, excluding each business's first week."""
    window = Window.partitionBy("business_id").orderBy("week_start")
    rolling_means = {
        f"mean_{size}_weeks": avg(TARGET).over(window.rowsBetween(-size, -1))
        for size in _LEVEL_WEEKS
    }
    history_df = dense_weeks_df.withColumns(rolling_means).filter(
        isnotnull("last_week_review_count")
    )

    flags = weather_flags()
    next_week_start = date_add(dates.week_start("weather_date"), 7).alias("week_start")
    lagged_weather_df = weather_df.groupBy(next_week_start).agg(
        F.sum(flags["has_precipitation"]).alias("wet_days"),
        F.sum(flags["is_freezing"]).alias("freezing_days"),
    )
    angle = dayofyear("week_start") * (2 * math.pi / 365.25)
    factors = {
        "season_sine": sin(angle),
        "season_cosine": cos(angle),
        "holidays": sum(
            dates.is_holiday(date_add("week_start", day)) for day in range(7)
        ),
        "last_wet_days": zeroifnull("wet_days"),
        "last_freezing_days": zeroifnull("freezing_days"),
    }
    yearly_mean = col(f"mean_{max(_LEVEL_WEEKS)}_weeks")
    return join_lookup(
        history_df, lagged_weather_df, ["week_start"], "left", spread=["business_id"]
    ).select(
        "business_id",
        "week_start",
        dates.iso_year_week("week_start")["year"].alias("year"),
        TARGET,
        "last_week_review_count",
        *rolling_means,
        *[(factor * yearly_mean).alias(name) for name, factor in factors.items()],
    )


def fit_forecaster(train_df: DataFrame) -> PipelineModel:
    """Fit a linear model on the output of `build_forecast_features`."""
    return fit_linear(
        train_df,
        [name for name in train_df.columns if name not in (*_KEY_COLUMNS, TARGET)],
    )


def forecast(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict demand for the output of `build_forecast_features`, clipping negative predictions to zero."""
    predicted = greatest("predicted", lit(0.0)).alias("predicted")
    return predict(model, features_df).select(
        "business_id", "week_start", "actual", "last_week_review_count", predicted
    )


def score_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Score the 'forecaster' against the naive 'last_week' baseline. Ties go to the baseline."""
    predictions = {
        "last_week": col("last_week_review_count").cast("double"),
        "forecaster": col("predicted"),
    }
    scored_df = forecasts_df.withColumns(predictions).unpivot(
        "actual", list(predictions), "model", "predicted"
    )
    return compare_models(scored_df, list(predictions))
