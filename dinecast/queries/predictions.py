"""Predictions, evaluation metrics and explanations for the cohort's weekly demand models.

All models are trained on the years before the test year. Results are empty if there are no training or test rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.jobs import training
from dinecast.jobs.cities import fit_city_models
from dinecast.models import evaluation, experiments, reports
from dinecast.models.explanations import explain
from dinecast.models.forecast import score_forecasts
from dinecast.models.regressors import (
    MODEL_NAMES,
    TREE_MODELS,
    feature_importances,
    fit_models,
)
from dinecast.operators.rows import create_empty_df
from dinecast.plans.panel import FEATURE_GROUPS
from dinecast.queries import inputs
from dinecast.sources.outputs import write_model, write_table
from dinecast.sources.tables import read_tables
from dinecast.workspace import new_output_path


def baseline_scores(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return test metrics for three naive forecasts, used as baselines for the trained models."""
    scored = evaluation.predict_baselines(inputs.design_matrix(spark, data_dir, study))
    return evaluation.compare_models(scored, evaluation.BASELINE_NAMES)


def linear_demand_model(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict weekly demand for the test year using linear regression."""
    return _train_and_score(spark, data_dir, study, ["linear"]).select(
        *schemas.PREDICTIONS.names
    )


def forest_demand_model(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict weekly demand for the test year using a random forest."""
    return _train_and_score(spark, data_dir, study, ["forest"]).select(
        *schemas.PREDICTIONS.names
    )


def boosted_demand_model(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict weekly demand for the test year using gradient-boosted trees."""
    return _train_and_score(spark, data_dir, study, ["boosted"]).select(
        *schemas.PREDICTIONS.names
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the boosted model to `model/` and return each feature group's contribution to each test prediction."""
    train, test = evaluation.split_train_test(
        inputs.design_matrix(spark, data_dir, study)
    )
    if not (models := fit_models(train, ["boosted"], study)):
        contribution_fields = dict.fromkeys(
            ["baseline", *FEATURE_GROUPS], schemas.DOUBLE
        )
        return create_empty_df(
            spark, schemas.columns(schemas.PREDICTIONS, **contribution_fields)
        )
    return explain(
        write_model(
            models["boosted"], output_dir or new_output_path(spark, "explained")
        ),
        train,
        test,
    )


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the point and line data for the actual-versus-predicted charts of all three models."""
    return reports.actual_vs_predicted(
        _train_and_score(spark, data_dir, study, MODEL_NAMES)
    )


def predicted_demand_by_month(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare mean actual and predicted demand for the boosted model by month of the test year."""
    return reports.demand_by_month(
        _score_and_write_predictions(spark, data_dir, study, ["boosted"], output_dir)
    ).drop("model")


def predicted_demand_by_weather(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare mean actual and predicted demand for the boosted model in rainy and dry weeks of the test year."""
    return reports.demand_by_weather(
        _score_and_write_predictions(spark, data_dir, study, ["boosted"], output_dir)
    ).drop("model")


def predicted_demand_by_week(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare mean actual and predicted demand for all three models by week of the test year."""
    return reports.demand_by_week(
        _score_and_write_predictions(spark, data_dir, study, MODEL_NAMES, output_dir)
    )


def restaurant_residuals(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarise the boosted model's residuals by restaurant, including each restaurant's share of the total error."""
    return reports.restaurant_residuals(
        _score_and_write_predictions(spark, data_dir, study, ["boosted"], output_dir)
    )


def tree_feature_importances(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all feature importances to `feature_importances/` and return the top 15 for each tree model."""
    train, _ = evaluation.split_train_test(inputs.design_matrix(spark, data_dir, study))
    importances = feature_importances(spark, fit_models(train, TREE_MODELS, study))
    output_path = output_dir or new_output_path(spark, "importances")
    return reports.top_features(
        write_table(importances, output_path, "feature_importances")
    )


def linear_feature_effects(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the direction and magnitude of each feature's effect on the linear model's prediction."""
    return experiments.linear_effects(inputs.design_matrix(spark, data_dir, study))


def rolling_year_backtest(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Backtest the linear model on each year, training on the preceding years."""
    matrix = inputs.design_matrix(spark, data_dir, study)
    return experiments.rolling_backtest(matrix, study.first_year + 1, study.last_year)


def feature_group_ablation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure each feature group's contribution to the linear model by refitting without that group."""
    return experiments.group_ablation(inputs.design_matrix(spark, data_dir, study))


def tune_tree_models(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune the tree model type and depth, validating on the year before the test year, and save the best model."""
    matrix = inputs.design_matrix(spark, data_dir, study)
    return training.tune_and_save(
        matrix, output_dir or new_output_path(spark, "tuning"), study
    )


def forecast_week_ahead(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast every test-year week, including weeks with no reviews, using a saved model and only prior data."""
    demand = inputs.cohort_demand(spark, data_dir, study).demand
    weather = inputs.weather(spark, data_dir)
    return training.publish_forecasts(
        demand, weather, output_dir or new_output_path(spark, "forecast"), study
    )


def forecast_scores(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare week-ahead forecast accuracy with a naive baseline that repeats the previous week."""
    return score_forecasts(forecast_week_ahead(spark, data_dir, study, output_dir))


def city_demand_models(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the study for every city with a weather file and save one linear model per city."""
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    readings = inputs.load_delivered_weather(spark, data_dir)
    return fit_city_models(
        businesses,
        reviews,
        readings,
        output_dir or new_output_path(spark, "city-models"),
        study,
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, study: Study, names: Sequence[str]
) -> DataFrame:
    return evaluation.train_and_evaluate(
        inputs.design_matrix(spark, data_dir, study), names, study
    ).scored


def _score_and_write_predictions(
    spark: SparkSession,
    data_dir: str,
    study: Study,
    names: Sequence[str],
    output_dir: str | None,
) -> DataFrame:
    scored = _train_and_score(spark, data_dir, study, names)
    return training.write_predictions(
        scored, output_dir or new_output_path(spark, "predictions")
    )
