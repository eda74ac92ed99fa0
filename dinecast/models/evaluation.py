"""Fit models on the training split of a design matrix, score the test split and compare metrics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
)

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.functions import metrics
from dinecast.models.regressors import MODEL_NAMES, fit_models, predict_with_models
from dinecast.operators.ordering import mark_lowest
from dinecast.plans.panel import TARGET

# Listed in tie-breaking order, highest priority first.
BASELINE_NAMES = ("previous_week", "training_mean", "restaurant_mean")


class Evaluation(NamedTuple):
    """Fitted models by name, and predictions: one row per test row and model, with `model`, `actual`, `predicted`."""

    models: dict[str, PipelineModel]
    scored: DataFrame


def split_train_test(design_matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, as labeled by the `split` column."""
    return design_matrix.filter(col("split") == "train"), design_matrix.filter(
        col("split") == "test"
    )


def train_and_evaluate(
    design_matrix: DataFrame,
    model_names: Sequence[str] = MODEL_NAMES,
    study: Study = DEFAULT_STUDY,
) -> Evaluation:
    """Fit the named models on the training set only, and score the test set."""
    train_df, test_df = split_train_test(design_matrix)
    models = fit_models(train_df, model_names, study)
    return Evaluation(models, predict_with_models(models, test_df))


def predict_baselines(design_matrix: DataFrame) -> DataFrame:
    """Score the test set with three naive baselines that a fitted model should outperform.

    Returns no rows if the training set is empty.
    """
    train_df, test_df = split_train_test(design_matrix)
    restaurant_means_df = train_df.groupBy("business_id").agg(
        avg(TARGET).alias("own_mean")
    )
    predictions_df = (
        test_df.join(restaurant_means_df, "business_id", "left")
        .withColumn("training_mean", train_df.agg(avg(TARGET)).scalar())
        .filter(isnotnull("training_mean"))
        .withColumns(
            {
                "actual": col(TARGET),
                "previous_week": col("prev_week_review_count").cast("double"),
                "restaurant_mean": coalesce("own_mean", "training_mean"),
            }
        )
    )
    return predictions_df.unpivot(
        [*test_df.columns, "actual"], list(BASELINE_NAMES), "model", "predicted"
    )


def compare_models(
    scored_df: DataFrame, model_names: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Compute test metrics per model. `is_best` flags the highest R², breaking ties by `model_names` order."""
    metrics_df = scored_df.groupBy("model").agg(
        count("*").alias("test_rows"), *metrics.scores()
    )
    # Round because floating-point summation order can make equivalent models differ in the last digits.
    sort_key = struct(
        -F.round("r2", 12), array_position(lit(list(model_names)), col("model"))
    )
    return mark_lowest(metrics_df, "is_best", sort_key)
