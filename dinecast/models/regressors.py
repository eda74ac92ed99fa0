"""The three demand models. Each is fitted as a `PipelineModel` that adds `predicted` and can be saved."""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    zeroifnull,
)

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, BoostingSettings, ForestSettings, Study
from dinecast.models.least_squares import fit_least_squares
from dinecast.operators.rows import create_labels_df, create_empty_df, union_all
from dinecast.plans.panel import MODEL_FEATURES, TARGET
from dinecast.schemas import BUSINESS_WEEK_KEY
from dinecast.session import run_concurrently
from dinecast.workspace import resolve_checkpoint_dir

# Listed in tie-breaking order.
MODEL_NAMES = ("linear", "forest", "boosted")
TREE_MODELS = ("forest", "boosted")

_IMPORTANCES_SCHEMA = schemas.columns(
    model=schemas.TEXT, feature=schemas.TEXT, importance=schemas.DOUBLE
)

# Tree training runs one Spark job per level, so partition count and size grow together, up to the largest cacheable size.
_FIRST_TASK_ROWS = 1_000
_MAX_TASK_ROWS = 500_000


class TrainingExamples(NamedTuple):
    """Training feature vectors and labels (the target minus `center`), reusable across tree models."""

    rows: DataFrame
    center: float
    assembler: VectorAssembler


def fit_linear(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> PipelineModel:
    """Fit ordinary least squares with an intercept. The model applies the fitted formula as a SQL projection."""
    (model,) = fit_least_squares(
        train.withColumn("model", lit("linear")), features, TARGET, ["model"]
    ).collect()
    terms = [
        f"{weight!r}d * `{name}`" for name, weight in zip(features, model.coefficients)
    ]
    formula = " + ".join([f"{model.intercept!r}d", *terms])
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {formula} AS predicted FROM __THIS__")]
    )


def assemble_features(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> TrainingExamples:
    """Assemble the unscaled features, in order, into vectors and checkpoint them with deterministic partitioning.

    Row sampling depends on row position. Partitioning and sort order depend only on the data, so a seed draws the
    same samples on any cluster, and the checkpoint lets a replacement executor reproduce them. Labels are centred on
    the target mean (rounded to keep the arithmetic exact), so a tree with an empty sample predicts that mean.
    """
    row_count, center = train.agg(count("*"), zeroifnull(F.round(avg(TARGET)))).first()
    num_partitions = math.ceil(
        max(math.sqrt(row_count / _FIRST_TASK_ROWS), row_count / _MAX_TASK_ROWS, 1)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    partitioned_df = train.repartition(
        num_partitions, *BUSINESS_WEEK_KEY
    ).sortWithinPartitions(*BUSINESS_WEEK_KEY)
    vectors_df = assembler.transform(partitioned_df).select(
        "features", (col(TARGET) - center).alias("label")
    )
    resolve_checkpoint_dir(train.sparkSession)
    return TrainingExamples(vectors_df.checkpoint(), center, assembler)


def fit_random_forest(
    examples: TrainingExamples, settings: ForestSettings = DEFAULT_STUDY.forest
) -> PipelineModel:
    """Fit a random forest that averages the predictions of its trees."""
    forest = RandomForestRegressor(
        numTrees=settings.trees, featureSubsetStrategy="all", bootstrap=True
    )
    return _fit_trees(forest, examples, settings)


def fit_boosted_trees(
    examples: TrainingExamples, settings: BoostingSettings = DEFAULT_STUDY.boosted
) -> PipelineModel:
    """Fit gradient-boosted trees. The first tree is the initial estimate, and features are sampled per split."""
    gbt = GBTRegressor(
        maxIter=settings.trees,
        # MLlib fits each subsequent tree to the gradient, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
    )
    return _fit_trees(gbt, examples, settings)


def fit_tree_models(
    examples: TrainingExamples, settings: Sequence[ForestSettings | BoostingSettings]
) -> list[PipelineModel]:
    """Return one fitted model per entry in `settings`, in the same order. Boosting starts after the forests finish.

    MLlib caches training data on the executors that run the first pass, and later passes run there too. If run
    alongside a forest's long tasks, boosting's short tasks would all be scheduled on the few free cores and stay
    pinned to those executors for the rest of training.
    """
    models = {}
    for settings_type, fit_fn in (
        (ForestSettings, fit_random_forest),
        (BoostingSettings, fit_boosted_trees),
    ):
        jobs = {
            config: partial(fit_fn, examples, config)
            for config in settings
            if isinstance(config, settings_type)
        }
        models.update(
            zip(jobs, run_concurrently(examples.rows.sparkSession, *jobs.values()))
        )
    return [models[config] for config in settings]


def fit_models(
    train: DataFrame, names: Sequence[str] = MODEL_NAMES, study: Study = DEFAULT_STUDY
) -> dict[str, PipelineModel]:
    """Fit the named models. Return an empty dict if there are no training rows.

    The linear fit runs concurrently with feature assembly, so every executor is free when tree training starts.
    """
    if train.isEmpty():
        return {}
    tree_names = [name for name in names if name in TREE_MODELS]
    linear_model, examples = run_concurrently(
        train.sparkSession,
        lambda: fit_linear(train) if "linear" in names else None,
        lambda: assemble_features(train) if tree_names else None,
    )
    models = {"linear": linear_model}
    if tree_names:
        models.update(
            zip(
                tree_names,
                fit_tree_models(
                    examples, [getattr(study, name) for name in tree_names]
                ),
            )
        )
    return {name: models[name] for name in names}


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `actual` and `predicted` to a batch or streaming DataFrame, without rounding or clipping."""
    return model.transform(rows).select(
        *rows.columns, col(TARGET).alias("actual"), "predicted"
    )


def predict_with_models(
    models: Mapping[str, PipelineModel], rows: DataFrame
) -> DataFrame:
    """Score the rows with each model and union the results, labelled by `model`."""
    if not models:
        placeholder_cols = {
            "actual": col(TARGET),
            "predicted": lit(0.0),
            "model": lit(""),
        }
        return rows.withColumns(placeholder_cols).limit(0)
    return union_all(
        predict(model, rows).withColumn("model", lit(name))
        for name, model in models.items()
    )


def feature_importances(
    spark: SparkSession, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return each feature's share of the error reduction per tree model. All are 0 for a model without splits."""
    dfs = [create_empty_df(spark, _IMPORTANCES_SCHEMA)]
    for name in models.keys() & TREE_MODELS:
        assembler, ensemble, _ = models[name].stages
        scores = map_from_arrays(
            lit(assembler.getInputCols()),
            lit(ensemble.featureImportances.toArray().tolist()),
        )
        dfs.append(
            create_labels_df(spark, "model", [name]).select(
                "*", explode(scores).alias("feature", "importance")
            )
        )
    return union_all(dfs)


def _fit_trees(
    estimator: RandomForestRegressor | GBTRegressor,
    examples: TrainingExamples,
    settings: ForestSettings | BoostingSettings,
) -> PipelineModel:
    estimator.setParams(
        predictionCol="off_center",
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    undo_centering = SQLTransformer(
        statement=f"SELECT *, off_center + {examples.center!r}d AS predicted FROM __THIS__"
    )
    return PipelineModel(
        [examples.assembler, estimator.fit(examples.rows), undo_centering]
    )
