"""Retrain the gradient-boosted model and promote it only if it outperforms the production model."""

import json
import uuid
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import BooleanType

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.jobs.training import write_predictions
from dinecast.models import reports
from dinecast.models.evaluation import compare_models, split_train_test
from dinecast.models.regressors import (
    assemble_features,
    feature_importances,
    fit_boosted_trees,
    predict_with_models,
)
from dinecast.operators.rows import create_empty_df, union_all
from dinecast.plans.panel import MODEL_FEATURES, build_weekly_panel, encode_panel
from dinecast.schemas import DOUBLE, LONG, TEXT
from dinecast.session import run_concurrently
from dinecast.sources import files
from dinecast.sources.csv_files import write_csv
from dinecast.sources.outputs import write_model, write_report, write_table
from dinecast.sources.versioned import AppendTable
from dinecast.workspace import materialize

# Listed in tie-break order, highest priority first.
CANDIDATE_MODELS = ("current", "retrained")

_SCORES_SCHEMA = schemas.columns(
    model=TEXT,
    train_rows=LONG,
    test_rows=LONG,
    mae=DOUBLE,
    rmse=DOUBLE,
    r2=DOUBLE,
    in_service=BooleanType(),
)


class Release(NamedTuple):
    """Metadata for a model in `models/<name>/`. `base_season` is the reference category for one-hot encoding."""

    name: str
    base_season: str
    train_rows: int


class ModelRegistry:
    """Stores gradient-boosted models in a directory and tracks the production model in the `in_service/` log.

    Saved models are immutable and the log is written last, so a failed run leaves the previous model in production.
    """

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.study = study
        log_schema = schemas.columns(name=TEXT, base_season=TEXT, train_rows=LONG)
        self._log = AppendTable(spark, f"{folder}/in_service", log_schema)

    def in_service(self) -> Release | None:
        """Return the current production release, if any."""
        latest_entry = self._log.read(after=self._log.version - 1).first()
        return latest_entry and Release(*latest_entry)

    def load(self, release: Release) -> PipelineModel:
        """Load the saved model for a release."""
        return PipelineModel.load(f"{self.folder}/models/{release.name}/model")

    def start_from(self, features: DataFrame) -> None:
        """Train an initial model on daily features and promote it, unless a production model already exists."""
        if self.in_service() is None and (
            release := self._fit(materialize(build_weekly_panel(features)))
        ):
            self._put_in_service(release)

    def retrain_and_promote(self, features: DataFrame) -> DataFrame:
        """Retrain on new daily features, compare with the 'current' model on the test set, and promote the better one.

        Writes `predictions/`, `scores/`, the best model's `reports/actual_vs_predicted/` and a report, and returns the
        scores. If there is no production model, training data or test data, returns empty scores and changes nothing.
        """
        panel = materialize(build_weekly_panel(features))
        current = self.in_service()
        can_compare = (
            current and not panel.filter(col("year") == self.study.test_year).isEmpty()
        )
        if not (retrained := can_compare and self._fit(panel)):
            return create_empty_df(self.spark, _SCORES_SCHEMA)
        releases = dict(zip(CANDIDATE_MODELS, (current, retrained)))
        models = dict(
            zip(
                releases,
                run_concurrently(
                    self.spark,
                    *[partial(self.load, release) for release in releases.values()],
                ),
            )
        )
        test_dfs = {
            name: self._train_and_test(panel, release.base_season)[1]
            for name, release in releases.items()
        }
        scored_df = union_all(
            predict_with_models({name: model}, test_dfs[name])
            for name, model in models.items()
        )
        predictions = write_predictions(scored_df, self.folder)

        train_rows = when(col("model") == "current", current.train_rows).otherwise(
            retrained.train_rows
        )
        release_cols = {
            "train_rows": train_rows.cast("long"),
            "in_service": col("is_best"),
        }
        comparison = (
            compare_models(predictions, CANDIDATE_MODELS)
            .withColumns(release_cols)
            .select(*_SCORES_SCHEMA.names)
        )
        scores = write_table(comparison, self.folder, "scores")
        best_name = scores.filter("in_service").first().model
        chart_df = reports.actual_vs_predicted(
            predictions.filter(col("model") == best_name)
        )
        write_csv(chart_df, f"{self.folder}/reports", "actual_vs_predicted")
        importances = feature_importances(
            self.spark, {"boosted": models[best_name]}
        ).withColumn("model", lit(best_name))
        top_features = reports.top_features(importances, 10)
        write_report(
            self.spark,
            self.folder,
            {"winner": scores.filter("in_service"), "top_features": top_features},
        )
        self._put_in_service(releases[best_name])
        return scores

    def _fit(self, panel: DataFrame) -> Release | None:
        base_season = panel.agg(F.min("season")).first()[0]
        train_df, _ = self._train_and_test(panel, base_season)
        release = Release(uuid.uuid4().hex, base_season, train_df.count())
        if not release.train_rows:
            return None
        model_dir = f"{self.folder}/models/{release.name}"
        write_model(
            fit_boosted_trees(assemble_features(train_df), self.study.boosted),
            model_dir,
        )
        settings = {
            **release._asdict(),
            **asdict(self.study.boosted),
            "features": MODEL_FEATURES,
        }
        files.write_text(
            self.spark, f"{model_dir}/settings.json", json.dumps(settings, indent=2)
        )
        return release

    def _train_and_test(
        self, panel: DataFrame, base_season: str
    ) -> tuple[DataFrame, DataFrame]:
        return split_train_test(
            encode_panel(panel, self.study.test_year, base_season=base_season)
        )

    def _put_in_service(self, release: Release) -> None:
        entry = struct(*map(lit, release)).cast(self._log.schema).alias("entry")
        self._log.append(
            self.spark.range(1, numPartitions=1).select(entry).select("entry.*")
        )
