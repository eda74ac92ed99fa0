"""End-to-end pipeline from raw files to model scores, in three stages that communicate only through files."""

import json
import logging
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.jobs.feature_build import EXPORT_NAME, FeatureBuild
from dinecast.jobs.ingest import ingest_and_clean, input_paths
from dinecast.jobs.training import train_and_compare
from dinecast.operators.rows import union_all
from dinecast.sources import files
from dinecast.sources.lines import list_files
from dinecast.sources.outputs import read_report

log = logging.getLogger(__name__)

STAGES = ("clean", "features", "train")

_MODEL_PARAMETERS = ("test_year", "forest", "boosted")


class UnfinishedStageError(RuntimeError):
    """Raised when a stage depends on an upstream stage that started but did not complete."""


class StudyRun:
    """Runs the pipeline stages, writing to `output_dir/clean`, `output_dir/features` and `output_dir/train`.

    Each stage truncates its status file before writing output and records its lineage there on success.
    A stage is complete only while that lineage is up to date, so changes to input files or parameters
    rerun only the affected stages, and partial output is never treated as complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        study: Study = DEFAULT_STUDY,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self.study = study

    def run(self, last_stage: str = STAGES[-1]) -> list[str]:
        """Run any incomplete or stale stages through `last_stage` and return their names."""
        executed_stages = []
        for stage in STAGES[: STAGES.index(last_stage) + 1]:
            if self.is_finished(stage):
                log.info("Stage %s is already finished", stage)
            else:
                self.run_stage(stage)
                executed_stages.append(stage)
        return executed_stages

    def run_stage(self, stage: str) -> None:
        """Run a single stage on the existing upstream output, even if the stage is already complete."""
        lineage = self._sources(stage)
        files.write_text(self.spark, self._status_file(stage), "")
        log.info("Running stage %s", stage)
        clean_dir, features_dir, train_dir = map(self.folder, STAGES)
        if stage == "clean":
            ingest_and_clean(self.spark, self.input_dir, clean_dir, self.study)
        elif stage == "features":
            FeatureBuild(self.spark, clean_dir, features_dir).run()
        else:
            train_and_compare(
                self.spark,
                files.find_by_keyword(self.spark, features_dir, EXPORT_NAME),
                train_dir,
                self.study,
            )
        status = {"run_id": uuid.uuid4().hex, "made_from": lineage}
        files.write_text(
            self.spark, self._status_file(stage), json.dumps(status, indent=2)
        )

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage completed with the current inputs and parameters."""
        status = self._status(stage)
        return bool(status) and status["made_from"] == self._sources(stage)

    def folder(self, stage: str) -> str:
        """Return the stage's output directory."""
        return f"{self.output_dir}/{stage}"

    def summary(self) -> DataFrame:
        """Return each model's scores with the row counts of the upstream tables."""
        audit = read_report(self.spark, self.folder("features"))["feature_audit"][0]
        target_stats = read_report(self.spark, self.folder("train"))["weekly_target"][0]
        row_counts = {
            "restaurant_rows": audit["total_restaurants"],
            "review_rows": audit["total_reviews"],
            "feature_rows": audit["total_feature_rows"],
            "panel_rows": target_stats["week_count"],
        }
        scores = self.spark.read.parquet(f"{self.folder('train')}/scores")
        count_cols = [
            lit(count).cast("long").alias(name) for name, count in row_counts.items()
        ]
        return scores.select("model", *count_cols, *scores.drop("model").columns)

    def _sources(self, stage: str) -> dict[str, object]:
        cohort_params = asdict(self.study)
        model_params = {name: cohort_params.pop(name) for name in _MODEL_PARAMETERS}
        if stage == "clean":
            return {"input_files": self._input_fingerprint(), **cohort_params}
        upstream_stage = STAGES[STAGES.index(stage) - 1]
        status = self._status(upstream_stage)
        if status == {}:
            raise UnfinishedStageError(
                f"Stage {upstream_stage} stopped halfway; run it again before {stage}"
            )
        return {
            "previous_run": status and status["run_id"],
            **(model_params if stage == "train" else {}),
        }

    def _input_fingerprint(self) -> int | None:
        """Hash the input files' names, sizes and timestamps without reading their contents."""
        paths = input_paths(self.spark, self.input_dir)
        input_files = union_all(
            list_files(self.spark, path, recursive=True) for path in paths
        )
        return input_files.agg(bit_xor(xxhash64(*input_files.columns))).first()[0]

    def _status(self, stage: str) -> dict[str, object] | None:
        """Return the stage's status, None if it never started, or an empty dict if it did not complete."""
        text = files.read_text(self.spark, self._status_file(stage))
        try:
            return None if text is None else json.loads(text)
        except json.JSONDecodeError:
            return {}

    def _status_file(self, stage: str) -> str:
        return f"{self.folder(stage)}/status.json"
