"""End-to-end tests for the batch jobs: outputs, reruns, invalid inputs and mid-run failures."""

import csv
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from dinecast.jobs import cities, ingest
from dinecast.jobs.feature_build import FeatureBuild
from dinecast.jobs.loading import load_archive
from dinecast.jobs.study import StudyRun, UnfinishedStageError
from dinecast.models.evaluation import compare_models
from dinecast.queries import stages
from dinecast.schemas import CITY_KEY
from dinecast.sources.csv_files import read_csv_inferred
from dinecast.sources.json_lines import MalformedLineError
from dinecast.sources.outputs import read_report
from dinecast.sources.tables import read_tables
from dinecast.workspace import scratch_scope
from tests.support import (
    SMALL_ENSEMBLE_STUDY,
    assert_matches_sql,
    assert_rows_equal,
    column,
    run_duckdb_query,
)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def unpacked(spark, odd_data_dir, tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivery")
    line_dfs = read_tables(
        spark, odd_data_dir, "business_lines", "review_lines", "weather_lines"
    )
    ingest.unpack_delivery(*line_dfs, str(delivery_dir))
    return delivery_dir


@pytest.fixture
def input_dir(unpacked, tmp_path):
    return shutil.copytree(unpacked, tmp_path / "input")


def test_cleaning_writes_report_overwrites_outputs_and_fails_on_malformed_review(
    spark, odd_data_dir, input_dir, tmp_path
):
    output_dir = tmp_path / "cleaned"
    for study in (replace(SMALL_ENSEMBLE_STUDY, min_reviews=1), SMALL_ENSEMBLE_STUDY):
        ingest.ingest_and_clean(spark, str(input_dir), str(output_dir), study)
    report = read_report(spark, str(output_dir))
    funnel = {row["stage"]: row["row_count"] for row in report["cleaning_funnel"]}
    stage_by_table = {
        "restaurants": "active_restaurants",
        "reviews": "active_reviews",
        "weather": "weather_clean",
    }
    for name, stage in {**stage_by_table, "daily_demand": "daily_demand"}.items():
        assert (
            ingest.read_cleaned(spark, str(output_dir), name).count() == funnel[stage]
        )
        part_files = sorted((output_dir / name).glob("part-*"))
        written_keys = [
            row[0]
            for part_file in part_files
            for row in list(csv.reader(part_file.open(newline="")))[1:]
        ]
        assert [
            next(iter(row.values())) for row in report[f"{name}_preview"]
        ] == written_keys[:5]
    assert (
        funnel["reviews"] == len(run_duckdb_query("read_review_head", odd_data_dir))
        and funnel["duplicates_removed"] > 0
    )
    assert (
        sum(row["review_rows"] for row in report["reviews_per_year"])
        == funnel["city_reviews"]
    )
    assert {row["status"]: row["line_count"] for row in report["business_lines"]}[
        "malformed"
    ] == 10

    mtimes_before = get_file_mtimes(output_dir)
    (input_dir / "reviews" / "z.json").write_text("a made-up line that is no JSON\n")
    with pytest.raises(MalformedLineError):
        ingest.ingest_and_clean(spark, str(input_dir), str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_feature_build_quarantines_constraint_violations(spark, tmp_path):
    files = {
        "restaurants.csv": [
            "a,first,40,-75,NaN,3,Pizza",
            "a,second,40,-75,4,3,Thai",
            ",nameless,40,-75,4,3,Thai",
        ],
        "reviews.csv": [
            f"{review_id},{business_id},u,5,{day},0,0,0"
            for review_id, business_id, day in [
                ("1", "x", "2019-01-01"),
                *[("1", "a", "2019-01-01")] * 2,
                ("2", "a", ""),
            ]
        ],
        "city_weather.csv": ["2019-01-01,40,30,20,3,0.2", "2019-01-01,90,80,70,0,0"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(["header", *lines]))
    build = FeatureBuild(spark, str(tmp_path), str(tmp_path / "out"))
    build.run()

    export_df = build.read_export().select(
        "restaurant_name", "restaurant_stars", "daily_review_count", "is_freezing"
    )
    assert_rows_equal(export_df, [("first", None, 1, 1)])
    expected_rejections = {
        "restaurants": [(2, "duplicate_key"), (3, "missing_key")],
        "reviews": [
            (1, "unknown_business"),
            (3, "duplicate_key"),
            (4, "missing_value"),
        ],
        "weather": [(2, "duplicate_key")],
    }
    for name, expected in expected_rejections.items():
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/out/quarantine/{name}").select(
                "src_pos", "reason"
            ),
            expected,
        )
    assert (
        read_report(spark, build.output_dir)["feature_audit"][0]["rows_with_holidays"]
        == 1
    )


def test_study_resumes_after_failure_and_reruns_only_stale_stages(
    spark, input_dir, tmp_path, monkeypatch
):
    def create_study_run(**overrides: object) -> StudyRun:
        return StudyRun(
            spark,
            str(input_dir),
            str(tmp_path / "study"),
            replace(SMALL_ENSEMBLE_STUDY, **overrides),
        )

    def raise_interrupted(_: FeatureBuild) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeatureBuild, "derive_tables", raise_interrupted)
        create_study_run().run()
    with pytest.raises(UnfinishedStageError):
        create_study_run().run_stage("train")
    assert create_study_run().run() == ["features", "train"]
    assert create_study_run().run() == []

    summary_df = create_study_run().summary()
    cleaned_dfs = [
        ingest.read_cleaned(spark, f"{tmp_path}/study/clean", name)
        for name in ("reviews", "daily_demand")
    ]
    assert_rows_equal(
        summary_df.select("review_rows", "feature_rows"),
        [[df.count() for df in cleaned_dfs]] * 3,
    )

    assert create_study_run(test_year=2018).run() == ["train"]
    assert not create_study_run(min_reviews=5).is_finished("clean")
    (input_dir / "reviews" / "z.json").write_text("{}\n")
    assert not create_study_run().is_finished("clean")


def test_training_writes_consistent_models_predictions_and_reports(
    spark, odd_data_dir, tmp_path
):
    result_df = stages.train_and_compare_models(
        spark, odd_data_dir, SMALL_ENSEMBLE_STUDY, str(tmp_path)
    )
    splits = run_duckdb_query("design_matrix", odd_data_dir).column("split").to_pylist()
    assert_rows_equal(
        result_df.select("train_rows", "test_rows"),
        [(splits.count("train"), splits.count("test"))] * 3,
    )
    assert_rows_equal(
        result_df.drop("train_rows"),
        compare_models(spark.read.parquet(f"{tmp_path}/predictions")),
    )

    reports = {
        path.name: read_csv_inferred(spark, str(path))
        for path in (tmp_path / "reports").iterdir()
    }
    assert (
        reports.pop("feature_importances").count(),
        reports.pop("top_features").count(),
    ) == (86, 30)
    assert reports.pop("actual_vs_predicted").dropna().count() == 3 * splits.count(
        "test"
    )
    top_features = read_report(spark, str(tmp_path))["top_boosted_features"]
    assert [(row["model"], row["position"]) for row in top_features] == [
        ("boosted", rank) for rank in range(1, 11)
    ]
    assert [sum(column(df, "week_count")) for df in reports.values()] == [
        3 * splits.count("test")
    ] * 3
    (target_summary,) = read_report(spark, str(tmp_path))["weekly_target"]
    assert target_summary == pytest.approx(
        run_duckdb_query("weekly_target_summary", odd_data_dir).to_pylist()[0]
    )
    assert (
        PipelineModel.load(f"{tmp_path}/models/forest").stages[1].getNumTrees
        == SMALL_ENSEMBLE_STUDY.forest.trees
    )


def test_run_all_stages_reports_row_counts_and_cleans_up_staged_input(
    spark, odd_data_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope(spark):
        summary_df = stages.run_all_stages(
            spark, odd_data_dir, SMALL_ENSEMBLE_STUDY, str(tmp_path)
        )
    demand_pdf = run_duckdb_query("ingest_and_clean", odd_data_dir).to_pandas()
    expected_counts = (
        demand_pdf.business_id.nunique(),
        int(demand_pdf.daily_review_count.sum()),
        len(demand_pdf),
    )
    counts_df = summary_df.select(
        "model", "restaurant_rows", "review_rows", "feature_rows"
    )
    assert_rows_equal(
        counts_df,
        [(name, *expected_counts) for name in ("linear", "forest", "boosted")],
    )
    assert sum(column(summary_df, "is_best")) == 1 and not list(
        checkpoint_dir.glob("delivery-*")
    )


def test_run_all_stages_returns_no_rows_for_empty_input(spark, empty_data_dir):
    assert stages.run_all_stages(spark, empty_data_dir).collect() == []


def test_archive_reload_does_not_duplicate_or_drop_rows(spark, odd_data_dir, tmp_path):
    primary_keys = {
        "businesses": "business_id",
        "reviews": "review_id",
        "weather_days": "day",
    }
    archive_dfs = read_tables(spark, odd_data_dir, *primary_keys)
    for _ in range(2):
        load_archive(*archive_dfs, str(tmp_path))
    for (name, key), source_df in zip(primary_keys.items(), archive_dfs):
        stored_df, rejected_df = (
            spark.read.parquet(f"{tmp_path}/{subdir}/{name}")
            for subdir in ("tables", "quarantine")
        )
        assert sorted(
            column(stored_df, "src_pos") + column(rejected_df, "src_pos")
        ) == sorted(column(source_df, "src_pos"))
        assert stored_df.count() == len(set(column(stored_df, key)) - {None})


def test_city_partitioning_handles_arbitrary_city_names(spark, odd_data_dir, tmp_path):
    businesses_df, reviews_df = read_tables(
        spark, odd_data_dir, "businesses", "reviews"
    )
    counts_df = cities.write_city_cohorts(
        businesses_df,
        reviews_df,
        str(tmp_path),
        replace(SMALL_ENSEMBLE_STUDY, min_reviews=1),
    )
    for row in counts_df.collect():
        assert (
            cities.read_city_partition(
                spark, str(tmp_path), "reviews", row.city, row.state
            ).count()
            == row.review_rows
        )
    cities.write_city_cohorts(businesses_df, reviews_df, str(tmp_path))
    for name in ("restaurants", "reviews"):
        stored_df = cities.read_city_partition(
            spark, str(tmp_path), name, "Philadelphia", "PA"
        ).drop(*CITY_KEY)
        assert_matches_sql(stored_df, f"cohort_{name}", odd_data_dir)
