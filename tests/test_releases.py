"""Tests for refreshing the feature store from a full delivery, then retraining and promoting the model."""

import json
import re
from datetime import date, timedelta
from unittest.mock import Mock

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from dinecast import schemas
from dinecast.jobs import feature_refresh, release
from dinecast.jobs.feature_refresh import FeatureStore
from dinecast.jobs.release import ModelRegistry
from dinecast.models.regressors import predict
from dinecast.operators.changes import all_changes
from dinecast.plans.panel import build_weekly_panel, encode_panel
from dinecast.queries import inputs, updates
from dinecast.sources.csv_files import load_csv_typed
from dinecast.sources.outputs import read_report
from dinecast.sources.versioned import KeyedTable
from dinecast.workspace import materialize
from tests.support import (
    SMALL_ENSEMBLE_STUDY,
    assert_matches_sql,
    assert_rows_equal,
    column,
    get_executed_plan,
    run_duckdb_query,
    table,
    write_tables,
)


def create_merged_data_dir(data_dir: str, output_dir) -> str:
    """Merge the delivery in `data_dir` with its archived tables and write the result to a new data directory."""

    def run_reference_query(name: str) -> list[dict]:
        return run_duckdb_query(name, data_dir).to_pylist()

    def read_archived_table(name: str) -> list[dict]:
        return (
            pq.read_table(f"{data_dir}/{name}.parquet")
            .sort_by("src_pos")
            .drop_columns("src_pos")
            .to_pylist()
        )

    upserted = {
        row["business_id"]: row
        for row in run_reference_query("upsert_business_delivery")
        if row["action"] != "kept"
    }
    businesses = [
        *upserted.values(),
        *[
            row
            for row in read_archived_table("businesses")
            if row["business_id"] not in upserted
        ],
    ]
    existing_ids = {row["review_id"] for row in run_reference_query("distinct_reviews")}
    ingested_reviews = run_reference_query("stream_review_ingest")
    new_reviews = [
        {**row, "date": str(row["date"])}
        for row in ingested_reviews
        if row["review_id"] not in existing_ids
    ]
    column_mapping = dict(
        zip(
            schemas.INPUT_TABLES["weather_days"].names[2:], schemas.WEATHER_VALUES.names
        )
    )
    revised_weather = [
        {
            "time": str(row["weather_date"]),
            **{
                raw_col: row[clean_col] for raw_col, clean_col in column_mapping.items()
            },
        }
        for row in run_reference_query("clean_delivered_weather")
        if (row["city"], row["state"]) == ("Philadelphia", "PA")
    ]
    reviews = read_archived_table("reviews") + new_reviews
    weather_days = revised_weather + read_archived_table("weather_days")
    return write_tables(
        output_dir, businesses=businesses, reviews=reviews, weather_days=weather_days
    )


def compute_expected_changes(before_dir: str, after_dir: str) -> list[tuple]:
    before, after = (
        {
            (row["business_id"], row["date"]): row
            for row in run_duckdb_query("build_daily_features", data_dir).to_pylist()
        }
        for data_dir in (before_dir, after_dir)
    )
    return [
        (
            *row.values(),
            (
                "inserted"
                if key not in before
                else "updated" if key in after else "deleted"
            ),
        )
        for key, row in (before | after).items()
        if before.get(key) != after.get(key)
    ]


@pytest.fixture(scope="module")
def refreshed_dir(data_dir, tmp_path_factory):
    return create_merged_data_dir(data_dir, tmp_path_factory.mktemp("refreshed"))


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return materialize(
        inputs.load_daily_features(spark, data_dir, SMALL_ENSEMBLE_STUDY)
    )


def test_published_changes_match_diff_of_full_builds(spark, data_dir, refreshed_dir):
    expected = compute_expected_changes(data_dir, refreshed_dir)
    assert {row[-1] for row in expected} == {"inserted", "updated", "deleted"}
    assert_rows_equal(updates.refresh_features_from_delivery(spark, data_dir), expected)


def test_all_changes_detects_swapped_nulls_and_ignores_equal_values(spark, any_size):
    schema = "id string, day int, low double, high double"
    unchanged = [("a", 1, None, None), ("a", 2, float("nan"), 1.0)]
    stored = [
        *unchanged,
        ("a", 3, 0.0, 1.0),
        ("a", 4, None, 1.0),
        ("a", 5, 1.0, 2.0),
        ("b", 1, 3.0, 3.0),
    ]
    incoming = [
        *unchanged,
        ("a", 3, -0.0, 1.0),
        ("a", 4, 1.0, None),
        ("a", 6, 1.0, 2.0),
        ("c", 1, 3.0, 3.0),
    ]
    assert_rows_equal(
        all_changes(
            table(spark, schema, incoming), table(spark, schema, stored), ["id", "day"]
        ),
        [
            (*incoming[3], "updated"),
            *[(*row, "inserted") for row in incoming[4:]],
            *[(*row, "deleted") for row in stored[4:]],
        ],
    )


def test_bulk_update_does_not_shuffle_full_feature_rows(
    spark, tmp_path, monkeypatch, capsys
):
    def wrap_with_explain(write):
        def explain_and_write(writer, path):
            writer._df.explain("formatted")
            write(writer, path)

        return explain_and_write

    days = [str(date(2018, 1, 1) + timedelta(offset)) for offset in range(300)]
    listing = {
        "city": "Philadelphia",
        "state": "PA",
        "categories": "Restaurants",
        "stars": 3.0,
    }
    input_dir = write_tables(
        tmp_path,
        businesses=[{"business_id": str(n), **listing} for n in range(40)],
        reviews=[
            {"review_id": f"{n} {day}", "business_id": str(n), "date": day}
            for n in range(40)
            for day in days
        ],
        business_lines=[
            {
                "line": json.dumps(
                    {"business_id": str(n), **listing, "stars": 4.0}
                ).encode()
            }
            for n in range(39)
        ],
    )
    store, delivery = updates._init_feature_store(
        spark, input_dir, SMALL_ENSEMBLE_STUDY
    )
    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            wrap_with_explain(getattr(DataFrameWriter, file_format)),
        )
    assert_rows_equal(
        store.apply(*delivery).groupBy("change").count(), [("updated", 39 * 300)]
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if re.search("moving_avg|_now#", columns)
    ]
    assert "Join" not in get_executed_plan(store.features.read())
    assert_rows_equal(
        store.features.read().groupBy("restaurant_stars").count(),
        [(3.0, 300), (4.0, 39 * 300)],
    )


def test_interrupted_refresh_preserves_features_and_completes_on_rerun(
    spark, odd_data_dir, tmp_path, monkeypatch
):
    def fail_on_feature_upsert(keyed_table, *args, upsert=KeyedTable.upsert, **kwargs):
        if keyed_table.schema == schemas.FEATURES:
            raise InterruptedError
        upsert(keyed_table, *args, **kwargs)

    interrupted_store, delivery = updates._init_feature_store(
        spark, odd_data_dir, SMALL_ENSEMBLE_STUDY
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_feature_upsert)
        interrupted_store.apply(*delivery)
    store = FeatureStore(spark, interrupted_store.folder)
    after_dir = create_merged_data_dir(odd_data_dir, tmp_path)
    assert_matches_sql(store.features.read(), "build_daily_features", odd_data_dir)

    assert_rows_equal(
        store.apply(*delivery), compute_expected_changes(odd_data_dir, after_dir)
    )
    export = load_csv_typed(spark, f"{store.folder}/export", schemas.FEATURES)
    assert_matches_sql(export, "build_daily_features", after_dir)
    assert store.quarantine("business_lines").read().count() == 10


def test_duplicate_delivery_is_processed_once(
    spark, odd_data_dir, tmp_path, monkeypatch
):
    for name in ("parse_json_lines", "all_changes"):
        monkeypatch.setattr(
            feature_refresh, name, Mock(wraps=getattr(feature_refresh, name))
        )
    changes = updates.refresh_features_from_delivery(spark, odd_data_dir)
    assert_rows_equal(
        changes,
        compute_expected_changes(
            odd_data_dir, create_merged_data_dir(odd_data_dir, tmp_path)
        ),
    )
    assert (
        feature_refresh.parse_json_lines.call_count,
        feature_refresh.all_changes.call_count,
    ) == (2, 1)


def test_rerun_updates_features_from_each_input_stored_before_interruption(
    spark, tmp_path, monkeypatch
):
    def build_delivery(businesses=(), reviews=(), weather=()):
        business_lines = [(0, json.dumps(record).encode()) for record in businesses]
        return (
            table(spark, schemas.INPUT_TABLES["business_lines"], business_lines),
            table(
                spark,
                schemas.INPUT_TABLES["review_lines"],
                enumerate(map(json.dumps, reviews)),
            ),
            table(spark, schemas.WEATHER, weather),
        )

    listing = {
        "business_id": "a",
        "city": "Philadelphia",
        "state": "PA",
        "categories": "Restaurants",
    }
    *reviews, late_review = [
        {"review_id": str(n), "business_id": "a", "date": "2018-01-01"}
        for n in range(11)
    ]
    store, _ = updates._init_feature_store(
        spark,
        write_tables(tmp_path, businesses=[listing], reviews=reviews),
        SMALL_ENSEMBLE_STUDY,
    )
    assert store.apply(*build_delivery()).isEmpty()
    steps = [
        (build_delivery(businesses=[{**listing, "stars": 4.0}]), (4.0, 10, None)),
        (
            build_delivery(
                reviews=[late_review, late_review, {**late_review, "review_id": None}]
            ),
            (4.0, 11, None),
        ),
        (
            build_delivery(
                weather=[{"weather_date": date(2018, 1, 1), "temp_avg": 50.0}]
            ),
            (4.0, 11, 50.0),
        ),
    ]
    for delivery, expected in steps:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                FeatureStore, "_built_features", Mock(side_effect=InterruptedError)
            )
            store.apply(*delivery)
        changes = FeatureStore(spark, store.folder).apply(*delivery)
        assert_rows_equal(
            changes.select("restaurant_stars", "daily_review_count", "temp_avg"),
            [expected],
        )


def test_promotion_requires_completed_run_and_better_score(
    spark, features, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    registry = ModelRegistry(spark, str(tmp_path), SMALL_ENSEMBLE_STUDY)
    registry.start_from(
        features.withColumn("daily_review_count", lit(50)).where("season != 'fall'")
    )
    weak_baseline = registry.in_service()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "write_report", raise_interrupted)
        registry.retrain_and_promote(features)
    assert registry.in_service() == weak_baseline

    assert column(
        registry.retrain_and_promote(features).where("in_service"), "model"
    ) == ["retrained"]
    promoted = registry.in_service()
    report = read_report(spark, str(tmp_path))
    assert (weak_baseline.base_season, promoted.base_season) == ("spring", "fall")
    assert [row["model"] for row in report["winner"] + report["top_features"]] == [
        "retrained"
    ] * 11
    test = encode_panel(
        build_weekly_panel(features), 2019, base_season=promoted.base_season
    ).where("split = 'test'")
    saved = pd.read_parquet(tmp_path / "predictions").query("model == 'retrained'")[
        schemas.PREDICTIONS.names
    ]
    assert_rows_equal(
        predict(registry.load(promoted), test).select(*saved),
        saved.itertuples(index=False),
    )

    assert column(
        registry.retrain_and_promote(features).where("in_service"), "model"
    ) == ["current"]
    assert registry.in_service() == promoted


def test_explicit_base_season_is_encoded_as_all_zeros(features):
    encoded = encode_panel(build_weekly_panel(features), 2019, base_season="spring")
    assert_rows_equal(
        encoded.groupBy().max("season_spring", "season_summer", "season_winter"),
        [(0, 1, 1)],
    )


def test_current_and_retrained_models_are_scored_on_refreshed_test_set(
    spark, data_dir, refreshed_dir
):
    old_splits, new_splits = (
        run_duckdb_query("design_matrix", input_dir)["split"].to_pylist()
        for input_dir in (data_dir, refreshed_dir)
    )
    scores = updates.retrain_and_promote(
        spark, data_dir, SMALL_ENSEMBLE_STUDY
    ).collect()
    expected_counts = [
        ("current", old_splits.count("train"), new_splits.count("test")),
        ("retrained", new_splits.count("train"), new_splits.count("test")),
    ]
    assert_rows_equal([row[:3] for row in scores], expected_counts)
    assert [row.in_service for row in sorted(scores, key=lambda row: row.r2)] == [
        False,
        True,
    ]


def test_no_model_is_promoted_for_empty_input(spark, empty_data_dir):
    assert updates.retrain_and_promote(spark, empty_data_dir).collect() == []
