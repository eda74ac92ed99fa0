"""Check physical plans for column pruning, predicate pushdown, shuffle counts and JVM-only execution."""

import re

import pytest

from dinecast.config import DEFAULT_STUDY
from dinecast.operators import constraints
from dinecast.operators.joins import fits_broadcast
from dinecast.operators.series import daily_demand
from dinecast.plans import cohort, features, panel
from dinecast.queries import all_queries, inputs, series, stages
from dinecast.sources.tables import read_table, read_tables
from dinecast.spatial.competition import competition_stats
from dinecast.workspace import materialize
from tests.support import (
    SMALL_ENSEMBLE_STUDY,
    capture_physical_plans,
    get_executed_plan,
    settings,
)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_cohort_scan_prunes_columns_and_pushes_down_filters(spark, data_dir):
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    plan = "".join(
        capture_physical_plans(
            lambda: daily_demand(
                cohort.select_study_reviews(
                    reviews, cohort.select_city_listings(businesses)
                )
            )
        )
    )
    assert (
        "ReadSchema: struct<src_pos:bigint,review_id:string,business_id:string,date:string>"
        in plan
    )
    for pushed_filter in (
        "GreaterThanOrEqual(date,2013-01-01)",
        "LessThan(date,2019-13)",
        "EqualTo(city,Philadelphia)",
    ):
        assert pushed_filter in plan


def test_single_city_join_scans_reviews_once_with_large_business_table(
    spark, large_data_dir
):
    businesses, reviews = read_tables(spark, large_data_dir, "businesses", "reviews")
    other_businesses = spark.range(200_000).selectExpr("sha(string(id)) AS business_id")
    businesses = materialize(
        businesses.unionByName(other_businesses, allowMissingColumns=True)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        assert not fits_broadcast(
            cohort.select_city_listings(businesses).select("business_id")
        )
        plans = capture_physical_plans(
            lambda: cohort.join_reviews_to_listings(
                reviews, cohort.select_city_listings(businesses)
            )
        )
    assert (
        "".join(plans).count("reviews.parquet") == 1
        and get_shuffle_keys(plans[-1]) == []
    )


def test_split_valid_and_rejected_shuffles_text_column_once(
    spark, data_dir, as_if_large
):
    def union_valid_and_rejected():
        valid, rejected = constraints.split_valid_and_rejected(
            reviews, constraints.enforce_primary_key(reviews, ["review_id"])
        )
        return valid.union(rejected.drop("reason"))

    reviews = read_table(spark, data_dir, "reviews")
    plans_with_text = [
        plan
        for plan in capture_physical_plans(union_valid_and_rejected)
        if "text:string" in plan
    ]
    assert [
        (plan.count("text:string"), get_shuffle_keys(plan)) for plan in plans_with_text
    ] == [(1, ["src_pos"] * 2), (2, [])]


def test_reviews_are_aggregated_by_day_before_shuffle_by_business(spark, data_dir):
    plan = get_executed_plan(series.demand_trailing_means(spark, data_dir))
    assert get_shuffle_keys(plan) == ["business_id", "business_id, date", "review_id"]
    assert "partial_min_by" in plan and "partial_count" in plan


def test_history_lookups_and_rollup_share_one_shuffle(spark, data_dir):
    restaurants, demand = map(
        materialize, inputs.cohort_demand(spark, data_dir, DEFAULT_STUDY)
    )
    weather = materialize(inputs.weather(spark, data_dir))
    competition = materialize(competition_stats(restaurants))
    plan = get_executed_plan(
        panel.build_weekly_panel(
            features.join_features(demand, weather, restaurants, competition)
        )
    )
    assert get_shuffle_keys(plan) == ["business_id"]
    assert not re.search("SortAggregate|ObjectHashAggregate", plan)


def test_training_shuffles_feature_export_once(spark, data_dir):
    plans = capture_physical_plans(
        lambda: stages.train_and_compare_models(spark, data_dir, SMALL_ENSEMBLE_STUDY)
    )
    assert [get_shuffle_keys(plan) for plan in plans if "FileScan csv" in plan] == [
        ["business_id"]
    ]


@pytest.mark.parametrize(
    "name",
    [
        "cohort_reviews",
        "weekly_panel",
        "ratings_as_of_week",
        "neighbor_pairs",
        "same_cuisine_competition",
        "nearby_weekly_demand",
        "nearest_weather_station",
        "holiday_lift",
        "baseline_scores",
        "rival_opening_impact",
        "shared_reviewer_rivals",
    ],
)
def test_large_inputs_avoid_broadcasts_cartesian_products_and_python_udfs(
    spark, data_dir, as_if_large, name
):
    plan = "".join(capture_physical_plans(lambda: all_queries()[name](spark, data_dir)))
    assert not re.search("Broadcast|CartesianProduct|Python|Pandas", plan)
