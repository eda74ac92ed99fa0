"""Tests comparing adjusted effects, explanations, openings and rivals with naive reference implementations."""

import math
import random
import re
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from dinecast import schemas
from dinecast.config import BoostingSettings, Study
from dinecast.models.weather_effects import estimate_adjusted_effects
from dinecast.plans import rivals
from dinecast.plans.panel import FEATURE_GROUPS, MODEL_FEATURES
from dinecast.queries import inputs, insights, places, predictions
from dinecast.spatial import openings
from dinecast.spatial.openings import opening_impact
from dinecast.workspace import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    table,
    write_tables,
)

FLAG_COLUMNS = ["has_precipitation", "heavy_precipitation", "is_freezing", "is_holiday"]
HOLIDAYS = ["01-01", "02-14", "11-23", "11-24", "11-25", "11-26", "12-25", "12-26"]


def reference_effects(
    demand_pdf: pd.DataFrame, weather_pdf: pd.DataFrame
) -> list[tuple]:
    date_ranges = (
        demand_pdf.groupby("business_id").date.agg(["min", "max"]).reset_index()
    )
    panel_pdf = date_ranges.merge(
        weather_pdf.rename(columns={"weather_date": "date"}), "cross"
    ).query("`min` <= date <= `max`")
    panel_pdf = panel_pdf.merge(demand_pdf, "left").fillna({"daily_review_count": 0})
    dates = pd.to_datetime(panel_pdf.date).dt
    panel_pdf = panel_pdf.assign(day=dates.day_name(), month=dates.strftime("%Y%m"))
    panel_pdf["is_holiday"] = dates.strftime("%m-%d").isin(HOLIDAYS)
    design_matrix = pd.get_dummies(
        panel_pdf[[*FLAG_COLUMNS, "business_id", "day", "month"]]
    ).astype(float)

    def residualize(target: pd.Series, regressors: pd.DataFrame) -> pd.Series:
        return target - regressors @ np.linalg.lstsq(regressors, target, rcond=1e-10)[0]

    model_resid = residualize(panel_pdf.daily_review_count, design_matrix)
    expected = []
    for flag in FLAG_COLUMNS:
        flag_resid = residualize(design_matrix[flag], design_matrix.drop(columns=flag))
        stats = flag_resid @ panel_pdf.daily_review_count, np.linalg.norm(
            (flag_resid * model_resid).groupby(panel_pdf.date).sum()
        )
        stats = [
            (
                float(stat / (flag_resid @ flag_resid))
                if flag_resid @ flag_resid > 1e-9
                else None
            )
            for stat in stats
        ]
        expected.append((flag, len(panel_pdf), int(design_matrix[flag].sum()), *stats))
    return expected


def test_adjusted_effects_match_full_regression(spark, data_dir):
    demand_pdf, weather_pdf = (
        run_duckdb_query(name, data_dir).to_pandas()
        for name in ("cohort_demand", "clean_weather")
    )
    demand_pdf = demand_pdf[
        demand_pdf.business_id.isin(sorted(set(demand_pdf.business_id))[:25])
        & (demand_pdf.date >= date(2018, 1, 1))
    ]
    result_df = estimate_adjusted_effects(
        spark.createDataFrame(demand_pdf).repartition(3),
        inputs.weather(spark, data_dir),
    )
    assert_rows_equal(
        result_df, reference_effects(demand_pdf, weather_pdf), tolerance=1e-8
    )


def test_collinear_flags_have_null_effects(spark):
    days = [date(2019, 3, 1) + timedelta(offset) for offset in range(60)]
    weather = [
        (
            day,
            None,
            20.0 if day.day % 4 == 0 else 50.0,
            None,
            None,
            float(day.day % 5 == 0),
        )
        for day in days
    ]
    demand = [
        (business_id, day, baseline + 2 * (day.day % 4 == 0))
        for business_id, baseline in (("a", 1), ("b", 5))
        for day in days
    ]
    assert_rows_equal(
        estimate_adjusted_effects(
            table(spark, schemas.DAILY_DEMAND, demand),
            table(spark, schemas.WEATHER, weather),
        ),
        [(FLAG_COLUMNS[0], 120, 22, None, None), (FLAG_COLUMNS[1], 120, 22, None, None)]
        + [(FLAG_COLUMNS[2], 120, 28, 2.0, 0.0), (FLAG_COLUMNS[3], 120, 0, None, None)],
    )


def test_empty_input_returns_null_effects_and_no_explanations(spark, empty_data_dir):
    assert_rows_equal(
        insights.adjusted_weather_effects(spark, empty_data_dir),
        [(flag, 0, 0, None, None) for flag in FLAG_COLUMNS],
    )
    assert predictions.explain_predictions(spark, empty_data_dir).collect() == []


def parse_tree(lines):
    """Parse MLlib tree debug string lines into a leaf value or a (feature, threshold, left, right) tuple."""
    line = next(line for line in lines if "Else" not in line)
    if split_match := re.search(r"feature (\d+) <= (\S+)\)", line):
        return (
            MODEL_FEATURES[int(split_match[1])],
            float(split_match[2]),
            parse_tree(lines),
            parse_tree(lines),
        )
    return float(line.split()[-1])


def expected_tree_value(tree, row, known_features, train_records):
    if isinstance(tree, float):
        return tree
    feature, threshold, left, right = tree
    left_mask = train_records[feature] <= threshold
    left_weight = (
        float(row[feature] <= threshold)
        if feature in known_features
        else left_mask.mean()
    )
    child_values = expected_tree_value(
        left, row, known_features, train_records[left_mask]
    ), expected_tree_value(right, row, known_features, train_records[~left_mask])
    return left_weight * child_values[0] + (1 - left_weight) * child_values[1]


def test_explanations_match_brute_force_group_shapley_values(spark, data_dir, tmp_path):
    study = Study(boosted=BoostingSettings(trees=4, feature_share=0.2))
    explanations_pdf = predictions.explain_predictions(
        spark, data_dir, study, str(tmp_path)
    ).toPandas()
    np.testing.assert_allclose(
        explanations_pdf[["baseline", *FEATURE_GROUPS]].sum(axis=1),
        explanations_pdf.predicted,
        atol=1e-9,
    )

    matrix_pdf = inputs.design_matrix(spark, data_dir, study).toPandas()
    gbt_model = PipelineModel.load(f"{tmp_path}/model").stages[1]
    trees = [
        parse_tree(iter(tree.toDebugString.splitlines()[1:]))
        for tree in gbt_model.trees
    ]
    train_records = matrix_pdf[matrix_pdf.split == "train"][
        list(MODEL_FEATURES)
    ].to_records()
    weights = gbt_model.treeWeights
    assert len(explanations_pdf) == sum(matrix_pdf.split == "test")
    for _, row in (
        explanations_pdf.merge(matrix_pdf).sample(5, random_state=0).iterrows()
    ):
        coalition_values = {}
        for coalition in (
            frozenset(subset)
            for size in range(7)
            for subset in combinations(FEATURE_GROUPS, size)
        ):
            known_features = {
                feature for group in coalition for feature in FEATURE_GROUPS[group]
            }
            coalition_values[coalition] = np.dot(
                weights,
                [
                    expected_tree_value(tree, row, known_features, train_records)
                    for tree in trees
                ],
            )
        for group in FEATURE_GROUPS:
            subsets_without_group = [
                subset for subset in coalition_values if group not in subset
            ]
            contributions = [
                (coalition_values[subset | {group}] - coalition_values[subset])
                / math.comb(5, len(subset))
                for subset in subsets_without_group
            ]
            assert row[group] == pytest.approx(sum(contributions) / 6, abs=1e-9)


def test_opening_impact_compares_established_restaurants_before_and_after_opening(
    spark,
):
    locations = [
        ("new", "A", 40.0),
        ("old", "A", 40.0),
        ("over the border", "B", 40.0),
        ("young", "A", 40.0),
    ]
    locations += [("far", "A", 41.0), ("nowhere", "A", None), ("other town", "B", 41.0)]
    restaurants_df = table(
        spark, "business_id string, city string, latitude double", locations
    )
    review_counts = {
        "new": {10: 1},
        "old": {6: 9, 7: 1, 9: 3, 10: 1, 12: 1, 13: 9},
        "over the border": {1: 9, 11: 4},
    }
    review_counts |= {
        "young": {7: 9, 11: 9},
        "far": {1: 9, 8: 2},
        "nowhere": {2: 9, 12: 6},
        "other town": {1: 9, 9: 9},
    }
    demand = [
        (business_id, date(2019, 1, day), count)
        for business_id, daily_counts in review_counts.items()
        for day, count in daily_counts.items()
    ]
    geolocated_df = restaurants_df.selectExpr("*", "'PA' AS state", "-75d AS longitude")
    assert_rows_equal(
        opening_impact(
            geolocated_df, table(spark, schemas.DAILY_DEMAND, demand), days=3
        ).where("business_id = 'new'"),
        [("new", date(2019, 1, 10), 2, 4, 6, 2, 6, 0.5)],
    )


def test_opening_impact_intermediates_do_not_exceed_demand_row_count_without_skew(
    spark, monkeypatch
):
    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    ids_df = spark.range(200).selectExpr("id", "string(id) AS business_id")
    location_exprs = (
        "'A' AS city",
        "'PA' AS state",
        "40 + id / 1000 AS latitude",
        "-75d AS longitude",
    )
    demand_df = ids_df.selectExpr("*", "explode(sequence(0, 29)) AS visit").selectExpr(
        "business_id",
        "date_add(DATE'2012-01-01', int(id * 37 % 900 + visit * 50)) AS date",
        "1L AS daily_review_count",
    )
    monkeypatch.setattr(openings, "materialize", materialize_spy)
    assert (
        opening_impact(
            ids_df.selectExpr("business_id", *location_exprs), demand_df
        ).count()
        > 150
    )
    assert max(df.count() for df in materialized_dfs) <= demand_df.count()


@pytest.mark.parametrize("most_pairs", [0, 400, openings.CROWDED_CELL_PAIRS])
def test_opening_impact_is_independent_of_cell_skew_threshold(
    spark, tmp_path, monkeypatch, most_pairs
):
    rng = random.Random(1)
    businesses = [
        {
            "business_id": str(index),
            "city": rng.choice(["A", "A", "B", None]),
            "state": rng.choice(["PA", "PA", "NJ", None]),
            "latitude": rng.gauss(40, 0.008) if index % 10 else None,
            "longitude": rng.gauss(-75, 0.008),
            "categories": "Restaurants",
        }
        for index in range(150)
    ]
    visits = [
        (rng.randrange(150), date(2019, 1, 1) + timedelta(rng.randrange(500)))
        for _ in range(600)
    ]
    reviews = [
        {"review_id": str(index), "business_id": str(business_id), "date": str(day)}
        for index, (business_id, day) in enumerate(visits)
    ]
    data_dir = write_tables(tmp_path, businesses=businesses, reviews=reviews)
    monkeypatch.setattr(openings, "CROWDED_CELL_PAIRS", most_pairs)
    assert_matches_sql(
        places.rival_opening_impact(spark, data_dir), "rival_opening_impact", data_dir
    )


@pytest.mark.parametrize("factor", [0.0, 0.15, 0.4, 1000.0])
def test_rivals_are_independent_of_reviewer_skew_threshold(
    spark, data_dir, monkeypatch, factor
):
    monkeypatch.setattr(rivals, "PROLIFIC_FACTOR", factor)
    assert_matches_sql(
        places.shared_reviewer_rivals(spark, data_dir),
        "shared_reviewer_rivals",
        data_dir,
    )


def test_reviewer_of_every_restaurant_does_not_cause_join_explosion(spark):
    restaurants_df = spark.range(50_000).selectExpr(
        "lpad(id, 5, '0') AS business_id", "0d AS latitude", "id AS longitude"
    )
    reviews_df = restaurants_df.selectExpr(
        "business_id", "explode(array('critic', string(longitude DIV 2))) AS user_id"
    )
    rivals_df = rivals.shared_reviewer_rivals(
        restaurants_df, reviews_df, count=2
    ).where("business_id IN ('00000', '40000')")
    assert_rows_equal(
        rivals_df.drop("is_nearby"),
        [("00000", "00001", 1, 2, 1.0), ("00000", "00002", 2, 1, 1 / 3)]
        + [("40000", "40001", 1, 2, 1.0), ("40000", "00000", 2, 1, 1 / 3)],
    )
