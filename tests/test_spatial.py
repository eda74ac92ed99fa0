"""Tests for the grid-based spatial methods against brute-force pairwise comparison."""

import math
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from dinecast.queries import places
from dinecast.spatial import boxes, competition, stations
from dinecast.spatial.districts import restaurant_districts
from dinecast.spatial.grid import NEIGHBOR_DISTANCE_DEGREES
from dinecast.spatial.radius import competition_within_radius
from tests.odd_tables import EDGE_CASE_COORDINATES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    column,
    table,
    write_tables,
)

RESTAURANTS_SCHEMA = (
    "business_id string, latitude double, longitude double, stars double"
)


def make_test_coordinates() -> list[tuple]:
    """Return a dense cluster, a lattice on bounding box edges, a street, duplicate points and edge cases."""
    rng = Random(3)
    cluster = [(rng.gauss(40, 0.004), rng.gauss(-75, 0.004)) for _ in range(220)]
    lattice = [
        (row * NEIGHBOR_DISTANCE_DEGREES, col * NEIGHBOR_DISTANCE_DEGREES)
        for row in range(-3, 4)
        for col in range(-3, 4)
    ]
    street = [(round(40 + 0.00181 * step, 5), -75.02) for step in range(40)]
    return [
        *cluster,
        *lattice,
        *street,
        *[(40.001, -75.001)] * 30,
        *EDGE_CASE_COORDINATES,
    ]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    rng = Random(4)
    businesses = [
        {
            "business_id": f"b{index}",
            "city": "Philadelphia",
            "state": "PA",
            "latitude": latitude,
            "longitude": longitude,
            "stars": rng.choice(
                [None, math.nan, *[half_stars / 2 for half_stars in range(2, 11)]]
            ),
            "categories": rng.choice(
                ["Restaurants, Pizza", "Restaurants, Thai, Pizza", "Restaurants"]
            ),
        }
        for index, (latitude, longitude) in enumerate(make_test_coordinates())
    ]
    reviews = [
        {
            **business,
            "review_id": f"{index}-{review_index}",
            "date": f"2019-0{rng.randint(1, 2)}-{rng.randint(10, 28)}",
        }
        for index, business in enumerate(businesses)
        for review_index in range(10)
    ]
    station_lines = [
        {"city": f"Station {index}", "state": "XX", "line": line}
        for index, coordinates in enumerate(
            [(40, -75), (40, -75), (40.01, -75), (10, 170), (-80, 5), (0, 0), (91, 0)]
        )
        for line in ("latitude,longitude", "{},{}".format(*coordinates))
    ]
    data_dir = tmp_path_factory.mktemp("town")
    return write_tables(
        data_dir, businesses=businesses, reviews=reviews, weather_lines=station_lines
    )


def test_neighbors_use_bounding_box_and_are_not_transitive(spark):
    restaurants = [
        ("a", 40.000, -75.000, 4.0),
        ("corner", 40.007, -75.007, 3.0),
        ("beyond", 40.014, -75.007, 5.0),
        ("same spot", 40.000, -75.000, 2.5),
        ("alone", 41.000, -76.000, 1.0),
        ("nowhere", None, -75.000, 4.5),
    ]
    assert_rows_equal(
        competition.competition_stats(table(spark, RESTAURANTS_SCHEMA, restaurants)),
        [
            ("a", 2, 2.75),
            ("corner", 3, 3.833),
            ("beyond", 1, 3.0),
            ("same spot", 2, 3.5),
        ]
        + [("alone", 0, None), ("nowhere", 0, None)],
    )


@pytest.mark.parametrize(
    "crowded_above", [3, boxes.CROWDED_CELL_PLACES], ids=["sorting", "comparing"]
)
def test_extreme_rating_does_not_affect_means_that_exclude_it(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(boxes, "CROWDED_CELL_PLACES", crowded_above)
    rating_groups = [
        [1e18, 3.5, 4.5, None],
        [4.0] * 9,
        [1e18, -1e18, 0.1, 3.7, 5e-324],
        [1.7e308] * 4,
    ]
    rows, expected = [], []
    for group_id, ratings in enumerate(rating_groups):
        for index, stars in enumerate(ratings):
            neighbor_ratings = [
                Fraction(rating)
                for rating in ratings[:index] + ratings[index + 1 :]
                if rating is not None
            ]
            rows.append(
                (
                    f"{group_id}.{index}",
                    40 + group_id / 50 + index / 1e5,
                    -75 + group_id / 50,
                    stars,
                )
            )
            expected.append(
                (
                    f"{group_id}.{index}",
                    float(sum(neighbor_ratings) / len(neighbor_ratings)),
                )
            )
    restaurants_df = table(spark, RESTAURANTS_SCHEMA, rows).selectExpr(
        "*", "'Pizza' AS categories"
    )
    assert_rows_equal(
        competition_within_radius(restaurants_df).select(
            "business_id", "avg_competitor_stars"
        ),
        expected,
    )
    assert_rows_equal(
        competition.same_cuisine_competition(restaurants_df).select(
            "business_id", "avg_rival_stars"
        ),
        expected,
    )
    expected_rounded = [(business_id, round(mean, 3)) for business_id, mean in expected]
    assert_rows_equal(
        competition.competition_stats(restaurants_df).select(
            "business_id", "avg_nearby_stars"
        ),
        expected_rounded,
    )


def test_incremental_competition_stats_cover_all_changes_without_full_recompute(spark):
    rng = Random(6)
    rows = [
        (f"b{index}", rng.uniform(40, 40.1), rng.uniform(-75, -74.9), index % 5.0)
        for index in range(1500)
    ]
    new_df = table(spark, RESTAURANTS_SCHEMA, [*rows[:3], ("nowhere", None, 0.0, 3.0)])
    existing_rows = rows[3:]
    combined_df = new_df.union(table(spark, RESTAURANTS_SCHEMA, existing_rows))
    before = set(
        competition.competition_stats(
            table(spark, RESTAURANTS_SCHEMA, existing_rows)
        ).collect()
    )
    after = set(competition.competition_stats(combined_df).collect())
    updated = set(
        competition.incremental_competition_stats(new_df, combined_df).collect()
    )
    assert after - before <= updated <= after and len(updated) < len(after) / 3


def test_distances_are_exact_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, town, any_size
):
    assert_matches_sql(
        places.competition_within_half_mile(spark, town),
        "competition_within_half_mile",
        town,
    )


@pytest.mark.parametrize(
    "most_listed", [0, stations.MAX_LISTED_STATIONS], ids=["searching", "listing"]
)
def test_both_nearest_station_strategies_match_reference_sql(
    spark, town, monkeypatch, most_listed
):
    monkeypatch.setattr(stations, "MAX_LISTED_STATIONS", most_listed)
    assert_matches_sql(
        places.nearest_weather_station(spark, town), "nearest_weather_station", town
    )


def test_approx_counts_are_bounded_by_smaller_and_larger_bounding_boxes(spark, town):
    coordinates = np.array(make_test_coordinates(), dtype=float)
    coordinates[~np.isfinite(coordinates)] = np.nan
    distance_matrix = np.abs(coordinates[:, None] - coordinates[None]).max(axis=2)
    np.fill_diagonal(distance_matrix, np.inf)
    estimates = dict(places.approx_nearby_counts(spark, town).collect())
    assert len(estimates) == len(coordinates)
    for index, distances in enumerate(distance_matrix):
        assert (
            sum(distances <= 0.9 * NEIGHBOR_DISTANCE_DEGREES)
            <= estimates[f"b{index}"]
            <= sum(distances <= 1.1 * NEIGHBOR_DISTANCE_DEGREES)
        )


@pytest.mark.parametrize("spacing", [0, 1e-5], ids=["one address", "one block"])
def test_dense_cluster_is_counted_without_enumerating_pairs(spark, spacing):
    cluster_size = 50_000
    cluster_df = spark.range(cluster_size).selectExpr(
        "string(id) AS business_id",
        f"40 + id % 250 * {spacing}d AS latitude",
        f"-75 + floor(id / 250) * {spacing}d AS longitude",
        "3.5d AS stars",
    )
    assert_rows_equal(
        competition.competition_stats(cluster_df).drop("business_id").distinct(),
        [(cluster_size - 1, 3.5)],
    )
    assert set(column(competition_within_radius(cluster_df), "competitor_count")) == {
        cluster_size - 1
    }
    assert_rows_equal(
        restaurant_districts(cluster_df).drop("business_id").distinct(),
        [("0", cluster_size)],
    )
