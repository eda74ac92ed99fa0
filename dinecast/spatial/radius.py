"""Exact competition metrics within a great-circle radius.

Restaurants with identical coordinates are aggregated into one point, and nearby points are packed into small
tiles. Bounding boxes resolve most tile pairs: either every point pair is outside the radius and the tile is
pruned, or every pair is inside and the tile's totals are used. Individual points are compared only where the
search boundary crosses a tile, and in adjacent tiles, which contain the nearest competitor.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from dinecast.operators.joins import salted_join, join_lookup
from dinecast.operators.ordering import with_row_number
from dinecast.operators.rows import union_all
from dinecast.spatial import sphere
from dinecast.spatial.grid import COORDINATE_COLUMNS
from dinecast.spatial.ratings import RatingSums
from dinecast.spatial.sphere import AXES, CUBE_COLUMNS
from dinecast.workspace import materialize

POINTS_PER_TILE = 32


def competition_within_radius(restaurants: DataFrame, miles: float = 0.5) -> DataFrame:
    """Return the count, mean rating and nearest distance of each restaurant's competitors within `miles`.

    A restaurant with missing or out-of-range coordinates has no competitors and is not counted as one.
    """
    chord_radius = sphere.miles_to_chord(miles)
    ratings = RatingSums(restaurants)
    measures = ratings.measures
    points = (
        restaurants.filter(sphere.has_valid_coordinates())
        .withColumns(measures)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(*_sum_aggs(measures))
    )
    points = materialize(
        sphere.with_cube(sphere.with_unit_vector(points), chord_radius)
    )
    shared_flags = points.select(
        *COORDINATE_COLUMNS, (col("places") > 1).alias("is_shared")
    )
    tiles = materialize(_pack_tiles(points, measures))
    totals = materialize(
        _sum_within_radius(tiles, chord_radius, measures).join(
            shared_flags, list(COORDINATE_COLUMNS)
        )
    )
    competitor_count, mean_stars = ratings.others()
    return join_lookup(
        restaurants, totals, COORDINATE_COLUMNS, "left", spread=["business_id"]
    ).select(
        "business_id",
        competitor_count.alias("competitor_count"),
        mean_stars.alias("avg_competitor_stars"),
        when(col("is_shared"), 0.0)
        .otherwise(sphere.chord_to_miles(sqrt("nearest")))
        .alias("nearest_miles"),
    )


def _sum_within_radius(
    tiles: DataFrame, chord_radius: float, measures: Collection[str]
) -> DataFrame:
    """Sum the measures within the radius of each point, including the point itself.

    `nearest` is the squared chord distance to the closest other point within the radius.
    """
    probes = sphere.explode_nearby_cubes(
        tiles.select(struct("*").alias("own")), chord_radius, "own.low_", "own.high_"
    )
    tile_pairs = salted_join(
        probes,
        tiles.select(*CUBE_COLUMNS, struct("*").alias("other")),
        CUBE_COLUMNS,
        ["other.tile"],
    )
    min_distance_sq = _min_squared_distance("own", "other")
    max_distance_sq = _max_squared_distance("own", "other")
    diagonal_sq = _max_squared_distance("own", "own")
    # In a tile with multiple points, the diagonal is an upper bound on each point's nearest-neighbour distance.
    can_use_totals = (
        (max_distance_sq <= chord_radius**2)
        & (min_distance_sq > diagonal_sq)
        & (size("own.spots") > 1)
    )
    terms = [
        _sum_contained_tiles(tile_pairs.filter(can_use_totals), tiles, measures),
        _sum_point_pairs(
            tile_pairs.filter((min_distance_sq <= chord_radius**2) & ~can_use_totals),
            chord_radius,
            measures,
        ),
    ]
    return (
        union_all(terms)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(*_sum_aggs(measures), F.min("nearest").alias("nearest"))
    )


def _sum_contained_tiles(
    tile_pairs: DataFrame, tiles: DataFrame, measures: Collection[str]
) -> DataFrame:
    totals = (
        tile_pairs.select("own.tile", *[f"other.{name}" for name in measures])
        .groupBy("tile")
        .agg(*_sum_aggs(measures))
    )
    point_totals = totals.join(tiles.select("tile", "spots"), "tile").withColumn(
        "spot", explode("spots")
    )
    return point_totals.select(*_point_coordinates(), *measures)


def _sum_point_pairs(
    tile_pairs: DataFrame, chord_radius: float, measures: Collection[str]
) -> DataFrame:
    distance_sq = _sum_of_squares([col(f"spot.{axis}") - col(axis) for axis in AXES])
    is_other_point = (col("spot.latitude") != col("latitude")) | (
        col("spot.longitude") != col("longitude")
    )
    return (
        tile_pairs.select(explode("own.spots").alias("spot"), "other.spots")
        .select("spot", inline("spots"))
        .filter(distance_sq <= chord_radius**2)
        .groupBy(*_point_coordinates())
        .agg(
            *_sum_aggs(measures),
            F.min(when(is_other_point, distance_sq)).alias("nearest"),
        )
    )


def _pack_tiles(points: DataFrame, measures: Collection[str]) -> DataFrame:
    """Split each cube's points into bands by latitude, then each band into tiles by longitude.

    This is sort-tile-recursive packing (Leutenegger et al., 1997), so tiles shrink as density rises.
    """
    cube_counts = materialize(points.groupBy(*CUBE_COLUMNS).count())
    ranked_by_latitude = with_row_number(
        join_lookup(points, cube_counts, CUBE_COLUMNS, spread=COORDINATE_COLUMNS),
        "rank",
        COORDINATE_COLUMNS,
        CUBE_COLUMNS,
    )
    points_per_band = POINTS_PER_TILE * ceil(sqrt(col("count") / POINTS_PER_TILE))
    banded = ranked_by_latitude.withColumn("band", ceil(col("rank") / points_per_band))
    ranked_by_longitude = with_row_number(
        banded, "rank", ["longitude", "latitude"], [*CUBE_COLUMNS, "band"]
    )
    tile_key = struct(
        *CUBE_COLUMNS, "band", ceil(col("rank") / POINTS_PER_TILE).alias("run")
    )
    return ranked_by_longitude.groupBy(*CUBE_COLUMNS, tile_key.alias("tile")).agg(
        collect_list(struct(*COORDINATE_COLUMNS, *AXES, *measures)).alias("spots"),
        *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
        *_sum_aggs(measures),
    )


def _sum_aggs(measures: Collection[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in measures]


def _point_coordinates() -> list[Column]:
    return [col(f"spot.{axis}").alias(axis) for axis in COORDINATE_COLUMNS]


def _min_squared_distance(left_tile: str, right_tile: str) -> Column:
    """Return a lower bound on the squared distance between points in the two tiles."""
    return _sum_of_squares(
        [
            greatest(lit(0.0), *_offsets(left_tile, right_tile, "low", "high", axis))
            for axis in AXES
        ]
    )


def _max_squared_distance(left_tile: str, right_tile: str) -> Column:
    """Return an upper bound on the squared distance between points in the two tiles."""
    return _sum_of_squares(
        [
            greatest(*_offsets(left_tile, right_tile, "high", "low", axis))
            for axis in AXES
        ]
    )


def _offsets(
    left_tile: str, right_tile: str, to_bound: str, from_bound: str, axis: str
) -> list[Column]:
    return [
        col(f"{a}.{to_bound}_{axis}") - col(f"{b}.{from_bound}_{axis}")
        for a, b in ((left_tile, right_tile), (right_tile, left_tile))
    ]


def _sum_of_squares(lengths: list[Column]) -> Column:
    return sum(length * length for length in lengths)
