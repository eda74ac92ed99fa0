"""Match each business to its nearest weather station."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, struct, transform, when

from dinecast.operators.joins import join_lookup
from dinecast.operators.rows import union_all
from dinecast.spatial import sphere
from dinecast.spatial.grid import COORDINATE_COLUMNS
from dinecast.spatial.sphere import CUBE_COLUMNS, EARTH_RADIUS_MILES
from dinecast.workspace import materialize

# Maximum number of stations to send to every task as a single array for brute-force search.
MAX_LISTED_STATIONS = 200

_SEARCH_RADII_MILES = (
    15.0,
    60.0,
    250.0,
    1000.0,
    4000.0,
    math.pi * EARTH_RADIUS_MILES + 1,
)


def find_nearest_stations(businesses: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each business's nearest station and its distance, with no distance limit.

    Ties are broken by city, then state. Station and distance are null if the business has missing or
    out-of-range coordinates.
    """
    station = struct("city", "state", *COORDINATE_COLUMNS).alias("station")
    valid_stations = materialize(
        stations.filter(sphere.has_valid_coordinates()).select(
            *COORDINATE_COLUMNS, station
        )
    )
    search = (
        _brute_force_search
        if valid_stations.count() <= MAX_LISTED_STATIONS
        else _expanding_radius_search
    )
    return search(
        businesses.select("business_id", *COORDINATE_COLUMNS), valid_stations
    ).select(
        "business_id",
        col("nearest.city").alias("station_city"),
        col("nearest.state").alias("station_state"),
        col("nearest.miles").alias("distance_miles"),
    )


def _brute_force_search(businesses: DataFrame, stations: DataFrame) -> DataFrame:
    with_stations = businesses.withColumn(
        "stations", stations.agg(collect_list("station")).scalar()
    )
    return with_stations.withColumn(
        "nearest",
        when(sphere.has_valid_coordinates(), array_min(transform("stations", _ranked))),
    )


def _expanding_radius_search(businesses: DataFrame, stations: DataFrame) -> DataFrame:
    """Join on progressively coarser grids, retrying only businesses with no station within the previous radius."""
    unmatched = materialize(
        sphere.with_unit_vector(businesses.filter(sphere.has_valid_coordinates()))
    )
    matches = []
    for radius_miles in _SEARCH_RADII_MILES:
        cube_width = sphere.miles_to_chord(radius_miles)
        station_cubes = sphere.with_cube(
            sphere.with_unit_vector(stations), cube_width
        ).select(*CUBE_COLUMNS, "station")
        candidates = join_lookup(
            sphere.explode_nearby_cubes(unmatched, cube_width),
            station_cubes,
            CUBE_COLUMNS,
            spread=["business_id"],
        )
        nearest = candidates.groupBy("business_id").agg(
            F.min(_ranked(col("station"))).alias("nearest")
        )
        matches.append(
            materialize(nearest.filter(col("nearest.miles") <= radius_miles))
        )
        unmatched = materialize(unmatched.join(matches[-1], "business_id", "left_anti"))
        if unmatched.isEmpty():
            break
    return businesses.join(union_all(matches), "business_id", "left")


def _ranked(station: Column) -> Column:
    miles = sphere.haversine_miles(
        *map(col, COORDINATE_COLUMNS), station["latitude"], station["longitude"]
    )
    return struct(
        miles.alias("miles"),
        station["city"].alias("city"),
        station["state"].alias("state"),
    )
