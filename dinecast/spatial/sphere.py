"""Great-circle distances and a 3D grid index of cubes over the unit sphere.

Representing positions as unit vectors avoids discontinuities at the poles and the antimeridian. The chord
length between two vectors increases monotonically with their great-circle distance.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt, when

from dinecast.spatial.grid import explode_cell_range

EARTH_RADIUS_MILES = 3958.8

AXES = ("x", "y", "z")
CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")


def has_valid_coordinates() -> Column:
    """Return whether the row's latitude and longitude are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def haversine_miles(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the great-circle distance in miles using the haversine formula."""
    sin_half_dlat = sin(radians(other_latitude - latitude) / 2)
    sin_half_dlon = sin(radians(other_longitude - longitude) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(latitude))
        * cos(radians(other_latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    return chord_to_miles(2 * sqrt(haversine))


def miles_to_chord(miles: float) -> float:
    """Convert a great-circle distance in miles to a chord length on the unit sphere."""
    return 2 * math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2)


def chord_to_miles(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in miles."""
    return 2 * EARTH_RADIUS_MILES * asin(when(chord > 2, 1.0).otherwise(chord / 2))


def with_unit_vector(df: DataFrame) -> DataFrame:
    """Add each position's unit vector as `x`, `y` and `z` columns."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    return df.withColumns(
        {
            "x": cos(lat_rad) * cos(lon_rad),
            "y": cos(lat_rad) * sin(lon_rad),
            "z": sin(lat_rad),
        }
    )


def with_cube(df: DataFrame, cube_width: float) -> DataFrame:
    """Add the indices of the grid cube containing each vector."""
    return df.withColumns(
        {cube: floor(col(axis) / cube_width) for cube, axis in zip(CUBE_COLUMNS, AXES)}
    )


def explode_nearby_cubes(
    df: DataFrame, cube_width: float, low_prefix: str = "", high_prefix: str = ""
) -> DataFrame:
    """Explode each row into one row per cube within `cube_width` of its vector along each axis.

    For rows with a bounding box, `low_prefix` and `high_prefix` identify the columns of its min and max corners.
    """
    margin = cube_width * (1 + 1e-9)
    for cube, axis in zip(CUBE_COLUMNS, AXES):
        df = df.withColumn(
            cube,
            explode_cell_range(
                col(low_prefix + axis) - margin,
                col(high_prefix + axis) + margin,
                cube_width,
            ),
        )
    return df
