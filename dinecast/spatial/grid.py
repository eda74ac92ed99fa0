"""Bounding boxes in degrees, and a square grid index that turns a bounding box search into an equi-join.

A box extends the same number of degrees in each direction from its point, with inclusive bounds. It doesn't wrap at
the antimeridian. Cells are derived from the box's own bounds, so rounding can't drop a point on the boundary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, isnotnull, isnull, sequence

# About half a mile of latitude.
NEIGHBOR_DISTANCE_DEGREES = 0.00724

COORDINATE_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_row", "cell_column")


def filter_with_coordinates(df: DataFrame) -> DataFrame:
    """Return rows where both latitude and longitude are non-null."""
    return df.filter(isnotnull("latitude") & isnotnull("longitude"))


def filter_missing_coordinates(df: DataFrame) -> DataFrame:
    """Return rows where latitude or longitude is null."""
    return df.filter(isnull("latitude") | isnull("longitude"))


def with_cell(df: DataFrame, cell_width: float) -> DataFrame:
    """Add the indices of the grid cell containing each point."""
    return df.withColumns(
        {
            cell: floor(col(axis) / cell_width)
            for cell, axis in zip(CELL_COLUMNS, COORDINATE_COLUMNS)
        }
    )


def with_bounding_box(df: DataFrame, half_width: float) -> DataFrame:
    """Add each point's bounding box as `south`, `north`, `west` and `east` columns."""
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    return df.withColumns(
        {
            "south": latitude - half_width,
            "north": latitude + half_width,
            "west": longitude - half_width,
            "east": longitude + half_width,
        }
    )


def explode_overlapping_cells(boxes: DataFrame, cell_width: float) -> DataFrame:
    """Explode each bounding box into one row per grid cell it overlaps."""
    with_cell_rows = boxes.withColumn(
        "cell_row", explode_cell_range(col("south"), col("north"), cell_width)
    )
    return with_cell_rows.withColumn(
        "cell_column", explode_cell_range(col("west"), col("east"), cell_width)
    )


def explode_cell_range(low: Column, high: Column, cell_width: float) -> Column:
    """Return a generator column of the cell indices covering coordinates `low` to `high`, inclusive."""
    return explode(sequence(floor(low / cell_width), floor(high / cell_width)))


def in_bounding_box(latitude_col: str, longitude_col: str) -> Column:
    """Return whether a point lies within the row's bounding box."""
    south, north, west, east = map(col, ("south", "north", "west", "east"))
    return col(latitude_col).between(south, north) & col(longitude_col).between(
        west, east
    )
