"""Dining districts: connected components of the restaurant neighbour graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit

from dinecast.operators.components import connected_components
from dinecast.operators.joins import join_lookup
from dinecast.spatial import grid
from dinecast.spatial.boxes import compute_box_sums
from dinecast.spatial.grid import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    NEIGHBOR_DISTANCE_DEGREES,
)
from dinecast.workspace import materialize


def restaurant_districts(
    restaurants: DataFrame, distance_degrees: float = NEIGHBOR_DISTANCE_DEGREES
) -> DataFrame:
    """Return each restaurant's district ID (the district's smallest `business_id`) and district size.

    Restaurants are bucketed into patches: grid cells slightly narrower than `distance_degrees`, in which all
    restaurants are neighbours. The graph therefore needs only one node and a few edges per patch, regardless of
    density. Two patches share an edge if a bounding box centred in one contains a restaurant in the other.
    """
    cell_width = distance_degrees * (1 - 1e-6)
    patch_id = concat_ws(" ", *CELL_COLUMNS).alias("patch")
    bucketed = materialize(
        grid.with_cell(grid.filter_with_coordinates(restaurants), cell_width).select(
            "business_id", *COORDINATE_COLUMNS, patch_id
        )
    )

    points = bucketed.select(*COORDINATE_COLUMNS, col("patch").alias("home")).distinct()
    probes = grid.explode_overlapping_cells(
        grid.with_bounding_box(points, distance_degrees), cell_width
    ).select(*COORDINATE_COLUMNS, "home", patch_id)
    cross_patch_probes = probes.filter(col("home") != col("patch"))
    # The patches already form a grid, so each is searched as a single cell.
    neighbor_counts = compute_box_sums(
        cross_patch_probes,
        bucketed.withColumn("met", lit(1)),
        ["met"],
        ["patch"],
        distance_degrees,
        cell_width=math.inf,
    )
    components = connected_components(
        neighbor_counts.filter(col("met") > 0)
        .select("home", "patch")
        .toDF("one", "other")
    )

    with_components = join_lookup(
        bucketed,
        components.toDF("patch", "component"),
        ["patch"],
        "left",
        spread=["business_id"],
    )
    members = with_components.select(
        "business_id", coalesce("component", "patch").alias("component")
    )
    districts = members.groupBy("component").agg(
        F.min("business_id").alias("first"), count("*").alias("size")
    )
    assignments = join_lookup(
        members, materialize(districts), ["component"], spread=["business_id"]
    )
    return restaurants.join(assignments, "business_id", "left").select(
        "business_id",
        coalesce("first", "business_id").alias("district_id"),
        coalesce("size", lit(1)).alias("district_size"),
    )
