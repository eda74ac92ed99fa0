"""Find restaurants that compete for the same customers, based on shared reviewers.

A self-join on reviewer would be quadratic for a user who reviews every restaurant. To limit this skew, restaurants are
grouped by their set of prolific reviewers. Within a group, the overlap due to those reviewers varies only with total
reviewer count, and is highest for the restaurants with the fewest reviewers. Prolific reviewers therefore only need to
generate candidate pairs with the smallest few restaurants in each group, and the result is still exact.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from dinecast.operators.joins import salted_join, join_lookup
from dinecast.spatial import grid
from dinecast.workspace import materialize

# A reviewer is prolific if their restaurant count exceeds this factor times sqrt(distinct restaurant-reviewer pairs).
# This threshold bounds the number of prolific reviewers.
PROLIFIC_FACTOR = 1.0


def shared_reviewer_rivals(
    restaurants: DataFrame, reviews: DataFrame, count: int = 10
) -> DataFrame:
    """Return each restaurant's top `count` rivals by `overlap`, the Jaccard similarity of their reviewer sets.

    Ties are broken by ascending rival ID. `is_nearby` indicates whether the rival is in the restaurant's bounding box.
    """
    visits = materialize(reviews.select("business_id", "user_id").dropna().distinct())
    is_prolific = col("count") > PROLIFIC_FACTOR * math.sqrt(visits.count())
    reviewers = visits.groupBy("user_id").count().filter(col("count") > 1)
    reviewers = materialize(
        reviewers.select("user_id", is_prolific.alias("is_prolific"))
    )
    visits = materialize(
        join_lookup(visits, reviewers, ["user_id"], "left", spread=["business_id"])
    )
    prolific_ids = sort_array(
        collect_list(when(col("is_prolific"), col("user_id")))
    ).alias("prolific")
    profiles = visits.groupBy("business_id").agg(
        F.count("*").alias("reviewers"), prolific_ids
    )
    profiles = materialize(
        profiles.join(
            restaurants.select("business_id", *grid.COORDINATE_COLUMNS), "business_id"
        )
    )

    rank_in_group = row_number().over(
        Window.partitionBy("prolific").orderBy("reviewers", "business_id")
    )
    candidate_profiles = profiles.withColumn("number", rank_in_group).filter(
        col("number") <= count + 1
    )
    candidate_visits = candidate_profiles.select(
        "business_id", explode("prolific").alias("user_id")
    )
    non_prolific_visits = visits.filter(~col("is_prolific"))
    weighted_pairs = _weighted_rival_pairs(
        non_prolific_visits, non_prolific_visits, 1
    ).union(_weighted_rival_pairs(visits.filter("is_prolific"), candidate_visits, 0))
    pairs = candidates = materialize(
        weighted_pairs.groupBy("business_id", "rival_id").agg(
            F.sum("weight").alias("ordinary")
        )
    )

    for join_key, alias in (("business_id", "own"), ("rival_id", "rival")):
        profile_lookup = profiles.select(
            col("business_id").alias(join_key), struct("*").alias(alias)
        )
        pairs = join_lookup(
            pairs,
            profile_lookup,
            [join_key],
            spread=["business_id", "rival_id"],
            typical=candidates,
        )
    shared_count = col("ordinary") + size(
        array_intersect("own.prolific", "rival.prolific")
    )
    with_bounds = grid.with_bounding_box(
        pairs.select("*", "own.latitude", "own.longitude"),
        grid.NEIGHBOR_DISTANCE_DEGREES,
    )
    scored = with_bounds.select(
        "business_id",
        "rival_id",
        shared_count.alias("shared_reviewers"),
        (
            shared_count
            / (col("own.reviewers") + col("rival.reviewers") - shared_count)
        ).alias("overlap"),
        grid.in_bounding_box("rival.latitude", "rival.longitude")
        .eqNullSafe(True)
        .alias("is_nearby"),
    )
    position = row_number().over(
        Window.partitionBy("business_id").orderBy(desc("overlap"), "rival_id")
    )
    ranked = scored.select(
        "business_id", "rival_id", position.alias("position"), *scored.columns[2:]
    )
    return ranked.filter(col("position") <= count)


def _weighted_rival_pairs(
    visits: DataFrame, rival_visits: DataFrame, weight: int
) -> DataFrame:
    rivals = rival_visits.select("user_id", col("business_id").alias("rival_id"))
    pairs = salted_join(
        visits.select("user_id", "business_id"), rivals, ["user_id"], ["rival_id"]
    )
    non_self_pairs = pairs.filter(col("business_id") != col("rival_id"))
    return non_self_pairs.select("business_id", "rival_id", lit(weight).alias("weight"))
