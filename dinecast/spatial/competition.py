"""Competition metrics over each restaurant's neighbours: the other restaurants in its bounding box.

All functions expect restaurants with a unique `business_id` and finite numeric values. A restaurant
with a missing coordinate has no neighbours and is never counted as one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    desc,
    explode,
    lit,
    try_add,
    zeroifnull,
)

from dinecast.functions.cuisines import cuisine_names
from dinecast.functions.values import round_to
from dinecast.operators.joins import salted_join, join_lookup, semi_join
from dinecast.operators.ordering import with_row_number
from dinecast.operators.rows import union_all
from dinecast.spatial import grid
from dinecast.spatial.boxes import (
    fenwick_update_blocks,
    fenwick_prefix_blocks,
    compute_box_sums,
)
from dinecast.spatial.grid import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    NEIGHBOR_DISTANCE_DEGREES,
)
from dinecast.spatial.ratings import RatingSums
from dinecast.workspace import materialize


def box_neighbors(
    restaurants: DataFrame, reach: float = NEIGHBOR_DISTANCE_DEGREES
) -> DataFrame:
    """Return one row per restaurant-neighbour pair, with null neighbour columns for restaurants that have none.

    The output grows quadratically with density. For neighbour aggregates, use the other functions in
    this module, which avoid enumerating all pairs.
    """
    located = grid.filter_with_coordinates(restaurants).select(
        "business_id", *COORDINATE_COLUMNS, "stars"
    )
    probe_cells = grid.explode_overlapping_cells(
        grid.with_bounding_box(located, reach), reach
    ).drop(*COORDINATE_COLUMNS, "stars")
    candidates = grid.with_cell(located, reach).withColumnsRenamed(
        {"business_id": "neighbor_id", "stars": "neighbor_stars"}
    )
    pairs = salted_join(probe_cells, candidates, CELL_COLUMNS, ["neighbor_id"]).filter(
        grid.in_bounding_box(*COORDINATE_COLUMNS)
        & (col("business_id") != col("neighbor_id"))
    )
    isolated = _neighbor_rating_stats(restaurants, (), reach).filter(
        col("neighbors") == 0
    )
    return union_all(
        [
            pairs.select("business_id", "neighbor_id", "neighbor_stars"),
            isolated.select("business_id"),
        ]
    )


def competition_stats(
    restaurants: DataFrame,
    by: Sequence[str] = (),
    reach: float = NEIGHBOR_DISTANCE_DEGREES,
) -> DataFrame:
    """Compute each restaurant's neighbour count and mean neighbour rating (to 3 decimals) within its `by` group."""
    return _neighbor_rating_stats(restaurants, by, reach).select(
        *by,
        "business_id",
        col("neighbors").alias("nearby_restaurant_count"),
        round_to("mean_stars").alias("avg_nearby_stars"),
    )


def incremental_competition_stats(
    new_restaurants: DataFrame,
    restaurants: DataFrame,
    reach: float = NEIGHBOR_DISTANCE_DEGREES,
) -> DataFrame:
    """Compute `competition_stats` only for `new_restaurants` (a subset of `restaurants`) and those they may affect."""

    def get_nearby_cells(scale: float, is_affected: bool) -> DataFrame:
        probe_cells = grid.explode_overlapping_cells(
            grid.with_bounding_box(
                grid.filter_with_coordinates(new_restaurants), scale * reach
            ),
            reach,
        )
        return probe_cells.select(*CELL_COLUMNS, lit(is_affected).alias("is_affected"))

    # Cells overlapping a box extend up to `reach` beyond it, and their restaurants' neighbours another `reach`.
    cells = get_nearby_cells(1.1, True).union(get_nearby_cells(3.2, False))
    cells = materialize(
        cells.groupBy(*CELL_COLUMNS).agg(bool_or("is_affected").alias("is_affected"))
    )
    gridded = grid.with_cell(
        restaurants.select("business_id", *COORDINATE_COLUMNS, "stars"), reach
    )
    unlocated = grid.filter_missing_coordinates(new_restaurants).select(
        "business_id", lit(True).alias("is_affected")
    )
    candidates = materialize(
        union_all(
            [
                join_lookup(gridded, cells, CELL_COLUMNS, spread=["business_id"]),
                unlocated,
            ]
        )
    )
    return semi_join(
        competition_stats(candidates, reach=reach),
        candidates.filter("is_affected"),
        ["business_id"],
    )


def same_cuisine_competition(
    restaurants: DataFrame, reach: float = NEIGHBOR_DISTANCE_DEGREES
) -> DataFrame:
    """Compute the count, mean rating and higher-rated count of same-cuisine neighbours per restaurant and cuisine."""
    cuisine = explode(cuisine_names("categories")).alias("cuisine")
    cuisines_df = materialize(
        restaurants.select("business_id", *COORDINATE_COLUMNS, "stars", cuisine)
    )
    stats = _neighbor_rating_stats(cuisines_df, ["cuisine"], reach)
    return stats.join(
        _count_higher_rated_neighbors(cuisines_df, ["cuisine"], reach),
        ["business_id", "cuisine"],
        "left",
    ).select(
        "business_id",
        "cuisine",
        col("neighbors").alias("rival_count"),
        col("mean_stars").alias("avg_rival_stars"),
        col("better").alias("better_rivals"),
    )


def nearby_weekly_demand(
    restaurants: DataFrame,
    weekly_demand: DataFrame,
    reach: float = NEIGHBOR_DISTANCE_DEGREES,
) -> DataFrame:
    """Return each restaurant's weekly demand with its neighbours' totals for the same week and the previous week."""
    own_count = col("weekly_review_count")
    restaurant_weeks = materialize(
        weekly_demand.select(
            "business_id", "week_start", own_count, "last_week_review_count"
        ).join(restaurants.select("business_id", *COORDINATE_COLUMNS), "business_id")
    )
    next_week = date_add("week_start", 7).alias("week_start")
    count_dfs = [
        restaurant_weeks.select(
            *COORDINATE_COLUMNS, "week_start", own_count.alias("this_week")
        ),
        restaurant_weeks.select(
            *COORDINATE_COLUMNS, next_week, own_count.alias("last_week")
        ),
    ]
    measures = ["this_week", "last_week"]
    sums = _box_sums_including_self(
        restaurant_weeks,
        union_all(count_dfs).fillna(0, measures),
        measures,
        ["week_start"],
        reach,
    )
    nearby_count = _subtract_self("this_week", own_count)
    return sums.select(
        "business_id",
        "week_start",
        own_count,
        nearby_count.alias("nearby_review_count"),
        _subtract_self("last_week", zeroifnull("last_week_review_count")).alias(
            "nearby_last_week_count"
        ),
        (own_count / (own_count + nearby_count)).alias("local_share"),
    )


def estimate_neighbor_counts(
    restaurants: DataFrame, reach: float = NEIGHBOR_DISTANCE_DEGREES, steps: int = 5
) -> DataFrame:
    """Estimate neighbour counts on a raster grid, at a cost linear in the number of occupied cells.

    Each box is approximated by the cells up to `steps` away from the restaurant's cell. This shifts its
    edges by at most 1 / (2 * steps + 1) of `reach`, which is 9% by default. Counts are summed along rows
    and then along columns (a separable box filter), rather than replicated across the whole square.
    """

    def explode_nearby_indices(axis: str) -> Column:
        return explode(
            array(*[try_add(axis, lit(step)) for step in range(-steps, steps + 1)])
        )

    gridded = grid.with_cell(restaurants, reach / (steps + 0.5)).select(
        "business_id", *CELL_COLUMNS
    )
    cell_counts = gridded.dropna().groupBy(*CELL_COLUMNS).count()
    row_sums = (
        cell_counts.withColumn("cell_column", explode_nearby_indices("cell_column"))
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    probe_cells = cell_counts.select(
        col("cell_row").alias("own_row"),
        "cell_column",
        explode_nearby_indices("cell_row").alias("cell_row"),
    )
    neighbor_counts = (
        probe_cells.join(row_sums, list(CELL_COLUMNS))
        .groupBy(col("own_row").alias("cell_row"), "cell_column")
        .agg((F.sum("count") - 1).alias("others"))
    )
    estimated = join_lookup(
        gridded,
        materialize(neighbor_counts),
        CELL_COLUMNS,
        "left",
        spread=["business_id"],
    )
    return estimated.select(
        "business_id", zeroifnull("others").alias("estimated_nearby_count")
    )


def _neighbor_rating_stats(
    restaurants: DataFrame, by: Sequence[str], reach: float
) -> DataFrame:
    probes = restaurants.select(*by, "business_id", *COORDINATE_COLUMNS, "stars")
    ratings = RatingSums(probes)
    neighbor_count, mean_stars = ratings.others()
    return _box_sums_including_self(
        probes, probes.withColumns(ratings.measures), list(ratings.measures), by, reach
    ).select(
        *by,
        "business_id",
        neighbor_count.alias("neighbors"),
        mean_stars.alias("mean_stars"),
    )


def _count_higher_rated_neighbors(
    restaurants: DataFrame, by: Sequence[str], reach: float
) -> DataFrame:
    """Count the higher-rated neighbours of each rated restaurant.

    With ratings ranked in descending order, the higher ratings form a prefix covered by a few Fenwick
    blocks, so the count reduces to one box sum per block.
    """
    ratings = restaurants.select("stars").dropna().distinct()
    ranks = materialize(with_row_number(ratings, "star_rank", [desc("stars")]))
    size = max(ranks.count(), 1)
    ranked = join_lookup(restaurants, ranks, ["stars"], spread=["business_id"])
    places = ranked.select(
        *by,
        *COORDINATE_COLUMNS,
        fenwick_update_blocks("star_rank", size).alias("block"),
        lit(1).alias("better"),
    )
    prefixes = ranked.withColumn("above", col("star_rank") - 1)
    probes = prefixes.select(
        *by,
        "business_id",
        *COORDINATE_COLUMNS,
        fenwick_prefix_blocks("above", size).alias("block"),
    )
    terms = [
        compute_box_sums(probes, places, ["better"], [*by, "block"], reach),
        ranked.withColumn("better", lit(0)),
    ]
    return (
        union_all(terms)
        .groupBy(*by, "business_id")
        .agg(F.sum("better").alias("better"))
    )


def _box_sums_including_self(
    probes: DataFrame,
    places: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    reach: float,
) -> DataFrame:
    """Run `compute_box_sums` for probes that are also places, so none is dropped. Missing coordinates give null sums."""
    return union_all(
        [
            compute_box_sums(probes, places, measures, by, reach),
            grid.filter_missing_coordinates(probes),
        ]
    )


def _subtract_self(total_col: str, own_value: Column) -> Column:
    return zeroifnull(col(total_col) - own_value)
