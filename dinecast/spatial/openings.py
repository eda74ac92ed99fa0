"""Measure the impact of a restaurant opening on demand at established neighbouring restaurants.

Each restaurant is stored as one row with an array of daily review counts. In non-crowded grid cells, each opening is
joined to the restaurants in the cells that overlap its bounding box. City totals and crowded cells avoid this pairwise
join. A restaurant's contribution to an opening's metrics changes on only a few days, so it is encoded as deltas, and
the metrics are the prefix sum of all deltas up to the opening day. For a city, this is a running total. For a bounding
box, the prefix decomposes into a few Fenwick tree blocks, requiring one box sum per block regardless of density.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from dinecast.operators.joins import join_lookup, semi_join
from dinecast.operators.rows import union_all
from dinecast.schemas import CITY_KEY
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
from dinecast.workspace import materialize

# Above this many opening-restaurant pairs per cell, Fenwick blocks beat a pairwise join despite their extra rows.
CROWDED_CELL_PAIRS = 10_000_000

_METRIC_COLUMNS = ("established", "before", "after")


def opening_impact(
    restaurants: DataFrame, demand: DataFrame, days: int = 91
) -> DataFrame:
    """Count reviews of established restaurants before and after each opening, nearby and elsewhere in its city.

    Both periods last `days` days, and the after period starts on the opening date, which is the date of a restaurant's
    first review. A restaurant is established if it opened prior to the before period. `lift` is the after/before ratio
    nearby divided by the same ratio elsewhere. Openings are excluded if they have no established neighbour or if their
    periods extend beyond the date range of `demand`.
    """
    demand = materialize(demand)
    first_day, last_day = demand.agg(
        *[zeroifnull(agg_fn(unix_date("date"))) for agg_fn in (F.min, F.max)]
    ).first()
    total_days = last_day - first_day + 1
    indexed_demand = demand.withColumn("day", unix_date("date") - first_day + 1)
    review_histories = indexed_demand.groupBy("business_id").agg(
        F.min("date").alias("opening_date"),
        F.min("day").alias("opened"),
        collect_list(struct("day", "daily_review_count")).alias("history"),
    )
    places = materialize(
        review_histories.join(
            restaurants.select("business_id", *CITY_KEY, *COORDINATE_COLUMNS),
            "business_id",
        )
    )
    openings = places.select(
        "business_id",
        "opening_date",
        *CITY_KEY,
        *COORDINATE_COLUMNS,
        col("opened").alias("at"),
    )
    openings = openings.filter(col("at").between(days + 1, total_days - days + 1))

    terms = [
        _city_terms(openings, places, days),
        *_neighbor_terms(openings, places, days, total_days),
    ]
    metric_columns = [
        "neighbor_count",
        "nearby_before",
        "nearby_after",
        "elsewhere_before",
        "elsewhere_after",
    ]
    totals = (
        union_all(terms)
        .groupBy("business_id", "opening_date")
        .agg(*_sum_aggs(metric_columns))
    )
    lift = try_divide(
        *[
            try_divide(f"{scope}_after", f"{scope}_before")
            for scope in ("nearby", "elsewhere")
        ]
    )
    return totals.filter(col("neighbor_count") > 0).withColumn("lift", lift)


def _city_terms(openings: DataFrame, places: DataFrame, days: int) -> DataFrame:
    """Return citywide review counts per opening, including neighbours. Each window partition has one row per day."""
    city_day_key = [*CITY_KEY, "at"]
    deltas = places.select(*CITY_KEY, "opened", inline("history")).select(
        *CITY_KEY, _explode_deltas(days)
    )
    daily_deltas = (
        union_all([deltas, openings.select(*city_day_key)])
        .groupBy(*city_day_key)
        .agg(*_sum_aggs(("before", "after")))
    )
    cumulative_window = Window.partitionBy(*CITY_KEY).orderBy("at")
    totals = materialize(
        daily_deltas.withColumns(
            {
                period: F.sum(period).over(cumulative_window)
                for period in ("before", "after")
            }
        )
    )
    return _to_signed_terms(
        join_lookup(openings, totals, city_day_key, spread=["business_id"]),
        "elsewhere",
        1,
    )


def _neighbor_terms(
    openings: DataFrame, places: DataFrame, days: int, total_days: int
) -> list[DataFrame]:
    """Return terms that sum to each opening's nearby metrics and subtract its neighbours from the city totals."""
    opening_cells = grid.explode_overlapping_cells(
        grid.with_bounding_box(
            grid.filter_with_coordinates(openings), NEIGHBOR_DISTANCE_DEGREES
        ),
        NEIGHBOR_DISTANCE_DEGREES,
    )
    places = grid.with_cell(
        grid.filter_with_coordinates(places), NEIGHBOR_DISTANCE_DEGREES
    )
    cell_members = union_all(
        [
            opening_cells.select(*CELL_COLUMNS, "at"),
            places.select(*CELL_COLUMNS, "opened"),
        ]
    )
    pair_counts = cell_members.groupBy(*CELL_COLUMNS).agg(
        (count("at") * count("opened")).alias("pairs")
    )
    crowded_cells = materialize(
        pair_counts.filter(col("pairs") > CROWDED_CELL_PAIRS).select(*CELL_COLUMNS)
    )
    if crowded_cells.isEmpty():
        return [_pairwise_terms(opening_cells, places, days)]

    def join_crowded_cells(how: str) -> list[DataFrame]:
        return [
            join_lookup(df, crowded_cells, CELL_COLUMNS, how, spread=["business_id"])
            for df in (opening_cells, places)
        ]

    crowded_opening_cells, crowded_places = join_crowded_cells("left_semi")
    crowded_openings = materialize(
        semi_join(openings, crowded_opening_cells, ["business_id"])
    )
    return [
        _pairwise_terms(*join_crowded_cells("left_anti"), days),
        *_block_terms(crowded_openings, crowded_places, days, total_days),
    ]


def _pairwise_terms(
    opening_cells: DataFrame, places: DataFrame, days: int
) -> DataFrame:
    """Compute neighbour terms by joining openings to restaurants on grid cell.

    Pairs and their daily rows are aggregated within the join task, so they are never shuffled.
    """
    opening_day = col("at")
    day = col("day")
    review_count = col("daily_review_count")
    candidates = places.select(
        *CELL_COLUMNS,
        "opened",
        "history",
        *[col(name).alias(f"_{name}") for name in (*CITY_KEY, *COORDINATE_COLUMNS)],
    )
    pairs = opening_cells.join(candidates.hint("merge"), list(CELL_COLUMNS))
    neighbors = pairs.filter(
        grid.in_bounding_box("_latitude", "_longitude")
        & (col("opened") < opening_day - days)
    )
    in_city = ((col("city") == col("_city")) & (col("state") == col("_state"))).alias(
        "in_city"
    )
    reviews = neighbors.select(
        "business_id", "opening_date", "at", "opened", in_city, inline("history")
    )
    is_first_review_day = day == col("opened")
    period_filters = {
        "before": day.between(opening_day - days, opening_day - 1),
        "after": day.between(opening_day, opening_day + days - 1),
    }
    aggs = [count_if(is_first_review_day).alias("neighbor_count")]
    for period, in_period in period_filters.items():
        aggs.append(F.sum(when(in_period, review_count)).alias(f"nearby_{period}"))
        aggs.append(
            F.sum(when(in_period & col("in_city"), -review_count)).alias(
                f"elsewhere_{period}"
            )
        )
    relevant_reviews = reviews.filter(
        is_first_review_day | period_filters["before"] | period_filters["after"]
    )
    return relevant_reviews.groupBy("business_id", "opening_date").agg(*aggs)


def _block_terms(
    openings: DataFrame, crowded_places: DataFrame, days: int, total_days: int
) -> list[DataFrame]:
    deltas = (
        crowded_places.select("*", inline("history"))
        .select(*CITY_KEY, *COORDINATE_COLUMNS, _explode_deltas(days))
        .filter(col("at") <= total_days)
    )
    deltas_by_block = deltas.withColumn(
        "block", fenwick_update_blocks("at", total_days)
    ).groupBy(*CITY_KEY, *COORDINATE_COLUMNS, "block")
    places = materialize(deltas_by_block.agg(*_sum_aggs(_METRIC_COLUMNS)))
    probes = openings.withColumn("block", fenwick_prefix_blocks("at", total_days)).drop(
        "at"
    )
    inputs_with_city = [df.dropna(subset=list(CITY_KEY)) for df in (probes, places)]
    return [
        _to_signed_terms(
            compute_box_sums(probes, places, _METRIC_COLUMNS, ["block"]),
            "nearby",
            1,
            col("established").alias("neighbor_count"),
        ),
        _to_signed_terms(
            compute_box_sums(*inputs_with_city, _METRIC_COLUMNS, [*CITY_KEY, "block"]),
            "elsewhere",
            -1,
        ),
    ]


def _explode_deltas(days: int) -> Column:
    """Return a generator expression that expands a daily review count into metric deltas effective from day `at`."""
    day = col("day")
    review_count = col("daily_review_count")
    established_day = col("opened") + days + 1

    def build_delta(effective_day: Column, **changes: Column) -> Column:
        metrics = [
            changes.get(name, lit(0)).cast("long").alias(name)
            for name in _METRIC_COLUMNS
        ]
        return struct(greatest(effective_day, established_day).alias("at"), *metrics)

    return inline(
        array(
            build_delta(
                day - days + 1, after=review_count, established=day == col("opened")
            ),
            build_delta(day + 1, after=-review_count, before=review_count),
            build_delta(day + days + 1, before=-review_count),
        )
    )


def _to_signed_terms(
    sums: DataFrame, scope: str, sign: int, *extra_columns: Column
) -> DataFrame:
    period_columns = [
        (sign * col(period)).alias(f"{scope}_{period}")
        for period in ("before", "after")
    ]
    return sums.select("business_id", "opening_date", *period_columns, *extra_columns)


def _sum_aggs(columns: Sequence[str]) -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in columns]
