"""Exact range sums over the places in many bounding boxes, without enumerating pairs in dense areas.

In sparse cells, each box is joined directly to the places in the cells it overlaps. A cell is crowded if
it contains many places or overlaps many boxes. Its places are instead aggregated with sort-based prefix
sums, as in a Fenwick tree (Fenwick, 1994), which takes O(n log n) rows regardless of skew. This bounds
the number of comparisons per cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from dinecast.operators.joins import join_lookup
from dinecast.operators.ordering import with_range_partitioned_running_totals
from dinecast.operators.rows import union_all
from dinecast.spatial import grid
from dinecast.spatial.grid import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    NEIGHBOR_DISTANCE_DEGREES,
)
from dinecast.workspace import materialize

# Above this many places per cell, sorting is cheaper than pairwise comparison.
CROWDED_CELL_PLACES = 300

# A cell overlaps the boxes centred in it and in its eight adjacent cells.
_CELLS_PER_BOX = 9


def compute_box_sums(
    probes: DataFrame,
    places: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    reach: float = NEIGHBOR_DISTANCE_DEGREES,
    cell_width: float | None = None,
) -> DataFrame:
    """For each probe, sum each measure over the places in its bounding box that share its `by` values.

    Probes must be distinct rows, and dense only where places are dense. A probe that is also a place is
    included in its own sums, and a probe with an empty box may be omitted. Measure and `by` columns must
    not contain nulls. `cell_width` affects only performance and defaults to `reach`.
    """
    width = cell_width or reach
    cell_keys = [*by, *CELL_COLUMNS]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    probe_cells = grid.explode_overlapping_cells(
        grid.with_bounding_box(grid.filter_with_coordinates(probes), reach), width
    )
    places = grid.with_cell(grid.filter_with_coordinates(places), width).select(
        *cell_keys, *COORDINATE_COLUMNS, *measures
    )

    def join_and_sum(points: DataFrame, probe_cells: DataFrame) -> DataFrame:
        candidates = probe_cells.join(
            points.withColumnsRenamed(
                {axis: f"_{axis}" for axis in COORDINATE_COLUMNS}
            ),
            cell_keys,
        )
        return (
            candidates.filter(grid.in_bounding_box("_latitude", "_longitude"))
            .groupBy(*probes.columns)
            .agg(*sum_exprs)
        )

    def find_dense_cells(threshold: int, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*cell_keys)
            .count()
            .filter(col("count") > threshold)
            .select(*cell_keys)
        )

    dense_cells = find_dense_cells(CROWDED_CELL_PLACES, places)
    if dense_cells.isEmpty():
        return join_and_sum(places, probe_cells)
    crowded = materialize(
        dense_cells.union(
            find_dense_cells(_CELLS_PER_BOX * CROWDED_CELL_PLACES, probe_cells)
        ).distinct()
    )

    def split_by_density(df: DataFrame) -> list[DataFrame]:
        flagged = join_lookup(
            df,
            crowded.withColumn("_crowded", lit(True)),
            cell_keys,
            "left",
            spread=df.columns,
        )
        return [
            flagged.filter(predicate("_crowded")).drop("_crowded")
            for predicate in (isnotnull, isnull)
        ]

    points = materialize(
        places.groupBy(*cell_keys, *COORDINATE_COLUMNS).agg(*sum_exprs)
    )
    dense_points, sparse_points = split_by_density(points)
    dense_probe_cells, sparse_probe_cells = split_by_density(probe_cells)
    dense_probes = materialize(dense_probe_cells.select(*probes.columns).distinct())
    terms = [
        join_and_sum(sparse_points, sparse_probe_cells),
        _prefix_sum_terms(dense_probes, dense_points, measures, by, reach),
    ]
    return union_all(terms).groupBy(*probes.columns).agg(*sum_exprs)


def fenwick_update_blocks(rank_col: str, size: int) -> Column:
    """Return a generator column of the Fenwick tree blocks that contain a rank between 1 and `size`.

    Block n covers the range of ranks that ends at n and whose length is the value of n's lowest set bit.
    """
    index = col(rank_col).cast("long") - 1
    return _explode_non_null(
        [
            when(getbit(index, lit(bit)) == 0, _clear_low_bits(index, bit) + 2**bit)
            for bit in range(size.bit_length())
        ]
    )


def fenwick_prefix_blocks(rank_col: str, size: int) -> Column:
    """Return a generator column of the disjoint Fenwick tree blocks that cover ranks 1 to `rank_col`."""
    rank = col(rank_col).cast("long")
    return _explode_non_null(
        [
            when(getbit(rank, lit(bit)) == 1, _clear_low_bits(rank, bit))
            for bit in range(size.bit_length())
        ]
    )


def _prefix_sum_terms(
    probes: DataFrame,
    points: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    reach: float,
) -> DataFrame:
    """Return signed terms that add up to each probe's box sums. Points must have distinct coordinates.

    By inclusion-exclusion, a box sum is the 2D prefix sum at its north-east corner, minus those at the two
    adjacent corners, plus that at the opposite corner. With points ranked west to east, those west of a
    corner span a few Fenwick blocks. A south-to-north running total in each block sums those south of it.
    """
    boxes = grid.with_bounding_box(probes, reach).withColumn(
        "probe", struct(*probes.columns)
    )
    longitude_events = [
        points.select(
            *by, "latitude", *measures, lit(1).alias("rank"), *_point_event("longitude")
        ),
        boxes.select(
            *by,
            "probe",
            "south",
            "north",
            lit(0).alias("rank"),
            _edge_events("west", "east"),
        ),
    ]
    ranked = with_range_partitioned_running_totals(
        union_all(longitude_events), ["rank"], ["at", "side", "latitude", "probe"], by
    )

    size = max(points.count(), 1)
    updates = ranked.filter(col("side") == 0).withColumn(
        "_block", fenwick_update_blocks("rank", size)
    )
    queries = ranked.filter(col("side") != 0).withColumn(
        "_block", fenwick_prefix_blocks("rank", size)
    )
    block_keys = [*by, "_block"]
    latitude_events = [
        updates.select(*block_keys, "rank", *measures, *_point_event("latitude")),
        queries.select(
            *block_keys,
            "probe",
            col("side").alias("sign"),
            _edge_events("south", "north"),
        ),
    ]
    events = union_all(latitude_events).fillna(0, list(measures))
    totals = with_range_partitioned_running_totals(
        events, measures, ["at", "side", "rank", "probe"], block_keys
    )
    corners = totals.filter(col("side") != 0)
    sign = col("sign") * col("side")
    return corners.select(
        "probe.*", *[(sign * col(name)).alias(name) for name in measures]
    )


def _point_event(coordinate: str) -> list[Column]:
    return [col(coordinate).alias("at"), lit(0).alias("side")]


def _edge_events(low: str, high: str) -> Column:
    """Generate two sweep-line events whose `side` sorts them so that points exactly on an edge are included."""
    edges = [
        struct(col(edge_col).alias("at"), lit(side).alias("side"))
        for edge_col, side in ((low, -1), (high, 1))
    ]
    return inline(array(*edges))


def _clear_low_bits(number: Column, bits: int) -> Column:
    return shiftleft(shiftright(number, bits), bits)


def _explode_non_null(values: Sequence[Column]) -> Column:
    return explode(array_compact(array(*values)))
