"""Approximate aggregations using mergeable, bounded-size sketches. Only sketches are shuffled, not input rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    zeroifnull,
)

from dinecast.functions.values import null_if_empty
from dinecast.operators.rows import union_all

# 2^16 HyperLogLog buckets give a standard error of 0.4% in at most 64 KiB.
_LOG2_NUM_BUCKETS = 16


def build_distinct_sketches(
    df: DataFrame, period_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Compute `row_count` and a HyperLogLog sketch of each column's non-empty values per period.

    `columns` maps output column names to source column names.
    """
    sketches = [
        hll_sketch_agg(null_if_empty(source), _LOG2_NUM_BUCKETS).alias(name)
        for name, source in columns.items()
    ]
    return df.groupBy(period_col).agg(count("*").alias("row_count"), *sketches)


def estimate_distinct_counts(
    sketches: DataFrame, period_col: str, total_label: str = "all"
) -> DataFrame:
    """Estimate distinct counts per period and overall from the stored output of `build_distinct_sketches`."""
    sketch_cols = [name for name, dtype in sketches.dtypes if dtype == "binary"]
    merged = sketches.agg(
        lit(total_label).alias(period_col),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in sketch_cols],
    )
    return union_all([sketches, merged]).withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_cols}
    )


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    column: str,
    percentiles: Sequence[int],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles per group, with each value's rank off by at most `rank_error` times `row_count`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(column, quantiles, math.ceil(1 / rank_error)).alias(
        column
    )
    summaries = df.groupBy(group_col).agg(count("*").alias("row_count"), estimates)
    with_percentiles = summaries.withColumn("percentile", lit(list(percentiles)))
    return with_percentiles.select(
        group_col, "row_count", inline(arrays_zip("percentile", column))
    )


def find_frequent_values(
    df: DataFrame, group_col: str, column: str, share: float
) -> DataFrame:
    """Find heavy hitters per group: every value in at least `share` of its rows, and none below half that share.

    The sketch (Misra and Gries, 1982) has an error of at most 3.5 / capacity of the row count, in any row order.
    The capacity keeps that error below a quarter of `share`, and the cutoff is three quarters of `share`.
    """
    capacity = math.ceil(16 / share)
    num_candidates = math.ceil(2 / share)
    top_k = expr(f"approx_top_k(`{column}`, {num_candidates}, {capacity})")
    summaries = df.groupBy(group_col).agg(
        count("*").alias("group_rows"), top_k.alias("top")
    )
    estimates = summaries.select(
        group_col, inline("top").alias(column, "estimated_rows"), "group_rows"
    )
    return estimates.filter(col("estimated_rows") >= 0.75 * share * col("group_rows"))
