"""Running totals, row numbers and top-N queries that never sort a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from dinecast.functions.values import ColumnOrName
from dinecast.operators.joins import fits_broadcast
from dinecast.workspace import materialize


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace each of `value_cols` with its cumulative sum within the `by` group, including the current row.

    The `by` and `value_cols` columns must not contain nulls. A plain window is used only if the input is
    small enough to broadcast.
    """
    if fits_broadcast(df):
        return df.withColumns(
            {
                name: F.sum(name).over(_cumulative_window(by, order_by))
                for name in value_cols
            }
        )
    return with_range_partitioned_running_totals(df, value_cols, order_by, by)


def with_range_partitioned_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `with_running_totals` for groups of any size.

    The rows are range-partitioned. A row's total is its running sum within its partition, plus the
    group's sums from preceding partitions. Rows that tie on `order_by` share a partition, so
    `order_by` should be close to unique.
    """
    # Range boundaries come from sampling, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_window = _cumulative_window([*by, "_slice"], order_by)
    subtotals_df = partitioned_df.groupBy(*by, "_slice").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = struct(
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in value_cols
        ]
    )
    return (
        partitioned_df.join(
            subtotals_df.select(*by, "_slice", offsets.alias("_carry")), [*by, "_slice"]
        )
        .withColumns(
            {
                name: F.sum(name).over(local_window) + col("_carry")[name]
                for name in value_cols
            }
        )
        .select(*df.columns)
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each `by` group, for groups of any size."""
    return with_running_totals(
        df.withColumn(output_col, lit(1)), [output_col], order_by, by
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top `count` rows, with a 1-based `position` as the first column. Each task emits only its local top rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(position.alias("position"), "*")


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by `keys` in ascending order, nulls last."""
    return df.orderBy(*map(asc_nulls_last, keys))


def preview(df: DataFrame, keys: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first `count` rows in key order."""
    return sort_rows(df, keys).limit(count)


def mark_lowest(candidates_df: DataFrame, output_col: str, rank: Column) -> DataFrame:
    """Add a boolean column that flags the lowest `rank`. Intended for small inputs, such as one row per model."""
    collected_df = candidates_df.agg(
        collect_list(struct("*")).alias("rows"), F.min(rank).alias("_lowest")
    )
    return (
        collected_df.select(inline("rows"), "_lowest")
        .withColumn(output_col, rank == col("_lowest"))
        .drop("_lowest")
    )


def _cumulative_window(
    by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
