"""Distributed random-order ranking within groups of any size, without sorting a whole group in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from dinecast.llm.frames import unique_column_name
from dinecast.session import shuffle_partitions

_BUCKETS_PER_TASK = 16


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a seeded hash of all columns, so that only identical rows tie and task retries are deterministic."""
    hash_inputs = []
    for field in df.schema:
        value = col("`" + field.name.replace("`", "``") + "`")
        hash_inputs += [
            value.isNull(),
            value if isinstance(field.dataType, NumericType) else value.cast("string"),
        ]
    return xxhash64(lit(seed), *hash_inputs)


def hash_to_fraction(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


def with_rank(
    df: DataFrame,
    output_col: str,
    group_key: Column,
    sort_key: Column,
    *tiebreakers: Column
) -> DataFrame:
    """Add a struct with the row's zero-based `rank` in its group, by `sort_key` and `tiebreakers`, and the group `size`.

    `sort_key` should be uniformly distributed from 0 to 1. It is split into equal-width buckets, which are ranked
    independently and offset by the row count of the preceding buckets. Null keys form their own group.
    """
    bucket_col = unique_column_name(df, "_lane")
    n_buckets = _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn(
        bucket_col,
        struct(group_key.alias("group"), floor(sort_key * n_buckets).alias("number")),
    )
    group_window = Window.partitionBy(col(bucket_col)["group"])
    preceding_count = F.sum("count").over(
        group_window.orderBy(col(bucket_col)["number"])
    ) - col("count")
    offset_struct = struct(
        preceding_count.alias("rank"), F.sum("count").over(group_window).alias("size")
    )
    bucket_offsets = (
        bucketed.groupBy(bucket_col)
        .count()
        .select(bucket_col, offset_struct.alias(output_col))
    )
    rank = (
        col(output_col)["rank"]
        + row_number().over(
            Window.partitionBy(bucket_col).orderBy(sort_key, *tiebreakers)
        )
        - 1
    )
    return (
        bucketed.join(bucket_offsets, bucket_col)
        .withColumn(output_col, col(output_col).withField("rank", rank))
        .drop(bucket_col)
    )
