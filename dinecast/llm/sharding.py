"""Build training shards that preserve the corpus's source distribution, using proportional stratified interleaving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, xxhash64

from dinecast.llm.frames import unique_column_name
from dinecast.llm.ranking import hash_to_fraction, row_hash, with_rank


def assign_shards(
    df: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Rows in each stratum are shuffled using `seed` and given evenly spaced fractional ranks between 0 and 1.
    All rows are then sorted by fractional rank and split into shards whose sizes differ by at most one. Every
    shard, and every long range of slots within it, therefore preserves the stratum proportions up to rounding.

    Null is treated as its own stratum. IDs and texts only affect the shuffle hash, like any other column.
    Duplicate rows each get a slot, and some shards are empty if there are fewer rows than shards.
    Existing `shard` and `slot` columns are overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    hash_col, within_col, overall_col = (
        unique_column_name(df, name) for name in ("_draw", "_within", "_overall")
    )
    hashed_df = df.withColumn(hash_col, row_hash(df, seed))
    shuffled_df = with_rank(
        hashed_df,
        within_col,
        col(stratum_col),
        hash_to_fraction(col(hash_col)),
        col(hash_col),
    )
    # Without a per-stratum offset, all single-row strata would land in the middle shard.
    stratum_offset = hash_to_fraction(xxhash64(lit(seed), stratum_col))
    fractional_rank = (col(within_col)["rank"] + stratum_offset) / col(within_col)[
        "size"
    ]
    interleaved_df = with_rank(
        shuffled_df,
        overall_col,
        lit(0),
        fractional_rank,
        col(stratum_col),
        col(within_col)["rank"],
    )

    position = col(overall_col)["rank"]
    total_rows = col(overall_col)["size"]
    shard = _integer_divide(position * num_shards, total_rows)
    shard_start = _integer_divide(shard * total_rows + num_shards - 1, lit(num_shards))
    sharded_df = interleaved_df.withColumns(
        {"shard": shard.cast("int"), "slot": position - shard_start}
    )
    return sharded_df.drop(hash_col, within_col, overall_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, with one `shard=N` partition per shard.

    Reading a shard's files in name order yields its rows in slot order. Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
