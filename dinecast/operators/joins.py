"""Skew-resistant equi-joins that distribute a hot key across many tasks.

Adaptive query execution splits skewed partitions only for some plan shapes, only by size in bytes, and
never in a stateful stream. These joins don't depend on it. Their salts are hashes of row values, so a
retried task sends each row to the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from dinecast.session import shuffle_partitions
from dinecast.workspace import materialize

# Salted keys are hash-partitioned, so it takes several salts per task to balance the load.
_SALTS_PER_TASK = 4
_MEMBERS_PER_SALT = 256


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer puts the rows' size within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str] = ("src_pos",),
    typical: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise one pass over the fact keys detects hot keys.
    Their fact rows are salted by the `spread` columns, which should distinguish rows that share a key, and
    their lookup rows are replicated for each salt. `how` must be inner or any kind of left join.
    The size estimate ignores filters, so `materialize` a lookup that is a small subset of its table.

    A stream can't be scanned in advance, so pass a representative table as `typical` for hot key detection.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return facts_df.join(broadcast(lookup_df), on, how)
    # Equal numbers of different types hash differently, so cast both sides to the fact table's key types.
    key_hash = xxhash64(
        *[col(name).try_cast(facts_df.schema[name].dataType) for name in on]
    )
    num_salts = _lanes_by_key_hash(facts_df if typical is None else typical, key_hash)
    if num_salts is None:
        return facts_df.join(lookup_df, on, how)
    salted_df = (
        facts_df.withColumn("_key_hash", key_hash)
        .withColumn("_lane", _assign_salt(spread, num_salts))
        .drop("_key_hash")
    )
    replicated_df = (
        lookup_df.withColumn("_key_hash", key_hash)
        .withColumn("_lane", _explode_salts(num_salts))
        .drop("_key_hash")
    )
    return salted_df.join(replicated_df, [*on, "_lane"], how).drop("_lane")


def semi_join(rows: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in `other_df`. If `rows` has hot keys, use `join_lookup`."""
    return rows.join(other_df.select(*on).distinct(), list(on), "left_semi").select(
        *rows.columns
    )


def anti_join_overlapping(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `other_df`, for two large, mostly overlapping tables. Keys must not be null.

    A plain anti join would shuffle every full row. This anti-joins only the keys, then rescans `rows` to select
    the unmatched rows, which needs no shuffle if their keys are small enough to broadcast.
    """
    unmatched_keys_df = materialize(
        rows.select(*on).join(other_df.select(*on), list(on), "left_anti")
    )
    return rows.join(unmatched_keys_df, list(on), "left_semi").select(*rows.columns)


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter `stored` for a join with `batch`, keeping at least every matching row.

    A left or anti join can't broadcast its left side, so even a tiny batch would shuffle the whole stored
    table. This filters that table during its scan instead, if the batch's keys are small enough to broadcast.
    """
    keys_df = batch.select(*on)
    if fits_broadcast(stored) or not fits_broadcast(keys_df):
        return stored
    return stored.join(broadcast(keys_df), list(on), "left_semi")


def salted_join(
    probes_df: DataFrame,
    members_df: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
) -> DataFrame:
    """Run a salted many-to-many inner join, whose output may be much larger than its inputs.

    For each hot key, `members_df` is salted by the `spread` columns and `probes_df` is replicated for every
    salt. The partition count is fixed, since input size is a poor estimate of the work.
    """
    on = list(on)
    max_salts = _SALTS_PER_TASK * shuffle_partitions(members_df.sparkSession)
    required_salts = least(ceil(count("*") / _MEMBERS_PER_SALT), lit(max_salts)).cast(
        "int"
    )
    hot_keys_df = materialize(
        members_df.groupBy(*on)
        .agg(required_salts.alias("_lanes"))
        .filter(col("_lanes") > 1)
    )
    num_salts = coalesce("_lanes", lit(1))

    def apply_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = join_lookup(rows, hot_keys_df, on, "left", spread=rows.columns)
        with_salt_df = joined_df.withColumn("_lane", salt).drop("_lanes")
        return with_salt_df.repartition(
            shuffle_partitions(rows.sparkSession), *on, "_lane"
        )

    salted_df = apply_salt(members_df, _assign_salt(spread, num_salts))
    return (
        apply_salt(probes_df, _explode_salts(num_salts))
        .join(salted_df.hint("merge"), [*on, "_lane"])
        .drop("_lane")
    )


def _lanes_by_key_hash(rows: DataFrame, key_hash: Column) -> Column | None:
    """Return an expression that maps `_key_hash` to its salt count, or None if there are no hot keys.

    A key is hot if its rows exceed half an average partition, so there are fewer than two hot keys per task.
    Its salt count is proportional to its row count, rounded up to a power of two. In total, hot keys use
    fewer than eight salts per task.
    """
    counts_df = rows.groupBy(key_hash.alias("key")).count()
    load_ratio = (
        col("count")
        * shuffle_partitions(rows.sparkSession)
        / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys_df = counts_df.select("key", load_ratio.alias("shares")).filter(
        col("shares") > 0.5
    )
    salt_tiers = (
        hot_keys_df.groupBy(ceil(log2(col("shares") * _SALTS_PER_TASK)))
        .agg(collect_list("key"))
        .collect()
    )
    cases = [
        f"WHEN _key_hash IN ({', '.join(map(str, keys))}) THEN {2**power}"
        for power, keys in salt_tiers
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _assign_salt(spread: Sequence[str], num_salts: Column) -> Column:
    return pmod(xxhash64(*spread), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))
