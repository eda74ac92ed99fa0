"""Change detection between incoming rows and a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from dinecast.operators.joins import anti_join_overlapping, prefilter_by_batch_keys
from dinecast.workspace import materialize


def get_new_rows(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `stored`."""
    return rows.join(
        prefilter_by_batch_keys(stored.select(*keys), rows, keys),
        list(keys),
        "left_anti",
    )


def label_changes(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `change` ('inserted', 'updated' or 'unchanged') from a null-safe comparison with the stored row.

    If only some columns can differ, pass them as `compare_cols`; `stored` then needs only those and the keys.
    """
    new_values = struct(
        *[name for name in compare_cols or rows.columns if name not in keys]
    )
    old_values = col("_before")
    change_type = (
        when(old_values.isNull(), "inserted")
        .when(old_values == new_values, "unchanged")
        .otherwise("updated")
    )
    stored = prefilter_by_batch_keys(stored, rows, keys)
    joined_df = rows.join(
        stored.select(*keys, new_values.alias("_before")), list(keys), "left"
    )
    return joined_df.select(*rows.columns, change_type.alias("change"))


def get_changed_rows(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the inserted and updated rows, labelled by `change`."""
    return label_changes(rows, stored, keys, compare_cols).filter(
        col("change") != "unchanged"
    )


def all_changes(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff a full snapshot like `get_changed_rows`, also returning stored rows missing from it as 'deleted'.

    Keys must not be null. For the comparison, stored rows are shuffled only as keys and 64-bit fingerprints,
    collected into lists by the first key column. Each value of that column should have a bounded number of rows,
    such as one per day for a business. Incoming rows already partitioned by it are not shuffled.
    """
    group_col = keys[0]
    row_key = struct(*(keys[1:] or keys))
    # xxhash64 skips nulls, so include each column's null indicator in the hash.
    fingerprint = xxhash64(*rows.columns, *map(isnull, rows.columns))
    hashes_df = stored.select(
        group_col, row_key.alias("_key"), fingerprint.alias("_fingerprint")
    )
    lookup_df = hashes_df.groupBy(group_col).agg(
        *[collect_list(name).alias(f"{name}s") for name in ("_key", "_fingerprint")]
    )
    change = (
        when(array_contains("_fingerprints", fingerprint), "unchanged")
        .when(array_contains("_keys", row_key), "updated")
        .otherwise("inserted")
    )
    diff_df = materialize(
        rows.join(lookup_df.hint("merge"), group_col, "left").select(
            *rows.columns, change.alias("change")
        )
    )
    deleted_df = anti_join_overlapping(stored, diff_df, keys).select(
        *rows.columns, lit("deleted").alias("change")
    )
    return diff_df.filter(col("change") != "unchanged").union(deleted_df)
