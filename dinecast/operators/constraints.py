"""Not-null, primary key and foreign key constraints, evaluated as if rows were inserted one at a time.

Each check sets `reason` on the rows that fail it, unless an earlier check already rejected them. Checks
therefore chain in order of precedence, and a rejected row never causes a later row to be rejected.
`split_valid_and_rejected` then applies the results. Rows must have a unique `src_pos`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from dinecast.functions.values import any_null
from dinecast.operators.joins import fits_broadcast, join_lookup
from dinecast.workspace import materialize


class ValidationResult(NamedTuple):
    """The rows that passed every check, and the rejected rows with the `reason` for their first failure."""

    accepted: DataFrame
    rejected: DataFrame


def enforce_not_null(
    df: DataFrame, required_cols: Sequence[str], reason: str = "missing_key"
) -> DataFrame:
    """Reject rows with a null in any required column."""
    return _mark_rejected(df, any_null(required_cols), reason)


def enforce_foreign_key(
    df: DataFrame, parent_df: DataFrame, key: str, reason: str = "unknown_business"
) -> DataFrame:
    """Reject rows whose non-null key is missing from `parent_df`. Parent keys must be unique."""
    parent_keys_df = parent_df.select(key, lit(True).alias("_known"))
    joined_df = join_lookup(df, parent_keys_df, [key], "left")
    return _mark_rejected(joined_df, isnotnull(key) & isnull("_known"), reason).drop(
        "_known"
    )


def enforce_primary_key(
    df: DataFrame, keys: Sequence[str], reason: str = "duplicate_key"
) -> DataFrame:
    """Reject rows that duplicate the key of an accepted row with a lower `src_pos`.

    Only keys and positions are aggregated, and only duplicate keys are joined back.
    """
    grouped = df.filter(isnull(_get_rejection_reason(df))).groupBy(*keys)
    key_stats_df = grouped.agg(
        F.min("src_pos").alias("_first"), count("*").alias("rows")
    )
    duplicate_keys_df = materialize(key_stats_df.filter(col("rows") > 1).drop("rows"))
    joined_df = join_lookup(df, duplicate_keys_df, keys, "left")
    return _mark_rejected(joined_df, col("src_pos") > col("_first"), reason).drop(
        "_first"
    )


def split_valid_and_rejected(df: DataFrame, checked_df: DataFrame) -> ValidationResult:
    """Split the original rows into accepted and rejected using the reasons in `checked_df`.

    Only `src_pos` and `reason` are read from `checked_df`, so the checks run once, on the key columns alone,
    and large text columns stay out of their joins. Full rows are shuffled at most once.
    """
    rejections_df = materialize(
        checked_df.filter(isnotnull("reason")).select("src_pos", "reason")
    )
    joined_df = df.join(rejections_df, "src_pos", "left")
    joined_df = joined_df if fits_broadcast(rejections_df) else materialize(joined_df)
    return ValidationResult(
        joined_df.filter(isnull("reason")).drop("reason"),
        joined_df.filter(isnotnull("reason")),
    )


def _mark_rejected(df: DataFrame, is_invalid: Column, reason: str) -> DataFrame:
    return df.withColumn(
        "reason", coalesce(_get_rejection_reason(df), when(is_invalid, reason))
    )


def _get_rejection_reason(df: DataFrame) -> Column:
    return col("reason") if "reason" in df.columns else lit(None).cast("string")
