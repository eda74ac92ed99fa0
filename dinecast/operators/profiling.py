"""Data profiling counts and summary statistics. Each runs in one pass and returns a small DataFrame."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_samp,
    get,
    greatest,
    inline,
    isnan,
    isnull,
    lit,
    map_from_arrays,
    percentile,
    posexplode,
    signum,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from dinecast.functions.metrics import sample_std
from dinecast.operators.rows import create_labels_df, union_all


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(dfs)
    return unioned.agg(*map(F.max, unioned.columns)).toDF(*unioned.columns)


def conditional_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return a single row with the number of rows matching each named condition."""
    return df.agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with the row count of each named table."""
    return combine_single_rows(
        df.agg(count("*").alias(name)) for name, df in tables.items()
    )


def unpivot_stage_counts(counts: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Unpivot a single row of counts into one row per stage, numbered in the given order."""
    exploded = counts.select(
        posexplode(map_from_arrays(lit(list(stages)), array(*stages)))
    )
    return exploded.selectExpr(
        "pos + 1 AS position", "key AS stage", "value AS row_count"
    )


def duplicate_key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exact counts of rows, distinct keys and rows that deduplicating by key would remove."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("copies"))
    totals = key_counts.agg(
        zeroifnull(F.sum("copies")).alias("row_count"),
        count("*").alias("distinct_keys"),
    )
    return totals.withColumn(
        "duplicates_removed", col("row_count") - col("distinct_keys")
    )


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key, excluding null keys."""
    return (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )


def date_range_aggs(date_col: str) -> list[Column]:
    """Return aggregate expressions for the earliest (`start_date`) and latest (`end_date`) dates."""
    return [F.min(date_col).alias("start_date"), F.max(date_col).alias("end_date")]


def count_by_year(
    df: DataFrame, date_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the row count and date range for each calendar year."""
    return df.groupBy(year(date_col).alias("year")).agg(
        count("*").alias(count_col), *date_range_aggs(date_col)
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's null, NaN and empty string counts, and their combined share of all rows."""
    always_false = lit(False)
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(isnull(name)).alias("null_rows"),
            count_if(isnan(name) if dtype == "double" else always_false).alias(
                "nan_rows"
            ),
            count_if(col(name) == "" if dtype == "string" else always_false).alias(
                "empty_rows"
            ),
        )
        for name, dtype in df.dtypes
    ]
    missing_count = col("null_rows") + col("nan_rows") + col("empty_rows")
    column_stats = df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
    return column_stats.withColumn(
        "missing_share", try_divide(missing_count, "total_rows")
    )


def describe_counts(
    df: DataFrame, column: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of a column of counts.

    Quartiles are exact and interpolated, so they need one entry in memory per distinct value. This
    stays small because counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    summary = df.agg(
        count(column).alias(count_col),
        avg(column).alias("mean"),
        sample_std(column).alias("std"),
        F.min(column).alias("minimum"),
        percentile(column, [0.25, 0.5, 0.75]).alias("quartiles"),
        F.max(column).alias("maximum"),
    )
    quartiles = [
        get("quartiles", index).alias(label)
        for index, label in enumerate(("p25", "p50", "p75"))
    ]
    return summary.select(count_col, "mean", "std", "minimum", *quartiles, "maximum")


def compute_target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's mean, sample standard deviation and Pearson correlation with the target.

    Undefined statistics are null.
    """
    unpivoted = df.unpivot(target, list(features), "feature", "value")
    feature_std = sample_std("value")
    corr = try_divide(covar_samp("value", target), feature_std * sample_std(target))
    stats = unpivoted.groupBy("feature").agg(
        avg("value").alias("mean"),
        feature_std.alias("std"),
        when(F.abs(corr) > 1, signum(corr)).otherwise(corr).alias("correlation"),
    )
    return create_labels_df(df.sparkSession, "feature", features).join(
        stats, "feature", "left"
    )


def compute_feature_drift(
    train: DataFrame, test: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's train and test means, and their difference in training standard deviations.

    `leaves_range` flags features with test values outside the training range, where tree models cannot
    extrapolate. The result is empty if either input is empty.
    """

    def summarize_features(df: DataFrame, split_name: str) -> DataFrame:
        agg_funcs = {"mean": avg, "std": sample_std, "low": F.min, "high": F.max}
        summary = struct(
            *[agg_func("value").alias(label) for label, agg_func in agg_funcs.items()]
        )
        return (
            df.unpivot([], list(features), "feature", "value")
            .groupBy("feature")
            .agg(summary.alias(split_name))
        )

    stats = summarize_features(train, "train").join(
        summarize_features(test, "test"), "feature"
    )
    range_excess = greatest(
        col("train.low") - col("test.low"), col("test.high") - col("train.high")
    )
    return stats.select(
        "feature",
        col("train.mean").alias("train_mean"),
        col("test.mean").alias("test_mean"),
        try_divide(col("test.mean") - col("train.mean"), "train.std").alias("shift"),
        (F.round(range_excess, 9) > 0).alias("leaves_range"),
    )
