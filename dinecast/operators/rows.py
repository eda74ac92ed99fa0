"""Row filtering, cleaning and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, struct
from pyspark.sql.types import StructType

from dinecast.functions.values import null_if_not_finite, null_if_empty


def filter_category(businesses: DataFrame, category: str) -> DataFrame:
    """Keep businesses whose `categories` contain the given substring (case-sensitive)."""
    return businesses.filter(col("categories").contains(category))


def filter_location(rows: DataFrame, city: str, state: str) -> DataFrame:
    """Keep rows that match the city and state exactly, without trimming or case folding."""
    return rows.filter((col("city") == city) & (col("state") == state))


def filter_year_range(
    rows: DataFrame, column: str, first_year: int, last_year: int
) -> DataFrame:
    """Keep rows within an inclusive range of calendar years.

    The column must hold dates or strings that start with an ISO date. It is compared without casting,
    so predicate pushdown can skip Parquet row groups from other years.
    """
    value = col(column)
    is_string = dict(rows.dtypes)[column] == "string"
    within_upper_bound = (
        value < f"{last_year:04d}-13"
        if is_string
        else value <= f"{last_year:04d}-12-31"
    )
    return rows.filter((value >= f"{first_year:04d}-01-01") & within_upper_bound)


def drop_null_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any column.

    Avoids `dropna` because, on a wide table, each subsequent column rename would double the planning time.
    """
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in rows.columns))


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return rows.withColumns(
        {
            name: null_if_not_finite(name)
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )


def nullify_empty_strings(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return rows.withColumns(
        {name: null_if_empty(name) for name, dtype in rows.dtypes if dtype == "string"}
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `passthrough_cols`, then the schema's columns in order, cast to its types. Failed casts yield null."""
    mismatched_fields = [
        field for field in schema if rows.schema[field.name].dataType != field.dataType
    ]
    casts = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in mismatched_fields
    }
    return rows.select(
        *passthrough_cols, *[casts.get(name, name) for name in schema.names]
    )


def dedupe_keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str = "src_pos",
    together: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_col`, which must be unique within a key.

    Using an aggregate drops duplicates before the shuffle and allows column pruning.
    Columns in `together` are packed into one struct, which is cheaper but prevents pruning them individually.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    packed = rows.withColumn(
        "_bundle", struct(*[name for name in value_cols if name in together])
    )
    agg_cols = ["_bundle", *[name for name in value_cols if name not in together]]
    deduped = packed.groupBy(*keys).agg(
        *[expr(f"min_by(`{name}`, `{order_col}`) AS `{name}`") for name in agg_cols]
    )
    return deduped.select("*", "_bundle.*").select(*rows.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_labels_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per value, so reports can include labels that have no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
