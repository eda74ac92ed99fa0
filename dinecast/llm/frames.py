"""Helpers for adding result columns to document DataFrames with arbitrary extra columns and duplicate or null ids."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from dinecast.session import default_settings
from dinecast.workspace import materialize, new_scratch_path, scratch_scope

DOCUMENT_KEY_TYPE = "struct<lacks_id: boolean, id: long, digest: long>"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Build a composite key that distinguishes documents with the same id. Sorts by id (nulls last), then text hash."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(coalesce("text", lit(""))).alias("digest"),
    ).cast(DOCUMENT_KEY_TYPE)


def doc_id_from_key(key: Column) -> Column:
    """Extract the nullable `doc_id` from a `document_key`."""
    return when(~key["lacks_id"], key["id"])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct_expr)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` and add the columns that `build_columns` derives from the result struct (null if unmatched).

    `results` must have at most one row per `document`, which is a `document_key`. Duplicate texts with different ids
    get different join keys, which avoids skew.
    """
    key_col = unique_column_name(docs, "_document")
    result_col = unique_column_name(docs, "_found")
    fields = [name for name in results.columns if name != "document"]
    results = results.select(
        col("document").alias(key_col), struct(*fields).alias(result_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(results, key_col, "left")
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def store_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` like `store`, then delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
