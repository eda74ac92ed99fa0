"""Readers for the Parquet input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from dinecast.schemas import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/name.parquet` (a file or folder) with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]
