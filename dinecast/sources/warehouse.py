"""Typed Parquet tables in one folder, registered in the session's catalog for use from SQL."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dinecast.operators.rows import create_empty_df
from dinecast.sources import files


class Warehouse:
    """A catalog database that stores each table in its own subfolder of `folder`.

    The tables are external, so their files stay readable without the catalog, and a new session can
    reset them. The database name is derived from the folder path unless `database` is given.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        # The catalog would resolve a relative path against its own warehouse directory.
        self.folder = folder = files.qualify_path(spark, folder)
        self.database = (
            database or f"dinecast_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
        )
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'"
        )

    def table(self, name: str) -> DataFrame:
        """Return the table's current rows."""
        return self.spark.table(self._qualified(name))

    def reset_table(self, name: str, schema: StructType) -> None:
        """Drop the table if it exists and create it empty, so that reruns don't duplicate rows."""
        self.create_table_as(name, create_empty_df(self.spark, schema))

    def create_table_as(self, name: str, df: DataFrame) -> None:
        """Save the DataFrame as a table, replacing any existing table with that name."""
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", f"{self.folder}/{name}")
        )
        writer.saveAsTable(self._qualified(name))

    def insert_select(self, name: str, df: DataFrame) -> None:
        """Append the DataFrame to the table, matching columns by name."""
        df.select(*self.table(name).columns).write.insertInto(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"
