"""Daily demand partitioned by year, so that one year can be backfilled without rewriting the others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct

from dinecast import schemas
from dinecast.operators.joins import join_lookup
from dinecast.operators.rows import filter_year_range, union_all
from dinecast.operators.series import daily_demand
from dinecast.plans.records import distinct_reviews
from dinecast.sources.outputs import write_table
from dinecast.workspace import materialize, scratch_scope

_TABLE_NAME = "daily_demand"


class YearlyDemandTable:
    """The `daily_demand/` table under a base directory, partitioned by calendar year."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir
        self.path = f"{base_dir}/{_TABLE_NAME}"

    def store(self, archive_df: DataFrame) -> None:
        """Aggregate raw review records into daily counts and overwrite the entire table."""
        demand_df = daily_demand(distinct_reviews(archive_df))
        write_table(
            demand_df.withColumn("year", F.year("date")),
            self.folder,
            _TABLE_NAME,
            "year",
        )

    def backfill(
        self, year: int, archive_df: DataFrame, incoming_df: DataFrame
    ) -> None:
        """Recompute one year's partition from the archive and a later batch.

        Review ids with any record in the year are first deduplicated across all years, with the archive taking
        precedence. A review archived in one year and redelivered in another is therefore not counted twice.
        The partition's existing files are kept until the new rows have been materialized.
        """
        combined_df = union_all(
            source_df.withColumn(
                "src_pos", struct(lit(priority).alias("source"), "src_pos")
            )
            for priority, source_df in enumerate((archive_df, incoming_df))
        )
        with scratch_scope(self.spark):
            review_ids_df = materialize(
                filter_year_range(combined_df, "date", year, year)
                .select("review_id")
                .distinct()
            )
            deduplicated_df = distinct_reviews(
                join_lookup(combined_df, review_ids_df, ["review_id"], "left_semi")
            )
            demand_df = daily_demand(
                filter_year_range(deduplicated_df, "date", year, year)
            )
            write_table(materialize(demand_df), self.path, f"year={year}")

    def read(self) -> DataFrame:
        """Read the daily counts, including the `year` partition column."""
        return self.spark.read.schema(
            schemas.columns(schemas.DAILY_DEMAND, year=schemas.INT)
        ).parquet(self.path)

    def summary(self) -> DataFrame:
        """Return the row, business and review counts for each stored year."""
        return (
            self.read()
            .groupBy("year")
            .agg(
                count("*").alias("demand_rows"),
                count_distinct("business_id").alias("business_count"),
                F.sum("daily_review_count").alias("review_count"),
            )
        )
