"""Fast approximate queries over the full review archive, each with a stated error bound."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lpad, year

from dinecast.functions.dates import iso_year_week
from dinecast.functions.values import is_non_empty
from dinecast.operators import sketches
from dinecast.plans.records import distinct_reviews, parse_review_dates
from dinecast.schemas import BUSINESS_WEEK_KEY
from dinecast.sources.outputs import write_table
from dinecast.sources.tables import read_table
from dinecast.workspace import new_output_path


def approx_distinct_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct review, business and user counts per year and overall from persisted yearly sketches."""
    reviews = parse_review_dates(read_table(spark, data_dir, "reviews"))
    reviews = reviews.withColumn("period", lpad(year("date").cast("string"), 4, "0"))
    id_columns = {
        "distinct_reviews": "review_id",
        "distinct_businesses": "business_id",
        "distinct_users": "user_id",
    }
    yearly_sketches = sketches.build_distinct_sketches(reviews, "period", id_columns)
    saved_sketches = write_table(
        yearly_sketches,
        output_dir or new_output_path(spark, "distinct-audit"),
        "yearly_sketches",
    )
    return sketches.estimate_distinct_counts(saved_sketches, "period")


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly demand percentiles across all businesses per ISO year, with at most 0.01% rank error."""
    reviews = distinct_reviews(read_table(spark, data_dir, "reviews")).withColumns(
        iso_year_week("date")
    )
    weekly_counts = reviews.groupBy(*BUSINESS_WEEK_KEY).agg(
        count("*").alias("weekly_review_count")
    )
    estimates = sketches.estimate_percentiles(
        weekly_counts, "year", "weekly_review_count", (25, 50, 75, 90, 99)
    )
    return estimates.select(
        "year",
        "percentile",
        col("row_count").alias("week_count"),
        "weekly_review_count",
    )


def approx_busiest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses with at least 0.1% of a year's review records. May include false positives down to 0.05%."""
    reviews = parse_review_dates(
        read_table(spark, data_dir, "reviews").filter(is_non_empty("business_id"))
    )
    heavy_hitters = sketches.find_frequent_values(
        reviews.withColumn("year", year("date")), "year", "business_id", share=0.001
    )
    return heavy_hitters.withColumnRenamed("group_rows", "year_rows")
