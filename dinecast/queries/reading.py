"""Queries that read raw delivery files and load the archive with constraint checks."""

from pyspark.sql import DataFrame, SparkSession

from dinecast import schemas
from dinecast.jobs.loading import load_archive
from dinecast.queries import inputs
from dinecast.sources import json_lines
from dinecast.sources.lines import write_lines
from dinecast.sources.outputs import write_table
from dinecast.sources.tables import read_table, read_tables
from dinecast.workspace import materialize, new_output_path, new_scratch_path

REVIEW_EXTRACT_LINES = 600_000


def read_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered business file into typed rows, repairing invalid bytes and skipping malformed lines."""
    path = new_scratch_path(spark, "business-file")
    write_lines(read_table(spark, data_dir, "business_lines"), path)
    return json_lines.read_jsonl_tolerant(spark, path, schemas.BUSINESS_RECORD).drop(
        "src_pos"
    )


def business_line_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the delivered business lines by parse status and write malformed lines to `quarantine/`."""
    lines = read_table(spark, data_dir, "business_lines")
    parsed_lines = materialize(json_lines.parse_json_lines(lines, schemas.columns()))
    write_table(
        json_lines.select_malformed_lines(parsed_lines),
        output_dir or new_output_path(spark, "line-audit"),
        "quarantine",
    )
    return json_lines.audit_lines(parsed_lines)


def read_review_head(
    spark: SparkSession, data_dir: str, limit: int | None = REVIEW_EXTRACT_LINES
) -> DataFrame:
    """Read the first `limit` lines of the delivered review file with strict parsing. Pass None to read all lines."""
    path = new_scratch_path(spark, "review-file")
    write_lines(read_table(spark, data_dir, "review_lines"), path)
    reviews = json_lines.read_jsonl_head(spark, path, schemas.REVIEW_RECORD, limit)
    return reviews.withColumnRenamed("src_pos", "line_number")


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every city's weather file into one typed DataFrame, including incomplete and duplicate records."""
    return inputs.load_delivered_weather(spark, data_dir).drop("src_pos")


def load_with_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archive into keyed tables and return the rejected rows with their rejection reasons."""
    archive_tables = read_tables(
        spark, data_dir, "businesses", "reviews", "weather_days"
    )
    return load_archive(
        *archive_tables, output_dir or new_output_path(spark, "archive")
    )
