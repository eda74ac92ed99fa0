"""First pipeline stage: ingest raw files and write cleaned CSV files for one city.

The input directory contains three files or directories, identified by a keyword in their names: `business`
(JSON Lines), `review` (JSON Lines) and `weather` (a single-city download or a multi-city directory).
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.operators import profiling
from dinecast.operators.ordering import sort_rows
from dinecast.operators.series import daily_demand
from dinecast.plans.audits import cleaning_funnel, reviews_per_year
from dinecast.plans.cohort import (
    select_city_listings,
    filter_min_activity,
    select_study_reviews,
)
from dinecast.plans.weather import prepare_weather
from dinecast.session import run_concurrently
from dinecast.sources import files, json_lines
from dinecast.sources.csv_files import load_csv_typed, preview_csv, write_csv
from dinecast.sources.lines import write_lines
from dinecast.sources.outputs import write_report
from dinecast.sources.weather_files import read_city_weather, write_weather_folder
from dinecast.workspace import materialize, scratch_scope


def input_paths(spark: SparkSession, input_dir: str) -> list[str]:
    """Return the business, review and weather paths in `input_dir`."""
    return [
        files.find_by_keyword(spark, input_dir, keyword)
        for keyword in ("business", "review", "weather")
    ]


def unpack_delivery(
    business_lines: DataFrame,
    review_lines: DataFrame,
    weather_lines: DataFrame,
    input_dir: str,
) -> None:
    """Write a batch's DataFrames of raw lines back to files in a new input directory."""
    run_concurrently(
        business_lines.sparkSession,
        partial(write_lines, business_lines, f"{input_dir}/businesses"),
        partial(write_lines, review_lines, f"{input_dir}/reviews"),
        partial(write_weather_folder, weather_lines, f"{input_dir}/weather"),
    )


def ingest_and_clean(
    spark: SparkSession, input_dir: str, output_dir: str, study: Study = DEFAULT_STUDY
) -> None:
    """Write `restaurants`, `reviews`, `daily_demand` and `weather` as CSV, along with a data quality report.

    Malformed business lines are skipped and counted. A malformed review line fails the job before any
    output is modified.
    """
    business_path, review_path, weather_path = input_paths(spark, input_dir)
    with scratch_scope(spark):
        business_lines, reviews, raw_weather = run_concurrently(
            spark,
            lambda: json_lines.read_jsonl(
                spark, business_path, schemas.BUSINESS_RECORD
            ),
            lambda: json_lines.read_jsonl_head(
                spark, review_path, schemas.REVIEW_RECORD
            ),
            lambda: materialize(
                read_city_weather(spark, weather_path, study.city, study.state)
            ),
        )
        businesses = json_lines.select_valid_records(business_lines)
        listings = materialize(select_city_listings(businesses, study))
        study_reviews, yearly_stats, weather = run_concurrently(
            spark,
            lambda: materialize(select_study_reviews(reviews, listings, study)),
            lambda: materialize(reviews_per_year(reviews, listings)),
            lambda: materialize(prepare_weather(raw_weather)),
        )
        cohort = filter_min_activity(study_reviews, listings, study)
        outputs = {
            **cohort._asdict(),
            "daily_demand": daily_demand(cohort.reviews),
            "weather": weather,
        }
        write_cleaned(spark, outputs, output_dir)

        report = {
            "business_lines": json_lines.audit_lines(business_lines),
            "cleaning_funnel": cleaning_funnel(
                businesses, reviews, raw_weather, yearly_stats, study_reviews, study
            ),
            "review_dates": yearly_stats.agg(
                F.min("start_date").alias("start_date"),
                F.max("end_date").alias("end_date"),
            ),
            "reviews_per_year": sort_rows(yearly_stats, ["year"]),
            "weather_dates": weather.agg(*profiling.date_range_aggs("weather_date")),
            "missing_weather_values": profiling.profile_missing_values(weather),
        }
        for name in outputs:
            report[f"{name}_preview"] = preview_csv(
                spark, f"{output_dir}/{name}", schemas.STUDY_TABLES[name].schema
            )
        write_report(spark, output_dir, report)


def write_cleaned(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each cleaned table as CSV to `output_dir/<name>`."""
    run_concurrently(
        spark,
        *[partial(write_csv, df, output_dir, name) for name, df in tables.items()],
    )


def read_cleaned(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read a cleaned CSV table using its schema."""
    return load_csv_typed(
        spark, f"{output_dir}/{table_name}", schemas.STUDY_TABLES[table_name].schema
    )
