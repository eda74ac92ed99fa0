"""Streaming ingestion of review files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamReader

from dinecast import schemas
from dinecast.functions.dates import parse_date
from dinecast.functions.values import null_if_empty
from dinecast.operators.changes import get_new_rows
from dinecast.operators.profiling import conditional_counts
from dinecast.plans.records import deduplicate_reviews
from dinecast.schemas import LONG, TEXT
from dinecast.sources.json_lines import parse_json_lines
from dinecast.sources.lines import (
    LINE_OPTIONS,
    add_line_counter,
    add_split_metadata,
    number_lines,
)
from dinecast.sources.versioned import AppendTable
from dinecast.streaming.inbox import FileStreamJob

_QUARANTINE_SCHEMA = schemas.columns(file=TEXT, line=TEXT, reason=TEXT)
_LINE_COUNTS_SCHEMA = schemas.columns(
    batch=LONG, lines=LONG, blank=LONG, quarantined=LONG, repeated=LONG, stored=LONG
)


class ReviewIngestStream(FileStreamJob):
    """Ingests JSON Lines files into `reviews`, keeping the first record per review ID across all batches.

    Invalid lines go to `quarantine` with a reason, and `line_counts` records each batch's line counts by outcome.
    """

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.reviews = AppendTable(
            spark, f"{output_dir}/reviews", schemas.STORED_REVIEWS
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA
        )
        self.line_counts = AppendTable(
            spark, f"{output_dir}/line_counts", _LINE_COUNTS_SCHEMA
        )

    def source(self, reader: DataStreamReader) -> DataFrame:
        return add_split_metadata(
            reader.schema("value string").options(**LINE_OPTIONS).text(self.inbox)
        )

    def stage(self, batch_df: DataFrame) -> DataFrame:
        lines = add_line_counter(batch_df).withColumn("file", col("_file"))
        parsed = parse_json_lines(
            lines, schemas.REVIEW_RECORD, keep_lines=True
        ).withColumn("date", parse_date("date"))
        reason = (
            when(col("status") == "blank", None)
            .when(col("status") == "malformed", "malformed")
            .when(null_if_empty("review_id").isNull(), "missing_review_id")
            .when(null_if_empty("business_id").isNull(), "missing_business_id")
            .when(isnull("date"), "invalid_date")
        )
        validated = parsed.withColumn("reason", reason).withColumn(
            "line", when(isnotnull("reason"), col("line"))
        )
        return number_lines(validated, self.spark)

    def process(self, batch_df: DataFrame, version: int) -> None:
        is_blank = col("status") == "blank"
        is_invalid = isnotnull("reason")
        deduplicated = deduplicate_reviews(batch_df.filter(~is_blank & ~is_invalid))
        self.reviews.append(
            get_new_rows(
                deduplicated, self.reviews.read(up_to=version - 1), ["review_id"]
            ),
            version,
        )
        self.quarantine.append(batch_df.filter(is_invalid), version)

        stored_count = (
            self.reviews.read(after=version - 1, up_to=version).agg(count("*")).scalar()
        )
        counts = conditional_counts(
            batch_df, {"lines": lit(True), "blank": is_blank, "quarantined": is_invalid}
        )
        counts = counts.withColumns(
            {"batch": lit(version).cast("long"), "stored": stored_count}
        )
        self.line_counts.append(
            counts.withColumn("repeated", expr("lines - blank - quarantined - stored")),
            version,
        )
