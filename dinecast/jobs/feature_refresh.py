"""Incrementally refresh a study's daily features from combined batches of businesses, reviews and weather."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.operators.changes import all_changes, get_changed_rows, get_new_rows
from dinecast.plans.cohort import select_city_listings, prepare_cohort_demand
from dinecast.plans.features import build_daily_features
from dinecast.plans.records import (
    deduplicate_businesses,
    distinct_reviews,
    filter_valid_reviews,
)
from dinecast.schemas import BUSINESS_DAY_KEY
from dinecast.session import run_concurrently
from dinecast.sources.csv_files import write_csv
from dinecast.sources.files import VersionMarker
from dinecast.sources.json_lines import (
    select_malformed_lines,
    parse_json_lines,
    select_valid_records,
)
from dinecast.sources.versioned import AppendTable, KeyedTable
from dinecast.workspace import materialize, scratch_scope

EXPORT_NAME = "export"
_REVIEW_SCHEMA = schemas.columns(schemas.REVIEW_RECORD, src_pos=schemas.LONG)

# Compact on write when more than this fraction of feature rows changes, to avoid merging on every read.
_COMPACTION_THRESHOLD = 0.25


class FeatureStore:
    """Stores a study's inputs, daily `features`, `changes` log and CSV `export/` in one directory.

    Each write is atomic and derives its pending work from the stored tables, so existing features stay readable after
    a failure, a rerun completes the job, and replaying a batch is a no-op. Use a separate directory for each study.
    """

    def __init__(
        self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.study = study
        self.businesses = KeyedTable(
            spark, f"{folder}/businesses", schemas.BUSINESS_RECORD, ["business_id"]
        )
        self.reviews = AppendTable(spark, f"{folder}/reviews", _REVIEW_SCHEMA)
        self.weather = KeyedTable(
            spark, f"{folder}/weather", *schemas.STUDY_TABLES["weather"]
        )
        self.features = KeyedTable(
            spark, f"{folder}/features", *schemas.STUDY_TABLES["features"]
        )
        self.changes = AppendTable(
            spark,
            f"{folder}/changes",
            schemas.columns(schemas.FEATURES, change=schemas.TEXT),
        )
        self._inputs = {
            "businesses": self.businesses,
            "reviews": self.reviews,
            "weather": self.weather,
        }
        self._built_from = {
            name: VersionMarker(spark, f"{folder}/built_from/{name}")
            for name in self._inputs
        }

    def start_from(
        self, businesses: DataFrame, reviews: DataFrame, weather: DataFrame
    ) -> None:
        """Bootstrap any uninitialized tables with raw businesses and reviews, cleaned weather and their features.

        Duplicate reviews are retained because deduplication depends on the listings. Businesses are deduplicated
        to their first record in the study's city, falling back to their first record overall.
        """
        listings = select_city_listings(businesses, self.study)
        other_businesses = businesses.join(
            listings.select("business_id").distinct(), "business_id", "left_anti"
        )
        valid_reviews = filter_valid_reviews(reviews).withColumn(
            "date", col("date").cast("string")
        )
        writes = [
            (
                self.businesses,
                partial(
                    self.businesses.upsert,
                    deduplicate_businesses(listings.unionByName(other_businesses)),
                ),
            ),
            (self.reviews, partial(self.reviews.append, valid_reviews)),
            (self.weather, partial(self.weather.upsert, weather)),
        ]
        with scratch_scope(self.spark):
            run_concurrently(
                self.spark, *[write for table, write in writes if table.version < 0]
            )
            if self.features.version < 0:
                self.features.upsert(self._built_features())

    def apply(
        self, business_lines: DataFrame, review_lines: DataFrame, weather: DataFrame
    ) -> DataFrame:
        """Apply a batch of JSON lines and cleaned weather, and return the feature rows changed by this run.

        Businesses and weather days are upserted, and reviews with new IDs are appended. As a result, restaurants
        may enter or leave the cohort. The `change` column is 'inserted', 'updated' or 'deleted'.
        Accepts either raw lines or the output of `parse_delivery`.
        """
        previous_version = self.features.version
        with scratch_scope(self.spark):
            self._apply_logged_changes()
            run_concurrently(
                self.spark,
                partial(self._update_businesses, business_lines),
                partial(self._update_reviews, review_lines),
                lambda: self.weather.upsert(
                    get_changed_rows(weather, self.weather.read(), ["weather_date"])
                ),
            )
            if self._has_new_inputs():
                self._refresh_features()
        write_csv(self.features.read(), self.folder, EXPORT_NAME)
        return self.changes.read(after=previous_version)

    def quarantine(self, name: str) -> AppendTable:
        """Return the quarantine table of malformed `business_lines` or `review_lines` across all batches."""
        return AppendTable(
            self.spark, f"{self.folder}/quarantine/{name}", schemas.INPUT_TABLES[name]
        )

    def _update_businesses(self, lines: DataFrame) -> None:
        incoming_df = self._receive("business_lines", lines, schemas.BUSINESS_RECORD)
        existing_df = self.businesses.read_near(incoming_df)
        self.businesses.upsert(
            get_changed_rows(
                deduplicate_businesses(incoming_df), existing_df, ["business_id"]
            )
        )

    def _update_reviews(self, lines: DataFrame) -> None:
        incoming_df = distinct_reviews(
            self._receive("review_lines", lines, schemas.REVIEW_RECORD)
        )
        new_reviews = get_new_rows(incoming_df, self.reviews.read(), ["review_id"])
        self.reviews.append(new_reviews.withColumn("date", col("date").cast("string")))

    def _receive(self, name: str, lines: DataFrame, schema: StructType) -> DataFrame:
        parsed_df = _ensure_parsed(lines, schema)
        quarantine = self.quarantine(name)
        quarantine.append(select_malformed_lines(parsed_df).subtract(quarantine.read()))
        return select_valid_records(parsed_df)

    def _has_new_inputs(self) -> bool:
        """Return whether any input rows were written since the last successful refresh, including by failed runs."""
        versions = {name: marker.read() for name, marker in self._built_from.items()}
        return not (
            self.reviews.read(after=versions["reviews"]).isEmpty()
            and self.businesses.changed_after(versions["businesses"]).isEmpty()
            and self.weather.changed_after(versions["weather"]).isEmpty()
        )

    def _refresh_features(self) -> None:
        changes = all_changes(
            self._built_features(), self.features.read(), BUSINESS_DAY_KEY
        )
        self.changes.append(changes, self.features.version + 1)
        self._apply_logged_changes()
        for name, table in self._inputs.items():
            self._built_from[name].write(table.version)

    def _built_features(self) -> DataFrame:
        listings = materialize(
            select_city_listings(self.businesses.read(), self.study).withColumn(
                "src_pos", lit(0)
            )
        )
        return build_daily_features(
            *prepare_cohort_demand(listings, self.reviews.read(), self.study),
            self.weather.read(),
        )

    def _apply_logged_changes(self) -> None:
        if (version := self.changes.version) > self.features.version:
            changes = self.changes.read(after=version - 1)
            is_deleted = col("change") == "deleted"
            should_compact = (
                changes.count() > _COMPACTION_THRESHOLD * self.features.read().count()
            )
            self.features.upsert(
                changes.filter(~is_deleted),
                version,
                changes.filter(is_deleted),
                compact=should_compact,
            )


def parse_delivery(
    business_lines: DataFrame, review_lines: DataFrame, weather: DataFrame
) -> list[DataFrame]:
    """Return the batch with its lines, including malformed ones, parsed and materialized for reuse."""
    businesses, reviews = run_concurrently(
        weather.sparkSession,
        partial(_ensure_parsed, business_lines, schemas.BUSINESS_RECORD),
        partial(_ensure_parsed, review_lines, schemas.REVIEW_RECORD),
    )
    return [businesses, reviews, weather]


def _ensure_parsed(lines: DataFrame, schema: StructType) -> DataFrame:
    is_parsed = {"status", *schema.names} <= set(lines.columns)
    return lines if is_parsed else materialize(parse_json_lines(lines, schema))
