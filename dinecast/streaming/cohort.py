"""Incrementally update the cohort and its features from a review stream. Businesses and weather are static tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number
from pyspark.sql.streaming import DataStreamReader

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.operators.changes import get_changed_rows, get_new_rows
from dinecast.operators.joins import join_lookup
from dinecast.operators.rows import filter_year_range, union_all
from dinecast.operators.series import (
    merge_demand_counts,
    daily_demand,
    semi_join_businesses,
)
from dinecast.plans.cohort import select_city_listings, clean_restaurants
from dinecast.plans.features import join_features
from dinecast.plans.records import filter_valid_reviews
from dinecast.schemas import BUSINESS_DAY_KEY, DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP
from dinecast.sources.versioned import AppendTable, KeyedTable
from dinecast.spatial.competition import incremental_competition_stats
from dinecast.streaming.demand import read_series_as_of
from dinecast.streaming.inbox import INCOMING_REVIEW_SCHEMA, ReviewDeduplicationJob
from dinecast.workspace import materialize

_REVIEW_SCHEMA = schemas.columns(
    business_id=TEXT, review_id=TEXT, received_at=TIMESTAMP
)
_EARLY_REVIEWS_SCHEMA = schemas.columns(
    _REVIEW_SCHEMA, date=DATE, src_pos=LONG, ordinal=INT
)
_ANNOUNCEMENTS_SCHEMA = schemas.columns(_REVIEW_SCHEMA, first_date=DATE)

# Features that new reviews can change. All others depend only on the business and the date.
_MUTABLE_FEATURES_SCHEMA = schemas.columns(
    schemas.DAILY_DEMAND,
    schemas.HISTORY,
    nearby_restaurant_count=LONG,
    avg_nearby_stars=DOUBLE,
)


class _CohortStream(ReviewDeduplicationJob):
    """Base job for streaming the reviews that count towards a study's cohort, deduplicated by `review_id`."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        businesses: DataFrame,
        study: Study,
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self.study = study
        self.restaurants = materialize(
            clean_restaurants(select_city_listings(businesses, study))
        )

    def reviews(self, reader: DataStreamReader) -> DataFrame:
        inbox_df = (
            self.spark.read.schema(INCOMING_REVIEW_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.inbox)
        )
        stream_df = reader.schema(INCOMING_REVIEW_SCHEMA).parquet(self.inbox)
        study_reviews = filter_year_range(
            stream_df, "date", self.study.first_year, self.study.last_year
        )
        expected_df = self.expected_rows(inbox_df)
        restaurant_reviews = join_lookup(
            study_reviews,
            self.restaurants.select("business_id"),
            ["business_id"],
            typical=expected_df,
        )
        return filter_valid_reviews(restaurant_reviews)

    def source(self, reader: DataStreamReader) -> DataFrame:
        """Union the reviews with their per-ID counts, sharing one scan and shuffle if the restaurant table is large.

        Spark reuses an exchange only for identical plans, so both branches use all columns and alias them after the join.
        """
        reviews = self.reviews(reader)
        occurrence_counts = reviews.groupBy("review_id").agg(
            expr("count(review_id, struct(*)) AS _copies")
        )
        return union_all([reviews.toDF(*reviews.columns), occurrence_counts])


class ActiveRestaurantStream(_CohortStream):
    """Appends each restaurant to `announcements` once, with the review that qualifies it for the cohort."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        businesses: DataFrame,
        study: Study = DEFAULT_STUDY,
    ) -> None:
        super().__init__(spark, inbox, output_dir, businesses, study)
        self.early_reviews = AppendTable(
            spark, f"{output_dir}/early_reviews", _EARLY_REVIEWS_SCHEMA
        )
        self.announcements = AppendTable(
            spark, f"{output_dir}/announcements", _ANNOUNCEMENTS_SCHEMA
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        min_reviews = self.study.min_reviews
        business_window = Window.partitionBy("business_id")
        stored_reviews = semi_join_businesses(
            self.early_reviews.read(up_to=version - 1), batch_df
        ).drop("ordinal")
        # Filtering on the row number lets each task keep only its first reviews per business before the shuffle.
        new_early_reviews = materialize(
            union_all(
                [
                    stored_reviews.withColumn("is_new", lit(False)),
                    batch_df.withColumn("is_new", lit(True)),
                ]
            )
            .withColumn(
                "ordinal",
                row_number().over(business_window.orderBy("is_new", "src_pos")),
            )
            .filter(col("ordinal") <= min_reviews)
            .withColumn("first_date", F.min("date").over(business_window))
            .filter("is_new")
        )
        self.early_reviews.append(new_early_reviews, version)
        self.announcements.append(
            new_early_reviews.filter(col("ordinal") == min_reviews), version
        )


class DailyFeatureStream(_CohortStream):
    """Incrementally updates `features` to match a full feature build over the reviews received so far.

    Each batch recomputes daily features only for restaurants with new reviews and for neighbours of
    restaurants that join the cohort. Only changed rows are upserted.
    """

    unstaged = ("review_id", "src_pos")

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        businesses: DataFrame,
        weather: DataFrame,
        study: Study = DEFAULT_STUDY,
    ) -> None:
        super().__init__(spark, inbox, output_dir, businesses, study)
        self.weather = materialize(weather)
        self.demand = KeyedTable(
            spark, f"{output_dir}/daily_demand", *schemas.STUDY_TABLES["daily_demand"]
        )
        self.competition = KeyedTable(
            spark, f"{output_dir}/competition", *schemas.STUDY_TABLES["competition"]
        )
        self.features = KeyedTable(
            spark, f"{output_dir}/features", *schemas.STUDY_TABLES["features"]
        )

    def reviews(self, reader: DataStreamReader) -> DataFrame:
        return super().reviews(reader).drop("received_at")

    def process(self, batch_df: DataFrame, version: int) -> None:
        self.demand.upsert(
            merge_demand_counts(
                daily_demand(batch_df),
                self.demand.read_near(batch_df, up_to=version - 1),
            ),
            version,
        )
        daily_counts = read_series_as_of(self.demand, batch_df, version)
        totals = daily_counts.groupBy("business_id").agg(
            F.sum("daily_review_count").alias("total")
        )
        active_ids = materialize(
            totals.filter(col("total") >= self.study.min_reviews).select("business_id")
        )

        affected_ids = union_all([active_ids, self._admit(active_ids, version)])
        competition = self.competition.read(up_to=version, by="business_id")
        demand = read_series_as_of(self.demand, affected_ids, version)
        current_features = join_features(
            demand, self.weather, self.restaurants, competition
        )
        stored_features = read_series_as_of(
            replace(self.features, schema=_MUTABLE_FEATURES_SCHEMA),
            affected_ids,
            version - 1,
        )
        # Use a sort-merge join: with a broadcast, one task would hold the lookups, the stored rows and both sorts at once.
        self.features.upsert(
            get_changed_rows(
                current_features,
                stored_features.hint("merge"),
                BUSINESS_DAY_KEY,
                stored_features.columns,
            ),
            version,
        )

    def _admit(self, active_ids: DataFrame, version: int) -> DataFrame:
        """Add new restaurants to the competition table, which tracks cohort membership, and return all upserted IDs."""
        stored_stats = self.competition.read(up_to=version - 1, by="business_id")
        new_restaurants = materialize(
            semi_join_businesses(
                self.restaurants,
                get_new_rows(active_ids, stored_stats, ["business_id"]),
            )
        )
        cohort = semi_join_businesses(
            self.restaurants, union_all([stored_stats, new_restaurants])
        )
        changes = materialize(
            get_changed_rows(
                incremental_competition_stats(new_restaurants, cohort),
                stored_stats,
                ["business_id"],
            )
        )
        self.competition.upsert(changes, version)
        return changes.select("business_id")
