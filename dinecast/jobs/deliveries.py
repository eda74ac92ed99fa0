"""Apply incremental batches to stored tables.

Each step derives its pending changes from the stored tables and writes only those. This makes loads
idempotent: a batch can be applied twice, or retried after a failure between two writes. Reads of daily
counts and their weather are pruned to the dates around those affected by the batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from dinecast import schemas
from dinecast.operators.changes import get_changed_rows, label_changes, get_new_rows
from dinecast.operators.joins import semi_join
from dinecast.operators.series import (
    merge_demand_counts,
    daily_demand,
    demand_history,
    semi_join_businesses,
)
from dinecast.plans.features import join_weather
from dinecast.plans.records import deduplicate_businesses, distinct_reviews
from dinecast.schemas import BUSINESS_DAY_KEY
from dinecast.sources import files
from dinecast.sources.json_lines import select_malformed_lines, select_valid_records
from dinecast.sources.versioned import AppendTable, KeyedTable
from dinecast.workspace import materialize


class BusinessStore:
    """Stores the current record for each business."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.businesses = KeyedTable(
            spark, f"{store_dir}/businesses", schemas.BUSINESS_RECORD, ["business_id"]
        )

    def upsert(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert the first incoming record for each id, replacing the entire stored row. Rows are never deleted.

        Returns each incoming id with its `action`: 'inserted', 'updated' or 'unchanged'.
        """
        existing_df = self.businesses.read_near(incoming_df)
        diff_df = materialize(
            label_changes(
                deduplicate_businesses(incoming_df), existing_df, ["business_id"]
            )
        )
        self.businesses.upsert(diff_df.filter(col("change") != "unchanged"))
        return diff_df.select("business_id", col("change").alias("action"))


class ReviewStore:
    """Stores deduplicated reviews, their daily counts, and lags and moving averages of those counts.

    Each derived table's version is the latest review version it includes. A table that falls behind,
    such as after a failure, catches up by processing the intervening review versions.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        history_schema = schemas.columns(schemas.DAILY_DEMAND, schemas.HISTORY)
        self.reviews = AppendTable(
            spark, f"{store_dir}/reviews", schemas.STORED_REVIEWS
        )
        self.demand = KeyedTable(
            spark, f"{store_dir}/daily_demand", schemas.DAILY_DEMAND, BUSINESS_DAY_KEY
        )
        self.history = KeyedTable(
            spark, f"{store_dir}/history", history_schema, BUSINESS_DAY_KEY
        )
        self.quarantine = AppendTable(
            spark, f"{store_dir}/quarantine", schemas.INPUT_TABLES["review_lines"]
        )

    def receive(self, parsed_df: DataFrame) -> DataFrame:
        """Return a parsed batch's valid records, and quarantine any malformed lines not already quarantined."""
        self.quarantine.append(
            select_malformed_lines(parsed_df).subtract(self.quarantine.read())
        )
        return select_valid_records(parsed_df)

    def merge(self, incoming_df: DataFrame) -> None:
        """Insert new reviews from the raw records and update the daily counts."""
        self.insert_unseen(incoming_df)
        self.update_demand()

    def insert_unseen(self, incoming_df: DataFrame) -> None:
        """Append the first valid record for each new review id. Stored reviews are immutable."""
        self.reviews.append(
            get_new_rows(
                distinct_reviews(incoming_df), self.reviews.read(), ["review_id"]
            )
        )

    def update_demand(self) -> None:
        """Update the daily counts with reviews that have not been counted yet."""
        version = self.reviews.version
        new_reviews_df = self.reviews.read(after=self.demand.version, up_to=version)
        self.demand.upsert(
            merge_demand_counts(
                daily_demand(new_reviews_df), self.demand.read_near(new_reviews_df)
            ),
            version,
        )

    def refresh_history(self) -> DataFrame:
        """Recompute history for businesses with new reviews; upsert and return changed rows, labelled by `change`."""
        version = self.demand.version
        new_reviews_df = self.reviews.read(after=self.history.version, up_to=version)
        recomputed_df = demand_history(
            semi_join_businesses(self.demand.read(), new_reviews_df)
        )
        changes_df = materialize(
            get_changed_rows(
                recomputed_df,
                semi_join_businesses(self.history.read(), new_reviews_df),
                BUSINESS_DAY_KEY,
            )
        )
        self.history.upsert(changes_df, version)
        return changes_df

    def demand_added_after(self, version: int) -> DataFrame:
        """Return the daily counts with `added_reviews`, the number of reviews inserted after `version`."""
        added_counts_df = daily_demand(
            self.reviews.read(after=version)
        ).withColumnRenamed("daily_review_count", "added_reviews")
        return (
            self.demand.read()
            .join(added_counts_df, list(BUSINESS_DAY_KEY), "left")
            .fillna(0, "added_reviews")
        )


class WeatherStore:
    """Stores daily weather, and daily demand enriched with that weather.

    Version markers track the latest weather and daily count versions applied to the enriched table.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        demand_schema = schemas.columns(
            schemas.DAILY_DEMAND, schemas.WEATHER_VALUES, schemas.WEATHER_FLAGS
        )
        self.weather = KeyedTable(
            spark, f"{store_dir}/weather", schemas.WEATHER, ["weather_date"]
        )
        self.demand = KeyedTable(
            spark, f"{store_dir}/demand_with_weather", demand_schema, BUSINESS_DAY_KEY
        )
        self._restated = files.VersionMarker(
            spark, f"{store_dir}/restated_weather_version"
        )
        self._followed = files.VersionMarker(
            spark, f"{store_dir}/followed_demand_version"
        )

    def store_demand(self, demand_df: DataFrame) -> None:
        """Join new or changed daily counts to the currently stored weather and upsert them."""
        changed_df = get_changed_rows(
            demand_df, self.demand.read_near(demand_df), BUSINESS_DAY_KEY
        )
        self.demand.upsert(join_weather(changed_df, self.weather.read()))

    def follow_demand(self, demand_table: KeyedTable) -> None:
        """Apply `store_demand` to the rows of `demand_table` that have changed since the last call."""
        version = demand_table.version
        changed_keys_df = materialize(demand_table.changed_after(self._followed.read()))
        self.store_demand(
            materialize(
                semi_join(
                    demand_table.read_near(changed_keys_df),
                    changed_keys_df,
                    BUSINESS_DAY_KEY,
                )
            )
        )
        self._followed.write(version)

    def revise(self, weather_df: DataFrame) -> DataFrame:
        """Upsert cleaned weather, restate the affected demand, and return the result of `restate_demand`."""
        self.upsert_weather(weather_df)
        return self.restate_demand()

    def upsert_weather(self, weather_df: DataFrame) -> None:
        """Upsert weather by date, replacing the entire stored row even where the new values are null."""
        self.weather.upsert(
            get_changed_rows(weather_df, self.weather.read(), ["weather_date"])
        )

    def restate_demand(self) -> DataFrame:
        """Update and return the demand rows with stale weather values.

        `change` is 'filled' where the row had no weather, and 'revised' otherwise.
        """
        weather_struct = struct(*schemas.WEATHER_VALUES.names)
        version = self.weather.version
        changed_dates_df = self.weather.changed_after(self._restated.read()).toDF(
            "date"
        )
        existing_df = self.demand.read_near(changed_dates_df).select(
            *schemas.DAILY_DEMAND.names, weather_struct.alias("before")
        )
        change_type = (
            when(isnull("before.temp_avg"), "filled")
            .otherwise("revised")
            .alias("change")
        )
        stale_df = join_weather(existing_df, self.weather.read()).filter(
            col("before") != weather_struct
        )
        restated_df = materialize(
            stale_df.select(*self.demand.schema.names, change_type)
        )
        self.demand.upsert(restated_df)
        self._restated.write(version)
        return restated_df
