"""Queries that apply the delivery as an incremental update to tables built from the archive.

Each query loads the archive into a new directory and applies the delivery there, so it is a dry run that
modifies no live tables. To maintain your own tables, use the stores in `dinecast.jobs` directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.jobs.backfill import YearlyDemandTable
from dinecast.jobs.deliveries import BusinessStore, ReviewStore, WeatherStore
from dinecast.jobs.feature_refresh import FeatureStore, parse_delivery
from dinecast.jobs.release import ModelRegistry
from dinecast.operators.rows import filter_location
from dinecast.plans.weather import prepare_weather
from dinecast.queries import inputs
from dinecast.session import run_concurrently
from dinecast.sources.json_lines import parse_json_lines, skip_malformed
from dinecast.sources.tables import read_tables
from dinecast.workspace import materialize, new_output_path, scratch_scope


def upsert_business_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery and return each business with whether it was inserted, updated, matched or untouched.

    The delivery is applied twice to demonstrate that the upsert is idempotent.
    """
    archive, lines = read_tables(spark, data_dir, "businesses", "business_lines")
    store = BusinessStore(spark, new_output_path(spark, "businesses"))
    _, incoming_businesses = run_concurrently(
        spark,
        lambda: store.upsert(archive),
        lambda: _parse_delivery_records(lines, schemas.BUSINESS_RECORD),
    )
    upsert_actions = store.upsert(incoming_businesses)
    store.upsert(incoming_businesses)
    return (
        store.businesses.read()
        .join(upsert_actions, "business_id", "left")
        .fillna("kept", "action")
    )


def merge_review_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery's new reviews and return daily demand with the number of reviews added per day.

    The first merge stops between its two writes to demonstrate that a retry completes a partial merge.
    """
    store, incoming_reviews = _init_review_store(spark, data_dir)
    base_version = store.reviews.version
    store.insert_unseen(incoming_reviews)
    store.merge(incoming_reviews)
    return store.demand_added_after(base_version)


def refresh_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored lags and moving averages, returning only rows changed by the delivery's backdated reviews."""
    store, incoming_reviews = _init_review_store(spark, data_dir)
    store.refresh_history()
    store.merge(incoming_reviews)
    return store.refresh_history()


def apply_weather_revisions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Apply the city's newer weather data and return the cohort demand rows whose weather was filled or revised.

    The revision is applied twice as an idempotency check: any row changed by the second pass would be listed again.
    """
    store = WeatherStore(spark, new_output_path(spark, "weather"))
    _, cohort, incoming_weather = run_concurrently(
        spark,
        lambda: store.upsert_weather(inputs.weather(spark, data_dir)),
        lambda: inputs.cohort_demand(spark, data_dir, study),
        lambda: inputs.load_delivered_weather(spark, data_dir),
    )
    store.store_demand(cohort.demand)
    weather_updates = materialize(
        prepare_weather(filter_location(incoming_weather, study.city, study.state))
    )
    return store.revise(weather_updates).unionByName(store.revise(weather_updates))


def backfill_demand_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_STUDY.last_year
) -> DataFrame:
    """Backfill one year of daily demand from the archive and delivery, and return the size of each stored year."""
    archive, lines = read_tables(spark, data_dir, "reviews", "review_lines")
    table = YearlyDemandTable(spark, new_output_path(spark, "yearly-demand"))
    _, incoming_reviews = run_concurrently(
        spark,
        lambda: table.store(archive),
        lambda: _parse_delivery_records(lines, schemas.REVIEW_RECORD),
    )
    table.backfill(year, archive, incoming_reviews)
    return table.summary()


def refresh_features_from_delivery(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return feature rows the full delivery inserts, updates or deletes, covering added, removed and moved restaurants.

    The delivery is applied twice as an idempotency check: any row changed by the second pass would be listed again.
    """
    store, delivery = _init_feature_store(spark, data_dir, study)
    with scratch_scope(spark):
        parsed_delivery = parse_delivery(*delivery)
        return store.apply(*parsed_delivery).unionByName(store.apply(*parsed_delivery))


def retrain_and_promote(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the archive's gradient-boosted model with one retrained after the delivery and report which is served."""
    store, delivery = _init_feature_store(spark, data_dir, study)
    registry = ModelRegistry(spark, store.folder, study)
    archive_features = store.features.read()
    run_concurrently(
        spark,
        lambda: registry.start_from(archive_features),
        lambda: store.apply(*delivery),
    )
    return registry.retrain_and_promote(store.features.read())


def _parse_delivery_records(lines: DataFrame, schema: StructType) -> DataFrame:
    return skip_malformed(materialize(parse_json_lines(lines, schema)), "the delivery")


def _init_review_store(
    spark: SparkSession, data_dir: str
) -> tuple[ReviewStore, DataFrame]:
    """Create a review store from the archive and return it with the delivery's unmerged records."""
    archive, lines = read_tables(spark, data_dir, "reviews", "review_lines")
    store = ReviewStore(spark, new_output_path(spark, "reviews"))
    parsed_lines = parse_json_lines(lines, schemas.REVIEW_RECORD)
    _, incoming_reviews = run_concurrently(
        spark,
        lambda: store.merge(archive),
        lambda: store.receive(materialize(parsed_lines)),
    )
    return store, incoming_reviews


def _init_feature_store(
    spark: SparkSession, data_dir: str, study: Study
) -> tuple[FeatureStore, list[DataFrame]]:
    """Create a feature store from the archive and return it with the unapplied delivery."""
    store = FeatureStore(spark, new_output_path(spark, "feature-store"), study)
    archive_tables = *read_tables(
        spark, data_dir, "businesses", "reviews"
    ), inputs.weather(spark, data_dir)
    _, incoming_weather = run_concurrently(
        spark,
        lambda: store.start_from(*archive_tables),
        lambda: inputs.load_delivered_weather(spark, data_dir),
    )
    weather_updates = materialize(
        prepare_weather(filter_location(incoming_weather, study.city, study.state))
    )
    return store, [
        *read_tables(spark, data_dir, "business_lines", "review_lines"),
        weather_updates,
    ]
