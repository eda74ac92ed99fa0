"""Data quality audits for raw records, cleaning steps and feature tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    sha2,
    struct,
    try_divide,
    try_subtract,
    unhex,
    unix_date,
    when,
    zeroifnull,
)

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.functions.dates import parse_date, week_start
from dinecast.functions.values import is_non_empty
from dinecast.operators import profiling
from dinecast.operators.joins import join_lookup
from dinecast.operators.ordering import with_row_number
from dinecast.operators.rows import filter_category
from dinecast.operators.series import daily_demand
from dinecast.plans.cohort import select_city_listings, join_reviews_to_listings
from dinecast.plans.records import deduplicate_businesses, distinct_reviews
from dinecast.plans.weather import prepare_weather
from dinecast.workspace import materialize

FUNNEL_STAGES = (
    "businesses",
    "restaurants",
    "city_restaurants",
    "reviews",
    "city_reviews",
    "in_years",
    "duplicates_removed",
    "active_restaurants",
    "active_reviews",
    "daily_demand",
    "weather_rows",
    "weather_clean",
)

# Lateness thresholds compared by `arrival_delays`, in days after the end of a week.
ARRIVAL_DELAY_DAYS = (0, 1, 3, 7, 14, 30, 90, 365)


def reviews_per_year(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the yearly count and date range of valid reviews for the listed businesses, including duplicates."""
    return profiling.count_by_year(
        join_reviews_to_listings(reviews, listings), "date", "review_rows"
    )


def cleaning_funnel(
    businesses: DataFrame,
    reviews: DataFrame,
    raw_weather: DataFrame,
    yearly_counts: DataFrame,
    study_reviews: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count rows at each cleaning stage, using the raw inputs, `reviews_per_year` and `select_study_reviews`."""
    source_counts = profiling.table_counts(
        {
            "businesses": businesses,
            "restaurants": filter_category(businesses, study.category),
            "city_restaurants": select_city_listings(businesses, study),
            "reviews": reviews,
            "weather_rows": raw_weather,
            "weather_clean": prepare_weather(raw_weather),
        }
    )
    in_range_count = when(
        col("year").between(study.first_year, study.last_year), col("review_rows")
    )
    pre_dedupe = yearly_counts.agg(
        F.sum("review_rows").alias("city_reviews"),
        F.sum(in_range_count).alias("in_years"),
    )
    is_active = col("kept") >= study.min_reviews
    post_dedupe = (
        daily_demand(study_reviews)
        .groupBy("business_id")
        .agg(F.sum("daily_review_count").alias("kept"), count("*").alias("days"))
        .agg(
            F.sum("kept").alias("kept"),
            count_if(is_active).alias("active_restaurants"),
            F.sum(when(is_active, col("kept"))).alias("active_reviews"),
            F.sum(when(is_active, col("days"))).alias("daily_demand"),
        )
    )
    counts = profiling.combine_single_rows(
        [source_counts, pre_dedupe, post_dedupe]
    ).fillna(0)
    counts = counts.withColumn("duplicates_removed", col("in_years") - col("kept"))
    return profiling.unpivot_stage_counts(counts, FUNNEL_STAGES)


def feature_audit(
    restaurants: DataFrame,
    demand: DataFrame,
    features: DataFrame,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Summarize a feature build in one row: row counts, coverage, rows missing weather and rows on holidays.

    If `reviews` is not provided, the review count is the sum of the daily counts.
    """
    review_count = (
        zeroifnull(F.sum("daily_review_count"))
        if reviews is None
        else reviews.agg(count("*")).scalar()
    )
    demand_stats = demand.agg(
        review_count.alias("total_reviews"), count("*").alias("total_daily_demand_rows")
    )
    feature_stats = features.agg(
        count("*").alias("total_feature_rows"),
        count_distinct("business_id").alias("restaurants_in_features"),
        *profiling.date_range_aggs("date"),
        count_if(isnull("temp_avg")).alias("rows_missing_weather"),
        count_if(col("is_holiday") == 1).alias("rows_with_holidays"),
    )
    restaurant_stats = restaurants.agg(count("*").alias("total_restaurants"))
    return profiling.combine_single_rows(
        [restaurant_stats, demand_stats, feature_stats]
    )


def business_activity(
    businesses: DataFrame, reviews: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Reconcile listed and observed review counts and assign a status to every business in either input."""
    listings = deduplicate_businesses(businesses).select(
        "business_id", "review_count", lit(True).alias("is_listed")
    )
    review_stats = (
        distinct_reviews(reviews)
        .groupBy("business_id")
        .agg(
            count("*").alias("observed"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    observed_count = zeroifnull("observed")
    status = (
        when(isnull("is_listed"), "unlisted")
        .when(observed_count == 0, "unreviewed")
        .when(observed_count < study.min_reviews, "quiet")
        .otherwise("active")
    )
    return listings.join(review_stats, "business_id", "full").select(
        "business_id",
        observed_count.alias("observed_reviews"),
        "first_date",
        "last_date",
        col("review_count").alias("listed_review_count"),
        try_subtract("review_count", observed_count).alias("unseen_reviews"),
        status.alias("status"),
    )


def classify_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Classify each duplicate review id as 'identical', 'moved' (different date or business) or 'edited'.

    Duplicates are detected from the id column alone, and review text is hashed with SHA-256 before the join.
    """
    reviews_with_id = reviews.filter(is_non_empty("review_id"))
    counts = profiling.count_by_key(reviews_with_id, ["review_id"])
    duplicate_ids = materialize(counts.filter(col("row_count") > 1).select("review_id"))
    versions = (
        join_lookup(
            reviews_with_id.withColumn("text", unhex(sha2("text", 256))),
            duplicate_ids,
            ["review_id"],
        )
        .groupBy(*schemas.REVIEW_RECORD.names, "text")
        .agg(count("*").alias("copies"), F.min("src_pos").alias("src_pos"))
    )
    demand_key = struct("business_id", parse_date("date").alias("day"))
    is_moved = F.min(demand_key) != F.max(demand_key)
    return versions.groupBy("review_id").agg(
        F.sum("copies").alias("copies"),
        F.min("src_pos").alias("first_src_pos"),
        count("*").alias("versions"),
        when(count("*") == 1, "identical")
        .when(is_moved, "moved")
        .otherwise("edited")
        .alias("kind"),
    )


def arrival_delays(reviews: DataFrame) -> DataFrame:
    """Count the distinct reviews received by each lateness threshold, measured from the end of their week."""
    days_late = datediff(col("received_at").cast("date"), week_start("date")) - 7
    delay_aggs = [
        struct(
            lit(days).alias("waiting_days"),
            count_if(days_late < days).alias("arrived_reviews"),
        )
        for days in ARRIVAL_DELAY_DAYS
    ]
    counts = distinct_reviews(reviews).agg(
        array(*delay_aggs).alias("waits"), count("*").alias("total_reviews")
    )
    exploded = counts.select(inline("waits"), "total_reviews")
    return exploded.withColumn(
        "arrived_share", try_divide("arrived_reviews", "total_reviews")
    )


def find_weather_gaps(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Find weather data gaps within the demand date range, and count the reviews and restaurants each affects."""
    date_range = demand.agg(*profiling.date_range_aggs("date"))
    days = date_range.select(
        explode(sequence(unix_date("start_date"), unix_date("end_date"))).alias("day")
    )
    missing_days = days.join(
        weather.select(unix_date("weather_date").alias("day")), "day", "left_anti"
    )
    # Gaps and islands: day minus row number is constant across consecutive days.
    gap_dates = with_row_number(missing_days, "rank", ["day"]).select(
        date_from_unix_date("day").alias("date"),
        (col("day") - col("rank")).alias("run"),
    )
    gap_dates = materialize(gap_dates)
    demand_by_gap = join_lookup(
        demand, gap_dates, ["date"], spread=["business_id"]
    ).groupBy("run")
    affected_counts = demand_by_gap.agg(
        F.sum("daily_review_count").alias("reviews_affected"),
        count_distinct("business_id").alias("restaurants_affected"),
    )
    gaps = gap_dates.groupBy("run").agg(
        F.min("date").alias("gap_start"),
        F.max("date").alias("gap_end"),
        count("*").cast("int").alias("gap_days"),
    )
    return gaps.join(affected_counts, "run", "left").drop("run").fillna(0)
