"""Validate and deduplicate raw businesses and reviews. IDs are matched exactly, and the first record is kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.functions.dates import parse_date
from dinecast.functions.values import is_non_empty
from dinecast.operators.rows import (
    dedupe_keep_first,
    filter_category,
    nullify_non_finite,
)

# Columns needed when writing reviews but not when counting them.
_REVIEW_DETAIL_COLUMNS = ("user_id", "stars", "useful", "funny", "cool")


def deduplicate_businesses(businesses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the first record per business ID and replace NaN and infinity with null."""
    deduplicated = dedupe_keep_first(
        businesses.filter(is_non_empty("business_id")), [*by, "business_id"]
    )
    return nullify_non_finite(deduplicated).drop("src_pos")


def deduplicate_restaurants(
    businesses: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Filter to restaurant records across all cities, then keep the first per business ID."""
    return deduplicate_businesses(filter_category(businesses, study.category))


def parse_review_dates(reviews: DataFrame) -> DataFrame:
    """Parse the `date` column, dropping reviews where the string does not start with a valid date."""
    return reviews.withColumn("date", parse_date("date")).filter(isnotnull("date"))


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a review ID, a business ID and a valid date. Duplicates are not removed."""
    return parse_review_dates(
        reviews.filter(is_non_empty("review_id") & is_non_empty("business_id"))
    )


def deduplicate_reviews(valid_reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the first record per review ID within each `by` group."""
    return dedupe_keep_first(
        valid_reviews, ["review_id", *by], together=_REVIEW_DETAIL_COLUMNS
    )


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Return the first valid record per review ID."""
    return deduplicate_reviews(filter_valid_reviews(reviews))
