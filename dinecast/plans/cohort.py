"""Cohort selection: a city's restaurants that meet the minimum review count in the study period.

Reviews are processed in four steps, and the order affects the result:

1. Keep valid reviews of the city's restaurants.
2. Filter to the study years.
3. Deduplicate by review id, keeping the first record.
4. Keep restaurants that still meet the minimum review count.

As a result, a review first dated 2012 and then edited to 2014 is included, and duplicates never make a
restaurant active. Functions take the `listings` of one city. Given listings for multiple cities and
`by=CITY_KEY`, they select each city's cohort independently, without extra passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.functions.values import is_non_empty
from dinecast.operators.joins import join_lookup
from dinecast.operators.rows import (
    conform_to_schema,
    filter_category,
    filter_location,
    filter_year_range,
    nullify_empty_strings,
)
from dinecast.operators.series import daily_demand
from dinecast.plans.records import (
    deduplicate_businesses,
    deduplicate_reviews,
    filter_valid_reviews,
)
from dinecast.workspace import materialize


class Cohort(NamedTuple):
    """The cleaned restaurants and their cleaned reviews."""

    restaurants: DataFrame
    reviews: DataFrame


class CohortDemand(NamedTuple):
    """The cleaned restaurants and their daily review counts."""

    restaurants: DataFrame
    demand: DataFrame


def select_restaurant_listings(
    businesses: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select restaurant records with a non-empty id, city and state, including duplicates."""
    has_required_fields = (
        is_non_empty("business_id") & is_non_empty("city") & is_non_empty("state")
    )
    return filter_category(businesses, study.category).filter(has_required_fields)


def select_city_listings(
    businesses: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select the restaurant listings in the study's city."""
    return filter_location(
        select_restaurant_listings(businesses, study), study.city, study.state
    )


def join_reviews_to_listings(
    reviews: DataFrame, listings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return valid reviews of listed businesses, once per `by` group that lists the business (step 1)."""
    listing_keys = materialize(listings.select("business_id", *by).distinct())
    return filter_valid_reviews(join_lookup(reviews, listing_keys, ["business_id"]))


def select_study_reviews(
    reviews: DataFrame,
    listings: DataFrame,
    study: Study = DEFAULT_STUDY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply steps 1 to 3 and conform to the cleaned schema. Years are filtered first for predicate pushdown."""
    reviews_in_range = filter_year_range(
        reviews, "date", study.first_year, study.last_year
    )
    deduped = deduplicate_reviews(
        join_reviews_to_listings(reviews_in_range, listings, by), by
    )
    return nullify_empty_strings(conform_to_schema(deduped, schemas.REVIEWS, by))


def filter_min_activity(
    study_reviews: DataFrame,
    listings: DataFrame,
    study: Study = DEFAULT_STUDY,
    by: Sequence[str] = (),
) -> Cohort:
    """Keep restaurants that meet the minimum review count, along with their reviews (step 4).

    `study_reviews` is read twice, so it should be materialized.
    """
    keys = [*by, "business_id"]
    active_keys = _get_active_keys(study_reviews, keys, count("*"), study)
    active_reviews = join_lookup(
        study_reviews, active_keys, keys, "left_semi", spread=["review_id"]
    )
    return Cohort(
        clean_restaurants(listings, by).join(active_keys, keys, "left_semi"),
        active_reviews.select(*study_reviews.columns),
    )


def prepare_cohort(
    listings: DataFrame,
    reviews: DataFrame,
    study: Study = DEFAULT_STUDY,
    by: Sequence[str] = (),
) -> Cohort:
    """Build the cohort's restaurant and review tables."""
    return filter_min_activity(
        materialize(select_study_reviews(reviews, listings, study, by)),
        listings,
        study,
        by,
    )


def prepare_cohort_demand(
    listings: DataFrame,
    reviews: DataFrame,
    study: Study = DEFAULT_STUDY,
    by: Sequence[str] = (),
) -> CohortDemand:
    """Build the cohort with daily counts instead of individual reviews, in one pass over four review columns."""
    keys = [*by, "business_id"]
    demand = materialize(
        daily_demand(select_study_reviews(reviews, listings, study, by), by)
    )
    active_keys = _get_active_keys(demand, keys, F.sum("daily_review_count"), study)
    return CohortDemand(
        *[
            df.join(active_keys, keys, "left_semi")
            for df in (clean_restaurants(listings, by), demand)
        ]
    )


def clean_restaurants(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the first listing of each restaurant, active or not, and conform it to the cleaned schema."""
    return nullify_empty_strings(
        conform_to_schema(deduplicate_businesses(listings, by), schemas.RESTAURANTS, by)
    )


def _get_active_keys(
    df: DataFrame, keys: Sequence[str], review_count: Column, study: Study
) -> DataFrame:
    counts = df.groupBy(*keys).agg(review_count.alias("reviews"))
    return materialize(counts.filter(col("reviews") >= study.min_reviews).select(*keys))
