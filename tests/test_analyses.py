"""Test the market analyses and audits on a small dataset with hand-calculated expected values."""

import math
from datetime import date, datetime

import pytest

from dinecast.config import Study
from dinecast.queries import cohorts, insights, predictions, quality, series
from tests.support import assert_rows_equal, write_tables

STUDY = Study(first_year=2018, min_reviews=1)

# Reviews per day. All dates are Thursdays except February 15 (Friday) and 16 (Saturday); February 14 is a holiday.
DEMAND = {
    "pizza": {
        "2018-06-07": 1,
        "2018-06-14": 2,
        "2018-06-21": 4,
        "2019-02-07": 2,
        "2019-02-14": 6,
        "2019-02-16": 1,
    },
    "thai": {"2019-02-07": 1, "2019-02-14": 1},
    "far": {"2019-02-15": 2},
}


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    def make_business(
        business_id: str,
        latitude: float,
        stars: float,
        categories: str,
        city: str = "Philadelphia",
    ) -> dict:
        location = {
            "city": city,
            "state": "PA",
            "latitude": latitude,
            "longitude": -75.0,
        }
        return {
            "business_id": business_id,
            "stars": stars,
            "review_count": 10,
            "categories": categories,
            **location,
        }

    def make_review(
        review_id: str, business_id: str | None, day: str, **overrides: object
    ) -> dict:
        ids = {"review_id": review_id, "business_id": business_id}
        return {
            **ids,
            "date": day,
            "received_at": datetime.fromisoformat(day),
            **overrides,
        }

    businesses = [
        make_business("pizza", 40.0, 4.5, "Restaurants, Pizza,pizza"),
        make_business("thai", 40.001, 3.0, " Thai ,Restaurants,, Pizza Ovens"),
        make_business("far", 41.0, math.nan, "Restaurants"),
        make_business("shop", 40.0, 5.0, "", "Erie"),
    ]
    reviews = [
        make_review(f"{business_id} {day} {i}", business_id, day)
        for business_id, daily_counts in DEMAND.items()
        for day, count in daily_counts.items()
        for i in range(count)
    ]
    reviews += [
        make_review("late", "ghost", "2019-02-14", received_at=datetime(2019, 2, 25)),
        make_review("thai 2019-02-07 0", "thai", "2019-02-07"),
        make_review(
            "thai 2019-02-14 0", "thai", "2019-02-14", text="A made-up second thought"
        ),
        make_review("far 2019-02-15 0", None, "2019-02-15"),
    ]
    baseline_weather = dict.fromkeys(
        ["2018-06-07", "2018-06-14", "2018-06-21", "2019-02-16"], (70.0, 0.0)
    )
    weather_by_day = {
        **baseline_weather,
        "2019-02-07": (31.0, 0.1),
        "2019-02-14": (32.0, 0.2),
    }
    weather_days = [
        {"time": day, "precipitation_sum": precipitation, "weather_code": 1}
        | {f"temperature_2m_{stat}": temperature for stat in ("max", "mean", "min")}
        for day, (temperature, precipitation) in weather_by_day.items()
    ]
    csv_lines = [
        "",
        "",
        "",
        "time,temperature_2m_mean,precipitation_sum (inch)",
        "2019-02-13,40,0",
        "2019-02-14,41,1",
    ]
    weather_lines = [
        {"city": "Philadelphia", "state": state, "line": line}
        for state in ("PA", "MS")
        for line in csv_lines
    ]
    tables = {
        "businesses": businesses,
        "reviews": reviews,
        "weather_days": weather_days,
        "weather_lines": weather_lines,
    }
    return write_tables(tmp_path_factory.mktemp("town"), **tables)


def test_holiday_lift_uses_eight_matching_weekdays_as_baseline(spark, town):
    lifts = insights.holiday_lift(spark, town, STUDY).collect()
    valentines_day = date(2019, 2, 14)
    assert len(lifts) == 3 * 16
    expected = [
        (cuisine, valentines_day, 7, 3 / 8, 56 / 3) for cuisine in ("all", "pizza")
    ] + [("thai", valentines_day, 1, 1 / 8, 8.0)]
    assert_rows_equal([row for row in lifts if row.lift is not None], expected)


def test_weather_effect_uses_dry_mild_days_as_baseline(spark, town):
    assert_rows_equal(
        insights.weather_effect_by_cuisine(spark, town, STUDY).filter(
            "cuisine != 'pizza'"
        ),
        [
            ("all", "dry", 0, 4, 8, 2.0, 1.0),
            ("all", "light", 1, 1, 3, 3.0, 1.5),
            ("all", "heavy", 0, 1, 7, 7.0, 3.5),
        ]
        + [("thai", "dry", 0, 4, 0, 0.0, None)]
        + [
            ("thai", "light", 1, 1, 1, 1.0, None),
            ("thai", "heavy", 0, 1, 1, 1.0, None),
        ],
    )


def test_aggregates_demand_by_season_and_weekday(spark, town):
    seasonal_df = (
        insights.seasonal_cuisine_demand(spark, town, STUDY)
        .filter("cuisine = 'all'")
        .drop("cuisine")
    )
    assert_rows_equal(
        seasonal_df,
        [
            (2018, "summer", 7, 1, 0.0, 1.0, True),
            (2019, "winter", 13, 3, 1 / 13, 1.0, True),
        ],
    )
    weekday_df = (
        insights.weekday_cuisine_demand(spark, town, STUDY)
        .filter("cuisine = 'all'")
        .drop("cuisine")
    )
    assert_rows_equal(
        weekday_df,
        [(4, "Thursday", 17, 0.85), (5, "Friday", 2, 0.1), (6, "Saturday", 1, 0.05)],
    )


def test_groups_restaurants_by_competitor_count_and_relative_rating(spark, town):
    assert_rows_equal(
        insights.demand_by_competition(spark, town, STUDY),
        [
            ("1-4", "above", 1, 16, 16.0, 16.0),
            ("1-4", "below", 1, 2, 2.0, 2.0),
            ("0", "unknown", 1, 2, 2.0, 2.0),
        ],
    )


def test_same_city_name_in_another_state_has_weather_but_no_reviews(spark, town):
    assert_rows_equal(
        insights.city_weather_demand(spark, town).drop("city", "date"),
        [
            ("PA", 40.0, 0.0, 0, 0),
            ("PA", 41.0, 1.0, 7, 2),
            ("MS", 40.0, 0.0, 0, 0),
            ("MS", 41.0, 1.0, 0, 0),
        ],
    )


def test_weather_gaps_span_year_boundary(spark, town):
    assert_rows_equal(
        quality.weather_gaps(spark, town, STUDY),
        [
            (date(2018, 6, 8), date(2018, 6, 13), 6, 0, 0),
            (date(2018, 6, 15), date(2018, 6, 20), 6, 0, 0),
        ]
        + [
            (date(2018, 6, 22), date(2019, 2, 6), 230, 0, 0),
            (date(2019, 2, 8), date(2019, 2, 13), 6, 0, 0),
        ]
        + [(date(2019, 2, 15), date(2019, 2, 15), 1, 2, 1)],
    )


def test_classifies_duplicate_reviews_as_identical_edited_or_moved(
    spark, town, any_size
):
    assert_rows_equal(
        quality.duplicate_review_report(spark, town),
        [
            ("thai 2019-02-07 0", 2, 16, 1, "identical"),
            ("thai 2019-02-14 0", 2, 17, 2, "edited"),
        ]
        + [("far 2019-02-15 0", 2, 18, 2, "moved")],
    )


def test_businesses_are_reconciled_with_their_reviews(spark, town):
    assert_rows_equal(
        quality.business_activity(spark, town).drop("last_date"),
        [
            ("pizza", 16, date(2018, 6, 7), 10, -6, "active"),
            ("thai", 2, date(2019, 2, 7), 10, 8, "quiet"),
        ]
        + [
            ("far", 2, date(2019, 2, 15), 10, 8, "quiet"),
            ("shop", 0, None, 10, 10, "unreviewed"),
        ]
        + [("ghost", 1, date(2019, 2, 14), None, None, "unlisted")],
    )


def test_review_arriving_eight_days_after_week_end_misses_seven_day_cutoff(spark, town):
    delays = quality.review_arrival_delays(spark, town).collect()
    assert {7, 14} <= {row.waiting_days for row in delays}
    assert_rows_equal(
        delays,
        [(days, 20 + (days > 7), 21, (20 + (days > 7)) / 21) for days, *_ in delays],
    )


def test_counts_each_category_once_per_restaurant(spark, town):
    assert_rows_equal(
        cohorts.category_frequencies(spark, town),
        [("restaurants", 3, 1.0, 1, False), ("pizza", 1, 1 / 3, 2, True)]
        + [("pizza ovens", 1, 1 / 3, 3, True), ("thai", 1, 1 / 3, 4, True)],
    )


def test_calendar_means_include_zero_review_days_and_exclude_current_day(spark, town):
    means_df = series.calendar_day_means(spark, town).filter(
        "business_id = 'pizza' AND date > '2019'"
    )
    assert_rows_equal(
        means_df.drop("business_id", "date"),
        [
            (2, 0, 0.0, 0.0, 0.0),
            (6, 0, 2 / 7, 2 / 14, 2 / 30),
            (1, 0, 6 / 7, 8 / 14, 8 / 30),
        ],
    )


def test_counts_nulls_nans_and_empty_strings_separately(spark, town):
    profile = quality.missing_value_profile(spark, town).collect()
    assert len(profile) == 9 + 10 + 6
    assert_rows_equal(
        [row for row in profile if 0 < row.missing_share < 1],
        [
            ("businesses", "stars", 4, 0, 1, 0, 0.25),
            ("businesses", "categories", 4, 0, 0, 1, 0.25),
        ]
        + [
            ("reviews", "business_id", 24, 1, 0, 0, 1 / 24),
            ("reviews", "text", 24, 23, 0, 0, 23 / 24),
        ],
    )


def test_baselines_on_two_train_weeks_and_three_test_weeks(spark, town):
    # Review counts are 2 and 4 in the training weeks, and 2, 7 and 1 in the test weeks (lagged counts: 4, 2 and 1).
    mean_baseline_metrics = 3, 7 / 3, math.sqrt(7), 1 - 21 / (62 / 3)
    assert_rows_equal(
        predictions.baseline_scores(spark, town, STUDY),
        [("previous_week", 3, 7 / 3, math.sqrt(29 / 3), 1 - 29 / (62 / 3), False)]
        + [
            ("training_mean", *mean_baseline_metrics, True),
            ("restaurant_mean", *mean_baseline_metrics, False),
        ],
    )


def test_drift_is_measured_in_training_standard_deviations(spark, town):
    # The training weeks have lagged review counts of 1 and 2.
    feature_filter = (
        "feature IN ('prev_week_review_count', 'month', 'total_review_count')"
    )
    assert_rows_equal(
        insights.feature_drift(spark, town, STUDY).filter(feature_filter),
        [
            ("prev_week_review_count", 1.5, 7 / 3, 5 / 6 / math.sqrt(0.5), True),
            ("month", 6.0, 2.0, None, True),
        ]
        + [("total_review_count", 10.0, 10.0, None, False)],
    )
