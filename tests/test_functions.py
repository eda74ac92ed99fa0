import math
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, col

from dinecast.functions import cuisines, dates, values
from dinecast.functions.weather import weather_flags
from dinecast.schemas import INT
from tests.support import assert_rows_equal, column, table


def assert_expression_results(
    spark: SparkSession, data_type: str, expression: Column, cases: list[tuple]
) -> None:
    """Evaluate the expression on column `x` and assert the result for each (input, expected) case."""
    input_df = table(spark, f"x {data_type}", [(value,) for value, _ in cases])
    assert column(input_df.select(expression.alias("result")), "result") == [
        expected for _, expected in cases
    ]


def test_parse_date_requires_valid_iso_date_prefix(spark):
    valid = ["2016-02-29", "2016-02-29 23:59:59", "2016-02-29T00:00", "2016-02-29junk"]
    invalid = [
        None,
        "",
        "2015-02-29",
        "2016-2-29",
        "2016-02-9 ",
        "2016",
        " 2016-02-29",
        "+2016-02-2",
        "0000-01-01",
    ]
    cases = [(text, date(2016, 2, 29)) for text in valid] + [
        (text, None) for text in [*invalid, "２０１６-02-29"]
    ]
    assert_expression_results(spark, "string", dates.parse_date("x"), cases)


def test_calendar_functions_match_python_datetime(spark):
    days = [date(2010, 12, 20) + timedelta(offset) for offset in range(4100)]
    calendar_df = table(spark, "x date", [(day,) for day in days]).select(
        "x",
        *dates.date_parts("x").values(),
        *dates.iso_year_week("x").values(),
        dates.week_start("x").alias("monday"),
        dates.day_name("x").alias("name"),
        dates.is_weekend("x").alias("weekend"),
        dates.season("x").alias("season"),
    )
    seasons = ("winter", "spring", "summer", "fall")
    assert_rows_equal(
        calendar_df,
        [
            (
                day,
                day.isoweekday() % 7,
                day.day,
                day.month,
                day.year,
                *day.isocalendar()[:2],
            )
            + (
                day - timedelta(day.weekday()),
                f"{day:%A}",
                int(day.weekday() > 4),
                seasons[day.month % 12 // 3],
            )
            for day in days
        ],
    )


def test_is_holiday_flags_fixed_dates(spark):
    dates_df = table(
        spark,
        "x date",
        [(date(2019, 1, 1) + timedelta(offset),) for offset in range(365)],
    )
    holidays = [
        f"{day:%m-%d}"
        for day in column(dates_df.filter(dates.is_holiday("x") == 1), "x")
    ]
    assert holidays == [
        "01-01",
        "02-14",
        "11-23",
        "11-24",
        "11-25",
        "11-26",
        "12-25",
        "12-26",
    ]


def test_weather_flags_are_zero_at_threshold_and_for_nulls(spark):
    flags = weather_flags("x", "x")
    assert_expression_results(
        spark, "double", flags["has_precipitation"], [(0.0, 0), (0.001, 1), (None, 0)]
    )
    assert_expression_results(
        spark, "double", flags["heavy_precipitation"], [(0.1, 0), (0.11, 1), (None, 0)]
    )
    assert_expression_results(
        spark, "double", flags["is_freezing"], [(32.0, 0), (31.9, 1), (None, 0)]
    )


def test_cuisine_matching_ignores_word_boundaries_and_ascii_case_but_not_accents(spark):
    cases = [
        (
            "pIZZA, Food Delivery Services, Latin American",
            ["pizza", "american", "deli"],
        ),
        ("Middle Eastern,\nThaindian", ["indian", "thai", "middle_eastern"]),
        ("Café, \N{KELVIN SIGN}orean, İndian", []),
        (None, []),
    ]
    assert_expression_results(spark, "string", cuisines.cuisine_names("x"), cases)
    flag_cases = [
        (text, [int(name in matches) for name in cuisines.CUISINE_PATTERNS])
        for text, matches in cases
    ]
    assert_expression_results(
        spark, "string", array(*cuisines.cuisine_flags("x").values()), flag_cases
    )


def test_means_use_half_up_rounding(spark):
    ratios = [
        (total, count) for total in range(1, 400) for count in (7, 16, 30, 80, 400)
    ]
    rounded_df = table(spark, "total long, count long", ratios).select(
        values.rounded_mean(col("total"), col("count")).alias("in_integers"),
        values.round_to(col("total") / col("count")).alias("in_doubles"),
    )
    expected = [
        float((Decimal(total) / count).quantize(Decimal("0.001"), ROUND_HALF_UP))
        for total, count in ratios
    ]
    assert (
        column(rounded_df, "in_integers")
        == column(rounded_df, "in_doubles")
        == expected
    )


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    invalid_cases = [
        (text, None)
        for text in (None, "", "NaN", "Infinity", "1e999", "0x1p3", "5d", "1,5", "-")
    ]
    cases = [("-1.5", -1.5), (" 2 ", 2.0), (".5", 0.5), ("1e2", 100.0), *invalid_cases]
    assert_expression_results(spark, "string", values.parse_number(col("x")), cases)


def test_try_cast_integer_returns_null_for_fractions_and_overflow(spark):
    cases = [
        (3.0, 3),
        (-(2.0**31), -(2**31)),
        (3.5, None),
        (2.0**31, None),
        (math.nan, None),
        (None, None),
    ]
    assert_expression_results(
        spark, "double", values.try_cast_integer(col("x"), INT), cases
    )


def test_array_mode_breaks_ties_by_smallest_value(spark):
    cases = [
        ([61, 3, None, None], 3),
        ([3, 61, 61], 61),
        ([9, -1, 9, -1], -1),
        ([None], None),
        ([], None),
    ]
    assert_expression_results(spark, "array<int>", values.array_mode("x"), cases)


def test_map_labels_returns_null_for_unmapped_values(spark):
    assert_expression_results(
        spark,
        "int",
        values.map_labels("x", {1: "wet", 0: "dry"}),
        [(1, "wet"), (0, "dry"), (2, None)],
    )
