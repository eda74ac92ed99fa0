"""Date, week, season and holiday expressions, all independent of the session time zone and locale."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    dayofweek,
    elt,
    extract,
    lit,
    substring,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

from dinecast.functions.values import ColumnOrName, to_flag

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Maps each season to its month numbers.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
}

# Fixed (month, day) holidays: New Year, Valentine's Day, a four-day window that approximates
# Thanksgiving, and Christmas.
HOLIDAYS = ((1, 1), (2, 14), (11, 23), (11, 24), (11, 25), (11, 26), (12, 25), (12, 26))


def parse_date(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if they are invalid."""
    prefix = substring(text, 1, 10)
    parsed_date = prefix.try_cast("date")
    # The cast alone would also accept '2019-1-5', '2019' and the year 0.
    return when(
        (parsed_date.cast("string") == prefix) & (prefix >= "0001"), parsed_date
    )


def date_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Extract the calendar parts of a date. `day_of_week` ranges from 0 (Sunday) to 6 (Saturday)."""
    return {
        "day_of_week": dayofweek(date_col) - 1,
        "day_of_month": dayofmonth(date_col),
        "month": F.month(date_col),
        "year": year(date_col),
    }


def day_name(date_col: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return elt(dayofweek(date_col), *map(lit, DAY_NAMES))


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return to_flag(weekday(date_col) >= 5)


def season(date_col: ColumnOrName) -> Column:
    """Return the season name for the date's month."""
    season_by_month = {
        month: name for name, months in SEASONS.items() for month in months
    }
    return elt(
        F.month(date_col), *[lit(season_by_month[month]) for month in range(1, 13)]
    )


def is_holiday(
    date_col: ColumnOrName, holidays: Iterable[tuple[int, int]] = HOLIDAYS
) -> Column:
    """Return 1 if the date matches one of the (month, day) pairs in any year, otherwise 0."""
    month_day_codes = [100 * month + day_of_month for month, day_of_month in holidays]
    return to_flag(
        (F.month(date_col) * 100 + dayofmonth(date_col)).isin(month_day_codes)
    )


def week_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def iso_year_week(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the ISO 8601 `year` and `week`. For example, 2018-12-31 is in week 1 of 2019."""
    return {"year": extract(lit("YEAROFWEEK"), date_col), "week": weekofyear(date_col)}


def weeks_between(end_date: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Return the number of whole weeks from `start_date` to `end_date`."""
    return (datediff(end_date, start_date) / 7).cast("int")
