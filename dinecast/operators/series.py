"""Daily and weekly demand time series per business.

Reviews are aggregated by day before partitioning by business, so each window partition holds at most
one row per calendar day regardless of data skew. Series are sparse unless noted: a day or week
without reviews has no row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    regr_slope,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from dinecast.functions.dates import iso_year_week, week_start, weeks_between
from dinecast.functions.values import null_if_not_finite, rounded_mean
from dinecast.operators.joins import prefilter_by_batch_keys, semi_join
from dinecast.schemas import BUSINESS_DAY_KEY

TRAILING_DAYS = (7, 14, 30)

# A slope this close to zero is floating-point noise.
_FLAT_SLOPE_TOLERANCE = 1e-9


def daily_demand(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count reviews per business and day."""
    return reviews.groupBy(*by, *BUSINESS_DAY_KEY).agg(
        F.count("*").alias("daily_review_count")
    )


def semi_join_businesses(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Keep rows whose `business_id` appears in `other_df`."""
    return semi_join(df, other_df, ["business_id"])


def merge_demand_counts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the stored count to each business and day in `batch`, keeping the stored row as the `before` struct."""
    existing = prefilter_by_batch_keys(stored, batch, BUSINESS_DAY_KEY).select(
        *BUSINESS_DAY_KEY, struct("*").alias("before")
    )
    total = col("daily_review_count") + zeroifnull("before.daily_review_count")
    return batch.join(existing, list(BUSINESS_DAY_KEY), "left").withColumn(
        "daily_review_count", total
    )


def add_daily_lag(demand: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the count from each business's previous day with reviews, across any gap; null on its first day."""
    window = Window.partitionBy(*by, "business_id").orderBy("date")
    return demand.withColumn(
        "previous_day_review_count", lag("daily_review_count").over(window)
    )


def add_trailing_means(
    demand: DataFrame,
    by: Sequence[str] = (),
    window_sizes: Sequence[int] = TRAILING_DAYS,
) -> DataFrame:
    """Add moving averages over each business's previous N days with reviews, excluding the current day."""
    window = Window.partitionBy(*by, "business_id").orderBy("date")
    # Differencing a running total costs the same for any window size, unlike a sliding frame.
    prior_total = F.sum("daily_review_count").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = demand.withColumns(
        {"_total": zeroifnull(prior_total), "_days": row_number().over(window) - 1}
    )
    means = {
        f"moving_avg_{size}_day": rounded_mean(
            col("_total") - lag("_total", size, 0).over(window),
            least("_days", lit(size)),
        )
        for size in window_sizes
    }
    return running_totals.withColumns(means).drop("_total", "_days")


def demand_history(demand: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the lag and moving average features."""
    return add_trailing_means(add_daily_lag(demand, by), by)


def add_calendar_day_means(
    demand: DataFrame, window_sizes: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Add yesterday's count and moving averages over the previous N calendar days, treating missing days as 0."""
    window = Window.partitionBy("business_id").orderBy("_day")
    review_sum = F.sum("daily_review_count")
    totals = {
        size: zeroifnull(review_sum.over(window.rangeBetween(-size, -1)))
        for size in (1, *window_sizes)
    }
    means = {f"mean_{size}_days": totals[size] / size for size in window_sizes}
    with_epoch_day = demand.withColumn("_day", unix_date("date"))
    return with_epoch_day.withColumns(
        {"yesterday_review_count": totals[1], **means}
    ).drop("_day")


def detect_demand_spikes(
    demand: DataFrame, window_size: int = 7, factor: int = 3
) -> DataFrame:
    """Return days with at least `factor` times the unrounded mean count of the previous `window_size` active days."""
    window = (
        Window.partitionBy("business_id").orderBy("date").rowsBetween(-window_size, -1)
    )
    count = col("daily_review_count")
    total = col("total")
    return (
        demand.withColumns(
            {"total": F.sum(count).over(window), "days": F.count("*").over(window)}
        )
        .filter((col("days") == window_size) & (count * window_size >= total * factor))
        .select(
            *BUSINESS_DAY_KEY,
            count,
            rounded_mean(total, col("days")).alias(f"moving_avg_{window_size}_day"),
        )
    )


def weekly_demand(demand: DataFrame) -> DataFrame:
    """Aggregate review counts per business and week (Monday to Sunday), and add two lagged counts.

    `prev_week_review_count` comes from the previous week with reviews, across any gap.
    `last_week_review_count` comes from exactly one week earlier and may be 0. Both are null in a
    business's first week.
    """
    window = Window.partitionBy("business_id").orderBy("week_start")
    prev_count = lag("weekly_review_count").over(window)
    weeks_since_prev = weeks_between("week_start", lag("week_start").over(window))
    return (
        # Repartition up front so the aggregate and the window share one shuffle.
        demand.repartition("business_id")
        .groupBy("business_id", week_start("date").alias("week_start"))
        .agg(
            F.sum("daily_review_count").alias("weekly_review_count"),
            F.count("*").cast("int").alias("active_days"),
        )
        .withColumns(
            {
                **iso_year_week("week_start"),
                "prev_week_review_count": prev_count,
                "weeks_since_previous": weeks_since_prev,
                "last_week_review_count": when(weeks_since_prev > 1, 0).otherwise(
                    prev_count
                ),
            }
        )
    )


def fill_missing_weeks(weekly: DataFrame) -> DataFrame:
    """Zero-fill missing weeks between each business's first and last active week.

    `quiet_weeks` counts consecutive weeks without reviews, up to and including the current week.
    Each active week is exploded to cover the gap after it, which avoids a calendar join.
    """
    next_active_week = lead("week_start").over(
        Window.partitionBy("business_id").orderBy("week_start")
    )
    offset = col("quiet_weeks")
    count = col("weekly_review_count")
    last_week_count = (
        when(offset == 0, col("last_week_review_count"))
        .when(offset == 1, count)
        .otherwise(0)
    )
    return (
        weekly.withColumn(
            "run", zeroifnull(weeks_between(next_active_week, "week_start") - 1)
        )
        .withColumn("quiet_weeks", explode(sequence(lit(0), "run")))
        .select(
            "business_id",
            date_add("week_start", offset * 7).alias("week_start"),
            when(offset == 0, count).otherwise(0).alias("weekly_review_count"),
            last_week_count.alias("last_week_review_count"),
            offset,
        )
    )


def compute_demand_trends(dense_weeks: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each business's gap-filled weekly series, in reviews per week per week."""
    week_number = floor(unix_date("week_start") / 7)
    trend_stats = dense_weeks.groupBy("business_id").agg(
        F.count("*").alias("week_count"),
        avg("weekly_review_count").alias("mean_weekly_reviews"),
        regr_slope("weekly_review_count", week_number).alias("slope"),
    )
    slope = col("slope")
    trend = (
        when(slope > 0, "growing").when(slope < 0, "fading").when(slope == 0, "flat")
    )
    thresholded = trend_stats.withColumn(
        "slope", when(F.abs(slope) <= _FLAT_SLOPE_TOLERANCE, 0.0).otherwise(slope)
    )
    return thresholded.withColumn("trend", trend)


def ratings_as_of_week(reviews: DataFrame) -> DataFrame:
    """Return each business's weekly demand with its point-in-time review count and mean rating as of Monday.

    A review becomes available on the first Monday after it was both written and received. It contributes one
    entry to the week it was written and one to the week it became available, so a running total replaces an
    as-of join.
    """
    event_week = week_start("date").alias("written")
    available_week = date_add(
        week_start(greatest("date", col("received_at").cast("date"))), 7
    ).alias("known")
    stars = null_if_not_finite("stars")
    review_stats = reviews.groupBy("business_id", event_week, available_week).agg(
        F.count("*").alias("reviews"),
        F.count(stars).alias("rated"),
        F.sum(stars).alias("star_sum"),
    )
    entries = review_stats.select(
        "*", posexplode(array("written", "known")).alias("entry", "week_start")
    )
    is_demand = col("entry") == 0
    metric_cols = ("reviews", "rated", "star_sum")
    weekly = entries.groupBy("business_id", "week_start").agg(
        F.sum(when(is_demand, col("reviews"))).alias("weekly_review_count"),
        *[F.sum(when(~is_demand, col(name))).alias(name) for name in metric_cols],
    )
    window = (
        Window.partitionBy("business_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    known_count, rated_count, star_sum = (
        F.sum(name).over(window) for name in metric_cols
    )
    return weekly.select(
        "business_id",
        "week_start",
        "weekly_review_count",
        zeroifnull(known_count).alias("known_review_count"),
        try_divide(star_sum, rated_count).alias("known_stars"),
    ).filter(isnotnull("weekly_review_count"))
