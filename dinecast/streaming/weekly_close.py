"""Streaming aggregation of weekly demand. Each week is published once and is then immutable."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    greatest,
    lit,
    unix_date,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from dinecast import schemas
from dinecast.functions.dates import week_start
from dinecast.operators.rows import union_all
from dinecast.plans.records import filter_valid_reviews
from dinecast.schemas import DATE, INT, LONG, TEXT, TIMESTAMP
from dinecast.sources.versioned import AppendTable
from dinecast.streaming.inbox import INCOMING_REVIEW_SCHEMA, FileStreamJob

# Measured from the week's start, so a week closes seven days after it ends.
CLOSE_AFTER_DAYS = 14

_WEEK_KEY_SCHEMA = schemas.columns(business_id=TEXT, week_start=DATE)
_ON_TIME_SCHEMA = schemas.columns(_WEEK_KEY_SCHEMA, review_id=TEXT, batch=INT)
_LATE_SCHEMA = schemas.columns(
    _WEEK_KEY_SCHEMA, review_id=TEXT, date=DATE, received_at=TIMESTAMP, src_pos=LONG
)
_PUBLISHED_SCHEMA = schemas.columns(_WEEK_KEY_SCHEMA, on_time_reviews=LONG)
_PROGRESS_SCHEMA = schemas.columns(closed_through=INT, first_open_batch=INT)

# Sentinels before and after every valid date, in days since the Unix epoch.
_NO_DAY, _EVERY_DAY = -1_000_000, 4_000_000


class _StreamProgress(NamedTuple):
    """Weeks starting on or before `closed_through` are closed; open weeks have no rows before `first_open_batch`."""

    closed_through: int = _NO_DAY
    first_open_batch: int = 0


class WeeklyCloseStream(FileStreamJob):
    """Publishes each business's weekly review count once the latest `received_at` passes the week's cutoff.

    Lateness is based on each row's `received_at` rather than a watermark, so batch boundaries don't matter,
    and late rows are written to `late` instead of being dropped. Review IDs for open weeks are buffered in
    a table rather than in per-key state, so a business-week can be arbitrarily large.
    """

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.on_time = AppendTable(spark, f"{output_dir}/on_time", _ON_TIME_SCHEMA)
        self.late = AppendTable(spark, f"{output_dir}/late", _LATE_SCHEMA)
        self.published = AppendTable(
            spark, f"{output_dir}/published", _PUBLISHED_SCHEMA
        )
        self.published_at_end = AppendTable(
            spark, f"{output_dir}/published_at_end", _PUBLISHED_SCHEMA
        )
        self.progress = AppendTable(spark, f"{output_dir}/progress", _PROGRESS_SCHEMA)

    def source(self, reader: DataStreamReader) -> DataFrame:
        reviews = filter_valid_reviews(
            reader.schema(INCOMING_REVIEW_SCHEMA).parquet(self.inbox)
        )
        return reviews.withColumn("week_start", week_start("date")).select(
            *_LATE_SCHEMA.names
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        week = unix_date("week_start")
        prev_progress = self._progress_after(version - 1)
        arrival_cutoff = unix_date(col("received_at").cast("date")) - CLOSE_AFTER_DAYS
        late_cutoff = greatest(arrival_cutoff, lit(prev_progress.closed_through))
        self.late.append(batch_df.filter(week <= late_cutoff), version)
        self.on_time.append(
            batch_df.filter(week > late_cutoff).withColumn("batch", lit(version)),
            version,
        )

        closed_through = batch_df.agg(
            coalesce(F.max(late_cutoff), lit(prev_progress.closed_through))
        ).first()[0]
        pending = self._open_rows(prev_progress, version)
        self.published.append(
            _count_weekly_reviews(pending.filter(week <= closed_through)), version
        )
        progress = pending.filter(week > closed_through).agg(
            lit(closed_through).alias("closed_through"),
            coalesce(F.min("batch"), lit(version + 1)).alias("first_open_batch"),
        )
        self.progress.append(progress, version)

    def finish(self) -> None:
        """Process the remaining input, then publish all open weeks. Rows that arrive afterwards are late."""
        self.catch_up()
        version = self.progress.version
        self.published_at_end.append(
            _count_weekly_reviews(
                self._open_rows(self._progress_after(version), version)
            ),
            0,
        )

    def weekly_figures(self) -> DataFrame:
        """Return the published review count and late row count for each business-week; either may be 0."""
        late = self.late.read().select(
            *_WEEK_KEY_SCHEMA.names, lit(1).alias("late_rows")
        )
        combined = union_all(
            [self.published.read(), self.published_at_end.read(), late]
        )
        sums = [
            zeroifnull(F.sum(name)).alias(name)
            for name in ("on_time_reviews", "late_rows")
        ]
        return combined.groupBy(*_WEEK_KEY_SCHEMA.names).agg(*sums)

    def _progress_after(self, version: int) -> _StreamProgress:
        if self.published_at_end.version >= 0:
            return _StreamProgress(_EVERY_DAY, version + 1)
        return _StreamProgress(
            *self.progress.read(after=version - 1, up_to=version).first() or ()
        )

    def _open_rows(self, progress: _StreamProgress, up_to: int) -> DataFrame:
        recent = self.on_time.read(after=progress.first_open_batch - 1, up_to=up_to)
        return recent.filter(
            col("week_start") > date_from_unix_date(lit(progress.closed_through))
        )


def _count_weekly_reviews(on_time: DataFrame) -> DataFrame:
    return on_time.groupBy(*_WEEK_KEY_SCHEMA.names).agg(
        count_distinct("review_id").alias("on_time_reviews")
    )
