"""Incrementally update daily demand and demand spikes. Late-arriving reviews always count towards their event date."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest
from pyspark.sql.streaming import DataStreamReader

from dinecast import schemas
from dinecast.operators.changes import get_changed_rows
from dinecast.operators.series import (
    merge_demand_counts,
    detect_demand_spikes,
    semi_join_businesses,
)
from dinecast.plans.records import filter_valid_reviews
from dinecast.schemas import BUSINESS_DAY_KEY
from dinecast.sources.versioned import KeyedTable
from dinecast.streaming.inbox import INCOMING_REVIEW_SCHEMA, ReviewDeduplicationJob
from dinecast.workspace import materialize

_DEMAND_SCHEMA = schemas.columns(
    schemas.DAILY_DEMAND, last_received_at=schemas.TIMESTAMP
)
_SPIKES_SCHEMA = schemas.columns(schemas.DAILY_DEMAND, moving_avg_7_day=schemas.DOUBLE)


def read_series_as_of(
    table: KeyedTable, businesses: DataFrame, version: int
) -> DataFrame:
    """Read the given businesses' daily rows as of `version`. A later grouping by business can reuse the read's shuffle."""
    return table.read(
        version, by="business_id", pick=lambda df: semi_join_businesses(df, businesses)
    )


class DailyDemandStream(ReviewDeduplicationJob):
    """Aggregates deduplicated Parquet reviews into daily counts in `demand`. Each batch upserts only changed days."""

    unstaged = ("review_id", "src_pos")

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.demand = KeyedTable(
            spark, f"{output_dir}/daily_demand", _DEMAND_SCHEMA, BUSINESS_DAY_KEY
        )

    def reviews(self, reader: DataStreamReader) -> DataFrame:
        return filter_valid_reviews(
            reader.schema(INCOMING_REVIEW_SCHEMA).parquet(self.inbox)
        )

    def process(
        self, batch_df: DataFrame, version: int, dates: DataFrame | None = None
    ) -> None:
        """Merge the batch into the daily counts. Passing its precomputed `dates` avoids an extra scan of the batch."""
        batch_counts = batch_df.groupBy(*BUSINESS_DAY_KEY).agg(
            count("*").alias("daily_review_count"),
            F.max("received_at").alias("last_received_at"),
        )
        last_received_at = greatest("last_received_at", "before.last_received_at")
        merged_counts = merge_demand_counts(
            batch_counts,
            self.demand.read_near(
                batch_df if dates is None else dates, up_to=version - 1
            ),
        )
        self.demand.upsert(
            merged_counts.withColumn("last_received_at", last_received_at), version
        )


class DemandSpikeStream(DailyDemandStream):
    """Also maintains `spikes`, the days with demand far above the moving average. Late reviews may add or retract a spike."""

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.spikes = KeyedTable(
            spark, f"{output_dir}/spikes", _SPIKES_SCHEMA, BUSINESS_DAY_KEY
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        # Get the batch's distinct businesses and dates in one pass. Each row has a null in the other column.
        batch_keys = materialize(
            batch_df.groupingSets([["business_id"], ["date"]], *BUSINESS_DAY_KEY)
            .count()
            .drop("count")
        )
        businesses, dates = (
            batch_keys.select(name).dropna() for name in BUSINESS_DAY_KEY
        )
        super().process(batch_df, version, dates)

        daily_counts = read_series_as_of(
            replace(self.demand, schema=schemas.DAILY_DEMAND), businesses, version
        )
        current_spikes = materialize(detect_demand_spikes(daily_counts))
        stored_spikes = read_series_as_of(self.spikes, businesses, version - 1)
        retracted_spikes = stored_spikes.join(
            current_spikes, list(BUSINESS_DAY_KEY), "left_anti"
        )
        self.spikes.upsert(
            get_changed_rows(current_spikes, stored_spikes, BUSINESS_DAY_KEY),
            version,
            withdraw=retracted_spikes,
        )
