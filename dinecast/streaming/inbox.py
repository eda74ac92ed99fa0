"""File streams over an inbox directory. Completed deliveries are moved into it in order, one subdirectory each.

Files are processed by modification time, which `land_delivery` sets to match filename order.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    struct,
    timestamp_millis,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from dinecast.operators.rows import union_all
from dinecast.schemas import LONG, TEXT, TIMESTAMP, columns
from dinecast.session import default_settings, is_local
from dinecast.sources import files
from dinecast.workspace import materialize, scratch_scope

# Columns that the review-counting jobs read from incoming Parquet files.
INCOMING_REVIEW_SCHEMA = columns(
    src_pos=LONG, review_id=TEXT, business_id=TEXT, date=TEXT, received_at=TIMESTAMP
)

# State holds every review ID ever seen, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class FileStreamJob(ABC):
    """Base class for file streaming jobs that store their checkpoint and tables under `output_dir`.

    Each micro-batch uses its batch ID as the version for every table write, and reads the tables as of
    a specific version. Retries are therefore idempotent: a batch replayed after a failure sees the same
    inputs and completes only the missing writes.

    A backlog is processed in batches of at most `max_batch_bytes`. A larger file gets a batch of its own.
    """

    max_batch_bytes = 16 << 30

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = output_dir
        self._is_catching_up = False

    @abstractmethod
    def source(self, reader: DataStreamReader) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the tables."""

    def stage(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch so its state is committed exactly once, regardless of how often it is read."""
        return materialize(batch_df, self.spark)

    def start(self, **trigger_kwargs: object) -> StreamingQuery:
        """Start the query from its checkpoint, passing `trigger_kwargs` to `DataStreamWriter.trigger`."""
        self._is_catching_up = bool(trigger_kwargs.get("availableNow"))
        # Raise maxFileAge because by default Spark skips files more than a week older than the newest.
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": self.max_batch_bytes,
            "maxFileAge": "36500d",
        }
        stream_df = self.source(self.spark.readStream.options(**options))
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .trigger(**trigger_kwargs)
        )
        # Each shuffle partition opens its own state store, and Spark's default of 200 is too many for one machine.
        local_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with default_settings(
            self.spark,
            STATE_STORE_SETTINGS | (local_settings if is_local(self.spark) else {}),
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self) -> None:
        """Process all files that have landed since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def expected_rows(self, inbox_df: DataFrame) -> DataFrame:
        """Estimate the upcoming run's input from a batch scan of the inbox, for query planning.

        A catch-up run reads only files that arrived after the last committed batch. For a long-running stream,
        the entire inbox is the best available estimate.
        """
        checkpoint_dir = f"{self.folder}/checkpoint"
        commits = [
            log_path.rpartition("/")[2]
            for log_path in files.glob(self.spark, f"{checkpoint_dir}/commits/*")
        ]
        last_batch_id = max(
            (int(name) for name in commits if name.isdigit()), default=None
        )
        if last_batch_id is None or not self._is_catching_up:
            return inbox_df
        # Spark's file source log lists each batch's files as JSON lines after a version header.
        log_path = f"{checkpoint_dir}/sources/0/{last_batch_id}"
        source_log = (
            files.read_text(self.spark, log_path)
            or files.read_text(self.spark, f"{log_path}.compact")
            or ""
        )
        latest_mtime_ms = max(
            (json.loads(line)["timestamp"] for line in source_log.splitlines()[1:]),
            default=-1,
        )
        return inbox_df.filter(
            col("_metadata.file_modification_time")
            > timestamp_millis(lit(latest_mtime_ms))
        )

    def _run_batch(self, batch_df: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            self.process(self.stage(batch_df), version)


class ReviewDeduplicationJob(FileStreamJob):
    """Deduplicates reviews by ID, keeping the record with the lowest `src_pos` in the batch where the ID first appears.

    The state counts occurrences of each ID, so an ID is new if all of them are in the current batch. Unlike
    `dropDuplicates`, this picks a record deterministically and pre-aggregates hot keys before the shuffle. There is
    no watermark because duplicates can arrive arbitrarily late.
    """

    # Columns needed for deduplication but not by `process`, dropped before the batch is materialized.
    unstaged: tuple[str, ...] = ()

    @abstractmethod
    def reviews(self, reader: DataStreamReader) -> DataFrame:
        """Return the review stream before deduplication, with `review_id`, `src_pos` and the columns `process` needs."""

    def source(self, reader: DataStreamReader) -> DataFrame:
        reviews = self.reviews(reader)
        return union_all(
            [reviews, reviews.groupBy("review_id").agg(count("*").alias("_copies"))]
        )

    def stage(self, batch_df: DataFrame) -> DataFrame:
        first_record = min_by(
            struct(*batch_df.drop("review_id", "_copies").columns), "src_pos"
        ).alias("_first")
        is_new = (count("src_pos") == F.max("_copies")).alias("_is_new")
        deduplicated = batch_df.groupBy("review_id").agg(first_record, is_new)
        return super().stage(
            deduplicated.filter("_is_new")
            .select("review_id", "_first.*")
            .drop(*self.unstaged)
        )


def land_delivery(spark: SparkSession, delivery_dir: str, inbox: str) -> None:
    """Move a completed delivery into the inbox, setting modification times so its files are read in filename order."""
    files.touch_in_order(spark, files.list_part_files(spark, delivery_dir))
    files.move(
        spark, delivery_dir, f"{inbox}/{delivery_dir.rstrip('/').rpartition('/')[2]}"
    )


def replay(
    df: DataFrame,
    order_col: str,
    inbox: str,
    num_deliveries: int = 3,
    write: Callable[[DataFrame, str], None] | None = None,
) -> Iterator[str]:
    """Replay a table into an inbox as roughly equal deliveries in `order_col` order, yielding each name after it lands.

    Use this to backfill a streaming job. Each delivery is written to a staging directory, by default as Parquet files
    range-partitioned by `order_col`, and then moved into the inbox.
    """
    write = write or (
        lambda delivery_df, path: delivery_df.repartitionByRange(
            order_col
        ).write.parquet(path)
    )
    quantiles = [index / num_deliveries for index in range(1, num_deliveries + 1)]
    # Cast to strings so timestamps round-trip through Python without time zone conversion.
    bounds = (
        df.agg(percentile_approx(order_col, quantiles).cast("array<string>")).first()[0]
        or []
    )
    split_points = [
        lit(bound).cast(df.schema[order_col].dataType) for bound in bounds[:-1]
    ]
    for index in range(len(split_points) + 1):
        delivery_df = (
            df.filter(col(order_col) > split_points[index - 1]) if index else df
        )
        delivery_df = (
            delivery_df.filter(col(order_col) <= split_points[index])
            if index < len(split_points)
            else delivery_df
        )
        name = f"delivery-{index:05d}"
        write(delivery_df, f"{inbox}-staging/{name}")
        land_delivery(df.sparkSession, f"{inbox}-staging/{name}", inbox)
        yield name
