"""Tests for streaming job state across micro-batches and recovery from mid-batch failures."""

import re
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from dinecast.models.evaluation import split_train_test
from dinecast.models.regressors import assemble_features, fit_boosted_trees, predict
from dinecast.operators import joins
from dinecast.queries import inputs
from dinecast.schemas import PREDICTIONS
from dinecast.sources.lines import write_lines
from dinecast.sources.tables import read_table
from dinecast.streaming.cohort import DailyFeatureStream
from dinecast.streaming.demand import (
    DailyDemandStream,
    DemandSpikeStream,
    read_series_as_of,
)
from dinecast.streaming.inbox import FileStreamJob, replay
from dinecast.streaming.ingest import ReviewIngestStream
from dinecast.streaming.weekly_close import WeeklyCloseStream
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    column,
    get_executed_plan,
    settings,
    table,
    write_input_table,
    write_tables,
)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "job")


@pytest.fixture
def deliver():
    """Return a helper that writes and processes (review_id, date, received_at) inbox rows for one business."""
    file_counter = count()

    def write_and_process(job: FileStreamJob, *reviews: tuple[str, str, str]) -> None:
        rows = [
            {
                "review_id": review_id,
                "business_id": "a",
                "date": day,
                "received_at": datetime.fromisoformat(received_at),
            }
            for review_id, day, received_at in reviews
        ]
        file_index = next(file_counter)
        write_input_table(
            Path(job.inbox, f"{file_index}.parquet"),
            "reviews",
            rows,
            first_pos=1000 * file_index,
        )
        job.catch_up()

    return write_and_process


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet, in write order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def run_with_injected_failure(job: FileStreamJob, batches, failing_table) -> None:
    """Process all batches, making the first attempt at the first batch fail when it writes `failing_table`."""
    next(batches)
    blocking_file = Path(failing_table.path)
    blocking_file.parent.mkdir(exist_ok=True)
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    blocking_file.unlink()
    for _ in batches:
        job.catch_up()


@pytest.mark.parametrize(
    ("job_type", "order", "result", "statement"),
    [
        (
            DailyDemandStream,
            "src_pos",
            lambda job: job.demand.read(),
            "stream_daily_demand",
        ),
        (
            WeeklyCloseStream,
            "received_at",
            lambda job: job.finish() or job.weekly_figures(),
            "stream_weekly_close",
        ),
    ],
)
def test_backlog_is_processed_in_bounded_batches(
    spark, odd_data_dir, folders, job_type, order, result, statement
):
    job = job_type(spark, *folders)
    job.max_batch_bytes = 1
    three_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, three_partition_conf):
        list(replay(read_table(spark, odd_data_dir, "reviews"), order, job.inbox, 2))
        job.catch_up()
    assert len(list(Path(job.folder, "checkpoint", "commits").glob("[0-9]"))) == 6
    assert_matches_sql(result(job), statement, odd_data_dir)


def test_weeks_are_published_exactly_once_after_failure(spark, odd_data_dir, folders):
    job = WeeklyCloseStream(spark, *folders)
    batches = replay(
        read_table(spark, odd_data_dir, "reviews"), "received_at", job.inbox, 5
    )
    run_with_injected_failure(job, batches, job.progress)
    job.finish()
    job.finish()
    assert_matches_sql(job.weekly_figures(), "stream_weekly_close", odd_data_dir)


def test_ingest_line_counts_reconcile_after_failure(spark, odd_data_dir, folders):
    job = ReviewIngestStream(spark, *folders)
    lines_df = read_table(spark, odd_data_dir, "review_lines")
    run_with_injected_failure(
        job, replay(lines_df, "src_pos", job.inbox, 2, write_lines), job.line_counts
    )
    Path(job.inbox, "last.json").write_text("a made-up line that is no JSON\n")
    job.catch_up()

    assert_matches_sql(job.reviews.read(), "stream_review_ingest", odd_data_dir)
    reasons = column(job.quarantine.read(), "reason")
    assert set(reasons) == {
        "malformed",
        "missing_review_id",
        "missing_business_id",
        "invalid_date",
    }
    totals_df = (
        job.line_counts.read().groupBy().sum("lines", "blank", "quarantined", "stored")
    )
    assert_rows_equal(
        totals_df, [(lines_df.count() + 1, 2, len(reasons), job.reviews.read().count())]
    )


def test_late_reviews_create_update_and_retract_spike(spark, folders, deliver):
    job = DemandSpikeStream(spark, *folders)
    received_at = "2020-01-01"
    spike_key = ("a", date(2019, 1, 8))
    baseline_reviews = [
        (f"r{day}", f"2019-01-0{day}", received_at) for day in range(2, 8)
    ]
    deliver(
        job,
        *baseline_reviews,
        *[(review_id, "2019-01-08", received_at) for review_id in "wxyz"],
    )
    assert job.spikes.read().isEmpty()
    deliver(
        job,
        ("seventh day", "2019-01-01", received_at),
        ("w", "2019-01-02", "2021-01-01"),
    )
    assert_rows_equal(job.spikes.read(), [(*spike_key, 4, 1.0)])
    deliver(
        job, ("late", "2019-01-02", received_at), ("late", "2019-01-08", received_at)
    )
    assert_rows_equal(job.spikes.read(), [(*spike_key, 4, 1.143)])
    deliver(
        job, ("later", "2019-01-02", received_at), ("latest", "2019-01-03", received_at)
    )
    assert job.spikes.read().isEmpty()
    assert set(column(job.demand.read(), "last_received_at")) == {datetime(2020, 1, 1)}


def test_spike_detection_scans_and_shuffles_daily_demand_once(
    spark, folders, deliver, as_if_large, written_plans
):
    job = DemandSpikeStream(spark, *folders)
    received_at = "2020-01-01"
    baseline_reviews = [
        (f"r{day}", f"2018-12-0{day}", received_at) for day in range(1, 8)
    ]
    invalid_reviews = [
        (None, "2019-01-08", received_at),
        ("", "2019-01-08", received_at),
        ("undated", None, received_at),
        ("odd", "2019-02-30", received_at),
    ]
    deliver(
        job,
        *baseline_reviews,
        *[(review_id, "2019-01-08", received_at) for review_id in "xyy"],
    )
    deliver(job, *invalid_reviews, *baseline_reviews)
    written_plans.clear()
    deliver(
        job,
        *invalid_reviews,
        *[(review_id, "2019-01-08", received_at) for review_id in "yz"],
    )

    assert_rows_equal(job.spikes.read(), [("a", date(2019, 1, 8), 3, 1.0)])
    (plan,) = [plan for plan in written_plans if "Window" in plan]
    (demand_scan,) = re.findall(r"FileScan parquet \[[^]]*date#[^]]*", plan)
    assert "last_received_at" not in demand_scan
    assert not re.search(r"Exchange hashpartitioning\([^)]*date#", plan)


def test_week_closes_exactly_at_cutoff_and_published_count_is_immutable(
    spark, folders, deliver
):
    job = WeeklyCloseStream(spark, *folders)
    week_start = date(2019, 1, 7)
    deliver(
        job, ("r", "2019-01-07", "2019-01-07"), ("next", "2019-01-14", "2019-01-14")
    )
    deliver(
        job,
        ("r", "2019-01-08", "2019-01-20"),
        ("s", "2019-01-13", "2019-01-20 23:59:59"),
    )
    assert job.published.read().isEmpty()
    deliver(job, ("t", "2019-01-13", "2019-01-21"), ("t", "2019-01-13", "2019-01-21"))
    assert_rows_equal(job.published.read(), [("a", week_start, 2)])
    job.finish()
    deliver(job, ("after the end", "2019-01-15", "2019-01-22"))
    assert_rows_equal(
        job.weekly_figures(),
        [("a", week_start, 2, 2), ("a", week_start + timedelta(7), 1, 1)],
    )


def test_incremental_features_match_full_build_after_each_batch(
    spark, odd_data_dir, folders, tmp_path
):
    def read_rows(table_name: str) -> list[dict]:
        return (
            pq.read_table(f"{odd_data_dir}/{table_name}.parquet")
            .sort_by("src_pos")
            .to_pylist()
        )

    businesses_df = read_table(spark, odd_data_dir, "businesses")
    weather_df = inputs.weather(spark, odd_data_dir)
    job = DailyFeatureStream(spark, *folders, businesses_df, weather_df)
    static_tables = {name: read_rows(name) for name in ("businesses", "weather_days")}
    reviews = read_rows("reviews")
    for start, end in ((0, 700), (700, 1200)):
        write_input_table(
            Path(job.inbox, f"{start}.parquet"), "reviews", reviews[start:end]
        )
        job.catch_up()
        snapshot_dir = write_tables(
            tmp_path / f"first {end}", reviews=reviews[:end], **static_tables
        )
        assert_matches_sql(job.features.read(), "build_daily_features", snapshot_dir)


def test_feature_batch_reads_only_required_rows_and_columns(
    spark, folders, tmp_path, as_if_large, written_plans, monkeypatch
):
    def spy_lanes_by_key_hash(df, key_hash, original_fn=joins._lanes_by_key_hash):
        if "review_id" in df.columns:
            scanned_row_counts.append(df.count())
        return original_fn(df, key_hash)

    business = {
        "business_id": "a",
        "city": "Philadelphia",
        "state": "PA",
        "categories": "Restaurants",
    }
    first_batch = [
        {"review_id": str(day), "business_id": "a", "date": f"2018-01-{day}"}
        for day in range(10, 22)
    ]
    late_review = {"review_id": "late", "business_id": "a", "date": "2018-01-20"}
    second_batch = [
        late_review,
        late_review,
        first_batch[0],
        *[
            {**late_review, field: value}
            for field in late_review
            for value in (None, "")
        ],
    ]
    data_dir = write_tables(
        tmp_path / "data", businesses=[business], reviews=first_batch + second_batch
    )
    static_dfs = (
        read_table(spark, data_dir, "businesses"),
        inputs.weather(spark, data_dir),
    )
    scanned_row_counts = []
    job = DailyFeatureStream(spark, *folders, *static_dfs)
    monkeypatch.setattr(joins, "_lanes_by_key_hash", spy_lanes_by_key_hash)
    for start, rows in ((0, first_batch), (len(first_batch), second_batch)):
        write_input_table(
            Path(job.inbox, f"{start}.parquet"), "reviews", rows, first_pos=start
        )
        (query := job.start(availableNow=True)).awaitTermination()

    assert scanned_row_counts == [len(first_batch), len(second_batch)]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*review_id", query._jsq.explainInternal(False)
            )
        )
        == 1
    )
    (features_scan,) = re.findall(
        r"FileScan parquet \[[^]]*moving_avg[^]]*", "".join(written_plans)
    )
    assert "day_name" not in features_scan
    assert_rows_equal(
        job.features.changed_after(0),
        [("a", date(2018, 1, 20)), ("a", date(2018, 1, 21))],
    )
    assert_matches_sql(
        job.features.read(by="business_id"), "build_daily_features", data_dir
    )

    job.start(processingTime="1 hour").stop()
    assert scanned_row_counts[-1] == len(first_batch) + len(second_batch)


def test_read_series_as_of_filters_businesses_before_shuffle(spark, folders, deliver):
    job = DailyDemandStream(spark, *folders)
    for review_id in "rs":
        deliver(job, (review_id, "2019-01-01", "2019-01-01"))
    series_df = read_series_as_of(
        job.demand, table(spark, "business_id string", [("a",), ("a",), (None,)]), 1
    )
    assert_rows_equal(series_df, [("a", date(2019, 1, 1), 2, datetime(2019, 1, 1))])
    plan = get_executed_plan(series_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
