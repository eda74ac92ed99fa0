"""Queries that replay a stored table through a streaming job and return the job's final output table.

The input arrives in several batches. The job stops after each batch and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from dinecast.config import DEFAULT_STUDY, Study
from dinecast.models.evaluation import split_train_test
from dinecast.models.regressors import assemble_features, fit_boosted_trees
from dinecast.operators.rows import create_empty_df
from dinecast.queries import inputs
from dinecast.schemas import PREDICTIONS
from dinecast.sources.lines import write_lines
from dinecast.sources.outputs import write_model
from dinecast.sources.tables import read_table
from dinecast.streaming.cohort import ActiveRestaurantStream, DailyFeatureStream
from dinecast.streaming.demand import DailyDemandStream, DemandSpikeStream
from dinecast.streaming.inbox import INCOMING_REVIEW_SCHEMA, FileStreamJob, replay
from dinecast.streaming.ingest import ReviewIngestStream
from dinecast.streaming.scoring import WeeklyScoringStream
from dinecast.streaming.weekly_close import WeeklyCloseStream
from dinecast.workspace import new_output_path, new_scratch_path


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and deduplicate reviews into a stored table as files arrive."""
    job = ReviewIngestStream(spark, *_folders(spark))
    for _ in replay(
        read_table(spark, data_dir, "review_lines"),
        "src_pos",
        job.inbox,
        write=write_lines,
    ):
        job.catch_up()
    return job.reviews.read()


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily demand incrementally, handling late and duplicate reviews."""
    job = DailyDemandStream(spark, *_folders(spark))
    _replay_reviews(job, data_dir)
    return job.demand.read()


def stream_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track days when a business's demand is at least three times its average over the last 7 active days."""
    job = DemandSpikeStream(spark, *_folders(spark))
    _replay_reviews(job, data_dir)
    return job.spikes.read()


def stream_weekly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each business's weekly demand as finalized seven days after the week ends, plus late arrivals."""
    job = WeeklyCloseStream(spark, *_folders(spark))
    _replay_reviews(job, data_dir, order="received_at")
    job.finish()
    return job.weekly_figures()


def stream_active_restaurants(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Emit each restaurant as it enters the cohort, along with the qualifying review."""
    job = ActiveRestaurantStream(
        spark, *_folders(spark), read_table(spark, data_dir, "businesses"), study
    )
    _replay_reviews(job, data_dir)
    return job.announcements.read()


def stream_daily_features(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Update the 51-column feature table incrementally from the review stream."""
    businesses = read_table(spark, data_dir, "businesses")
    weather = inputs.weather(spark, data_dir)
    job = DailyFeatureStream(spark, *_folders(spark), businesses, weather, study)
    _replay_reviews(job, data_dir)
    return job.features.read(by="business_id")


def stream_weekly_scoring(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train and save a gradient-boosted model, then score the test year's weeks as they arrive."""
    train, test = split_train_test(inputs.design_matrix(spark, data_dir, study))
    if train.isEmpty():
        return create_empty_df(spark, PREDICTIONS)
    inbox_path, output_path = _folders(spark)
    model_path = write_model(
        fit_boosted_trees(assemble_features(train), study.boosted), output_path
    )
    job = WeeklyScoringStream(spark, inbox_path, output_path, model_path)
    for _ in replay(test, "week", inbox_path):
        job.catch_up()
    return job.predictions.read()


def _folders(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "inbox"), new_output_path(spark, "stream")


def _replay_reviews(job: FileStreamJob, data_dir: str, order: str = "src_pos") -> None:
    reviews = read_table(job.spark, data_dir, "reviews")
    for _ in replay(reviews.select(*INCOMING_REVIEW_SCHEMA.names), order, job.inbox):
        job.catch_up()
