"""Command-line interface for running the study, queries, incremental loads and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from dinecast import schemas
from dinecast.config import DEFAULT_STUDY, Study
from dinecast.jobs.deliveries import BusinessStore, ReviewStore, WeatherStore
from dinecast.jobs.study import STAGES, StudyRun, UnfinishedStageError
from dinecast.plans.weather import prepare_weather
from dinecast.queries import all_queries, inputs
from dinecast.session import build_session
from dinecast.sources.csv_files import write_csv
from dinecast.sources.files import MissingInputError
from dinecast.sources.json_lines import (
    MalformedLineError,
    read_jsonl,
    read_jsonl_tolerant,
)
from dinecast.sources.outputs import write_table
from dinecast.sources.tables import read_table
from dinecast.sources.weather_files import read_city_weather
from dinecast.streaming.cohort import ActiveRestaurantStream, DailyFeatureStream
from dinecast.streaming.demand import DailyDemandStream, DemandSpikeStream
from dinecast.streaming.inbox import FileStreamJob
from dinecast.streaming.ingest import ReviewIngestStream
from dinecast.streaming.scoring import WeeklyScoringStream
from dinecast.streaming.weekly_close import WeeklyCloseStream

_STUDY_OPTIONS = {
    "city": "the city to study, exactly as it is written in the records",
    "state": "its state",
    "category": "the text that marks a restaurant in its categories",
    "first_year": "the first calendar year of reviews to keep",
    "last_year": "the last one",
    "min_reviews": "the fewest reviews that make a restaurant active",
    "test_year": "the ISO year on which the models are scored",
}
_STREAMS = {
    "ingest": ReviewIngestStream,
    "demand": DailyDemandStream,
    "spikes": DemandSpikeStream,
    "weekly-close": WeeklyCloseStream,
    "announcements": ActiveRestaurantStream,
    "features": DailyFeatureStream,
    "scoring": WeeklyScoringStream,
}


class UsageError(ValueError):
    """Raised when the options are invalid for the command."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dinecast").setLevel(logging.INFO)
    try:
        study = _build_study(options)
        options.command(spark or build_session(options.master), options, study)
    except (
        UsageError,
        MissingInputError,
        MalformedLineError,
        UnfinishedStageError,
    ) as error:
        raise SystemExit(f"dinecast: {error}") from error


def _run_study_command(
    spark: SparkSession, options: argparse.Namespace, study: Study
) -> None:
    study_run = StudyRun(spark, options.input_dir, options.output_dir, study)
    if options.stage:
        study_run.run_stage(options.stage)
    else:
        study_run.run()
        study_run.summary().show(truncate=False)


def _run_query_command(
    spark: SparkSession, options: argparse.Namespace, study: Study
) -> None:
    query = all_queries()[options.name]
    if study != DEFAULT_STUDY and not _accepts_parameter(query, "study"):
        raise UsageError(f"{options.name} takes no study options")
    optional_args = {"study": study, "output_dir": options.output_dir}
    result_df = query(
        spark,
        options.data_dir,
        **{
            name: value
            for name, value in optional_args.items()
            if _accepts_parameter(query, name)
        },
    )
    if options.output_dir is None:
        result_df.show(options.rows, truncate=False)
    else:
        write = write_csv if options.format == "csv" else write_table
        write(result_df, options.output_dir, "result")


def _run_delivery_command(
    spark: SparkSession, options: argparse.Namespace, study: Study
) -> None:
    if options.kind == "businesses":
        incoming_df = read_jsonl_tolerant(spark, options.path, schemas.BUSINESS_RECORD)
        changes_df = (
            BusinessStore(spark, options.store_dir)
            .upsert(incoming_df)
            .withColumnRenamed("action", "change")
        )
    elif options.kind == "reviews":
        store = ReviewStore(spark, options.store_dir)
        store.merge(
            store.receive(read_jsonl(spark, options.path, schemas.REVIEW_RECORD))
        )
        WeatherStore(spark, options.store_dir).follow_demand(store.demand)
        changes_df = store.refresh_history()
    else:
        weather_df = prepare_weather(
            read_city_weather(spark, options.path, study.city, study.state)
        )
        changes_df = WeatherStore(spark, options.store_dir).revise(weather_df)
    changes_df.groupBy("change").count().show()


def _run_stream_command(
    spark: SparkSession, options: argparse.Namespace, study: Study
) -> None:
    def require_option(name: str) -> str:
        if getattr(options, name) is None:
            raise UsageError(f"the {options.job} job needs --{name.replace('_', '-')}")
        return getattr(options, name)

    arg_factories = {
        "study": lambda: study,
        "businesses": lambda: read_table(
            spark, require_option("data_dir"), "businesses"
        ),
        "weather": lambda: inputs.weather(spark, require_option("data_dir")),
        "model_path": lambda: require_option("model"),
    }
    job_class = _STREAMS[options.job]
    if options.finish and job_class is not WeeklyCloseStream:
        raise UsageError("only the weekly-close job takes --finish")
    job_kwargs = {
        name: factory()
        for name, factory in arg_factories.items()
        if _accepts_parameter(job_class, name)
    }
    job = job_class(spark, options.inbox, options.job_dir, **job_kwargs)
    job.max_batch_bytes = options.max_batch_mb << 20
    if options.finish:
        job.finish()
    elif options.every is None:
        job.catch_up()
    else:
        job.start(processingTime=f"{options.every} seconds").awaitTermination()


def _accepts_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _build_study(options: argparse.Namespace) -> Study:
    try:
        return replace(
            DEFAULT_STUDY, **{name: getattr(options, name) for name in _STUDY_OPTIONS}
        )
    except ValueError as error:
        raise UsageError(error) from error


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    study_group = common_parser.add_argument_group("study options")
    for name, help_text in _STUDY_OPTIONS.items():
        default = getattr(DEFAULT_STUDY, name)
        arg_type = str if isinstance(default, str) else int
        study_group.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help=f"{help_text} ({default})",
        )

    parser = argparse.ArgumentParser(
        prog="dinecast", description="Restaurant demand analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        command=None
    )

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command(
        "run",
        _run_study_command,
        "run the study from raw files to model scores, resuming after a stop",
    )
    run_parser.add_argument(
        "input_dir", help="holds the business, review and weather files"
    )
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "--stage", choices=STAGES, help="run this stage alone, even if it is finished"
    )

    query_parser = add_command(
        "query", _run_query_command, "run a ready-made query over a data folder"
    )
    query_parser.add_argument(
        "name",
        choices=list(all_queries()),
        metavar="name",
        help="one of `dinecast queries`",
    )
    query_parser.add_argument("data_dir", help="holds the Parquet input tables")
    query_parser.add_argument(
        "--output-dir",
        help="write the query's outputs and its result/ here instead of printing",
    )
    query_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="the format of result/",
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    apply_parser = add_command(
        "apply", _run_delivery_command, "apply a delivered file to stored tables"
    )
    apply_parser.add_argument("kind", choices=("businesses", "reviews", "weather"))
    apply_parser.add_argument("path", help="the delivered file or folder")
    apply_parser.add_argument("store_dir")

    stream_parser = add_command(
        "stream",
        _run_stream_command,
        "keep tables current from the files that land in an inbox",
    )
    stream_parser.add_argument("job", choices=list(_STREAMS))
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("job_dir", help="holds the job's checkpoint and tables")
    run_mode_group = stream_parser.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--finish",
        action="store_true",
        help="for weekly-close: also publish the weeks still open",
    )
    run_mode_group.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default catch up and stop",
    )
    batch_mb = FileStreamJob.max_batch_bytes >> 20
    stream_parser.add_argument(
        "--max-batch-mb",
        type=int,
        default=batch_mb,
        help=f"the most input in one batch ({batch_mb})",
    )
    stream_parser.add_argument(
        "--data-dir",
        help="holds the business and weather tables, for announcements and features",
    )
    stream_parser.add_argument("--model", help="a saved model, for scoring")
    return parser
