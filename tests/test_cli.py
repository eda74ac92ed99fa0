import json
from datetime import datetime

import pytest

from dinecast.cli import main
from dinecast.jobs.deliveries import BusinessStore, ReviewStore, WeatherStore
from dinecast.jobs.ingest import read_cleaned
from dinecast.queries import all_queries
from dinecast.sources.csv_files import read_csv_inferred
from dinecast.streaming.weekly_close import WeeklyCloseStream
from tests.support import assert_rows_equal, column, write_input_table, write_tables

BUSINESS = {
    "business_id": "a",
    "city": "Erie",
    "state": "PA",
    "categories": "Restaurants",
}
REVIEWS = [
    {"review_id": key, "business_id": "a", "date": "2019-01-01 12:00:00"}
    for key in "xy"
]
ERIE_ARGS = ["--city", "Erie", "--min-reviews", "2"]


@pytest.fixture
def raw(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "export_business.json").write_text(json.dumps(BUSINESS))
    (raw_dir / "export_review.json").write_text("\n".join(map(json.dumps, REVIEWS)))
    (raw_dir / "erie-weather.csv").write_text(
        "\n\n\ntime,temperature_2m_mean,precipitation_sum (inch)\n2019-01-01,30,0"
    )
    return raw_dir


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_run_command_runs_single_stage_on_raw_files(spark, raw, tmp_path):
    main(["run", str(raw), str(tmp_path), "--stage", "clean", *ERIE_ARGS], spark)
    assert column(
        read_cleaned(spark, f"{tmp_path}/clean", "daily_demand"), "daily_review_count"
    ) == [2]
    assert column(read_cleaned(spark, f"{tmp_path}/clean", "weather"), "temp_avg") == [
        30.0
    ]


def test_query_command_prints_or_writes_result(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, businesses=[BUSINESS], reviews=REVIEWS)
    main(["query", "top_restaurant_cities", data_dir], spark)
    assert "Erie" in capsys.readouterr().out
    main(
        [
            "query",
            "reviews_per_year",
            data_dir,
            "--output-dir",
            str(tmp_path),
            "--format",
            "csv",
            *ERIE_ARGS,
        ],
        spark,
    )
    assert_rows_equal(
        read_csv_inferred(spark, f"{tmp_path}/result").select("year", "review_rows"),
        [(2019, 2)],
    )


def test_apply_command_loads_deliveries_into_store(spark, raw, tmp_path):
    store_dir = str(tmp_path / "store")
    for dataset, file_keyword in (
        ("businesses", "business"),
        ("reviews", "review"),
        ("weather", "weather"),
    ):
        main(["apply", dataset, f"{raw}/*{file_keyword}*", store_dir], spark)
    assert column(BusinessStore(spark, store_dir).businesses.read(), "city") == ["Erie"]
    assert column(
        ReviewStore(spark, store_dir).history.read(), "daily_review_count"
    ) == [2]
    assert column(WeatherStore(spark, store_dir).weather.read(), "temp_avg") == [30.0]
    assert_rows_equal(
        WeatherStore(spark, store_dir)
        .demand.read()
        .select("daily_review_count", "is_freezing"),
        [(2, 1)],
    )


def test_stream_command_processes_available_data_and_stops(spark, tmp_path):
    data_dir = write_tables(tmp_path, businesses=[BUSINESS])
    write_input_table(
        tmp_path / "inbox/1.parquet",
        "reviews",
        [{**row, "received_at": datetime.max} for row in REVIEWS],
    )
    main(
        [
            "stream",
            "announcements",
            f"{tmp_path}/inbox",
            f"{tmp_path}/job",
            "--data-dir",
            data_dir,
            *ERIE_ARGS,
        ],
        spark,
    )
    assert column(
        spark.read.parquet(f"{tmp_path}/job/announcements/*"), "review_id"
    ) == ["y"]


def test_finish_flag_publishes_open_weeks(spark, tmp_path):
    events = [{**row, "received_at": datetime(2019, 1, 2)} for row in REVIEWS]
    write_input_table(tmp_path / "inbox/1.parquet", "reviews", events)
    stream_dirs = f"{tmp_path}/inbox", f"{tmp_path}/job"
    main(["stream", "weekly-close", *stream_dirs, "--finish"], spark)
    assert column(
        WeeklyCloseStream(spark, *stream_dirs).weekly_figures(), "on_time_reviews"
    ) == [2]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["stream", "scoring", "inbox", "job"], "needs --model"),
        (["stream", "demand", "inbox", "job", "--finish"], "only the weekly-close job"),
        (["query", "daily_demand", "data", "--city", "Erie"], "takes no study options"),
        (["run", "input", "output", "--first-year", "2030"], "not a range of years"),
        (["run", "no such folder", "output"], "one entry with 'business' in its name"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments, spark)
