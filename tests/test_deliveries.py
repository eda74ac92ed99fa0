"""Tests for incremental loads: idempotency and recovery from a failure between two writes."""

from datetime import date

from dinecast import schemas
from dinecast.jobs.backfill import YearlyDemandTable
from dinecast.jobs.deliveries import BusinessStore, ReviewStore, WeatherStore
from dinecast.operators.series import daily_demand, demand_history
from dinecast.sources.json_lines import parse_json_lines
from tests.support import assert_rows_equal, column, table


def create_input_df(spark, table_name: str, rows: list[dict]):
    return table(
        spark,
        schemas.INPUT_TABLES[table_name],
        [{"src_pos": index, **row} for index, row in enumerate(rows)],
    )


def reviews(spark, **days: str):
    return create_input_df(
        spark,
        "reviews",
        [{"review_id": key, "business_id": "a", "date": days[key]} for key in days],
    )


def test_business_upsert_replaces_entire_row(spark, tmp_path):
    def create_businesses_df(*rows: tuple):
        return create_input_df(
            spark,
            "businesses",
            [{"business_id": key, "name": name} for key, name in rows],
        )

    store = BusinessStore(spark, str(tmp_path))
    store.upsert(
        create_businesses_df(
            ("kept", "x"), ("same", None), ("blanked", "x"), ("emptied", None)
        )
    )
    batch_df = create_businesses_df(
        ("same", None),
        ("blanked", None),
        ("emptied", ""),
        ("new", "1st"),
        ("new", "2nd"),
        ("", "x"),
    )
    expected_actions = [
        ("same", "unchanged"),
        ("blanked", "updated"),
        ("emptied", "updated"),
        ("new", "inserted"),
    ]
    assert_rows_equal(store.upsert(batch_df), expected_actions)
    assert set(column(store.upsert(batch_df), "action")) == {"unchanged"}
    expected_names = [
        ("kept", "x"),
        ("same", None),
        ("blanked", None),
        ("emptied", ""),
        ("new", "1st"),
    ]
    assert_rows_equal(
        store.businesses.read().select("business_id", "name"), expected_names
    )


def test_next_merge_recovers_from_failure_between_writes(spark, tmp_path):
    ReviewStore(spark, str(tmp_path)).merge(reviews(spark, old="2019-01-01"))
    batch_df = reviews(spark, old="2019-06-06", new="2019-01-01")
    ReviewStore(spark, str(tmp_path)).insert_unseen(batch_df)
    store = ReviewStore(spark, str(tmp_path))
    for df in (reviews(spark, other="2019-01-02"), batch_df):
        store.merge(df)
        assert_rows_equal(
            store.demand.read(),
            [("a", date(2019, 1, 1), 2), ("a", date(2019, 1, 2), 1)],
        )


def test_single_day_batch_does_not_read_or_rewrite_other_year_partitions(
    spark, tmp_path
):
    def apply_batch(reviews_df, temp_avg: float) -> None:
        review_store.merge(reviews_df)
        weather_store.follow_demand(review_store.demand)
        weather_store.revise(
            table(
                spark,
                schemas.WEATHER,
                [(date(2019, 5, 5), None, temp_avg, None, None, 0.0)],
            )
        )

    review_store = ReviewStore(spark, str(tmp_path))
    weather_store = WeatherStore(spark, str(tmp_path))
    apply_batch(reviews(spark, a="2018-05-05", b="2019-05-05"), 50.0)
    files_2018 = {
        path: path.read_bytes() for path in tmp_path.glob("*/*/part=2018/*.parquet")
    }
    for path in files_2018:
        path.write_text("made up, so that reading it fails")
    apply_batch(reviews(spark, c="2019-05-05"), 60.0)
    assert len(files_2018) == 2 and set(
        tmp_path.glob("*/*/part=2018/*.parquet")
    ) == set(files_2018)
    for path, content in files_2018.items():
        path.write_bytes(content)
    assert_rows_equal(
        weather_store.demand.read().select("daily_review_count", "temp_avg"),
        [(1, None), (2, 60.0)],
    )


def test_malformed_line_is_quarantined_once(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    # The truncated line is synthetic test data.
    lines_df = create_input_df(
        spark,
        "review_lines",
        [{"line": line} for line in ('{"review_id":"a"}', "", '{"review_id":')],
    )
    for _ in range(2):
        assert column(
            store.receive(parse_json_lines(lines_df, schemas.REVIEW_RECORD)),
            "review_id",
        ) == ["a"]
    assert_rows_equal(store.quarantine.read(), [(2, '{"review_id":')])


def test_late_review_updates_its_history_row_and_next_thirty(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    store.merge(
        reviews(spark, **{f"r{year}": f"{year}-01-01" for year in range(1970, 2020)})
    )
    store.refresh_history()
    store.merge(reviews(spark, late="1975-01-01"))
    expected_changes = [(date(year, 1, 1), "updated") for year in range(1975, 2006)]
    assert_rows_equal(
        store.refresh_history().select("date", "change"), expected_changes
    )
    assert_rows_equal(
        store.history.read(), demand_history(daily_demand(store.reviews.read()))
    )
    assert store.refresh_history().isEmpty()


def test_revise_restates_demand_when_interrupted_after_weather_upsert(spark, tmp_path):
    def create_weather_df(*days: tuple):
        rows = [
            (date(2019, 1, day), temp_max, 30.0, None, None, 0.0)
            for day, temp_max in days
        ]
        return table(spark, schemas.WEATHER, rows)

    store = WeatherStore(spark, str(tmp_path))
    store.upsert_weather(create_weather_df((1, 40.0), (2, 40.0), (4, 40.0)))
    store.store_demand(
        table(
            spark,
            schemas.DAILY_DEMAND,
            [("a", date(2019, 1, day), day) for day in range(1, 6)],
        )
    )
    revision_df = create_weather_df((1, 40.0), (2, None), (3, 45.0))
    store.upsert_weather(revision_df)
    restated_df = store.revise(revision_df).select(
        "daily_review_count", "temp_max", "is_freezing", "change"
    )
    assert_rows_equal(restated_df, [(2, None, 1, "revised"), (3, 45.0, 1, "filled")])
    assert store.revise(revision_df).isEmpty()
    assert column(store.demand.read().orderBy("date"), "temp_max") == [
        40.0,
        None,
        45.0,
        40.0,
        None,
    ]


def test_backfill_overwrites_only_target_year_partition(spark, tmp_path):
    def get_2018_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "daily_demand" / "year=2018").iterdir()
        }

    archive_df = reviews(spark, a="2018-05-05", b="2019-05-05")
    batch_df = reviews(spark, a="2019-01-01", c="2019-05-05", d="2018-05-05")
    demand_table = YearlyDemandTable(spark, str(tmp_path))
    demand_table.store(archive_df)
    mtimes_before = get_2018_mtimes()
    for _ in range(2):
        demand_table.backfill(2019, archive_df, batch_df)
        assert_rows_equal(demand_table.summary(), [(2018, 1, 1, 1), (2019, 1, 1, 2)])
    demand_table.backfill(2019, archive_df.limit(0), batch_df.limit(0))
    assert_rows_equal(demand_table.summary(), [(2018, 1, 1, 1)])
    assert get_2018_mtimes() == mtimes_before
