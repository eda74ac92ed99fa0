import csv
from datetime import date
from itertools import product

import pytest

from dinecast import schemas
from dinecast.queries.reading import read_weather_files
from dinecast.schemas import DATE, DOUBLE, LONG, TEXT
from dinecast.sources.csv_files import (
    load_csv_in_order,
    load_csv_typed,
    preview_csv,
    read_csv_inferred,
    write_csv,
)
from dinecast.sources.weather_files import read_city_weather, read_weather_folder
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    SMALL_SPLITS_CONF,
    assert_rows_equal,
    column,
    settings,
    table,
    write_tables,
)

SCHEMA = schemas.columns(first=TEXT, count=LONG, share=DOUBLE, day=DATE, last=TEXT)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = ("a", ",", '"', "\\", "\n", "\r", " ", "#", "\0", "\ufeff")
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    texts += [text for text in EDGE_CASE_TEXTS if text]
    rows = [
        (text, index, index / 7, date(1 + index, 3, 1), text)
        for index, text in enumerate(texts)
    ]
    rows += [(None,) * 5, ("extremes", 2**63 - 1, 5e-324, date(9999, 12, 31), None)]
    write_csv(table(spark, SCHEMA, rows).repartition(3), str(tmp_path), "rows")
    assert_rows_equal(
        load_csv_typed(spark, f"{tmp_path}/rows", SCHEMA), rows, tolerance=0
    )


def test_write_csv_overwrites_only_target_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for name in ("old", "new"):
        write_csv(table(spark, SCHEMA, [{"first": name}]), str(tmp_path), "rows")
    assert_rows_equal(
        load_csv_typed(spark, f"{tmp_path}/rows", SCHEMA).select("first"), [("new",)]
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ordered_load_maps_columns_by_position_and_preserves_file_order(
    spark, tmp_path, line_end
):
    for part, names in ((10, "cd"), (9, "ab")):
        lines = [
            "any,other,five,header,names",
            *[f"{name},1,0.5,2019-01-01,z" for name in names],
        ]
        (tmp_path / f"part-{part}.csv").write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    loaded_df = load_csv_in_order(spark, str(tmp_path), SCHEMA).select(
        "src_pos", "first", "last"
    )
    assert_rows_equal(
        loaded_df, [(1, "a", "z"), (2, "b", "z"), (3, "c", "z"), (4, "d", "z")]
    )


@pytest.mark.parametrize(
    ("text", "is_split"), [('a "quoted", word', True), ('two",\n"lines', False)]
)
def test_large_file_is_split_unless_it_has_multiline_records(
    spark, tmp_path, text, is_split
):
    with (tmp_path / "rows.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [SCHEMA.names, *[(text, count, "", "", " z ") for count in range(1, 1000)]]
        )
    with settings(spark, SMALL_SPLITS_CONF):
        loaded_df = load_csv_in_order(spark, str(tmp_path), SCHEMA).select(
            "src_pos", "first", "count", "last"
        )
    assert (len(loaded_df.inputFiles()) > 2) == is_split
    assert_rows_equal(
        loaded_df, [(count, text, count, " z ") for count in range(1, 1000)]
    )


def test_typed_load_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "first,count,share,day,last\na,many,0.5,2019-01-01,z\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        load_csv_typed(spark, str(tmp_path), SCHEMA).collect()


def test_schema_inference_uses_expected_types_for_string_and_empty_columns(
    spark, tmp_path
):
    (tmp_path / "rows.csv").write_text(
        "last,first,count,share,day\nz,007,1,,2019-01-01\nz,7,2,,2019-01-02\n"
    )
    assert dict(read_csv_inferred(spark, str(tmp_path)).dtypes)["first"] == "int"
    df = read_csv_inferred(spark, str(tmp_path), SCHEMA).select(*SCHEMA.names)
    assert df.schema == SCHEMA
    assert_rows_equal(
        df,
        [
            ("007", 1, None, date(2019, 1, 1), "z"),
            ("7", 2, None, date(2019, 1, 2), "z"),
        ],
    )


def test_weather_csv_columns_are_mapped_by_header(spark, tmp_path):
    lines = [
        *("latitude,longitude", "40,-75", "not blank, and skipped all the same", ""),
        "precipitation_sum (inch),wind,time,weather_code (wmo code),temperature_2m_mean",
        *("0.1,9,2019-01-01T00:00,3,32", " ", "NaN,9,2019-02-30,3.5,", "0.2"),
        *["0,9,2020-01-01,61.0,50"] * 500,
    ]
    (tmp_path / "weather.csv").write_bytes("\r\n".join(lines).encode())
    with settings(spark, SMALL_SPLITS_CONF):
        weather_df = read_city_weather(
            spark, str(tmp_path / "weather.csv"), "Anywhere", "PA"
        ).orderBy("src_pos")
        assert [
            tuple(row) for row in weather_df.select(*schemas.WEATHER.names).collect()
        ] == [
            (date(2019, 1, 1), None, 32.0, None, 3, 0.1),
            (None, None, None, None, None, None),
            (None, None, None, None, None, 0.2),
            *[(date(2020, 1, 1), None, 50.0, None, 61, 0.0)] * 500,
        ]


def test_preview_returns_first_rows_in_part_file_order(spark, tmp_path):
    df = spark.range(1200, numPartitions=12).filter(
        "id IN (150, 160, 310) OR id >= 499"
    )
    write_csv(df, str(tmp_path), "rows")
    assert column(preview_csv(spark, f"{tmp_path}/rows", df.schema), "id") == [
        150,
        160,
        310,
        499,
        500,
    ]


def test_weather_file_round_trip_preserves_city_names(spark, tmp_path):
    locations = [
        ("ශ්‍රී ජයවර්ධනපුර" * 20, "LK"),
        ("ශ්‍රී ජයවර්ධනපුර" * 20 + "!", "LK"),
        ("a/b=%20", ""),
        ("", "a/b=%20"),
    ]
    lines = [
        {"city": city, "state": state, "line": line}
        for index, (city, state) in enumerate(locations)
        for line in ("", "", "", "time,temperature_2m_mean", f"2019-01-01,{index}")
    ]
    weather_df = read_weather_files(spark, write_tables(tmp_path, weather_lines=lines))
    assert_rows_equal(
        weather_df.select("city", "state", "temp_avg"),
        [(*location, float(index)) for index, location in enumerate(locations)],
    )


def test_reads_weather_partitioned_by_state_and_city(spark, tmp_path):
    for city, temperature in (("Erie", 30), ("State+College", 25)):
        (partition_dir := tmp_path / "state=PA" / f"city={city}").mkdir(parents=True)
        (partition_dir / "daily.csv").write_text(
            f"\n\n\ntime,temperature_2m_mean\n2019-01-01,{temperature}"
        )
    weather_df = read_weather_folder(spark, str(tmp_path)).select("city", "temp_avg")
    assert_rows_equal(weather_df, [("Erie", 30.0), ("State College", 25.0)])
    assert column(
        read_city_weather(spark, str(tmp_path), "Erie", "PA"), "temp_avg"
    ) == [30.0]
