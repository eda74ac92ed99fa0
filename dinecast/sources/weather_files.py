"""Read and write daily weather files: unquoted CSV with a three-line preamble and per-file column order.

The preamble's second line holds the station's latitude and longitude. Multi-city folders are partitioned
as `state=PA/city=Philadelphia/`, where the names may be URL-encoded. Not every name is valid in a path,
so this module writes `files/place=<key>/` instead, and stores the names in a `places/` lookup table.
Each file has one line per day, so adding cities adds files, and the file is the unit of parallelism.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    first,
    get,
    lit,
    row_number,
    split,
    struct,
    url_decode,
)

from dinecast import schemas
from dinecast.functions.dates import parse_date
from dinecast.functions.values import (
    is_non_empty,
    parse_number,
    city_partition_key,
    strip,
    try_cast_integer,
)
from dinecast.operators.rows import filter_location
from dinecast.schemas import CITY_KEY
from dinecast.session import run_concurrently
from dinecast.sources import files
from dinecast.sources.lines import (
    FILE_ORDER_COLUMNS,
    LINE_OPTIONS,
    add_line_counter,
    add_split_metadata,
    read_lines,
)

PREAMBLE_LINES = 3

# Maps each weather column to its header in the source CSV.
WEATHER_HEADERS = {
    "weather_date": "time",
    "temp_max": "temperature_2m_max",
    "temp_avg": "temperature_2m_mean",
    "temp_min": "temperature_2m_min",
    "weather_code": "weather_code (wmo code)",
    "precipitation": "precipitation_sum (inch)",
}


def write_weather_folder(weather_lines: DataFrame, folder: str) -> None:
    """Write one file per city to a new folder, with lines in `src_pos` order."""
    keyed = weather_lines.withColumn("place", city_partition_key(*CITY_KEY))
    ordered = (
        keyed.repartition("place")
        .sortWithinPartitions("place", "src_pos")
        .select("place", "line")
    )
    run_concurrently(
        weather_lines.sparkSession,
        lambda: ordered.write.partitionBy("place")
        .options(**LINE_OPTIONS)
        .text(f"{folder}/files"),
        lambda: keyed.select("place", *CITY_KEY)
        .distinct()
        .write.parquet(f"{folder}/places"),
    )


def read_weather_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every city's file into one typed row per data line, with `city`, `state` and `src_pos`."""
    if not _has_places_table(spark, folder):
        return _parse_weather(
            add_line_counter(_scan_by_file_name(spark, folder)), CITY_KEY
        )
    city_lookup = spark.read.schema("place string, city string, state string").parquet(
        f"{folder}/places"
    )
    readings = _parse_weather(
        add_line_counter(_scan(spark, f"{folder}/files", "place")), ["place"]
    )
    return readings.join(city_lookup, "place").select(
        "src_pos", *CITY_KEY, *WEATHER_HEADERS
    )


def read_city_weather(
    spark: SparkSession, path: str, city: str, state: str
) -> DataFrame:
    """Read a city's weather into one typed row per data line. `path` is the city's file or a multi-city folder."""
    if _has_places_table(spark, path):
        lines = _scan(spark, f"{path}/files", "place").filter(
            col("place") == city_partition_key(lit(city), lit(state))
        )
    elif files.glob(spark, f"{path}/state=*"):
        lines = filter_location(_scan_by_file_name(spark, path), city, state)
    else:
        return _parse_weather(read_lines(spark, path))
    return _parse_weather(add_line_counter(lines))


def read_csv_skip_preamble(
    lines: DataFrame,
    headers: Mapping[str, str],
    keep_cols: Sequence[str] = (),
    skip_lines: int = PREAMBLE_LINES,
) -> DataFrame:
    """Split each file's data lines into string columns. `headers` maps output column names to CSV headers.

    A file's header is its first non-blank line after `skip_lines` lines. A column is null if it is
    missing from the header or the data line.
    """
    window = (
        Window.partitionBy(*keep_cols, "_file")
        .orderBy(*FILE_ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body = (
        lines.withColumn("line_number", row_number().over(window))
        .filter((col("line_number") > skip_lines) & is_non_empty(strip("line")))
        .withColumn("fields", split(btrim("line", lit("\r")), ","))
        .withColumns(
            {
                "header": first("fields").over(window),
                "is_data": row_number().over(window) > 1,
            }
        )
    )
    values = [
        get("fields", array_position("header", header).cast("int") - 1).alias(name)
        for name, header in headers.items()
    ]
    return body.filter("is_data").select(
        struct("_file", "line_number").alias("src_pos"), *keep_cols, *values
    )


def weather_stations(weather_lines: DataFrame) -> DataFrame:
    """Extract each city's station coordinates from the second line of its file. Unparseable values are null."""
    # Spark pushes the row number limit down, so each task shuffles only its own first two lines per file.
    line_number = row_number().over(Window.partitionBy(*CITY_KEY).orderBy("src_pos"))
    station_lines = weather_lines.withColumn("line_number", line_number).filter(
        col("line_number") == 2
    )
    latitude, longitude = (
        parse_number(get(split("line", ","), index)) for index in (0, 1)
    )
    return station_lines.select(
        *CITY_KEY, latitude.alias("latitude"), longitude.alias("longitude")
    )


def _has_places_table(spark: SparkSession, path: str) -> bool:
    return bool(files.glob(spark, f"{path}/places/*.parquet"))


def _scan_by_file_name(spark: SparkSession, folder: str) -> DataFrame:
    decoded_cols = {name: url_decode(coalesce(name, lit(""))) for name in CITY_KEY}
    return _scan(spark, folder, "state", "city").withColumns(decoded_cols)


def _scan(spark: SparkSession, folder: str, *partition_cols: str) -> DataFrame:
    """Read the lines under a folder, with a string column for each Hive-style `name=value` partition level."""
    reader = spark.read.options(**LINE_OPTIONS)
    if not files.glob(spark, f"{folder}/{partition_cols[0]}=*"):
        return add_split_metadata(reader.text(folder)).withColumns(
            dict.fromkeys(partition_cols, lit(""))
        )
    return add_split_metadata(
        reader.schema(
            ", ".join(f"{name} string" for name in ("value", *partition_cols))
        ).text(folder)
    )


def _parse_weather(lines: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    typed_cols: dict[str, Column] = {
        name: parse_number(col(name)) for name in schemas.WEATHER_VALUES.names
    }
    typed_cols["weather_code"] = try_cast_integer(
        typed_cols["weather_code"], schemas.INT
    )
    typed_cols["weather_date"] = parse_date("weather_date")
    return read_csv_skip_preamble(lines, WEATHER_HEADERS, keep_cols).withColumns(
        typed_cols
    )
