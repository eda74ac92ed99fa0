"""Test helpers for building small tables, comparing results and overriding Spark configuration."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dinecast.config import DEFAULT_STUDY, BoostingSettings, ForestSettings
from dinecast.queries import sql
from dinecast.schemas import INPUT_TABLES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "1",
}

# For testing the pipeline around the tree models. Model accuracy is tested with the default settings.
SMALL_ENSEMBLE_STUDY = replace(
    DEFAULT_STUDY, forest=ForestSettings(trees=4), boosted=BoostingSettings(trees=3)
)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping shuffle outputs and cached blocks.

    The interval grows exponentially so that every stage eventually completes.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()

    def simulate_executor_loss() -> None:
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_info in sc._jsc.sc().getRDDStorageInfo():
                spark_env.blockManager().removeRdd(rdd_info.id())
            interval_seconds *= 1.1

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_input_table(
    path: Path, table_name: str, rows: Iterable[Mapping], first_pos: int = 0
) -> None:
    """Write the rows of an input table to a Parquet file, assigning `src_pos` in input order."""
    indexed_rows = [
        {"src_pos": position, **row} for position, row in enumerate(rows, first_pos)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write in reverse to catch code that relies on physical row order.
    pq.write_table(
        _to_arrow_table(INPUT_TABLES[table_name], reversed(indexed_rows)), path
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_input_table(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def column(df: DataFrame, name: str) -> list:
    return df.select(name).toArrow().column(0).to_pylist()


def run_duckdb_query(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{data_dir}/{table_name}.parquet')"
            )
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query's DuckDB result."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(query_name, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within `tolerance`."""
    actual = _to_sorted_tuples(actual)
    expected = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_physical_plans(build_df: Callable[[], DataFrame]) -> list[str]:
    """Return the physical plan of each intermediate Parquet write, followed by the plan of the result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        result_df = build_df()
    return [*plans, get_executed_plan(result_df)]


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in arrow_table.schema]


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*[values.to_pylist() for values in arrow_table.columns]))


def _to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(
        _to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
