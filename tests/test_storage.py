import os
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from dinecast import schemas
from dinecast.session import default_settings, run_concurrently
from dinecast.sources.versioned import AppendTable, KeyedTable, StaleVersionError
from dinecast.sources.warehouse import Warehouse
from dinecast.workspace import materialize, scratch_scope, resolve_checkpoint_dir
from tests.support import assert_rows_equal, get_executed_plan, table

SCHEMA = schemas.columns(key=schemas.TEXT, value=schemas.LONG)


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_upsert_updates_inserts_and_deletes_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_change_sets=2)
    batches = [
        ({"a": 1, "b": 1}, ""),
        ({"a": None, "c": 2}, ""),
        ({"a": 3}, "b"),
        ({"b": 4}, "cz"),
        ({}, ""),
        ({}, "a"),
    ]
    expected_states = [{}]
    for changes, deleted_keys in batches:
        keyed_table.upsert(
            table(spark, SCHEMA, changes.items()),
            withdraw=table(spark, "key string", map(tuple, deleted_keys)),
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | changes).items()
                if key not in deleted_keys
            }
        )
        assert_rows_equal(keyed_table.read(), expected_states[-1].items())
    for version, state in enumerate(expected_states, start=-1):
        assert_rows_equal(keyed_table.read(up_to=version), state.items())


def test_only_frequently_updated_partitions_are_compacted(spark, tmp_path):
    schema = schemas.columns(day=schemas.DATE, value=schemas.LONG)
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["day"], max_change_sets=1)
    unchanged_rows = [(date(2018, 5, 5), 0), (date(2019, 1, 1), 0)]
    updated_day = date(2019, 5, 5)
    for rows in (unchanged_rows, [(updated_day, 1)], [(updated_day, 2)]):
        keyed_table.upsert(table(spark, schema, rows))
    assert [len(list(tmp_path.glob(f"*/part={year}"))) for year in (2018, 2019)] == [
        1,
        3,
    ]
    assert_rows_equal(keyed_table.changed_after(1), [(updated_day,)])
    assert len(keyed_table.superseded()) == 2
    for superseded_dir in keyed_table.superseded():
        shutil.rmtree(superseded_dir.removeprefix("file:"))
    assert_rows_equal(keyed_table.read(), [*unchanged_rows, (updated_day, 2)])
    assert_rows_equal(
        keyed_table.read_near(table(spark, schema, [(updated_day, 9)])),
        [(updated_day, 2)],
    )


def test_read_by_key_returns_same_rows_with_one_scan_and_one_shuffle(
    spark, tmp_path, as_if_large
):
    schema = schemas.columns(key=schemas.TEXT, day=schemas.DATE, value=schemas.LONG)
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key", "day"])
    old_day = date(2018, 1, 1)
    new_day = date(2019, 1, 1)
    keyed_table.upsert(
        table(
            spark,
            schema,
            [
                ("a", old_day, 1),
                ("a", new_day, 1),
                ("b", new_day, 1),
                ("", new_day, None),
            ],
        )
    )
    keyed_table.upsert(table(spark, schema, [("c", new_day, 2)]), compact=True)
    keyed_table.upsert(
        table(spark, schema, [("a", new_day, None)]),
        withdraw=table(spark, schema, [("b", new_day, 1)]),
    )
    keyed_table.upsert(
        table(spark, schema, [("b", new_day, 4)]),
        withdraw=table(spark, schema, [("c", new_day, 2)]),
    )
    for version in range(-1, 4):
        assert_rows_equal(
            keyed_table.read(version, by="key"), keyed_table.read(version)
        )
    plan = get_executed_plan(keyed_table.read(by="key").groupBy("key").sum("value"))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_append_is_idempotent_for_latest_version_and_rejects_stale_version(
    spark, tmp_path
):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version, value in ((0, 1), (1, 2), (1, 99)):
        append_table.append(table(spark, SCHEMA, [("a", value)]), version)
    with pytest.raises(StaleVersionError):
        append_table.append(table(spark, SCHEMA, [("a", 99)]), 0)
    assert_rows_equal(append_table.read(), [("a", 1), ("a", 2)])
    assert_rows_equal(append_table.read(after=0), [("a", 2)])


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.upsert(table(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="stopped"):
        keyed_table.upsert(
            spark.range(8).selectExpr(
                "string(id) AS key", "if(id < 7, id, raise_error('stopped')) AS value"
            )
        )
    assert_rows_equal(keyed_table.read(), [("a", 1)])
    keyed_table.upsert(table(spark, SCHEMA, [("b", 2)]))
    assert_rows_equal(keyed_table.read(), [("a", 1), ("b", 2)])


def test_warehouse_tables_support_reset_append_and_sql_queries(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    warehouse.create_table_as("rows", table(spark, SCHEMA, [("old", 0)]))
    warehouse.reset_table("rows", SCHEMA)
    assert warehouse.table("rows").schema == SCHEMA
    for value in (1, 2):
        warehouse.insert_select(
            "rows", table(spark, "value long, key string", [(value, "a")])
        )
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {warehouse.database}.rows"), [("a", 1), ("a", 2)]
    )


def test_relative_warehouse_path_resolves_against_working_directory(spark, tmp_path):
    Warehouse(spark, os.path.relpath(tmp_path)).create_table_as(
        "rows", table(spark, SCHEMA, [("a", 1)])
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/rows"), [("a", 1)])


def test_reset_table_clears_files_of_table_missing_from_catalog(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).create_table_as(
        "rows", table(spark, SCHEMA, [("old", 0)])
    )
    new_warehouse = Warehouse(spark, str(tmp_path), database="fresh_catalog")
    new_warehouse.reset_table("rows", SCHEMA)
    assert new_warehouse.table("rows").isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(Exception, match="broken"):
        run_concurrently(
            spark,
            spark.range(3).count,
            spark.range(1).select(raise_error("broken")).collect,
        )


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
