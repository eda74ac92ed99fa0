import math
from collections import Counter
from datetime import date
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from dinecast.operators import (
    changes,
    constraints,
    joins,
    ordering,
    profiling,
    rows,
    sketches,
)
from dinecast.operators.components import connected_components
from tests.support import assert_rows_equal, column, get_executed_plan, settings, table

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        column(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    facts = spark.range(3000).selectExpr(
        "id AS src_pos", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id % 50 END AS key"
    )
    lookup = table(
        spark,
        "key int, label string",
        [(None, "null"), (4, "twice"), *[(key, "x") for key in range(30)]],
    )
    assert_rows_equal(
        joins.join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    facts = spark.range(30_000).selectExpr(
        "id AS src_pos", f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    lookup = spark.range(1000).toDF("key")
    with settings(spark, AQE_DISABLED_CONF):
        assert max_partition_fraction(facts.join(lookup, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(joins.join_lookup(facts, lookup, ["key"], "left"))
            < 0.2
        )


def test_salt_bucket_count_scales_with_key_frequency(spark, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda spark: 20_000)
    key_expr = "CASE WHEN id < 50000 THEN -1 WHEN id < 200000 THEN id % 1500 ELSE id END AS _key_hash"
    facts = spark.range(250_000).selectExpr(key_expr)
    bucket_distribution = (
        facts.distinct()
        .groupBy(joins._lanes_by_key_hash(facts, col("_key_hash")))
        .count()
    )
    assert_rows_equal(bucket_distribution, [(16384, 1), (32, 1500), (1, 50_000)])


def test_salted_join_distributes_hot_key_across_partitions(spark, any_size):
    probes = spark.range(60).selectExpr("id AS probe", "id % 3 AS key")
    members = spark.range(9000).selectExpr("id AS member", "if(id < 8900, 0, 1) AS key")
    joined = joins.salted_join(probes, members, ["key"], ["member"])
    assert joined.count() == joined.distinct().count() == 20 * 9000
    assert max_partition_fraction(joined) < 0.3


def test_small_batch_prefilters_large_table_with_semi_join(spark):
    stored = spark.range(3_000_000).toDF("key")
    new_rows = changes.get_new_rows(
        table(spark, "key long", [(5,), (-5,)]), stored, ["key"]
    )
    assert "LeftSemi, BuildRight" in get_executed_plan(new_rows)
    assert column(new_rows, "key") == [-5]


def test_change_detection_is_null_safe(spark):
    schema = "key int, value string"
    stored = table(spark, schema, [(1, None), (2, None), (3, "x"), (9, "x")])
    labelled = changes.label_changes(
        table(spark, schema, [(1, None), (2, ""), (3, None), (4, None)]),
        stored,
        ["key"],
    )
    assert_rows_equal(
        labelled.select("key", "change"),
        [(1, "unchanged"), (2, "updated"), (3, "updated"), (4, "inserted")],
    )


def test_dedupe_keeps_first_row_including_nulls(spark):
    records = [(5, "a", "late", 2), (1, "a", None, 1), (3, "A", "other", None)]
    deduplicated = rows.dedupe_keep_first(
        table(spark, "src_pos long, id string, text string, n int", records), ["id"]
    )
    assert_rows_equal(deduplicated, records[1:])


@pytest.mark.parametrize("data_type", ["string", "date"])
def test_year_range_filter_is_inclusive(spark, data_type):
    timestamps = [
        "2012-12-31 23:59:59",
        "2013-01-01",
        "2019-12-31T23:59:59",
        "2020-01-01",
        None,
    ]
    df = table(spark, "id int, day string", enumerate(timestamps)).withColumn(
        "day", col("day").cast(data_type)
    )
    assert column(rows.filter_year_range(df, "day", 2013, 2019), "id") == [1, 2]


def test_wide_table_can_be_renamed_and_joined_after_dropping_null_rows(spark):
    wide = spark.range(3).selectExpr(
        "id", *[f"nullif(max(id) OVER (PARTITION BY id), 1) AS c{n}" for n in range(40)]
    )
    renamed = rows.drop_null_rows(wide).toDF("id", *[f"d{n}" for n in range(40)])
    assert sorted(column(renamed.join(spark.range(3), "id"), "d39")) == [0, 2]


def test_running_totals_accumulate_across_partitions(spark, any_size):
    values = [Random(index).randrange(-5, 9) for index in range(2000)]
    groups = {"big": values, "small": values[:3]}
    records = [
        (group, *entry)
        for group, group_values in groups.items()
        for entry in enumerate(group_values)
    ]
    expected = [
        (group, *entry)
        for group, group_values in groups.items()
        for entry in enumerate(accumulate(group_values))
    ]
    with settings(spark, AQE_DISABLED_CONF):
        shuffled = table(
            spark, "group string, at int, value long", records
        ).repartition(3)
        assert_rows_equal(
            ordering.with_running_totals(shuffled, ["value"], ["at"], ["group"]),
            expected,
        )


def test_top_rows_and_preview_respect_sort_order(spark):
    scores = table(
        spark, "name string, score int", [("c", 2), ("a", None), ("d", 1), ("b", 2)]
    )
    assert_rows_equal(
        ordering.get_top_rows(scores, [desc("score"), "name"], 2),
        [(1, "b", 2), (2, "c", 2)],
    )
    assert column(ordering.preview(scores, ["score", "name"]), "name") == [
        "d",
        "b",
        "c",
        "a",
    ]


@pytest.mark.parametrize("batch_edges", ["3", "10000"])
def test_connected_components_handles_chain_star_and_pair(spark, batch_edges):
    chain_edges = pairwise(Random(5).sample(range(401), 401))
    star_edges = [(1000, node) for node in range(1001, 1300)]
    edges = table(
        spark,
        "one int, other int",
        [*chain_edges, *star_edges, (-1, -2), (-2, -1), (-9, -9)],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_edges}):
        components = connected_components(edges)
    component_stats = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_rows_equal(
        component_stats, [(0, 400, 401), (1000, 1299, 300), (-2, -1, 2), (-9, -9, 1)]
    )


def test_primary_key_check_ignores_already_rejected_rows(spark, any_size):
    records = [
        (1, "r", "unknown"),
        (2, "r", "known"),
        (3, "r", "known"),
        (4, None, "unknown"),
        (5, "s", None),
    ]
    reviews = table(spark, "src_pos long, id string, business_id string", records)
    checked = constraints.enforce_not_null(reviews, ["id"])
    checked = constraints.enforce_foreign_key(
        checked, table(spark, "business_id string", [("known",)]), "business_id"
    )
    valid, rejected = constraints.split_valid_and_rejected(
        reviews, constraints.enforce_primary_key(checked, ["id"])
    )
    assert_rows_equal(valid, [records[1], records[4]])
    expected_reasons = [
        (1, "unknown_business"),
        (3, "duplicate_key"),
        (4, "missing_key"),
    ]
    assert_rows_equal(rejected.select("src_pos", "reason"), expected_reasons)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([10, 1, 3, 2], (4, 4.0, math.sqrt(50 / 3), 1, 1.75, 2.5, 4.75, 10)),
        ([7], (1, 7.0, None, 7, 7.0, 7.0, 7.0, 7)),
        ([], (0, *[None] * 7)),
    ],
)
def test_quartiles_are_interpolated(spark, counts, expected):
    assert_rows_equal(
        profiling.describe_counts(table(spark, "n long", zip(counts)), "n"), [expected]
    )


def test_profiling_counts_keys_duplicates_and_rows_per_year(spark):
    records = [
        ("a", date(2018, 12, 31)),
        ("a", date(2019, 1, 1)),
        ("b", date(2019, 5, 1)),
        (None, date(2019, 3, 1)),
    ]
    df = table(spark, "id string, day date", records)
    assert_rows_equal(profiling.count_by_key(df, ["id"]), [("a", 2), ("b", 1)])
    assert_rows_equal(profiling.duplicate_key_stats(df, ["id"]), [(4, 3, 1)])
    expected_by_year = [
        (2018, 1, date(2018, 12, 31), date(2018, 12, 31)),
        (2019, 3, date(2019, 1, 1), date(2019, 5, 1)),
    ]
    assert_rows_equal(profiling.count_by_year(df, "day"), expected_by_year)


def test_constant_feature_has_null_correlation(spark):
    # In floating point, 1 / 49 * 49 is less than 1, which introduces rounding error when partial means are merged.
    df = spark.range(98, numPartitions=2).selectExpr(
        "1 AS constant", "-3 * id AS falling", "id AS target"
    )
    stats = profiling.compute_target_correlations(df, ["constant", "falling"], "target")
    assert_rows_equal(
        stats.select("feature", "correlation"), [("constant", None), ("falling", -1.0)]
    )
    assert stats.filter("feature = 'constant'").first().std == 0


def test_distinct_count_sketches_merge_across_periods(spark):
    ids = spark.range(600_000).selectExpr(
        "string(id % 2) AS period", "string(id % 200001) AS id", "'' AS blank"
    )
    period_sketches = sketches.build_distinct_sketches(
        ids, "period", {"ids": "id", "blanks": "blank"}
    )
    estimates = {
        row.period: row
        for row in sketches.estimate_distinct_counts(
            period_sketches, "period"
        ).collect()
    }
    assert {period: row.row_count for period, row in estimates.items()} == {
        "0": 300_000,
        "1": 300_000,
        "all": 600_000,
    }
    assert all(
        row.ids == pytest.approx(200_001, rel=0.03) and row.blanks == 0
        for row in estimates.values()
    )


def test_estimated_percentiles_have_bounded_rank_error(spark):
    num_rows = 500_000
    ranks = spark.range(num_rows).selectExpr(
        "0 AS year", f"id * 7919 % {num_rows} + 1 AS rank"
    )
    for row in sketches.estimate_percentiles(
        ranks, "year", "rank", (25, 50, 99)
    ).collect():
        assert abs(row.rank - num_rows * row.percentile / 100) <= 1e-4 * num_rows + 1


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 1_000_000
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 1500 THEN -2 WHEN id % 3000 = 1 THEN -3 ELSE id END AS value"
    frequent = sketches.find_frequent_values(
        spark.range(num_rows).selectExpr("0 AS year", value_expr),
        "year",
        "value",
        share=0.001,
    )
    estimates = {row.value: row.estimated_rows for row in frequent.collect()}
    assert estimates == pytest.approx(
        {-1: num_rows / 3, -2: 1000}, abs=0.0005 * num_rows
    )
