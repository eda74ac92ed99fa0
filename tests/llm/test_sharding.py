import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dinecast.llm import queries
from dinecast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    check_passthrough_and_collect,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, settings

SOURCE_COUNTS = {"large": 1500, "middle": 700, "small": 60, None: 200}


def make_mixed_source_rows():
    return [
        (doc_id, "text", None, source)
        for doc_id, source in enumerate(Counter(SOURCE_COUNTS).elements())
    ]


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )


def test_each_shard_and_its_first_half_are_stratified_by_source(spark, any_size):
    rows = make_mixed_source_rows() + make_edge_case_rows()
    assignments = check_passthrough_and_collect(
        assign_shards(
            with_conflicting_columns(create_documents_df(spark, rows), "slot"), 7
        ),
        "shard",
        "slot",
        "source",
    )
    assert len(assignments) == len(rows)
    assert_shards_balanced_and_contiguous([row[:2] for row in assignments], 7)
    total_counts = Counter(source for _, _, source in assignments)
    for slot_limit in (len(rows), len(rows) // 14):
        for shard_id in range(7):
            shard_counts = Counter(
                source
                for shard, slot, source in assignments
                if shard == shard_id and slot < slot_limit
            )
            assert all(
                abs(
                    shard_counts[source]
                    - shard_counts.total() * total_counts[source] / len(rows)
                )
                < 2.5
                for source in total_counts
            )


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    def collect_assignments(df, seed):
        return sorted(
            assign_shards(df, 5, seed=seed).select("doc_id", "shard", "slot").collect()
        )

    docs_df = create_documents_df(spark, make_mixed_source_rows())
    baseline = collect_assignments(docs_df, 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_assignments(docs_df.repartition(5), 1) == baseline
    assert sum(
        left.shard == right.shard
        for left, right in zip(baseline, collect_assignments(docs_df, 2))
    ) < 0.3 * len(baseline)


def test_single_row_sources_are_distributed_across_shards(spark):
    docs_df = create_documents_df(
        spark,
        make_mixed_source_rows() + [(i, "lone", None, f"site{i}") for i in range(800)],
    )
    counts = (
        assign_shards(docs_df, 4)
        .filter("text = 'lone'")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert [count for _, count in counts] == pytest.approx([200] * 4, abs=40)


def test_handles_small_and_empty_inputs(spark):
    assert_shards_balanced_and_contiguous(
        assign_shards(create_documents_df(spark, [(1, "a")] * 3), 24)
        .select("shard", "slot")
        .collect(),
        24,
    )
    assert assign_shards(create_documents_df(spark, []), 24).collect() == []


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(create_documents_df(spark, make_mixed_source_rows()), 3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for path in files for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert len(files) > 3 and written_ids == [
        row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()
    ]


def test_stratified_shards_query_returns_size_and_shard_per_document(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    assignments = queries.stratified_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in assignments
        ],
        expected,
    )
    assert_shards_balanced_and_contiguous(
        [(row.shard, row.slot) for row in assignments], 24
    )
