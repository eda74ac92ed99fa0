import re
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit

from dinecast.llm import jaccard_join, queries, sql
from dinecast.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from dinecast.llm.set_families import (
    cluster_into_families,
    find_bipartite_components,
    probe_posting_lists,
)
from tests.llm.corpus import (
    assert_matches_duckdb,
    check_passthrough_and_collect,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_shingles(text, width=5):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^ \t-\r]+", lowered)
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(sets, threshold_percent):
    for left, right in combinations(range(len(sets)), 2):
        intersection_size = len(sets[left] & sets[right])
        union_size = len(sets[left]) + len(sets[right]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield left, right, intersection_size / union_size


def brute_force_clusters(rows):
    sets = [make_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right, _ in brute_force_similar_pairs(sets, 75):
        link_counts[left], link_counts[right] = (
            link_counts[left] + 1,
            link_counts[right] + 1,
        )
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            for member in groups[right]:
                groups[member] = groups[left]
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return list(
        zip([doc_id for doc_id, _ in rows], map(len, sets), component_ids, link_counts)
    )


def make_near_duplicate_rows():
    numbered_words = [f"w{i}" for i in range(400)]
    passage = generate_text("passage", 60)
    texts = [
        *[replace_random_words(generate_text("hot", 90), i % 6, i) for i in range(150)],
        *[
            replace_random_words(generate_text(i % 12, 30 + i % 12 * 20), i % 5, i)
            for i in range(60)
        ],
        *[f"{passage} {generate_text(i, i)}" for i in range(40)],
        *[
            " ".join(numbered_words[start : start + 74])
            for start in range(100, 300, 10)
        ],
        *[" ".join(numbered_words[:length]) for length in (33, 34, 44, 58)],
        *[
            f"{generate_text('form', 20)} order{i} {generate_text('end', n_words)}"
            for i in range(8)
            for n_words in (17, 18, 19)
        ],
        *[
            f"{generate_text('page', 20)} page{i} {generate_text('end', 17 + i % 3)}"
            for i in range(12)
        ],
        *[generate_text("copied", 50)] * 80,
        generate_text("copied", 50).upper().replace(" ", "\n\t"),
        *[
            "one two three four",
            "ONE  two three four",
            "one two three four five",
            "one two",
            "É",
            "é",
        ],
    ]
    return [(i * 37 % 1009, text) for i, text in enumerate(texts)]


@pytest.fixture
def tiny_lanes(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_FAMILY_SETS", 10)
    monkeypatch.setattr(jaccard_join, "_LANE_ENTRIES", 4)


def test_groups_and_link_counts_match_brute_force(spark, as_if_large, tiny_lanes):
    rows = [
        *make_near_duplicate_rows(),
        *make_edge_case_rows(),
        (None, generate_text("copied", 50)),
    ]
    result = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows), "n_links")
    )
    assert_rows_equal(
        check_passthrough_and_collect(
            result, "doc_id", "n_shingles", "component_id", "n_links"
        ),
        brute_force_clusters(rows),
    )


def test_lists_each_similar_pair_of_distinct_sets_once(spark, tiny_lanes):
    min_id_by_set = {
        make_shingles(text, 3): doc_id
        for doc_id, text in sorted(make_near_duplicate_rows(), reverse=True)
    }
    ids = list(min_id_by_set.values())
    expected = [
        (*sorted([ids[left], ids[right]]), jaccard)
        for left, right, jaccard in brute_force_similar_pairs(list(min_id_by_set), 60)
    ]
    assert_rows_equal(
        find_similar_pairs(
            create_documents_df(spark, make_near_duplicate_rows()),
            SimilarityConfig(60, 3),
        ),
        expected,
    )


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 0)),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, None),
        (10, ""),
        (None, "a"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        check_passthrough_and_collect(deduplicated, "doc_id", "text"),
        [rows[1], rows[3], *rows[5:]],
    )


def test_keeps_min_doc_id_of_each_brute_force_group(spark, any_size, tiny_lanes):
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, make_near_duplicate_rows())
    )
    assert_rows_equal(
        deduplicated.select("doc_id"),
        {
            (component_id,)
            for _, _, component_id, _ in brute_force_clusters(
                make_near_duplicate_rows()
            )
        },
    )


def test_deduplicates_dense_cluster_without_comparing_all_family_pairs(
    spark, tiny_lanes, monkeypatch
):
    pair_counts = []
    original_described = jaccard_join._described

    def described_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_described(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_described", described_spy)
    rows = [
        (i, replace_random_words(generate_text("cloud", 200), 2, i))
        for i in range(1500)
    ]
    rows += [
        (2000 + i, replace_random_words(generate_text("cloud", 200), 10, f"far {i}"))
        for i in range(3)
    ]
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, rows)).select("doc_id"),
        [(0,), (2000,), (2001,), (2002,)],
    )
    # An all-pairs comparison of the roughly 150 families would check over 11,000 pairs.
    assert sum(pair_counts) < 600


def test_links_templated_pages_without_pairwise_comparison(spark):
    text = concat_ws(
        " ", lit(generate_text("head", 30)), col("id"), lit(generate_text("foot", 30))
    ).alias("text")
    groups = find_near_duplicate_groups(
        spark.range(60_000).select(col("id").alias("doc_id"), text)
    )
    assert_rows_equal(
        groups.groupBy("component_id", "n_links").count(), [(0, 59_999, 60_000)]
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_duckdb(
        queries.near_duplicates(spark, data_dir), sql.NEAR_DUPLICATES, data_dir
    )


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=12))
def test_overlaps_derived_from_pivots_are_exact(sets):
    families = list(cluster_into_families([np.array(list(tokens)) for tokens in sets]))
    assert sorted(member for members, _ in families for member in members) == list(
        range(len(sets))
    )
    for members, family in families:
        for other_members, other_family in families:
            assert family.overlaps(other_family).tolist() == [
                [len(sets[a] & sets[b]) for b in other_members] for a in members
            ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 6), st.integers(0, 8)), max_size=25
    )
)
def test_probing_skips_only_entries_outside_size_bounds(entries):
    actual = [
        pair
        for chunk in probe_posting_lists(*np.array(entries, int).reshape(-1, 3).T)
        for pair in zip(*chunk)
    ]
    assert sorted(actual) == [
        (probe, hit)
        for probe, (list_id, size, size_bound) in enumerate(entries)
        for hit, (other_list_id, other_size, other_size_bound) in enumerate(entries)
        if list_id == other_list_id
        and other_size <= min(size, size_bound)
        and size <= other_size_bound
    ]


def test_bipartite_components_follow_transitive_links():
    adjacency = np.array(
        [[1, 0, 0, 0], [0, 0, 0, 0], [0, 0, 1, 0], [1, 1, 0, 0], [0, 1, 0, 0]], bool
    )
    row_labels, column_labels = find_bipartite_components(adjacency)
    assert (row_labels.tolist(), column_labels.tolist()) == (
        [0, -1, 2, 0, 0],
        [0, 0, 2, -1],
    )
