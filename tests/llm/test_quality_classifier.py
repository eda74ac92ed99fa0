import math
import random

import pytest
from pyspark.sql.functions import avg, col

from dinecast.llm import queries
from dinecast.llm.quality_classifier import (
    classify_quality,
    combine_quality_signals,
    parse_url_site,
)
from tests.llm.corpus import (
    check_passthrough_and_collect,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, table

LABELS_SCHEMA = "doc_id long, quality int"


def estimate_prior_strength(sites):
    sites = [
        (sum(scores), len(scores), rate) for scores, rate in sites if len(scores) > 1
    ]
    excess_variance = sum(
        (score_sum - n * rate) ** 2 / n - rate * (1 - rate)
        for score_sum, n, rate in sites
    )
    return max(
        1,
        sum((n - 1) * rate * (1 - rate) for _, n, rate in sites) / excess_variance - 1,
    )


def test_site_rates_match_reference_model(spark, any_size):
    rng, prior = random.Random(4), 0.6
    rows = [
        (host, path, rng.gauss(host_bias + path_bias, 2))
        for host, host_bias, size in [
            ("large", 2, 200),
            ("poor", -2, 30),
            ("small", -2, 1),
            (None, 0, 9),
        ]
        for path, path_bias in [("news", 1), ("tags", -2), (None, 0)]
        for _ in range(size)
    ]
    scores = [1 / (1 + math.exp(-log_odds)) for _, _, log_odds in rows]

    def filter_scores(predicate):
        return [score for row, score in zip(rows, scores) if predicate(row)]

    def smooth_rate(group_scores, parent_rate, strength):
        return (sum(group_scores) + strength * parent_rate) / (
            len(group_scores) + strength
        )

    global_rate = sum(scores) / len(scores)
    paths = {row[:2] for row in rows}
    host_strength = estimate_prior_strength(
        [
            (filter_scores(lambda row: row[0] == host), global_rate)
            for host in dict(paths)
        ]
    )
    host_rates = {
        (host, path): smooth_rate(
            filter_scores(lambda row: row[0] == host and row[1] != path),
            global_rate,
            host_strength,
        )
        for host, path in paths
    }
    path_strength = estimate_prior_strength(
        [
            (filter_scores(lambda row: row[:2] == path), host_rates[path])
            for path in paths
        ]
    )
    expected = []
    for i, held_out in enumerate(rows):
        rate = smooth_rate(
            filter_scores(lambda row: row[:2] == held_out[:2] and row is not held_out),
            host_rates[held_out[:2]],
            path_strength,
        )
        odds = math.exp(held_out[2]) * rate / (1 - rate) * (1 - prior) / prior
        expected.append((i, host_rates[held_out[:2]], rate, odds / (1 + odds)))

    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    scored_df = combine_quality_signals(
        table(
            spark,
            "document long, host string, path string, log_odds double",
            indexed_rows,
        ),
        prior,
    )
    assert_rows_equal(
        scored_df.select("document", "host_rate", "path_rate", "quality_score"),
        expected,
    )


def test_large_site_shifts_uncertain_score_more_than_sparse_site(spark):
    sites = [
        ("good", 4.0, 100),
        ("bad", -4.0, 100),
        ("barely_bad", -4.0, 1),
        ("unknown", 0.0, 0),
    ]
    rows = [
        (f"{host}{i}", host, "/", log_odds)
        for host, log_odds, size in sites
        for i in range(size)
    ]
    rows += [("doubtful", host, "/", 0.0) for host, _, _ in sites]
    scored_df = combine_quality_signals(
        table(
            spark, "document string, host string, path string, log_odds double", rows
        ),
        0.5,
    )
    scores = dict(
        scored_df.filter("document = 'doubtful'")
        .select("host", "quality_score")
        .collect()
    )
    assert (
        scores["bad"]
        < 0.1
        < scores["barely_bad"]
        < scores["unknown"]
        < 0.9
        < scores["good"]
    )
    assert scores["unknown"] == pytest.approx(0.5, abs=0.01)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(i, generate_text(i, 20 + i), "en", f"site{i % 3}") for i in range(80)]
    rows += [
        (i, generate_text(i, i - 60).upper().replace(" ", "!! "), None, None)
        for i in range(80, 160)
    ]
    labels = [(i, int(i < 80)) for i in range(0, 160, 2)]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [*labels, *labels[:5], (1, 0), (1, 1), (3, None), (None, 0), (777, 1)],
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows()), "kept"
    )
    result = check_passthrough_and_collect(
        classify_quality(docs_df, labels, "source", "lang", 60),
        "doc_id",
        "kept",
        "quality_score",
    )
    assert len(result) == len(rows + make_edge_case_rows()) and all(
        0 <= score <= 1 for _, _, score in result
    )
    assert all(
        is_kept == (doc_id < 80)
        for doc_id, is_kept, _ in result
        if doc_id in range(160)
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 0.75)])
def test_falls_back_to_prior_with_too_few_labels(spark, labels, score):
    result_df = classify_quality(
        create_documents_df(spark, [(1, "a"), (2, "b b")]),
        table(spark, LABELS_SCHEMA, labels),
        "source",
        "lang",
    )
    assert_rows_equal(result_df.select("quality_score"), [(score,), (score,)], 1e-6)


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            create_documents_df(spark, []),
            table(spark, LABELS_SCHEMA, [(1, 1)]),
            "source",
            "lang",
        ).collect()
        == []
    )


def test_parses_host_and_first_directory_from_url(spark):
    expected_by_url = {
        "https://News.Example.com:8080/sport/2020/a.html?x=/y/": (
            "news.example.com",
            "/sport/",
        ),
        "http://example.org/page": ("example.org", None),
        "not a url": (None, None),
        None: (None, None),
    }
    assert_rows_equal(
        table(spark, "url string", zip(expected_by_url)).select(*parse_url_site("url")),
        expected_by_url.values(),
    )


def test_accuracy_on_held_out_labels(spark, large_data_dir, tmp_path):
    labels_df = queries.read_corpus_table(spark, large_data_dir, "labels")
    labels_df.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_data_dir}/documents.parquet")
    holdout_df = queries.quality_scores(spark, str(tmp_path)).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05
