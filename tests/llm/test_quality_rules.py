import base64
import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from dinecast.llm import queries
from dinecast.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    fit_compression_bands,
    drop_low_quality,
)
from tests.llm.corpus import (
    check_passthrough_and_collect,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, column

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    parts = [
        "a ",
        "a ",
        "a\n",
        "b ",
        "A ",
        "\r\n",
        "abcdefghi ",
        "abcdefghj ",
        "é<",
        "\0",
        "#",
    ]
    rows = [
        (i, "".join(rng.choices(parts, k=rng.randrange(150)))) for i in range(300)
    ] + make_edge_case_rows()
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    rows += [(1000, boundary_text), (1001, boundary_text.replace(" 39", ""))]
    result_df = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows), "kept", "n_words")
    )
    assert_rows_equal(
        check_passthrough_and_collect(result_df, "doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_quality_counts(text or "")) for doc_id, text in rows],
    )


def test_reports_rejection_reason_for_each_rule(spark):
    def generate_noise(n_words):
        return " ".join(
            base64.b85encode(random.Random(seed).randbytes(40)).decode()
            for seed in range(n_words)
        )

    template = " ".join(f"order_number_{i} is_waiting_for_delivery" for i in range(300))
    cases = [
        (generate_text(1, 40), None),
        (generate_text(2, 1500), None),
        (f"{generate_text(3, 1500)} {generate_noise(10)}", None),
        (None, "too_short"),
        (generate_text(4, 9), "too_short"),
        (generate_text(5, 30) * 3, "repeated_words"),
        (template, "repetitive"),
        (generate_noise(60), "incompressible"),
        (f"{template} {generate_noise(250)}", "odd_chunks"),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    expected = [
        (doc_id, reason is None, reason) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert_rows_equal(
        apply_quality_rules(docs_df).select("doc_id", "kept", "reason"), expected
    )
    assert_rows_equal(drop_low_quality(docs_df), docs_df.filter("doc_id < 3"))


def test_fitted_compression_bands_keep_non_latin_text(spark):
    syllables = "ба ке ло ми ну ра сто вел".split()
    texts = [generate_text(i, 300 + 7 * i, syllables) for i in range(200)]
    docs_df = create_documents_df(spark, enumerate(texts))
    rules = fit_compression_bands(docs_df.filter("doc_id % 2 = 0"))
    assert (
        drop_low_quality(docs_df).count() == 0
        and drop_low_quality(docs_df, rules).count() == 200
    )


def test_empty_input_returns_no_rows_and_default_rules(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []
    assert fit_compression_bands(create_documents_df(spark, [])) == QualityRules()


def test_compression_band_keep_rates_by_quality_label(spark, large_data_dir):
    labels_df = queries.read_corpus_table(spark, large_data_dir, "labels")
    labeled_df = (
        queries.quality_verdicts(spark, large_data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rates_df = (
        labeled_df.groupBy("quality")
        .agg(avg(col("kept").cast("int")).alias("kept"))
        .orderBy("quality")
    )
    bad_keep_rate, good_keep_rate = column(keep_rates_df, "kept")
    assert good_keep_rate > 0.999 and bad_keep_rate < 0.8
