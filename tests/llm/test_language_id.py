import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from dinecast.llm import language_id, queries
from dinecast.llm.language_id import identify_languages, train_language_models
from dinecast.llm.texts import TextBatch
from tests.llm.corpus import (
    check_passthrough_and_collect,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

SYLLABLES_BY_LANG = {
    "aa": (),
    "bb": "ba ke ötz sch ung ä lo ver".split(),
    "cc": "ба ке ло ми ну".split(),
}


def make_training_rows():
    return [
        (i, generate_text(i, 40, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANG.items()
        for i in range(15)
    ]


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits using PPM method C with exclusion, one byte and one context at a time."""

    def iter_byte_contexts(text):
        padded = b"\xff" * order + text.encode()
        for pos in range(order, len(padded)):
            yield padded[pos], [
                padded[pos - depth : pos] for depth in range(order, -1, -1)
            ]

    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for byte, contexts in iter_byte_contexts(training_text):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order, monkeypatch):
    models = train_language_models(
        create_documents_df(spark, make_training_rows()), order
    )
    texts = [
        "",
        "b",
        "🙂 unseen",
        *[
            generate_text("new", 30, syllables)
            for syllables in SYLLABLES_BY_LANG.values()
        ],
    ]
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", 50)
    training_sets = [
        [text for _, text, label in make_training_rows() if label == lang]
        for lang in SYLLABLES_BY_LANG
    ]
    expected = [
        [
            reference_code_length(training_texts, text, order)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    np.testing.assert_allclose(
        models.code_lengths(TextBatch([text.encode() for text in texts])), expected
    )


@pytest.mark.parametrize("max_nodes", [300, 100_000])
def test_probabilities_sum_to_one_even_after_pruning(spark, max_nodes):
    models = train_language_models(
        create_documents_df(spark, make_training_rows()), 3, max_nodes
    )
    assert (
        sum(
            len(level.grams) for tree in models.trees.values() for level in tree._levels
        )
        <= max_nodes
    )
    for tree in models.trees.values():
        for context in (b" ba", b"sch", b"xyz", b"\xff\xff\xff"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identifies_rare_language_after_pruning(spark):
    rows = [(i, generate_text(i, 400), "aa") for i in range(200)] + [
        (0, generate_text(0, 30, SYLLABLES_BY_LANG["cc"]), "cc")
    ]
    models = train_language_models(create_documents_df(spark, rows), max_nodes=1000)
    assert (
        identify_languages(
            create_documents_df(
                spark, [(1, generate_text(1, 9, SYLLABLES_BY_LANG["cc"]))]
            ),
            models,
        )
        .first()
        .lang_pred
        == "cc"
    )


def test_edge_case_rows_get_known_language_or_undetermined(spark):
    rows = [
        (i, generate_text("new", 25, syllables))
        for i, syllables in enumerate(SYLLABLES_BY_LANG.values())
    ] + make_edge_case_rows()
    training_docs = create_documents_df(
        spark,
        [
            *make_training_rows(),
            (1, None, "dd"),
            (2, "", "dd"),
            (None, "unlabelled", None),
        ],
    )
    result = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows), "score"),
        train_language_models(training_docs),
    )
    predictions = check_passthrough_and_collect(
        result, "doc_id", "text", "lang_pred", "score"
    )
    assert len(predictions) == len(rows)
    assert_rows_equal(
        [(doc_id, lang) for doc_id, _, lang, _ in predictions if doc_id in range(3)],
        enumerate(SYLLABLES_BY_LANG),
    )
    for _, text, lang, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES_BY_LANG and 1 / 3 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_breaks_ties_alphabetically(spark):
    docs = create_documents_df(spark, [(1, "same", "zz"), (2, "same", "yy")])
    assert_rows_equal(
        identify_languages(docs, train_language_models(docs)).select(
            "lang_pred", "score"
        ),
        [("yy", 0.5)] * 2,
    )


def test_empty_tables(spark):
    empty_docs = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "text", "en")])
    assert_rows_equal(
        identify_languages(docs, train_language_models(empty_docs)).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    assert identify_languages(empty_docs, train_language_models(docs)).collect() == []


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = queries.read_corpus_table(spark, data_dir)
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    mislabeled_docs = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "leaked").otherwise(col("lang"))
    )
    mislabeled_docs.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in predictions if row.held_out) == sorted(
        held_out_ids
    )
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ) > 0.98 * len(held_out_ids)
