import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from dinecast.llm import queries
from dinecast.llm.frames import store
from dinecast.llm.packing import pack_pieces
from tests.llm.corpus import (
    check_passthrough_and_collect,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, losing_executors, table

FOOTER = generate_text("footer", 60)
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [(i, generate_text(i, 80)) for i in range(12)] + [
    (None, generate_text("no id", 50)),
    (50, generate_text("long", 9000)),
]


def create_dirty_documents(spark):
    rows = [
        (doc_id, f"{text}\n{FOOTER}", "en", f"site{doc_id}")
        for doc_id, text in CLEAN_ROWS
    ]
    rows += [
        rows[3],
        (20, None),
        (21, ""),
        (22, "buy now " * 50),
        (23, FOOTER, None, "mirror"),
    ]
    # Document 24 has no footer, so it is a near-duplicate of document 5 only after boilerplate removal.
    rows += [
        (24, replace_random_words(generate_text(5, 80), 1, 0)),
        (25, f"{generate_text(25, 100)} {BENCHMARK_ITEM} {generate_text(26, 100)}"),
    ]
    return create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_clean_documents(spark):
    return pack_pieces(
        queries.build_training_pieces(create_documents_df(spark, CLEAN_ROWS)), 2048
    )


@pytest.fixture
def folder(spark, tmp_path):
    table(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (None, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = with_conflicting_columns(
        create_dirty_documents(spark),
        "kept",
        "leaks",
        "component_id",
        "n_lines",
        "length",
    )
    columns = docs.columns
    clean_ids = [doc_id for doc_id, _ in CLEAN_ROWS]
    for (_, stage), remaining_dirty_ids in zip(
        corpus_pipeline.STAGES, [[3, 23, 24, 25], [3, 24, 25], [25], []]
    ):
        docs = store(stage(spark, docs, folder))
        assert docs.columns == columns
        assert_rows_equal(
            check_passthrough_and_collect(docs, "doc_id"),
            zip(clean_ids + remaining_dirty_ids),
        )
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in CLEAN_ROWS],
    )
    assert_rows_equal(
        corpus_pipeline.STAGES[-1][1](spark, docs, folder), pack_clean_documents(spark)
    )


def test_keeps_one_intact_copy_of_widely_reprinted_article(spark, folder):
    article = "\n".join(generate_text(f"paragraph {i}", 50) for i in range(6))
    texts = [article] * 12 + [
        replace_random_words(article, 1, seed) for seed in range(6)
    ]
    docs = create_documents_df(
        spark, [(i, text, "en", f"site{i}") for i, text in enumerate(texts)]
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder))
    assert_rows_equal(docs.select("doc_id", "text"), [(0, article)])


def test_pipeline_survives_executor_loss(spark, folder):
    create_dirty_documents(spark).write.parquet(f"{folder}/documents.parquet")
    with losing_executors(spark):
        packed = corpus_pipeline.run(spark, folder).collect()
    assert_rows_equal(packed, pack_clean_documents(spark))


def test_empty_corpus_produces_no_sequences(spark, folder):
    create_dirty_documents(spark).filter("false").write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
