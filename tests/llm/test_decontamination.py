import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from dinecast.llm import bm25, queries
from dinecast.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from tests.llm.corpus import (
    check_passthrough_and_collect,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, table

ITEMS_SCHEMA = "item_id long, question string, answer string"


def brute_force_bm25_scores(entries, passages):
    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for word, tf in Counter(entry).items()
        }
        for passage_id, passage in enumerate(passages):
            yield passage_id, entry_id, sum(
                weights.get(word, 0) for word in set(passage)
            ) / sum(weights.values())


@pytest.mark.parametrize("threshold", [0.1, 0.4, 0.7, 1.0])
def test_bm25_pruning_keeps_all_entries_above_threshold(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "_STEPS_AT_ONCE", 500)
    rng = random.Random(7)

    def sample_words(max_words):
        return rng.choices(
            range(300),
            [1 / rank for rank in range(1, 301)],
            k=rng.randint(1, max_words),
        )

    entries = [sample_words(25) for _ in range(150)]
    passages = [sample_words(120) for _ in range(200)] + [
        entry + sample_words(20) for entry in entries[::5]
    ]
    index = bm25.Bm25Index([np.array(entry, np.uint64) for entry in entries], threshold)
    passage_ids = np.repeat(
        np.arange(len(passages)), [len(passage) for passage in passages]
    )
    actual = index.search(passage_ids, np.concatenate(passages).astype(np.uint64))
    expected = [
        hit
        for hit in brute_force_bm25_scores(entries, passages)
        if hit[2] >= threshold - 1e-9
    ]
    assert_rows_equal(zip(*[values.tolist() for values in actual]), expected)


@pytest.mark.parametrize("index_bytes", [1 << 20, 2500], ids=["one_index", "several"])
def test_flags_copied_items_but_not_superficial_matches(spark, index_bytes):
    # The questions and answers are synthetic.
    question = generate_text("question", 30)
    answer = generate_text("answer", 12)
    essay = generate_text("essay", 600)
    items = [(i, generate_text(i, 15 + i), None) for i in range(10, 30)]
    items += [(1, question, answer), (1, question, answer), (2, essay, None)]
    items += [(3, "Who built Zorvane?", "Old Queen Ilm")]
    items += [
        (None, generate_text("nameless", 20), None),
        (4, None, None),
        (5, "", " "),
        (6, "ba", None),
    ]
    filler = generate_text("filler", 300).split()
    cases = [
        (f"Q: {question}\nA: {answer}", [(1, 1.0, 1.0)]),
        (question.upper().replace(" ", " “").replace(".", "…"), [(1, 1.0, 0.0)]),
        (f"{generate_text(0, 500)} {answer}", [(1, 0.0, 1.0)]),
        (" ".join(question.split()[:18]), [(1, 0.6, 0.0)]),
        (" ".join(essay.split()[200:290]), [(2, 0.15, None)]),
        *[
            (" ".join(essay.split()[pos : pos + 13]), [(2, 13 / 600, None)])
            for pos in range(0, 588, 25)
        ],
        ("Who built Zorvane? It was old Queen Ilm.", [(3, 1.0, 1.0)]),
        (
            f"{generate_text('long', 130_000)} {generate_text(12, 27)} {generate_text('nameless', 20)}",
            [(None, 1.0, None), (12, 1.0, None)],
        ),
        *[
            (" ".join([*filler[:pos], question, *filler[pos:]]), [(1, 1.0, 0.0)])
            for pos in range(40, 200, 9)
        ],
        ("Who built Zorvane? Nobody knows.", []),
        (" ".join(reversed(question.split())), []),
        (" ".join(question.split()[:12]), []),
    ]
    docs = create_documents_df(
        spark, [(i, text) for i, (text, _) in enumerate(cases)] + make_edge_case_rows()
    )
    rules = LeakRules(index_bytes=index_bytes)
    result = find_leaks(
        with_conflicting_columns(docs, "leaks"),
        table(spark, ITEMS_SCHEMA, items),
        "question",
        "answer",
        rules,
    )
    actual = [
        (
            doc_id,
            contaminated,
            [
                (leak["item_id"], leak["question_overlap"], leak["answer_overlap"])
                for leak in leaks
            ],
        )
        for doc_id, contaminated, leaks in check_passthrough_and_collect(
            result, "doc_id", "contaminated", "leaks"
        )
    ]
    expected = [(i, bool(leaks), leaks) for i, (_, leaks) in enumerate(cases)]
    assert_rows_equal(
        actual, expected + [(doc_id, False, []) for doc_id, _ in make_edge_case_rows()]
    )


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    item = generate_text("item", 50)
    rows = [(1, replace_random_words(item, 3, 0)), (2, generate_text(2, 50)), (3, None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "leaks", "contaminated"
    )
    clean_docs = drop_contaminated(
        docs, table(spark, "item_id long, text string", [(1, item)])
    )
    assert clean_docs.columns == docs.columns
    assert_rows_equal(clean_docs, docs.filter("doc_id > 1"))


def test_empty_tables(spark):
    no_items = table(spark, ITEMS_SCHEMA, [])
    items = table(spark, ITEMS_SCHEMA, [(1, generate_text(1, 20), None)])
    assert_rows_equal(
        find_leaks(create_documents_df(spark, [(1, "a")]), no_items, "question").select(
            "contaminated"
        ),
        [(False,)],
    )
    assert find_leaks(create_documents_df(spark, []), items, "question").collect() == []


def test_query_lists_items_quoted_by_each_document(spark, large_data_dir):
    def read_normalized_texts(table_name):
        ids, texts = pq.read_table(f"{large_data_dir}/{table_name}.parquet").columns[:2]
        return list(
            zip(
                ids.to_pylist(),
                [
                    " ".join(re.findall(r"\w+", text.lower()))
                    for text in texts.to_pylist()
                ],
            )
        )

    pairs = product(
        read_normalized_texts("documents"), read_normalized_texts("benchmark")
    )
    expected = {
        (doc_id, item_id) for (doc_id, text), (item_id, item) in pairs if item in text
    }
    flagged = (
        queries.benchmark_leaks(spark, large_data_dir).filter("contaminated").collect()
    )
    assert (
        expected
        and {
            (row.doc_id, int(item))
            for row in flagged
            for item in row["items"].split(",")
        }
        == expected
    )
