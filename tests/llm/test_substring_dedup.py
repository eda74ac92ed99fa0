import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from dinecast.llm import queries
from dinecast.llm.substring_dedup import remove_repeated_substrings
from dinecast.llm.suffix_index import compute_lcp_array, compute_window_classes
from tests.llm.corpus import (
    check_passthrough_and_collect,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes)


def brute_force_substring_dedup(rows, window_size):
    """Return the ID, byte length, removed byte count, removed spans and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed_mask)
        ]
        kept_bytes = bytes(
            value for value, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removed_mask),
            spans,
            kept_bytes,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, window_size):
    result_df = remove_repeated_substrings(
        with_conflicting_columns(create_documents_df(spark, rows), "n_bytes"),
        window_size,
    )
    columns = "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    assert_rows_equal(
        check_passthrough_and_collect(result_df, *columns),
        brute_force_substring_dedup(rows, window_size),
    )


def test_removes_later_occurrences_of_rare_and_frequent_substrings(spark, as_if_large):
    passage = generate_text("passage", 40)
    long_text = generate_text("long", 130_000)
    texts = [
        *[
            f"{generate_text(i % 300, 12)} {passage} {generate_text(-i, 12)}"
            for i in range(700)
        ],
        *[replace_random_words(generate_text("near", 300), 4, i) for i in range(20)],
        *[generate_text("copied", 80)] * 600,
        *[f"<{passage[:length]}>" for length in (99, 100, 101)],
        *[
            "a" * 100,
            "b" * 101,
            "c" * 70_000,
            "abcde" * 21,
            "é" * 51,
            "x" + "🙂" * 25 + "y",
            "z" + "🙂" * 25,
        ],
        *[
            long_text[65_480:65_700],
            generate_text("halves", 30),
            generate_text("halves", 30)[:60],
            generate_text("halves", 30)[60:140],
        ],
        generate_text("twice within", 50) * 2,
    ]
    rows = [(i * 37 % 10007, text) for i, text in enumerate(texts)]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            *make_edge_case_rows(20_000),
            (None, passage),
            (30_000, long_text[131_000:131_200]),
        ],
        100,
    )


def test_short_window_on_small_alphabet_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("ab", [3, 1], k=rng.randrange(400))))
        for doc_id in range(200)
    ]
    assert_matches_brute_force(spark, rows, 17)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_repeated_substrings_query_hashes_remaining_bytes(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_substring_dedup(
            rows, 100
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, data_dir), expected)


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 12))
def test_lcp_array_matches_brute_force_up_to_limit(data, limit):
    symbols = [value + 1 for value in data] + [0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        len(commonprefix([data[left:], data[right:]]))
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    bwt = np.array([symbols[start - 1] for start in suffix_array], np.uint16)
    assert compute_lcp_array(bwt, limit).tolist() == [
        0,
        *[min(length, limit) for length in lcp_lengths],
    ]


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 3), st.integers(1, 40))
def test_windows_share_a_class_iff_equal(data, copies, window_size):
    data *= copies
    windows = [data[start : start + window_size] for start in range(len(data))]
    classes = compute_window_classes(
        np.frombuffer(data, np.uint8), window_size
    ).tolist()
    assert len(set(zip(windows, classes))) == len(set(windows)) == len(set(classes))
