import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dinecast.llm import queries
from dinecast.llm.packing import assemble_sequences, pack_pieces, plan_packing
from dinecast.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    check_passthrough_and_collect,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, table


def reference_token_chunks(rows, tokenizer_name, capacity, eos_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def check_and_sum_sequence_lengths(placements):
    """Assert that the (sequence, offset, length) placements are contiguous and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def reference_packed_lengths(lengths, capacity):
    pending = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while pending:
        sequence_lengths.append(pending.pop())
        if fitting := [
            length for length in pending if sequence_lengths[-1] + length <= capacity
        ]:
            sequence_lengths[-1] += pending.pop(len(fitting) - 1)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            total for total in sequence_lengths if total + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_plan_matches_reference_packing(counts):
    plan = plan_packing(counts, 30)
    pieces = [(run, index) for run in plan for index in range(run.sequences * run.each)]
    ranks = [
        (length, rank) for length in sorted(counts) for rank in range(counts[length])
    ]
    assert (
        sorted((run.length, run.first_rank + index) for run, index in pieces) == ranks
    )
    placements = [
        (
            run.first_sequence + index // run.each,
            run.offset + index % run.each * run.length,
            run.length,
        )
        for run, index in pieces
    ]
    assert check_and_sum_sequence_lengths(placements) == reference_packed_lengths(
        list(Counter(counts).elements()), 30
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(0)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(10**12) // length for length in range(1, 2049)},
                2048,
            )
        )
        < 20_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(5)
    parts = [
        *EDGE_CASE_TEXTS[1:],
        " ",
        " ",
        "it's",
        "'",
        "S",
        "́",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        (i, "".join(rng.choices(parts, k=i))) for i in range(100)
    ] + make_edge_case_rows()
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "length"),
        resolve_tokenizer_path(name),
        64,
        7,
    )
    assert_rows_equal(pieces_df, reference_token_chunks(rows, name, 64, 7))


def test_packs_each_piece_once_with_skewed_lengths(spark, any_size):
    rng = random.Random(6)
    lengths = [rng.randint(1, 50) for _ in range(600)] + [7] * 400 + [50] * 50
    pieces_df = with_conflicting_columns(
        table(spark, "length int", zip([*lengths, None, 0])), "offset"
    )
    placements = check_passthrough_and_collect(
        pack_pieces(pieces_df, 50), "sequence_id", "offset", "length"
    )
    assert_rows_equal(
        [row for row in placements if not row[2]], [(None, None, None), (None, None, 0)]
    )
    assert check_and_sum_sequence_lengths(
        [row for row in placements if row[2]]
    ) == reference_packed_lengths(lengths, 50)


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_pieces(table(spark, "length int", [(3,), (51,)]), 50)


def test_pieces_round_trip_through_assembled_sequences(spark):
    rows = [(i, generate_text(i, i)) for i in range(40)]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, rows),
            resolve_tokenizer_path(queries.TOKENIZER),
            32,
            0,
        ),
        32,
    )
    recovered = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], 32]
        )
    ]
    assert_rows_equal(
        recovered,
        [
            (piece[0], piece[-1])
            for piece in reference_token_chunks(rows, queries.TOKENIZER, 32, 0)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            queries.build_training_pieces(create_documents_df(spark, [])), 2048
        ).collect()
        == []
    )


def test_packed_sequences_query_has_high_packing_efficiency(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in reference_token_chunks(rows, queries.TOKENIZER, 2048, 0)
    ]
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    assert_rows_equal(
        [
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in packed_rows
        ],
        expected,
    )
    sequence_lengths = check_and_sum_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    )
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.995 * 2048 * len(
        sequence_lengths
    )
