"""Bin packing of document pieces into training sequences, using large-item matching then best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned from a histogram of lengths. The plan is as good
as one computed from all pieces on a single node, but its size depends only on the capacity. Each piece is then
joined to the plan by its length and its rank among pieces of that length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    sort_array,
    struct,
)

from dinecast.llm.frames import unique_column_name, store
from dinecast.llm.ranking import hash_to_fraction, row_hash, with_rank


class Placement(NamedTuple):
    """Assigns pieces of one length, from `first_rank` on, to consecutive sequences: `each` per sequence, at `offset`."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece a `sequence_id` (contiguous from 0) and an `offset`, so that no sequence exceeds `capacity`.

    The seed determines the order of pieces of equal `length`, and duplicate rows each get their own position.
    Pieces with a null or non-positive length take no space and get nulls; pieces above `capacity` raise ValueError.
    Other columns are preserved unless an output column overwrites them. Empty input returns an empty DataFrame.
    """
    pieces = store(pieces)
    length = col("length").cast("long")
    counts = dict(
        pieces.filter(length > 0)
        .groupBy(least(length, lit(capacity + 1)))
        .count()
        .collect()
    )
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than the capacity of {capacity}"
        )

    hash_col, rank_col, placement_col = (
        unique_column_name(pieces, name) for name in ("_draw", "_ranked", "_placement")
    )
    placement_type = pa.struct([(name, pa.int64()) for name in Placement._fields])
    plan = pieces.sparkSession.createDataFrame(
        pa.table(
            {placement_col: pa.array(plan_packing(counts, capacity), placement_type)}
        )
    )
    hashed = pieces.withColumn(hash_col, row_hash(pieces, seed))
    ranked = with_rank(
        hashed, rank_col, length, hash_to_fraction(col(hash_col)), col(hash_col)
    )

    placement = col(placement_col)
    relative_rank = col(rank_col)["rank"] - placement["first_rank"]
    join_condition = (
        (length == placement["length"])
        & (relative_rank >= 0)
        & (relative_rank < placement["sequences"] * placement["each"])
    )
    position_columns = {
        "sequence_id": placement["first_sequence"]
        + call_function("div", relative_rank, placement["each"]),
        "offset": placement["offset"] + relative_rank % placement["each"] * length,
    }
    return (
        ranked.join(broadcast(plan), join_condition, "left")
        .withColumns(position_columns)
        .drop(hash_col, rank_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per `sequence_id`, with their `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for `counts[length]` pieces of each length.

    A sequence holds at most two pieces longer than a third of the capacity, so these are matched first. Pairing the
    longest with the longest that still fits minimizes unpaired pieces. The rest use best-fit decreasing: each goes
    into the sequence with the least free space that can hold it, or into a new sequence.

    Each length adds at most three runs of equally filled sequences, and best fit at least halves a run's free space.
    This gives fewer than 3 * capacity * (2 + log2(capacity)) placements, regardless of the number of pieces.
    """
    plan = _PackingPlan(counts, capacity)
    large_lengths = sorted(length for length in plan.waiting if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = reversed(
            large_lengths[: bisect_left(large_lengths, capacity - longest + 1)]
        )
        paired_length = next(
            (
                length
                for length in candidates
                if length < longest or plan.waiting[length] > 1
            ),
            None,
        )
        pattern = Counter(
            [longest] if paired_length is None else [longest, paired_length]
        )
        plan.open_with(pattern)
        for length in pattern:
            if not plan.waiting[length]:
                del large_lengths[bisect_left(large_lengths, length)]
    for length in sorted(plan.waiting, reverse=True):
        while plan.waiting[length]:
            plan.fill_tightest(length)
    return plan.placements


class _PackingPlan:
    """Mutable packing state. Open runs are (free space, first sequence, sequence count), sorted by free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.waiting = +Counter(counts)
        self.placements: list[Placement] = []
        self._counts, self._capacity = counts, capacity
        self._runs: list[tuple[int, int, int]] = []
        self._sequences = 0

    def open_with(self, pattern: Counter[int]) -> None:
        """Open as many sequences as the unplaced pieces allow, each with `pattern[length]` pieces of each length."""
        free_space, first_sequence, n_sequences = self._open(
            min(
                self.waiting[length] // per_sequence
                for length, per_sequence in pattern.items()
            )
        )
        for length, per_sequence in pattern.items():
            free_space = self._place(
                length, per_sequence, free_space, first_sequence, n_sequences
            )
        insort(self._runs, (free_space, first_sequence, n_sequences))

    def fill_tightest(self, length: int) -> None:
        """Assign unplaced pieces to the best-fit run. A sequence remains the best fit until no more pieces fit."""
        n_unplaced = self.waiting[length]
        best_fit_index = bisect_left(self._runs, (length,))
        if best_fit_index < len(self._runs):
            free_space, first_sequence, n_sequences = self._runs.pop(best_fit_index)
        else:
            free_space, first_sequence, n_sequences = self._open(
                -(-n_unplaced // (self._capacity // length))
            )
        per_sequence = min(free_space // length, n_unplaced)
        n_filled = min(n_sequences, n_unplaced // per_sequence)
        insort(
            self._runs,
            (
                self._place(length, per_sequence, free_space, first_sequence, n_filled),
                first_sequence,
                n_filled,
            ),
        )
        if n_filled < n_sequences:
            insort(
                self._runs,
                (free_space, first_sequence + n_filled, n_sequences - n_filled),
            )

    def _open(self, n_sequences: int) -> tuple[int, int, int]:
        self._sequences += n_sequences
        return self._capacity, self._sequences - n_sequences, n_sequences

    def _place(
        self,
        length: int,
        per_sequence: int,
        free_space: int,
        first_sequence: int,
        n_sequences: int,
    ) -> int:
        first_rank = self._counts[length] - self.waiting[length]
        self.placements.append(
            Placement(
                length,
                first_rank,
                first_sequence,
                n_sequences,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self.waiting[length] -= per_sequence * n_sequences
        return free_space - per_sequence * length
