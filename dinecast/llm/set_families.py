"""Two set similarity join optimizations that exploit relations between sets (Wang, Qin, Lin, Zhang and Chang, 2017).

A family is a cluster of sets similar to a pivot set. The inverted index is probed once per family, and each
member's overlaps are computed incrementally from the pivot's, using the few tokens that differ. Posting lists are
split into blocks by set size and sorted by position, so a probe skips the rest of a block at the first failing entry.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from dinecast.llm.arrays import (
    batch_slices,
    distinct,
    find_in_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)

_MIN_PIVOT_SIMILARITY = 0.5
_TOKEN_BATCH_SIZE = 1024
_PROBE_BATCH_SIZE = 1 << 11
_SIZE_LIMIT = 1 << 38


class Family(NamedTuple):
    """Sets delta-encoded against a sorted `pivot`. Member i's symmetric difference starts at `changes[offsets[i]]`."""

    pivot: np.ndarray
    changes: np.ndarray
    offsets: np.ndarray

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the intersection size of each member of this family (rows) with each member of `other` (columns)."""
        base_overlap = np.count_nonzero(find_in_sorted(other.pivot, self.pivot) >= 0)
        pivot_overlaps = base_overlap + other._gains_against(self.pivot)
        overlap_matrix = pivot_overlaps + self._gains_against(other.pivot)[:, None]
        common_changes = distinct(
            self.changes[find_in_sorted(distinct(other.changes), self.changes) >= 0]
        )
        for start in range(0, len(common_changes), _TOKEN_BATCH_SIZE):
            tokens = common_changes[start : start + _TOKEN_BATCH_SIZE]
            overlap_matrix += (
                self._change_matrix(tokens) @ other._change_matrix(tokens).T
            ).astype(np.int64)
        return overlap_matrix

    def only(self, members: np.ndarray) -> "Family":
        """Return a family with the same pivot and only the given members."""
        lengths = np.diff(self.offsets)[members]
        return Family(
            self.pivot,
            self.changes[concat_ranges(self.offsets[members], lengths)],
            lengths_to_offsets(lengths),
        )

    def _signs(self, changes: np.ndarray) -> np.ndarray:
        return np.where(find_in_sorted(self.pivot, changes) >= 0, -1, 1)

    def _gains_against(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted `tokens`, minus the pivot's overlap."""
        return segment_sums(
            self._signs(self.changes) * (find_in_sorted(tokens, self.changes) >= 0),
            self.offsets,
        )

    def _change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(
            (self.changes >= tokens[0]) & (self.changes <= tokens[-1])
        )
        columns = find_in_sorted(tokens, self.changes[indices])
        indices = indices[columns >= 0]
        columns = columns[columns >= 0]
        matrix = np.zeros((len(self.offsets) - 1, len(tokens)), np.float32)
        matrix[np.searchsorted(self.offsets, indices, "right") - 1, columns] = (
            self._signs(self.changes[indices])
        )
        return matrix


def cluster_into_families(
    sets: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, Family]]:
    """Cluster sets greedily, yielding (member indices, family). The most central unassigned set is the next pivot."""
    unassigned = np.arange(len(sets))
    if len(sets) > 1:
        lengths = np.array([len(tokens) for tokens in sets])
        codes, vocabulary = pd.factorize(np.concatenate(sets))
        centrality = segment_sums(
            2 * np.bincount(codes)[codes] - len(sets), lengths_to_offsets(lengths)
        )
    while len(unassigned) > 1:
        offsets = lengths_to_offsets(lengths)
        pivot = centrality[unassigned].argmax()
        in_pivot = np.zeros(len(vocabulary), bool)
        in_pivot[codes[offsets[pivot] : offsets[pivot + 1]]] = True
        overlaps = segment_sums(in_pivot[codes], offsets)
        is_member = overlaps >= _MIN_PIVOT_SIMILARITY * (
            lengths + lengths[pivot] - overlaps
        )
        yield unassigned[is_member], _build_family(
            sets, unassigned[pivot], unassigned[is_member]
        )
        unassigned = unassigned[~is_member]
        codes = codes[np.repeat(~is_member, lengths)]
        lengths = lengths[~is_member]
    if len(unassigned):
        yield unassigned, _build_family(sets, unassigned[0], unassigned)


def build_prefix_entries(
    sets: Sequence[np.ndarray], sizes: np.ndarray, threshold_percent: int
) -> tuple[np.ndarray, ...]:
    """Build a family's index entries: each prefix token, with its minimum set size and maximum match size.

    Each set lists its tokens in global order, omitting the leading tokens unique to that set. For two sets to match,
    the tokens from their first common token onward must be enough to meet the threshold. The maximum match size is
    the size of the largest set for which this holds, so it decreases with the token's position.
    """
    lengths = np.array([len(tokens) for tokens in sets])
    prefix_lengths = lengths + sizes * threshold_percent // -100 + 1
    tokens = np.concatenate(
        [
            token_set[:prefix_length]
            for token_set, prefix_length in zip(sets, prefix_lengths)
        ]
    )
    entry_sizes = np.repeat(sizes, prefix_lengths)
    max_match_sizes = (
        np.repeat(lengths, prefix_lengths) - concat_ranges(0, prefix_lengths)
    ) * (100 + threshold_percent) // threshold_percent - entry_sizes
    order = np.argsort(tokens)
    run_starts = run_offsets(tokens[order])[:-1]
    return (
        tokens[order[run_starts]],
        np.minimum.reduceat(entry_sizes[order], run_starts),
        np.maximum.reduceat(max_match_sizes[order], run_starts),
    )


def probe_posting_lists(
    list_ids: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of entries in the same posting list and within each other's maximum match size. List ids start at 0.

    Each entry probes the blocks of sets no larger than its own, stopping in each block once the maximum match size
    drops below its size. An entry whose maximum match size is below its own size still probes, but is not indexed.
    """
    indexed = np.flatnonzero(max_match_sizes >= sizes)
    indexed = indexed[
        np.lexsort([-max_match_sizes[indexed], sizes[indexed], list_ids[indexed]])
    ]
    block_offsets = run_offsets(list_ids[indexed], sizes[indexed])
    block_keys = (list_ids * _SIZE_LIMIT + sizes)[indexed[block_offsets[:-1]]]
    entry_keys = (
        lengths_to_segment_ids(np.diff(block_offsets)) * _SIZE_LIMIT
        - max_match_sizes[indexed]
    )
    first_blocks = np.searchsorted(block_keys, list_ids * _SIZE_LIMIT)
    end_blocks = np.searchsorted(
        block_keys, list_ids * _SIZE_LIMIT + np.minimum(sizes, max_match_sizes), "right"
    )
    for batch in batch_slices(np.ones(len(list_ids)), _PROBE_BATCH_SIZE):
        block_counts = end_blocks[batch] - first_blocks[batch]
        probes = batch.start + lengths_to_segment_ids(block_counts)
        block_ids = concat_ranges(first_blocks[batch], block_counts)
        candidate_counts = (
            np.searchsorted(
                entry_keys, block_ids * _SIZE_LIMIT - sizes[probes], "right"
            )
            - block_offsets[block_ids]
        )
        yield np.repeat(probes, candidate_counts), indexed[
            concat_ranges(block_offsets[block_ids], candidate_counts)
        ]


def find_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of `adjacency` with the lowest row index in its connected component, or -1 if isolated."""
    row_labels = np.full(adjacency.shape[0], -1)
    column_labels = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if row_labels[root] < 0 else []
        while len(frontier):
            row_labels[frontier] = root
            is_new = adjacency[frontier].any(axis=0) & (column_labels < 0)
            column_labels[is_new] = root
            frontier = np.flatnonzero(
                adjacency[:, is_new].any(axis=1) & (row_labels < 0)
            )
    return row_labels, column_labels


def _build_family(
    sets: Sequence[np.ndarray], pivot: int, members: np.ndarray
) -> Family:
    empty_delta = sets[pivot][:0]
    changes = [
        empty_delta if member == pivot else np.setxor1d(sets[pivot], sets[member], True)
        for member in members
    ]
    return Family(
        np.sort(sets[pivot]),
        np.concatenate(changes),
        lengths_to_offsets([len(delta) for delta in changes]),
    )
