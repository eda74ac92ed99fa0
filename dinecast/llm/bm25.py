"""BM25 index that retrieves all entries meeting a score threshold using block-max WAND (Ding and Suel, 2011).

Scores are normalized by each entry's self-match score, so one threshold works for entries of any length.
Search is vectorized: each step of the algorithm advances the cursors of all queries in a batch in one array operation.
"""

from collections.abc import Sequence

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

_K1, _B = 1.2, 0.75
_BLOCK_ENTRIES = 16
_STEPS_AT_ONCE = 1 << 18
_SCORE_TOLERANCE = 1e-9


class Bm25Index:
    """Inverted index over entries, each a non-empty array of word hashes."""

    def __init__(self, entries: Sequence[np.ndarray], min_score: float) -> None:
        num_entries = len(entries)
        lengths = np.array([len(words) for words in entries])
        vocabulary, word_ids = np.unique(np.concatenate(entries), return_inverse=True)
        postings, term_freq = np.unique(
            lengths_to_segment_ids(lengths) * len(vocabulary) + word_ids,
            return_counts=True,
        )
        entry_ids, term_ids = np.divmod(postings, len(vocabulary))
        doc_freq = np.bincount(term_ids)[term_ids]
        length_norm = _K1 * (1 - _B + _B * lengths[entry_ids] / lengths.mean())
        weights = (
            np.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * (_K1 + 1)
            / (term_freq + length_norm)
        )
        weights /= np.bincount(entry_ids, weights)[entry_ids]

        doc_freq_order = np.lexsort([-doc_freq, entry_ids])
        self._vocabulary = pd.Index(vocabulary)
        self._min_score = min_score
        self._entries = num_entries
        self._offsets = run_offsets(entry_ids)
        self._terms = term_ids[doc_freq_order]
        self._weights = weights[doc_freq_order]
        self._build_blocks(entry_ids)

    def search(
        self, word_query_ids: np.ndarray, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query IDs, entry IDs and scores that meet the threshold. Word i belongs to query `word_query_ids[i]`."""
        word_ids = self._vocabulary.get_indexer(word_hashes)
        query_term_keys = distinct(
            word_query_ids[word_ids >= 0] * len(self._vocabulary)
            + word_ids[word_ids >= 0]
        )
        query_ids, term_ids = np.divmod(query_term_keys, len(self._vocabulary))
        offsets = run_offsets(query_ids)
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for query_batch in batch_slices(
            segment_sums(self._list_lengths[term_ids], offsets), _STEPS_AT_ONCE
        ):
            term_slice = slice(offsets[query_batch.start], offsets[query_batch.stop])
            pivot_query_ids, pivots = self._pivots(
                query_ids[term_slice], term_ids[term_slice]
            )
            for pivot_batch in batch_slices(
                self._offsets[pivots + 1] - self._offsets[pivots], _STEPS_AT_ONCE
            ):
                scores = self._scores(
                    query_term_keys[term_slice],
                    pivot_query_ids[pivot_batch],
                    pivots[pivot_batch],
                )
                is_hit = scores >= self._min_score - _SCORE_TOLERANCE
                hits.append(
                    (
                        pivot_query_ids[pivot_batch][is_hit],
                        pivots[pivot_batch][is_hit],
                        np.minimum(scores[is_hit], 1.0),
                    )
                )
        return tuple(np.concatenate(column) for column in zip(*hits))

    def _build_blocks(self, entry_ids: np.ndarray) -> None:
        """Split each posting list at entry block boundaries and store each block's bitmask and maximum impact.

        An entry's most common terms, up to a total weight of half the threshold, are assumed to match and are pruned
        to keep their posting lists short. Impact is a term's weight divided by the remaining score the entry needs.
        """
        cum_weights = np.cumsum(self._weights)
        is_pruned = (
            cum_weights - (cum_weights - self._weights)[self._offsets[entry_ids]]
            <= self._min_score / 2
        )
        required_scores = (
            self._min_score
            - 2 * _SCORE_TOLERANCE
            - segment_sums(self._weights * is_pruned, self._offsets)
        )
        postings = np.flatnonzero(~is_pruned)
        postings = postings[np.argsort(self._terms[postings], kind="stable")]
        term_ids, (block_ids, positions) = self._terms[postings], np.divmod(
            entry_ids[postings], _BLOCK_ENTRIES
        )
        block_starts = run_offsets(term_ids, block_ids)[:-1]
        self._blocks = block_ids[block_starts]
        self._members = np.bitwise_or.reduceat(1 << positions, block_starts)
        self._block_maxima = np.maximum.reduceat(
            self._weights[postings] / required_scores[entry_ids[postings]], block_starts
        )
        self._list_lengths = np.bincount(
            term_ids[block_starts], minlength=len(self._vocabulary)
        )
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def _pivots(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, entry) pairs to score: those whose cursors' block maxima sum to at least 1.

        Cursors are grouped by (query, block), and a group is skipped if its maxima sum to less than 1. Otherwise its
        pivot is the first entry where the cumulative upper bound reaches 1, and earlier cursors skip ahead to it.
        """
        block_indices = concat_ranges(
            self._list_starts[term_ids], self._list_lengths[term_ids]
        )
        base_keys = (
            np.repeat(query_ids, self._list_lengths[term_ids]) * self._entries
            + self._blocks[block_indices] * _BLOCK_ENTRIES
        )
        group_ids, base_keys = pd.factorize(base_keys)
        remaining_bits = self._members[block_indices]
        upper_bounds = self._block_maxima[block_indices]
        candidate_keys = [np.zeros(0, np.int64)]
        while len(group_ids):
            is_active = (
                np.bincount(
                    group_ids, upper_bounds * (remaining_bits > 0), len(base_keys)
                )
                >= 1
            )
            keep_mask = is_active[group_ids] & (remaining_bits > 0)
            group_ids = (np.cumsum(is_active) - 1)[group_ids[keep_mask]]
            remaining_bits = remaining_bits[keep_mask]
            upper_bounds = upper_bounds[keep_mask]
            base_keys = base_keys[is_active]

            cursor_positions = group_ids * _BLOCK_ENTRIES + np.bitwise_count(
                (remaining_bits & -remaining_bits) - 1
            )
            entry_bounds = np.bincount(
                cursor_positions, upper_bounds, len(base_keys) * _BLOCK_ENTRIES
            ).reshape(-1, _BLOCK_ENTRIES)
            pivots = np.count_nonzero(entry_bounds.cumsum(axis=1) < 1, axis=1)
            is_candidate = (
                entry_bounds[
                    np.arange(len(pivots)), np.minimum(pivots, _BLOCK_ENTRIES - 1)
                ]
                >= 1
            )
            candidate_keys.append((base_keys + pivots)[is_candidate])
            remaining_bits &= (-1 << (pivots + is_candidate))[group_ids]
        return np.divmod(np.concatenate(candidate_keys), self._entries)

    def _scores(
        self, query_term_keys: np.ndarray, query_ids: np.ndarray, entry_ids: np.ndarray
    ) -> np.ndarray:
        term_counts = self._offsets[entry_ids + 1] - self._offsets[entry_ids]
        postings = concat_ranges(self._offsets[entry_ids], term_counts)
        is_in_query = (
            find_in_sorted(
                query_term_keys,
                np.repeat(query_ids, term_counts) * len(self._vocabulary)
                + self._terms[postings],
            )
            >= 0
        )
        return segment_sums(
            self._weights[postings] * is_in_query, lengths_to_offsets(term_counts)
        )
