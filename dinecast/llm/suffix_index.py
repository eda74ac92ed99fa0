"""Find identical fixed-length substrings of a text using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) values of adjacent suffixes are computed in increasing order, by breadth-first
backward extension of suffix array intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at
the requested length, so long repeats cost no more than short ones.
"""

import numpy as np

from dinecast.llm.arrays import concat_ranges


def compute_window_classes(data: np.ndarray, width: int) -> np.ndarray:
    """Return an equivalence class ID per position, shared by positions that start with the same `width` bytes."""
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols, width)
    class_ids = np.empty(len(symbols), np.int64)
    class_ids[suffix_array] = np.cumsum(
        compute_lcp_array(symbols[suffix_array - 1], width) < width
    )
    return class_ids[:-1]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by at least the first `depth` symbols of each suffix.

    `symbols` must end with a 0 sentinel that appears nowhere else.
    """
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_length))
        sort_keys = np.zeros(len(ranks), np.int64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            sort_keys <<= bits_per_rank
            sort_keys[: len(shifted_ranks)] |= shifted_ranks
        suffix_array = np.argsort(sort_keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return suffix_array
        sort_keys = sort_keys[suffix_array]
        ranks[suffix_array[1:]] = np.cumsum(sort_keys[1:] != sort_keys[:-1])


def compute_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in sorted order, capped at `max_length`.

    Each iteration prepends one symbol to the previous iteration's substrings. If a substring's interval ends at a
    boundary that no shorter substring reached, the suffixes on either side first differ at its last symbol. Only
    those intervals are extended further, so their total across all iterations is at most the number of suffixes.
    """
    num_suffixes = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(num_suffixes, np.int32)
    lf_mapping[symbol_order] = np.arange(num_suffixes)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    prev_rows = symbol_order[:-1][is_same_symbol]
    next_rows = symbol_order[1:][is_same_symbol]
    prev_occurrence = np.full(num_suffixes, -1, np.int32)
    next_occurrence = np.full(num_suffixes, num_suffixes, np.int32)
    prev_occurrence[next_rows], next_occurrence[prev_rows] = prev_rows, next_rows

    lcp = np.full(num_suffixes + 1, max_length, np.int32)
    lcp[[0, num_suffixes]] = 0
    starts = np.array([0])
    ends = np.array([num_suffixes])
    for length in range(max_length):
        interval_sizes = ends - starts
        rows = concat_ranges(starts, interval_sizes)
        # LF-mapping a symbol's first and last occurrence in an interval gives the bounds of the extended interval.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, interval_sizes)]]
        )
        ends = (
            np.sort(
                lf_mapping[
                    rows[next_occurrence[rows] >= np.repeat(ends, interval_sizes)]
                ]
            )
            + 1
        )
        is_unvisited = lcp[ends] == max_length
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]
