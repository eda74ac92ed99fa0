"""NumPy helpers for ragged arrays, stored as short contiguous segments of one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, with 0 for empty segments."""
    totals = np.zeros(
        len(offsets) - 1, values.dtype if values.itemsize == 8 else np.int64
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of maximal runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is much faster than `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `sorted_values`, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def batch_slices(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_batch_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_batch_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment to one binary value of little-endian uint32 integers."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * 4),
        pa.py_buffer(values.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `to_binary` into values and offsets."""
    segments = column.to_pylist()
    return np.frombuffer(b"".join(segments), "<u4"), lengths_to_offsets(
        [len(segment) // 4 for segment in segments]
    )
