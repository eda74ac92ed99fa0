"""Store a task's texts in a contiguous UTF-8 byte array for vectorized word splitting and hashing."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dinecast.llm.arrays import (
    GOLDEN_RATIO,
    batch_slices,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"

# Small enough for one batch's arrays to fit in a CPU core's cache.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class WordHashes:
    """64-bit word hashes for a batch of texts. The hashes for text i are `hashes[offsets[i] : offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every `width`-word n-gram within a single text."""
        window_counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        starts = concat_ranges(self.offsets[:-1], window_counts)
        rolling_hashes = np.zeros(max(len(self.hashes) - width + 1, 0), np.uint64)
        for step in range(width):
            rolling_hashes *= GOLDEN_RATIO
            rolling_hashes += self.hashes[step : step + len(rolling_hashes)]
        return (
            lengths_to_segment_ids(window_counts),
            starts,
            mix64(rolling_hashes[starts]),
        )


class TextBatch:
    """A batch of texts, stored individually in `values` and concatenated in `data`, with text i at `offsets[i]`."""

    def __init__(self, values: list[bytes]) -> None:
        self.values = values
        self.lengths = np.array([len(value) for value in values], np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        self._padded = b"".join([*values, bytes(8)])
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]

    def __len__(self) -> int:
        return len(self.values)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_set`."""
        lookup_table = bytes(value in byte_set for value in range(256))
        return np.frombuffer(self._padded.translate(lookup_table), bool)[:-8]

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `byte_set`."""
        return segment_sums(self.among(byte_set), self.offsets)

    def eights(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))

    def words(self, is_separator: np.ndarray | None = None) -> WordHashes:
        """Split the texts on separator bytes (ASCII whitespace by default) and hash each word."""
        in_word = ~(self.among(WHITESPACE) if is_separator is None else is_separator)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordHashes(
            self._hash_spans(starts, ends), np.searchsorted(starts, self.offsets)
        )

    def _hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        def hash_blocks(block_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
            remaining_bytes = (span_ends - block_starts).astype(np.uint64)
            excess_bits = (8 - np.minimum(remaining_bytes, 8)) * np.uint64(8)
            return mix64(
                mix64(self.eights()[block_starts] << excess_bits)
                + remaining_bytes * GOLDEN_RATIO
            )

        hashes = hash_blocks(starts, ends)
        long_spans = np.flatnonzero(ends - starts > 8)
        extra_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
        tail_hashes = hash_blocks(
            np.repeat(starts[long_spans], extra_blocks)
            + 8 * concat_ranges(1, extra_blocks),
            np.repeat(ends[long_spans], extra_blocks),
        )
        hashes[long_spans] += segment_sums(
            tail_hashes, lengths_to_offsets(extra_blocks)
        )
        return hashes


def iter_text_batches(
    column: pa.Array | pa.ChunkedArray, slice_bytes: int = _SLICE_BYTES
) -> Iterator[TextBatch]:
    """Yield batches of whole texts from a binary column, which must not contain nulls."""
    for row_slice in batch_slices(pc.binary_length(column).to_numpy(), slice_bytes):
        yield TextBatch(column[row_slice].to_pylist())


def as_bytes(text: Column) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    text: Column,
    batch_func: Callable[[TextBatch], Mapping[str, ArrayLike]],
    schema_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Build a struct column matching `schema_ddl` from `batch_func`, which maps a text batch to one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_texts(column: pa.Array) -> pa.Array:
        record_batches = [
            pa.RecordBatch.from_pydict(batch_func(batch), arrow_schema)
            for batch in iter_text_batches(column, slice_bytes)
        ]
        return (
            pa.Table.from_batches(record_batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return arrow_udf(process_texts, schema)(as_bytes(text))
