"""Exact substring deduplication: remove all but the first occurrence of each long byte sequence in the corpus.

A window is a substring of the minimum length. A suffix array over the whole corpus would not fit on one machine, so
the corpus is partitioned across many small suffix arrays, with identical windows always routed to the same one:

1. A window's anchor (minimizer) is the minimum hash of its short substrings. Identical windows share an anchor, as
   do most adjacent windows. If an anchor is very common, each of its windows is keyed by its own hash instead.
2. A counting pass finds duplicate anchors and picks the location of one occurrence as each anchor's bucket (`home`).
3. Consecutive windows in the same bucket form one passage, so a copy and its original are each shuffled about once.
4. Each bucket's passages are indexed with `suffix_index` to find the first occurrence of every window.

Hashes are only used for partitioning. Window equality is determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    flatten,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from dinecast.llm.arrays import (
    GOLDEN_RATIO,
    batch_slices,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from dinecast.llm.census import TextBlocks, DuplicateCounts
from dinecast.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    unique_column_name,
    store,
    with_struct_fields,
    join_document_results,
)
from dinecast.llm.suffix_index import compute_window_classes
from dinecast.llm.texts import TextBatch, as_bytes, iter_text_batches

MIN_LENGTH = 100

# These limits bound bucket size. The threshold caps how many passages an anchor contributes before it counts as
# common. Common windows only contribute substrings of the bucket's own byte range, and a short range has few.
_COMMON_ANCHOR_THRESHOLD = 512
_ANCHOR_CONTEXT_BYTES = 1024
_WINDOW_CONTEXT_BYTES = 128
_STRETCH_BYTES = 1 << 16
_INDEX_BYTES = 1 << 17
_WINDOWS_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start long, end long"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeated_substrings(
    docs_df: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ID, or at a smaller offset in the same text, including overlaps.
    Matches are found in the original input and never span documents. Adds `n_bytes`, `n_removed`, `removed_spans`
    (maximal spans, with `start` and exclusive `end` as UTF-8 byte offsets) and `kept_bytes`, which is binary because
    a span boundary may split a multibyte character.

    Null text is treated as empty. Null IDs sort last, and different texts with the same ID are ordered by hash. Rows
    with the same ID and text count as one document and each get its result. Existing output columns are overwritten.
    """
    if min_length < 8:
        raise ValueError("The minimum length must be at least 8 bytes")
    blocks = TextBlocks(_split_into_chunks(docs_df, min_length))
    anchors = blocks.census(partial(_iter_anchor_hashes, min_length), min_length // 3)
    common_windows = blocks.census(
        partial(_iter_common_window_hashes, min_length), 4, anchors
    )
    passage_schema = f"{_WINDOWS_SCHEMA}, home long, text binary"
    passages_df = store(
        blocks.apply(
            partial(_find_candidate_passages, min_length),
            passage_schema,
            anchors,
            common_windows,
        )
    )

    # Deduplicate passages before indexing, since only the earliest copy can contain a first occurrence.
    earliest_df = passages_df.groupBy("home", "text").agg(
        F.min(struct("document", "start")).alias("place")
    )
    partitioned_df = earliest_df.select(
        "home",
        "text",
        "place.*",
        pmod(xxhash64("home"), lit(blocks.count)).alias("part"),
    )
    first_runs_df = partitioned_df.groupBy("part").applyInArrow(
        lambda rows: _find_first_occurrences(min_length, rows), _WINDOWS_SCHEMA
    )

    # A window is a duplicate if it is in a passage but not a first-occurrence run, so each boundary toggles that state.
    runs_df = (
        passages_df.select(*first_runs_df.columns, lit(False))
        .union(first_runs_df.withColumn("is_first", lit(True)))
        .distinct()
    )
    boundaries = sort_array(flatten(collect_list(array("start", "end")))).alias(
        "borders"
    )
    boundaries_col = unique_column_name(docs_df, "_borders")
    joined_df = join_document_results(
        docs_df,
        store(runs_df.groupBy("document").agg(boundaries)),
        lambda result: {boundaries_col: result["borders"]},
    )
    return with_struct_fields(
        joined_df, _remove_spans(as_bytes(col("text")), col(boundaries_col), min_length)
    ).drop(boundaries_col)


def _split_into_chunks(docs_df: DataFrame, width: int) -> DataFrame:
    """Split texts into chunks that overlap by `width - 1` bytes, so each window falls in exactly one chunk."""
    texts_df = docs_df.select(
        document_key().alias("document"), as_bytes(col("text")).alias("text")
    )
    starts = sequence(lit(0), length("text") - width, lit(_STRETCH_BYTES))

    def build_chunk(start: Column) -> Column:
        text = substring("text", start + 1, _STRETCH_BYTES + width - 1)
        return struct(start.cast("long").alias("start"), text.alias("text"))

    chunks_df = texts_df.filter(length("text") >= width).select(
        "document", inline(transform(starts, build_chunk))
    )
    return chunks_df.withColumn("seed", xxhash64("document", "start"))


class _AnchoredChunks:
    """A batch of chunks, split into runs of windows that share an anchor.

    Windows are identified by their byte offset in the concatenated chunks.
    """

    def __init__(
        self, texts: TextBatch, first_row: int, seeds: np.ndarray, width: int
    ) -> None:
        self.texts = texts
        self.first_row = first_row
        self._seeds = seeds
        self._width = width
        self._grams = mix64(texts.eights().copy())
        self._gram_bytes = 8
        while 6 * self._gram_bytes <= width:
            self._grams = mix64(
                self._grams[: -self._gram_bytes] * GOLDEN_RATIO
                + self._grams[self._gram_bytes :]
            )
            self._gram_bytes *= 2
        min_hashes = self._grams
        span = 1
        grams_per_window = width - self._gram_bytes + 1
        while span < grams_per_window:
            step = min(span, grams_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step

        min_hashes = min_hashes[: len(texts.data) - width + 1]
        is_valid_window = np.ones(len(min_hashes), bool)
        is_valid_window[
            concat_ranges(
                texts.offsets[1:-1] - width + 1, np.full(len(texts) - 1, width - 1)
            )
        ] = False
        offsets = run_offsets(min_hashes, is_valid_window)
        # If a run continues past its anchor, the anchor occurs again and the run may itself contain duplicate windows.
        continues_past_anchor = self._grams[: len(min_hashes)] == min_hashes
        continues_past_anchor[offsets[1:] - 1] = False
        is_valid_run = is_valid_window[offsets[:-1]]
        self.starts = offsets[:-1][is_valid_run]
        self.lengths = np.diff(offsets)[is_valid_run]
        self.repeats_itself = np.logical_or.reduceat(
            continues_past_anchor, offsets[:-1]
        )[is_valid_run]
        self.anchors = mix64(min_hashes[self.starts])

    def rows(self, windows: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, windows, "right") - 1

    def tags(self, windows: np.ndarray, bucket_bytes: int) -> np.ndarray:
        """Return a pseudorandom bucket ID for the `bucket_bytes`-sized range in which each window starts."""
        row_indices = self.rows(windows)
        bucket_indices = (
            (windows - self.texts.offsets[row_indices]) // bucket_bytes
        ).astype(np.uint64)
        return mix64(
            self._seeds[row_indices]
            + bucket_indices * GOLDEN_RATIO
            + np.uint64(bucket_bytes)
        ).astype(np.uint32)

    def windows_of(self, run_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and full-content hash of every window in the selected runs."""
        windows = concat_ranges(self.starts[run_mask], self.lengths[run_mask])
        last_gram_offset = self._width - self._gram_bytes
        hashes = self._grams[windows + last_gram_offset]
        for offset in range(0, last_gram_offset, self._gram_bytes):
            hashes = hashes * GOLDEN_RATIO + self._grams[windows + offset]
        return windows, mix64(hashes)


def _iter_anchored_chunks(width: int, rows: pa.Table) -> Iterator[_AnchoredChunks]:
    seeds = rows["seed"].to_numpy().view(np.uint64)
    first_row = 0
    for texts in iter_text_batches(rows["text"], _STRETCH_BYTES):
        yield _AnchoredChunks(texts, first_row, seeds[first_row:], width)
        first_row += len(texts)


def _iter_anchor_hashes(
    width: int, rows: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunks in _iter_anchored_chunks(width, rows):
        repeats = 1 + chunks.repeats_itself
        yield np.repeat(chunks.anchors, repeats), np.repeat(
            chunks.tags(chunks.starts, _ANCHOR_CONTEXT_BYTES), repeats
        )


def _iter_common_window_hashes(
    width: int, rows: pa.Table, anchors: DuplicateCounts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunks in _iter_anchored_chunks(width, rows):
        windows, hashes = chunks.windows_of(
            anchors.look_up(chunks.anchors)[0] > _COMMON_ANCHOR_THRESHOLD
        )
        yield hashes, chunks.tags(windows, _WINDOW_CONTEXT_BYTES)


def _find_candidate_passages(
    width: int,
    rows: pa.Table,
    anchors: DuplicateCounts,
    common_windows: DuplicateCounts,
) -> pa.Table:
    """Return each maximal run of candidate duplicate windows that share a bucket, with the bytes it covers."""
    batch_results, passages = [], []
    for chunks in _iter_anchored_chunks(width, rows):
        bucket_ids = np.full(len(chunks.texts.data), -1)
        counts, tags = anchors.look_up(chunks.anchors)
        starts, lengths = chunks.starts[counts > 1], chunks.lengths[counts > 1]
        bucket_ids[concat_ranges(starts, lengths)] = np.repeat(
            tags[counts > 1], lengths
        )
        windows, hashes = chunks.windows_of(counts > _COMMON_ANCHOR_THRESHOLD)
        counts, tags = common_windows.look_up(hashes)
        bucket_ids[windows] = np.where(counts > 1, tags.astype(np.int64), -1)

        offsets = run_offsets(bucket_ids)
        has_bucket = bucket_ids[offsets[:-1]] >= 0
        starts, ends = offsets[:-1][has_bucket], offsets[1:][has_bucket]
        row_indices = chunks.rows(starts)
        batch_results.append(
            (
                row_indices + chunks.first_row,
                starts - chunks.texts.offsets[row_indices],
                ends - starts,
                bucket_ids[starts],
            )
        )
        passages += [
            chunks.texts.data[start : end + width - 1].tobytes()
            for start, end in zip(starts, ends)
        ]
    row_indices, starts, lengths, bucket_ids = map(np.concatenate, zip(*batch_results))
    runs = _to_document_spans(rows, row_indices, starts, lengths)
    return pa.table(
        {**runs, "home": bucket_ids, "text": pa.array(passages, pa.binary())}
    )


def _find_first_occurrences(width: int, passages: pa.Table) -> pa.Table:
    """Return the runs of windows with no earlier occurrence, building one suffix index per batch of buckets."""
    sort_keys = [passages["home"], *passages["document"].flatten(), passages["start"]]
    passages = passages.take(
        np.lexsort([key.to_numpy() for key in reversed(sort_keys)])
    )
    bucket_offsets = run_offsets(passages["home"].to_numpy())
    batch_results = []
    for bucket_slice in batch_slices(
        segment_sums(pc.binary_length(passages["text"]).to_numpy(), bucket_offsets),
        _INDEX_BYTES,
    ):
        texts = TextBatch(
            passages["text"][
                bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
            ].to_pylist()
        )
        window_counts = texts.lengths - width + 1
        windows = concat_ranges(texts.offsets[:-1], window_counts)
        class_ids = compute_window_classes(texts.data, width)[windows]
        first_offset_by_class = np.full(class_ids.max() + 1, len(texts.data))
        np.minimum.at(first_offset_by_class, class_ids, windows)
        is_first = first_offset_by_class[class_ids] == windows
        row_indices = lengths_to_segment_ids(window_counts)[is_first]
        first_windows = windows[is_first]
        run_boundaries = run_offsets(first_windows - np.arange(len(first_windows)))
        row_indices = row_indices[run_boundaries[:-1]]
        first_windows = first_windows[run_boundaries[:-1]]
        batch_results.append(
            (
                row_indices + bucket_offsets[bucket_slice.start],
                first_windows - texts.offsets[row_indices],
                np.diff(run_boundaries),
            )
        )
    return pa.table(
        _to_document_spans(passages, *map(np.concatenate, zip(*batch_results)))
    )


def _to_document_spans(
    rows: pa.Table, row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    """Convert runs from row-relative offsets to document-relative spans."""
    starts = starts + rows["start"].to_numpy()[row_indices]
    return {
        "document": rows["document"].take(row_indices),
        "start": starts,
        "end": starts + lengths,
    }


def _remove_spans(text: Column, boundaries: Column, width: int) -> Column:
    def boundaries_to_spans(boundaries: list[int]) -> list[tuple[int, int]]:
        spans: list[tuple[int, int]] = []
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if start < end:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        end + width - 1,
                    )
                )
        return spans

    def get_kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> bytes:
        starts = [0, *[end for _, end in spans]]
        ends = [*[start for start, _ in spans], len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    def deduplicate_texts(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        spans = [
            boundaries_to_spans(doc_boundaries or [])
            for doc_boundaries in boundaries.to_pylist()
        ]
        kept_bytes = pa.array(
            (
                get_kept_bytes(text.as_py(), doc_spans)
                for text, doc_spans in zip(texts, spans)
            ),
            pa.binary(),
        )
        original_lengths, kept_lengths = (
            pc.binary_length(values).cast(pa.int64()) for values in (texts, kept_bytes)
        )
        columns = [
            original_lengths,
            pc.subtract(original_lengths, kept_lengths),
            pa.array(spans, pa.list_(_SPAN_TYPE)),
            kept_bytes,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_bytes", "n_removed", "removed_spans", "kept_bytes"]
        )

    result_schema = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
    return arrow_udf(deduplicate_texts, result_schema)(text, boundaries)
