"""Distributed hash counting: find which hashes in each block are duplicated anywhere in the corpus.

Emitting a row per shingle or byte, paired with its document, would shuffle many times the corpus size. Instead, texts
are partitioned into blocks once. Each block sends its distinct hashes, packed into four bytes each, to buckets that
aggregate the counts. Only duplicated hashes are returned, and the block locates them in its own texts. This limits
skew: even a hash found in a third of all documents adds at most one entry per block to its bucket.
"""

import math
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from dinecast.llm.arrays import (
    from_binary,
    lengths_to_segment_ids,
    run_offsets,
    segment_sums,
    to_binary,
)
from dinecast.session import shuffle_partitions

_BLOCK_BYTES = 4 << 20
_MIN_TASK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 128
_HASHES_PER_BUCKET = 1 << 20
_PACKED_COLUMNS = ("keys", "counts", "tags")
_MESSAGE_SCHEMA = "block int, bucket int, keys binary, counts binary, tags binary"


class DuplicateCounts:
    """Corpus-wide counts of one block's duplicated hashes, from a single `TextBlocks.census` pass."""

    def __init__(self, responses: pa.Table) -> None:
        (keys, offsets), (counts, _), (tags, _) = (
            from_binary(responses[name]) for name in _PACKED_COLUMNS
        )
        buckets = np.repeat(
            responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        self._keys = pd.Index(buckets << np.uint64(32) | keys)
        self._counts = np.append(counts, np.uint32(1))
        self._tags = np.append(tags, np.uint32(0))
        self._dropped_bits = np.uint64(pc.max(responses["dropped_bits"]).as_py() or 0)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the corpus-wide count of each of the block's hashes and, for duplicates, the minimum tag.

        Hashes are compared by their leading bits, so a few in ten thousand collide. Counts can therefore be
        overestimated but never underestimated, and equal hashes get the same result in every block.
        """
        indices = self._keys.get_indexer(hashes >> self._dropped_bits)
        return self._counts[indices], self._tags[indices]


class TextBlocks:
    """Rows with a binary `text` column, hash-partitioned on the other columns into blocks of a few megabytes.

    Within one Spark action, all derived DataFrames reuse a single shuffle of the texts.
    """

    def __init__(self, texts: DataFrame) -> None:
        self._bytes = (
            texts.agg(F.sum(length("text").cast("long") + _ROW_OVERHEAD_BYTES)).first()[
                0
            ]
            or 0
        )
        self._tasks = min(
            shuffle_partitions(texts.sparkSession), self._bytes // _MIN_TASK_BYTES + 1
        )
        self.count = max(self._tasks, math.ceil(self._bytes / _BLOCK_BYTES))
        block_id = pmod(xxhash64(*texts.drop("text").columns), lit(self.count)).cast(
            "int"
        )
        self._texts = texts.withColumn("block", block_id).repartitionById(
            self._tasks, "block"
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *count_dfs: DataFrame
    ) -> DataFrame:
        """Apply `func` to each block, passing its rows and one `DuplicateCounts` per `census` result in `count_dfs`."""
        num_passes = len(count_dfs)
        if not num_passes:
            return self._texts.groupBy("block").applyInArrow(
                lambda rows: func(rows), schema
            )

        def apply_with_counts(rows: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                rows,
                *[
                    DuplicateCounts(responses.filter(pc.equal(responses["census"], i)))
                    for i in range(num_passes)
                ]
            )

        indexed_dfs = [
            df.withColumn("census", lit(i)) for i, df in enumerate(count_dfs)
        ]
        responses = reduce(DataFrame.union, indexed_dfs).repartitionById(
            self._tasks, "block"
        )
        return (
            self._texts.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(apply_with_counts, schema)
        )

    def census(
        self,
        hash_func: Callable[..., Iterable[tuple[np.ndarray, np.ndarray]]],
        bytes_per_hash: int,
        *prior_count_dfs: DataFrame
    ) -> DataFrame:
        """Count the uniformly distributed 64-bit hashes that `hash_func` yields, with 32-bit tags, for each block.

        `hash_func` takes the same arguments as `func` in `apply`. Buckets are sized assuming one hash per
        `bytes_per_hash` bytes of text.
        """
        bucket_bits = math.ceil(
            math.log2(
                max(self._tasks, self._bytes / bytes_per_hash / _HASHES_PER_BUCKET)
            )
        )
        dropped_bits = 32 - bucket_bits

        def build_requests(
            rows: pa.Table, *duplicate_counts: DuplicateCounts
        ) -> pa.Table:
            empty_arrays = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
            hashes, tags = map(
                np.concatenate, zip(empty_arrays, *hash_func(rows, *duplicate_counts))
            )
            return _build_count_requests(
                rows["block"][0], hashes >> np.uint64(dropped_bits), tags
            )

        responses = (
            self.apply(build_requests, _MESSAGE_SCHEMA, *prior_count_dfs)
            .groupBy("bucket")
            .applyInArrow(_build_count_responses, _MESSAGE_SCHEMA)
        )
        return responses.withColumn("dropped_bits", lit(dropped_bits))


def _build_count_requests(
    block_id: pa.Scalar, keys: np.ndarray, tags: np.ndarray
) -> pa.Table:
    order = np.argsort(keys)
    keys = keys[order]
    runs = run_offsets(keys)
    keys, tags = keys[runs[:-1]], np.minimum.reduceat(tags[order], runs[:-1])
    buckets = (keys >> np.uint64(32)).astype(np.int32)
    offsets = run_offsets(buckets)
    packed = {
        name: to_binary(values, offsets)
        for name, values in zip(_PACKED_COLUMNS, (keys, np.diff(runs), tags))
    }
    return pa.table(
        {
            "block": pa.repeat(block_id, len(offsets) - 1),
            "bucket": buckets[offsets[:-1]],
            **packed,
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    (keys, offsets), (counts, _), (tags, _) = (
        from_binary(requests[name]) for name in _PACKED_COLUMNS
    )
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    totals = np.minimum(segment_sums(counts[order], runs), np.iinfo(np.uint32).max)
    min_tags = np.minimum.reduceat(tags[order], runs[:-1])
    run_ids = np.empty(len(keys), np.int64)
    run_ids[order] = lengths_to_segment_ids(np.diff(runs))

    duplicate_indices = np.flatnonzero((totals > 1)[run_ids])
    offsets = np.searchsorted(duplicate_indices, offsets)
    response_arrays = (
        keys[duplicate_indices],
        totals[run_ids[duplicate_indices]],
        min_tags[run_ids[duplicate_indices]],
    )
    packed = {
        name: to_binary(values, offsets)
        for name, values in zip(_PACKED_COLUMNS, response_arrays)
    }
    return pa.table(
        {"block": requests["block"], "bucket": requests["bucket"], **packed}
    ).filter(np.diff(offsets) > 0)
