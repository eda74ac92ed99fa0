"""Benchmark decontamination: detect training documents that contain benchmark test items.

Items are indexed with BM25, and every passage of every document is run as a query. Candidates above the score
threshold are verified by word n-gram overlap with the item's question and answer. Matching ignores case, punctuation
and whitespace. The index is shipped to the executors to avoid shuffling the documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    floor,
    length,
    lit,
    nvl,
    size,
    sort_array,
)

from dinecast.llm.arrays import (
    distinct,
    find_in_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from dinecast.llm.bm25 import Bm25Index
from dinecast.llm.frames import (
    document_key,
    unique_column_name,
    store,
    join_document_results,
)
from dinecast.llm.texts import TextBatch, WordHashes, as_bytes, map_texts
from dinecast.operators.ordering import with_running_totals

# Window size in words for index entries. Query passages are twice as long. Both use 50% overlap, so a short
# excerpt is fully contained in one entry, and a copied entry is fully contained in one passage.
_ENTRY_WORDS = 32
_ITEM_OVERHEAD_BYTES = 64
_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage must score at least `min_score`, relative to the self-score of an item window of up to 32 words.
    Shared n-grams of length `run_words` must then cover either `excerpt_words` consecutive words of the question or
    answer, or a `min_overlap` fraction of it and at least `min_words`. Items too short for these thresholds must match
    on both the full question and the full answer. Items shorter than `run_words` are ignored.

    Each index holds the items that start within an `index_bytes` range of text. Larger benchmarks take multiple passes.
    """

    min_score: float = 0.3
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13
    index_bytes: int = 8 << 20


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    question: str = "text",
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Add a `leaks` array sorted by `item_id` and a `contaminated` flag to each document.

    Each leak holds the best passage `score`, plus `question_overlap` and `answer_overlap`, the fractions of the
    item's words found in the document. An overlap is null if the item lacks that part.

    Null or empty documents and items never match. Duplicate items are reported once, and items with a null id are
    reported with a null `item_id`. Results depend only on a document's full text, not on its id, duplicate rows or
    other columns. Existing output columns are overwritten. If `items` is empty, no document is contaminated.
    """
    leaks_col = unique_column_name(docs, "_leaks")
    result_df = _with_leaks(docs, leaks_col, items, question, answer, rules)
    return result_df.withColumns(
        {"contaminated": size(leaks_col) > 0, "leaks": sort_array(leaks_col)}
    ).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    question: str = "text",
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Filter out the rows that `find_leaks` flags as contaminated, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        _with_leaks(docs, leaks_col, items, question, answer, rules)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame,
    leaks_col: str,
    items: DataFrame,
    question: str,
    answer: str | None,
    rules: LeakRules,
) -> DataFrame:
    answer_expr = col(answer) if answer else lit(None)
    fields = (
        col("item_id").cast("long"),
        as_bytes(col(question)),
        as_bytes(answer_expr.cast("string")),
    )
    items = items.select(*fields).toDF("item_id", "question", "answer").distinct()
    item_bytes = (length("question") + length("answer") + _ITEM_OVERHEAD_BYTES).cast(
        "long"
    )
    offsets_df = with_running_totals(
        items.withColumn("end", item_bytes), ["end"], items.columns
    )
    sharded_items = store(
        offsets_df.withColumn(
            "index", floor((col("end") - item_bytes) / rules.index_bytes)
        )
    )
    num_shards = 1 + (sharded_items.agg(F.max("index")).first()[0] or 0)

    def find_shard_leaks(shard_id: int) -> Column:
        benchmark = _BenchmarkIndex(
            sharded_items.filter(col("index") == shard_id).toArrow().sort_by("end"),
            rules,
        )
        return map_texts(col("text"), benchmark.leaks, f"leaks {_LEAKS_SCHEMA}")[
            "leaks"
        ]

    result_df = docs.withColumn(leaks_col, find_shard_leaks(0))
    for shard_id in range(1, num_shards):
        shard_leaks = docs.select(
            document_key().alias("document"),
            explode(find_shard_leaks(shard_id)).alias("leak"),
        )
        shard_leaks = store(
            shard_leaks.distinct()
            .groupBy("document")
            .agg(collect_list("leak").alias("leaks"))
        )
        result_df = join_document_results(
            result_df,
            shard_leaks,
            lambda result: {
                leaks_col: concat(leaks_col, nvl(result["leaks"], array()))
            },
        )
    return result_df


class _BenchmarkIndex:
    """BM25 index over a shard of benchmark items, covering questions and answers long enough to be distinctive."""

    def __init__(self, items: pa.Table, rules: LeakRules) -> None:
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        self._questions, self._answers = (
            _tokenize_words(items[name].to_pylist()) for name in ("question", "answer")
        )
        entries = []
        for item in range(len(items)):
            question = _get_word_hashes(self._questions, item)
            answer = _get_word_hashes(self._answers, item)
            indexed_parts = (
                [question, answer]
                if len(answer) >= rules.min_words or not len(question)
                else [question]
            )
            if len(question) + len(answer) >= rules.run_words:
                for words in filter(len, indexed_parts):
                    last_start = max(len(words) - _ENTRY_WORDS, 0)
                    starts = [*range(0, last_start, _ENTRY_WORDS // 2), last_start]
                    entries += [
                        (item, words[start : start + _ENTRY_WORDS]) for start in starts
                    ]
        # Entries of similar length have similar weights, so sorting by length keeps the block-max bounds tight.
        entries.sort(key=lambda entry: len(entry[1]))
        self._items = np.array([item for item, _ in entries])
        self._index = (
            Bm25Index([words for _, words in entries], rules.min_score)
            if entries
            else None
        )

    def leaks(self, texts: TextBatch) -> dict[str, list[list[tuple]]]:
        leaks: list[list[tuple]] = [[] for _ in texts.values]
        words = _tokenize_words(texts.values)
        for row, scores in self._retrieve(words).items():
            doc_ngrams = _DocumentNgrams(
                _get_word_hashes(words, row), self._rules.run_words
            )
            for item, score in scores.items():
                match_masks = [
                    doc_ngrams.covers(_get_word_hashes(part, item))
                    for part in (self._questions, self._answers)
                ]
                if any(map(self._is_enough, match_masks)) or all(
                    mask.all() for mask in match_masks
                ):
                    overlaps = [
                        mask.mean() if len(mask) else None for mask in match_masks
                    ]
                    leaks[row].append((self._ids[item], score, *overlaps))
        return {"leaks": leaks}

    def _retrieve(self, words: WordHashes) -> dict[int, dict[int, float]]:
        """Return the best passage score by row and item, for candidates that meet the score threshold."""
        if self._index is None:
            return {}
        passage_counts = np.maximum(-(-np.diff(words.offsets) // _ENTRY_WORDS) - 1, 1)
        rows = lengths_to_segment_ids(passage_counts)
        starts = words.offsets[rows] + _ENTRY_WORDS * concat_ranges(0, passage_counts)
        lengths = np.minimum(words.offsets[rows + 1] - starts, 2 * _ENTRY_WORDS)
        passages, entries, scores = self._index.search(
            lengths_to_segment_ids(lengths),
            words.hashes[concat_ranges(starts, lengths)],
        )
        best_scores: dict[int, dict[int, float]] = {}
        for score, row, item in sorted(
            zip(scores.tolist(), rows[passages].tolist(), self._items[entries].tolist())
        ):
            best_scores.setdefault(row, {})[item] = score
        return best_scores

    def _is_enough(self, match_mask: np.ndarray) -> bool:
        rules = self._rules
        longest_match = np.diff(np.flatnonzero([True, *~match_mask, True])).max() - 1
        meets_min_overlap = match_mask.sum() >= max(
            rules.min_overlap * len(match_mask), rules.min_words
        )
        return meets_min_overlap or longest_match >= rules.excerpt_words


class _DocumentNgrams:
    """The distinct word n-grams of a single document."""

    def __init__(self, words: np.ndarray, ngram_size: int) -> None:
        self._width = ngram_size
        self._words = words.tobytes()
        self._runs = distinct(self._runs_of(words))

    def covers(self, words: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by a shared n-gram. Input shorter than an n-gram is matched as a whole."""
        if len(words) < self._width:
            return np.full(len(words), words.tobytes() in self._words)
        return np.convolve(
            find_in_sorted(self._runs, self._runs_of(words)) >= 0,
            np.ones(self._width, bool),
        )

    def _runs_of(self, words: np.ndarray) -> np.ndarray:
        return WordHashes(words, lengths_to_offsets([len(words)])).windows(self._width)[
            2
        ]


def _tokenize_words(values: list[bytes]) -> WordHashes:
    """Split texts into hashed lowercase words on whitespace and punctuation (ASCII, Latin-1 and typographic)."""
    texts = TextBatch(
        [value.decode(errors="replace").lower().encode() for value in values]
    )
    is_separator = texts.among(_SEPARATORS).copy()
    latin = np.flatnonzero(texts.data == 0xC2)
    three_byte = np.flatnonzero(texts.data == 0xE2)
    typographic = three_byte[texts.data[three_byte + 1] == 0x80]
    is_separator[
        np.concatenate(
            [latin, latin + 1, typographic, typographic + 1, typographic + 2]
        )
    ] = True
    return texts.words(is_separator)


def _get_word_hashes(words: WordHashes, row: int) -> np.ndarray:
    return words.hashes[words.offsets[row] : words.offsets[row + 1]]
