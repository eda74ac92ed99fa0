"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it was observed, plus
an escape cost for each longer context. Escapes use method C (Moffat, 1990) with exclusion. Models are frozen after
training, so code lengths are exact and independent across texts. The language with the shortest code is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    when,
)

from dinecast.llm.arrays import (
    find_in_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_offsets,
    segment_sums,
)
from dinecast.llm.frames import unique_column_name, store
from dinecast.llm.texts import TextBatch, as_bytes, map_texts, iter_text_batches
from dinecast.operators.joins import join_lookup

UNDETERMINED = "und"

# This byte never occurs in UTF-8. It pads the context at the start of a text and is never encoded itself.
_PADDING = 0xFF
_STRETCH_BYTES = 1 << 20


@dataclass(frozen=True)
class _ContextLevel:
    """One tree level: contexts with their escape costs, and n-grams (context plus next byte) with their code lengths."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    bits: np.ndarray


class ContextTree:
    """Frozen PPM model for one language. N-grams are packed into integers with the last byte least significant."""

    def __init__(
        self, depths: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> None:
        """Build the tree from n-gram counts sorted by depth and n-gram. `depths` holds the context lengths in bytes."""
        self._levels: list[_ContextLevel] = []
        for depth in range(depths.max() + 1):
            self._levels.append(
                self._level(depth, grams[depths == depth], counts[depths == depth])
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        unmatched = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(grams[unmatched], depth + 1)
            gram_idx = find_in_sorted(level.grams, suffixes)
            bits[unmatched[gram_idx >= 0]] += level.bits[gram_idx[gram_idx >= 0]]
            unmatched = unmatched[gram_idx < 0]
            context_idx = find_in_sorted(level.contexts, suffixes[gram_idx < 0] >> 8)
            bits[unmatched[context_idx >= 0]] += level.escape_bits[
                context_idx[context_idx >= 0]
            ]
        bits[unmatched] += 8
        return bits

    def _level(
        self, depth: int, grams: np.ndarray, counts: np.ndarray
    ) -> _ContextLevel:
        offsets = run_offsets(grams >> 8)
        num_successors = np.diff(offsets)
        totals = segment_sums(counts, offsets) + num_successors
        # An escape excludes the bytes observed in this context, so renormalize the shorter context without them.
        excluded_mass = segment_sums(
            np.exp2(-self.code_lengths(_last_bytes(grams, depth))), offsets
        )
        escape_bits = np.log2(totals / num_successors * (1 - excluded_mass))
        return _ContextLevel(
            grams[offsets[:-1]] >> 8,
            escape_bits,
            grams,
            np.log2(totals[lengths_to_segment_ids(num_successors)] / counts),
        )


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, in alphabetical order, with contexts of up to `order` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language model (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _grams(texts, self.order):
            codes, unique_grams = pd.factorize(grams, sort=True, size_hint=1 << 14)
            is_text_byte = _last_bytes(unique_grams, 1) != _PADDING
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[:, lang_idx] += segment_sums(
                    (tree.code_lengths(unique_grams) * is_text_byte)[codes], offsets
                )
        return bits


def train_language_models(
    docs: DataFrame, order: int = 3, max_nodes: int = 1_000_000
) -> LanguageModels:
    """Train one PPM model per `lang` from the byte n-grams of `text`. Rows missing a language or text are ignored.

    Models are shipped to every task, so each is limited to an equal share of `max_nodes`. The rarest nodes over that
    limit are pruned after counting, and their bytes back off to shorter contexts. Rows are not deduplicated.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6")
    labelled_docs = docs.select(
        col("lang").cast("string").alias("lang"), as_bytes(col("text")).alias("text")
    ).dropna()
    partial_counts = labelled_docs.mapInArrow(
        lambda batches: _count_grams(batches, order),
        "lang string, gram long, count long",
    )
    leaves = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    paths = leaves.withColumn("depth", explode(sequence(lit(0), lit(order))))
    suffix = expr("gram % shiftleft(1L, 8 * depth + 8)").alias("gram")
    nodes = store(
        paths.groupBy("lang", "depth", suffix).agg(F.sum("count").alias("count"))
    )
    retained_nodes = _prune_nodes(nodes, max_nodes).toArrow().to_pandas()
    trees = {
        lang: ContextTree(
            *[lang_nodes[name].to_numpy() for name in ("depth", "gram", "count")]
        )
        for lang, lang_nodes in retained_nodes.sort_values(["depth", "gram"]).groupby(
            "lang"
        )
    }
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, the language with the shortest code for the full `text`, and its posterior probability `score`.

    The prior is uniform, and ties are broken alphabetically. Texts that are null or contain no letters get `und` with
    a score of 0, as do all texts if no models were trained. Predictions depend only on the text, not on ids,
    duplicate rows or other columns. Existing output columns are overwritten.
    """
    if not models.trees:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict_batch(texts: TextBatch) -> dict[str, np.ndarray]:
        bits = models.code_lengths(texts)
        likelihood_ratios = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        return {
            "lang": np.array(list(models.trees), object)[bits.argmin(axis=1)],
            "score": 1 / likelihood_ratios.sum(axis=1),
        }

    prediction_col = unique_column_name(docs, "_best")
    has_letter = col("text").rlike(r"\p{L}")
    predictions = docs.withColumn(
        prediction_col,
        map_texts(
            col("text"), predict_batch, "lang string, score double", _STRETCH_BYTES // 2
        ),
    )
    lang_pred = when(has_letter, col(prediction_col)["lang"]).otherwise(UNDETERMINED)
    score = when(has_letter, col(prediction_col)["score"]).otherwise(0.0)
    return predictions.withColumns({"lang_pred": lang_pred, "score": score}).drop(
        prediction_col
    )


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & (256**count - 1)


def _grams(texts: TextBatch, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte n-grams of the padded texts in chunks, along with the text offsets within each chunk."""
    padding = bytes([_PADDING] * order)
    padded = padding.join([b"", *texts.values, bytes(8)])
    offsets = lengths_to_offsets(texts.lengths + order)
    byte_windows = np.ndarray(offsets[-1], ">u8", padded, strides=(1,))
    for start in range(0, len(byte_windows), _STRETCH_BYTES):
        grams = (
            byte_windows[start : start + _STRETCH_BYTES] >> np.uint64(56 - 8 * order)
        ).view(np.int64)
        yield grams, np.clip(offsets - start, 0, len(grams))


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["lang"], lang)), 4 * _STRETCH_BYTES
            ):
                for grams, _ in _grams(texts, order):
                    unique_grams, counts = np.unique(
                        grams[_last_bytes(grams, 1) != _PADDING], return_counts=True
                    )
                    yield pa.record_batch(
                        [pa.repeat(lang, len(unique_grams)), unique_grams, counts],
                        ["lang", "gram", "count"],
                    )


def _prune_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Apply the lowest power-of-two count cutoff that fits each language's budget. Shorter contexts are pruned last."""
    magnitude = length(F.bin("count"))
    histogram = store(
        nodes.groupBy("lang", magnitude.alias("magnitude")).agg(
            F.count("*").alias("nodes")
        )
    )
    budget_per_lang = max_nodes / greatest(
        histogram.agg(count_distinct("lang")).scalar(), lit(1)
    )
    cumulative_nodes = F.sum("nodes").over(
        Window.partitionBy("lang").orderBy(desc("magnitude"))
    )
    within_budget = histogram.withColumn("so_far", cumulative_nodes).where(
        col("so_far") <= budget_per_lang
    )
    cutoffs = store(
        within_budget.groupBy("lang").agg(F.min("magnitude").alias("least"))
    )
    nodes_with_cutoff = join_lookup(nodes, cutoffs, ["lang"], spread=["depth", "gram"])
    return nodes_with_cutoff.where(magnitude >= col("least")).drop("least")
