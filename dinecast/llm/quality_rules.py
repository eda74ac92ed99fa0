"""Heuristic quality filters that reject text that is too short, too repetitive, or has an unusual compression ratio.

The compression ratio of prose depends mostly on its length. Templates, keyword stuffing and looping text have
lower ratios, while encoded or random data has higher ones. Checking fixed-size chunks catches texts that mix
the two, or that contain a long low-quality span within normal prose.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, octet_length, percentile_approx

from dinecast.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, segment_sums
from dinecast.llm.frames import with_struct_fields
from dinecast.llm.texts import WHITESPACE, TextBatch, WordHashes, map_texts

SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 5
_ZSTANDARD_LEVEL = 3

# (length in bytes, min compression ratio, max compression ratio) for Latin-script prose.
PROSE_BANDS = (
    (32, 0.70, 1.50),
    (128, 0.60, 1.15),
    (256, 0.54, 0.92),
    (512, 0.50, 0.79),
    (1024, 0.45, 0.72),
    (2048, 0.425, 0.67),
    (4096, 0.41, 0.64),
    (16384, 0.375, 0.60),
    (65536, 0.35, 0.58),
    (1048576, 0.25, 0.56),
)

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reason string, compression_ratio double, n_chunks long, n_odd_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `apply_quality_rules`. Ratios are compressed size divided by uncompressed size.

    Limits are interpolated between the lengths in `bands` and held constant outside that range.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    chunk_band: tuple[float, float] = (0.35, 0.74)
    max_odd_chunk_percent: int = 25


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a `kept` flag and, for rejected rows, the first failure `reason`. Requires no shuffle.

    Counts come from `compute_text_counts`. `base_failed` is true if the text fails `too_short` or `repeated_words`.
    Otherwise it is rejected as `repetitive` or `incompressible` if its `compression_ratio` is outside the band
    for its length, or as `odd_chunks` if too many of its `n_chunks` are outside the chunk band.

    Null or empty text has counts of 0 and a ratio of 1, and is too short. Each row is evaluated only on its full text,
    so ids, duplicate rows and other columns have no effect. Output columns overwrite columns of the same name.
    """
    return with_struct_fields(docs, _quality_result_column(rules))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, unchanged."""
    return docs.where(_quality_result_column(rules)["kept"])


def fit_compression_bands(
    reference_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tolerance: float = 0.05,
) -> QualityRules:
    """Return `rules` with bands fitted to known high-quality documents, e.g. for another script or for source code.

    Texts are bucketed by length to the nearest power of two. Each band covers the central 99.8% of its bucket's ratios,
    widened by the fraction `tolerance`. Chunk limits get a further 25%. With no usable text, `rules` is returned as is.
    """
    metrics = apply_quality_rules(reference_docs.select("text"), rules).where(
        ~col("base_failed")
    )
    by_length = metrics.groupBy(F.round(log2(octet_length("text"))).cast("int"))
    quantiles = (
        by_length.agg(
            percentile_approx("compression_ratio", [0.001, 0.999]).alias("span")
        )
        .dropna()
        .collect()
    )
    bands = tuple(
        (2**exponent, low * (1 - tolerance), high * (1 + tolerance))
        for exponent, (low, high) in sorted(quantiles)
    )
    if not bands:
        return rules
    low, high = _interpolate_band_limits(bands, np.array(rules.chunk_bytes))
    return replace(
        rules, bands=bands, chunk_band=(0.75 * float(low), 1.25 * float(high))
    )


def compute_text_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute five counts per text, splitting words on ASCII whitespace.

    Returns `n_words`, `word_chars` (code points in words), `n_symbols` (bytes in `SYMBOLS`), `n_dup_lines` (non-blank
    lines that duplicate an earlier line) and `n_repeat_words` (words covered by a 5-gram that repeats in the text).
    """
    words = texts.words()
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": texts.lengths - texts.count(WHITESPACE + _CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts.values]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def compute_compression_ratios(values: list[bytes]) -> np.ndarray:
    """Return each value's Zstandard-compressed size divided by its original size, or 1 for empty values."""
    compress = zstandard.ZstdCompressor(
        _ZSTANDARD_LEVEL, write_content_size=False
    ).compress
    return np.array(
        [len(compress(value)) / len(value) if value else 1.0 for value in values]
    )


def _quality_result_column(rules: QualityRules) -> Column:
    return map_texts(
        col("text"), lambda texts: _evaluate_rules(texts, rules), _QUALITY_SCHEMA
    )


def _evaluate_rules(texts: TextBatch, rules: QualityRules) -> dict[str, np.ndarray]:
    counts = compute_text_counts(texts)
    ratios = compute_compression_ratios(texts.values)
    low, high = _interpolate_band_limits(rules.bands, texts.lengths)
    n_chunks, n_outlier_chunks = _count_chunks(texts, rules)
    failures = {
        "too_short": counts["n_words"] < rules.min_words,
        "repeated_words": 100 * counts["n_repeat_words"]
        > rules.max_repeat_percent * counts["n_words"],
        "repetitive": ratios < low,
        "incompressible": ratios > high,
        "odd_chunks": 100 * n_outlier_chunks > rules.max_odd_chunk_percent * n_chunks,
    }
    return {
        **counts,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": ~np.logical_or.reduce(list(failures.values())),
        "reason": np.select(list(failures.values()), list(failures), None),
        "compression_ratio": ratios,
        "n_chunks": n_chunks,
        "n_odd_chunks": n_outlier_chunks,
    }


def _interpolate_band_limits(
    bands: tuple[tuple[int, float, float], ...], lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    band_lengths, low, high = np.array(bands).T
    log_lengths = np.log2(np.maximum(lengths, 1))
    return np.interp(log_lengths, np.log2(band_lengths), low), np.interp(
        log_lengths, np.log2(band_lengths), high
    )


def _count_chunks(
    texts: TextBatch, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Count total and outlier chunks per text.

    The last chunk overlaps the previous one as needed to be full size. A text that fits in one chunk has zero chunks.
    """
    size, (low, high) = rules.chunk_bytes, rules.chunk_band
    counts = np.where(texts.lengths > size, -(-texts.lengths // size), 0)
    chunks = [
        text[index * size : (index + 1) * size] if index < count - 1 else text[-size:]
        for text, count in zip(texts.values, counts.tolist())
        for index in range(count)
    ]
    ratios = compute_compression_ratios(chunks)
    return counts, segment_sums(
        (ratios < low) | (ratios > high), lengths_to_offsets(counts)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordHashes) -> np.ndarray:
    text_indices, starts, hashes = words.windows(_REPEAT_NGRAM_SIZE)
    repeated_starts = starts[
        pd.Index(hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO).duplicated(
            keep=False
        )
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_covered[repeated_starts + offset] = True
    return segment_sums(is_covered, words.offsets)
