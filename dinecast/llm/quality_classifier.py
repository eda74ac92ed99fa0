"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A logistic classifier scores each text. The mean score of a host, and of a path within it, estimates that site's rate
of high-quality documents. It is shrunk toward the parent level, more strongly the less sites at that level vary, and
replaces the classifier's prior. Confident predictions keep their class, while borderline ones follow the site rate.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_substr,
    struct,
    try_divide,
    try_parse_url,
    xxhash64,
)

from dinecast.functions.values import ColumnOrName
from dinecast.llm.frames import document_key, store, join_document_results
from dinecast.llm.quality_rules import (
    SYMBOLS,
    compute_compression_ratios,
    compute_text_counts,
)
from dinecast.llm.ranking import hash_to_fraction
from dinecast.llm.texts import TextBatch, map_texts
from dinecast.operators.joins import join_lookup

# The fraction of a text's bytes in each class is a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    SYMBOLS,
    b".,;:",
    b"!?",
    b"\n",
)
_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50
_MIN_RATE = 1e-6
_MAX_PRIOR_STRENGTH = 1e6
_RESULT_COLUMNS = ("text_score", "host_rate", "path_rate", "quality_score", "kept")


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression model on `text_features`. `prior` is the positive class rate in its training data."""

    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    prior: float = 0.5

    def log_odds(self, features: Column) -> Column:
        return sum(
            (features[index] * weight for index, weight in enumerate(self.weights)),
            lit(self.intercept),
        )


def parse_url_site(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's lowercase host and top-level directory. Each is null if missing."""
    directory = regexp_substr(try_parse_url(url, lit("PATH")), lit("^/[^/]+/"))
    return lower(try_parse_url(url, lit("HOST"))), directory


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    max_samples: int = 20_000,
) -> DataFrame:
    """Add the probability that a document is high quality: `text_score` (text only) and `quality_score` (overall).

    `host_rate` and `path_rate` are smoothed rates of high quality among the site's other documents. `kept` is true
    when `quality_score` is at least 0.5. The classifier is trained on at most `max_samples` rows of `labels` (doc_id,
    quality 0 or 1), sampled by hash. Site rates are computed over all documents.

    Labels containing nulls and conflicting labels for an id are ignored. Without labels, every score is 0.5. Null text
    is scored as empty, and a null host or path is treated as a regular site. Rows with the same id and text count once,
    under the site that sorts first, and get the same result. Output columns overwrite columns of the same name.
    """
    site = struct(host, path).cast("struct<host: string, path: string>")
    featurized = docs.select(
        document_key().alias("document"), site.alias("site"), text_features(col("text"))
    )
    deduplicated = featurized.groupBy("document").agg(
        F.min("site").alias("site"), first("features").alias("features")
    )
    features = store(deduplicated)
    classifier = fit_classifier(features, labels, max_samples)
    predictions = features.select(
        "document", "site.*", classifier.log_odds(col("features")).alias("log_odds")
    )
    scored = combine_quality_signals(predictions, classifier.prior).select(
        "document", *_RESULT_COLUMNS
    )
    return join_document_results(
        docs, scored, lambda result: {name: result[name] for name in _RESULT_COLUMNS}
    )


def text_features(text: Column) -> Column:
    """Build the `features` column: text length, word statistics, repetition, compression and character classes."""
    return map_texts(text, _compute_text_features, "features array<double>")[
        "features"
    ].alias("features")


def fit_classifier(
    features: DataFrame, labels: DataFrame, max_samples: int
) -> TextClassifier:
    """Fit ridge logistic regression on at most `max_samples` labelled (`document`, `features`) rows."""
    quality = col("quality").cast("int")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
    )
    features_with_id = features.filter(~col("document.lacks_id")).withColumn(
        "doc_id", col("document.id")
    )
    labelled = features_with_id.join(
        mean_labels.filter(col("label").isin(0, 1)), "doc_id"
    )
    # With orderBy + limit, every task sends its own top N rows, so first drop hashes too high to be sampled.
    sample_key = hash_to_fraction(xxhash64("document"))
    oversample_size = max_samples + 8 * math.sqrt(max_samples) + 20
    candidates = labelled.filter(sample_key * labelled.count() < oversample_size)
    sample = (
        candidates.orderBy(sample_key)
        .limit(max_samples)
        .select("features", "label")
        .toArrow()
    )
    if not len(sample):
        return TextClassifier()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return _fit_logistic_regression(feature_matrix, sample["label"].to_numpy())


def combine_quality_signals(predictions: DataFrame, prior: float) -> DataFrame:
    """Add the `classify_quality` output columns to rows of `document`, `host`, `path` and `log_odds` under `prior`.

    To avoid double counting, the path rate excludes the current document and the host rate excludes the current path.
    """
    keys = {"host_key": struct("host"), "path_key": struct("host", "path")}
    predictions = predictions.withColumns(
        {**keys, "text_score": _sigmoid(col("log_odds"))}
    )
    aggregations = count("*").alias("n"), F.sum("text_score").alias("good")
    path_stats = store(predictions.groupBy(*keys).agg(*aggregations))
    host_stats = store(
        path_stats.groupBy("host_key").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        )
    )

    corpus_rate = _clip_rate(
        lit(host_stats.agg(coalesce(F.sum("good") / F.sum("n"), lit(prior))).first()[0])
    )
    host_strength = _estimate_prior_strength(host_stats, corpus_rate)
    joined_stats = join_lookup(
        path_stats,
        host_stats.toDF("host_key", "host_n", "host_good"),
        ["host_key"],
        spread=["path_key"],
    )
    other_path_totals = col("host_good") - col("good"), col("host_n") - col("n")
    host_rate = _shrink_rate(other_path_totals, corpus_rate, host_strength).alias(
        "host_rate"
    )
    paths_with_prior = store(joined_stats.select("path_key", "n", "good", host_rate))
    path_strength = _estimate_prior_strength(paths_with_prior, col("host_rate"))

    other_doc_totals = col("good") - col("text_score"), col("n") - 1
    site_log_odds = log(col("path_rate") / (1 - col("path_rate"))) - math.log(
        prior / (1 - prior)
    )
    return (
        join_lookup(predictions, paths_with_prior, ["path_key"], spread=["document"])
        .withColumn(
            "path_rate", _shrink_rate(other_doc_totals, col("host_rate"), path_strength)
        )
        .withColumn("quality_score", _sigmoid(col("log_odds") + site_log_odds))
        .withColumn("kept", col("quality_score") >= 0.5)
        .drop(*keys, "n", "good")
    )


def _compute_text_features(texts: TextBatch) -> dict[str, pa.Array]:
    counts = compute_text_counts(texts)
    n_words = np.maximum(counts["n_words"], 1)
    n_bytes = np.maximum(texts.lengths, 1)
    features = np.column_stack(
        [
            np.log(n_bytes),
            1 / np.sqrt(n_words),
            np.log1p(counts["word_chars"] / n_words),
            counts["n_repeat_words"] / n_words,
            counts["n_dup_lines"] / (texts.count(b"\n") + 1),
            np.log(compute_compression_ratios(texts.values)),
            *[
                np.sqrt(texts.count(byte_class) / n_bytes)
                for byte_class in _BYTE_CLASSES
            ],
        ]
    )
    return {
        "features": pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        )
    }


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> TextClassifier:
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    scale = np.where(std > 1e-9, std, 1.0)
    # Add a pseudo-observation (mean features, label 0.5) to keep the fit finite when all labels are the same.
    design = np.column_stack(
        [np.vstack([features, mean]) / scale - mean / scale, np.ones(len(labels) + 1)]
    )
    labels = np.append(labels, 0.5)
    penalty = np.append(np.full(len(mean), _RIDGE_PENALTY), 0.0)

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(len(penalty))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + np.diag(
            penalty + 1e-9
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - penalty * weights)
        while np.abs(step).max() > 1e-7 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() <= 1e-7:
            break
    coefficients = weights[:-1] / scale
    return TextClassifier(
        tuple(coefficients.tolist()),
        float(weights[-1] - coefficients @ mean),
        float(labels.mean()),
    )


def _estimate_prior_strength(site_stats: DataFrame, prior_rate: Column) -> float:
    """Estimate the prior strength, as a pseudo-count of documents, with a method-of-moments beta-binomial fit.

    The more overdispersed the per-site counts (`good` out of `n`), the weaker the prior.
    """
    n = col("n").cast("double")
    variance = prior_rate * (1 - prior_rate)
    excess_variance = F.sum((col("good") - n * prior_rate) ** 2 / n - variance)
    correlation = (
        site_stats.filter(n > 1)
        .agg(try_divide(excess_variance, F.sum((n - 1) * variance)))
        .first()[0]
        or 0.0
    )
    return max(1.0, 1 / max(correlation, 1 / _MAX_PRIOR_STRENGTH) - 1)


def _shrink_rate(
    totals: Sequence[Column], prior_rate: Column, prior_strength: float
) -> Column:
    positives, n = totals
    return _clip_rate((positives + prior_strength * prior_rate) / (n + prior_strength))


def _clip_rate(rate: Column) -> Column:
    return greatest(lit(_MIN_RATE), least(lit(1 - _MIN_RATE), rate))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
