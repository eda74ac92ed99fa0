"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) for a subset of
documents, and `benchmark` (item_id, text) with the test items. Texts and token ids are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from dinecast.llm.decontamination import find_leaks
from dinecast.llm.jaccard_join import find_near_duplicate_groups
from dinecast.llm.language_id import identify_languages, train_language_models
from dinecast.llm.line_dedup import remove_boilerplate
from dinecast.llm.packing import pack_pieces
from dinecast.llm.quality_classifier import classify_quality
from dinecast.llm.quality_rules import apply_quality_rules
from dinecast.llm.sharding import assign_shards
from dinecast.llm.substring_dedup import remove_repeated_substrings
from dinecast.llm.texts import as_bytes
from dinecast.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24
_RECORD_HEADER_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `data_dir/name.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Run `tokenize_into_pieces` with the production tokenizer and sequence length."""
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count, at Jaccard similarity 0.75 on 5-word shingles."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, with a digest of the remainder."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and compression ratio, and whether it passes the quality rules."""
    return apply_quality_rules(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using `source` as the host and `lang` as the path."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = classify_quality(docs, labels, host="source", path="lang")
    return scored.select(
        "doc_id", "quality_score", "kept", "text_score", "host_rate", "path_rate"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items, and their maximum score and overlap."""
    docs = read_corpus_table(spark, data_dir)
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(docs.select("doc_id", "text"), items).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.score"), lit(0.0)).alias("score"),
        coalesce(array_max("leaks.question_overlap"), lit(0.0)).alias("overlap"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third of the documents `held_out` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    models = train_language_models(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), models).drop("text")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, and return each document's cleaned text and line counts."""
    return remove_boilerplate(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards, balanced by row count and stratified by source."""
    text = as_bytes(col("text"))
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        "source",
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(records, NUM_SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )
