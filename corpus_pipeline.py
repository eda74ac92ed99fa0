"""Convert raw documents into packed training sequences in five stages that communicate only through stored tables.

Each stage takes the session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns. Null ids and sources are passed through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dinecast import build_session
from dinecast.llm.decontamination import drop_contaminated
from dinecast.llm.frames import store
from dinecast.llm.jaccard_join import drop_near_duplicates
from dinecast.llm.line_dedup import strip_boilerplate
from dinecast.llm.packing import assemble_sequences, pack_pieces
from dinecast.llm.quality_rules import drop_low_quality
from dinecast.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    build_training_pieces,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, drop documents left empty, and recompute `n_chars`.

    Articles reprinted by many sources are left intact so that the next stage can keep one copy.
    """
    return strip_boilerplate(docs, spare_reprints=True).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token `ids` of each document piece into 2048-token sequences. Null text becomes one end token."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written to the shared directory and read back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    options = parser.parse_args()
    assemble_sequences(
        run(build_session(options.master), options.data_dir)
    ).write.parquet(options.output_dir)
