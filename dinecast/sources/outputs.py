"""Read and write named outputs in a job's output folder. Each write overwrites only its own output."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from dinecast.session import run_concurrently
from dinecast.sources import files

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"


def write_table(
    rows: DataFrame, folder: str, name: str, partition: str | None = None
) -> DataFrame:
    """Write a Parquet table and read it back. Large partitions are rebalanced across multiple write tasks."""
    path = f"{folder}/{name}"
    writer = (
        rows.hint("rebalance", partition).write.partitionBy(partition)
        if partition
        else rows.write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_model(model: PipelineModel, folder: str, name: str = "model") -> str:
    """Save a model, with its feature order and settings, and return the path to load it from."""
    path = f"{folder}/{name}"
    model.write().overwrite().save(path)
    return path


def write_report(
    spark: SparkSession, folder: str, sections: Mapping[str, DataFrame]
) -> None:
    """Collect small summary DataFrames, log them and write them to a single JSON file."""
    collected = run_concurrently(
        spark, *[summary.collect for summary in sections.values()]
    )
    report = {
        name: [row.asDict() for row in rows] for name, rows in zip(sections, collected)
    }
    for name, rows in report.items():
        log.info(
            "%s:%s",
            name,
            "".join(f"\n  {json.dumps(row, default=str)}" for row in rows),
        )
    files.write_text(
        spark, f"{folder}/{REPORT_FILE}", json.dumps(report, indent=2, default=str)
    )


def read_report(spark: SparkSession, folder: str) -> dict[str, list[dict[str, Any]]]:
    """Read the report sections from a job's output folder."""
    text = files.read_text(spark, f"{folder}/{REPORT_FILE}")
    if text is None:
        raise FileNotFoundError(f"{folder} has no {REPORT_FILE}")
    return json.loads(text)
