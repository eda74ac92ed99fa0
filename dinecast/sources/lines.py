"""Read and write text files while preserving line order.

File order determines which duplicate comes first, but DataFrames are unordered. The scan therefore
records each line's file, split and position in the split, and line numbers are derived from the split
sizes without sorting the lines. A folder is treated as a single file, with its part files concatenated
in natural sort order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from dinecast.workspace import materialize

# By default, Spark also treats a lone carriage return as a line separator.
LINE_OPTIONS = {"lineSep": "\n"}

# Sort keys that restore the original line order within a file.
FILE_ORDER_COLUMNS = ("_offset", "_counter")

_ESTIMATED_LINE_BYTES = 512
_BYTE_ORDER_MARK = "\ufeff"


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the bytes of `line` in `src_pos` order, as part files in a new folder."""
    line = col("line").cast("string")
    bom = lit(_BYTE_ORDER_MARK)
    is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
    # Readers strip one byte order mark (BOM) from the start of each part file, so double a leading BOM to keep it.
    escaped = when(
        is_first_in_partition & line.startswith(bom), concat(bom, line)
    ).otherwise(line)
    lines.orderBy("src_pos").select(escaped.alias("line")).write.options(
        **LINE_OPTIONS
    ).text(path)


def read_lines(
    spark: SparkSession, path: str, min_lines: int | None = None
) -> DataFrame:
    """Read each `line` of a file or folder with its bytes unchanged, ready for `number_lines`.

    If `min_lines` is set, the scan may stop anywhere after that many lines, and later files aren't opened.
    """
    lines = add_split_metadata(spark.read.options(**LINE_OPTIONS).text(path))
    return add_line_counter(
        lines
        if min_lines is None
        else _take_leading_splits(lines, list_files(spark, path), min_lines)
    )


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """List the `file`, `length` and `modified` time of each file a scan of the path would read, using only metadata."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(path)
    )
    return listing.selectExpr(
        "_metadata.file_path AS file", "length", "modificationTime AS modified"
    )


def add_split_metadata(scan: DataFrame) -> DataFrame:
    """Add each row's `_file` and split `_offset` to a batch or streaming file scan."""
    with_metadata = scan.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _offset"
    )
    return with_metadata.withColumnRenamed("value", "line")


def add_line_counter(lines: DataFrame) -> DataFrame:
    """Add a counter that is consecutive within each split. Splits must still be intact and in order."""
    return lines.withColumn("_counter", monotonically_increasing_id())


def number_lines(lines: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize the lines and add the 1-based line number as `src_pos`.

    Parse before numbering, so that parsing runs once and only its result is materialized.
    """
    materialized = materialize(lines, spark)
    splits = materialized.groupBy("_file", "_offset").agg(
        count("*").alias("lines"), F.min("_counter").alias("start")
    )
    cumulative_splits = _with_cumulative_size(splits, "lines", "_file", "_offset")
    shifts = materialize(
        cumulative_splits.selectExpr("_file", "_offset", "before - start + 1 AS _shift")
    )
    numbered = materialized.join(shifts, ["_file", "_offset"]).selectExpr(
        "_counter + _shift AS src_pos", "*"
    )
    return numbered.drop("_file", *FILE_ORDER_COLUMNS, "_shift")


def natural_sort_key(path: str) -> Column:
    """Zero-pad the numbers in a path to a fixed width, so that part 100000 sorts after part 99999."""
    return regexp_replace(
        regexp_replace(path, r"\d+", "0" * 20 + "$0"), r"0*(\d{20,})", "$1"
    )


def _take_leading_splits(
    lines: DataFrame, files: DataFrame, min_lines: int
) -> DataFrame:
    """Return the splits that start within a byte limit, raising the limit until they contain `min_lines` lines."""
    files = _with_cumulative_size(files, "length", "file")
    agg_exprs = [collect_list("file"), F.max(struct("before", "length", "file"))]
    byte_limit = max(min_lines, 1) * _ESTIMATED_LINE_BYTES
    while True:
        paths, last_file = (
            files.filter(col("before") <= byte_limit).agg(*agg_exprs).first()
        )
        if last_file is None or last_file.before + last_file.length <= byte_limit:
            return lines
        starts_within_limit = (col("_file") != last_file.file) | (
            col("_offset") <= byte_limit - last_file.before
        )
        leading_lines = lines.filter(col("_file").isin(paths) & starts_within_limit)
        if leading_lines.count() >= min_lines:
            return leading_lines
        byte_limit *= 4


def _with_cumulative_size(
    df: DataFrame, size_col: str, file_col: str, *order_cols: str
) -> DataFrame:
    """Add `before`, the cumulative size of the preceding files or splits.

    This runs in a single task, but on no more rows than Spark itself lists to plan the scan.
    """
    window = Window.partitionBy("_task").orderBy(
        natural_sort_key(file_col), file_col, *order_cols
    )
    preceding_size = zeroifnull(
        F.sum(size_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        df.repartition(1)
        .withColumn("_task", spark_partition_id())
        .withColumn("before", preceding_size)
    )
