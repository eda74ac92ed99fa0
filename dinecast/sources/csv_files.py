"""Read and write RFC 4180 CSV files with headers, so that text round-trips unchanged.

Spark's defaults would trim surrounding whitespace, escape quotes with backslashes, and end a record at a
quoted newline. Only empty fields are read as null; 'NA' and 'null' remain strings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dinecast import schemas
from dinecast.operators.ordering import preview
from dinecast.sources import files
from dinecast.sources.lines import (
    FILE_ORDER_COLUMNS,
    list_files,
    natural_sort_key,
    add_line_counter,
    add_split_metadata,
    number_lines,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without `charToEscapeQuoteEscaping`, the parser would drop NUL characters from quoted fields.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}

# Multiline CSV files are not splittable, so limit the size of each file.
_ROWS_PER_FILE = 1_000_000

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write `rows` to `folder/name` as CSV part files with headers, overwriting any existing output."""
    writer = rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(f"{folder}/{name}")


def load_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, skipping headers and applying `schema` by position. A type mismatch fails the read."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def load_csv_in_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read like `load_csv_typed`, materialize the result and add each record's position in file order as `src_pos`.

    Large external files are split across tasks unless they contain quoted newlines.
    """
    options = {**_READ_OPTIONS, "multiLine": not _should_split(spark, path)}
    return number_lines(
        add_line_counter(
            add_split_metadata(spark.read.schema(schema).options(**options).csv(path))
        )
    )


def preview_csv(
    spark: SparkSession, path: str, schema: StructType, num_rows: int = 5
) -> DataFrame:
    """Return the first rows of a `write_csv` output. Only the first part file can be empty, so `num_rows + 1` files suffice."""
    part_files = files.list_part_files(spark, path)[: num_rows + 1]
    df = add_line_counter(
        add_split_metadata(
            spark.read.schema(schema).options(**_READ_OPTIONS).csv(part_files)
        )
    )
    df = df.withColumn("_file", natural_sort_key("_file"))
    return preview(df, ["_file", *FILE_ORDER_COLUMNS], num_rows).select(*schema.names)


def read_csv_inferred(
    spark: SparkSession, path: str, expected_schema: StructType | None = None
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from all rows.

    Columns in `expected_schema` are cast to their declared types, since an all-null column has no type to
    infer. Its string columns are read directly as strings, so IDs such as '007' and '7' remain distinct.
    """
    inferred_df = spark.read.options(**_READ_OPTIONS, inferSchema=True).csv(path)
    if expected_schema is None:
        return inferred_df
    string_fields = {
        field.name: field for field in expected_schema if field.dataType == schemas.TEXT
    }
    df = load_csv_typed(
        spark,
        path,
        StructType(
            [string_fields.get(field.name, field) for field in inferred_df.schema]
        ),
    )
    mismatched_fields = [
        field
        for field in expected_schema
        if df.schema[field.name].dataType != field.dataType
    ]
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in mismatched_fields}
    )


def _should_split(spark: SparkSession, path: str) -> bool:
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if list_files(spark, path).filter(col("length") > max_partition_bytes).isEmpty():
        return False
    return (
        spark.read.text(path)
        .filter(~col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )
