"""Strict JSON Lines readers.

Spark's JSON source rejects lines with invalid UTF-8, yet accepts single quotes and trailing content, and
coerces numbers to strings in string fields. These readers instead validate each line against the JSON
standard and each field against its declared type. Every line gets one `status`:

- 'blank': whitespace only
- 'malformed': anything other than exactly one valid JSON object
- 'repaired': a valid object after invalid UTF-8 is replaced with U+FFFD
- 'clean': a valid object that needed no repair
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    lit,
    make_valid_utf8,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from dinecast import schemas
from dinecast.functions.values import any_null, strip, try_cast_integer
from dinecast.operators.rows import create_labels_df
from dinecast.schemas import DOUBLE, INT, LONG, TEXT
from dinecast.sources.lines import number_lines, read_lines

log = logging.getLogger(__name__)

LINE_STATUSES = ("blank", "malformed", "repaired", "clean")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Intermediate parse type for each declared type. A variant preserves the JSON type and a long's full precision.
_PARSE_TYPES = {TEXT: VariantType(), LONG: VariantType(), INT: DOUBLE, DOUBLE: DOUBLE}


class MalformedLineError(ValueError):
    """Raised when a strict JSON Lines file contains a line that isn't a JSON object."""


def parse_json_lines(
    lines: DataFrame, schema: StructType, keep_lines: bool = False
) -> DataFrame:
    """Parse each `line` into a status and the schema's fields. Missing or wrongly typed fields are null.

    The raw `line` is retained only for malformed lines, unless `keep_lines` is set.
    """
    raw = col("line").cast("string")
    text = col("_text")
    items = col("_items")
    record = get(items, 0)
    values = [record[name] for name in schema.names]
    # A syntax error inside a field only nulls that field. Reparse with no data fields to detect such errors.
    is_well_formed = ~any_null(values) | _is_fully_parsed(
        _parse_with_sentinel(text), text
    )
    is_object = isnotnull(record) & _is_fully_parsed(items, text) & is_well_formed
    status = (
        when(text == "", "blank")
        .when(is_object, when(is_valid_utf8(raw), "clean").otherwise("repaired"))
        .otherwise("malformed")
    )
    parse_types = {field.name: _PARSE_TYPES[field.dataType] for field in schema}
    fields = [
        _cast_parsed_value(value, field.dataType).alias(field.name)
        for value, field in zip(values, schema)
    ]
    parsed = (
        lines.withColumn("_text", strip(make_valid_utf8(raw)))
        # Wrap the parse in a generator so that it isn't re-evaluated for every pushed-down filter.
        .withColumn(
            "_items", explode(array(_parse_with_sentinel(text, **parse_types)))
        ).select(*lines.columns, status.alias("status"), *fields)
    )
    return (
        parsed
        if keep_lines
        else parsed.withColumn("line", when(col("status") == "malformed", col("line")))
    )


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records parsed from clean or repaired lines."""
    return parsed.filter(col("status").isin("clean", "repaired")).drop("status", "line")


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the position and original content of each malformed line."""
    return parsed.filter(col("status") == "malformed").select("src_pos", "line")


def count_malformed_lines(parsed: DataFrame) -> int:
    """Count the malformed lines. Blank lines are not considered malformed."""
    return select_malformed_lines(parsed).count()


def skip_malformed(parsed: DataFrame, source: str) -> DataFrame:
    """Log the number of malformed lines skipped and return the valid records."""
    count = count_malformed_lines(parsed)
    log.log(
        logging.WARNING if count else logging.INFO,
        "Skipped %d malformed lines of %s",
        count,
        source,
    )
    return select_valid_records(parsed)


def audit_lines(parsed: DataFrame) -> DataFrame:
    """Return the line count and first position for each status, including statuses with no lines."""
    counts = parsed.groupBy("status").agg(
        F.count("*").alias("line_count"), F.min("src_pos").alias("first_src_pos")
    )
    return (
        create_labels_df(parsed.sparkSession, "status", LINE_STATUSES)
        .join(counts, "status", "left")
        .fillna(0, "line_count")
    )


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType, limit: int | None = None
) -> DataFrame:
    """Parse the first `limit` lines of a file or folder (all by default), with line numbers in `src_pos`."""
    parsed = number_lines(parse_json_lines(read_lines(spark, path, limit), schema))
    return parsed if limit is None else parsed.filter(col("src_pos") <= limit)


def read_jsonl_tolerant(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the records of a file or folder. Malformed lines are counted and skipped."""
    return skip_malformed(read_jsonl(spark, path, schema), path)


def read_jsonl_head(
    spark: SparkSession, path: str, schema: StructType, limit: int | None = None
) -> DataFrame:
    """Read the records in the first `limit` lines (all by default). Blank lines count towards the limit.

    Validation is eager: a malformed line within the limit raises `MalformedLineError` before the caller
    can write any output.
    """
    parsed = read_jsonl(spark, path, schema, limit)
    count, first_pos = (
        select_malformed_lines(parsed).agg(F.count("*"), F.min("src_pos")).first()
    )
    if count:
        raise MalformedLineError(
            f"{path} has {count} malformed lines; the first is line {first_pos}"
        )
    return select_valid_records(parsed)


def _parse_with_sentinel(text: Column, **fields: DataType) -> Column:
    """Parse the line into an array containing its object followed by a sentinel.

    from_json stops after the first value. Wrapping the line in an array forces it to consume the whole
    line to reach the sentinel, which contains the line's hash so that the input can't spoof it.
    """
    wrapped = concat(
        lit("["), text, lit(',{"_end":'), xxhash64(text).cast("string"), lit("}]")
    )
    return from_json(
        wrapped, ArrayType(schemas.columns(**fields, _end=LONG)), _STRICT_JSON_OPTIONS
    )


def _is_fully_parsed(items: Column, text: Column) -> Column:
    return get(items, 1)["_end"] == xxhash64(text)


def _cast_parsed_value(value: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        # Only JSON strings can be cast to binary, so other JSON types become null.
        return value.try_cast("binary").cast("string")
    if data_type == LONG:
        json_type = schema_of_variant(value)
        exact_long = when(
            (json_type == "BIGINT") | json_type.like("DECIMAL%,0)"),
            value.try_cast(LONG),
        )
        return exact_long.when(
            json_type == "DOUBLE", try_cast_integer(value.try_cast(DOUBLE), LONG)
        )
    return try_cast_integer(value, INT) if data_type == INT else value
