"""Column expressions for cleaning, rounding and labelling values."""

import math
import operator
import string
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

ColumnOrName = Column | str

# The ideographic space, U+3000, is the highest whitespace code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter predicate for strings that are neither null nor empty."""
    return as_column(text) != ""


def any_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(operator.or_, map(isnull, columns), lit(False))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(is_non_empty(text), as_column(text))


def null_if_not_finite(number: ColumnOrName) -> Column:
    """Replace infinity and NaN with null. Spark would otherwise sort NaN above every other value."""
    return when(F.abs(number) < math.inf, as_column(number))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return when(
        text.rlike(_DECIMAL_PATTERN), null_if_not_finite(text.try_cast("double"))
    )


def try_cast_integer(number: Column, data_type: DataType) -> Column:
    """Cast to an integer type, returning null if the value has a fractional part or overflows."""
    int_value = number.try_cast(data_type)
    return when(int_value == number, int_value)


def round_to(number: ColumnOrName, decimals: int = 3) -> Column:
    """Round half away from zero, including values just short of a tie due to floating-point error."""
    return F.round(F.round(number, 12), decimals)


def rounded_mean(total: Column, count: Column, decimals: int = 3) -> Column:
    """Divide two counts, rounding half up with exact integer arithmetic. Returns null if `count` is 0."""
    scale = 10**decimals
    return when(
        count > 0, call_function("div", total * (2 * scale) + count, count * 2) / scale
    )


def array_mode(values: ColumnOrName) -> Column:
    """Return the most frequent non-null value of a short array, breaking ties by the smallest value."""

    def sort_key(value: Column) -> Column:
        return struct(
            size(array_remove(values, value)).alias("others"), value.alias("value")
        )

    return array_min(transform(array_compact(values), sort_key))["value"]


def map_labels(value: ColumnOrName, labels: Mapping[object, str]) -> Column:
    """Map a value to its label, returning null for unmapped values."""
    return coalesce(
        *[when(as_column(value) == key, label) for key, label in labels.items()]
    )


def city_partition_key(city: ColumnOrName, state: ColumnOrName) -> Column:
    """Build a filesystem-safe partition key from a short readable slug and a hash of the exact city and state."""
    slug = substring(
        regexp_replace(concat_ws("-", state, city), "[^A-Za-z0-9]+", "-"), 1, 40
    )
    return concat_ws("_", slug, F.hex(xxhash64(city, state)))
