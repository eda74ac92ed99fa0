"""Encode ratings as integers so their sums can be added and subtracted in any order without rounding error.

Spatial aggregations sum over a neighbourhood and then subtract the restaurant itself, or subtract one running total
from another. In floating point, one very large rating would cause catastrophic cancellation. Ratings are therefore
split into base 2**24 digits, which represent any finite double exactly, and each digit is summed separately.
Half-star ratings need only one digit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from dinecast.functions.values import null_if_not_finite, to_flag

_DIGIT_BITS = 24
_MIN_EXPONENT = -1074


class RatingSums:
    """Encodes restaurant ratings as additive `measures` and decodes their neighbourhood sums."""

    def __init__(self, restaurants: DataFrame) -> None:
        leading_position = floor((log2(F.abs("stars")) - _MIN_EXPONENT) / _DIGIT_BITS)
        candidate_positions = restaurants.select(
            "stars",
            explode(sequence(leading_position - 4, leading_position + 1)).alias(
                "position"
            ),
        )
        has_nonzero_digit = when(
            col("position") >= 0, _extract_digit(col("position")) != 0
        )
        positions = sorted(
            candidate_positions.filter(has_nonzero_digit)
            .agg(collect_set("position"))
            .first()[0],
            reverse=True,
        )
        self._digits = {f"stars_{position}": lit(position) for position in positions}
        digits = {
            name: _extract_digit(position) for name, position in self._digits.items()
        }
        self.measures = {
            "places": lit(1),
            "rated": to_flag(isnotnull("stars")),
            **digits,
        }

    def others(self) -> tuple[Column, Column]:
        """Return the neighbour count and mean rating, subtracting the row's own contribution from the summed measures."""
        neighbor_sums = {
            name: zeroifnull(col(name) - own_value)
            for name, own_value in self.measures.items()
        }

        def decode_sum(divisor: Column) -> Column:
            terms = [
                try_divide(neighbor_sums[name], divisor) * _place_value(position)
                for name, position in self._digits.items()
            ]
            return sum(terms, lit(0.0))

        # If the total overflows, fall back to dividing each digit first, at the cost of more rounding.
        mean = coalesce(
            null_if_not_finite(decode_sum(lit(1))) / neighbor_sums["rated"],
            decode_sum(neighbor_sums["rated"]),
        )
        return neighbor_sums["places"], when(neighbor_sums["rated"] > 0, mean)


def _place_value(position: Column) -> Column:
    return F.pow(2.0, position * _DIGIT_BITS + _MIN_EXPONENT)


def _extract_digit(position: Column) -> Column:
    return (
        zeroifnull("stars") % _place_value(position + 1) / _place_value(position)
    ).cast("long")
