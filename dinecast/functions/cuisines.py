"""Cuisine detection by substring matching on a business's category text.

Matching ignores ASCII case and word boundaries, so "Food Delivery" matches deli and "Latin American"
matches American. It is accent-sensitive: "Caf\u00e9" does not match cafe.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, rlike, when

from dinecast.functions.values import ColumnOrName

# Maps each cuisine to its search pattern, in output column order.
CUISINE_PATTERNS = {
    "pizza": "Pizza",
    "chinese": "Chinese",
    "italian": "Italian",
    "mexican": "Mexican",
    "american": "American",
    "asian": "Asian",
    "japanese": "Japanese",
    "indian": "Indian",
    "thai": "Thai",
    "vietnamese": "Vietnamese",
    "korean": "Korean",
    "spanish": "Spanish",
    "french": "French",
    "middle_eastern": "Middle",
    "burger": "Burger",
    "seafood": "Seafood",
    "vegetarian": "Vegetarian",
    "vegan": "Vegan",
    "cafe": "Cafe",
    "deli": "Deli",
}
CUISINE_COLUMNS = tuple(f"cuisine_{cuisine}" for cuisine in CUISINE_PATTERNS)


def cuisine_flags(categories: ColumnOrName) -> dict[str, Column]:
    """Return an independent 0/1 indicator column for each cuisine. Null categories produce all zeros."""
    return {
        f"cuisine_{cuisine}": is_match.cast("int")
        for cuisine, is_match in _match_cuisine_patterns(categories).items()
    }


def cuisine_names(categories: ColumnOrName) -> Column:
    """Return an array of the matching cuisine names, which may be empty."""
    names = [
        when(is_match, cuisine)
        for cuisine, is_match in _match_cuisine_patterns(categories).items()
    ]
    return array_compact(array(*names))


def _match_cuisine_patterns(categories: ColumnOrName) -> dict[str, Column]:
    text = coalesce(categories, lit(""))
    # Unlike lower() and ILIKE, (?i) folds the case of ASCII letters only.
    return {
        cuisine: rlike(text, lit(f"(?i){pattern}"))
        for cuisine, pattern in CUISINE_PATTERNS.items()
    }
