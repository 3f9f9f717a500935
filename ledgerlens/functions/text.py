"""Tokenization and normalization of descriptions for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"


def has_words(description: str = "description") -> Column:
    """Return whether the description contains a word, or null if the description is null."""
    return F.rlike(description, F.lit(WORD_PATTERN))


def words(
    description: Column | str = "description", pattern: str = WORD_PATTERN
) -> Column:
    """Extract lowercase tokens of Unicode letters and numbers, in order of appearance."""
    return F.regexp_extract_all(F.lower(description), F.lit(pattern), 0)


def normalize_text(description: Column | str = "description") -> Column:
    """Join the tokens in code point order, so comparisons ignore case, order and separators."""
    return F.array_join(F.sort_array(words(description)), " ")
