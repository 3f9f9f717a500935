"""Lenient parsing of common date and amount formats, for files that do not declare a format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY

TIME_PATTERN = r"((?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?)?)"
YEAR_FIRST_PATTERN = rf"\A(?!0000)(\d{{4}})([-/.])(\d\d?)\2(\d\d?){TIME_PATTERN}\z"
YEAR_LAST_PATTERN = rf"\A(\d\d?)([-/.])(\d\d?)\2(?!0000)(\d{{4}}){TIME_PATTERN}\z"

# Unanchored. Matching the separator first and using a lookbehind is cheaper than trying each digit.
DAY_FIRST_HINT_PATTERN = r"[-/.](?<=(?:1[3-9]|[2-9]\d).)\d\d?[-/.]\d{4}"

NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})? *+\z"


def is_day_first(text: Column) -> Column:
    """Check whether a year-last date starts with a number too large to be a month."""
    return F.regexp_extract(text, YEAR_LAST_PATTERN, 1).try_cast("int") > 12


def may_contain_day_first(line: Column) -> Column:
    """Prefilter raw lines for fields that satisfy ``is_day_first``, with no false negatives."""
    return line.rlike(DAY_FIRST_HINT_PATTERN)


def date_order(text: Column, day_first: bool) -> Column:
    """Return the date part order used by ``parse_time_lenient``: ``ymd``, ``mdy`` or ``dmy``."""
    year_last = "dmy" if day_first else "mdy"
    return F.when(text.rlike(YEAR_FIRST_PATTERN), "ymd").when(
        text.rlike(YEAR_LAST_PATTERN), year_last
    )


def parse_time_lenient(text: Column, day_first: bool) -> Column:
    """Parse a year-first or year-last date with an optional time. Return null if invalid."""
    iso_template = "$4-$3-$1$5" if day_first else "$4-$1-$3$5"
    return (
        F.when(
            text.rlike(YEAR_FIRST_PATTERN),
            F.regexp_replace(text, YEAR_FIRST_PATTERN, "$1-$3-$4$5"),
        )
        .when(
            text.rlike(YEAR_LAST_PATTERN),
            F.regexp_replace(text, YEAR_LAST_PATTERN, iso_template),
        )
        .try_cast("timestamp_ntz")
    )


def parse_amount_lenient(text: Column) -> Column:
    """Parse a decimal with an optional exponent, rounded half up to four places; null on overflow."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY))
