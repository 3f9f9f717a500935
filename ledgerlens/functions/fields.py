"""Strict parsing of CSV records and fields.

Spark's casts and ``from_csv`` are permissive: ``2023-1-5`` parses as a date and an unclosed quote
consumes the rest of the record. An audit must report such input, so the format is validated
first and malformed values become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY

# Field values that are treated as null.
NULL_MARKERS = ("", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflow on large fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
UNQUOTED_RECORD_PATTERN = r'\A[^"\r\n]*+\z'

ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
PLAIN_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++) *+\z"


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    unquoted_case = F.when(record.rlike(UNQUOTED_RECORD_PATTERN), F.split(record, ","))
    return unquoted_case.when(record.rlike(RECORD_PATTERN), fields)


def unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def strip_byte_order_mark(header: Column | str) -> Column:
    return F.regexp_replace(header, r"\A\uFEFF", "")


def null_if_marker(column: str) -> Column:
    return F.expr(f"if({column} IN {NULL_MARKERS}, NULL, {column})")


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse an ISO 8601 date with an optional time, or use the given Spark datetime pattern."""
    if time_format:
        is_parseable = F.try_to_timestamp(text, F.lit(time_format)).isNotNull()
        return F.when(is_parseable, F.to_timestamp_ntz(text, F.lit(time_format)))
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_amount(text: Column) -> Column:
    """Parse an optionally signed plain decimal, rounded half up to four places; null on overflow."""
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast(MONEY))
