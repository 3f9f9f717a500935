"""Helpers for ``books``, the union of the ledger and the bank statement that operators consume.

Rows are keyed by ``side`` and ``row_id``. Using one DataFrame lets both books share a shuffle,
and Spark still scans only one of them when a query filters on ``side``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER = "ledger"
BANK = "bank"


def stack_books(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """Union both books by column name, filling columns missing from either side with nulls."""

    def add_side_column(df: DataFrame, side: str) -> DataFrame:
        # toDF drops the table qualifier from the columns, which would otherwise stop Spark from
        # recognizing that the two tables have the same bucketing.
        return df.toDF(*df.columns).selectExpr(f"'{side}' AS side", "*")

    return add_side_column(ledger, LEDGER).unionByName(
        add_side_column(bank, BANK), allowMissingColumns=True
    )


def is_side(side: str) -> Column:
    return F.expr(f"side = '{side}'")


def is_ledger() -> Column:
    return is_side(LEDGER)


def is_bank() -> Column:
    return is_side(BANK)


def has_id() -> Column:
    return F.isnotnull("txn_id")


def when_side(side: str, value: Column | str) -> Column:
    """Return ``value`` for rows from ``side`` and null otherwise, for conditional aggregation."""
    return F.when(is_side(side), F.col(value) if isinstance(value, str) else value)


def select_side(
    df: DataFrame, side: str, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Filter to ``side`` and select ``keys``, plus ``columns`` aliased as ``<side>_<column>``."""
    aliased_columns = [f"{column} AS {side}_{column}" for column in columns]
    return df.where(is_side(side)).selectExpr(*keys, *aliased_columns)
