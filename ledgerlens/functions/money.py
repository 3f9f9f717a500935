"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY, MONEY_TOTAL


def to_units(amount: str) -> Column:
    """Convert an amount to an integer count of the smallest ``MONEY`` unit."""
    return F.expr(f"bigint({amount} * {10**MONEY.scale})")


def from_units(units: str) -> Column:
    return F.expr(f"{units} * 1e-{MONEY.scale}BD").cast(MONEY)


def sum_amounts(amount: Column | str = "amount") -> Column:
    """Return the exact signed sum, or 0 if there are no non-null amounts."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_absolute_amounts(amount: Column | str = "amount") -> Column:
    """Sum absolute amounts so that debits and credits do not cancel out."""
    return sum_amounts(F.abs(amount))
