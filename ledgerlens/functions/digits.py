"""Leading-digit extraction and statistics for Benford's law."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import DigitRule
from ledgerlens.schema import MONEY

# Smaller p-values are reported as 0 because they add no information and risk underflow.
MIN_P_VALUE = 1e-200


def benford_probability(digits: Column) -> Column:
    """Return the probability that an amount starts with ``digits`` under Benford's law."""
    return F.log10(1 + 1 / digits)


def significant_digits(amount: str, num_digits: int) -> Column:
    """Return the first ``num_digits`` significant digits, or null if the amount is 0.

    For example, the first two significant digits of 0.07 are 70.
    """
    units = f"bigint(abs({amount}) * {10**MONEY.scale})"
    return F.expr(
        f"if({amount} = 0, NULL, int(rpad(string({units}), {num_digits}, '0')))"
    )


def leading_digit(amount: str, rule: DigitRule) -> Column:
    """Return the leading digit under ``rule``, or null if the amount is excluded from the test.

    With ``integer_part``, magnitudes below 1 return 0: they are tested but match no digit bucket.
    """
    digit = significant_digits(amount, 1)
    return (
        F.when(F.abs(amount) < 1, 0).otherwise(digit)
        if rule == "integer_part"
        else digit
    )


def chi_square_p_value(statistic: str) -> Column:
    """Return the upper-tail p-value, using the closed form for eight degrees of freedom."""
    half = f"({statistic} / 2)"
    p_value = f"exp(-{half}) * (1 + {half} + pow({half}, 2) / 2 + pow({half}, 3) / 6)"
    return F.expr(f"if({p_value} < {MIN_P_VALUE}, 0, {p_value})")
