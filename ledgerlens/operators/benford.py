"""Tests of the ledger's leading digits against Benford's law.

Each task shuffles only nine counters per group, regardless of ledger size.
"""

from collections.abc import Sequence
from functools import reduce
from typing import get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import Basis, BenfordSettings, DigitRule
from ledgerlens.functions.digits import (
    benford_probability,
    chi_square_p_value,
    leading_digit,
    significant_digits,
)
from ledgerlens.operators.findings import BENFORD_ANOMALY, to_findings
from ledgerlens.schema import MONEY

# Placeholder transaction fields for ledger-level findings.
WHOLE_LEDGER_ID = "N/A"
WHOLE_LEDGER_DESCRIPTION = "First-digit distribution deviates"

TEST_COLUMNS = ("digit_rule", "basis", "n", "statistic", "p_value", "anomalous")


def digit_counts(
    ledger: DataFrame, rule: DigitRule = "significant", by: Sequence[str] = ()
) -> DataFrame:
    """Return the sample size ``n`` and leading-digit ``counts`` per group. Supports streaming."""
    return _aggregate_digit_counts(
        ledger.select(*by, leading_digit("amount", rule).alias("digit")), by
    )


def _aggregate_digit_counts(digits: DataFrame, by: Sequence[str]) -> DataFrame:
    count_exprs = ", ".join(f"count_if(digit = {digit})" for digit in range(1, 10))
    counts = F.expr(f"array({count_exprs}) AS counts")
    return digits.groupBy(*by).agg(F.count("digit").alias("n"), counts)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def with_test_result(
    counts: DataFrame, settings: BenfordSettings = BenfordSettings()
) -> DataFrame:
    """Add ``statistic``, ``p_value`` and ``anomalous`` to the output of ``digit_counts``.

    ``gaps`` holds each digit's observed share minus its expected share. Groups with fewer than
    ``settings.min_rows`` amounts get null statistics and are not flagged as anomalous.
    """
    n = F.col("n")
    deviations = F.transform(
        "counts", lambda count, i: count / n - benford_probability(i + 1)
    )
    distance = _array_sum(
        F.transform("gaps", lambda diff, i: diff * diff / benford_probability(i + 1))
    )
    return (
        counts.withColumn("gaps", F.when(n >= settings.min_rows, deviations))
        .withColumn(
            "statistic", distance * n if settings.basis == "counts" else distance
        )
        .withColumn("p_value", chi_square_p_value("statistic"))
        .withColumn("anomalous", F.expr(f"(p_value < {settings.alpha}) IS TRUE"))
    )


def benford_distribution(
    ledger: DataFrame, rule: DigitRule = "significant"
) -> DataFrame:
    """Return the observed count, observed share and expected share of each leading digit (1-9)."""
    digit = F.col("place") + 1
    observed_share = F.coalesce(F.try_divide("observed_count", "n"), F.lit(0.0))
    return (
        digit_counts(ledger, rule)
        .select("n", F.posexplode("counts").alias("place", "observed_count"))
        .select(
            F.lit(rule).alias("digit_rule"),
            digit.alias("digit"),
            "n",
            "observed_count",
            observed_share.alias("observed_share"),
            F.log10(1 + 1 / digit).alias("expected_share"),
        )
    )


def benford_test(
    ledger: DataFrame, settings: BenfordSettings = BenfordSettings()
) -> DataFrame:
    """Run the chi-square test on the whole ledger. Return one row, or none if too few amounts."""
    return (
        with_test_result(digit_counts(ledger, settings.digit_rule), settings)
        .where(F.col("n") >= settings.min_rows)
        .withColumns(
            {"digit_rule": F.lit(settings.digit_rule), "basis": F.lit(settings.basis)}
        )
        .select(*TEST_COLUMNS)
    )


def benford_test_variants(ledger: DataFrame) -> DataFrame:
    """Run ``benford_test`` for every digit rule and basis in a single scan of the ledger."""
    digits = [
        F.struct(F.lit(rule), leading_digit("amount", rule))
        for rule in get_args(DigitRule)
    ]
    digits_by_rule = ledger.select(
        F.inline(F.array(digits)).alias("digit_rule", "digit")
    )
    counts = _aggregate_digit_counts(digits_by_rule, ["digit_rule"]).where(
        F.col("n") >= BenfordSettings.min_rows
    )
    results = (
        with_test_result(counts, BenfordSettings(basis=basis)).withColumn(
            "basis", F.lit(basis)
        )
        for basis in get_args(Basis)
    )
    return reduce(DataFrame.union, results).select(*TEST_COLUMNS)


def benford_findings(
    ledger: DataFrame,
    settings: BenfordSettings = BenfordSettings(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one finding per group that fails the test. By default the ledger is one group."""
    results = with_test_result(digit_counts(ledger, settings.digit_rule, by), settings)
    placeholders = {
        "txn_id": F.lit(WHOLE_LEDGER_ID),
        "txn_ts": F.lit(None).cast("timestamp_ntz"),
        "amount": F.lit(None).cast(MONEY),
        "description": F.lit(WHOLE_LEDGER_DESCRIPTION),
    }
    kind = BENFORD_ANOMALY._replace(
        notes=F.format_string(BENFORD_ANOMALY.notes, "p_value")
    )
    return to_findings(results.where("anomalous").withColumns(placeholders), kind, by)


def benford_by_group(
    ledger: DataFrame, by: Sequence[str], settings: BenfordSettings = BenfordSettings()
) -> DataFrame:
    """Return each group's test result, mean absolute deviation and most overrepresented digit."""
    mean_deviation = _array_sum(F.transform("gaps", F.abs)) / 9
    excess_digit = F.expr("int(array_position(gaps, array_max(gaps)))")
    return (
        with_test_result(digit_counts(ledger, settings.digit_rule, by), settings)
        .withColumns({"mean_deviation": mean_deviation, "excess_digit": excess_digit})
        .select(
            *by,
            "n",
            "statistic",
            "p_value",
            "mean_deviation",
            "excess_digit",
            "anomalous",
        )
    )


def benford_excess_amounts(ledger: DataFrame) -> DataFrame:
    """Return the z-score and most frequent amount for every two-digit prefix (10-99)."""
    amounts = ledger.where(F.col("amount") != 0).select(F.abs("amount").alias("amount"))
    all_prefixes = ledger.sparkSession.range(10, 100, numPartitions=1).select(
        F.col("id").cast("int").alias("leading_digits"), F.lit(0).alias("count")
    )
    probability = F.log10(1 + 1 / F.col("leading_digits"))
    expected = F.col("expected_count")
    z_score = F.try_divide(
        F.col("observed_count") - expected, F.sqrt(expected * (1 - probability))
    )
    return (
        amounts.groupBy("amount")
        .count()
        .withColumn("leading_digits", significant_digits("amount", 2))
        .unionByName(all_prefixes, allowMissingColumns=True)
        .groupBy("leading_digits")
        .agg(
            F.sum("count").alias("observed_count"),
            F.max_by("amount", F.struct("count", -F.col("amount"))).alias("top_amount"),
            F.max("count").alias("top_amount_rows"),
        )
        .withColumn("expected_count", amounts.agg(F.count("*")).scalar() * probability)
        .select(
            "leading_digits",
            "observed_count",
            "expected_count",
            z_score.alias("z_score"),
            "top_amount",
            "top_amount_rows",
        )
    )
