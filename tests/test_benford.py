"""Tests for the Benford first-digit check against manually calculated statistics."""

import pytest

from ledgerlens import BenfordSettings
from ledgerlens.operators.benford import benford_findings, benford_test, digit_counts
from tests.rows import entry, frame, values


def make_ledger(spark, counts: list[int]):
    amounts = [
        100 * digit for digit, count in enumerate(counts, 1) for _ in range(count)
    ]
    return frame(
        spark, [entry(row_id, amount=amount) for row_id, amount in enumerate(amounts)]
    )


@pytest.mark.parametrize(
    ("counts", "basis", "statistic", "p_value"),
    [
        ([301, 176, 125, 97, 79, 67, 58, 51, 46], "counts", 0.0, 1.0),
        ([100] * 9, "counts", 361.53, 0.0),
        ([100] * 9, "proportions", 0.40, 0.9999),
        ([0] * 5 + [30], "proportions", 13.94, 0.0834),
        ([0] * 8 + [30], "proportions", 20.85, 0.0075),
    ],
)
def test_statistic_and_p_value(spark, counts, basis, statistic, p_value):
    (result,) = benford_test(
        make_ledger(spark, counts), BenfordSettings(basis=basis)
    ).collect()
    assert result.statistic == pytest.approx(statistic, abs=0.005)
    assert result.p_value == pytest.approx(p_value, abs=0.00005)
    assert result.anomalous == (p_value < 0.05)


def test_finding_requires_thirty_amounts_and_reports_p_value(spark):
    settings = BenfordSettings(basis="proportions")
    assert benford_findings(make_ledger(spark, [0] * 8 + [29]), settings).isEmpty()
    (finding,) = benford_findings(
        make_ledger(spark, [0] * 8 + [30]), settings
    ).collect()
    assert (finding.txn_id, finding.txn_ts, finding.amount) == ("N/A", None, None)
    assert finding.notes.endswith("(p=0.0075)")


def test_leading_digit_rules_differ_only_for_magnitudes_below_one(spark):
    amounts = ["0.07", "0", None, "-25", "99999999999999.9999"]
    ledger_df = frame(
        spark, [entry(row_id, amount=amount) for row_id, amount in enumerate(amounts)]
    )
    assert values(digit_counts(ledger_df, "significant")) == [
        (3, [0, 1, 0, 0, 0, 0, 1, 0, 1])
    ]
    assert values(digit_counts(ledger_df, "integer_part")) == [
        (4, [0, 1, 0, 0, 0, 0, 0, 0, 1])
    ]
