"""Summary views that combine the results of several checks."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import is_bank, is_ledger
from ledgerlens.config import THOROUGH, AuditConfig
from ledgerlens.functions.money import sum_absolute_amounts
from ledgerlens.operators import findings
from ledgerlens.operators.benford import digit_counts, with_test_result
from ledgerlens.operators.duplicates import DUPLICATE_KEY, duplicate_findings
from ledgerlens.operators.findings import is_kind
from ledgerlens.operators.groups import Groups
from ledgerlens.operators.id_matching import orphan_rows
from ledgerlens.operators.reconcile import reconcile_accounts
from ledgerlens.operators.risk import fit_risk_model, extract_risk_features
from ledgerlens.operators.validation import violates_any_rule, input_rules


def account_scorecard(books: DataFrame, config: AuditConfig = THOROUGH) -> DataFrame:
    """Run the rule-based checks on each account independently and return one row per account."""
    account_key = ["account_id"]
    scorecard = books.groupBy(*account_key).agg(
        F.count_if(is_ledger()).alias("ledger_rows"),
        F.count_if(is_bank()).alias("bank_rows"),
        F.count_if(is_bank() & (F.col("amount") == 0)).alias("zero_amounts"),
    )
    unreconciled = (
        reconcile_accounts(books, config.matching, account_key)
        .groupBy(*account_key)
        .agg(
            F.count_if(is_kind(findings.LEDGER_ONLY)).alias("ledger_only"),
            F.count_if(is_kind(findings.BANK_ONLY)).alias("bank_only"),
            F.count_if(is_kind(findings.LEDGER_UNMATCHED)).alias("ledger_unmatched"),
            sum_absolute_amounts().alias("unreconciled_amount"),
        )
    )
    duplicates = (
        duplicate_findings(books, account_key)
        .groupBy(*account_key)
        .agg(
            F.count_if(is_kind(findings.LEDGER_DUPLICATE)).alias("ledger_duplicates"),
            F.count_if(is_kind(findings.BANK_DUPLICATE)).alias("bank_duplicates"),
        )
    )
    digits = digit_counts(
        books.where(is_ledger()), config.benford.digit_rule, account_key
    )
    benford = with_test_result(digits, config.benford).select(*account_key, "anomalous")

    for metrics in unreconciled, duplicates, benford:
        scorecard = scorecard.join(metrics, account_key, "left")
    return scorecard.fillna(0).select(
        *account_key,
        "ledger_rows",
        "bank_rows",
        *unreconciled.drop(*account_key).columns,
        *duplicates.drop(*account_key).columns,
        "zero_amounts",
        F.coalesce("anomalous", F.lit(False)).alias("benford_anomaly"),
    )


def multi_flag_entries(
    books: DataFrame,
    as_of: datetime,
    config: AuditConfig = THOROUGH,
    min_flags: int = 2,
) -> DataFrame:
    """Return ledger rows flagged by at least ``min_flags`` of four independent checks.

    Each check emits only its flagged rows, which keeps the union and aggregation small.
    """
    output_cols = ["row_id", "account_id", "txn_id", "amount"]
    ledger = books.where(is_ledger())
    features = extract_risk_features(ledger)
    duplicates = (
        Groups.of(ledger, DUPLICATE_KEY)
        .with_totals(copies=F.count("*"))
        .where("copies > 1")
    )
    checks = {
        "invalid": ledger.where(
            violates_any_rule(input_rules(ledger, as_of, config.enforce_id_format))
        ),
        "ledger_only": orphan_rows(books).where(is_ledger()),
        "duplicated": duplicates.rows(),
        "high_risk": fit_risk_model(features, config.risk).flag(features),
    }
    flagged = (
        df.select(*output_cols, F.lit(name).alias("flag"))
        for name, df in checks.items()
    )
    return (
        reduce(DataFrame.union, flagged)
        .groupBy(*output_cols)
        .agg(
            *(F.max(F.col("flag") == name).alias(name) for name in checks),
            F.count("*").cast("int").alias("flag_count"),
        )
        .where(F.col("flag_count") >= min_flags)
    )
