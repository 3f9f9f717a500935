"""Queries that profile the books by account, by payee and across checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import THOROUGH
from ledgerlens.operators import payees, profiles, scorecards
from ledgerlens.operators.findings import union_findings
from ledgerlens.plans.audit import rule_checks
from ledgerlens.queries import sql_parts as sql
from ledgerlens.queries.period import AUDIT_TIME
from ledgerlens.sources.tables import read_stacked_books


def account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule checks on each account separately and return one summary row per account."""
    return scorecards.account_scorecard(read_stacked_books(spark, data_dir))


ACCOUNT_SCORECARD_SQL = f"""
WITH {sql.BOOKS_BY_ACCOUNT}, {sql.UNRECONCILED}, {sql.DUPLICATES}, {sql.benford_anomalies_sql()}
SELECT b.account_id,
       count(*) FILTER (side = 'ledger') AS ledger_rows,
       count(*) FILTER (side = 'bank') AS bank_rows,
       count(*) FILTER (u.finding_type = 'Ledger Only') AS ledger_only,
       count(*) FILTER (u.finding_type = 'Bank Only') AS bank_only,
       count(*) FILTER (u.finding_type = 'Ledger Unmatched') AS ledger_unmatched,
       {sql.money_total_sql("sum(abs(u.amount))")} AS unreconciled_amount,
       count(d.copies) FILTER (side = 'ledger') AS ledger_duplicates,
       count(d.copies) FILTER (side = 'bank') AS bank_duplicates,
       count(*) FILTER (side = 'bank' AND b.amount = 0) AS zero_amounts,
       b.account_id IN (SELECT scope_id FROM benford_anomalies) AS benford_anomaly
FROM books b
LEFT JOIN unreconciled u USING (side, row_id) LEFT JOIN duplicates d USING (side, row_id)
GROUP BY b.account_id"""


def multi_flag_entries(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find ledger transactions flagged by multiple independent checks."""
    return scorecards.multi_flag_entries(read_stacked_books(spark, data_dir), as_of)


def approx_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ID overlap between the books as a quick check before reconciling."""
    return profiles.approx_id_overlap(read_stacked_books(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's amount quantiles in both books as a baseline for risk flags."""
    return profiles.approx_amount_quantiles(read_stacked_books(spark, data_dir))


def payee_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every description variant in either book to a canonical payee."""
    return payees.payee_name_groups(read_stacked_books(spark, data_dir))


def findings_by_payee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rule check findings and their amounts by payee and finding type."""
    books = read_stacked_books(spark, data_dir)
    findings = union_findings(*rule_checks(books, THOROUGH))
    return payees.findings_by_payee(findings, payees.payee_name_groups(books))
