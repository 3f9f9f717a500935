"""Queries that test the ledger's leading digits against Benford's law."""

from functools import reduce
from itertools import product
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import Basis, DigitRule
from ledgerlens.operators import benford
from ledgerlens.queries import sql_parts as sql
from ledgerlens.sources.tables import read_ledger

_VARIANTS = list(product(get_args(DigitRule), get_args(Basis)))


def benford_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's observed and expected leading-digit proportions for both digit rules."""
    ledger = read_ledger(spark, data_dir)
    distributions = (
        benford.benford_distribution(ledger, rule) for rule in get_args(DigitRule)
    )
    return reduce(DataFrame.union, distributions)


BENFORD_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"""
SELECT '{rule}' AS digit_rule, d::INT AS digit, n,
       count(row_id) AS observed_count, observed_count / greatest(n, 1) AS observed_share,
       log10(1 + 1 / d) AS expected_share
FROM (SELECT count({digit_expr}) AS n, unnest(range(1, 10)) AS d FROM ledger_entries)
LEFT JOIN ledger_entries ON d = {digit_expr} GROUP BY d, n"""
    for rule, digit_expr in sql.DIGIT_RULES.items()
)


def benford_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on the ledger for each combination of digit rule and basis."""
    return benford.benford_test_variants(read_ledger(spark, data_dir))


BENFORD_TEST_SQL = " UNION ALL ".join(f"""
SELECT '{rule}' AS digit_rule, '{basis}' AS basis, n, statistic, p_value, anomalous
FROM {sql.digit_test_sql("(SELECT *, 0 AS scope_id FROM ledger_entries)", rule, basis)}
WHERE n >= 30""" for rule, basis in _VARIANTS)


def benford_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single finding if the ledger's leading digits deviate from Benford's law."""
    return benford.benford_findings(read_ledger(spark, data_dir))


BENFORD_FINDINGS_SQL = f"""
WITH {sql.BOOKS}, {sql.benford_anomalies_sql()} SELECT {sql.FINDING_FIELDS} FROM benford_anomalies"""


def benford_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Benford test per account to identify accounts with anomalous amounts."""
    return benford.benford_by_group(read_ledger(spark, data_dir), ["account_id"])


BENFORD_BY_ACCOUNT_SQL = f"""
SELECT * RENAME (scope_id AS account_id)
FROM {sql.digit_test_sql("(SELECT *, account_id AS scope_id FROM ledger_entries)")}"""


def benford_excess_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down by the first two digits, reporting the most frequent amount behind each spike."""
    return benford.benford_excess_amounts(read_ledger(spark, data_dir))


BENFORD_EXCESS_AMOUNTS_SQL = """
WITH amounts AS (
    SELECT abs(amount) AS size, count(*) AS copies,
           (ltrim(replace(size::VARCHAR, '.', ''), '0') || '0')[:2]::INT AS digits
    FROM ledger_entries WHERE amount <> 0 GROUP BY size),
counted AS (
    SELECT d::INT AS leading_digits, log10(1 + 1 / d) AS q,
           coalesce(sum(copies), 0)::BIGINT AS observed_count,
           first(size ORDER BY copies DESC, size) AS top_amount,
           coalesce(max(copies), 0) AS top_amount_rows
    FROM range(10, 100) t(d) LEFT JOIN amounts ON digits = d GROUP BY d)
SELECT leading_digits, observed_count, sum(observed_count) OVER () * q AS expected_count,
       (observed_count - expected_count) / nullif(sqrt(expected_count * (1 - q)), 0) AS z_score,
       top_amount, top_amount_rows
FROM counted"""
