"""Queries that validate the books and run end-to-end audits."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import LENIENT
from ledgerlens.operators import validation
from ledgerlens.plans.audit import InvalidInputError, run_audit
from ledgerlens.plans.file_audits import audit_files
from ledgerlens.plans.intake import validate_and_store_books
from ledgerlens.plans.run_log import RunLog
from ledgerlens.queries import sql_parts as sql
from ledgerlens.queries.period import AUDIT_TIME
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.sources.tables import read_stacked_books, read_raw_books, read_exports
from ledgerlens.storage import new_work_dir


def _select_violations(quarantine: DataFrame) -> DataFrame:
    violations = validation.list_violations(quarantine)
    return violations.select(
        "side", "row_id", "column_name", "rule", *TRANSACTION_COLUMNS
    )


def _find_violations(books: DataFrame, rules: validation.Rules) -> DataFrame:
    return _select_violations(validation.split_valid(books, rules)[1])


def validate_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AUDIT_TIME,
) -> DataFrame:
    """Write valid and invalid rows to separate tables and return one row per rule violation."""
    folder = output_dir or new_work_dir(spark, "validation")
    return _select_violations(
        validate_and_store_books(*read_raw_books(spark, data_dir), as_of, folder)
    )


VALIDATE_ENTRIES_SQL = f"WITH {sql.VIOLATIONS} SELECT * FROM violations"


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a missing timestamp, amount or description."""
    books = validation.check_and_stack_books(*read_raw_books(spark, data_dir))
    return _find_violations(books, validation.check_schema(books))


CHECK_SCHEMA_SQL = f"{VALIDATE_ENTRIES_SQL} WHERE rule = 'missing_value'"


def check_future_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return rows dated after the audit time."""
    return _find_violations(
        read_stacked_books(spark, data_dir), validation.check_future_dates(as_of)
    )


CHECK_FUTURE_DATES_SQL = f"{VALIDATE_ENTRIES_SQL} WHERE rule = 'future_date'"


def check_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows with a zero or negative amount."""
    return _find_violations(
        read_stacked_books(spark, data_dir), validation.check_positive_amounts()
    )


CHECK_POSITIVE_AMOUNTS_SQL = f"{VALIDATE_ENTRIES_SQL} WHERE rule = 'not_positive'"


def check_txn_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose non-null transaction ID is not ``TX`` followed by ten digits."""
    return _find_violations(
        read_stacked_books(spark, data_dir), validation.check_txn_id_format()
    )


CHECK_TXN_ID_FORMAT_SQL = f"{VALIDATE_ENTRIES_SQL} WHERE rule = 'id_format'"


def audit_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AUDIT_TIME,
) -> DataFrame:
    """Audit the ledger against the bank statement, write all outputs and return the report."""
    folder = output_dir or new_work_dir(spark, "audit")
    return run_audit(*read_raw_books(spark, data_dir), as_of, folder).report


# Reference SQL for the ``audit_books`` report, excluding risk model findings.
RULE_FINDINGS_OF_VALID_ROWS_SQL = f"""
WITH {sql.VIOLATIONS},
books AS (
    SELECT *, 0 AS scope_id FROM ({sql.BOTH_BOOKS}) ANTI JOIN violations USING (side, row_id)),
{sql.UNRECONCILED}, {sql.rule_findings_sql("unreconciled")}
SELECT {sql.FINDING_FIELDS} FROM rule_findings"""


def audit_books_lenient(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the report using the lenient config: no ID format check and matching by ID only."""
    return run_audit(*read_raw_books(spark, data_dir), as_of, config=LENIENT).report


# Reference SQL for the ``audit_books_lenient`` report, excluding risk model findings.
LENIENT_RULE_FINDINGS_SQL = f"""
WITH {sql.VIOLATIONS}, errors AS (SELECT * FROM violations WHERE rule <> 'id_format'),
books AS (SELECT *, 0 AS scope_id FROM ({sql.BOTH_BOOKS}) ANTI JOIN errors USING (side, row_id)),
{sql.ONE_SIDED}, {sql.rule_findings_sql("one_sided", "integer_part", "proportions")}
SELECT {sql.FINDING_FIELDS} FROM rule_findings"""


def audit_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return audit metrics: input and invalid row counts, matched pairs and findings per check."""
    return run_audit(*read_raw_books(spark, data_dir), as_of).metrics()


def audit_run_log(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Run a non-strict and a strict audit with the same output folder and return the run log."""
    folder = new_work_dir(spark, "audit")
    books = read_raw_books(spark, data_dir)
    run_audit(*books, as_of, folder)
    with suppress(InvalidInputError):
        run_audit(*books, as_of, folder, strict=True)
    return RunLog(spark, folder).read()


def audit_file_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AUDIT_TIME,
) -> DataFrame:
    """Audit every received pair of CSV files from its raw text; write and return the reports."""
    folder = output_dir or new_work_dir(spark, "file-audits")
    return audit_files(*read_exports(spark, data_dir), as_of, folder).report
