"""Queries over the CSV exports submitted by branches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.times import to_epoch_micros
from ledgerlens.plans.intake import CurrentRecordsTable, load_exports
from ledgerlens.queries import sql_parts as sql
from ledgerlens.queries.period import AUDIT_TIME
from ledgerlens.sources import exports
from ledgerlens.sources.tables import read_exports
from ledgerlens.storage import new_work_dir
from ledgerlens.streaming.feeds import assign_period


def load_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files with differing headers and formats into one typed table and return it."""
    output_path = output_dir or new_work_dir(spark, "csv-load")
    return load_exports(*read_exports(spark, data_dir), output_path)


LOAD_CSV_EXPORTS_SQL = f"""
WITH {sql.CSV_RECORDS}
SELECT file_id, line_no, audit_id, side, {sql.TRANSACTION_FIELDS}, malformed FROM records"""


def validate_csv_exports(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return all violations in every delivered file, so senders can fix them in one pass."""
    files, lines = read_exports(spark, data_dir)
    layouts = exports.parse_file_headers(files, lines)
    return exports.find_file_violations(
        layouts, exports.parse_records(layouts, lines), as_of
    )


VALIDATE_CSV_EXPORTS_SQL = f"WITH {sql.CSV_VIOLATIONS} SELECT * FROM file_violations"


def audit_input_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Report whether each audit's latest files pass validation, with any blocking issues."""
    files, lines = read_exports(spark, data_dir)
    latest_files = exports.get_latest_files(files)
    layouts = exports.parse_file_headers(latest_files, lines)
    violations = exports.find_file_violations(
        layouts, exports.parse_records(layouts, lines), as_of
    )
    return exports.summarize_input_validation(latest_files, violations)


AUDIT_INPUT_GATE_SQL = f"WITH {sql.INPUT_VALIDATION} SELECT * FROM gate"


def upsert_resent_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert all files, including corrections, and return the table of current transactions."""
    files, lines = read_exports(spark, data_dir)
    table = CurrentRecordsTable(
        spark, output_dir or new_work_dir(spark, "current-records")
    )
    period = assign_period(files, to_epoch_micros("received_ts"), loads)
    for load_index in range(loads):
        table.apply(files.where(period == load_index), lines)
    return table.read()


UPSERT_RESENT_EXPORTS_SQL = f"""
WITH {sql.CSV_RECORDS}, {sql.FILE_VERSIONS}
SELECT audit_id, side, line_no, file_id, {sql.TRANSACTION_FIELDS}, malformed
FROM records WHERE file_id IN (SELECT file_id FROM versions WHERE age = 1)"""


def resent_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two latest versions of each resent file."""
    return exports.diff_latest_file_versions(*read_exports(spark, data_dir))


RESENT_EXPORT_CHANGES_SQL = f"""
WITH {sql.CSV_RECORDS}, {sql.FILE_VERSIONS}, resent AS (
    SELECT audit_id, side, old.file_id AS old_file_id, new.file_id AS new_file_id
    FROM versions old JOIN versions new USING (audit_id, side) WHERE old.age = 2 AND new.age = 1)
SELECT audit_id, side, {sql.TRANSACTION_FIELDS}, old_file_id, new_file_id,
       count(*) FILTER (file_id = old_file_id) AS rows_before,
       count(*) FILTER (file_id = new_file_id) AS rows_after,
       CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'recounted' END
           AS change_kind
FROM resent JOIN records USING (audit_id, side) WHERE NOT malformed
GROUP BY audit_id, side, {sql.TRANSACTION_FIELDS}, old_file_id, new_file_id
HAVING rows_before <> rows_after"""
