"""Queries that build reports from the findings log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import LENIENT, AuditConfig
from ledgerlens.functions.times import local_time
from ledgerlens.operators import findings
from ledgerlens.plans.audit import rule_checks
from ledgerlens.plans.register import FindingsRegister
from ledgerlens.queries import sql_parts as sql
from ledgerlens.queries.period import INTERIM_AUDIT_TIME
from ledgerlens.sources.csv_files import (
    read_findings_csv,
    write_findings_csv,
    write_summary,
)
from ledgerlens.sources.tables import read_stacked_books, read_findings_log
from ledgerlens.storage import checkpoint, new_work_dir


def union_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rule check findings with those of earlier runs, keeping duplicates."""
    check_results = rule_checks(read_stacked_books(spark, data_dir), LENIENT)
    return findings.union_findings(
        *check_results, previous=read_findings_log(spark, data_dir)
    )


UNION_FINDINGS_SQL = f"""
WITH {sql.BOOKS}, {sql.ONE_SIDED}, {sql.rule_findings_sql("one_sided", "integer_part", "proportions")}
SELECT {sql.FINDING_FIELDS}, 1 AS run_seq, NULL::BIGINT AS finding_id FROM raw_findings
UNION ALL SELECT {sql.FINDING_FIELDS}, 0, finding_id FROM prior_findings"""


def dedup_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the findings log, keeping the first occurrence of each finding."""
    return findings.dedup_findings(read_findings_log(spark, data_dir), "finding_id")


DEDUP_FINDINGS_SQL = (
    f"WITH {sql.REPORT} SELECT {sql.FINDING_FIELDS}, finding_id FROM report"
)


def write_findings_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated findings to the final CSV report and return its contents."""
    output_path = output_dir or new_work_dir(spark, "findings-report")
    write_findings_csv(dedup_findings(spark, data_dir), output_path)
    return read_findings_csv(spark, output_path)


WRITE_FINDINGS_REPORT_SQL = f"WITH {sql.REPORT} SELECT {sql.FINDING_FIELDS} FROM report"


def findings_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the management summary: finding counts and amounts by type and severity."""
    summary = checkpoint(findings.findings_summary(dedup_findings(spark, data_dir)))
    write_summary(summary, output_dir or new_work_dir(spark, "findings-summary"))
    return summary


FINDINGS_SUMMARY_SQL = f"""
WITH {sql.REPORT}
SELECT finding_type, severity, finding_count,
       if(exact % 0.02 = 0.005, exact - 0.005, exact)::DECIMAL(28, 2) AS total_amount
FROM (SELECT finding_type, severity, count(*) AS finding_count,
             {sql.money_total_sql("sum(abs(amount))")} AS exact
      FROM report GROUP BY finding_type, severity)"""


def findings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up finding amounts by type, severity and description for a treemap."""
    return findings.findings_rollup(dedup_findings(spark, data_dir))


FINDINGS_ROLLUP_SQL = f"""
WITH {sql.REPORT}
SELECT (3 - grouping(severity) - grouping(description))::INT AS level,
       finding_type, severity, description, count(*) AS finding_count,
       {sql.money_total_sql("sum(abs(amount))")} AS total_amount
FROM report GROUP BY finding_type, ROLLUP (severity, description)"""


def top_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 findings per type by absolute amount, with their cumulative share."""
    return findings.top_findings(dedup_findings(spark, data_dir))


TOP_FINDINGS_SQL = f"""
WITH {sql.REPORT}
SELECT finding_type, row_number() OVER by_size::INT AS place, finding_id, {sql.TRANSACTION_FIELDS},
       severity, sum(abs(amount)) OVER by_size
           / nullif(sum(abs(amount)) OVER (PARTITION BY finding_type), 0) AS cumulative_share
FROM report WHERE amount IS NOT NULL
WINDOW by_size AS (PARTITION BY finding_type ORDER BY abs(amount) DESC, finding_id)
QUALIFY place <= 100"""


def findings_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's new, carried, reopened and cleared findings relative to the previous run."""
    return findings.findings_run_changes(read_findings_log(spark, data_dir))


FINDINGS_RUN_CHANGES_SQL = f"""
WITH runs AS (
    SELECT run_no, lag(run_no) OVER (ORDER BY run_no) AS previous
    FROM prior_findings GROUP BY run_no),
states AS (
    SELECT run_no, finding_type, list_contains(seen, run_no) AS here,
           coalesce(list_contains(seen, previous), false) AS before,
           list_min(seen) < run_no AS known
    FROM runs, (SELECT finding_type, list(run_no) AS seen
                FROM prior_findings GROUP BY finding_type, {sql.TRANSACTION_FIELDS}))
SELECT run_no, finding_type, count(*) FILTER (here AND NOT known) AS new_count,
       count(*) FILTER (here AND before) AS carried_count,
       count(*) FILTER (here AND known AND NOT before) AS reopened_count,
       count(*) FILTER (before AND NOT here) AS cleared_count
FROM states WHERE here OR before GROUP BY run_no, finding_type"""


def accumulate_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interim_time: datetime = INTERIM_AUDIT_TIME,
) -> DataFrame:
    """Merge prior-year, interim and final findings into the persistent register and return it."""
    register = FindingsRegister(
        spark, output_dir or new_work_dir(spark, "findings-register")
    )
    register.merge(read_findings_log(spark, data_dir), "prior", order="finding_id")
    books = read_stacked_books(spark, data_dir)
    interim_books = books.where(F.col("received_ts") < local_time(interim_time))
    id_only_config = AuditConfig(matching=LENIENT.matching)
    for load_name, audit_books in ("interim", interim_books), ("final", books):
        register.merge(
            findings.union_findings(*rule_checks(audit_books, id_only_config)),
            load_name,
        )
    return register.read()


_CHECKS_BY_ID = f"""{sql.ONE_SIDED}, {sql.rule_findings_sql("one_sided")}
    SELECT {sql.FINDING_FIELDS} FROM rule_findings"""

ACCUMULATE_FINDINGS_SQL = f"""
WITH {sql.REPORT}, entries AS (SELECT *, 0 AS scope_id FROM ({sql.BOTH_BOOKS})), loads AS (
    SELECT {sql.FINDING_FIELDS}, 1 AS step FROM report
    UNION ALL SELECT *, 2 FROM (
        WITH books AS (FROM entries WHERE received_ts < '{INTERIM_AUDIT_TIME}'), {_CHECKS_BY_ID})
    UNION ALL SELECT *, 3 FROM (WITH books AS (FROM entries), {_CHECKS_BY_ID}))
SELECT {sql.FINDING_FIELDS}, ['prior', 'interim', 'final'][step] AS first_load FROM loads
QUALIFY step = min(step) OVER (PARTITION BY finding_type, {sql.TRANSACTION_FIELDS})"""
