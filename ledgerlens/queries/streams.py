"""Queries that backfill a streaming job from the stored tables and return its result."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.times import local_time, to_epoch_micros
from ledgerlens.operators.risk import fit_risk_model, extract_risk_features
from ledgerlens.queries import sql_parts as sql
from ledgerlens.queries.period import AUDIT_TIME, SECOND_YEAR_START
from ledgerlens.sources.tables import read_findings_log, read_ledger, read_table
from ledgerlens.storage import new_work_dir
from ledgerlens.streaming.alerts import (
    DuplicateAlerts,
    FuzzyMatcher,
    OverdueAlerts,
    RiskAlerts,
)
from ledgerlens.streaming.feeds import backfill
from ledgerlens.streaming.intake import EntryIntake, ExportAuditor
from ledgerlens.streaming.job import StreamJob
from ledgerlens.streaming.monitors import (
    BenfordMonitor,
    FindingsMonitor,
    IdStatusMonitor,
)


def _replay_in_arrival_order(job: StreamJob, data_dir: str) -> DataFrame:
    source_dfs = [read_table(job.spark, data_dir, name) for name in job.feeds]
    return backfill(job, source_dfs, to_epoch_micros("received_ts"))


def stream_ingest_entries(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Ingest and validate both feeds, returning control totals per side and arrival date."""
    job = EntryIntake(spark, new_work_dir(spark, "entry-intake"), as_of)
    return _replay_in_arrival_order(job, data_dir)


STREAM_INGEST_ENTRIES_SQL = f"""
WITH {sql.BOOKS}, {sql.VIOLATIONS}
SELECT side, received_ts::DATE AS received_day, count(*) FILTER (accepted) AS accepted_rows,
       count(*) FILTER (NOT accepted) AS quarantined_rows,
       {sql.money_total_sql("sum(amount) FILTER (accepted)")} AS accepted_amount,
       count(*) FILTER (accepted AND received_ts > txn_ts + INTERVAL 48 HOUR) AS late_rows
FROM (SELECT *, (side, row_id) NOT IN (SELECT (side, row_id) FROM violations) AS accepted
      FROM books)
GROUP BY side, received_day"""


def stream_reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the match status of each transaction ID as rows arrive."""
    return _replay_in_arrival_order(
        IdStatusMonitor(spark, new_work_dir(spark, "id-status")), data_dir
    )


STREAM_RECONCILE_BY_ID_SQL = f"""
WITH {sql.BOOKS}, per_side AS (
    SELECT side, txn_id, count(*) AS n, sum(amount) AS total, min(received_ts) AS first_ts
    FROM books WHERE txn_id IS NOT NULL GROUP BY side, txn_id)
SELECT txn_id, coalesce(l.n, 0) AS ledger_rows, coalesce(b.n, 0) AS bank_rows,
       {sql.money_total_sql("l.total")} AS ledger_total, {sql.money_total_sql("b.total")} AS bank_total,
       CASE WHEN b.n IS NULL THEN 'left_only' WHEN l.n IS NULL THEN 'right_only' ELSE 'both' END
           AS match_status,
       CASE match_status WHEN 'both' THEN greatest(l.first_ts, b.first_ts) END AS matched_ts
FROM (SELECT * FROM per_side WHERE side = 'ledger') l
FULL JOIN (SELECT * FROM per_side WHERE side = 'bank') b USING (txn_id)"""


def stream_overdue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each ledger row whose ID did not appear in the bank feed within two days."""
    return _replay_in_arrival_order(
        OverdueAlerts(spark, new_work_dir(spark, "overdue-alerts")), data_dir
    )


STREAM_OVERDUE_ENTRIES_SQL = """
SELECT row_id, txn_id, account_id, amount, deadline_ts
FROM (SELECT *, received_ts + INTERVAL 48 HOUR AS deadline_ts FROM ledger_entries) l
WHERE txn_id IS NOT NULL AND deadline_ts < (SELECT max(received_ts) FROM bank_entries)
  AND NOT EXISTS (
    SELECT 1 FROM bank_entries b WHERE b.txn_id = l.txn_id AND b.received_ts <= deadline_ts)"""


def stream_fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match rows without an ID by description and date as soon as both sides arrive."""
    return _replay_in_arrival_order(
        FuzzyMatcher(spark, new_work_dir(spark, "fuzzy-matches")), data_dir
    )


STREAM_FUZZY_MATCHES_SQL = f"""
WITH {sql.BOOKS_BY_ACCOUNT}, {sql.similar_pairs_sql(sql.WITHOUT_ID)}
SELECT ledger_row_id, bank_row_id, l.account_id, score,
       greatest(l.received_ts, b.received_ts) AS known_ts
FROM pairs"""


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each incoming transaction that duplicates an earlier one on the same side."""
    job = DuplicateAlerts(spark, new_work_dir(spark, "duplicate-alerts"))
    return _replay_in_arrival_order(job, data_dir)


STREAM_DUPLICATE_ALERTS_SQL = f"""
WITH {sql.BOOKS}
SELECT side, row_id, txn_id, amount, received_ts,
       first_value(row_id) OVER arrival AS first_row_id, row_number() OVER arrival AS copy_no
FROM books
WINDOW arrival AS (PARTITION BY side, txn_ts, amount, description ORDER BY received_ts, row_id)
QUALIFY copy_no > 1"""


def stream_benford_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the Benford test for each accounting month as ledger rows arrive."""
    job = BenfordMonitor(spark, new_work_dir(spark, "benford-monitor"))
    return _replay_in_arrival_order(job, data_dir)


_AMOUNTS_BY_MONTH = """(
    SELECT amount, date_trunc('month', txn_ts)::DATE AS scope_id
    FROM ledger_entries WHERE txn_ts IS NOT NULL AND amount <> 0)"""

STREAM_BENFORD_MONITOR_SQL = f"""
SELECT scope_id AS txn_month, n, statistic, p_value, anomalous
FROM {sql.digit_test_sql(_AMOUNTS_BY_MONTH)}"""


def stream_findings_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the findings log into one row per distinct finding, with its occurrence count."""
    job = FindingsMonitor(spark, new_work_dir(spark, "findings-monitor"))
    return backfill(job, [read_findings_log(spark, data_dir)], F.col("run_no"))


STREAM_FINDINGS_REGISTER_SQL = f"""
SELECT finding_type, {sql.TRANSACTION_FIELDS},
       arg_min(severity, finding_id) AS severity, arg_min(notes, finding_id) AS notes,
       min(run_no) AS first_run, max(run_no) AS last_run, count(*) AS times_logged
FROM prior_findings GROUP BY finding_type, {sql.TRANSACTION_FIELDS}"""


def stream_audit_exports(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Audit ledger and bank file pairs on arrival, and again whenever either file is resent."""
    read_lines = partial(read_table, spark, data_dir, "export_lines")
    job = ExportAuditor(spark, new_work_dir(spark, "export-audits"), read_lines, as_of)
    return _replay_in_arrival_order(job, data_dir)


STREAM_AUDIT_EXPORTS_SQL = f"""
WITH {sql.INPUT_VALIDATION}, books AS (
    SELECT r.audit_id AS scope_id, side, line_no AS row_id, {sql.TRANSACTION_FIELDS}
    FROM records r JOIN gate USING (audit_id)
    WHERE verdict = 'accepted' AND file_id IN (ledger_file_id, bank_file_id)),
{sql.ONE_SIDED}, {sql.rule_findings_sql("one_sided", "integer_part", "proportions")}
SELECT scope_id AS audit_id, {sql.FINDING_FIELDS} FROM rule_findings"""


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, live_from: datetime = SECOND_YEAR_START
) -> DataFrame:
    """Alert on anomalous incoming ledger rows, using a saved model trained on earlier arrivals."""
    work_dir = new_work_dir(spark, "risk-alerts")
    ledger = read_ledger(spark, data_dir)
    is_live = F.col("received_ts") >= local_time(live_from)
    fit_risk_model(extract_risk_features(ledger.where(~is_live))).save(spark, work_dir)
    job = RiskAlerts(spark, work_dir)
    return backfill(job, [ledger.where(is_live)], to_epoch_micros("received_ts"))
