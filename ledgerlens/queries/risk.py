"""Queries that score ledger transactions with an isolation forest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.times import local_time
from ledgerlens.operators import risk
from ledgerlens.queries.period import FIRST_YEAR_START, SECOND_YEAR_START
from ledgerlens.sources.tables import read_ledger
from ledgerlens.storage import new_work_dir


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the risk model features for each ledger transaction: amount and hour of day."""
    features = risk.extract_risk_features(read_ledger(spark, data_dir))
    return features.select("row_id", "amount", "hour_of_day")


RISK_FEATURES_SQL = """
SELECT row_id, amount, hour(txn_ts)::INT AS hour_of_day
FROM ledger_entries WHERE amount IS NOT NULL AND txn_ts IS NOT NULL"""


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each ledger transaction from its amount and hour of day."""
    scored = risk.compute_isolation_scores(read_ledger(spark, data_dir))
    return scored.select("row_id", "amount", "hour_of_day", "score")


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for the 5% of ledger transactions with the most anomalous amount and hour."""
    return risk.high_risk_transactions(read_ledger(spark, data_dir))


def risk_scores_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per account and score each row relative to its own account."""
    ledger = read_ledger(spark, data_dir).select(
        "row_id", "account_id", "amount", "txn_ts"
    )
    return risk.compute_isolation_scores_by_group(ledger, ["account_id"]).drop("txn_ts")


def risk_flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain whether each high-risk transaction was flagged for its amount or its hour."""
    return risk.risk_flag_reasons(read_ledger(spark, data_dir))


def approx_high_risk_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score thresholds for several review quotas, with the rows and amount each flags."""
    return risk.evaluate_review_quotas(read_ledger(spark, data_dir))


def risk_drift_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline: tuple[datetime, datetime] = (FIRST_YEAR_START, SECOND_YEAR_START),
) -> DataFrame:
    """Fit and save a model on the baseline period, then score every month to detect drift."""
    model_path = output_dir or new_work_dir(spark, "risk-drift")
    ledger = read_ledger(spark, data_dir)
    start, end = map(local_time, baseline)
    training = ledger.where((F.col("txn_ts") >= start) & (F.col("txn_ts") < end))
    risk.fit_risk_model(risk.extract_risk_features(training)).save(spark, model_path)
    return risk.risk_drift_by_month(ledger, risk.RiskModel.load(spark, model_path))
