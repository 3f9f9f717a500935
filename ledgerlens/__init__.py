"""Reconcile and audit a ledger and its bank statement with Spark."""

from ledgerlens.books import stack_books
from ledgerlens.config import (
    LENIENT,
    THOROUGH,
    AuditConfig,
    BenfordSettings,
    MatchSettings,
    RiskSettings,
)
from ledgerlens.plans.audit import Audit, InvalidInputError, run_audit
from ledgerlens.plans.file_audits import FileAudits, audit_files
from ledgerlens.schema import SchemaError
from ledgerlens.session import build_session
from ledgerlens.sources.csv_files import scan_transactions_csv

__all__ = [
    "LENIENT",
    "THOROUGH",
    "Audit",
    "AuditConfig",
    "BenfordSettings",
    "FileAudits",
    "InvalidInputError",
    "MatchSettings",
    "RiskSettings",
    "SchemaError",
    "audit_files",
    "build_session",
    "run_audit",
    "scan_transactions_csv",
    "stack_books",
]
