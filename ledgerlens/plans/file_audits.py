"""Run many small audits as a batch, one per received pair of ledger and bank CSV files.

All audits run in one job with ``audit_id`` as part of every key, so there is no per-audit
overhead and audits are isolated from each other.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER
from ledgerlens.config import LENIENT, AuditConfig
from ledgerlens.operators.findings import (
    dedup_findings,
    findings_rollup,
    findings_summary,
    union_findings,
)
from ledgerlens.operators.skew import lookup
from ledgerlens.plans.audit import all_checks, rule_checks
from ledgerlens.schema import FINDING_COLUMNS, TRANSACTION_COLUMNS
from ledgerlens.session import run_concurrently
from ledgerlens.sources.csv_files import write_csv, write_findings_csv
from ledgerlens.sources.exports import (
    get_latest_files,
    parse_file_headers,
    find_file_violations,
    summarize_input_validation,
    parse_records,
)
from ledgerlens.storage import checkpoint

AUDIT_KEY = ["audit_id"]


@dataclass(frozen=True)
class FileAudits:
    """The result of ``audit_files``.

    Attributes:
        violations: Line-level validation errors in the latest files.
        gate: The validation verdict for each audit's files.
        report: The findings of the accepted audits.
    """

    violations: DataFrame
    gate: DataFrame
    report: DataFrame

    def outcomes(self) -> DataFrame:
        """Return ``gate`` with ``finding_count`` and ``outcome`` (stopped, clean or findings)."""
        counts = self.report.groupBy(*AUDIT_KEY).agg(
            F.count("*").alias("finding_count")
        )
        outcome = (
            F.when(F.col("verdict") != "accepted", "stopped")
            .when(F.col("finding_count") == 0, "clean")
            .otherwise("findings")
        )
        audits = self.gate.join(counts, AUDIT_KEY, "left").fillna(0, ["finding_count"])
        return audits.withColumn("outcome", outcome)

    def write(self, folder: str) -> None:
        """Overwrite the outputs under ``folder``."""
        run_concurrently(
            self.report.sparkSession,
            lambda: write_findings_csv(self.report, folder, AUDIT_KEY),
            lambda: write_csv(
                findings_summary(self.report, AUDIT_KEY), f"{folder}/summary"
            ),
            lambda: write_csv(
                findings_rollup(self.report, AUDIT_KEY), f"{folder}/breakdown"
            ),
            lambda: write_csv(self.outcomes(), f"{folder}/outcomes"),
            lambda: write_csv(self.violations, f"{folder}/violations"),
        )


def audit_files(
    files: DataFrame,
    lines: DataFrame,
    as_of: datetime,
    output_dir: str | None = None,
    config: AuditConfig = LENIENT,
    score_risk: bool = True,
) -> FileAudits:
    """Run every audit whose latest ledger and bank files both pass validation.

    Args:
        files, lines: File metadata and raw text lines; see ``sources.exports``.
        output_dir: Where to write the report, summary, breakdown, outcomes and violations. Each
            output is fully overwritten, so an interrupted run is safe to retry.
        score_risk: Whether to fit a risk model to each audit's ledger.
    """
    headers = checkpoint(parse_file_headers(get_latest_files(files), lines))
    records = checkpoint(parse_records(headers, lines).drop("line_text"))
    violations = find_file_violations(headers, records, as_of)
    validation_summary = checkpoint(
        summarize_input_validation(headers, violations, config.enforce_id_format)
    )

    transactions = records.where(F.col("side").isin(LEDGER, BANK)).select(
        *AUDIT_KEY, "side", F.col("line_no").alias("row_id"), *TRANSACTION_COLUMNS
    )
    books = checkpoint(
        lookup(
            transactions,
            validation_summary.where("verdict = 'accepted'"),
            AUDIT_KEY,
            "semi",
        )
    )
    run_checks = all_checks if score_risk else rule_checks
    findings = union_findings(*run_checks(books, config, AUDIT_KEY), by=AUDIT_KEY)
    report = dedup_findings(findings, "run_seq", AUDIT_KEY).select(
        *AUDIT_KEY, *FINDING_COLUMNS
    )

    audits = FileAudits(violations, validation_summary, checkpoint(report))
    if output_dir:
        audits.write(output_dir)
    return audits
