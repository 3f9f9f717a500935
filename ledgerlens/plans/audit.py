"""Audit one ledger against its bank statement, from input validation to report output."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.books import is_bank, is_ledger
from ledgerlens.config import THOROUGH, AuditConfig
from ledgerlens.functions.times import utc_now
from ledgerlens.operators import findings as kinds
from ledgerlens.operators.benford import benford_findings
from ledgerlens.operators.duplicates import duplicate_findings
from ledgerlens.operators.findings import (
    dedup_findings,
    findings_rollup,
    findings_summary,
    is_kind,
    union_findings,
)
from ledgerlens.operators.id_matching import matched_count
from ledgerlens.operators.reconcile import reconcile_accounts, zero_bank_amounts
from ledgerlens.operators.risk import high_risk_transactions
from ledgerlens.operators.validation import (
    Rules,
    violates_any_rule,
    check_and_stack_books,
    input_rules,
    list_violations,
    reasons,
)
from ledgerlens.plans.run_log import RunLog
from ledgerlens.schema import FINDING_COLUMNS
from ledgerlens.session import run_concurrently
from ledgerlens.sources.csv_files import write_csv, write_findings_csv, write_summary
from ledgerlens.storage import checkpoint, scratch_folder, write_output

logger = logging.getLogger(__name__)

# The finding kinds counted by each audit metric.
CHECK_COUNTS = {
    "reconciliation_count": (
        kinds.LEDGER_ONLY,
        kinds.BANK_ONLY,
        kinds.LEDGER_UNMATCHED,
    ),
    "duplicate_count": (kinds.LEDGER_DUPLICATE, kinds.BANK_DUPLICATE),
    "zero_amount_count": (kinds.ZERO_AMOUNT,),
    "benford_count": (kinds.BENFORD_ANOMALY,),
    "high_risk_count": (kinds.HIGH_RISK,),
}

# A DataFrame or a loader function. A loader is called during the run, so the run log covers it.
BookSource = DataFrame | Callable[[], DataFrame]


class InvalidInputError(ValueError):
    """Raised when a strict audit finds rows that fail input validation."""


def rule_checks(
    books: DataFrame, config: AuditConfig, by: Sequence[str] = ()
) -> list[DataFrame]:
    """Return the findings of the four rule-based checks, evaluated separately per ``by`` group."""
    return [
        reconcile_accounts(books, config.matching, by),
        duplicate_findings(books, by),
        zero_bank_amounts(books.where(is_bank()), by),
        benford_findings(books.where(is_ledger()), config.benford, by),
    ]


def all_checks(
    books: DataFrame, config: AuditConfig, by: Sequence[str] = ()
) -> list[DataFrame]:
    """Run ``rule_checks`` and the risk model concurrently and return their findings."""
    rule_findings, risk_findings = run_concurrently(
        books.sparkSession,
        lambda: rule_checks(books, config, by),
        lambda: high_risk_transactions(books.where(is_ledger()), config.risk, by),
    )
    return [*rule_findings, risk_findings]


@dataclass(frozen=True)
class Audit:
    """The result of ``run_audit``.

    Attributes:
        figures: Audit metrics: input and invalid rows, matched pairs, findings per check and
            report size.
        quarantine: The rows that failed validation, with their ``reasons``.
        report: The deduplicated findings.
    """

    figures: dict[str, int]
    quarantine: DataFrame
    report: DataFrame

    def metrics(self) -> DataFrame:
        """Return the metrics in ``figures`` as a single-row DataFrame."""
        single_row_df = self.report.sparkSession.range(0, 1, numPartitions=1)
        return single_row_df.selectExpr(
            *(f"{value}L AS {name}" for name, value in self.figures.items())
        )

    def write(self, folder: str) -> None:
        """Overwrite the audit's outputs under ``folder``."""
        run_concurrently(
            self.report.sparkSession,
            lambda: write_output(self.quarantine, f"{folder}/quarantine"),
            lambda: write_findings_csv(self.report, folder),
            lambda: write_summary(findings_summary(self.report), folder),
            lambda: write_csv(findings_rollup(self.report), f"{folder}/breakdown"),
            lambda: write_csv(self.metrics(), f"{folder}/metrics"),
        )
        logger.info("Wrote the audit's outputs to %s", folder)


def _build_invalid_input_error(quarantine: DataFrame) -> InvalidInputError:
    violation_counts = (
        list_violations(quarantine)
        .groupBy("side", "column_name", "rule")
        .count()
        .collect()
    )
    details = sorted(
        f"{side} {column} {rule}: {count}"
        for side, column, rule, count in violation_counts
    )
    return InvalidInputError(f"the input breaks the rules ({'; '.join(details)})")


def _validate_and_store(
    books: DataFrame, rules: Rules, path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write the books with an ``_invalid`` flag and count rows. This is the only source scan."""
    is_invalid = F.col("_invalid")
    observation = Observation()
    flagged = books.withColumn("_invalid", violates_any_rule(rules))
    flagged.observe(
        observation,
        F.count_if(is_ledger()).alias("ledger_rows"),
        F.count_if(is_bank()).alias("bank_rows"),
        F.count_if(is_ledger() & is_invalid).alias("ledger_invalid"),
        F.count_if(is_bank() & is_invalid).alias("bank_invalid"),
    ).write.parquet(path)
    return books.sparkSession.read.schema(flagged.schema).parquet(path), observation.get


def _build_report(
    valid_df: DataFrame, config: AuditConfig, previous: DataFrame | None
) -> tuple[DataFrame, dict[str, int]]:
    """Return the checkpointed report, with finding counts per check and report row counts."""
    findings = checkpoint(
        union_findings(*all_checks(valid_df, config), previous=previous)
    )
    check_counts_df = findings.where("run_seq > 0").agg(
        *(
            F.count_if(is_kind(*finding_kinds)).alias(name)
            for name, finding_kinds in CHECK_COUNTS.items()
        )
    )
    observation = Observation()
    deduplicated = dedup_findings(findings, "run_seq").observe(
        observation,
        F.count_if(~is_kind(kinds.HIGH_RISK)).alias("reported_by_rules"),
        F.count("*").alias("reported_total"),
    )
    report, check_counts = run_concurrently(
        valid_df.sparkSession,
        lambda: checkpoint(deduplicated.select(*FINDING_COLUMNS)),
        check_counts_df.first,
    )
    return report, {**check_counts.asDict(), **observation.get}


def _execute_audit(
    books: DataFrame,
    as_of: datetime,
    config: AuditConfig,
    strict: bool,
    previous: DataFrame | None,
    run_record: dict[str, object],
) -> Audit:
    rules = input_rules(books, as_of, config.enforce_id_format)
    with scratch_folder(books.sparkSession, "validated") as path:
        staged_df, row_counts = _validate_and_store(books, rules, path)
        run_record["rows_read"] = row_counts["ledger_rows"] + row_counts["bank_rows"]
        run_record["invalid_rows"] = (
            row_counts["ledger_invalid"] + row_counts["bank_invalid"]
        )
        valid_df = staged_df.where("NOT _invalid").drop("_invalid")
        invalid_df = (
            staged_df.where("_invalid")
            .drop("_invalid")
            .withColumn("reasons", reasons(rules))
        )
        if strict and run_record["invalid_rows"]:
            raise _build_invalid_input_error(invalid_df)
        (report, finding_counts), quarantine, match_counts = run_concurrently(
            books.sparkSession,
            lambda: _build_report(valid_df, config, previous),
            lambda: checkpoint(invalid_df),
            matched_count(valid_df).first,
        )
    pair_count_column = (
        "matched_pairs_with_nulls"
        if config.matching.null_ids_match
        else "matched_pairs"
    )
    return Audit(
        {
            **row_counts,
            "matched_pairs": match_counts[pair_count_column],
            **finding_counts,
        },
        quarantine,
        report,
    )


def run_audit(
    ledger: BookSource,
    bank: BookSource,
    as_of: datetime | None = None,
    output_dir: str | None = None,
    config: AuditConfig = THOROUGH,
    strict: bool = False,
    previous: DataFrame | None = None,
) -> Audit:
    """Validate both books, run the five checks on the valid rows and return the results.

    Each book is read once. The checks run on a validated copy staged in shared storage, each
    reading only the columns it needs. The copy is deleted when they finish.

    Args:
        ledger, bank: Tables, CSV files read with ``scan_transactions_csv``, or functions that
            return either.
        as_of: The audit time; rows dated later are invalid. Defaults to now.
        output_dir: Where to write the report, summary, breakdown, metrics and quarantine. Each
            output replaces the previous version only once fully written, so an interrupted run is
            safe to retry. Every run, even a failed one, is appended to the ``RunLog`` there.
        strict: Fail on any invalid row instead of quarantining it, before any report is written.
        previous: Findings from earlier runs to include in the report.

    Raises:
        SchemaError: A required column is missing or has the wrong type.
        InvalidInputError: ``strict`` is set and a row fails validation.
    """
    spark = SparkSession.active() if callable(ledger) else ledger.sparkSession
    with (
        RunLog(spark, output_dir).recording() if output_dir else nullcontext({})
    ) as run_record:
        run_record["audit_ts"] = as_of = (as_of or datetime.now()).replace(tzinfo=None)
        books = check_and_stack_books(
            *(book() if callable(book) else book for book in (ledger, bank))
        )
        audit = _execute_audit(books, as_of, config, strict, previous, run_record)
        if output_dir:
            audit.write(output_dir)
        run_record.update(audit.figures, generated_ts=utc_now())
    return audit
