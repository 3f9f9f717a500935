"""Command-line interface: ``python -m ledgerlens <command>``."""

import argparse
import logging
import sys
import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.books import BANK, LEDGER
from ledgerlens.config import LENIENT, THOROUGH
from ledgerlens.operators.findings import findings_summary
from ledgerlens.operators.risk import fit_risk_model, extract_risk_features
from ledgerlens.plans.audit import InvalidInputError, run_audit
from ledgerlens.plans.file_audits import audit_files
from ledgerlens.queries import CATALOG
from ledgerlens.schema import SchemaError
from ledgerlens.session import build_session
from ledgerlens.sources.csv_files import read_findings_csv, scan_transactions_csv
from ledgerlens.sources.tables import read_exports, read_table
from ledgerlens.streaming.alerts import (
    DuplicateAlerts,
    FuzzyMatcher,
    OverdueAlerts,
    RiskAlerts,
)
from ledgerlens.streaming.feeds import read_feed
from ledgerlens.streaming.intake import EntryIntake, ExportAuditor
from ledgerlens.streaming.job import StreamJob
from ledgerlens.streaming.monitors import (
    BenfordMonitor,
    FindingsMonitor,
    IdStatusMonitor,
)

logger = logging.getLogger(__name__)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "intake": EntryIntake,
    "id-status": IdStatusMonitor,
    "overdue": OverdueAlerts,
    "fuzzy-matches": FuzzyMatcher,
    "duplicates": DuplicateAlerts,
    "benford": BenfordMonitor,
    "risk": RiskAlerts,
    "findings": FindingsMonitor,
    "exports": ExportAuditor,
}


def _read_book(
    spark: SparkSession, side: str, options: argparse.Namespace
) -> DataFrame:
    source = getattr(options, side)
    if options.format == "table":
        return spark.table(source)
    if options.format == "parquet":
        return spark.read.parquet(source)
    time_format = getattr(options, f"{side}_time_format") or options.time_format
    return scan_transactions_csv(
        spark,
        source,
        time_format=time_format,
        multiline=options.multiline,
        keep_raw=True,
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    preset = LENIENT if options.lenient else THOROUGH
    match_settings = replace(preset.matching, within=tuple(options.within))
    audit = run_audit(
        lambda: _read_book(spark, LEDGER, options),
        lambda: _read_book(spark, BANK, options),
        options.as_of,
        options.output,
        replace(preset, matching=match_settings),
        options.strict,
        read_findings_csv(spark, options.previous) if options.previous else None,
    )
    findings_summary(audit.report).orderBy("finding_type", "severity").show(
        50, truncate=False
    )


def _audit_files(spark: SparkSession, options: argparse.Namespace) -> None:
    as_of = options.as_of or datetime.now()
    audits = audit_files(*read_exports(spark, options.data), as_of, options.output)
    audits.outcomes().groupBy("outcome", "verdict").count().orderBy(
        "outcome", "verdict"
    ).show()


def _fit_risk(spark: SparkSession, options: argparse.Namespace) -> None:
    ledger = _read_book(spark, LEDGER, options)
    fit_risk_model(extract_risk_features(ledger)).save(spark, options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = CATALOG[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class = STREAM_JOBS[options.job]
    if job_class is ExportAuditor:
        job = job_class(
            spark,
            options.folder,
            lambda: read_table(spark, options.feed, "export_lines"),
        )
    else:
        job = job_class(spark, options.folder)
    feed = read_feed(spark, options.feed, job.feeds, job.batch_bytes)
    job.start(feed, options.interval).awaitTermination()
    job.read().show(truncate=40)


def _add_input_options(parser: argparse.ArgumentParser, *sides: str) -> None:
    for side in sides:
        parser.add_argument(f"--{side}", required=True, help="file, folder or table")
        parser.add_argument(
            f"--{side}-time-format", help=f"--time-format for the {side} alone"
        )
    parser.add_argument("--format", choices=["csv", "parquet", "table"], default="csv")
    parser.add_argument(
        "--time-format", help="Spark datetime pattern; default: inferred"
    )
    parser.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no CSV field holds a line break, so large files may be split between tasks",
    )


def _add_audit_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the reports")
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="audit time; default: now"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerlens", description="Reconcile and audit books."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    audit = subparsers.add_parser(
        "audit", help="audit one ledger against its bank statement"
    )
    _add_input_options(audit, LEDGER, BANK)
    _add_audit_options(audit)
    audit.add_argument("--strict", action="store_true", help="stop at any invalid row")
    audit.add_argument(
        "--lenient", action="store_true", help="accept any ID, match by ID alone"
    )
    audit.add_argument(
        "--previous", help="output folder of an earlier audit, to keep its findings"
    )
    audit.add_argument(
        "--within",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="compare descriptions only between rows that agree in these columns",
    )
    audit.set_defaults(run=_audit)

    files = subparsers.add_parser(
        "audit-files", help="audit every delivered pair of CSV files"
    )
    files.add_argument(
        "--data", required=True, help="folder with export_files and export_lines"
    )
    _add_audit_options(files)
    files.set_defaults(run=_audit_files)

    fit = subparsers.add_parser(
        "fit-risk", help="fit and save the model for the risk stream"
    )
    _add_input_options(fit, LEDGER)
    fit.add_argument("--output", required=True, help="the risk stream's folder")
    fit.set_defaults(run=_fit_risk)

    query = subparsers.add_parser("query", help="run a named query")
    query.add_argument(
        "name", choices=CATALOG, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="folder with the bookkeeping tables"
    )
    query.add_argument(
        "--output", help="new Parquet folder; default: show the first rows"
    )
    query.set_defaults(run=_query)

    stream = subparsers.add_parser("stream", help="run a continuous job")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--feed", required=True, help="folder with one subfolder per table"
    )
    stream.add_argument(
        "--folder", required=True, help="where the job keeps tables and progress"
    )
    stream.add_argument(
        "--interval", help='such as "5 minutes"; default: catch up, then stop'
    )
    stream.set_defaults(run=_stream)

    subparsers.add_parser("list", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in CATALOG.items():
            print(f"{name:30}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (SchemaError, InvalidInputError, OSError, AnalysisException) as error:
        print(f"ledgerlens: {error}", file=sys.stderr)
        return 1
    logger.info(
        "Finished %s in %.1f seconds", options.command, time.monotonic() - start_time
    )
    return 0
