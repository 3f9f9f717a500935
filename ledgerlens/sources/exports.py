"""Parse and validate CSV files stored as table rows, each with its own header and value formats.

``files`` lists the received files and ``lines`` holds their text, one row per record. Headers are
parsed first and joined to the records, so that even the largest file is parsed in parallel.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, when_side
from ledgerlens.functions import fields
from ledgerlens.operators.skew import lookup
from ledgerlens.operators.validation import input_rules
from ledgerlens.schema import TRANSACTION_COLUMNS, TRANSACTION_HEADERS
from ledgerlens.storage import checkpoint

HEADER_LINE = 1
RECORD_COLUMNS = (
    "file_id",
    "line_no",
    "audit_id",
    "side",
    *TRANSACTION_COLUMNS,
    "malformed",
)


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each audit and side, breaking ties by highest ``file_id``."""
    latest_file_id = F.max_by("file_id", F.struct("received_ts", "file_id"))
    return files.groupBy("audit_id", "side").agg(
        latest_file_id.alias("file_id"), F.max("received_ts").alias("received_ts")
    )


def parse_file_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each file's ``header`` into an array of names, empty if missing or unparseable."""
    raw_fields = fields.split_record(fields.strip_byte_order_mark("line_text"))
    header = F.coalesce(
        F.transform(raw_fields, fields.unquote), F.array().cast("array<string>")
    )
    header_lines = (
        lines.where(F.col("line_no") == HEADER_LINE).drop("line_no").distinct()
    )
    return files.join(header_lines, "file_id", "left").select(
        "file_id", "audit_id", "side", header.alias("header")
    )


def _missing_headers() -> Column:
    return F.array_except(F.lit(list(TRANSACTION_HEADERS.values())), "header")


def parse_records(file_headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the files in ``file_headers`` into typed rows, deduplicating lines stored twice.

    A record with invalid quoting or more fields than its header is flagged ``malformed`` and has
    null values. ``line_text``, ``raw_txn_ts`` and ``raw_amount`` preserve the source text.
    """
    column_positions = file_headers.select(
        "file_id",
        "audit_id",
        "side",
        F.size("header").alias("width"),
        (F.size(_missing_headers()) == 0).alias("complete_header"),
        *(
            (F.array_position("header", header) - 1).cast("int").alias(f"{column}_at")
            for column, header in TRANSACTION_HEADERS.items()
        ),
    )
    data_lines = lines.where(
        (F.col("line_no") > HEADER_LINE) & (F.col("line_text") != "")
    )

    def extract_field(column: str) -> Column:
        return F.expr(f"if(malformed, NULL, get(fields, {column}_at))")

    return (
        lookup(data_lines, column_positions, ["file_id"], spread=["line_no"])
        .distinct()
        .withColumn("fields", fields.split_record(F.col("line_text")))
        .withColumn("malformed", F.expr("fields IS NULL OR array_size(fields) > width"))
        .withColumns({column: extract_field(column) for column in TRANSACTION_COLUMNS})
        .withColumns(
            {column: fields.unquote(F.col(column)) for column in TRANSACTION_COLUMNS}
        )
        .withColumns(
            {column: fields.null_if_marker(column) for column in TRANSACTION_COLUMNS}
        )
        .withColumnsRenamed({"txn_ts": "raw_txn_ts", "amount": "raw_amount"})
        .withColumn("txn_ts", fields.parse_time(F.col("raw_txn_ts")))
        .withColumn("amount", fields.parse_amount(F.col("raw_amount")))
        .select(
            *RECORD_COLUMNS, "complete_header", "line_text", "raw_txn_ts", "raw_amount"
        )
    )


def find_file_violations(
    file_headers: DataFrame, records: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per violation, with ``file_id``, ``line_no``, ``column_name``, ``rule`` and
    ``raw_value``.

    Files with incomplete headers and malformed records are reported without further checks.
    """
    missing_columns = file_headers.select(
        "file_id",
        F.lit(HEADER_LINE).cast("long").alias("line_no"),
        F.explode(_missing_headers()).alias("column_name"),
        F.lit("missing_column").alias("rule"),
        F.lit(None).cast("string").alias("raw_value"),
    )

    def build_violation(header: str, rule: Column, raw_value: Column) -> Column:
        return F.struct(
            F.lit(header).alias("column_name"),
            rule.alias("rule"),
            raw_value.alias("raw_value"),
        )

    raw_columns = {"txn_ts": "raw_txn_ts", "amount": "raw_amount"}
    column_checks = [
        build_violation(
            TRANSACTION_HEADERS[column], rule, F.col(raw_columns.get(column, column))
        )
        for column, rule in input_rules(records, as_of).items()
    ]
    malformed_violation = build_violation(
        "*", F.lit("malformed_record"), F.lit(None).cast("string")
    )
    check_results = F.when(F.col("malformed"), F.array(malformed_violation)).otherwise(
        F.array(*column_checks)
    )
    record_violations = (
        records.where("complete_header")
        .select("file_id", "line_no", F.inline(check_results))
        .where(F.col("rule").isNotNull())
    )
    return missing_columns.union(record_violations)


def summarize_input_validation(
    latest_files: DataFrame, violations: DataFrame, enforce_id_format: bool = False
) -> DataFrame:
    """Return each audit's files (from ``get_latest_files``), error counts and ``verdict``.

    Any error rejects a file. A malformed ID is only a warning unless ``enforce_id_format`` is set.
    """
    is_warning = F.lit(False) if enforce_id_format else F.col("rule") == "id_format"
    counts = violations.groupBy("file_id").agg(
        F.count_if(~is_warning).alias("errors"),
        F.count_if(is_warning).alias("warnings"),
    )
    verdict = (
        F.when(F.col("ledger_file_id").isNull(), "ledger_missing")
        .when(F.col("ledger_errors") > 0, "ledger_rejected")
        .when(F.col("bank_file_id").isNull(), "bank_missing")
        .when(F.col("bank_errors") > 0, "bank_rejected")
        .otherwise("accepted")
    )
    return (
        latest_files.join(counts, "file_id", "left")
        .groupBy("audit_id")
        .agg(
            *(
                F.max(when_side(side, "file_id")).alias(f"{side}_file_id")
                for side in (LEDGER, BANK)
            ),
            *(
                F.sum(when_side(side, "errors")).alias(f"{side}_errors")
                for side in (LEDGER, BANK)
            ),
            F.sum(F.when(F.col("side").isin(LEDGER, BANK), F.col("warnings"))).alias(
                "id_warnings"
            ),
        )
        .fillna(0, ["ledger_errors", "bank_errors", "id_warnings"])
        .withColumn("verdict", verdict)
    )


def diff_latest_file_versions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the transactions whose record count differs between a file's two latest versions.

    Parsed values are compared rather than raw text, so changes to column order or formatting are
    ignored. An edited record appears as one ``removed`` row and one ``added`` row.
    """
    version_window = Window.partitionBy("audit_id", "side")
    version_rank = F.row_number().over(
        version_window.orderBy(F.desc("received_ts"), F.desc("file_id"))
    )
    version_columns = {
        name: F.max(F.when(F.col("age") == rank, F.col("file_id"))).over(version_window)
        for name, rank in (("old_file_id", 2), ("new_file_id", 1))
    }
    latest_versions = checkpoint(
        files.withColumn("age", version_rank)
        .where("age <= 2")
        .withColumns(version_columns)
        .where("old_file_id IS NOT NULL")
    )
    parsed = parse_records(parse_file_headers(latest_versions, lines), lines)
    records = checkpoint(parsed.select(*RECORD_COLUMNS))
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    change_kind = (
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .otherwise("recounted")
    )
    return (
        lookup(
            records,
            latest_versions.select("file_id", *version_columns),
            ["file_id"],
            spread=["line_no"],
        )
        .where("NOT malformed")
        .groupBy("audit_id", "side", *TRANSACTION_COLUMNS, *version_columns)
        .agg(
            F.count_if(F.col("file_id") == F.col("old_file_id")).alias("rows_before"),
            F.count_if(F.col("file_id") == F.col("new_file_id")).alias("rows_after"),
        )
        .where(rows_before != rows_after)
        .withColumn("change_kind", change_kind)
    )
