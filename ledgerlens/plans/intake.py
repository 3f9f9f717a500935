"""Ingestion jobs that load books and export files into persistent tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from ledgerlens.operators.skew import lookup
from ledgerlens.operators.validation import check_and_stack_books, validate_inputs
from ledgerlens.schema import (
    EXPORT_FILES_SCHEMA,
    FINDINGS_SCHEMA,
    TRANSACTION_COLUMNS,
    build_schema,
)
from ledgerlens.sources.exports import (
    RECORD_COLUMNS,
    get_latest_files,
    parse_file_headers,
    parse_records,
)
from ledgerlens.sources.loads import LOAD_NO, LoadTable
from ledgerlens.storage import checkpoint, write_output

APPLIED_FILES_SCHEMA = StructType(
    [
        EXPORT_FILES_SCHEMA[name]
        for name in ("audit_id", "side", "file_id", "received_ts")
    ]
)

CURRENT_RECORDS_SCHEMA = build_schema(
    audit_id=LongType(),
    side=StringType(),
    line_no=LongType(),
    file_id=LongType(),
    **{name: FINDINGS_SCHEMA[name].dataType for name in TRANSACTION_COLUMNS},
    malformed=BooleanType(),
)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    write_output(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_and_store_books(
    ledger: DataFrame, bank: DataFrame, as_of: datetime, folder: str
) -> DataFrame:
    """Overwrite the ``valid`` and ``quarantine`` tables under ``folder``; return the quarantine."""
    valid_df, quarantine_df = validate_inputs(
        check_and_stack_books(ledger, bank), as_of
    )
    write_output(valid_df, f"{folder}/valid")
    return _write_and_reload(quarantine_df, f"{folder}/quarantine")


def load_exports(files: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``records`` table under ``folder`` with all files' records, and return it.

    Malformed records are also written to the ``quarantine`` table with their raw text.
    """
    records = checkpoint(parse_records(parse_file_headers(files, lines), lines))
    quarantine_columns = ["file_id", "line_no", "audit_id", "side", "line_text"]
    write_output(
        records.where("malformed").select(*quarantine_columns), f"{folder}/quarantine"
    )
    return _write_and_reload(records.select(*RECORD_COLUMNS), f"{folder}/records")


class CurrentRecordsTable:
    """A persistent table of the records from the latest file for each audit and side."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = LoadTable(spark, f"{folder}/applied_files", APPLIED_FILES_SCHEMA)
        self._records = LoadTable(spark, f"{folder}/records", CURRENT_RECORDS_SCHEMA)

    def apply(self, files: DataFrame, lines: DataFrame) -> None:
        """Replace all records of each audit and side for which ``files`` has a newer file.

        The file manifest is written after the records and commits the load, so the previous
        records remain current if the load is interrupted.
        """
        load_no = self._files.next_load()
        applied_files = self._files.read().drop(LOAD_NO)
        latest_files = get_latest_files(
            applied_files.union(files.select(*applied_files.columns))
        )
        new_files = checkpoint(latest_files.join(applied_files, "file_id", "anti"))
        self._records.write(
            load_no, parse_records(parse_file_headers(new_files, lines), lines)
        )
        self._files.write(load_no, new_files)

    def read(self) -> DataFrame:
        version_keys = ["file_id", LOAD_NO]
        current_versions = self._files.latest(["audit_id", "side"]).select(
            *version_keys
        )
        records = lookup(
            self._records.read(),
            current_versions,
            version_keys,
            "semi",
            spread=["line_no"],
        )
        return records.select(*CURRENT_RECORDS_SCHEMA.names)
