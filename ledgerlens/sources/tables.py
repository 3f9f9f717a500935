"""Readers for the accounting tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schema
from ledgerlens.books import stack_books

TABLES = {
    "ledger_entries": schema.ENTRIES,
    "bank_entries": schema.ENTRIES,
    "export_files": schema.EXPORT_FILES_SCHEMA,
    "export_lines": schema.EXPORT_LINES_SCHEMA,
    "prior_findings": schema.FINDINGS_LOG_SCHEMA,
    "payables_ledger": schema.ENTRIES,
    "payables_bank": schema.ENTRIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_entries")


def read_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_entries")


def read_stacked_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and bank statement into one DataFrame; see ``ledgerlens.books``."""
    return stack_books(read_ledger(spark, data_dir), read_bank(spark, data_dir))


def read_payables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both accounts payable books, where one payment can cover many invoices."""
    table_names = "payables_ledger", "payables_bank"
    return stack_books(*(read_table(spark, data_dir, name) for name in table_names))


def read_raw_books(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ledger and bank statement with their on-disk schemas, for validation."""
    ledger_path, bank_path = (
        table_path(data_dir, name) for name in ("ledger_entries", "bank_entries")
    )
    return spark.read.parquet(ledger_path), spark.read.parquet(bank_path)


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the file metadata and lines of the CSV exports submitted by branches."""
    return read_table(spark, data_dir, "export_files"), read_table(
        spark, data_dir, "export_lines"
    )


def read_findings_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_findings")
