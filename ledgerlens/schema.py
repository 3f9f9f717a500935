"""Column names, data types and table schemas shared across the library."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money is decimal so that totals do not depend on the order in which partitions are summed.
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(28, 4)

TRANSACTION_COLUMNS = ("txn_id", "txn_ts", "amount", "description")
FINDING_KEY = ("finding_type", *TRANSACTION_COLUMNS)
FINDING_COLUMNS = (*FINDING_KEY, "severity", "notes")

# Maps column names to their headers in ledger and bank CSV files.
TRANSACTION_HEADERS = {
    "txn_ts": "Date",
    "amount": "Amount",
    "description": "Description",
    "txn_id": "Transaction_ID",
}

# Maps column names to their headers in the CSV report, in output order.
REPORT_HEADERS = {
    "finding_type": "Type",
    "txn_id": "Transaction_ID",
    "txn_ts": "Date",
    "amount": "Amount",
    "description": "Description",
    "severity": "Severity",
    "notes": "Notes",
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS_SCHEMA = build_schema(
    row_id=LongType(),
    txn_ts=TimestampNTZType(),
    amount=MONEY,
    description=StringType(),
    txn_id=StringType(),
)

ENTRIES = StructType(
    [
        *TRANSACTIONS_SCHEMA,
        *build_schema(account_id=LongType(), received_ts=TimestampNTZType()),
    ]
)

FINDINGS_SCHEMA = build_schema(
    finding_type=StringType(),
    txn_id=StringType(),
    txn_ts=TimestampNTZType(),
    amount=MONEY,
    description=StringType(),
    severity=StringType(),
    notes=StringType(),
)

FINDINGS_LOG_SCHEMA = StructType(
    [*build_schema(finding_id=LongType(), run_no=IntegerType()), *FINDINGS_SCHEMA]
)

EXPORT_FILES_SCHEMA = build_schema(
    file_id=LongType(),
    audit_id=LongType(),
    side=StringType(),
    file_name=StringType(),
    received_ts=TimestampNTZType(),
)

EXPORT_LINES_SCHEMA = build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""
