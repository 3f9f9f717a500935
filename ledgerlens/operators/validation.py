"""Validation rules that ledger and bank rows must pass before they are audited.

A rule is a column expression that evaluates to the rule's name on violating rows and to null
otherwise, so any number of rules can be checked in one pass without a shuffle.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.books import BANK, LEDGER, is_ledger, stack_books
from ledgerlens.functions.times import local_time
from ledgerlens.schema import TRANSACTIONS_SCHEMA, SchemaError

# A well-formed transaction ID. ``$`` would accept a trailing newline.
TXN_ID_PATTERN = r"\ATX[0-9]{10}\z"

Rules = Mapping[str, Column]


def require_schema(
    df: DataFrame, name: str, expected: StructType = TRANSACTIONS_SCHEMA
) -> DataFrame:
    """Return ``df`` if it has every expected column and type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in expected
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return df


def check_and_stack_books(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """Validate the schema of both inputs, then union them with ``stack_books``.

    An existing ``side`` column, such as debit or credit, is renamed to ``own_side``.
    """
    validated = require_schema(ledger, LEDGER), require_schema(bank, BANK)
    return stack_books(
        *(book.withColumnRenamed("side", "own_side") for book in validated)
    )


def check_schema(df: DataFrame) -> Rules:
    """Require a non-null timestamp, amount and description.

    If ``df`` retains the raw input, unparseable values and records get their own rule names.
    """
    malformed = (
        F.isnotnull("raw_record") if "raw_record" in df.columns else F.lit(False)
    )

    def build_rule(column: str) -> Column:
        raw_column = f"raw_{column}" if f"raw_{column}" in df.columns else column
        return (
            F.when(malformed, "malformed_record")
            .when(F.isnull(raw_column), "missing_value")
            .when(F.isnull(column), "bad_type")
        )

    return {
        column: build_rule(column) for column in ("txn_ts", "amount", "description")
    }


def check_future_dates(as_of: datetime) -> Rules:
    """Reject transactions dated after the audit time."""
    return {"txn_ts": F.when(F.col("txn_ts") > local_time(as_of), "future_date")}


def check_positive_amounts() -> Rules:
    """Require positive ledger amounts. Bank rows are exempt, since charges are negative."""
    return {"amount": F.when(is_ledger() & (F.col("amount") <= 0), "not_positive")}


def check_txn_id_format(pattern: str = TXN_ID_PATTERN) -> Rules:
    """Require transaction IDs to match ``pattern``. Null IDs are allowed."""
    return {"txn_id": F.when(~F.col("txn_id").rlike(pattern), "id_format")}


def input_rules(
    df: DataFrame, as_of: datetime, enforce_id_format: bool = True
) -> Rules:
    """Combine all validation rules. Each column reports only its first violation."""
    checks = [check_schema(df), check_future_dates(as_of), check_positive_amounts()]
    if enforce_id_format:
        checks.append(check_txn_id_format())
    columns = dict.fromkeys(column for check in checks for column in check)
    return {
        column: F.coalesce(*(check[column] for check in checks if column in check))
        for column in columns
    }


def violates_any_rule(rules: Rules) -> Column:
    return F.coalesce(*rules.values()).isNotNull()


def reasons(rules: Rules) -> Column:
    """Build an array with the ``column_name`` and ``rule`` of each violation in the row."""
    violations = [
        F.when(
            rule.isNotNull(),
            F.struct(F.lit(column).alias("column_name"), rule.alias("rule")),
        )
        for column, rule in rules.items()
    ]
    return F.array_compact(F.array(*violations))


def split_valid(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding ``reasons`` to the invalid ones."""
    is_invalid = violates_any_rule(rules)
    return df.where(~is_invalid), df.where(is_invalid).withColumn(
        "reasons", reasons(rules)
    )


def list_violations(quarantined: DataFrame) -> DataFrame:
    """Explode ``reasons`` into one row per violation, with ``column_name`` and ``rule``."""
    return quarantined.select("*", F.inline("reasons")).drop("reasons")


def validate_inputs(
    books: DataFrame, as_of: datetime, enforce_id_format: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split both books by ``input_rules`` into valid and quarantined rows."""
    return split_valid(books, input_rules(books, as_of, enforce_id_format))
