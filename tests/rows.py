"""Helpers for building small test tables. All names, IDs and amounts in the tests are synthetic."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.books import stack_books
from ledgerlens.schema import ENTRIES
from ledgerlens.sources.tables import TABLES, table_path

START = datetime(2024, 3, 1)


def timestamp_at(hours: float = 0, micros: int = 0) -> datetime:
    return START + timedelta(hours=hours, microseconds=micros)


def make_txn_id(number: int) -> str:
    return f"TX{number:010d}"


def entry(
    row_id: int,
    txn_id: str | None = None,
    amount: str | int | None = 100,
    description: str | None = "Sale",
    txn_ts: datetime | None = START,
    account_id: int = 1,
    received_ts: datetime = START,
) -> dict:
    return {
        "row_id": row_id,
        "txn_ts": txn_ts,
        "amount": None if amount is None else Decimal(amount),
        "description": description,
        "txn_id": txn_id,
        "account_id": account_id,
        "received_ts": received_ts,
    }


def to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = ENTRIES
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_books(
    spark: SparkSession, ledger: Sequence[dict], bank: Sequence[dict]
) -> DataFrame:
    return stack_books(frame(spark, ledger), frame(spark, bank))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
