"""Synthetic documents and embeddings for the tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path

SYLLABLES = "an be cho di el fa gu hé in jo ka lu mö ne or pi ra su te vi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "word",
    "ÄB äb\x00 😀 e\u0301\u00a0x",
    "x" * 200_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key size score label node group block place luck count spans unit a.b".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=num_words)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + sep for sep in separators
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add the conflicting columns."""
    padded = [(*row, None)[:3] for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in padded], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    schema = f"vec_id long, embedding array<{element_type}>"
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in "documents", "embeddings":
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()
