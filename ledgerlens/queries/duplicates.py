"""Queries that detect duplicate transactions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import duplicates
from ledgerlens.queries import sql_parts as sql
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.sources.tables import read_stacked_books, read_ledger


def duplicate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a finding for each transaction duplicated within one book."""
    return duplicates.duplicate_findings(read_stacked_books(spark, data_dir))


DUPLICATE_FINDINGS_SQL = f"""
WITH {sql.BOOKS}, {sql.DUPLICATES} SELECT {sql.FINDING_FIELDS}, copies FROM duplicates"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows in each duplicate group, including the original."""
    books = read_stacked_books(spark, data_dir).select(
        "side", "row_id", *TRANSACTION_COLUMNS, "account_id"
    )
    return duplicates.duplicate_rows(books)


DUPLICATE_ROWS_SQL = f"""
WITH {sql.BOOKS}, {sql.RANKED_DUPLICATES}
SELECT side, row_id, {sql.TRANSACTION_FIELDS}, account_id, first_row_id, copy_no, copies FROM copies"""


def duplicates_cleared_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ledger duplicates against the bank to separate double payments from double postings."""
    return duplicates.duplicates_cleared_by_bank(read_stacked_books(spark, data_dir))


DUPLICATES_CLEARED_BY_BANK_SQL = f"""
WITH copy_groups AS (
    SELECT min(row_id) AS first_row_id, amount, count(*) AS copies, list(txn_id) AS ids
    FROM ledger_entries GROUP BY txn_ts, amount, description HAVING copies > 1)
SELECT first_row_id, g.amount, copies, count(b.row_id) AS bank_rows,
       CASE bank_rows WHEN 0 THEN 'not_cleared' WHEN 1 THEN 'cleared_once'
            ELSE 'cleared_repeatedly' END AS verdict,
       {sql.money_total_sql("g.amount * greatest(least(copies, bank_rows) - 1, 0)")} AS excess_paid
FROM copy_groups g LEFT JOIN bank_entries b ON b.amount = g.amount AND list_contains(ids, b.txn_id)
GROUP BY first_row_id, g.amount, copies"""

_NEAR_COPIES = sql.similar_pairs_sql(
    "(SELECT *, account_id AS scope_id FROM ledger_entries, unnest(['ledger', 'bank']) t(side))",
    "l.amount = b.amount AND l.row_id < b.row_id"
    " AND l.txn_ts BETWEEN b.txn_ts - INTERVAL 48 HOUR AND b.txn_ts + INTERVAL 48 HOUR",
)


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger pairs, allowing small differences in timestamp or description."""
    return duplicates.near_duplicate_pairs(read_ledger(spark, data_dir))


NEAR_DUPLICATE_PAIRS_SQL = f"""
WITH {_NEAR_COPIES}
SELECT l.row_id AS row_id_a, b.row_id AS row_id_b, l.account_id, l.amount, score,
       l.txn_ts = b.txn_ts AND l.description = b.description AS exact_copy
FROM pairs"""


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate postings into connected components, one per repeated payment."""
    return duplicates.near_duplicate_clusters(read_ledger(spark, data_dir))


NEAR_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NEAR_COPIES},
edges AS (SELECT ledger_row_id AS a, bank_row_id AS b FROM pairs), {sql.CONNECTED_COMPONENTS}
SELECT row_id, component AS cluster_id, count(*) OVER whole AS cluster_size, account_id, amount,
       row_number() OVER (whole ORDER BY txn_ts, row_id) = 1 AS is_original
FROM ledger_entries JOIN components ON node = row_id
WINDOW whole AS (PARTITION BY component)"""
