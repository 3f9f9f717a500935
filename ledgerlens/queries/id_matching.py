"""Queries that match the two books by transaction ID."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import LENIENT, MatchSettings
from ledgerlens.operators import fuzzy, id_matching, mistyped_ids, reconcile
from ledgerlens.queries import sql_parts as sql
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.sources.tables import read_stacked_books


def reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of ledger and bank rows on transaction ID, with match status."""
    books = read_stacked_books(spark, data_dir).select(
        "side", "row_id", *TRANSACTION_COLUMNS
    )
    return id_matching.reconcile_by_id(books)


RECONCILE_BY_ID_SQL = """
SELECT l.row_id AS row_id_ledger, b.row_id AS row_id_bank, coalesce(l.txn_id, b.txn_id) AS txn_id,
       CASE WHEN b.row_id IS NULL THEN 'left_only' WHEN l.row_id IS NULL THEN 'right_only'
            ELSE 'both' END AS match_status,
       l.txn_ts AS txn_ts_ledger, l.amount AS amount_ledger, l.description AS description_ledger,
       b.txn_ts AS txn_ts_bank, b.amount AS amount_bank, b.description AS description_bank
FROM ledger_entries l FULL JOIN bank_entries b ON l.txn_id = b.txn_id"""


def ledger_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a finding for each ledger row whose ID is missing from the bank data."""
    return id_matching.ledger_only(read_stacked_books(spark, data_dir))


LEDGER_ONLY_SQL = f"""
WITH {sql.BOOKS}, {sql.ONE_SIDED}
SELECT row_id, {sql.FINDING_FIELDS} FROM one_sided WHERE side = 'ledger' AND txn_id IS NOT NULL"""


def bank_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a finding for each bank row whose ID is missing from the ledger."""
    return id_matching.find_bank_only(read_stacked_books(spark, data_dir))


BANK_ONLY_SQL = f"""
WITH {sql.BOOKS}, {sql.ONE_SIDED}
SELECT row_id, {sql.FINDING_FIELDS} FROM one_sided WHERE side = 'bank' AND txn_id IS NOT NULL"""


def reconcile_null_ids_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched transactions by ID alone, using null-safe equality."""
    return reconcile.reconcile_accounts(
        read_stacked_books(spark, data_dir), LENIENT.matching
    )


RECONCILE_NULL_IDS_MATCH_SQL = f"""
WITH {sql.BOOKS}, {sql.ONE_SIDED} SELECT side, row_id, {sql.FINDING_FIELDS} FROM one_sided"""


def matched_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched IDs, rows and pairs, plus the inflated pair count if null IDs also matched."""
    return id_matching.matched_count(read_stacked_books(spark, data_dir))


MATCHED_COUNT_SQL = """
SELECT count(l.txn_id) AS matched_ids,
       coalesce(sum(l.n) FILTER (l.txn_id IS NOT NULL), 0)::BIGINT AS ledger_rows_matched,
       coalesce(sum(b.n) FILTER (l.txn_id IS NOT NULL), 0)::BIGINT AS bank_rows_matched,
       coalesce(sum(l.n * b.n) FILTER (l.txn_id IS NOT NULL), 0)::BIGINT AS matched_pairs,
       coalesce(sum(l.n * b.n), 0)::BIGINT AS matched_pairs_with_nulls
FROM (SELECT txn_id, count(*) AS n FROM ledger_entries GROUP BY txn_id) l
JOIN (SELECT txn_id, count(*) AS n FROM bank_entries GROUP BY txn_id) b
  ON l.txn_id IS NOT DISTINCT FROM b.txn_id"""


def fuzzy_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows not matched by ID, which need fuzzy or manual matching."""
    residuals = fuzzy.fuzzy_residuals(read_stacked_books(spark, data_dir))
    return residuals.select(
        "side", "row_id", "scope", *TRANSACTION_COLUMNS, "account_id"
    )


FUZZY_RESIDUALS_SQL = f"""
WITH {sql.BOOKS}, {sql.OPEN_ROWS}
SELECT side, row_id, CASE WHEN txn_id IS NULL THEN 'missing_id' ELSE 'unmatched_id' END AS scope,
       {sql.TRANSACTION_FIELDS}, account_id
FROM open_rows"""


def matched_id_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that match by ID but differ in amount, timing, month or account."""
    return id_matching.matched_id_differences(
        read_stacked_books(spark, data_dir), MatchSettings().window
    )


MATCHED_ID_DIFFERENCES_SQL = f"""
WITH {sql.BOOKS}, per_id AS (
    SELECT side, txn_id, {sql.money_total_sql("sum(amount)")} AS total, min(txn_ts) AS txn_ts,
           list_sort(list(DISTINCT account_id)) AS accounts
    FROM books GROUP BY side, txn_id)
SELECT txn_id, l.total AS ledger_total, b.total AS bank_total,
       l.txn_ts AS ledger_ts, b.txn_ts AS bank_ts, l.total <> b.total AS amount_differs,
       coalesce(NOT ({sql.WITHIN_WINDOW}), false) AS outside_window,
       coalesce(last_day(l.txn_ts) <> last_day(b.txn_ts), false) AS month_differs,
       l.accounts <> b.accounts AS account_differs
FROM per_id l JOIN per_id b USING (txn_id)
WHERE l.side = 'ledger' AND b.side = 'bank'
  AND (amount_differs OR outside_window OR month_differs OR account_differs)"""


def one_to_one_id_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows one-to-one by ID and amount, so duplicate postings cannot share a bank row."""
    return id_matching.one_to_one_id_matching(read_stacked_books(spark, data_dir))


ONE_TO_ONE_ID_MATCHING_SQL = f"""
WITH {sql.BOOKS}, queued AS (
    SELECT *, row_number() OVER (
               PARTITION BY side, txn_id, amount ORDER BY txn_ts NULLS LAST, row_id) AS place,
           txn_id IS NOT NULL AND amount IS NOT NULL
               AND count(DISTINCT side) OVER (PARTITION BY txn_id, amount) = 2 AS shared
    FROM books)
SELECT l.row_id AS ledger_row_id, b.row_id AS bank_row_id, txn_id, amount,
       CASE WHEN l.row_id IS NOT NULL AND b.row_id IS NOT NULL THEN 'paired'
            WHEN coalesce(l.shared, b.shared) THEN 'surplus' ELSE 'unmatched' END AS status
FROM (SELECT * FROM queued WHERE side = 'ledger') l
FULL JOIN (SELECT * FROM queued WHERE side = 'bank') b USING (txn_id, amount, place)"""


def mistyped_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched rows of the same payment whose IDs differ by a typo or by formatting."""
    return mistyped_ids.find_mistyped_id_pairs(read_stacked_books(spark, data_dir))


MISTYPED_ID_PAIRS_SQL = f"""
WITH {sql.BOOKS}, {sql.OPEN_ROWS}, orphans AS (
    SELECT *, regexp_replace(txn_id, '[^0-9]', '', 'g') AS d,
           [d[:i - 1] || d[i + 1:] FOR i IN range(1, length(d) + 1)] AS shortened,
           [d[:i - 1] || d[i + 1] || d[i] || d[i + 2:] FOR i IN range(1, length(d))] AS swapped
    FROM open_rows WHERE d <> '')
SELECT l.row_id AS ledger_row_id, b.row_id AS bank_row_id,
       l.txn_id AS ledger_txn_id, b.txn_id AS bank_txn_id, amount,
       CASE WHEN l.d = b.d THEN 'format'
            WHEN list_contains(l.swapped, b.d) THEN 'swapped'
            WHEN list_contains(l.shortened, b.d) OR list_contains(b.shortened, l.d) THEN 'dropped'
            WHEN length(l.d) <> length(b.d) THEN NULL
            WHEN hamming(l.d, b.d) = 1 THEN 'changed' END AS slip
FROM orphans l JOIN orphans b USING (account_id, amount)
WHERE l.side = 'ledger' AND b.side = 'bank' AND slip IS NOT NULL"""
