"""Queries that reconcile the books as a whole and track open items."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import MatchSettings
from ledgerlens.operators import open_items, reconcile
from ledgerlens.queries import sql_parts as sql
from ledgerlens.queries.period import AUDIT_TIME, FIRST_YEAR_START
from ledgerlens.sources.tables import read_bank, read_stacked_books


def reconcile_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched transactions by ID, or by description and date when the ID is null."""
    return reconcile.reconcile_accounts(read_stacked_books(spark, data_dir))


RECONCILE_ACCOUNTS_SQL = f"""
WITH {sql.BOOKS}, {sql.UNRECONCILED} SELECT side, row_id, {sql.FINDING_FIELDS} FROM unreconciled"""


def zero_bank_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank transactions with a zero amount."""
    return reconcile.zero_bank_amounts(read_bank(spark, data_dir))


ZERO_BANK_AMOUNTS_SQL = f"""
WITH {sql.BOOKS}, {sql.ZERO_AMOUNTS} SELECT row_id, {sql.FINDING_FIELDS} FROM zero_amounts"""


def match_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with the stage that matched it, if any: ID, amount and date, or description."""
    return reconcile.run_match_waterfall(read_stacked_books(spark, data_dir))


_EQUAL_AMOUNTS = f"""equal_amounts AS (
    SELECT l.row_id AS ledger_row_id, b.row_id AS bank_row_id
    FROM open_rows l JOIN open_rows b ON l.amount = b.amount AND {sql.SAME_ACCOUNT_WITHIN_WINDOW}
    WHERE l.side = 'ledger' AND b.side = 'bank')"""

MATCH_WATERFALL_SQL = f"""
WITH {sql.BOOKS}, {sql.OPEN_ROWS}, {_EQUAL_AMOUNTS},
rest AS (
    SELECT * FROM open_rows WHERE CASE side
        WHEN 'ledger' THEN row_id NOT IN (SELECT ledger_row_id FROM equal_amounts)
        ELSE row_id NOT IN (SELECT bank_row_id FROM equal_amounts) END),
{sql.similar_pairs_sql("rest", sql.SAME_ACCOUNT_WITHIN_WINDOW)}
SELECT side, row_id, account_id, amount, CASE
    WHEN (side, row_id) NOT IN (SELECT (side, row_id) FROM open_rows) THEN 'id'
    WHEN (side, row_id) NOT IN (SELECT (side, row_id) FROM rest) THEN 'amount_date'
    WHEN side = 'ledger' AND row_id IN (SELECT ledger_row_id FROM pairs) THEN 'description'
    WHEN side = 'bank' AND row_id IN (SELECT bank_row_id FROM pairs) THEN 'description'
    ELSE 'unmatched' END AS stage
FROM books"""


def reconciliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related unmatched rows into many-to-many groups and check whether each balances."""
    return reconcile.reconciliation_groups(read_stacked_books(spark, data_dir))


RECONCILIATION_GROUPS_SQL = f"""
WITH RECURSIVE {sql.BOOKS}, {sql.OPEN_ROWS}, {_EQUAL_AMOUNTS},
{sql.similar_pairs_sql("open_rows", sql.SAME_ACCOUNT_WITHIN_WINDOW)},
edges AS (
    SELECT 'ledger' || ledger_row_id AS a, 'bank' || bank_row_id AS b
    FROM (SELECT * FROM equal_amounts UNION SELECT ledger_row_id, bank_row_id FROM pairs)),
{sql.CONNECTED_COMPONENTS}
SELECT side, row_id, min(row_id) FILTER (side = 'ledger') OVER whole AS group_id,
       count(*) FILTER (side = 'ledger') OVER whole AS ledger_rows,
       count(*) FILTER (side = 'bank') OVER whole AS bank_rows,
       {sql.money_total_sql("sum(if(side = 'ledger', amount, -amount)) OVER whole")} AS difference,
       difference = 0 AS balanced
FROM open_rows JOIN components ON node = side || row_id
WINDOW whole AS (PARTITION BY component)"""


def reconciliation_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's ledger total to its bank total, by type of reconciling item."""
    return open_items.reconciliation_statement(read_stacked_books(spark, data_dir))


_ITEM_TOTALS = ", ".join(
    sql.money_total_sql(
        f"sum(if(side = 'bank', amount, -amount)) FILTER (item = '{item}')"
    )
    + f" AS {item}"
    for item in open_items.RECONCILING_ITEMS
)

RECONCILIATION_STATEMENT_SQL = f"""
WITH {sql.BOOKS},
items AS (
    SELECT *, CASE
        WHEN txn_id IS NULL THEN 'without_id'
        WHEN NOT EXISTS (FROM books b WHERE b.side <> a.side AND b.txn_id = a.txn_id)
            THEN side || '_only'
        WHEN NOT EXISTS (FROM books b WHERE b.side <> a.side AND b.txn_id = a.txn_id
                                        AND b.account_id = a.account_id) THEN 'other_account'
        ELSE 'matched_difference' END AS item
    FROM books a)
SELECT account_id, {sql.money_total_sql("sum(amount) FILTER (side = 'ledger')")} AS ledger_total,
       {_ITEM_TOTALS}, {sql.money_total_sql("sum(amount) FILTER (side = 'bank')")} AS bank_total
FROM items GROUP BY account_id"""


def daily_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily ledger and bank totals and their running difference."""
    return open_items.daily_balance_reconciliation(read_stacked_books(spark, data_dir))


DAILY_BALANCE_RECONCILIATION_SQL = f"""
WITH {sql.BOOKS}, days AS (
    SELECT account_id, txn_ts::DATE AS txn_day,
           count(*) FILTER (side = 'ledger') AS ledger_rows,
           count(*) FILTER (side = 'bank') AS bank_rows,
           {sql.money_total_sql("sum(amount) FILTER (side = 'ledger')")} AS ledger_total,
           {sql.money_total_sql("sum(amount) FILTER (side = 'bank')")} AS bank_total,
           {sql.money_total_sql("ledger_total - bank_total")} AS difference
    FROM books WHERE txn_ts IS NOT NULL GROUP BY account_id, txn_day)
SELECT *, {sql.money_total_sql("sum(difference) OVER (PARTITION BY account_id ORDER BY txn_day)")}
           AS running_difference
FROM days"""


def month_end_open_items(
    spark: SparkSession,
    data_dir: str,
    since: datetime = FIRST_YEAR_START,
    as_of: datetime = AUDIT_TIME,
) -> DataFrame:
    """Summarize the items outstanding at each month end, including how many cleared later."""
    last_month_end = as_of.date().replace(day=1) - timedelta(days=1)
    books = read_stacked_books(spark, data_dir)
    return open_items.month_end_open_items(books, since.date(), last_month_end)


MONTH_END_OPEN_ITEMS_SQL = f"""
WITH {sql.BOOKS}, dated AS (
    SELECT *, (SELECT min(b.txn_ts) FROM books b WHERE b.side <> a.side AND b.txn_id = a.txn_id)
               AS cleared_ts
    FROM books a WHERE txn_id IS NOT NULL),
month_ends AS (
    SELECT last_day(start) AS month_end
    FROM range(TIMESTAMP '{FIRST_YEAR_START}', {sql.AUDIT_TIME_SQL}, INTERVAL 1 MONTH) t(start))
SELECT month_end, account_id, side, count(*) AS open_rows,
       {sql.money_total_sql("sum(abs(amount))")} AS open_amount,
       count(*) FILTER (last_day(txn_ts) = month_end) AS opened_in_month,
       count(cleared_ts) AS cleared_later
FROM dated JOIN month_ends ON txn_ts::DATE <= month_end
WHERE cleared_ts IS NULL OR cleared_ts::DATE > month_end
GROUP BY month_end, account_id, side"""


def unmatched_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Bucket each account's unmatched rows by age, so stale items can be prioritized."""
    return open_items.unmatched_aging(read_stacked_books(spark, data_dir), as_of)


UNMATCHED_AGING_SQL = f"""
WITH {sql.BOOKS}, {sql.OPEN_ROWS}
SELECT account_id, side,
       CASE WHEN txn_ts IS NULL THEN 'undated' WHEN txn_ts > {sql.AUDIT_TIME_SQL} THEN 'future'
            WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            ELSE 'over_90' END AS age_band,
       count(*) AS open_rows, count(*) FILTER (txn_id IS NULL) AS rows_without_id,
       {sql.money_total_sql("sum(abs(amount))")} AS open_amount, min(txn_ts) AS oldest_ts
FROM (SELECT *, {sql.AUDIT_TIME_SQL}::DATE - txn_ts::DATE AS age FROM open_rows)
GROUP BY account_id, side, age_band"""


def settlement_lag_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute settlement lag statistics per account and count payments outside the date window."""
    return open_items.settlement_lag_by_account(
        read_stacked_books(spark, data_dir), MatchSettings().window
    )


SETTLEMENT_LAG_BY_ACCOUNT_SQL = f"""
WITH {sql.BOOKS},
once AS (SELECT * FROM books QUALIFY count(*) OVER (PARTITION BY side, txn_id) = 1),
accounts AS (
    SELECT l.account_id, count(*) AS n, count(*) FILTER (NOT ({sql.WITHIN_WINDOW})) AS outside_window,
           list_sort(list(floor((epoch_us(b.txn_ts) - epoch_us(l.txn_ts)) * 0.000001)::BIGINT))
               AS lags
    FROM once l JOIN once b USING (txn_id)
    WHERE l.side = 'ledger' AND b.side = 'bank' AND l.txn_ts IS NOT NULL AND b.txn_ts IS NOT NULL
    GROUP BY l.account_id)
SELECT account_id, n AS matched_ids, outside_window, lags[(n + 1) // 2] AS median_lag_seconds,
       lags[(95 * n + 99) // 100] AS p95_lag_seconds, lags[n] AS max_lag_seconds
FROM accounts"""
