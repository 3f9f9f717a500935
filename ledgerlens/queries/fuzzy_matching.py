"""Queries that match rows by description and date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.books import has_id
from ledgerlens.config import MatchSettings
from ledgerlens.functions.times import local_time
from ledgerlens.operators import (
    assignment,
    fuzzy,
    lanes,
    lookalikes,
    ranking,
    split_payments,
)
from ledgerlens.queries import sql_parts as sql
from ledgerlens.queries.period import SECOND_YEAR_START
from ledgerlens.sources.tables import read_stacked_books, read_ledger, read_payables
from ledgerlens.storage import checkpoint

_PAIRS = f"{sql.BOOKS}, {sql.similar_pairs_sql(sql.WITHOUT_ID)}"


def _read_rows_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stacked_books(spark, data_dir).where(~has_id())


def date_window_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bank candidates in each ledger row's date window and identify the nearest.

    Only rows without an ID are considered on either side.
    """
    return lanes.summarize_window_candidates(
        _read_rows_without_id(spark, data_dir), MatchSettings().window
    )


DATE_WINDOW_CANDIDATES_SQL = f"""
SELECT l.row_id AS ledger_row_id, count(b.row_id) AS candidates,
       count(*) FILTER (l.amount = b.amount) AS same_amount_candidates,
       first(b.row_id ORDER BY abs(epoch_us(l.txn_ts) - epoch_us(b.txn_ts)), b.row_id)
           AS nearest_bank_row_id
FROM (SELECT * FROM ledger_entries WHERE txn_id IS NULL) l
LEFT JOIN (SELECT * FROM bank_entries WHERE txn_id IS NULL) b ON {sql.WITHIN_WINDOW}
GROUP BY l.row_id"""


def date_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ledger and bank rows without an ID on account and amount within the date window."""
    rows_without_id = _read_rows_without_id(spark, data_dir)
    return lanes.find_date_window_pairs(
        rows_without_id, MatchSettings().window, ["account_id", "amount"]
    )


DATE_WINDOW_PAIRS_SQL = f"""
SELECT l.row_id AS ledger_row_id, b.row_id AS bank_row_id, account_id, amount
FROM ledger_entries l JOIN bank_entries b USING (account_id, amount)
WHERE l.txn_id IS NULL AND b.txn_id IS NULL AND {sql.WITHIN_WINDOW}"""


def fuzzy_description_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-join ledger and bank rows without an ID on description within a two-day window."""
    return fuzzy.fuzzy_description_join(_read_rows_without_id(spark, data_dir))


FUZZY_DESCRIPTION_PAIRS_SQL = (
    f"WITH {_PAIRS} SELECT ledger_row_id, bank_row_id, score FROM pairs"
)


def best_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar bank row in the date window for each ledger row without an ID."""
    return fuzzy.best_fuzzy_match(_read_rows_without_id(spark, data_dir))


BEST_FUZZY_MATCH_SQL = f"""
WITH {_PAIRS}
SELECT ledger_row_id, bank_row_id, score,
       (l.amount::DECIMAL(19, 4) - b.amount)::DECIMAL(19, 4) AS amount_difference
FROM pairs
QUALIFY row_number() OVER (PARTITION BY ledger_row_id ORDER BY score DESC, bank_row_id) = 1"""


def fuzzy_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match rows without an ID across books and return a finding for each unmatched row."""
    return fuzzy.fuzzy_unmatched(_read_rows_without_id(spark, data_dir))


FUZZY_UNMATCHED_SQL = f"""
WITH {sql.BOOKS}, {sql.UNRECONCILED}
SELECT side, row_id, {sql.FINDING_FIELDS} FROM unreconciled WHERE txn_id IS NULL"""


def fuzzy_match_orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to description and date matching for rows whose ID is not in the other book."""
    return fuzzy.fuzzy_match_orphan_ids(read_stacked_books(spark, data_dir))


FUZZY_MATCH_ORPHAN_IDS_SQL = f"""
WITH {sql.BOOKS}, {sql.OPEN_ROWS}, orphans AS (SELECT * FROM open_rows WHERE txn_id IS NOT NULL),
{sql.similar_pairs_sql("orphans")}
SELECT row_id AS ledger_row_id, txn_id AS ledger_txn_id, bank_row_id, b.txn_id AS bank_txn_id, score
FROM orphans LEFT JOIN pairs ON ledger_row_id = row_id WHERE side = 'ledger'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, bank_row_id) = 1"""


def fuzzy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches across score thresholds and date windows to help tune both settings."""
    return fuzzy.fuzzy_threshold_sweep(_read_rows_without_id(spark, data_dir))


_WHOLE_DAYS_APART = "abs(floor((epoch_us(l.txn_ts) - epoch_us(b.txn_ts)) / 86400e6))"

FUZZY_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.BOOKS}, {sql.similar_pairs_sql(sql.WITHOUT_ID, f"{_WHOLE_DAYS_APART} <= 3", 75)},
per_row AS (
    SELECT min_score::INT AS min_score, window_days::INT AS window_days, count(score) AS partners,
           count(*) FILTER (l.amount = b.amount) AS same_amount
    FROM range(75, 100, 5) s(min_score) JOIN range(4) w(window_days) ON true
    LEFT JOIN pairs ON score > min_score AND {_WHOLE_DAYS_APART} <= window_days
    GROUP BY min_score, window_days, ledger_row_id)
SELECT min_score, window_days, sum(partners)::BIGINT AS pairs,
       sum(same_amount)::BIGINT AS same_amount_pairs,
       count(*) FILTER (partners >= 1) AS ledger_matched,
       count(*) FILTER (partners >= 2) AS ledger_ambiguous
FROM per_row GROUP BY min_score, window_days"""


def fuzzy_one_to_one_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily assign fuzzy matches one-to-one, so no bank row clears two ledger rows."""
    return assignment.fuzzy_one_to_one_assignment(
        _read_rows_without_id(spark, data_dir)
    )


FUZZY_ONE_TO_ONE_ASSIGNMENT_SQL = f"""
WITH RECURSIVE {_PAIRS},
queue AS MATERIALIZED (
    SELECT ledger_row_id, bank_row_id, score,
           row_number() OVER (ORDER BY score DESC, ledger_row_id, bank_row_id) AS turn
    FROM pairs),
served(turn, accepted, ledger_taken, bank_taken) AS (
    SELECT 0::BIGINT, false, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT queue.turn,
           NOT (list_contains(ledger_taken, ledger_row_id)
                OR list_contains(bank_taken, bank_row_id)) AS free,
           CASE WHEN free THEN list_append(ledger_taken, ledger_row_id) ELSE ledger_taken END,
           CASE WHEN free THEN list_append(bank_taken, bank_row_id) ELSE bank_taken END
    FROM served JOIN queue ON queue.turn = served.turn + 1)
SELECT ledger_row_id, bank_row_id, score FROM queue JOIN served USING (turn) WHERE accepted"""


def split_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ledger rows without an ID that cleared as two to four partial bank payments."""
    return split_payments.match_split_payments(_read_rows_without_id(spark, data_dir))


SPLIT_PAYMENT_MATCHES_SQL = f"""
WITH RECURSIVE {sql.BOOKS_BY_ACCOUNT}, {sql.similar_pairs_sql(sql.WITHOUT_ID)},
pieces AS MATERIALIZED (
    SELECT ledger_row_id, bank_row_id, l.amount AS ledger_amount, b.amount AS bank_amount
    FROM pairs WHERE b.amount > 0),
subsets(ledger_row_id, chosen, remainder) AS (
    SELECT ledger_row_id, [bank_row_id], (ledger_amount::DECIMAL(28, 4) - bank_amount) FROM pieces
    UNION ALL
    SELECT ledger_row_id, list_append(chosen, bank_row_id), remainder - bank_amount
    FROM subsets JOIN pieces USING (ledger_row_id)
    WHERE bank_row_id > chosen[-1] AND bank_amount <= remainder AND len(chosen) < 4),
best AS (
    SELECT ledger_row_id, first(chosen ORDER BY len(chosen), chosen) AS chosen
    FROM subsets WHERE remainder = 0 GROUP BY ledger_row_id)
SELECT pieces.*, len(chosen)::INT AS pieces FROM pieces JOIN best USING (ledger_row_id)
WHERE len(chosen) > 1 AND list_contains(chosen, bank_row_id)"""


def batch_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lump-sum bank payments in accounts payable to the open ledger rows they settle."""
    return split_payments.match_batch_payments(read_payables(spark, data_dir))


BATCH_PAYMENT_MATCHES_SQL = f"""
WITH RECURSIVE books AS (
    SELECT 'ledger' AS side, *, account_id AS scope_id
    FROM payables_ledger ANTI JOIN payables_bank USING (txn_id) WHERE amount > 0
    UNION ALL SELECT 'bank', *, account_id FROM payables_bank WHERE txn_id IS NULL),
{sql.similar_pairs_sql("books")},
pieces AS MATERIALIZED (
    SELECT bank_row_id, ledger_row_id, b.amount AS bank_amount, l.amount AS ledger_amount,
           sum(l.amount) OVER by_time AS so_far, list(ledger_row_id) OVER by_time AS rows_so_far
    FROM pairs WINDOW by_time AS (PARTITION BY bank_row_id ORDER BY l.txn_ts, ledger_row_id)),
subsets(bank_row_id, chosen, remainder) AS (
    SELECT bank_row_id, [ledger_row_id], (bank_amount::DECIMAL(28, 4) - ledger_amount) FROM pieces
    UNION ALL
    SELECT bank_row_id, list_append(chosen, ledger_row_id), remainder - ledger_amount
    FROM subsets JOIN pieces USING (bank_row_id)
    WHERE ledger_row_id > chosen[-1] AND len(chosen) < 4
      AND (ledger_amount = remainder OR ledger_amount < remainder AND len(chosen) < 3)),
solutions AS (
    SELECT bank_row_id, chosen FROM subsets WHERE remainder = 0
    UNION ALL
    SELECT bank_row_id, list_sort(z.rows_so_far[len(a.rows_so_far):])
    FROM pieces a JOIN pieces z USING (bank_row_id)
    WHERE z.so_far >= a.so_far AND z.so_far - a.so_far + a.ledger_amount = a.bank_amount),
best AS (
    SELECT bank_row_id, first(chosen ORDER BY len(chosen), chosen) AS chosen
    FROM solutions GROUP BY bank_row_id)
SELECT bank_row_id, ledger_row_id, bank_amount, ledger_amount, len(chosen)::INT AS pieces
FROM pieces JOIN best USING (bank_row_id)
WHERE len(chosen) > 1 AND list_contains(chosen, ledger_row_id)"""


def approx_late_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late or misdated clearings by fuzzy-matching open bank and ledger rows of any date."""
    return lookalikes.approx_late_matches(read_stacked_books(spark, data_dir))


def learned_match_ranking(
    spark: SparkSession, data_dir: str, learn_before: datetime = SECOND_YEAR_START
) -> DataFrame:
    """Train on earlier known pairs and predict the best bank match for each later ledger row."""
    books = read_stacked_books(spark, data_dir)
    candidates = checkpoint(
        ranking.find_match_candidates(books, MatchSettings().window)
    )
    training_pairs = ranking.get_known_pairs(books).where(
        F.col("ledger_txn_ts") < local_time(learn_before)
    )
    predictions = ranking.MatchModel.fit(candidates, training_pairs).propose(candidates)
    return (
        read_ledger(spark, data_dir)
        .where(F.col("txn_ts") >= local_time(learn_before))
        .select(F.col("row_id").alias("ledger_row_id"))
        .join(predictions, "ledger_row_id", "left")
    )
