"""Date-window matching using time buckets, without enumerating every pair in the window.

Time is split into intervals as wide as the window. A ledger row's window then overlaps the end of
one interval and the start of the next, and each overlap is a bucket (``lane``). Every row is
assigned to two buckets, with a signed offset (``reach``) in each, such that

    a pair is within the window  <=>  its rows share a bucket and their offsets sum to 0 or more,

and each such pair matches in exactly one bucket. This turns the range predicate into an equality
plus a single inequality. A maximum can then check whether a match exists, and a running aggregate
can count matches or pick the best, at a cost independent of how many rows fall on the same day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, is_bank, is_ledger, select_side
from ledgerlens.functions.times import TimeWindow, floor_div, to_epoch_micros
from ledgerlens.operators.groups import Groups, Running
from ledgerlens.operators.skew import tiled_join
from ledgerlens.storage import checkpoint


def assign_time_buckets(books: DataFrame, window: TimeWindow) -> DataFrame:
    """Explode each dated row into two buckets (``lane``) with signed offsets (``reach``)."""
    start = to_epoch_micros("txn_ts") + F.when(is_ledger(), window.min_lag).otherwise(0)
    buckets = F.expr(f"""if(side = '{LEDGER}',
            array((2 * _cell, -_offset), (2 * _cell + 1, _offset - 1)),
            array((2 * _cell, +_offset), (2 * _cell - 1, -_offset)))""")
    interval_index = floor_div("_start", window.width)
    offset = F.pmod("_start", window.width)
    return (
        books.where("txn_ts IS NOT NULL")
        .withColumn("_start", start)
        .withColumns({"_cell": interval_index, "_offset": offset})
        .select("*", F.inline(buckets).alias("lane", "reach"))
        .drop("_start", "_cell", "_offset")
    )


def is_within_window() -> Column:
    return F.expr("ledger_reach + bank_reach >= 0")


def find_date_window_pairs(
    books: DataFrame, window: TimeWindow, by: Sequence[str]
) -> DataFrame:
    """Range join the books on ``by`` within ``window``, returning ledger and bank row ID pairs."""
    bucketed = assign_time_buckets(
        books.select("side", "row_id", "txn_ts", *by).dropna(), window
    )
    keys = [*by, "lane"]
    ledger, bank = (
        select_side(bucketed, side, keys, "row_id", "reach") for side in (LEDGER, BANK)
    )
    return (
        tiled_join(ledger, bank, keys, ["ledger_row_id"], ["bank_row_id"])
        .where(is_within_window())
        .select("ledger_row_id", "bank_row_id", *by)
    )


def find_rows_matched_in_window(
    books: DataFrame, window: TimeWindow, by: Sequence[str]
) -> DataFrame:
    """Return ``side`` and ``row_id`` of rows matching the other book on ``by`` within ``window``.

    A row appears once per bucket in which it has a match. All matched rows in a bucket are
    connected through the ledger row with the largest ``reach``, whose ``row_id`` is ``hub``.
    """
    bucketed = assign_time_buckets(
        books.select("side", "row_id", "txn_ts", *by).dropna(), window
    )
    with_max_offsets = Groups.of(bucketed, [*by, "lane"]).with_totals(
        ledger_hub=F.max(F.when(is_ledger(), F.struct("reach", "row_id"))),
        bank_reach=F.max(F.when(is_bank(), F.col("reach"))),
    )
    other_offset = F.when(is_ledger(), F.col("bank_reach")).otherwise(
        F.col("ledger_hub.reach")
    )
    return (
        with_max_offsets.rows()
        .where(F.col("reach") + other_offset >= 0)
        .select("side", "row_id", F.col("ledger_hub.row_id").alias("hub"))
    )


def count_window_matches(
    books: DataFrame, window: TimeWindow, by: Sequence[str] = ()
) -> DataFrame:
    """Count the bank rows matching each dated ledger ``row_id`` on ``by`` within ``window``."""
    bucketed = assign_time_buckets(
        books.select("side", "row_id", "txn_ts", *by).dropna(), window
    )
    sort_key = F.when(is_ledger(), F.col("reach")).otherwise(-F.col("reach"))
    return (
        Groups.of(bucketed, [*by, "lane"])
        .with_running(
            [sort_key, is_ledger(), "row_id"], seen=Running.sum(is_bank().cast("long"))
        )
        .rows()
        .where(is_ledger())
        .groupBy("row_id")
        .agg(F.sum("seen").alias("partners"))
    )


def find_adjacent_matches(
    books: DataFrame, window: TimeWindow, by: Sequence[str]
) -> DataFrame:
    """Find each ledger row's nearest earlier and later bank matches on ``by`` within ``window``.

    The ``at`` column of ``books`` must hold epoch microseconds. Returns ``by``, ``ledger_row_id``,
    ``bank_row_id`` and ``lag``. Timestamp ties are broken by the lowest bank ``row_id``.
    """
    dated = books.select("side", "row_id", "at", *by).dropna()
    ts_micros = F.col("at")

    def nearest_bank_row(distance: Column) -> Running:
        candidate = F.struct(distance.alias("distance"), "row_id", "at")
        return Running.min(F.when(is_bank(), candidate))

    with_adjacent = (
        Groups.of(dated, by)
        .with_running(
            [ts_micros, is_ledger(), "row_id"], before=nearest_bank_row(-ts_micros)
        )
        .with_running(
            [ts_micros.desc(), is_ledger(), "row_id"], after=nearest_bank_row(ts_micros)
        )
    )
    return (
        with_adjacent.rows()
        .where(is_ledger())
        .withColumn("partner", F.explode(F.array("before", "after")))
        .select(
            *by,
            F.col("row_id").alias("ledger_row_id"),
            F.col("partner.row_id").alias("bank_row_id"),
            (F.col("partner.at") - ts_micros).alias("lag"),
        )
        .where(window.contains(F.col("lag")))
    )


def summarize_window_candidates(books: DataFrame, window: TimeWindow) -> DataFrame:
    """Return each ledger row's total and same-amount candidate counts and nearest candidate."""
    books = checkpoint(books.select("side", "row_id", "txn_ts", "amount"))
    candidate_counts = count_window_matches(books, window).toDF(
        "ledger_row_id", "candidates"
    )
    same_amount_counts = count_window_matches(books, window, ["amount"]).toDF(
        "ledger_row_id", "same_amount_candidates"
    )
    bucketed = assign_time_buckets(
        books.withColumn("at", to_epoch_micros("txn_ts")), window
    )
    nearest = (
        find_adjacent_matches(bucketed, window, ["lane"])
        .groupBy("ledger_row_id")
        .agg(
            F.expr(
                "min_by(bank_row_id, (abs(lag), bank_row_id)) AS nearest_bank_row_id"
            )
        )
    )
    result = select_side(books, LEDGER, [], "row_id")
    for summary in candidate_counts, same_amount_counts, nearest:
        result = result.join(summary, "ledger_row_id", "left")
    return result.fillna(0, ["candidates", "same_amount_candidates"])
