"""Reconciliation reports over time: balances, open items and settlement lags."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, has_id, is_bank, is_ledger, when_side
from ledgerlens.functions.money import sum_absolute_amounts, sum_amounts
from ledgerlens.functions.times import (
    SECOND,
    TimeWindow,
    floor_div,
    local_time,
    to_epoch_micros,
    truncate_to_month,
)
from ledgerlens.operators.groups import Groups
from ledgerlens.operators.id_matching import unmatched_rows, get_unique_id_pairs
from ledgerlens.operators.ordered import percentiles, rank_distinct_values
from ledgerlens.schema import MONEY_TOTAL

# Inclusive upper bound of each aging band, in days; anything older is "over_90".
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}

RECONCILING_ITEMS = (
    "ledger_only bank_only without_id other_account matched_difference".split()
)


def reconciliation_statement(books: DataFrame) -> DataFrame:
    """Reconcile each account's ledger total to its bank total through ``RECONCILING_ITEMS``.

    Each item is the bank sum minus the ledger sum for one category of rows: ID missing from the
    other book, no ID, ID found only under other accounts in the other book, or matched. All rows
    are included, and null amounts count as 0.
    """
    id_totals = books.groupBy("txn_id", "account_id").agg(
        sum_amounts(when_side(LEDGER, "amount")).alias("booked"),
        sum_amounts(when_side(BANK, "amount")).alias("cleared"),
        F.max(is_ledger()).alias("in_ledger"),
        F.max(is_bank()).alias("in_bank"),
    )
    item_type = (
        F.when(~has_id(), "without_id")
        .when(~F.col("ever_in_bank"), "ledger_only")
        .when(~F.col("ever_in_ledger"), "bank_only")
        .when(F.col("in_ledger") != F.col("in_bank"), "other_account")
        .otherwise("matched_difference")
    )
    difference = F.col("cleared") - F.col("booked")
    return (
        Groups.of(id_totals, ["txn_id"], sample_from=books)
        .with_totals(ever_in_ledger=F.max("in_ledger"), ever_in_bank=F.max("in_bank"))
        .rows()
        .groupBy("account_id")
        .agg(
            sum_amounts("booked").alias("ledger_total"),
            *(
                sum_amounts(F.when(item_type == name, difference)).alias(name)
                for name in RECONCILING_ITEMS
            ),
            sum_amounts("cleared").alias("bank_total"),
        )
    )


def daily_balance_reconciliation(books: DataFrame) -> DataFrame:
    """Return daily ledger and bank totals per account, with their daily and running difference."""
    difference = F.col("ledger_total") - F.col("bank_total")
    # The window runs over daily aggregates, so even the largest account's partition is small.
    running_window = Window.partitionBy("account_id").orderBy("txn_day")
    return (
        books.where(F.col("txn_ts").isNotNull())
        .groupBy("account_id", F.col("txn_ts").cast("date").alias("txn_day"))
        .agg(
            F.count_if(is_ledger()).alias("ledger_rows"),
            F.count_if(is_bank()).alias("bank_rows"),
            sum_amounts(when_side(LEDGER, "amount")).alias("ledger_total"),
            sum_amounts(when_side(BANK, "amount")).alias("bank_total"),
        )
        .withColumn("difference", difference.cast(MONEY_TOTAL))
        .withColumn(
            "running_difference",
            F.sum("difference").over(running_window).cast(MONEY_TOTAL),
        )
    )


def month_end_open_items(
    books: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Summarize the rows unmatched by ID as of each month end, per account and book.

    A row is open from its own month until the month its ID first appears in the other book.
    Rows are aggregated by that interval before it is exploded into month ends.
    """
    dated_rows = books.where(has_id() & F.col("txn_ts").isNotNull()).select(
        "side",
        "txn_id",
        "account_id",
        "amount",
        truncate_to_month("txn_ts").alias("opened"),
    )
    opened = F.col("opened")
    cleared = F.col("cleared")
    open_intervals = (
        Groups.of(dated_rows, ["txn_id"])
        .with_totals(
            in_ledger=F.min(when_side(LEDGER, opened)),
            in_bank=F.min(when_side(BANK, opened)),
        )
        .rows()
        .withColumn(
            "cleared",
            F.when(is_ledger(), F.col("in_bank")).otherwise(F.col("in_ledger")),
        )
        .where(cleared.isNull() | (cleared > opened))
        .groupBy("account_id", "side", "opened", "cleared")
        .agg(F.count("*").alias("rows"), sum_absolute_amounts().alias("money"))
    )
    start_month = F.greatest(opened, F.lit(first_month.replace(day=1)))
    end_month = F.least(F.add_months(cleared, -1), F.lit(last_month.replace(day=1)))
    month_offsets = F.sequence(
        F.lit(0), F.months_between(end_month, start_month).cast("int")
    )
    month = F.add_months(start_month, F.col("step"))
    return (
        open_intervals.where(start_month <= end_month)
        .withColumn("step", F.explode(month_offsets))
        .groupBy(F.last_day(month).alias("month_end"), "account_id", "side")
        .agg(
            F.sum("rows").alias("open_rows"),
            sum_amounts("money").alias("open_amount"),
            F.sum(F.when(opened == month, F.col("rows")).otherwise(0)).alias(
                "opened_in_month"
            ),
            F.sum(F.when(cleared.isNotNull(), F.col("rows")).otherwise(0)).alias(
                "cleared_later"
            ),
        )
    )


def unmatched_aging(books: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize the rows unmatched by ID, per account, book and ``age_band``."""
    txn_ts = F.col("txn_ts")
    age_days = F.datediff(F.lit(as_of.date()), txn_ts.cast("date"))
    age_band = F.when(txn_ts.isNull(), "undated").when(
        txn_ts > local_time(as_of), "future"
    )
    for name, max_age_days in AGE_BANDS.items():
        age_band = age_band.when(age_days <= max_age_days, name)
    return (
        unmatched_rows(books.select("side", "txn_id", "txn_ts", "amount", "account_id"))
        .groupBy("account_id", "side", age_band.otherwise("over_90").alias("age_band"))
        .agg(
            F.count("*").alias("open_rows"),
            F.count_if(~has_id()).alias("rows_without_id"),
            sum_absolute_amounts().alias("open_amount"),
            F.min(txn_ts).alias("oldest_ts"),
        )
    )


def settlement_lag_by_account(books: DataFrame, window: TimeWindow) -> DataFrame:
    """Compute exact quantiles of the booking-to-clearing lag and count lags outside ``window``.

    Only IDs that occur exactly once in each book are included, grouped by the ledger row's account.
    """
    lags = get_unique_id_pairs(books, "txn_ts", "account_id").select(
        F.col("ledger_account_id").alias("account_id"),
        (to_epoch_micros("bank_txn_ts") - to_epoch_micros("ledger_txn_ts")).alias(
            "lag"
        ),
    )
    outside_window_count = F.when(
        ~window.contains(F.col("lag")), F.col("copies")
    ).otherwise(0)
    quantiles = {
        "median_lag_seconds": 50,
        "p95_lag_seconds": 95,
        "max_lag_seconds": 100,
    }
    return (
        rank_distinct_values(lags, "lag", ["account_id"])
        .withColumn("seconds", floor_div("lag", SECOND))
        .groupBy("account_id")
        .agg(
            F.sum("copies").alias("matched_ids"),
            F.sum(outside_window_count).alias("outside_window"),
            *percentiles("seconds", quantiles),
        )
    )
