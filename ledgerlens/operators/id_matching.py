"""Match ledger and bank rows by transaction ID, using exact string comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import (
    BANK,
    LEDGER,
    has_id,
    is_bank,
    is_ledger,
    is_side,
    when_side,
)
from ledgerlens.functions.money import sum_amounts
from ledgerlens.functions.times import TimeWindow, to_epoch_micros, truncate_to_month
from ledgerlens.operators.findings import BANK_ONLY, LEDGER_ONLY, to_findings
from ledgerlens.operators.groups import Groups, Running
from ledgerlens.operators.skew import lookup, tiled_join
from ledgerlens.storage import checkpoint


def match_status(in_ledger: Column, in_bank: Column) -> Column:
    return (
        F.when(~in_bank, "left_only").when(~in_ledger, "right_only").otherwise("both")
    )


def with_id_match(
    books: DataFrame, by: Sequence[str] = (), null_ids_match: bool = False
) -> DataFrame:
    """Add ``id_matched``, true if the row's ID is in the other book within the same ``by`` group.

    Both books are flagged in one shuffle without generating row pairs, even for duplicate IDs.
    Rows with a null ID skip the shuffle unless ``null_ids_match`` is set.
    """
    matchable = books if null_ids_match else books.where(has_id())
    flagged = (
        Groups.of(matchable, [*by, "txn_id"])
        .with_totals(in_ledger=F.max(is_ledger()), in_bank=F.max(is_bank()))
        .rows()
        .select(
            *books.columns, (F.col("in_ledger") & F.col("in_bank")).alias("id_matched")
        )
    )
    if null_ids_match:
        return flagged
    return flagged.union(books.where(~has_id()).withColumn("id_matched", F.lit(False)))


def unmatched_rows(
    books: DataFrame, by: Sequence[str] = (), null_ids_match: bool = False
) -> DataFrame:
    """Return rows with no ID match in the other book."""
    return (
        with_id_match(books, by, null_ids_match)
        .where("NOT id_matched")
        .drop("id_matched")
    )


def orphan_rows(books: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return rows whose non-null ID is missing from the other book."""
    return unmatched_rows(books.where(has_id()), by, null_ids_match=True)


def one_sided_findings(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report each row of ``df`` as missing from the other book."""
    return to_findings(
        df, LEDGER_ONLY.unless(is_bank(), BANK_ONLY), [*by, "side", "row_id"]
    )


def _unmatched_rows_for_side(
    side: str, books: DataFrame, null_ids_match: bool
) -> DataFrame:
    """Anti join one book to the other, reading and shuffling only the latter's distinct IDs."""
    # Wrapping the ID in a struct makes the join null-safe.
    join_key = F.struct("txn_id") if null_ids_match else F.col("txn_id")
    keyed = books.withColumn("_id", join_key).where("_id IS NOT NULL")
    other_ids = keyed.where(~is_side(side)).select("_id").distinct()
    return lookup(keyed.where(is_side(side)), other_ids, ["_id"], "anti")


def ledger_only(books: DataFrame, null_ids_match: bool = False) -> DataFrame:
    """Return a finding for each ledger row whose ID is missing from the bank."""
    return to_findings(
        _unmatched_rows_for_side(LEDGER, books, null_ids_match), LEDGER_ONLY, ["row_id"]
    )


def find_bank_only(books: DataFrame, null_ids_match: bool = False) -> DataFrame:
    """Return a finding for each bank row whose ID is missing from the ledger."""
    return to_findings(
        _unmatched_rows_for_side(BANK, books, null_ids_match), BANK_ONLY, ["row_id"]
    )


def reconcile_by_id(books: DataFrame, null_ids_match: bool = False) -> DataFrame:
    """Full outer join the books on ``txn_id`` and add a ``match_status``.

    All other columns appear twice, suffixed with ``_ledger`` and ``_bank``. An ID on m ledger rows
    and n bank rows produces m x n rows; use ``unmatched_rows`` or ``matched_count`` if the
    pairs themselves are not needed.
    """
    value_cols = [
        column for column in books.columns if column not in ("side", "row_id", "txn_id")
    ]

    def split_by_side(df: DataFrame) -> list[DataFrame]:
        return [
            df.where(is_side(side)).select(
                "key",
                *(
                    F.col(name).alias(f"{name}_{side}")
                    for name in ("row_id", *value_cols)
                ),
            )
            for side in (LEDGER, BANK)
        ]

    # Wrapping the ID in a struct makes the join null-safe.
    keyed = books.withColumn(
        "key", F.struct("txn_id") if null_ids_match else F.col("txn_id")
    )
    groups = Groups.of(keyed.where(F.col("key").isNotNull()), ["key"])
    ledger, bank = split_by_side(groups.ordinary)
    parts = split_by_side(keyed.where(F.col("key").isNull()))
    if groups.hot is not None:
        hot_rows = checkpoint(groups.hot)
        side_counts = hot_rows.groupBy("key").agg(
            F.count_distinct("side").alias("sides")
        )
        unmatched = groups.hot_keys.attach(hot_rows, side_counts.where("sides = 1"))
        matched = tiled_join(
            *split_by_side(hot_rows), ["key"], ["row_id_ledger"], ["row_id_bank"]
        )
        parts += [matched, *split_by_side(unmatched)]

    result = ledger.join(bank, "key", "full")
    for part in parts:
        result = result.unionByName(part, allowMissingColumns=True)
    status = match_status(
        F.col("row_id_ledger").isNotNull(), F.col("row_id_bank").isNotNull()
    )
    return result.select(
        "row_id_ledger",
        "row_id_bank",
        F.col("key.txn_id" if null_ids_match else "key").alias("txn_id"),
        status.alias("match_status"),
        *(f"{column}_{side}" for side in (LEDGER, BANK) for column in value_cols),
    )


def matched_count(books: DataFrame) -> DataFrame:
    """Return one row counting matched IDs, rows and pairs, plus pairs including null IDs."""
    ledger_rows = F.col("ledger_rows")
    bank_rows = F.col("bank_rows")

    def sum_or_zero(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).alias(name)

    return (
        books.groupBy("txn_id")
        .agg(
            F.count_if(is_ledger()).alias("ledger_rows"),
            F.count_if(is_bank()).alias("bank_rows"),
        )
        .where((ledger_rows > 0) & (bank_rows > 0))
        .agg(
            F.count("txn_id").alias("matched_ids"),
            sum_or_zero(F.when(has_id(), ledger_rows), "ledger_rows_matched"),
            sum_or_zero(F.when(has_id(), bank_rows), "bank_rows_matched"),
            sum_or_zero(F.when(has_id(), ledger_rows * bank_rows), "matched_pairs"),
            sum_or_zero(ledger_rows * bank_rows, "matched_pairs_with_nulls"),
        )
    )


def compute_id_status(books: DataFrame) -> DataFrame:
    """Compute each ID's row counts and totals per book, and its match time. Supports streaming."""
    status = match_status(F.count_if(is_ledger()) > 0, F.count_if(is_bank()) > 0)
    first_received = (F.min(when_side(side, "received_ts")) for side in (LEDGER, BANK))
    return (
        books.where(has_id())
        .groupBy("txn_id")
        .agg(
            F.count_if(is_ledger()).alias("ledger_rows"),
            F.count_if(is_bank()).alias("bank_rows"),
            sum_amounts(when_side(LEDGER, "amount")).alias("ledger_total"),
            sum_amounts(when_side(BANK, "amount")).alias("bank_total"),
            status.alias("match_status"),
            F.when(status == "both", F.greatest(*first_received)).alias("matched_ts"),
        )
    )


def get_unique_id_pairs(books: DataFrame, *columns: str) -> DataFrame:
    """Return IDs that occur exactly once in each book, with ``columns`` as ``<side>_<column>``."""
    agg_exprs = [
        F.max(when_side(side, column)).alias(f"{side}_{column}")
        for side in (LEDGER, BANK)
        for column in columns
    ]
    is_one_to_one = (F.count_if(is_ledger()) == 1) & (F.count_if(is_bank()) == 1)
    return (
        books.where(has_id())
        .groupBy("txn_id")
        .agg(is_one_to_one.alias("once_each"), *agg_exprs)
        .where("once_each")
        .drop("once_each")
    )


def matched_id_differences(books: DataFrame, window: TimeWindow) -> DataFrame:
    """Return IDs present in both books with an amount, time or account mismatch."""
    per_account = (
        books.where(has_id())
        .groupBy("txn_id", "account_id")
        .agg(
            *(
                agg_expr
                for side in (LEDGER, BANK)
                for agg_expr in (
                    F.max(is_side(side)).alias(f"in_{side}"),
                    sum_amounts(when_side(side, "amount")).alias(f"{side}_total"),
                    F.min(when_side(side, "txn_ts")).alias(f"{side}_ts"),
                )
            )
        )
    )
    per_id = per_account.groupBy("txn_id").agg(
        *(
            sum_amounts(f"{side}_total").alias(f"{side}_total")
            for side in (LEDGER, BANK)
        ),
        *(F.min(f"{side}_ts").alias(f"{side}_ts") for side in (LEDGER, BANK)),
        (F.max("in_ledger") & F.max("in_bank")).alias("shared"),
        F.max(F.col("in_ledger") != F.col("in_bank")).alias("one_sided_account"),
    )
    flags = {
        "amount_differs": F.col("ledger_total") != F.col("bank_total"),
        "outside_window": ~window.contains(
            to_epoch_micros("bank_ts") - to_epoch_micros("ledger_ts")
        ),
        "month_differs": truncate_to_month("ledger_ts") != truncate_to_month("bank_ts"),
        "account_differs": F.col("one_sided_account"),
    }
    return (
        per_id.where("shared")
        .withColumns(
            {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
        )
        .where(" OR ".join(flags))
        .drop("shared", "one_sided_account")
    )


def one_to_one_id_matching(books: DataFrame) -> DataFrame:
    """Match rows with the same ID and amount one-to-one, in timestamp order.

    ``status`` is ``paired`` for a match, ``surplus`` if all candidates in the other book are
    already paired, or ``unmatched`` if there are no candidates.
    """
    df = books.select("side", "row_id", "txn_id", "amount", "txn_ts")
    is_matchable = has_id() & F.col("amount").isNotNull()
    ranked = (
        Groups.of(df.where(is_matchable), ["txn_id", "amount"])
        .with_running(
            [F.asc_nulls_last("txn_ts"), "row_id"],
            ledger_place=Running.sum(is_ledger().cast("long")),
            bank_place=Running.sum(is_bank().cast("long")),
        )
        .with_totals(in_ledger=F.max(is_ledger()), in_bank=F.max(is_bank()))
        .rows()
    )
    rank = F.when(is_ledger(), F.col("ledger_place")).otherwise(F.col("bank_place"))
    status = (
        F.when(F.count("*") == 2, "paired")
        .when(F.max(F.col("in_ledger") & F.col("in_bank")), "surplus")
        .otherwise("unmatched")
    )
    match_results = (
        ranked.groupBy("txn_id", "amount", rank)
        .agg(
            *(
                F.max(when_side(side, "row_id")).alias(f"{side}_row_id")
                for side in (LEDGER, BANK)
            ),
            status.alias("status"),
        )
        .select("ledger_row_id", "bank_row_id", "txn_id", "amount", "status")
    )
    unmatchable = df.where(~is_matchable).select(
        when_side(LEDGER, "row_id"),
        when_side(BANK, "row_id"),
        "txn_id",
        "amount",
        F.lit("unmatched"),
    )
    return match_results.union(unmatchable)
