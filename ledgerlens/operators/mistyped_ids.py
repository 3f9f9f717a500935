"""Find unmatched ledger and bank rows that represent the same payment with a mistyped ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, select_side
from ledgerlens.operators.id_matching import orphan_rows
from ledgerlens.operators.skew import tiled_join
from ledgerlens.storage import checkpoint

BLOCKING_KEYS = ("account_id", "amount")


def _deletion_hashes(digits: Column) -> Column:
    """Hash ``digits`` and each single-digit deletion of it. IDs one typo apart share a hash."""
    positions = F.sequence(F.lit(1), F.length(digits) + 1)
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(digits, F.lit(""), pos, 1))
        )
    )


def _classify_typo(left: Column, right: Column) -> Column:
    """Classify the typo between two digit strings; null if no single typo explains them."""
    positions = F.sequence(F.lit(1), F.length(left))
    mismatches = F.filter(
        positions, lambda i: F.substring(left, i, 1) != F.substring(right, i, 1)
    )
    first_mismatch = F.get(mismatches, 0)
    transposed = F.overlay(
        left, F.reverse(F.substring(left, first_mismatch, 2)), first_mismatch
    )
    edit_type = F.when(F.length(left) == F.length(right), "changed").otherwise(
        "dropped"
    )
    return (
        F.when(left == right, "format")
        .when(F.levenshtein(left, right, threshold=1) == 1, edit_type)
        .when(transposed == right, "swapped")
    )


def _find_similar_digit_pairs(orphans: DataFrame) -> DataFrame:
    """Find distinct ledger-bank digit pairs at most one typo apart, per account and amount."""
    variants = (
        orphans.select("side", *BLOCKING_KEYS, "digits")
        .distinct()
        .withColumn("variant", F.explode(_deletion_hashes(F.col("digits"))))
    )
    join_keys = [*BLOCKING_KEYS, "variant"]
    # Only ten digits can be inserted at each position of a variant, so this join has no hot keys.
    return (
        select_side(variants, LEDGER, join_keys, "digits")
        .join(select_side(variants, BANK, join_keys, "digits"), join_keys)
        .drop("variant")
        .distinct()
        .withColumn(
            "slip", _classify_typo(F.col("ledger_digits"), F.col("bank_digits"))
        )
        .where(F.col("slip").isNotNull())
    )


def find_mistyped_id_pairs(books: DataFrame) -> DataFrame:
    """Pair orphan rows with the same account and amount whose ID digits differ by at most one typo.

    ``slip`` is ``format`` (same digits), ``changed``, ``swapped`` (adjacent digits) or ``dropped``.
    """
    orphans = checkpoint(
        orphan_rows(books.select("side", "row_id", "txn_id", *BLOCKING_KEYS))
        .withColumn("digits", F.regexp_replace("txn_id", "[^0-9]", ""))
        .where(F.when(F.col("amount").isNotNull(), F.col("digits") != ""))
    )
    ledger, bank = (
        select_side(orphans, side, BLOCKING_KEYS, "digits", "row_id", "txn_id")
        for side in (LEDGER, BANK)
    )
    digit_pairs = checkpoint(_find_similar_digit_pairs(orphans))
    candidates = tiled_join(
        ledger,
        digit_pairs,
        [*BLOCKING_KEYS, "ledger_digits"],
        ["ledger_row_id"],
        ["bank_digits"],
    )
    pairs = tiled_join(
        candidates,
        bank,
        [*BLOCKING_KEYS, "bank_digits"],
        ["ledger_row_id"],
        ["bank_row_id"],
    )
    return pairs.select(
        "ledger_row_id", "bank_row_id", "ledger_txn_id", "bank_txn_id", "amount", "slip"
    )
