"""Detect exact and near-duplicate transactions within a book."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import is_bank, is_ledger, stack_books
from ledgerlens.config import MatchSettings
from ledgerlens.functions.times import TimeWindow
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.findings import BANK_DUPLICATE, LEDGER_DUPLICATE, to_findings
from ledgerlens.operators.groups import Groups, Running
from ledgerlens.operators.similar import SimilarityLinks, AllPairsLinks
from ledgerlens.operators.skew import lookup
from ledgerlens.schema import FINDING_COLUMNS, MONEY_TOTAL
from ledgerlens.storage import checkpoint

# Rows in the same book are duplicates when these columns match under null-safe equality.
DUPLICATE_KEY = ("txn_ts", "amount", "description")

# Near duplicates need an exact match only on these columns.
NEAR_DUPLICATE_KEY = ("amount", "account_id")


def duplicate_findings(books: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one finding per duplicate group, using its first row's ``txn_id`` even if null."""
    # Spark sorts by the grouping keys, which is fastest when the first has high cardinality.
    groups = (
        books.groupBy(*DUPLICATE_KEY, "side", *by)
        .agg(F.min_by("txn_id", "row_id").alias("txn_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    kind = LEDGER_DUPLICATE.unless(is_bank(), BANK_DUPLICATE)
    return to_findings(groups, kind, [*by, "copies"]).select(
        *by, *FINDING_COLUMNS, "copies"
    )


def _duplicate_groups(books: DataFrame) -> Groups:
    return (
        Groups.of(books, [*DUPLICATE_KEY, "side"])
        .with_totals(first_row_id=F.min("row_id"), copies=F.count("*"))
        .where("copies > 1")
    )


def duplicate_rows(books: DataFrame) -> DataFrame:
    """Return all rows in duplicate groups, with ``first_row_id``, ``copy_no`` and ``copies``."""
    numbered = _duplicate_groups(books).with_running(
        ["row_id"], copy_no=Running.sum(F.lit(1))
    )
    return numbered.rows().select(*books.columns, "first_row_id", "copy_no", "copies")


def duplicates_cleared_by_bank(books: DataFrame) -> DataFrame:
    """Return the bank payment count and overpaid amount for each group of ledger duplicates."""
    group_keys = ["first_row_id", "amount", "copies"]
    join_keys = ["txn_id", "amount"]
    ledger = books.where(is_ledger()).select("side", "row_id", "txn_id", *DUPLICATE_KEY)
    group_txn_ids = checkpoint(
        _duplicate_groups(ledger).rows().select(*group_keys, "txn_id").distinct()
    )
    bank_counts = (
        books.where(is_bank()).dropna(subset=join_keys).groupBy(*join_keys).count()
    )

    bank_rows = F.col("bank_rows")
    status = (
        F.when(bank_rows == 0, "not_cleared")
        .when(bank_rows == 1, "cleared_once")
        .otherwise("cleared_repeatedly")
    )
    overpayment = F.when(
        bank_rows > 1, F.col("amount") * (F.least("copies", bank_rows) - 1)
    )
    return (
        lookup(group_txn_ids, bank_counts, join_keys, "left", spread=["first_row_id"])
        .groupBy(*group_keys)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("bank_rows"))
        .withColumns(
            {
                "verdict": status,
                "excess_paid": overpayment.otherwise(0).cast(MONEY_TOTAL),
            }
        )
    )


def _filter_repeated_amounts(ledger: DataFrame) -> DataFrame:
    """Keep rows whose amount repeats within their account; only these need text comparison."""
    rows = ledger.select("row_id", "account_id", *DUPLICATE_KEY).dropna()
    repeated = (
        Groups.of(rows, NEAR_DUPLICATE_KEY)
        .with_totals(alike=F.count("*"))
        .where("alike > 1")
    )
    return checkpoint(repeated.rows().drop("alike"))


def near_duplicate_pairs(
    ledger: DataFrame, hours: int = 48, min_score: int = 80
) -> DataFrame:
    """Return row pairs with the same account and amount and similar text, at most ``hours`` apart.

    Implemented as a fuzzy self-join, with the ledger passed as both books.
    """
    candidates = _filter_repeated_amounts(ledger)
    links = AllPairsLinks.find(
        stack_books(candidates, candidates),
        MatchSettings(min_score=min_score, within=NEAR_DUPLICATE_KEY),
        carry=["txn_ts", "description"],
        window=TimeWindow.hours_apart(hours),
    )
    is_exact_duplicate = (F.col("ledger_txn_ts") == F.col("bank_txn_ts")) & (
        F.col("ledger_description") == F.col("bank_description")
    )
    return (
        links.pairs()
        .withColumnsRenamed({"ledger_row_id": "row_id_a", "bank_row_id": "row_id_b"})
        .where("row_id_a < row_id_b")
        .withColumn("exact_copy", is_exact_duplicate)
        .select("row_id_a", "row_id_b", "account_id", "amount", "score", "exact_copy")
    )


def near_duplicate_clusters(
    ledger: DataFrame, hours: int = 48, min_score: int = 80
) -> DataFrame:
    """Cluster ``near_duplicate_pairs`` transitively; each cluster's earliest row is the original."""
    candidates = _filter_repeated_amounts(ledger)
    links = SimilarityLinks.find(
        stack_books(candidates, candidates),
        MatchSettings(min_score=min_score, within=NEAR_DUPLICATE_KEY),
        window=TimeWindow.hours_apart(hours),
    )
    components = connected_components(links.edges())
    clustered = checkpoint(
        candidates.drop("description").join(
            components.withColumnRenamed("node", "row_id"), "row_id"
        )
    )
    return (
        Groups.of(clustered, ["component"])
        .with_totals(
            cluster_id=F.min("row_id"),
            cluster_size=F.count("*"),
            original=F.min_by("row_id", F.struct("txn_ts", "row_id")),
        )
        .rows()
        .withColumn("is_original", F.col("row_id") == F.col("original"))
        .select(
            "row_id",
            "cluster_id",
            "cluster_size",
            "account_id",
            "amount",
            "is_original",
        )
    )
