"""Reconciliations that combine matching by ID, by amount and by description."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import LEDGER, has_id, is_bank, is_ledger, when_side
from ledgerlens.config import MatchSettings
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.findings import ZERO_AMOUNT, to_findings
from ledgerlens.operators.fuzzy import fuzzy_unmatched
from ledgerlens.operators.groups import Groups
from ledgerlens.operators.id_matching import (
    one_sided_findings,
    unmatched_rows,
    orphan_rows,
    with_id_match,
)
from ledgerlens.operators.lanes import find_rows_matched_in_window
from ledgerlens.operators.similar import SimilarityLinks, AnyMatchLinks
from ledgerlens.schema import MONEY_TOTAL, TRANSACTION_COLUMNS
from ledgerlens.session import run_concurrently
from ledgerlens.storage import checkpoint

ROW_KEY = ["side", "row_id"]


def reconcile_accounts(
    books: DataFrame, settings: MatchSettings = MatchSettings(), by: Sequence[str] = ()
) -> DataFrame:
    """Return a finding, with ``side`` and ``row_id``, for each row unmatched in the other book.

    Rows with the same ID match regardless of other columns. ``settings.fuzzy_scope`` selects the
    rows that are also compared by description. With ``missing_id``, a row without an ID is matched
    by a similar row within the time window. With ``unmatched_id``, all rows unmatched by ID are
    reported, and a ledger row with an unmatched ID gets a second finding if its description has
    no match either.
    """
    books = books.select(
        *dict.fromkeys([*by, *ROW_KEY, *TRANSACTION_COLUMNS, *settings.within])
    )
    if settings.fuzzy_scope == "missing_id":
        id_findings, fuzzy_findings = run_concurrently(
            books.sparkSession,
            lambda: one_sided_findings(orphan_rows(books, by), by),
            lambda: fuzzy_unmatched(books.where(~has_id()), settings, by),
        )
        return id_findings.union(fuzzy_findings)
    unmatched = unmatched_rows(books, by, settings.null_ids_match)
    if settings.fuzzy_scope != "unmatched_id":
        return one_sided_findings(unmatched, by)
    unmatched = checkpoint(unmatched)
    fuzzy_findings = fuzzy_unmatched(unmatched.where(has_id()), settings, by).where(
        is_ledger()
    )
    return one_sided_findings(unmatched, by).union(fuzzy_findings)


def zero_bank_amounts(bank: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a finding for each bank row with a zero amount."""
    return to_findings(bank.where(F.col("amount") == 0), ZERO_AMOUNT, [*by, "row_id"])


def run_match_waterfall(
    books: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Label every row with the first ``stage`` that matches it.

    The stages are ``id``, ``amount_date`` (same account and amount within the time window),
    ``description`` (same account and similar description within the time window) and
    ``unmatched``. Each stage processes only the rows that earlier stages left unmatched.
    """
    output_cols = [*ROW_KEY, "account_id", "amount"]
    is_unmatched = ~F.col("id_matched")
    # Most rows match by ID, so checkpoint the timestamp and description only for the rest.
    flagged = checkpoint(
        with_id_match(
            books.select(*ROW_KEY, "account_id", *TRANSACTION_COLUMNS)
        ).select(
            *output_cols,
            "id_matched",
            *(
                F.when(is_unmatched, F.col(column)).alias(column)
                for column in ("txn_ts", "description")
            ),
        )
    )

    def flag_matches(df: DataFrame, matches: DataFrame, flag_col: str) -> DataFrame:
        return df.join(
            matches.select(*ROW_KEY, F.lit(True).alias(flag_col)).distinct(),
            ROW_KEY,
            "left",
        )

    unmatched_by_id = flagged.where(is_unmatched)
    amount_matches = find_rows_matched_in_window(
        unmatched_by_id, settings.window, ["account_id", "amount"]
    )
    unmatched_by_id = checkpoint(
        flag_matches(unmatched_by_id, amount_matches, "by_amount")
    )
    fuzzy_links = AnyMatchLinks.find(
        unmatched_by_id.where(F.col("by_amount").isNull()), settings, ["account_id"]
    )
    stage = (
        F.when(F.col("by_amount"), "amount_date")
        .when(F.col("by_description"), "description")
        .otherwise("unmatched")
    )
    return (
        flag_matches(unmatched_by_id, fuzzy_links.matched(), "by_description")
        .select(*output_cols, stage.alias("stage"))
        .union(flagged.where("id_matched").select(*output_cols, F.lit("id")))
    )


def reconciliation_groups(
    books: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Cluster rows unmatched by ID into many-to-many groups and flag the groups that balance.

    Rows in the same account and time window are linked by an equal amount or a similar description.
    Each group is a connected component, and ``group_id`` is its lowest ledger ``row_id``.
    """
    # Node IDs must be unique across both books; checkpointing keeps the generated IDs stable.
    unmatched = checkpoint(
        unmatched_rows(
            books.select(*ROW_KEY, "account_id", *TRANSACTION_COLUMNS)
        ).withColumn("node", F.monotonically_increasing_id())
    )
    nodes = unmatched.withColumn("row_id", F.col("node"))
    amount_edges = find_rows_matched_in_window(
        nodes, settings.window, ["account_id", "amount"]
    ).select("row_id", "hub")
    edges = (
        SimilarityLinks.find(nodes, settings, ["account_id"])
        .edges()
        .union(amount_edges)
    )
    components = connected_components(edges)
    linked_rows = checkpoint(
        unmatched.select(*ROW_KEY, "amount", "node").join(components, "node")
    )

    signed_amount = F.when(is_ledger(), F.col("amount")).otherwise(-F.col("amount"))
    difference = F.coalesce("net", F.lit(0)).cast(MONEY_TOTAL)
    return (
        Groups.of(linked_rows, ["component"])
        .with_totals(
            group_id=F.min(when_side(LEDGER, "row_id")),
            ledger_rows=F.count_if(is_ledger()),
            bank_rows=F.count_if(is_bank()),
            net=F.sum(signed_amount),
        )
        .rows()
        .select(
            *ROW_KEY,
            "group_id",
            "ledger_rows",
            "bank_rows",
            difference.alias("difference"),
            (difference == 0).alias("balanced"),
        )
    )
