"""Fuzzy matching by description and date for rows that cannot be matched by ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, has_id, is_bank, select_side
from ledgerlens.config import MatchSettings
from ledgerlens.functions.times import TimeWindow, to_epoch_micros
from ledgerlens.operators.findings import BANK_ONLY, LEDGER_UNMATCHED, to_findings
from ledgerlens.operators.groups import Running
from ledgerlens.operators.id_matching import unmatched_rows, orphan_rows
from ledgerlens.operators.ordered import aggregate_as_of
from ledgerlens.operators.similar import BestMatchLinks, AnyMatchLinks, AllPairsLinks


def fuzzy_residuals(books: DataFrame) -> DataFrame:
    """Return rows not matched by ID, with ``scope`` marking the ID as unmatched or missing."""
    scope = F.when(has_id(), "unmatched_id").otherwise("missing_id")
    return unmatched_rows(books).withColumn("scope", scope)


def fuzzy_description_join(
    books: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return all similar ledger-bank pairs within the date window, with their ``score``."""
    return AllPairsLinks.find(books, settings).pairs()


def best_fuzzy_match(
    books: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each ledger row's best bank match in the date window. Bank rows may be reused."""
    amount_diff = (F.col("ledger_amount") - F.col("bank_amount")).alias(
        "amount_difference"
    )
    best_matches = BestMatchLinks.find(books, settings, carry=["amount"]).best()
    return best_matches.select("ledger_row_id", "bank_row_id", "score", amount_diff)


def fuzzy_unmatched(
    books: DataFrame, settings: MatchSettings = MatchSettings(), by: Sequence[str] = ()
) -> DataFrame:
    """Return a finding for each row with no fuzzy match in the other book within the window."""
    kind = LEDGER_UNMATCHED.unless(is_bank(), BANK_ONLY)
    unmatched = AnyMatchLinks.find(books, settings, by).unmatched()
    return to_findings(unmatched, kind, [*by, "side", "row_id"])


def fuzzy_match_orphan_ids(
    books: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Left join each ledger row whose ID is not in the bank to its best orphan bank match."""
    orphans = orphan_rows(
        books.select("side", "row_id", "txn_id", "txn_ts", "description")
    )
    links = BestMatchLinks.find(orphans, settings, carry=["txn_id"])
    best_matches = links.best().select(
        "ledger_row_id", "bank_row_id", "bank_txn_id", "score"
    )
    ledger = select_side(links.source, LEDGER, [], "row_id", "txn_id")
    return ledger.join(best_matches, "ledger_row_id", "left")


def _count_matches_per_setting(
    books: DataFrame, min_scores: Sequence[int], window_days: Sequence[int]
) -> DataFrame:
    """Count each ledger row's matches (``partners``) per setting, both across all bank rows and
    across those with an equal amount (``same_amount``).

    Texts are compared once, under the loosest setting. Each window's count is then the cumulative
    count at its end minus the count before its start, using one running sum per threshold.
    """
    any_amount = F.lit("")
    amount_blocks = F.array_compact(F.array(any_amount, F.col("amount").cast("string")))
    links = AllPairsLinks.find(
        books.withColumn("at", to_epoch_micros("txn_ts")).withColumn(
            "pool", F.explode(amount_blocks)
        ),
        MatchSettings(min_score=min(min_scores), window_days=max(window_days)),
        by=["pool"],
        carry=["at"],
    )
    keys = [*links.block, "ledger_wording"]
    bank_matches = links.links_by_row(BANK).select(
        *keys,
        F.col("bank_at").alias("position"),
        F.col("bank_row_id").alias("row_id"),
        "score",
    )

    def build_bounds(days: int) -> list[Column]:
        window = TimeWindow.whole_days(days)
        bounds = (window.max_lag, 1), (window.min_lag - 1, -1)
        return [
            F.struct(F.lit(days), F.lit(lag).cast("long"), F.lit(sign))
            for lag, sign in bounds
        ]

    all_bounds = F.array(
        [bound for days in window_days for bound in build_bounds(days)]
    )
    probes = (
        links.members(LEDGER)
        .select("*", F.inline(all_bounds).alias("window_days", "lag", "sign"))
        .select(
            *keys,
            (F.col("ledger_at") + F.col("lag")).alias("position"),
            F.col("ledger_row_id").alias("row_id"),
            "window_days",
            "sign",
        )
    )
    aggs = {
        str(score): Running.sum((F.col("score") > score).cast("long"))
        for score in min_scores
    }
    setting_cols = ["window_days", "same_amount"]
    return (
        aggregate_as_of(probes, bank_matches, keys, **aggs)
        .dropna(subset=list(aggs))
        .withColumn("same_amount", F.col("pool") != any_amount)
        .groupBy("row_id", *setting_cols)
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in aggs))
        .unpivot(setting_cols, list(aggs), "min_score", "partners")
        .withColumn("min_score", F.col("min_score").cast("int"))
    )


def fuzzy_threshold_sweep(
    books: DataFrame,
    min_scores: Sequence[int] = (75, 80, 85, 90, 95),
    window_days: Sequence[int] = (0, 1, 2, 3),
) -> DataFrame:
    """Count pairs, matched ledger rows and ambiguous ledger rows per threshold and window."""
    settings_grid = (
        books.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(min_scores))).alias("min_score"))
        .withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumns({"same_amount": F.lit(False), "partners": F.lit(0)})
    )
    match_count = F.when(~F.col("same_amount"), F.col("partners")).otherwise(0)
    return (
        _count_matches_per_setting(books, min_scores, window_days)
        .unionByName(settings_grid)
        .groupBy("min_score", "window_days")
        .agg(
            F.sum(match_count).alias("pairs"),
            F.sum(F.col("partners") - match_count).alias("same_amount_pairs"),
            F.count_if(match_count >= 1).alias("ledger_matched"),
            F.count_if(match_count >= 2).alias("ledger_ambiguous"),
        )
    )
