"""Greedy one-to-one matching of similar rows, so that no bank row clears two ledger rows.

Pairs are processed by descending score, then ledger row, then bank row, and a pair is accepted if
both rows are still unmatched. The pairs are never materialized. Instead, each ledger row makes one
*request* per similar bank wording, and each bank row is a *candidate* for its wording, so a
thousand duplicates on each side produce a thousand requests rather than a million pairs. Column
names refer to requests as ``bid`` and to candidates as ``seat``.

Rows compete only within a connected component, so components are processed in parallel. A component
too large for one task is processed over several passes, one bounded frontier at a time.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER
from ledgerlens.config import MatchSettings
from ledgerlens.functions.greedy import award_seats
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.groups import Groups, Running
from ledgerlens.operators.similar import AllPairsLinks
from ledgerlens.operators.skew import (
    group_for_python_udf,
    lookup,
    get_max_rows_in_memory,
    piece_rows,
)
from ledgerlens.storage import checkpoint

CANDIDATE_BLOCK_KEYS = ["lane", "wording"]


def _build_requests_and_candidates(links: AllPairsLinks) -> DataFrame:
    """Union requests and candidates. A candidate's ``score`` is the minimum needed to match it."""

    def select_exprs(side: str) -> list[str]:
        side_columns = (
            f"{side}_{column} AS {column}" for column in ("row_id", "reach")
        )
        return [
            f"{side == LEDGER} AS is_bid",
            *side_columns,
            "lane",
            "bank_wording AS wording",
        ]

    requests = links.links_by_row(LEDGER).selectExpr(
        *select_exprs(LEDGER), "score", "ledger_wording"
    )
    candidates = links.members(BANK).selectExpr(*select_exprs(BANK), "0 AS score")
    return requests.unionByName(candidates, allowMissingColumns=True)


def _with_components(pending: DataFrame) -> DataFrame:
    # Bitwise NOT separates ledger wording IDs from bank wording IDs. A collision could only merge
    # two components, which does not change the assignment.
    edges = pending.where("is_bid").select(
        F.bitwise_not("ledger_wording").alias("first"), F.col("wording").alias("second")
    )
    components = connected_components(edges.distinct()).toDF("wording", "component")
    return lookup(pending, components, ["wording"])


def _limit_per_component(df: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` rows of each component in priority order, including ties.

    ``last`` is the sort key at the cutoff, or null if the component is below the limit.
    """
    sort_key = F.struct((-F.col("score")).alias("rank"), "row_id")
    return (
        Groups.of(df, ["component"])
        .with_running([F.desc("score"), "row_id"], place=Running.sum(F.lit(1)))
        .with_totals(last=F.max(F.when(F.col("place") == limit, sort_key)))
        .rows()
        .where(F.col("last").isNull() | (sort_key <= F.col("last")))
    )


def _select_frontier(pending: DataFrame, limit: int) -> DataFrame:
    """Select the rows of each component that can be assigned independently of the rest.

    Earlier requests never depend on later ones. Candidates are ranked by their best request score,
    and a candidate can be assigned only if no excluded candidate could take priority over it.
    """
    requests = checkpoint(
        _limit_per_component(pending.where("is_bid"), limit).select(*pending.columns)
    )
    request_reach = requests.groupBy(*CANDIDATE_BLOCK_KEYS, "score").agg(
        F.max("reach").alias("bid_reach")
    )
    candidates = pending.where("NOT is_bid").drop("score")
    eligible = checkpoint(
        lookup(candidates, request_reach, CANDIDATE_BLOCK_KEYS)
        .where(F.col("reach") + F.col("bid_reach") >= 0)
        .groupBy(*candidates.columns)
        .agg(F.max("score").alias("score"))
    )
    min_score = (F.col("row_id") > F.col("last.row_id")).cast("int") - F.col(
        "last.rank"
    )
    top_candidates = _limit_per_component(eligible, limit).withColumn(
        "score", F.coalesce(min_score, F.lit(0))
    )
    return requests.union(top_candidates.select(*pending.columns))


def _assign_matches(pending: DataFrame, num_rows: int) -> DataFrame:
    """Assign candidates to requests, batching many small components into one Python UDF call."""
    spark = pending.sparkSession
    num_batches = max(
        math.ceil(num_rows / piece_rows(spark)), spark.sparkContext.defaultParallelism
    )
    batched = pending.withColumn(
        "batch", F.pmod(F.xxhash64("component"), F.lit(num_batches))
    )
    schema = "ledger_row_id long, bank_row_id long, score int"
    return group_for_python_udf(batched, ["batch"]).applyInArrow(award_seats, schema)


def _filter_remaining(pending: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop matched rows, then any requests and candidates left without a possible match."""
    matched_ids = matches.select(
        F.stack(F.lit(2), F.lit(True), "ledger_row_id", F.lit(False), "bank_row_id")
    ).toDF("is_bid", "row_id")
    unmatched = pending.join(matched_ids, ["is_bid", "row_id"], "anti")
    is_request = F.col("is_bid")
    reach = F.col("reach")
    return (
        Groups.of(unmatched, CANDIDATE_BLOCK_KEYS, sample_from=pending)
        .with_totals(
            bid_reach=F.max(F.when(is_request, reach)),
            seat_reach=F.max(F.when(~is_request, reach)),
        )
        .rows()
        .where(
            reach
            + F.when(is_request, F.col("seat_reach")).otherwise(F.col("bid_reach"))
            >= 0
        )
        .drop("bid_reach", "seat_reach", "component")
    )


def fuzzy_one_to_one_assignment(
    books: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the one-to-one matches as ``ledger_row_id``, ``bank_row_id`` and ``score``."""
    limit = get_max_rows_in_memory(books.sparkSession)
    pending = _build_requests_and_candidates(AllPairsLinks.find(books, settings))
    matches = []
    while True:
        pending = checkpoint(_with_components(checkpoint(pending)))
        component_sizes = pending.groupBy("component").count()
        max_size, num_rows = (
            component_sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
        )
        if max_size <= limit:
            return reduce(DataFrame.union, matches, _assign_matches(pending, num_rows))
        matches.append(
            checkpoint(_assign_matches(_select_frontier(pending, limit), num_rows))
        )
        pending = _filter_remaining(pending, matches[-1])
