"""Match payments recorded as one row in one book and as several pieces in the other.

Payments in the same account and text group (see ``similar``) share the same candidate pieces. Each
group's candidates are shuffled once, counted, and searched within a task, so payment-piece pairs
are never materialised. Groups with too many candidates for one task fall back to a join-based search.

The search is a meet-in-the-middle subset sum: a partial solution has one or two pieces, and two
partial solutions form a full solution when their subtotals add up to the payment amount.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, has_id, is_ledger, is_side
from ledgerlens.config import MatchSettings
from ledgerlens.functions.money import from_units, to_units
from ledgerlens.functions.subsets import MAX_PIECES, match_split_payment_batches
from ledgerlens.functions.times import to_epoch_micros
from ledgerlens.operators.groups import Groups, Running
from ledgerlens.operators.id_matching import unmatched_rows
from ledgerlens.operators.similar import AllPairsLinks
from ledgerlens.operators.skew import (
    HotKeys,
    lookup,
    piece_rows,
    get_shuffle_partitions,
    tiled_join,
)
from ledgerlens.storage import checkpoint, checkpoint_and_count

# A pair in the best solution can be outranked only by pairs with the same subtotal that use one of
# the other two pieces, and each of those pieces is in at most MAX_PIECES pairs per subtotal.
MAX_PAIRS_PER_SUBTOTAL = 2 * MAX_PIECES + 1

# Maximum candidates per group for the in-task search, as a multiple of the hot key threshold.
MAX_GROUP_SIZE_IN_TASK = 3

PAYMENT_COLUMNS = ["payment", "target"]
TEXT_GROUP_KEY = ["account_id", "wording"]


def _search_in_tasks(payments: DataFrame, pieces: DataFrame, runs: bool) -> DataFrame:
    def collect_sorted(*columns: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*columns)))

    (hot_keys,) = HotKeys.find(TEXT_GROUP_KEY, payments)
    keys = [*TEXT_GROUP_KEY, "portion"]
    candidates = pieces.groupBy(*TEXT_GROUP_KEY).agg(
        collect_sorted("row_id", "units", "at", "lane", "reach")
    )
    return (
        hot_keys.scatter(payments, ["payment"], "portion")
        .repartition(get_shuffle_partitions(payments.sparkSession), *keys)
        .groupBy(*keys)
        .agg(
            collect_sorted(*PAYMENT_COLUMNS, "lane", "payment_reach").alias("payments")
        )
        .join(
            hot_keys.replicate(candidates.toDF(*TEXT_GROUP_KEY, "pieces"), "portion"),
            keys,
        )
        .mapInArrow(
            lambda batches: match_split_payment_batches(batches, runs),
            "payment long, row_id long, units long, pieces long",
        )
    )


def _keep_earliest_parts(partial_solutions: DataFrame, limit: int) -> DataFrame:
    """Keep the earliest ``limit`` partial solutions per payment and subtotal.

    Later ones cannot be in the best solution. Spark applies the limit within each task before the
    shuffle, so a common subtotal does not cause skew.
    """
    subtotal_window = Window.partitionBy("payment", "subtotal").orderBy("members")
    ranked = partial_solutions.withColumn("place", F.row_number().over(subtotal_window))
    return ranked.where(F.col("place") <= limit).drop("place")


def _is_in_row_order() -> Column:
    return F.expr("element_at(members, -1).row_id < later[0].row_id")


def _build_piece_pairs(singles: DataFrame) -> DataFrame:
    right = singles.selectExpr("payment", "subtotal AS addition", "members AS later")
    pairs = (
        tiled_join(singles, right, ["payment"], ["members"], ["later"])
        .where(_is_in_row_order())
        .selectExpr(
            *PAYMENT_COLUMNS,
            "subtotal + addition AS subtotal",
            "members || later AS members",
        )
        .where("subtotal < target")
    )
    return _keep_earliest_parts(pairs, MAX_PAIRS_PER_SUBTOTAL)


def _join_partial_solutions(left: DataFrame, right: DataFrame) -> DataFrame:
    complements = right.selectExpr(
        "payment", "target - subtotal AS subtotal", "members AS later"
    )
    solutions = left.join(complements, ["payment", "subtotal"]).where(
        _is_in_row_order()
    )
    return solutions.selectExpr("payment", "members || later AS members")


def _exclude_solved_payments(
    df: DataFrame, solved: DataFrame, spread_col: str
) -> DataFrame:
    solved_ids = solved.select("payment").distinct()
    return checkpoint(lookup(df, solved_ids, ["payment"], "anti", [spread_col]))


def _find_shortest_runs(candidates: DataFrame) -> DataFrame:
    """Use prefix sums to find the shortest runs of consecutive pieces that total each payment."""
    running_total = Running.sum(F.col("units").cast("decimal(28,0)"))
    prefix_sums = checkpoint(
        Groups.of(candidates, ["payment"])
        .with_running(
            ["at", "row_id"], place=Running.sum(F.lit(1)), so_far=running_total
        )
        .rows()
    )
    run_starts = prefix_sums.selectExpr(
        "payment", "place AS first", "so_far - units + target AS so_far"
    )
    matching_runs = checkpoint(run_starts.join(prefix_sums, ["payment", "so_far"]))
    shortest_runs = (
        Groups.of(matching_runs, ["payment"])
        .with_totals(fewest=F.min(F.col("place") - F.col("first")))
        .where("place - first = fewest")
        .rows()
        .selectExpr("payment", "first", "explode(sequence(first, place)) AS place")
    )
    return (
        shortest_runs.join(prefix_sums, ["payment", "place"])
        .groupBy("payment", "first")
        .agg(F.sort_array(F.collect_list(F.struct("row_id", "units"))).alias("members"))
        .drop("first")
    )


def _search_by_joins(payments: DataFrame, pieces: DataFrame, runs: bool) -> DataFrame:
    in_window = tiled_join(
        payments, pieces, [*TEXT_GROUP_KEY, "lane"], ["payment"], ["row_id"]
    )
    in_window = checkpoint(
        in_window.where("payment_reach + reach >= 0").drop(*TEXT_GROUP_KEY, "lane")
    )
    candidates = _exclude_solved_payments(
        in_window, in_window.where("units = target"), "row_id"
    )
    singles = candidates.where("units < target").selectExpr(
        *PAYMENT_COLUMNS, "units AS subtotal", "array(struct(row_id, units)) AS members"
    )
    singles = checkpoint(_keep_earliest_parts(singles, MAX_PIECES))
    two_piece_solutions = checkpoint(_join_partial_solutions(singles, singles))
    unsolved = _exclude_solved_payments(singles, two_piece_solutions, "members")
    pairs = checkpoint(_build_piece_pairs(unsolved))
    solutions = two_piece_solutions.union(
        _join_partial_solutions(unsolved.unionByName(pairs), pairs)
    )
    if runs:
        solutions = checkpoint(solutions)
        solutions = solutions.union(
            _find_shortest_runs(
                _exclude_solved_payments(candidates, solutions, "row_id")
            )
        )
    return (
        solutions.groupBy("payment")
        .agg(
            F.min_by("members", F.struct(F.size("members"), "members")).alias("members")
        )
        .selectExpr("payment", "inline(members)", "size(members) AS pieces")
    )


def _match_payments_to_pieces(
    books: DataFrame, payment_side: str, settings: MatchSettings, runs: bool
) -> DataFrame:
    """Return one row per payment on ``payment_side`` and matched piece, with the piece count."""
    piece_side = BANK if payment_side == LEDGER else LEDGER
    dedup_keys = ["side", "account_id", "txn_ts", "amount", "description"]
    rows = checkpoint(
        Groups.of(books.where("amount > 0").select("row_id", *dedup_keys), dedup_keys)
        .with_running(
            ["row_id"],
            payment=Running.min(F.col("row_id")),
            copy_no=Running.sum(F.lit(1)),
        )
        .rows()
    )
    # Duplicate payments share a solution, and only a run can use over MAX_PIECES duplicate pieces.
    duplicate_rank = F.col("copy_no")
    is_needed = F.when(is_side(payment_side), duplicate_rank == 1).otherwise(
        (duplicate_rank <= MAX_PIECES) | runs
    )
    derived_cols = {"units": to_units("amount"), "at": to_epoch_micros("txn_ts")}
    links = AllPairsLinks.find(
        rows.where(is_needed).withColumns(derived_cols),
        settings,
        ["account_id"],
        carry=list(derived_cols),
    )

    group_exprs = "account_id", f"{payment_side}_wording AS wording", "lane"
    aliases = {"row_id": "payment", "units": "target", "reach": "payment_reach"}
    payments = links.members(payment_side).selectExpr(
        *group_exprs,
        *(f"{payment_side}_{old} AS {new}" for old, new in aliases.items()),
    )
    pieces = links.links_by_row(piece_side).selectExpr(
        *group_exprs,
        *(
            f"{piece_side}_{name} AS {name}"
            for name in ("row_id", "reach", *derived_cols)
        ),
    )
    is_oversized = F.col("stock") > MAX_GROUP_SIZE_IN_TASK * piece_rows(
        books.sparkSession
    )
    piece_groups = (
        Groups.of(pieces, TEXT_GROUP_KEY)
        .with_totals(stock=F.count("*"))
        .where("stock > 1")
    )
    pieces, oversized_count = checkpoint_and_count(
        piece_groups.rows(), is_oversized.cast("int")
    )
    solutions = _search_in_tasks(payments, pieces.where(~is_oversized), runs)
    if oversized_count:
        solutions = solutions.union(
            _search_by_joins(payments, pieces.where(is_oversized), runs)
        )

    matched_pieces = solutions.withColumnRenamed("row_id", f"{piece_side}_row_id")
    return lookup(
        rows.where(is_side(payment_side)), matched_pieces, ["payment"]
    ).select(
        F.col("row_id").alias(f"{payment_side}_row_id"),
        f"{piece_side}_row_id",
        F.col("amount").alias(f"{payment_side}_amount"),
        from_units("units").alias(f"{piece_side}_amount"),
        F.col("pieces").cast("int"),
    )


def match_split_payments(
    books: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Match each ledger row to two to four bank rows that sum to its amount.

    Candidates must share the account, have a similar description and be within the time window.
    Returns one row per ledger row and piece, preferring the solution with the fewest pieces, then
    the earliest. A ledger row equal in amount to a single candidate is not a split. Ledger rows are
    solved independently, so a bank row may appear in several matches.
    """
    return _match_payments_to_pieces(books, LEDGER, settings, runs=False)


def match_batch_payments(
    books: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Match each bank row without an ID to the unmatched ledger rows it settles as a lump sum.

    This mirrors ``match_split_payments``, but a batch may also cover more than four rows if they
    are consecutive among its candidates when ordered by time and ``row_id``.
    """
    candidates = checkpoint(unmatched_rows(books).where(is_ledger() | ~has_id()))
    return _match_payments_to_pieces(candidates, BANK, settings, runs=True)
