"""Approximate profiling with mergeable sketches, in a single pass and without shuffling raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, has_id, when_side
from ledgerlens.functions.money import to_units
from ledgerlens.schema import MONEY

# 2**16 registers give a standard error of about 0.4%; sketches for small accounts stay compact.
ID_SKETCH_BITS = 16

# Keeps the rank error within about 0.02% of the group size. Smaller groups are exact.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

TASKS_PER_MERGE_GROUP = 512


def _merge_group_id() -> Column:
    """Assign each partition to a group for a two-stage sketch merge.

    Every task emits a sketch for a large account, so merging per group first distributes the work.
    """
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE_GROUP).alias("bundle")


def approx_id_overlap(books: DataFrame) -> DataFrame:
    """Estimate distinct ID counts for each book, their union and their intersection.

    Returns one row per account, plus an overall row with a null ``account_id``.
    """
    sides = LEDGER, BANK
    id_hash = F.when(has_id(), F.xxhash64("txn_id"))
    sketch_aggs = [
        F.hll_sketch_agg(when_side(side, id_hash), ID_SKETCH_BITS).alias(side)
        for side in sides
    ]
    merge_aggs = [F.hll_union_agg(side).alias(side) for side in sides]
    partial_sketches = books.groupBy("account_id", _merge_group_id()).agg(*sketch_aggs)
    account_sketches = partial_sketches.groupBy("account_id").agg(*merge_aggs)

    ledger_count = F.col("ledger_ids")
    bank_count = F.col("bank_ids")
    union_count = F.hll_sketch_estimate(F.hll_union(*sides))
    return (
        account_sketches.union(partial_sketches.agg(F.lit(None), *merge_aggs))
        .withColumns({f"{side}_ids": F.hll_sketch_estimate(side) for side in sides})
        .withColumn(
            "either_ids",
            F.least(
                F.greatest(union_count, ledger_count, bank_count),
                ledger_count + bank_count,
            ),
        )
        .withColumn("shared_ids", ledger_count + bank_count - F.col("either_ids"))
        .drop(*sides)
    )


def approx_amount_quantiles(books: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum and approximate quantiles of the amounts.

    Returns one row per book and account, plus one per book with a null ``account_id``. Amounts are
    sketched as integers in their smallest unit, so each quantile is an amount present in the data.
    """
    partial_sketches = (
        books.where("amount IS NOT NULL")
        .groupBy("side", "account_id", _merge_group_id())
        .agg(
            F.count("*").alias("n"),
            F.min("amount").alias("least"),
            F.max("amount").alias("most"),
            F.kll_sketch_agg_bigint(to_units("amount"), QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )

    def estimate_quantile(fraction: float) -> Column:
        units = F.kll_sketch_get_quantile_bigint(
            F.kll_merge_agg_bigint("sketch"), F.lit(fraction)
        )
        return (units.cast("decimal(18,0)") / 10**MONEY.scale).cast(MONEY)

    return partial_sketches.groupingSets(
        [["side", "account_id"], ["side"]], "side", "account_id"
    ).agg(
        F.sum("n").alias("n"),
        F.min("least").alias("min_amount"),
        *(
            estimate_quantile(fraction).alias(name)
            for name, fraction in QUANTILES.items()
        ),
        F.max("most").alias("max_amount"),
    )
