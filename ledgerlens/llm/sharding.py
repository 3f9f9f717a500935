"""Stratified sharding that preserves the corpus's source distribution in every shard.

Rows in each source are ordered by a seeded hash and given evenly spaced fractional ranks between 0
and 1. Sorting all rows by that rank interleaves the sources proportionally, so any contiguous
range, such as a shard or a prefix of one, has the same source distribution as the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import (
    add_row_index,
    int_div,
    materialize_with_row_key,
    join_results_by_row_key,
)
from ledgerlens.operators.skew import lookup
from ledgerlens.storage import checkpoint

OUTPUT_COLUMNS = ("shard", "slot")

PHASES = 1 << 30


def _fractional_ranks(keyed_docs: DataFrame, seed: int) -> DataFrame:
    """Return ``(row_key, place, fraction)`` rows, where ``place`` breaks ties on ``fraction``."""
    # Struct equality is null-safe, so wrapping the join key lets null sources match.
    keys = keyed_docs.select(
        "row_key", "row.doc_id", F.struct("row.source").alias("stratum")
    )
    seeded_hash = F.xxhash64(F.lit(seed), "doc_id")
    shuffled, _ = add_row_index(
        keys, ["stratum", seeded_hash, "doc_id", "row_key"], "place"
    )
    strata = checkpoint(
        shuffled.groupBy("stratum").agg(
            F.min("place").alias("first"), F.count("*").alias("size")
        )
    )
    # A per-source phase offset keeps single-row sources from all landing in the same shard.
    phase = (F.pmod(F.xxhash64("stratum", F.lit(seed)), F.lit(PHASES)) + 0.5) / PHASES
    fraction = (F.col("place") - F.col("first") + phase) / F.col("size")
    return lookup(shuffled, strata, ["stratum"], spread=["place"]).select(
        "row_key", "place", fraction.alias("fraction")
    )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``source``, ...) a ``shard`` and a ``slot`` in it.

    Shard row counts differ by at most one, and slots are contiguous from 0. Both rankings are
    range-partitioned sorts of the keys only; the other columns are shuffled once, at the end.

    Null sources and IDs are treated as regular values, and the text is not inspected. Duplicate
    rows each get their own slot; apart from their relative order, the result is deterministic for
    a given seed. Existing ``shard`` or ``slot`` columns are replaced. With fewer rows than shards,
    some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_docs = materialize_with_row_key(docs, OUTPUT_COLUMNS)
    ranked, num_rows = add_row_index(
        _fractional_ranks(keyed_docs, seed), ["fraction", "place"], "position"
    )
    shard = int_div(F.col("position") * num_shards, max(num_rows, 1))
    slot = F.col("position") - int_div(shard * num_rows + (num_shards - 1), num_shards)
    assignments = ranked.withColumns({"shard": shard.cast("int"), "slot": slot})
    return join_results_by_row_key(keyed_docs, assignments, OUTPUT_COLUMNS)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new directory at ``path``.

    Each shard is a ``shard=N`` partition directory with one or more files. Reading them in
    filename order yields the rows in slot order.
    """
    sharded.repartitionByRange(*OUTPUT_COLUMNS).sortWithinPartitions(
        *OUTPUT_COLUMNS
    ).write.parquet(path, partitionBy="shard")
