"""Link similar members within groups of any size, without materializing all pairs.

Each group is split into blocks of bounded byte size, and a task links the members of each block,
skipping pairs that are already connected. A few *anchor* rows are replicated to every block of
their group, which merges a cluster of near duplicates of any size in a single linear pass. Only
members outside the largest component (the *core*) are then compared with the rest of their group,
one pair of blocks (a *tile*) at a time. Blocking loses no links, and each row emits at most one
edge per block or tile that contains it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.graph import merge_components
from ledgerlens.llm.arrays import run_offsets, table_run_lengths, rebatch_by_key
from ledgerlens.operators.skew import lookup, get_shuffle_partitions
from ledgerlens.storage import checkpoint, checkpoint_and_count

# Overhead added to each member's payload size, which limits a block to about 500 members.
MEMBER_BYTES = 8 << 10
BLOCK_BYTES = 4 << 20

# Replicated anchors grow each block by about 1 / ANCHOR_RARITY.
ANCHOR_RARITY = 32

# Takes the payloads of consecutive blocks, the block sizes and each row's root, and returns the
# roots after merging similar rows in each block. A root is the lowest row index in its component.
ConnectFn = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def estimate_member_bytes(payload: Column | str) -> Column:
    return F.octet_length(payload).cast("long") + MEMBER_BYTES


def merge_similar_rows(
    block_sizes: np.ndarray,
    roots: np.ndarray,
    is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge similar rows in each block, vectorized across blocks, comparing adjacent rows first."""
    block_ends = np.repeat(np.cumsum(block_sizes), block_sizes)
    rows = np.arange(len(roots))
    block_starts = np.repeat(run_offsets(block_sizes)[:-1], block_sizes)
    for distance in range(1, block_sizes.max()):
        if (roots == block_starts).all():
            break
        rows = rows[rows + distance < block_ends[rows]]
        unlinked = rows[roots[rows] != roots[rows + distance]]
        if len(unlinked) and len(
            matched := unlinked[is_similar(unlinked, unlinked + distance)]
        ):
            roots = merge_components(roots, matched, matched + distance)
    return roots


def _relabel(df: DataFrame, connect_fn: ConnectFn, is_preferred: Column) -> DataFrame:
    """Assign one ``label`` per component in each block, from an ``is_preferred`` row if any."""

    def relabel_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "group", "block"):
            label_counts = table_run_lengths(table, "group", "block", "label")
            roots = np.repeat(run_offsets(label_counts)[:-1], label_counts)
            block_sizes = table_run_lengths(table, "group", "block")
            roots = connect_fn(table["payload"].combine_chunks(), block_sizes, roots)
            label_idx = table.schema.get_field_index("label")
            yield from table.set_column(
                label_idx, "label", table["label"].take(roots)
            ).to_batches()

    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), "group", "block")
        .sortWithinPartitions("group", "block", ~is_preferred, "label")
        .mapInArrow(relabel_partition, df.schema)
    )


def _build_unlinked_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that pair each non-core block with every later one and every core block."""
    core_bytes = F.max("weight")
    total_bytes = F.sum("weight")
    group_stats = checkpoint(
        members.groupBy("group", "label")
        .agg(F.sum(estimate_member_bytes("payload")).alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("label", "weight").alias("core"),
            F.ceil(core_bytes / block_bytes).alias("core_blocks"),
            F.ceil((total_bytes - core_bytes) / block_bytes).alias("stray_blocks"),
        )
        .where("stray_blocks > 0")
    )
    num_non_core = F.col("stray_blocks")
    in_core = F.col("label") == F.col("core")
    num_blocks = num_non_core + F.col("core_blocks")
    node_hash = F.xxhash64("node")
    other_block = F.col("other")
    own_block = F.when(
        in_core, num_non_core + F.pmod(node_hash, "core_blocks")
    ).otherwise(F.pmod(node_hash, num_non_core))
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_core, num_non_core).otherwise(num_blocks) - 1
    )
    tile_id = F.least(own_block, other_block) * num_blocks + F.greatest(
        own_block, other_block
    )
    return (
        lookup(members, group_stats, ["group"], spread=["node"])
        .withColumn("other", F.explode(F.array_remove(paired_blocks, own_block)))
        .select("group", tile_id.alias("block"), "node", "label", "payload")
    )


def build_similarity_edges(
    members: DataFrame, connect_fn: ConnectFn, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return edges ``(first, second)`` with the same components as each group's similar pairs.

    ``members`` has ``group``, ``node``, a binary ``payload`` and ``blocks``, which is the group's
    total ``estimate_member_bytes`` divided by ``block_bytes``, rounded up.
    """
    num_blocks = F.col("blocks")
    own_block = F.pmod(F.xxhash64("node"), "blocks")
    is_anchor = (num_blocks > 1) & (
        F.pmod(F.xxhash64("node", "group"), ANCHOR_RARITY * num_blocks) == 0
    )
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(own_block)
    )
    blocked = members.select(
        "group", "node", "payload", "blocks", F.explode(block_ids).alias("block")
    )
    labelled = _relabel(
        blocked.withColumn("label", F.col("node")), connect_fn, is_anchor
    )

    needs_tiling = (num_blocks > 1) & (F.col("block") == own_block)
    labelled, num_to_tile = checkpoint_and_count(
        labelled.withColumn("payload", F.when(needs_tiling, F.col("payload"))),
        needs_tiling.cast("int"),
    )
    edges = labelled.select("label", "node")
    if num_to_tile:
        tiles = _build_unlinked_tiles(labelled.where(needs_tiling), block_bytes)
        edges = edges.union(
            _relabel(tiles, connect_fn, F.lit(True)).select("label", "node")
        )
    return edges.toDF("first", "second").where("first != second")
