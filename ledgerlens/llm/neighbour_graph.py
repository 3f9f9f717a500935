"""Build a k-nearest-neighbour graph by cosine similarity using NN-descent.

Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity
measures" (WWW 2011): a neighbour's neighbour is likely to be a neighbour. Starting from random
edges, each iteration self-joins the graph to compare the forward and reverse neighbours of every
node (the *host*) with one another. A node replaces its worst neighbour when it finds a closer one.

Identical vectors are deduplicated into one node. A hub's neighbours are salted across tasks and
compared in chunks of bounded size, so an iteration is linear in the number of edges. Iterations
shuffle only 8-bit quantized codes of the vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import (
    to_binary,
    to_padded_matrix,
    run_offsets,
    from_binary,
    positions_in_runs,
    run_lengths,
    hash_uint64,
    rebatch_by_key,
)
from ledgerlens.llm.frames import add_row_index, int_div
from ledgerlens.llm.vectors import top_k_per_group, select_valid_vectors
from ledgerlens.operators.skew import (
    MAX_PIECES,
    HotKeys,
    group_for_python_udf,
    piece_rows,
    get_shuffle_partitions,
)
from ledgerlens.storage import checkpoint, checkpoint_iteration

BLOCK_NODES = 4096

# Approximate maximum nodes per task in the hash join that looks up each edge's destination.
JOINED_NODES = 16_384

# Number of nearest candidates each node proposes per chunk. The first iteration proposes only one,
# because any candidate improves on the initial random edges.
PROPOSALS = 2


@dataclass(frozen=True)
class NeighbourGraph:
    """A checkpointed index over ``size`` distinct vectors.

    Attributes:
        nodes: ``node``, numbered from 0 in random order, its ``embedding``, and its
            ``neighbours``, nearest first.
        vectors: Every indexed ``vec_id`` with its ``embedding``.
    """

    nodes: DataFrame
    vectors: DataFrame
    size: int


def select_nonzero_vectors(rows: DataFrame) -> DataFrame:
    """Cast embeddings to doubles, drop zero vectors and apply ``select_valid_vectors``."""
    vectors = rows.select("vec_id", F.col("embedding").cast("array<double>"))
    return select_valid_vectors(vectors.where(F.exists("embedding", lambda x: x != 0)))


def encode(vectors: np.ndarray) -> np.ndarray:
    return (
        (vectors / abs(vectors).max(axis=1, keepdims=True) * 127)
        .round()
        .astype(np.int8)
    )


def local_join(
    neighbours: pa.Table, chunk_size: int, num_proposals: int
) -> pa.RecordBatch:
    """Return candidate edges ``(node, other, score)`` between the neighbours of each host."""
    salted_keys = neighbours["venue"].to_numpy()
    node_ids = neighbours["node"].to_numpy()
    is_new = neighbours["fresh"].to_numpy()
    min_scores = neighbours["floor"].to_numpy()
    codes = (
        from_binary(neighbours["code"], np.int8)
        .reshape(len(neighbours), -1)
        .astype(np.float32)
    )
    inv_norms = 1 / np.linalg.norm(codes, axis=1)

    # Deduplicate mutual neighbours, which may appear as both a forward and a reverse edge.
    host_ids = salted_keys // MAX_PIECES
    order = np.lexsort(
        [
            ~is_new,
            hash_uint64((node_ids + (host_ids << 20)).view(np.uint64)),
            salted_keys,
        ]
    )
    order = order[run_offsets(run_lengths(host_ids[order], node_ids[order]))[:-1]]
    group_sizes = run_lengths(salted_keys[order])
    chunk_counts = -(-group_sizes // chunk_size)
    slot, chunk = np.divmod(
        positions_in_runs(group_sizes), np.repeat(chunk_counts, group_sizes)
    )
    row_idx = np.full((chunk_counts.sum(), slot.max() + 1), -1)
    row_idx[chunk + np.repeat(run_offsets(chunk_counts)[:-1], group_sizes), slot] = (
        order
    )

    valid_mask = row_idx >= 0
    new_mask = is_new[row_idx]
    chunk_codes = codes[row_idx]
    scores = chunk_codes @ chunk_codes.transpose(0, 2, 1).copy()
    scores *= inv_norms[row_idx][:, :, None] * inv_norms[row_idx][:, None, :]
    # Skip pairs of old neighbours, which were compared in an earlier iteration.
    is_new_pair = (new_mask[:, :, None] | new_mask[:, None, :]) & ~np.eye(
        row_idx.shape[1], dtype=bool
    )
    scores[~(is_new_pair & valid_mask[:, None, :])] = -np.inf

    chunk, slot = np.nonzero(valid_mask)
    pairs = []
    for _ in range(num_proposals):
        nearest = scores.argmax(axis=2)
        best_slot = nearest[chunk, slot]
        src = row_idx[chunk, slot]
        dst = row_idx[chunk, best_slot]
        score = scores[chunk, slot, best_slot]
        # Also emit the reverse edge, unless the two nodes selected each other.
        needs_reverse = nearest[chunk, best_slot] != slot
        pairs += (src, dst, score), (
            dst[needs_reverse],
            src[needs_reverse],
            score[needs_reverse],
        )
        scores[chunk, slot, best_slot] = scores[chunk, best_slot, slot] = -np.inf
    src, dst, score = map(np.concatenate, zip(*pairs))
    is_better = score > min_scores[src]
    return pa.record_batch(
        {
            "node": node_ids[src[is_better]],
            "other": node_ids[dst[is_better]],
            "score": score[is_better],
        }
    )


def update_neighbours(nodes: pa.Table, candidates: pa.Table, degree: int) -> pa.Table:
    """Merge candidates into each node's top ``degree`` neighbours, marking new ones ``fresh``."""
    nodes = nodes.sort_by("node")
    node_ids = nodes["node"].to_numpy()
    existing_src = np.repeat(
        node_ids, pc.list_value_length(nodes["neighbours"]).to_numpy()
    )
    src = np.concatenate([existing_src, candidates["node"]]) - node_ids[0]
    dst = np.concatenate([pc.list_flatten(nodes["neighbours"]), candidates["other"]])
    scores = np.concatenate([pc.list_flatten(nodes["scores"]), candidates["score"]])

    edge_idx = np.flatnonzero(scores > -np.inf)
    edge_idx = edge_idx[
        np.unique(dst[edge_idx] * BLOCK_NODES + src[edge_idx], return_index=True)[1]
    ]
    edge_idx = edge_idx[
        top_k_per_group(src[edge_idx], dst[edge_idx], scores[edge_idx], degree)
    ]
    offsets = run_offsets(np.bincount(src[edge_idx], minlength=len(nodes))).astype(
        np.int32
    )
    list_columns = {
        "neighbours": dst[edge_idx],
        "scores": scores[edge_idx],
        "fresh": edge_idx >= len(existing_src),
    }
    for name, values in list_columns.items():
        column = pa.ListArray.from_arrays(offsets, values)
        nodes = nodes.set_column(nodes.schema.get_field_index(name), name, column)
    return nodes


def _build_local_join_input(nodes: DataFrame, size: int, degree: int) -> DataFrame:
    """Emit each node, with its code and worst score, for every host it shares an edge with.

    ``venue`` packs the host and its salt (``lane``) into one number, so Spark can use radix sort.
    """
    spark = nodes.sparkSession
    min_score = F.coalesce(
        F.get("scores", degree - 1), F.lit(float("-inf")).cast("float")
    )
    nodes = nodes.withColumn("floor", min_score).withColumnRenamed("fresh", "marks")
    edges = nodes.select("*", F.posexplode("neighbours").alias("place", "host"))
    edges = edges.select(
        "node", "host", F.get("marks", "place").alias("fresh"), "floor", "code"
    )
    (hot_keys,) = HotKeys.find(["host"], edges, skewed=size > piece_rows(spark))
    base_key = F.col("host") * MAX_PIECES
    salted_key = (base_key + F.col("lane")).alias("venue")
    value_cols = ("node", "fresh", "floor", "code")

    reverse_edges = hot_keys.scatter(edges, ["node"], "lane").select(
        salted_key, *value_cols
    )
    dst_nodes = hot_keys.replicate(nodes.withColumn("host", F.col("node")), "lane")
    dst_nodes = dst_nodes.select(
        salted_key, "node", "floor", "code", "neighbours", "marks"
    )
    num_partitions = max(get_shuffle_partitions(spark), size // JOINED_NODES + 1)
    forward_edges = (
        reverse_edges.selectExpr("venue", "node AS host", "fresh")
        .repartition(num_partitions, "venue")
        .join(
            dst_nodes.repartition(num_partitions, "venue").hint("shuffle_hash"), "venue"
        )
    )
    # Most neighbours are mutual. Skip a node if its own edge already sends it to salt 0 of the
    # host with an equal or higher ``fresh`` flag.
    own_edge_is_new = F.get(
        "marks", F.array_position("neighbours", F.col("host")).cast("int") - 1
    )
    is_redundant = (F.col("lane") == 0) & (
        own_edge_is_new >= F.col("fresh")
    ).eqNullSafe(True)
    forward_edges = hot_keys.scatter(forward_edges, ["node"], "lane").where(
        ~is_redundant
    )
    return reverse_edges.union(forward_edges.select(base_key, *value_cols))


def _nn_descent_step(
    nodes: DataFrame, size: int, degree: int, num_proposals: int
) -> DataFrame:
    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for neighbours in rebatch_by_key(batches, "venue"):
            yield local_join(neighbours, 2 * degree, num_proposals)

    candidates = (
        _build_local_join_input(nodes, size, degree)
        .repartition(get_shuffle_partitions(nodes.sparkSession), "venue")
        .sortWithinPartitions("venue")
        .mapInArrow(generate_candidates, "node long, other long, score float")
        .withColumn("block", int_div("node", BLOCK_NODES))
    )
    return (
        group_for_python_udf(nodes, ["block"])
        .cogroup(group_for_python_udf(candidates, ["block"]))
        .applyInArrow(
            lambda left, right: update_neighbours(left, right, degree),
            nodes.schema.toNullable(),
        )
    )


def build_neighbour_graph(
    rows: DataFrame, degree: int = 32, tolerance: float = 0.01, seed: int = 0
) -> NeighbourGraph:
    """Index ``rows`` (``vec_id``, ``embedding``); other columns are ignored.

    Rows with a null ID, or a vector that is null, zero or has a null or non-finite component, are
    dropped. For duplicate IDs, the lowest vector is kept. Shorter vectors are padded with zeros.

    NN-descent stops once an iteration replaces at most the fraction ``tolerance`` of the edges.
    It always converges, because an edge is only replaced by a closer one. Each iteration is
    checkpointed, so losing an executor recomputes at most part of one.
    """
    vectors = checkpoint(select_nonzero_vectors(rows))
    (dimensions,) = vectors.agg(F.max(F.size("embedding"))).first()
    random_order = [F.xxhash64("embedding", F.lit(seed)), "embedding"]
    indexed, size = add_row_index(
        vectors.select("embedding").distinct(), random_order, "node"
    )

    @F.arrow_udf("binary")
    def quantize(embeddings: pa.Array) -> pa.Array:
        codes = encode(to_padded_matrix(embeddings, dimensions))
        return to_binary(codes.ravel(), np.full(len(codes), dimensions))

    random_neighbours = F.transform(
        F.sequence(F.lit(1), F.lit(degree)),
        lambda i: F.pmod(F.xxhash64("node", i), F.lit(max(size, 1))),
    )
    # Partitions beyond the number of blocks would be stored empty, and each read by several tasks.
    num_blocks = size // BLOCK_NODES + 1
    nodes = indexed.coalesce(num_blocks).select(
        int_div("node", BLOCK_NODES).alias("block"),
        "node",
        quantize("embedding").alias("code"),
        random_neighbours.alias("neighbours"),
        F.array_repeat(F.lit(float("-inf")).cast("float"), degree).alias("scores"),
        F.array_repeat(F.lit(True), degree).alias("fresh"),
    )
    new_edge_count = F.size(F.array_remove("fresh", False))
    for iteration in count():
        updated_nodes = _nn_descent_step(
            nodes, size, degree, PROPOSALS if iteration else 1
        )
        nodes, num_updates = checkpoint_iteration(
            updated_nodes.coalesce(num_blocks), new_edge_count
        )
        if num_updates <= tolerance * size * degree:
            break
    # Iterations need only the quantized codes, so join the full embeddings back at the end.
    nodes = nodes.join(indexed, "node").select(
        "block", "node", "embedding", "neighbours"
    )
    checkpointed, _ = checkpoint_iteration(nodes, F.lit(1))
    return NeighbourGraph(checkpointed, vectors, size)
