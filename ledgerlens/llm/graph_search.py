"""Approximate nearest neighbours by greedy beam search over a ``NeighbourGraph``.

Each query keeps a beam of the nearest nodes visited so far. Every hop probes the unvisited
neighbours of the nodes just added to the beam. Probes are shuffled to the block that stores the
node and scored against the original vector, so the graph is never broadcast or collected.

The required beam width depends on the distribution and number of vectors. Exact search on a sample
of the queries provides ground truth, and the beam is widened until it reaches the target recall.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    run_offsets,
    run_lengths,
)
from ledgerlens.llm.exact_search import top_inner_products
from ledgerlens.llm.frames import int_div
from ledgerlens.llm.neighbour_graph import (
    BLOCK_NODES,
    NeighbourGraph,
    select_nonzero_vectors,
)
from ledgerlens.llm.vectors import rank_matches
from ledgerlens.operators.skew import HotKeys, group_for_python_udf, lookup, piece_rows
from ledgerlens.storage import checkpoint, checkpoint_and_count, checkpoint_iteration

# Minimum number of entry points per search, in addition to the query's own node if it has one.
ENTRIES = 64

# Number of queries sampled to measure recall, and the tolerance for treating cosines as tied.
SAMPLE_QUERIES = 256
ROUNDING = 1e-12

# Approximate minimum number of beams per file in the checkpoint written after each hop.
BEAMS_PER_FILE = 16

# Spark deserializes both double arrays on every sort comparison. Sorting by their hash first
# limits array comparisons to those that are likely to be equal.
VECTOR_KEY = ["hash", "embedding"]

# ``probes`` holds the nodes to score next, in one list per block.
BEAMS_SCHEMA = """query_id long, embedding array<double>, nodes array<long>, scores array<double>,
    seen array<long>, probes array<array<long>>"""
ANSWERS_SCHEMA = "query_id long, node long, score double, neighbours array<long>"


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to prevent overflow without changing cosine similarity."""
    return np.ldexp(
        vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists, recursive=True).to_numpy()


def _with_embedding_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hash", F.xxhash64("embedding"))


def score_probes(probes: pa.Table, block: pa.Table, limit: int) -> pa.Table:
    """Score one block's probed nodes and return each query's top ``limit`` above its ``floor``."""
    block = block.sort_by("node")
    node_vectors = _rescale_vectors(to_padded_matrix(block["embedding"]))
    query_vectors = _rescale_vectors(
        to_padded_matrix(probes["embedding"], node_vectors.shape[1])
    )
    norms = np.sqrt((node_vectors * node_vectors).sum(axis=1))
    thresholds = probes["floor"].to_numpy()
    probed_nodes = probes["probed"].to_numpy()
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for i, (query, threshold, nodes) in enumerate(
        zip(query_vectors, thresholds, probed_nodes)
    ):
        node_idx = nodes % BLOCK_NODES
        dot_products = np.einsum(
            "ij,j->i", node_vectors[node_idx], query[: node_vectors.shape[1]]
        )
        scores = dot_products / (norms[node_idx] * np.sqrt((query * query).sum()))
        top_idx = np.flatnonzero(scores > threshold)
        top_idx = top_idx[np.argsort(-scores[top_idx], kind="stable")[:limit]]
        results.append((np.full(len(top_idx), i), node_idx[top_idx], scores[top_idx]))
    query_idx, node_idx, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": probes["query_id"].take(query_idx),
            "node": block["node"].take(node_idx),
            "score": scores,
            "neighbours": block["neighbours"].take(node_idx),
        }
    )


def update_beam(beam: pa.Table, candidates: pa.Table, width: int) -> pa.Table:
    """Merge top candidates into a query's beam and queue their unvisited neighbours as probes."""
    beam_nodes = _flatten_to_numpy(beam["nodes"])
    nodes = np.concatenate([beam_nodes, candidates["node"].to_numpy()])
    scores = np.concatenate(
        [_flatten_to_numpy(beam["scores"]), candidates["score"].to_numpy()]
    )
    top_idx = np.lexsort([nodes, -scores])[:width]
    visited = np.concatenate(
        [_flatten_to_numpy(beam["seen"]), _flatten_to_numpy(beam["probes"])]
    )
    frontier = np.sort(
        _flatten_to_numpy(
            candidates["neighbours"].take(
                top_idx[top_idx >= len(beam_nodes)] - len(beam_nodes)
            )
        )
    )
    frontier = frontier[
        (np.diff(frontier, prepend=-1) > 0) & ~np.isin(frontier, visited)
    ]
    block_offsets = run_offsets(run_lengths(frontier // BLOCK_NODES)).astype(np.int32)
    list_columns = {
        "nodes": nodes[top_idx],
        "scores": scores[top_idx],
        "seen": visited if len(frontier) else frontier,
        "probes": pa.ListArray.from_arrays(block_offsets, frontier),
    }
    updated_beam = beam.select(["query_id", "embedding"])
    for name, values in list_columns.items():
        updated_beam = updated_beam.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], values)
        )
    return updated_beam


def _init_beams(
    graph: NeighbourGraph, queries: DataFrame, num_entry_points: int
) -> DataFrame:
    """Create empty beams with entry points as their first probes.

    Node IDs are assigned randomly, so any contiguous range of them is a random sample.
    """
    first = (
        F.pmod(F.xxhash64("query_id"), F.lit(graph.size // num_entry_points))
        * num_entry_points
    )
    last = first + (num_entry_points - 1)
    query_node = F.col("node")
    entry_points = F.transform(
        F.sequence(first - first % BLOCK_NODES, last, F.lit(BLOCK_NODES)),
        lambda start: F.sequence(
            F.greatest(start, first), F.least(start + BLOCK_NODES - 1, last)
        ),
    )
    probes = F.when(
        ~query_node.between(first, last),
        F.concat(entry_points, F.array(F.array(query_node))),
    )
    query_vectors = queries.withColumnRenamed("vec_id", "query_id")
    node_vectors = graph.nodes.select("embedding", "node")
    return lookup(
        _with_embedding_hash(query_vectors),
        _with_embedding_hash(node_vectors),
        VECTOR_KEY,
        "left",
        ["query_id"],
    ).select(
        "query_id",
        "embedding",
        F.array().cast("array<long>").alias("nodes"),
        F.array().cast("array<double>").alias("scores"),
        F.array().cast("array<long>").alias("seen"),
        probes.otherwise(entry_points).alias("probes"),
    )


def _expand_beams(
    graph: NeighbourGraph, beams: DataFrame, width: int, skewed: bool
) -> DataFrame:
    threshold = F.coalesce(F.get("scores", width - 1), F.lit(float("-inf"))).alias(
        "floor"
    )
    probes = beams.select(
        "query_id", "embedding", threshold, F.explode("probes").alias("probed")
    )
    probes = probes.withColumn("block", int_div(F.col("probed")[0], BLOCK_NODES))
    (hot_keys,) = HotKeys.find(["block"], probes, skewed=skewed)
    # Blocks are random samples of the nodes, so a beam is spread roughly evenly across them.
    limit = min(width, ceil(2 * width * BLOCK_NODES / graph.size) + 8)
    scored_probes = (
        group_for_python_udf(
            hot_keys.scatter(probes, ["query_id"], "lane"), ["block", "lane"]
        )
        .cogroup(
            group_for_python_udf(
                hot_keys.replicate(graph.nodes, "lane"), ["block", "lane"]
            )
        )
        .applyInArrow(
            lambda block_probes, block: score_probes(block_probes, block, limit),
            ANSWERS_SCHEMA,
        )
    )
    return (
        group_for_python_udf(beams, ["query_id"])
        .cogroup(group_for_python_udf(scored_probes, ["query_id"]))
        .applyInArrow(
            lambda beam, candidates: update_beam(beam, candidates, width), BEAMS_SCHEMA
        )
    )


def _extract_matches(graph: NeighbourGraph, beams: DataFrame, k: int) -> DataFrame:
    """Map each beam's top nodes to vector IDs, taking ``k + 1`` to allow for a self-match."""
    top_nodes = beams.select(
        "query_id",
        F.get("scores", k).alias("least"),
        F.inline(F.arrays_zip("nodes", "scores")),
    ).where("least IS NULL OR scores >= least")
    vector_window = Window.partitionBy(VECTOR_KEY).orderBy("vec_id")
    node_vec_ids = (
        _with_embedding_hash(graph.vectors)
        .withColumn("place", F.row_number().over(vector_window))
        .where(F.col("place") <= k + 1)
        .join(_with_embedding_hash(graph.nodes), VECTOR_KEY)
        .select("node", "vec_id")
    )
    matches = top_nodes.selectExpr("query_id", "nodes AS node", "scores AS score")
    return lookup(matches, node_vec_ids, ["node"], spread=["query_id"]).where(
        "vec_id != query_id"
    )


def _beam_search(
    graph: NeighbourGraph,
    queries: DataFrame,
    num_queries: int,
    k: int,
    width: int,
    num_entry_points: int,
) -> DataFrame:
    """Expand beams until no probes remain. Terminates because no query probes a node twice."""
    pending_size = F.size("probes")
    num_files = num_queries // BEAMS_PER_FILE + 1
    skewed = num_queries > piece_rows(queries.sparkSession)
    beams, num_pending = checkpoint_and_count(
        _init_beams(graph, queries, num_entry_points), pending_size
    )
    while num_pending:
        beams, num_pending = checkpoint_iteration(
            _expand_beams(graph, beams, width, skewed).coalesce(num_files), pending_size
        )
    return checkpoint(rank_matches(_extract_matches(graph, beams, k), k))


def _exact_sample(graph: NeighbourGraph, queries: DataFrame, k: int) -> DataFrame:
    """Return each sampled query's exact neighbour count (``due``) and lowest cosine (``least``)."""

    @F.arrow_udf("array<double>")
    def l2_normalize(embeddings: pa.Array) -> pa.Array:
        vectors = _rescale_vectors(to_padded_matrix(embeddings))
        return to_list_array(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    sample = queries.orderBy(F.xxhash64("vec_id", F.lit("sample")), "vec_id").limit(
        SAMPLE_QUERIES
    )
    normalized_dfs = (
        df.withColumn("embedding", l2_normalize("embedding"))
        for df in (sample, graph.vectors)
    )
    return checkpoint(
        top_inner_products(*normalized_dfs, k)
        .groupBy("query_id")
        .agg(F.count("*").alias("due"), F.min("score").alias("least"))
    )


def _recall_lower_bound(matches: DataFrame, ground_truth: DataFrame) -> float:
    """Return mean recall on an ``_exact_sample`` minus two standard errors, or 1 if it is empty."""
    hits = F.count_if(F.col("score") >= F.col("least") - ROUNDING)
    return (
        ground_truth.join(matches, "query_id", "left")
        .groupBy("query_id", "due")
        .agg((hits / F.col("due")).alias("recall"))
        .selectExpr(
            "coalesce(avg(recall) - 2 * sqrt(try_divide(var_pop(recall), count(*))), 1)"
        )
        .first()[0]
    )


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 288,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return the approximate ``k`` nearest indexed vectors for each query, excluding its own ID.

    ``queries`` follow the input rules of ``build_neighbour_graph`` and need not be indexed. The
    beam width starts at ``beam`` and doubles until recall on a query sample reaches ``min_recall``.
    The number of entry points doubles too, covering parts of the graph that are unreachable by
    edges, and eventually every node.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
        similarity of the original vectors. Ties go to the lower ID. A query returns all candidates
        if there are fewer than ``k``, and no rows if there are none.
    """
    if not graph.size:
        schema = "query_id long, rank int, vec_id long, score double"
        return queries.sparkSession.createDataFrame([], schema)
    queries, num_queries = checkpoint_and_count(select_nonzero_vectors(queries))
    ground_truth = _exact_sample(graph, queries, k)
    width = max(beam, k + 1)
    num_entry_points = min(ENTRIES, graph.size)
    while True:
        matches = _beam_search(graph, queries, num_queries, k, width, num_entry_points)
        if (
            num_entry_points == graph.size
            or _recall_lower_bound(matches, ground_truth) >= min_recall
        ):
            return matches
        width = 2 * width
        num_entry_points = min(2 * num_entry_points, graph.size)
