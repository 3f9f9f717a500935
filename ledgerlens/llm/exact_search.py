"""Exact top-k inner product search, using branch and bound on vertically partitioned vectors.

Following de Vries et al., "Efficient k-NN search on vertically decomposed data" (SIGMOD 2002),
scores are accumulated one block of dimensions at a time. The remaining dimensions can add at most
the product of the two vectors' remaining norms. Candidates whose upper bound is below a query's
k-th best score are pruned, and the rest are compacted before the next block.

Queries and candidates are hash-partitioned into blocks by ID, and each task searches one candidate
block for one query block. Nothing is broadcast or collected. Candidate blocks are searched in
rounds of increasing size, each using the scores from earlier rounds as thresholds, so the number of
matches that tasks emit grows logarithmically rather than linearly with the number of blocks.
"""

from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerlens.llm.arrays import to_padded_matrix, positions_in_runs, run_lengths
from ledgerlens.llm.vectors import top_k_per_group, rank_matches, select_valid_vectors
from ledgerlens.operators.skew import group_for_python_udf, get_shuffle_partitions
from ledgerlens.storage import checkpoint, checkpoint_and_count

# Vector components per block. The minimum applies only when splitting blocks for parallelism.
MAX_BLOCK_COMPONENTS = 1 << 21
MIN_BLOCK_COMPONENTS = 1 << 18

DIMENSION_BLOCKS = 8

# Each round multiplies the total number of candidate blocks searched by this factor.
WAVE_GROWTH = 8

# Number of queries and candidates scored together, sized to fit the CPU cache.
BATCH_QUERIES, STRIP_CANDIDATES = 64, 2048

# Switch from dense to sparse scoring once fewer than one in this many pairs remain.
SPARSITY_FACTOR = 16

# Slack added to the bound, relative to the largest possible score. Far exceeds any rounding error.
TOLERANCE = 1e-9


class Vertical(NamedTuple):
    """Vectors stored as one array per dimension block, with the norms remaining after each."""

    blocks: list[np.ndarray]
    remaining: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Vertical":
        blocks = np.array_split(np.ascontiguousarray(vectors.T), DIMENSION_BLOCKS)
        squared_norms = [
            np.square(block, dtype=float).sum(axis=0) for block in blocks[:0:-1]
        ]
        return cls(
            blocks,
            np.sqrt(np.cumsum([np.zeros(len(vectors)), *squared_norms], axis=0))[::-1],
        )

    def part(self, start: int, end: int) -> "Vertical":
        blocks = [block[:, start:end] for block in self.blocks]
        return Vertical(blocks, self.remaining[:, start:end])


def find_pairs_meeting_threshold(
    queries: Vertical, candidates: Vertical, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores of pairs meeting the query's threshold."""
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.remaining, candidates.remaining
    )
    active_idx = np.arange(candidates.remaining.shape[1])
    scores = 0
    for query_block, candidate_block, query_norms, candidate_norms in block_iter:
        scores = query_block.T @ candidate_block[:, active_idx] + scores
        is_viable = (
            np.outer(query_norms, candidate_norms[active_idx]) + scores
            >= thresholds[:, None]
        )
        if np.count_nonzero(is_viable) * SPARSITY_FACTOR < is_viable.size:
            break
        if not (is_active := is_viable.any(axis=0)).all():
            active_idx = active_idx[is_active]
            scores = scores[:, is_active]
            is_viable = is_viable[:, is_active]

    query_idx, candidate_idx = np.nonzero(is_viable)
    scores = scores[query_idx, candidate_idx]
    candidate_idx = active_idx[candidate_idx]
    for query_block, candidate_block, query_norms, candidate_norms in block_iter:
        scores += np.einsum(
            "ij,ij->j", query_block[:, query_idx], candidate_block[:, candidate_idx]
        )
        is_viable = (
            query_norms[query_idx] * candidate_norms[candidate_idx] + scores
            >= thresholds[query_idx]
        )
        query_idx = query_idx[is_viable]
        candidate_idx = candidate_idx[is_viable]
        scores = scores[is_viable]
    return query_idx, candidate_idx, scores


def _search_batch(
    queries: Vertical,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    slack: np.ndarray,
    candidates: Vertical,
    candidate_ids: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Scan the candidates in chunks of increasing size, raising the thresholds after each chunk."""
    boundaries = [0]
    while boundaries[-1] < len(candidate_ids):
        boundaries.append(
            boundaries[-1] + min(2 * boundaries[-1] + 2 * k, STRIP_CANDIDATES)
        )
    thresholds = thresholds.copy()
    top_k = [np.empty(0, int), np.empty(0, int), np.empty(0, queries.blocks[0].dtype)]
    for start, end in pairwise(boundaries):
        query_idx, candidate_idx, scores = find_pairs_meeting_threshold(
            queries, candidates.part(start, end), thresholds - slack
        )
        matches = query_idx, candidate_ids[start + candidate_idx], scores
        not_self = matches[1] != query_ids[query_idx]
        top_k = [
            np.concatenate([old, new[not_self]]) for old, new in zip(top_k, matches)
        ]
        top_idx = top_k_per_group(*top_k, k)
        top_k = [column[top_idx] for column in top_k]
        is_kth = positions_in_runs(run_lengths(top_k[0])) == k - 1
        thresholds[top_k[0][is_kth]] = top_k[2][is_kth]
    return [query_ids[top_k[0]], top_k[1], top_k[2]]


def search_tile(tile: pa.Table, k: int) -> pa.Table:
    """For each query in a tile, return the top ``k`` candidates scoring at least its ``floor``."""
    vectors = to_padded_matrix(tile["embedding"])
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    score_type = vectors.dtype
    norms = np.linalg.norm(vectors, axis=1)
    score_bounds = norms[is_query] * norms[~is_query].max(initial=0)
    if score_type == np.int64 and score_bounds.max(initial=0) >= 2**63:
        raise OverflowError(
            "inner products of these vectors do not fit 64-bit integers"
        )
    if score_bounds.max(initial=0) < 2**52:
        # In this range, integer partial sums are exact in doubles, which multiply much faster.
        vectors = vectors.astype(float, copy=False)
    # Put the largest-magnitude dimensions first so that the remaining norms shrink fastest.
    vectors = vectors[:, np.argsort(-np.abs(vectors).sum(axis=0), kind="stable")]
    queries = Vertical.of(vectors[is_query])
    candidates = Vertical.of(vectors[~is_query])
    query_ids = ids[is_query]
    thresholds = tile["floor"].to_numpy()[is_query]
    candidate_ids = ids[~is_query]

    results = [[ids[:0], ids[:0], np.empty(0, vectors.dtype)]]
    for start in range(0, len(query_ids), BATCH_QUERIES):
        end = start + BATCH_QUERIES
        batch = (
            values[start:end]
            for values in (query_ids, thresholds, TOLERANCE * score_bounds)
        )
        results.append(
            _search_batch(
                queries.part(start, end), *batch, candidates, candidate_ids, k
            )
        )
    query_id, vec_id, score = map(np.concatenate, zip(*results))
    return pa.table(
        {"query_id": query_id, "vec_id": vec_id, "score": score.astype(score_type)}
    )


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))


def _explode_range(start: int, end: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end - 1)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = MAX_BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, excluding its own ID.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if
    the ID or vector is null, or if the vector has a null or non-finite component. Duplicate IDs
    keep the vector that sorts first. Shorter vectors are zero-padded.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. The score is an exact long if all
        vectors are integral, otherwise a double. Ties go to the lower ID. A query returns all
        candidates if there are fewer than ``k``, and no rows if there are none.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    # Add a per-row overhead so that blocks of empty vectors are also bounded.
    row_size = F.size("embedding") + 8
    queries, total_query_size = checkpoint_and_count(
        select_valid_vectors(queries), row_size
    )
    candidates, total_candidate_size = checkpoint_and_count(
        select_valid_vectors(candidates), row_size
    )
    num_query_blocks = max(1, ceil(total_query_size / block_components))
    parallelism = min(
        get_shuffle_partitions(queries.sparkSession),
        total_candidate_size // MIN_BLOCK_COMPONENTS,
    )
    num_candidate_blocks = max(
        1,
        ceil(total_candidate_size / block_components),
        parallelism // num_query_blocks,
    )
    no_threshold = F.lit(float("-inf"))

    def search_blocks(bounded_queries: DataFrame, start: int, end: int) -> DataFrame:
        """Search candidate blocks ``[start, end)``, replicating rows to the other side's blocks."""
        vector_cols = "vec_id", F.col("embedding").cast(f"array<{score_type}>")
        query_cols = (
            _block_id(num_query_blocks),
            _explode_range(start, end),
            F.lit(True),
            F.coalesce("floor", no_threshold),
        )
        candidate_cols = (
            _explode_range(0, num_query_blocks),
            _block_id(num_candidate_blocks),
            F.lit(False),
            no_threshold,
        )
        round_candidates = candidates.where(
            _block_id(num_candidate_blocks).between(start, end - 1)
        )
        combined = bounded_queries.select(*query_cols, *vector_cols).union(
            round_candidates.select(*candidate_cols, *vector_cols)
        )
        tile_keys = "query_block", "candidate_block"
        tiles = group_for_python_udf(
            combined.toDF(*tile_keys, "is_query", "floor", "vec_id", "embedding"),
            tile_keys,
        )
        schema = f"query_id long, vec_id long, score {score_type}"
        return tiles.applyInArrow(lambda tile: search_tile(tile, k), schema)

    num_searched = max(1, parallelism // num_query_blocks)
    top_k = rank_matches(
        search_blocks(queries.withColumn("floor", no_threshold), 0, num_searched), k
    )
    while num_searched < num_candidate_blocks:
        top_k, end = checkpoint(top_k), min(
            num_searched * WAVE_GROWTH, num_candidate_blocks
        )
        thresholds = top_k.where(F.col("rank") == k).select(
            "query_id", F.col("score").cast("double")
        )
        bounded_queries = queries.join(
            thresholds.toDF("vec_id", "floor"), "vec_id", "left"
        )
        top_k = rank_matches(
            top_k.drop("rank").union(search_blocks(bounded_queries, num_searched, end)),
            k,
        )
        num_searched = end
    return top_k
