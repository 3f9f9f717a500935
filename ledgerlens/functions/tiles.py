"""Text similarity search within one bounded tile of an oversized join block.

The upper bound in ``similarity.may_score_above`` counts the characters that two texts share, which
is a dot product. One matrix multiplication therefore evaluates it for a whole chunk of rows, many
times faster than a join condition can pair by pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.functions.graph import merge_components
from ledgerlens.functions.similarity import (
    MAX_BATCH_PAIRS,
    PROFILE_DEPTH,
    TextBatch,
    character_counts,
)

CHUNK_ROWS = 256

# Only this many of the most frequent character-count features are compared. The rest are assumed
# to match, so the upper bound stays valid.
COMPARED_COUNTS = 94

# Allows for float32 summation error, so that the bound never prunes a valid pair.
TOLERANCE = 1e-4

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _build_bound_matrices(
    left: pa.Array, right: pa.Array, min_overlap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build two matrices whose product is negative for pairs that cannot reach ``min_overlap``."""

    def encode_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = character_counts(texts)
        return np.hstack(
            [counts > count for count in range(PROFILE_DEPTH)]
        ), counts.sum(axis=1)

    (left_bits, left_length), (right_bits, right_length) = encode_counts(
        left
    ), encode_counts(right)
    top_features = np.argsort(left_bits.sum(axis=0))[-COMPARED_COUNTS:]
    left_bits = left_bits[:, top_features]
    right_bits = right_bits[:, top_features]
    assumed_overlap = left_length - left_bits.sum(axis=1)
    left_matrix = np.column_stack(
        [left_bits, assumed_overlap - min_overlap * left_length, np.ones(len(left))]
    )
    right_matrix = np.column_stack(
        [right_bits, np.ones(len(right)), -min_overlap * right_length]
    )
    return left_matrix.astype(np.float32), right_matrix.astype(np.float32)


def _iter_row_chunks(num_rows: int) -> Iterator[slice]:
    """Yield row slices, starting small because one row connects all texts if they are similar."""
    start = 0
    while start < num_rows:
        stop = start + min(1 + 3 * start, CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def _iter_candidate_pairs(
    left: pa.Array, right: pa.Array, right_limits: np.ndarray, min_score: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs that pass the bound, with right indices ascending per left text."""
    min_overlap = (min_score + 0.5) / 200 - TOLERANCE
    left_matrix, right_matrix = _build_bound_matrices(left, right, min_overlap)
    left_length, right_length = (
        pc.utf8_length(texts).to_numpy() for texts in (left, right)
    )
    for chunk in _iter_row_chunks(len(left)):
        margins = right_matrix[: right_limits[chunk].max()] @ left_matrix[chunk].T
        candidates = np.flatnonzero(margins >= 0)
        for start in range(0, len(candidates), MAX_BATCH_PAIRS):
            right_idx, left_idx = np.divmod(
                candidates[start : start + MAX_BATCH_PAIRS], margins.shape[1]
            )
            left_idx += chunk.start
            long_enough = (
                right_length[right_idx] * (1 - min_overlap)
                >= left_length[left_idx] * min_overlap
            )
            is_eligible = long_enough & (right_idx < right_limits[left_idx])
            yield left_idx[is_eligible], right_idx[is_eligible]


def find_similar_pairs_in_tile(
    left: pa.Array,
    right: pa.Array,
    right_limits: np.ndarray,
    min_score: int,
    all_pairs: bool = True,
) -> Iterator[Pairs]:
    """Yield batches of left indices, right indices and scores for pairs above ``min_score``.

    Left text ``i`` is compared with the first ``right_limits[i]`` right texts. If ``all_pairs`` is
    false, pairs already in the same connected component are not scored. The remaining pairs form
    the same components and still include each text's first match.
    """
    texts = TextBatch(left, right)
    roots = np.arange(len(left) + len(right))
    for left_idx, right_idx in _iter_candidate_pairs(
        left, right, right_limits, min_score
    ):
        right_idx = right_idx + len(left)
        disconnected = roots[left_idx] != roots[right_idx]
        if not disconnected.any():
            continue
        left_idx = left_idx[disconnected]
        right_idx = right_idx[disconnected]
        scores = texts.scores(left_idx, right_idx)
        matches = np.flatnonzero(scores > min_score)
        if not all_pairs:
            component_pair_keys = (
                roots[left_idx[matches]] * len(roots) + roots[right_idx[matches]]
            )
            matches = matches[np.unique(component_pair_keys, return_index=True)[1]]
            roots = merge_components(roots, left_idx[matches], right_idx[matches])
        yield left_idx[matches], right_idx[matches] - len(left), scores[matches]


def drop_dominated_pairs(batches: Iterator[Pairs], left_count: int) -> Iterator[Pairs]:
    """Drop pairs whose left text scores higher with an earlier right text.

    Expects the all-pairs output of ``find_similar_pairs_in_tile``.
    """
    best_scores = np.zeros(left_count, np.int64)
    for left_idx, right_idx, scores in batches:
        order = np.argsort(left_idx, kind="stable")
        left_idx = left_idx[order]
        right_idx = right_idx[order]
        scores = scores[order]
        # Scores are below 128, so one running maximum over packed keys covers all left texts.
        packed_keys = left_idx * 128 + scores
        is_running_max = (packed_keys == np.maximum.accumulate(packed_keys)) & (
            scores >= best_scores[left_idx]
        )
        np.maximum.at(best_scores, left_idx, scores)
        yield left_idx[is_running_max], right_idx[is_running_max], scores[
            is_running_max
        ]
