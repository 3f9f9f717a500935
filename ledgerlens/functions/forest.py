"""Isolation forest over amount and hour of day, fitted on a fixed-size sample.

Based on Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Each leaf covers a rectangle of
amounts and hours, so the forest flattens into a single score lookup table. Scoring a row takes
one binary search regardless of the number of trees.
"""

import math
from typing import NamedTuple

import numpy as np

HOURS = 24

# Path lengths are summed as integer multiples of this unit, so equal paths give equal scores.
PATH_UNIT = 1e-9


class Forest(NamedTuple):
    """A fitted forest stored as a score lookup table.

    ``scores[i, hour]`` applies to amounts that exceed exactly ``i`` of the sorted ``amount_splits``.
    """

    amount_splits: np.ndarray
    scores: np.ndarray

    def score(self, amounts: np.ndarray, hours: np.ndarray) -> np.ndarray:
        return self.scores[np.searchsorted(self.amount_splits, amounts), hours]


def expected_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of splits to isolate a point in nodes of the given ``sizes``."""
    num_others = np.maximum(sizes - 1, 1)
    estimate = 2 * (np.log(num_others) + np.euler_gamma) - 2 * num_others / sizes
    return np.where(sizes > 2, estimate, sizes - 1.0)


def _build_leaves(
    samples: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build all trees breadth-first. ``samples`` has shape (features, trees, points).

    Returns each leaf's lower bounds (exclusive), upper bounds (inclusive) and path length.
    """
    num_features, num_trees, sample_size = samples.shape
    max_depth = math.ceil(math.log2(sample_size))
    expected_lengths = expected_path_length(np.arange(1, sample_size + 1))
    points = samples.reshape(num_features, -1)
    node_ids = np.repeat(np.arange(num_trees), sample_size)
    lower, upper = np.full((num_features, num_trees), -np.inf), np.full(
        (num_features, num_trees), np.inf
    )
    leaves = []

    for depth in range(max_depth + 1):
        # Points that have already reached a leaf are assigned to a trailing sentinel node.
        num_nodes = lower.shape[1]
        mins, maxs = (
            np.full((num_features, num_nodes + 1), fill) for fill in (np.inf, -np.inf)
        )
        for feature, values in enumerate(points):
            np.minimum.at(mins[feature], node_ids, values)
            np.maximum.at(maxs[feature], node_ids, values)
        can_split = (mins < maxs)[:, :num_nodes]
        is_inner = can_split.any(axis=0) & (depth < max_depth)
        inner_ids, leaf_ids = np.flatnonzero(is_inner), np.flatnonzero(~is_inner)
        path_lengths = depth + expected_lengths[np.bincount(node_ids)[leaf_ids] - 1]
        leaves.append(
            (lower.take(leaf_ids, axis=1), upper.take(leaf_ids, axis=1), path_lengths)
        )
        if not inner_ids.size:
            break

        split_feature = (
            can_split.take(inner_ids, axis=1)
            + rng.random((num_features, inner_ids.size))
        ).argmax(axis=0)
        low = mins[split_feature, inner_ids]
        high = maxs[split_feature, inner_ids]
        split_value = low + (high - low) * rng.random(inner_ids.size)
        split_value = np.where(split_value < high, split_value, low)
        left_child = 2 * np.arange(inner_ids.size)
        lower, upper = (
            bounds.take(inner_ids.repeat(2), axis=1) for bounds in (lower, upper)
        )
        upper[split_feature, left_child] = lower[split_feature, left_child + 1] = (
            split_value
        )

        thresholds = np.full(mins.shape, np.inf)
        next_node = np.full(num_nodes + 1, 2 * inner_ids.size)
        thresholds[split_feature, inner_ids], next_node[inner_ids] = (
            split_value,
            left_child,
        )
        node_ids = next_node.take(node_ids) + (
            points > thresholds.take(node_ids, axis=1)
        ).any(axis=0)

    lower, upper, path_lengths = (
        np.concatenate(part, axis=-1) for part in zip(*leaves)
    )
    return lower, upper, path_lengths


def fit_forest(
    amounts: np.ndarray, hours: np.ndarray, trees: int, sample_size: int, seed: int
) -> Forest:
    """Fit an isolation forest. The result is deterministic for a given seed and input order."""
    sample_size = min(sample_size, len(amounts))
    if sample_size < 2:
        return Forest(np.empty(0), np.full((1, HOURS), 0.5))

    rng = np.random.default_rng(seed)
    if sample_size == len(amounts):
        indices = np.tile(np.arange(sample_size), (trees, 1))
    else:
        indices = np.stack(
            [rng.choice(len(amounts), sample_size, False) for _ in range(trees)]
        )
    lower, upper, path_lengths = _build_leaves(
        np.stack([amounts[indices], hours[indices]]), rng
    )

    # Add each leaf's path length to its rectangle using a 2D difference array and prefix sums.
    edges = np.unique(np.concatenate([lower[0], upper[0]]))
    top = np.searchsorted(edges, lower[0])
    bottom = np.searchsorted(edges, upper[0])
    left, right = (
        np.clip(np.floor(bounds[1]) + 1, 0, HOURS).astype(int)
        for bounds in (lower, upper)
    )
    path_units = np.rint(path_lengths / PATH_UNIT).astype(np.int64)
    deltas = np.zeros((len(edges), HOURS + 1), dtype=np.int64)
    for row, delta in (top, path_units), (bottom, -path_units):
        np.add.at(deltas, (row, left), delta)
        np.add.at(deltas, (row, right), -delta)
    mean_path_length = deltas.cumsum(axis=0).cumsum(axis=1)[:-1, :-1] * (
        PATH_UNIT / trees
    )

    scores = np.exp2(-mean_path_length / expected_path_length(np.array(sample_size)))
    # Round to nine decimal places to remove floating-point differences between CPUs.
    return Forest(edges[1:-1], scores.round(9))
