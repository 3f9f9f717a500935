"""Brute-force reference implementations of the computations that SQL cannot express."""

import math
import random
import unicodedata
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import groupby

import numpy as np


@cache
def normal_form(description: str | None) -> str:
    runs = groupby(
        (description or "").lower(), lambda c: unicodedata.category(c)[0] in "LN"
    )
    return " ".join(sorted("".join(run) for is_word, run in runs if is_word))


@cache
def text_score(first: str, second: str) -> int:
    row = [0] * (len(second) + 1)
    for left in first:
        prev_row, row = row, [0]
        for j, right in enumerate(second):
            row.append(
                prev_row[j] + 1 if left == right else max(prev_row[j + 1], row[j])
            )
    return round(200 * row[-1] / max(len(first) + len(second), 1))


def score(ledger: dict, bank: dict) -> int:
    return text_score(
        normal_form(ledger["description"]), normal_form(bank["description"])
    )


def is_within_window(ledger: dict, bank: dict, days: int = 2) -> bool:
    has_timestamps = ledger["txn_ts"] is not None and bank["txn_ts"] is not None
    return (
        has_timestamps
        and abs((ledger["txn_ts"] - bank["txn_ts"]) // timedelta(days=1)) <= days
    )


def get_open_rows(rows: list[dict], other_rows: list[dict]) -> list[dict]:
    other_ids = {row["txn_id"] for row in other_rows} - {None}
    return [row for row in rows if row["txn_id"] not in other_ids]


def get_known_pairs(ledger: list[dict], bank: list[dict]) -> list[tuple[dict, dict]]:
    def index_by_unique_id(rows: list[dict]) -> dict[str, dict]:
        counts = Counter(row["txn_id"] for row in rows if row["txn_id"] is not None)
        return {row["txn_id"]: row for row in rows if counts[row["txn_id"]] == 1}

    bank_by_id = index_by_unique_id(bank)
    return [
        (row, bank_by_id[txn_id])
        for txn_id, row in index_by_unique_id(ledger).items()
        if txn_id in bank_by_id
    ]


def _expected_path_length(size: int) -> float:
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def compute_forest_scores(
    training: np.ndarray, points: np.ndarray, num_trees: int = 100
) -> np.ndarray:
    """Return isolation forest scores for ``points``, building trees recursively with a separate seed."""
    rng = random.Random(7)
    sample_size = min(256, len(training))
    path_lengths = np.zeros(len(points))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(sample.min(axis=0) < sample.max(axis=0))
        if depth >= math.ceil(math.log2(sample_size)) or not splittable_features.size:
            path_lengths[indices] += depth + _expected_path_length(len(sample))
            return
        feature = rng.choice(splittable_features.tolist())
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for is_left in True, False:
            mask = (points[indices, feature] <= threshold) == is_left
            grow_tree(
                sample[(sample[:, feature] <= threshold) == is_left],
                indices[mask],
                depth + 1,
            )

    for _ in range(num_trees):
        grow_tree(
            training[rng.sample(range(len(training)), sample_size)],
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / num_trees / _expected_path_length(sample_size))
