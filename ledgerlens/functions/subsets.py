"""Subset-sum search over a bounded list of amounts."""

from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa

MAX_PIECES = 4

# Batch size limit for generating pairs of amounts.
COUPLES_AT_ONCE = 1 << 21

# Leading amounts to try before a full search. If solutions are common, one of these starts one.
QUICK_TRIES = 6

# Odd multiplier for multiplicative hashing: the top bits of the product are the hash.
SCATTER = np.int64(0x61C8864680B583EB)

# Subsets of one or two amounts, as one index array per member, with the smaller member first.
Parts = tuple[np.ndarray, ...]

SOLUTIONS = pa.schema(
    dict.fromkeys(["payment", "row_id", "units", "pieces"], pa.int64())
)


def _iter_pairs_in_range(
    sorted_amounts: np.ndarray, least: np.ndarray, most: np.ndarray
) -> Iterator[Parts]:
    """Pair each amount with the preceding ones between its ``least`` and ``most``, in batches."""
    starts = sorted_amounts.searchsorted(least)
    counts = (
        np.minimum(
            sorted_amounts.searchsorted(most, "right"), np.arange(len(sorted_amounts))
        )
        - starts
    )
    if not len(paired := np.flatnonzero(counts > 0)):
        return
    batch_ids = np.cumsum(counts[paired]) // COUPLES_AT_ONCE
    for larger in np.split(paired, np.flatnonzero(np.diff(batch_ids)) + 1):
        sizes = counts[larger]
        offsets = np.repeat(starts[larger] + sizes - np.cumsum(sizes), sizes)
        yield np.arange(len(offsets)) + offsets, np.repeat(larger, sizes)


def _prefilter_indices(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of ``values`` that occur in ``targets``, with some false positives."""
    bits = len(targets).bit_length() + 4
    bitmap = np.zeros(1 << bits, bool)
    bitmap[targets * SCATTER >> 64 - bits] = True
    return np.flatnonzero(bitmap[values * SCATTER >> 64 - bits])


def _find_solution_members(
    sorted_amounts: np.ndarray, target: int, size: int
) -> np.ndarray:
    """Return a mask of the amounts in any subset of ``size`` (3 or 4) that sums to ``target``.

    The two largest members must cover their proportional share of the target, which prunes most
    pairs. The remainder is looked up among the single amounts or pairs that precede them.
    """
    is_member = np.zeros(len(sorted_amounts), bool)
    complements = target - sorted_amounts
    for upper in _iter_pairs_in_range(
        sorted_amounts,
        complements // (size - 1),
        complements - sorted_amounts[: size - 2].sum(),
    ):
        remainders = complements[upper[1]] - sorted_amounts[upper[0]]
        pairs = _iter_pairs_in_range(
            sorted_amounts,
            remainders.min() - sorted_amounts,
            remainders.max() - sorted_amounts,
        )
        for lower in pairs if size == 4 else [(np.arange(len(sorted_amounts)),)]:
            sums = sum(sorted_amounts[member] for member in lower)
            lower_idx = _prefilter_indices(sums, remainders)
            upper_idx = _prefilter_indices(remainders, sums[lower_idx])
            unique_sums, sum_ids = np.unique(
                np.append(sums[lower_idx], remainders[upper_idx]), return_inverse=True
            )
            lower_sum_ids = sum_ids[: len(lower_idx)]
            upper_sum_ids = sum_ids[len(lower_idx) :]
            first_end = np.full(len(unique_sums), len(sorted_amounts))
            last_start = np.zeros(len(unique_sums), int)
            np.minimum.at(first_end, lower_sum_ids, lower[-1][lower_idx])
            np.maximum.at(last_start, upper_sum_ids, upper[0][upper_idx])
            lower_idx = lower_idx[lower[-1][lower_idx] < last_start[lower_sum_ids]]
            upper_idx = upper_idx[upper[0][upper_idx] > first_end[upper_sum_ids]]
            for parts, matched in (lower, lower_idx), (upper, upper_idx):
                for member in parts:
                    is_member[member[matched]] = True
    return is_member


def _iter_start_candidates(
    sorted_amounts: np.ndarray, positions: np.ndarray, target: int, size: int
) -> Iterator[int]:
    """Yield indices of the amounts that may start the earliest solution, in ``positions`` order."""
    if size == 3:
        yield from np.argsort(positions)[:QUICK_TRIES]
    first_occurrences = sorted_amounts.searchsorted(
        sorted_amounts[_find_solution_members(sorted_amounts, target, size)]
    )
    if len(first_occurrences):
        yield first_occurrences[positions[first_occurrences].argmin()]


def _find_earliest_subset_of_size(
    sorted_amounts: np.ndarray, positions: np.ndarray, target: int, size: int
) -> list[int]:
    if size == 2:
        larger = np.arange(*sorted_amounts.searchsorted([(target + 1) // 2, target]))
        smaller = sorted_amounts.searchsorted(target - sorted_amounts[larger])
        is_match = (smaller < larger) & (
            sorted_amounts[smaller] + sorted_amounts[larger] == target
        )
        pairs = zip(
            positions[smaller[is_match]].tolist(), positions[larger[is_match]].tolist()
        )
        return min(map(sorted, pairs), default=[])
    for first in _iter_start_candidates(sorted_amounts, positions, target, size):
        is_later = positions > positions[first]
        rest = _find_earliest_subset_of_size(
            sorted_amounts[is_later],
            positions[is_later],
            target - sorted_amounts[first],
            size - 1,
        )
        if rest:
            return [int(positions[first]), *rest]
    return []


def find_earliest_subset(amounts: np.ndarray, target: int) -> list[int]:
    """Return the positions of two to four positive amounts that sum to ``target``.

    The smallest subset is chosen, with ties broken lexicographically by position.
    """
    positions = np.flatnonzero(amounts < target)
    positions = positions[np.argsort(amounts[positions], kind="stable")]
    is_excess_duplicate = (
        amounts[positions[MAX_PIECES:]] == amounts[positions[:-MAX_PIECES]]
    )
    positions = np.delete(positions, np.flatnonzero(is_excess_duplicate) + MAX_PIECES)
    for size in range(2, min(MAX_PIECES, len(positions)) + 1):
        if subset := _find_earliest_subset_of_size(
            amounts[positions], positions, target, size
        ):
            return subset
    return []


def find_shortest_run(amounts: np.ndarray, times: np.ndarray, target: int) -> list[int]:
    """Return the positions of the shortest run of positive amounts that sums to ``target``.

    A run is consecutive in time. Ties are broken lexicographically by sorted positions.
    """
    order = np.argsort(times, kind="stable").tolist()
    end_by_prefix_sum = {
        total: end
        for end, total in enumerate(accumulate(amounts[order].tolist(), initial=0))
    }
    runs = [
        (start, end_by_prefix_sum[total + target])
        for total, start in end_by_prefix_sum.items()
        if total + target in end_by_prefix_sum
    ]
    min_length = min((end - start for start, end in runs), default=0)
    return min(
        (sorted(order[start:end]) for start, end in runs if end - start == min_length),
        default=[],
    )


def match_split_payment_batches(
    batches: Iterator[pa.RecordBatch], runs: bool
) -> Iterator[pa.RecordBatch]:
    """Match each of a row's ``payments`` to a subset of its in-range ``pieces`` with the same sum.

    Both lists are sorted; see ``operators.split_payments``.
    """
    for batch in batches:
        matches = []
        for payments, pieces in zip(batch["payments"], batch["pieces"]):
            row_id, units, times, lane, reach = (
                field.to_numpy() for field in pieces.values.flatten()
            )
            payment_rows = zip(
                *(field.to_pylist() for field in payments.values.flatten())
            )
            for (payment, target), lane_rows in groupby(
                payment_rows, lambda row: row[:2]
            ):
                lane_masks = [
                    (lane == payment_lane) & (reach >= -payment_reach)
                    for *_, payment_lane, payment_reach in lane_rows
                ]
                candidates = np.flatnonzero(np.any(lane_masks, axis=0))
                if len(candidates) < 2 or target in units[candidates]:
                    continue
                subset = find_earliest_subset(units[candidates], target)
                if runs and not subset:
                    subset = find_shortest_run(
                        units[candidates], times[candidates], target
                    )
                matches += [
                    (payment, row_id[i], units[i], len(subset))
                    for i in candidates[subset]
                ]
        yield pa.record_batch(
            list(np.array(matches, np.int64).reshape(-1, 4).T), schema=SOLUTIONS
        )
