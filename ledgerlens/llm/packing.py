"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

The algorithm follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + e in
linear time" (1981). Large pieces are sorted into groups of equal cardinality and rounded up to
their group's maximum length, which leaves few distinct sizes. A linear program finds how often to
use each configuration of those sizes, actual pieces fill the resulting slots, and best fit packs
the small pieces into the remaining space.

Spark sorts the pieces by length and assigns them round-robin to buckets of bounded size. Each
bucket therefore has the overall length distribution, so packing buckets independently is almost as
good as packing globally.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import run_offsets
from ledgerlens.llm.frames import (
    add_row_index,
    materialize_with_row_key,
    join_results_by_row_key,
)
from ledgerlens.operators.skew import group_for_python_udf

OUTPUT_COLUMNS = ("sequence_id", "offset")

BUCKET_PIECES = 32_768
SIZE_GROUPS = 192

# A piece counts as small if this many copies of it fit into one sequence.
SMALL_PER_SEQUENCE = 4

# Relative optimality gap at which the linear program is considered solved.
TOLERANCE = 5e-4
MAX_PRICING_ROUNDS = 1000
EPSILON = 1e-9


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-priced configuration containing each size."""
    step = sizes.min()
    best_values = np.concatenate(
        [np.full(capacity, -np.inf), np.zeros(capacity + step)]
    )
    last_item = np.full(capacity + step, -1)
    windows = sliding_window_view(best_values, step)
    for remaining in range(step, capacity - step + 1, step):
        candidates = windows[capacity + remaining - sizes] + dual_prices[:, None]
        best = candidates.max(axis=0)
        best_values[capacity + remaining :][:step] = np.maximum(best, 0)
        last_item[remaining:][:step] = np.where(best > 0, candidates.argmax(axis=0), -1)

    configurations = np.eye(len(sizes), dtype=int)
    remaining = capacity - sizes
    while len(active := np.flatnonzero(last_item[remaining] >= 0)):
        items = last_item[remaining[active]]
        configurations[active, items] += 1
        remaining[active] -= sizes[items]
    return configurations


def solve_configurations(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations, one per row, and how often to use each to cover ``counts`` exactly.

    Uses the simplex method with Gilmore-Gomory column generation. Every step keeps the solution
    feasible, so stopping early only costs extra sequences.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    usage = basis_inv @ counts
    lower_bound = sizes @ counts / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        dual_prices = basis_inv.sum(axis=0)
        columns = _solve_pricing_problem(sizes, dual_prices, capacity).astype(float)
        lower_bound = max(lower_bound, usage.sum() / (columns @ dual_prices).max())
        if usage.sum() <= lower_bound * (1 + TOLERANCE):
            break
        for _ in range(len(sizes) // 4 + 1):
            gains = columns @ dual_prices - 1
            entering = gains.argmax()
            if gains[entering] < TOLERANCE / 2:
                break
            direction = basis_inv @ columns[entering]
            ratios = np.maximum(usage, 0) / np.maximum(direction, EPSILON)
            leaving = np.where(direction > EPSILON**0.5, ratios, np.inf).argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            direction[leaving] -= 1
            basis_inv -= np.outer(direction, pivot_row)
            usage -= direction * ratios[leaving]
            dual_prices -= gains[entering] * pivot_row
            basis[leaving] = columns[entering]
    return basis, usage


class _ItemsBySize:
    """Item IDs indexed by size. Bit s of ``stocked`` is set while an item of size s remains."""

    def __init__(self, sizes: np.ndarray):
        self.items: dict[int, list[int]] = {}
        self.stocked = 0
        for item, size in enumerate(sizes.tolist()):
            self.put(item, size)

    def put(self, item: int, size: int) -> None:
        self.items.setdefault(size, []).append(item)
        self.stocked |= 1 << size

    def take(self, size: int) -> int:
        if len(self.items[size]) == 1:
            self.stocked ^= 1 << size
        return self.items[size].pop()

    def largest_up_to(self, size: int) -> int | None:
        mask = self.stocked & ((2 << size) - 1)
        return mask.bit_length() - 1 if mask else None

    def smallest_from(self, size: int) -> int | None:
        mask = self.stocked >> size
        return size + (mask & -mask).bit_length() - 1 if mask else None


def _pack_large(lengths: np.ndarray, capacity: int, num_groups: int) -> np.ndarray:
    """Assign a sequence ID to each of the descending ``lengths``, or -1 if it has no slot.

    Pieces can be left without a slot because the LP solution is rounded down. Each slot of a
    configuration takes the longest piece that fits its size plus the sequence's slack. That leaves
    only shorter pieces for later slots, so all are filled, and the space reserved by rounding sizes
    up accumulates into gaps that small pieces can use.
    """
    group_size = ceil(len(lengths) / num_groups)
    rounded_lengths = lengths[np.arange(len(lengths)) // group_size * group_size]
    sizes, counts = np.unique(rounded_lengths, return_counts=True)
    configurations, usage = solve_configurations(sizes, counts, capacity)
    slots = [
        np.repeat(sizes, configuration)[::-1].tolist()
        for configuration in configurations
    ]
    configuration_ids = np.repeat(
        np.arange(len(usage)), np.maximum(usage + 1e-6, 0).astype(int)
    )
    unassigned = _ItemsBySize(lengths)
    sequence_ids = np.full(len(lengths), -1)
    for sequence_id, slot_sizes in enumerate(
        sorted((slots[i] for i in configuration_ids), reverse=True)
    ):
        slack = capacity - sum(slot_sizes)
        for size in slot_sizes:
            if (length := unassigned.largest_up_to(size + slack)) is not None:
                sequence_ids[unassigned.take(length)] = sequence_id
                slack += size - length
    return sequence_ids


def _best_fit(lengths: np.ndarray, sequence_ids: np.ndarray, capacity: int) -> None:
    """Assign each piece with sequence ID -1 to the smallest gap that fits, or to a new sequence."""
    is_assigned = sequence_ids >= 0
    used_capacity = np.bincount(sequence_ids[is_assigned], lengths[is_assigned]).astype(
        int
    )
    gaps = _ItemsBySize(capacity - used_capacity)
    num_sequences = len(used_capacity)
    for piece_idx, length in zip(
        np.flatnonzero(~is_assigned).tolist(), lengths[~is_assigned].tolist()
    ):
        if (gap := gaps.smallest_from(length)) is None:
            gap = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = gaps.take(gap)
        sequence_ids[piece_idx] = sequence_id
        gaps.put(sequence_id, gap - length)


def pack_lengths(
    lengths: np.ndarray, capacity: int, num_groups: int = SIZE_GROUPS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence ID and offset for each of the descending ``lengths``."""
    if lengths[0] > capacity or lengths[-1] < 0:
        raise ValueError(f"pieces must have a length between 0 and {capacity}")
    sequence_ids = np.full(len(lengths), -1)
    is_large = (lengths * SMALL_PER_SEQUENCE > capacity) & (lengths < capacity)
    if is_large.any():
        sequence_ids[is_large] = _pack_large(lengths[is_large], capacity, num_groups)
    _best_fit(lengths, sequence_ids, capacity)

    order = np.argsort(sequence_ids, kind="stable")
    starts = run_offsets(lengths[order])
    offsets = np.empty_like(lengths)
    offsets[order] = (
        starts[:-1] - starts[np.searchsorted(sequence_ids[order], sequence_ids[order])]
    )
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_groups: int = SIZE_GROUPS,
    bucket_pieces: int = BUCKET_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to ``pieces`` (``doc_id``, ``piece``, ``length``).

    No sequence exceeds ``capacity``, and its pieces are contiguous from offset 0. Rounding to
    ``num_groups`` sizes wastes at most about ``1 / num_groups`` of the space. Only lengths are
    sorted and packed; other columns, such as the token IDs, are shuffled once at the end. Existing
    columns with an output name are overwritten. Duplicate rows are packed as separate pieces, and
    the result is deterministic except for which duplicate goes where. A null length counts as 0,
    and empty input produces empty output.
    """
    keyed_pieces = materialize_with_row_key(pieces, OUTPUT_COLUMNS)
    length = F.zeroifnull("row.length").cast("long").alias("length")
    sort_keys = keyed_pieces.select(
        "row_key", length, F.xxhash64("row.doc_id", "row.piece").alias("luck")
    )
    ranked, num_pieces = add_row_index(
        sort_keys, [F.desc("length"), "luck", "row_key"], "place"
    )
    num_buckets = max(1, ceil(num_pieces / bucket_pieces))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("place")
        local_ids, offsets = pack_lengths(
            bucket["length"].to_numpy(), capacity, num_groups
        )
        global_ids = local_ids * num_buckets + bucket["bucket"].to_numpy()
        return pa.table(
            {"row_key": bucket["row_key"], "sequence_id": global_ids, "offset": offsets}
        )

    bucketed = ranked.select(
        "row_key", "length", "place", (F.col("place") % num_buckets).alias("bucket")
    )
    schema = "row_key long, sequence_id long, offset long"
    return join_results_by_row_key(
        keyed_pieces,
        group_for_python_udf(bucketed, ["bucket"]).applyInArrow(pack_bucket, schema),
        OUTPUT_COLUMNS,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token IDs, document IDs and offsets."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
