"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Per-row memory overhead on top of the text, so that slices of empty texts are also bounded.
ROW_BYTES = 512


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MULTIPLIERS[0]
    values ^= values >> 27
    values *= MULTIPLIERS[1]
    values ^= values >> 31
    return values


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each run's start offset and the final end offset, given run lengths ``counts``."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Return each item's run index, given run lengths ``counts``."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each item's position within its run, given run lengths ``counts``."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_lengths(*keys: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive items with equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def table_run_lengths(table: pa.Table, *keys: str) -> np.ndarray:
    return run_lengths(*(table[key].to_numpy() for key in keys))


def rebatch_by_key(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by ``keys`` so that rows with the same key stay in one table."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_run_start = len(table) - table_run_lengths(table, *keys)[-1]
        buffered = table.slice(last_run_start).to_batches()
        if last_run_start:
            yield table.slice(0, last_run_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def text_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split ``texts`` into row slices of about ``target_bytes`` to bound memory usage."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    boundaries = run_offsets(run_lengths(run_offsets(row_sizes)[:-1] // target_bytes))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to the longest list and at least ``min_width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_binary(items: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Serialize ``items`` to one binary value per run, given run lengths ``counts``."""
    offsets = (run_offsets(counts) * items.itemsize).astype(np.int32)
    data = np.ascontiguousarray(items).view(np.uint8)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Deserialize binary ``values`` into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), dtype)
