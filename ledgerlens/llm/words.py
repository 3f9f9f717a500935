"""Vectorized hashing of words and word shingles, without materializing them as strings."""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrays import (
    GOLDEN_GAMMA,
    run_offsets,
    run_ids,
    positions_in_runs,
    hash_uint64,
)

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = ord(" ")

# Lowercases A-Z and maps all ASCII whitespace to spaces.
NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t\n\v\f\r".encode(), f"{ascii_lowercase}     ".encode()
)


class Runs(NamedTuple):
    """A ragged array: flat ``values``, with ``counts[i]`` consecutive elements for text i."""

    values: np.ndarray
    counts: np.ndarray

    def sorted(self) -> "Runs":
        values = self.values.copy()
        for start, end in pairwise(run_offsets(self.counts).tolist()):
            values[start:end].sort()
        return Runs(values, self.counts)

    def distinct(self) -> "Runs":
        """Sort and deduplicate the values of each text."""
        values = self.sorted().values
        offsets = run_offsets(self.counts)
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        return Runs(
            values[is_first[:-1]],
            np.diff(np.searchsorted(np.flatnonzero(is_first), offsets)),
        )

    def sums(self) -> np.ndarray:
        return np.diff(run_offsets(self.values)[run_offsets(self.counts)])


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as newline-terminated UTF-8 and return the bytes and text offsets."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return b"\n".join([*encoded, b""]), run_offsets([len(text) + 1 for text in encoded])


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span of ``data`` to 64 bits, in 8-byte blocks. Spans must be non-empty."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)

    def read_blocks(positions: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        return blocks[positions] << (8 * np.maximum(8 - num_bytes, 0)).view(np.uint64)

    hashes = hash_uint64(
        read_blocks(starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    span = np.repeat(long_spans, extra_blocks)
    offset = 8 * positions_in_runs(extra_blocks) + 8
    tail = (
        read_blocks(starts[span] + offset, lengths[span] - offset)
        - offset.view(np.uint64) * GOLDEN_GAMMA
    )
    np.add.at(hashes, span, hash_uint64(tail))
    return hashes


def split_spans(data: bytes, offsets: np.ndarray, separator: int) -> tuple[Runs, Runs]:
    """Split each text on ``separator`` and return the hashes and lengths of the non-empty spans."""
    in_span = np.frombuffer(data, np.uint8) != separator
    boundaries = np.flatnonzero(np.diff(in_span, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Runs(hash_spans(data, starts, lengths), counts), Runs(lengths, counts)


def split_words(data: bytes, offsets: np.ndarray) -> tuple[Runs, Runs]:
    """Return the hashes and byte lengths of each text's words, after lowercasing A-Z."""
    return split_spans(data.translate(NORMALIZATION_TABLE), offsets, SPACE)


def shingles(words: Runs, width: int) -> Runs:
    """Hash each window of ``width`` words. A shorter, non-empty text yields a single shingle."""
    padded = np.zeros(len(words.values) + width * (len(words.counts) + 1), np.uint64)
    padded[np.arange(len(words.values)) + width * run_ids(words.counts)] = words.values
    hashes = padded[:-width].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset - width]
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = np.repeat(
        run_offsets(words.counts + width)[:-1], counts
    ) + positions_in_runs(counts)
    return Runs(hash_uint64(hashes[starts]), counts)


def shingle_sets(texts: pa.Array, width: int) -> Runs:
    """Return each text's distinct 64-bit shingle hashes. Null or blank texts have none."""
    words, _ = split_words(*concat_text_bytes(texts))
    return shingles(words, width).distinct()
