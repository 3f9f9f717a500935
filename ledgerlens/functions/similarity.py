"""Description similarity from 0 to 100, based on the longest common subsequence (LCS).

Spark's ``levenshtein`` is not equivalent: it counts a substitution as one edit, whereas this
metric counts two. The LCS length is computed with the bit-vector recurrence of Crochemore,
Iliopoulos, Pinzon and Reid, "A fast and practical bit-vector algorithm for the longest common
subsequence problem" (2001). A cheap upper bound, evaluated in the JVM, prunes pairs beforehand.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

WORD_BITS = 64

# Score pairs in chunks that fit in the CPU cache, regardless of alphabet size.
MAX_BATCH_PAIRS = 8192
MAX_BATCH_CELLS = 2**22

# Below this many pairs per machine word of text, the scalar implementation is faster.
MIN_PAIRS_TO_VECTORIZE = 30

# Per-character counts in a profile are capped at this value.
PROFILE_DEPTH = 4
PROFILE_FIELDS = ("length", *(f"over{count}" for count in range(PROFILE_DEPTH)))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each text's length. Nulls are treated as empty."""
    texts = texts.fill_null("")
    list_array = pa.ListArray.from_arrays([0, len(texts)], texts)
    joined = pc.binary_join(list_array, pa.scalar("", texts.type))[0].as_py()
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<i4")
    return codes, pc.utf8_length(texts).to_numpy().astype(np.int64)


def _lcs_length(left: str, right: str) -> int:
    """Return the LCS length of two strings of any size, using arbitrary-precision integers."""
    if left == right:
        return len(left)
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | (1 << position)
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matched = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


class TextBatch:
    """A batch of texts, encoded once for fast scoring of arbitrary pairs."""

    def __init__(self, *arrays: pa.Array):
        joined = pa.concat_arrays([array.cast(pa.large_string()) for array in arrays])
        self.texts = joined.fill_null("")
        codes, self.lengths = code_points(self.texts)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Dictionary-encode the characters with IDs starting at 1; 0 is reserved for padding.
        char_ids = np.cumsum(np.bincount(codes, minlength=1) > 0)
        self.alphabet = int(char_ids[-1]) + 1
        char_ids = char_ids.astype(np.min_scalar_type(self.alphabet))
        self.characters = np.pad(char_ids.take(codes), (0, self.lengths.max(initial=1)))

    def _columns(self, indices: np.ndarray) -> np.ndarray:
        """Return a zero-padded matrix of character IDs with one column per selected text."""
        lengths = self.lengths[indices]
        rows = sliding_window_view(self.characters, lengths.max())[self.starts[indices]]
        return rows.T * (np.arange(rows.shape[1])[:, None] < lengths)

    def _common_lengths(
        self, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Compute ``_lcs_length`` vectorized over many pairs, one machine word at a time."""
        distinct, inverse = np.unique(left_idx, return_inverse=True)
        left = self._columns(distinct)
        right = self._columns(right_idx)
        table_offsets = np.arange(len(distinct)) * self.alphabet
        pair_offsets = table_offsets[inverse]
        carries = np.zeros(right.shape, dtype=bool)
        lcs_lengths = np.zeros(len(left_idx), dtype=np.int64)
        for word_start in range(0, len(left), WORD_BITS):
            char_masks = np.zeros(len(distinct) * self.alphabet, dtype=np.uint64)
            for position, characters in enumerate(
                left[word_start : word_start + WORD_BITS]
            ):
                char_masks[table_offsets + characters] |= np.uint64(1 << position)
            char_masks[table_offsets] = 0

            unmatched = np.full(len(left_idx), np.iinfo(np.uint64).max, dtype=np.uint64)
            for characters, carry in zip(right, carries):
                matched = unmatched & char_masks.take(pair_offsets + characters)
                total = unmatched + matched
                if len(left) > WORD_BITS:
                    total += carry
                    carry[:] = np.where(carry, total <= unmatched, total < unmatched)
                unmatched = total | (unmatched - matched)
            lcs_lengths += np.bitwise_count(~unmatched)
        return lcs_lengths

    def scores(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return similarity scores for the pairs given by two arrays of indices into the batch."""
        lengths = self.lengths[left_idx], self.lengths[right_idx]
        word_counts = (np.maximum(*lengths) + WORD_BITS - 1) // WORD_BITS
        lcs_lengths = np.zeros(len(left_idx), dtype=np.int64)
        for num_words in np.flatnonzero(np.bincount(word_counts)):
            bucket = np.flatnonzero(word_counts == num_words)
            cells_per_pair = max(self.alphabet, num_words * WORD_BITS)
            chunk_size = np.clip(MAX_BATCH_CELLS // cells_per_pair, 1, MAX_BATCH_PAIRS)
            for chunk in np.split(bucket, range(chunk_size, len(bucket), chunk_size)):
                if len(chunk) >= num_words * MIN_PAIRS_TO_VECTORIZE:
                    lcs_lengths[chunk] = self._common_lengths(
                        left_idx[chunk], right_idx[chunk]
                    )
                else:
                    texts = (
                        self.texts.take(idx[chunk]).to_pylist()
                        for idx in (left_idx, right_idx)
                    )
                    lcs_lengths[chunk] = list(map(_lcs_length, *texts))
        return np.rint(200 * lcs_lengths / np.maximum(sum(lengths), 1)).astype(np.int32)


def score_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute element-wise similarity scores for two text arrays of equal length."""
    indices = np.arange(len(left))
    return pa.array(TextBatch(left, right).scores(indices, indices + len(left)))


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return ``200 * LCS length / sum of lengths``, rounded half to even.

    Both arguments should be normalized with ``normalize_text``. Null or empty text scores 0.
    """
    # Nondeterministic so that Spark does not inline the UDF into a later filter and run it twice.
    return F.arrow_udf(score_batch, IntegerType()).asNondeterministic()(left, right)


def character_counts(texts: pa.Array) -> np.ndarray:
    """Return a character histogram with one row per text and ``WORD_BITS`` buckets."""
    codes, lengths = code_points(texts)
    # Shift space and digits down by 32 so that their buckets do not collide with Latin letters.
    buckets = np.where(codes < WORD_BITS, codes - 32, codes) % WORD_BITS
    flat_indices = np.repeat(np.arange(len(texts)) * WORD_BITS, lengths) + buckets
    return np.bincount(flat_indices, minlength=len(texts) * WORD_BITS).reshape(
        -1, WORD_BITS
    )


def profile_batch(texts: pa.Array) -> pa.Array:
    counts = character_counts(texts)
    masks = [
        np.packbits(counts > count).view(np.int64) for count in range(PROFILE_DEPTH)
    ]
    return pa.StructArray.from_arrays([counts.sum(axis=1), *masks], PROFILE_FIELDS)


def character_profile(text: Column | str) -> Column:
    """Return a struct of the text's length and character-count bitmasks for ``may_score_above``.

    A character's bit in ``over<k>`` is set when it occurs more than ``k`` times. Characters that
    share a bit are counted together, which loosens the upper bound but keeps it valid.
    """
    schema = StructType([StructField(field, LongType()) for field in PROFILE_FIELDS])
    return F.arrow_udf(profile_batch, schema)(text)


def profile_columns(prefix: str) -> list[str]:
    """Return SQL expressions that flatten the ``profile`` struct.

    Joins read top-level columns faster than nested fields.
    """
    return [f"profile.{field} AS {prefix}_{field}" for field in PROFILE_FIELDS]


def may_score_above(left: str, right: str, min_score: int) -> Column:
    """Return a prefilter that is false only when two texts cannot score above ``min_score``.

    ``left`` and ``right`` are the prefixes passed to ``profile_columns``. A common subsequence
    cannot include a character's surplus occurrences in either text, so a few bit counts prune
    nearly all unrelated pairs without reading the texts.
    """
    surplus = " + ".join(
        f"bit_count({left}_{field} & ~{right}_{field})" for field in PROFILE_FIELDS[1:]
    )
    lcs_upper_bound = f"least({left}_length - ({surplus}), {right}_length)"
    return F.expr(
        f"400 * {lcs_upper_bound} >= {2 * min_score + 1} * ({left}_length + {right}_length)"
    )
