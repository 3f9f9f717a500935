"""Represent texts as bags of hashed character n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.arrays import (
    GOLDEN_GAMMA,
    run_offsets,
    run_ids,
    positions_in_runs,
    run_lengths,
)

GRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS

# Stripped from both ends of a word. Kept inside words, where they may substitute for letters.
STRIP_CHARS = " .,;:!?\"'()[]{}<>*#%&|_-«»¿¡“”„’"


class Bags(NamedTuple):
    """A sparse text-by-n-gram matrix, stored as two factors so each distinct word is split once.

    Text ``texts[i]`` contains word ``words[i]`` ``repeats[i]`` times, and word ``owners[j]``
    contains n-gram ``grams[j]``. ``lengths`` holds the number of n-grams in each word.
    """

    count: int
    texts: np.ndarray
    words: np.ndarray
    repeats: np.ndarray
    owners: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Build n-gram bags from lowercased words, counting both word boundaries as characters."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        raw_words = tokens.flatten().dictionary_encode()
        words = pc.utf8_trim(
            pc.utf8_lower(raw_words.dictionary), STRIP_CHARS
        ).dictionary_encode()
        pairs = run_ids(pc.list_value_length(tokens).to_numpy()) << 32
        pairs |= words.indices.take(raw_words.indices).to_numpy()
        pairs.sort()
        counts = run_lengths(pairs)
        pairs = pairs[np.cumsum(counts) - 1]

        joined_words = " ".join(
            ["", *words.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32)
        char_to_word = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
        hashes = code_points * GOLDEN_GAMMA
        word_ids = []
        ngrams = []
        for length in range(2, GRAM_LENGTHS.stop):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * GOLDEN_GAMMA
            if length in GRAM_LENGTHS:
                within_word = (
                    char_to_word[: len(hashes)] == char_to_word[length - 2 : -1]
                )
                word_ids.append(char_to_word[: len(hashes)][within_word])
                ngrams.append(
                    (hashes[within_word] >> (64 - BUCKET_BITS)).astype(np.int32)
                )
        word_ids = np.concatenate(word_ids)
        ngrams = np.concatenate(ngrams)
        lengths = np.bincount(word_ids, minlength=len(words.dictionary))
        return cls(
            len(texts),
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            counts,
            word_ids,
            ngrams,
            lengths,
        )

    def sizes(self) -> np.ndarray:
        """Return the number of n-grams in each text."""
        return np.bincount(
            self.texts, self.lengths[self.words] * self.repeats, self.count
        )

    def frequencies(self, text_mask: np.ndarray) -> np.ndarray:
        """Count n-grams in each text's distinct words, summed over the texts in ``text_mask``."""
        word_doc_freqs = np.bincount(
            self.words, text_mask[self.texts], len(self.lengths)
        )
        return np.bincount(self.grams, word_doc_freqs[self.owners], BUCKETS)

    def entries(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, vocabulary index, count) for in-vocabulary n-grams, in text order."""
        vocab_index = np.full(BUCKETS, -1, np.int32)
        vocab_index[vocabulary] = np.arange(len(vocabulary))
        in_vocab = np.flatnonzero(vocab_index[self.grams] >= 0)
        in_vocab = in_vocab[np.argsort(self.owners[in_vocab])]
        counts = np.bincount(self.owners[in_vocab], minlength=len(self.lengths))
        pair_idx = run_ids(counts[self.words])
        ngram_idx = in_vocab[
            run_offsets(counts)[self.words[pair_idx]]
            + positions_in_runs(counts[self.words])
        ]
        keys = self.texts[pair_idx] << 32 | vocab_index[self.grams[ngram_idx]]
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return (
            unique_keys >> 32,
            unique_keys & 0xFFFFFFFF,
            np.bincount(inverse, self.repeats[pair_idx], len(unique_keys)),
        )
