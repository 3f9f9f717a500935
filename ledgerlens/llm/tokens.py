"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ledgerlens.llm.arrays import (
    to_binary,
    run_offsets,
    run_ids,
    positions_in_runs,
    text_slices,
)
from ledgerlens.llm.words import Runs

# Token IDs are serialized as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

SLICE_BYTES = 2 << 20
REMEMBERED_BYTES = 24 << 20
TEXTS_PER_CALL = WORDS_PER_LINE = 128

# Probe text for detecting whether a tokenizer is sensitive to whitespace.
PROBE = " It's 12  o'clock,\tof the\nNew York\r\n\n- ( é\v\u0301e\fΣ ) . . "

# A simple word is Latin or Cyrillic letters (one pre-token) plus optional punctuation (another).
LETTER, STOPS = "[A-Za-zÀ-ÖØ-öø-įı-ɏА-я]", '.,;:!?")#$%&*'
SIMPLE_WORD = f"^{LETTER}+[{STOPS}]*$"
LETTERS = re.findall(LETTER, "".join(map(chr, range(ord("я") + 1))))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = [pa.array([], pa.list_(pa.uint32()))]
    for start in range(0, len(texts), TEXTS_PER_CALL):
        strings = (
            texts.slice(start, TEXTS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], chunks[0].type)
        )
    return pa.concat_arrays(chunks)


def _simple_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Return the fastest encoder for ``SIMPLE_WORD`` matches that reproduces the tokenizer's IDs.

    Normalization and pre-tokenization dominate tokenizer run time. For simple words they reduce to
    mapping each letter and splitting off punctuation, so the fast path passes whole lines of words
    directly to the model and splits the output at end-of-word tokens. The fast path is used only
    if it matches the full tokenizer on probe words covering every letter.
    """
    encode_full = partial(_encode, tokenizer)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or normalizer is None or pre_tokenizer is None:
        return encode_full
    char_map = {
        ord(letter): pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))[
            0
        ][0]
        for letter in LETTERS
    }
    end_of_word_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token.endswith(suffix)
    ]
    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = WhitespaceSplit()

    def encode_fast(words: pa.Array) -> pa.ListArray:
        line_offsets = [*range(0, len(words), WORDS_PER_LINE), len(words)]
        lines = pc.binary_join(
            pa.ListArray.from_arrays(line_offsets, words), " "
        ).to_pylist()
        normalized = [
            re.sub(f"[{STOPS}]+", r" \g<0>", line).translate(char_map) for line in lines
        ]
        ids = _encode(model, pa.array(normalized, pa.string())).flatten()
        pretoken_ends = np.flatnonzero(np.isin(ids, end_of_word_ids)) + 1
        word_offsets = run_offsets(
            2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        )
        # No word has more end-of-word tokens than pre-tokens, so comparing totals is sufficient.
        if len(pretoken_ends) != word_offsets[-1]:
            return encode_full(words)
        return pa.ListArray.from_arrays(
            np.append(0, pretoken_ends)[word_offsets].astype(np.int32), ids
        )

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probes = [*LETTERS, *(f"a{letter}{letter}Z{STOPS}" for letter in LETTERS)]
    probes += [
        prefix + token for token in (*STOPS, *added_tokens) for prefix in ("", "a")
    ]
    probes = pa.array([word for word in probes if re.match(SIMPLE_WORD, word)])
    return (
        encode_fast if encode_fast(probes).equals(encode_full(probes)) else encode_full
    )


class Encoder:
    """Encodes texts to token IDs within a Spark task.

    If the tokenizer ignores whitespace, a text's tokens are the concatenation of its words'
    tokens. Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(_encode, tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([PROBE + " ".join(token.content for token in added_tokens)])
        ids_by_word = self._encode(pc.ascii_split_whitespace(probe).flatten())
        self._by_word = self._encode(probe).flatten().equals(ids_by_word.flatten())
        self._encode_simple = _simple_encoder(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and adding misses."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_simple = np.asarray(
            pc.match_substring_regex(words.take(misses), SIMPLE_WORD)
        )
        simple = misses[is_simple]
        others = misses[~is_simple]
        cache_indices[np.append(simple, others)] = len(self._words) + np.arange(
            len(misses)
        )
        simple = words.take(simple)
        others = words.take(others)
        self._words = pa.concat_arrays([self._words, simple, others])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_simple(simple), self._encode(others)]
        )
        return cache_indices

    def __call__(self, texts: pa.Array) -> Runs:
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            ids = self._encode(texts)
            return Runs(ids.flatten().to_numpy(), np.diff(ids.offsets))
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return Runs(ids.flatten().to_numpy(), np.diff(ids.offsets.take(words.offsets)))


def _split_into_pieces(
    doc_ids: pa.Array, tokens: Runs, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(
        tokens.values.astype(TOKEN, copy=False), run_offsets(tokens.counts)[1:], end_id
    )
    doc_lengths = tokens.counts.astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = run_ids(piece_counts)
    piece_idx = positions_in_runs(piece_counts)
    piece_lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids": to_binary(ids, piece_lengths),
        }
    )


def tokenize_in_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``capacity`` IDs.

    Args:
        tokenizer: Path to a ``tokenizers`` JSON file. It is read only on the driver.

    Returns:
        One row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the
        document, its ``length``, and its ``ids`` as bytes (see ``TOKEN``). Only a document's last
        piece can be shorter than ``capacity``. A null or empty text yields just ``end_id``.
        Duplicate rows yield duplicate pieces, null IDs are preserved, and other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer).to_str()
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(tokenizer_json.value)
        for batch in chain([first_batch], batches):
            for rows in text_slices(batch["text"], SLICE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    encoder(batch["text"][rows]),
                    capacity,
                    end_id,
                )
        # Release the word cache; otherwise Arrow holds its memory for the lifetime of the worker.
        del encoder
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, PIECES_SCHEMA
    )
