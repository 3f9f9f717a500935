import random
import zlib
from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import packing, queries, tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def assert_gapless(lengths, sequence_ids, offsets, capacity: int) -> None:
    token_counts = Counter()
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(queries.TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_cached_words(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 10_000)
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(name))
    encode = tokens.Encoder(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [
        *"aZΣİß1'.  \t\n\r\x0b\x1c\x85\u00a0\u0301😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(10):
        texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(30))]
        texts += [generate_text(rng, 200).title(), "Привет, Straße... Ǆak,."]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        actual = encode(pa.array(["skipped", *texts])[1:])
        assert actual.counts.tolist() == list(map(len, expected))
        assert actual.values.tolist() == sum(expected, [])


@pytest.mark.parametrize("added", [[], ["bab"]])
def test_encoder_matches_tokenizer_on_random_simple_words(added):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(queries.TOKENIZER))
    tokenizer.add_tokens(added)
    rng = random.Random(0)
    words = [
        "".join(
            rng.choices(letters, k=rng.randint(1, 9))
            + rng.choices(tokens.STOPS, k=num_punct)
        )
        for letters in (tokens.LETTERS, "abAéßİ")
        for num_punct in [0, 1, 2, 4] * 750
    ]
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    actual = tokens.Encoder(tokenizer.to_str())(pa.array(words))
    assert actual.counts.tolist() == list(map(len, expected))
    assert actual.values.tolist() == sum(expected, [])


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=120), st.integers(1, 12))
def test_packs_arbitrary_lengths_without_gaps_or_overflow(lengths, num_groups):
    lengths = np.array(sorted(lengths, reverse=True))
    assert_gapless(lengths, *packing.pack_lengths(lengths, 40, num_groups), 40)


def test_configuration_packing_outperforms_best_fit():
    # Best fit alone pairs up the 40-token pieces and needs 70 sequences.
    sequence_ids, _ = packing.pack_lengths(np.repeat([40, 30], [60, 120]), 100)
    assert len(set(sequence_ids)) == 60


def test_packing_reclaims_capacity_reserved_by_rounding():
    lengths = np.random.default_rng(0).lognormal(6, 1, 6000).astype(int) % 2000 + 40
    sequence_ids, _ = packing.pack_lengths(np.sort(lengths)[::-1], 2048)
    assert len(set(sequence_ids)) <= 1.0025 * lengths.sum() / 2048


def test_packed_sequences_preserve_all_tokens(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS[:-1], "x" * 5000, "a " * 63, "a " * 64]
    texts += [generate_text(rng, rng.randint(1, 40)) for _ in range(400)]
    rows = [*enumerate(texts), (None, "no id"), *[(3, "word")] * 100]
    tokenizer_path = tokens.tokenizer_file(queries.TOKENIZER)
    pieces_df = tokens.tokenize_in_pieces(documents(spark, rows), tokenizer_path, 64, 0)
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "1 AS offset", "2 AS place"), 64, 16, 250
    )
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(reference_pieces(rows, 64))
    assert_gapless(
        *zip(*((row.length, row.sequence_id, row.offset) for row in actual)), 64
    )

    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert len(sequences) <= 1.02 * sum(row.length for row in actual) / 64
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_manifest_lists_all_pieces_with_near_optimal_packing(spark, small_dir):
    rows = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    actual = queries.packing_manifest(spark, small_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 2048)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    min_sequences = ceil(sum(row.length for row in actual) / 2048)
    assert len({row.sequence_id for row in actual}) <= min_sequences + 1


def test_pack_pieces_handles_empty_input(spark):
    assert (
        packing.pack_pieces(
            queries.document_pieces(documents(spark, [])), 2048
        ).collect()
        == []
    )
