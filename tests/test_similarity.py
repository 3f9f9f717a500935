"""Tests for description similarity, text normalization and the upper-bound prefilter."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.graph import merge_components
from ledgerlens.functions.similarity import (
    character_profile,
    may_score_above,
    profile_columns,
    score_batch,
    similarity,
)
from ledgerlens.functions.text import normalize_text
from ledgerlens.functions.tiles import find_similar_pairs_in_tile
from tests import brute_force
from tests.awkward import DESCRIPTIONS

# Cover lengths around the one- and two-machine-word boundaries (64 and 128 characters).
texts = st.one_of(
    st.text("ab é𠀀", min_size=min_length, max_size=min_length + 10)
    for min_length in (0, 60, 124)
)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=6))
def test_scores_match_reference_for_small_and_large_batches(pairs):
    expected = [brute_force.text_score(*pair) for pair in pairs]
    for copies in 1, 100:
        left, right = (pa.array(side, pa.string()) for side in zip(*pairs * copies))
        assert score_batch(left, right).to_pylist() == expected * copies


@pytest.mark.parametrize(
    "letters", ["ab c", "".join(map(chr, range(0x4E00, 0x5200)))], ids=len
)
@pytest.mark.parametrize("min_score", [60, 75, 80])
def test_tile_search_matches_scoring_all_candidate_pairs(letters, min_score):
    rng = random.Random(min_score)
    base_texts = [
        "".join(rng.choices(letters, k=rng.randrange(1, 75))) for _ in range(30)
    ]

    def make_variant() -> str:
        retained_letters = (
            letter for letter in rng.choice(base_texts) if rng.random() > 0.2
        )
        return "".join(retained_letters) + rng.choice(letters)

    left, right = (
        pa.array([make_variant() for _ in range(size)]) for size in (300, 120)
    )
    candidate_counts = np.array([rng.randrange(len(right) + 1) for _ in left])
    left_idx, right_idx = np.nonzero(np.arange(len(right)) < candidate_counts[:, None])
    scored_pairs = zip(
        left_idx,
        right_idx,
        score_batch(left.take(left_idx), right.take(right_idx)).to_pylist(),
    )
    batches = find_similar_pairs_in_tile(left, right, candidate_counts, min_score)
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    assert actual and actual == [pair for pair in scored_pairs if pair[2] > min_score]


def test_tile_with_empty_side_has_no_pairs():
    empty = pa.array([], pa.string())
    non_empty = pa.array(["sale"])
    assert not list(find_similar_pairs_in_tile(empty, non_empty, np.array([], int), 80))
    assert not list(find_similar_pairs_in_tile(non_empty, empty, np.array([0]), 80))


def test_pair_pruning_preserves_components_and_first_matches():
    rng = random.Random(0)
    payees = ["card terminal", "till", "acme rent"]
    left, right = (
        pa.array([f"{rng.randrange(10**4)} {rng.choice(payees)}" for _ in range(1500)])
        for _ in range(2)
    )

    def summarize_pairs(emit_all_pairs: bool) -> tuple[int, list[int], list[int]]:
        batches = find_similar_pairs_in_tile(
            left, right, np.arange(1500, 0, -1), 80, emit_all_pairs
        )
        left_idx, right_idx, _ = map(np.concatenate, zip(*batches))
        first_match = np.full(3000, 3000)
        np.minimum.at(
            first_match, np.r_[left_idx, right_idx + 1500], np.r_[right_idx, left_idx]
        )
        roots = merge_components(np.arange(3000), left_idx, right_idx + 1500)
        return len(left_idx), roots.tolist(), first_match.tolist()

    (full_pair_count, *expected), (pruned_pair_count, *actual) = summarize_pairs(
        True
    ), summarize_pairs(False)
    assert actual == expected
    assert pruned_pair_count < full_pair_count / 10


def test_known_scores(spark):
    cases = [
        ("Bank Fee", "FEE, bank", 100),
        ("sale", "sales", 89),
        ("sale", "deposit", 18),
        ("abcde", "abcdx", 80),
        ("a" * 161 + "b" * 39, "a" * 161 + "c" * 39, 80),
        ("a" * 163 + "b" * 37, "a" * 163 + "c" * 37, 82),
        ("a" * 3000, "a" * 2000 + "b" * 1000, 67),
        ("***", "***", 0),
        (None, "sale", 0),
    ]
    pairs_df = spark.createDataFrame(cases, "left string, right string, expected int")
    scored_df = pairs_df.withColumn(
        "score", similarity(normalize_text("left"), normalize_text("right"))
    )
    assert [row.score for row in scored_df.collect()] == [
        expected for *_, expected in cases
    ]


def test_normalize_text_sorts_unicode_words_by_code_point(spark):
    df = spark.createDataFrame([(text,) for text in DESCRIPTIONS], "description string")
    actual = [
        text for (text,) in df.select(F.coalesce(normalize_text(), F.lit(""))).collect()
    ]
    assert actual == [brute_force.normal_form(text) for text in DESCRIPTIONS]


@pytest.mark.parametrize("min_score", [50, 75, 80, 90])
def test_prefilter_has_no_false_negatives(spark, min_score):
    rng = random.Random(min_score)

    def generate_text(length: int) -> str:
        return "".join(rng.choices("aaabcdefgh 0189яж", k=length))

    def mutate_text(original: str, rate: float) -> str:
        return "".join(
            generate_text(rng.randrange(3)) if rng.random() < rate else c
            for c in original
        )

    originals = [generate_text(rng.randrange(1, 90)) for _ in range(1500)]
    cases = [
        (text, mutate_text(text, rate))
        for text, rate in zip(originals, [0.1, 0.25, 1.0] * 500)
    ]
    pairs_df = spark.createDataFrame(cases, "one string, other string")
    for side in "one", "other":
        profiled_df = pairs_df.withColumn("profile", character_profile(side))
        pairs_df = profiled_df.selectExpr(*pairs_df.columns, *profile_columns(side))
    outcomes_df = pairs_df.select(
        similarity("one", "other") > min_score,
        may_score_above("one", "other", min_score),
    )
    assert set(map(tuple, outcomes_df.collect())) == {
        (True, True),
        (False, True),
        (False, False),
    }
