import random
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.linking import merge_similar_rows
from ledgerlens.llm.near_duplicates import (
    MAX_LOG_ODDS,
    NearDuplicateConfig,
    near_duplicate_groups,
)
from ledgerlens.llm.set_sketch import joint_estimate, sketch_sets
from ledgerlens.llm.words import Runs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_words import reference_shingles


def brute_force_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {doc_id: reference_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([groups[left], groups[right]])
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return sorted((n, len(shingles[n]), groups[n], groups[n] == n) for n, _ in rows)


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    return sketch_sets(Runs(np.concatenate(sets), np.array(list(map(len, sets)))), 160)


def test_union_sketch_equals_elementwise_max_of_sketches():
    hashes = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    small, large, empty, union = build_sketches(
        hashes[:3], hashes[2:], hashes[:0], hashes
    )
    assert np.array_equal(np.maximum(small, large), union) and not empty.any()


@pytest.mark.parametrize(
    "first, second, jaccard", [(90, 10, 0.8), (100, 20, 0.8), (70, 30, 0.4)]
)
def test_joint_estimate_is_unbiased_and_rejects_only_dissimilar_pairs(
    first, second, jaccard
):
    hashes = np.random.default_rng(0).integers(2**64, size=(500, 100), dtype=np.uint64)
    pair = build_sketches(*hashes[:, :first]), build_sketches(*hashes[:, second:])
    estimates, log_odds = joint_estimate(
        *pair, np.full(500, first / (first + 100 - second)), 0.8
    )
    assert (
        estimates.mean() == pytest.approx(jaccard, abs=0.006)
        and estimates.std() < 0.045
    )
    assert ((log_odds <= MAX_LOG_ODDS) == (jaccard == 0.8)).all()


def test_block_of_duplicates_needs_one_comparison_per_row():
    compared = []

    def is_similar(left_indices, right_indices):
        compared.extend(left_indices)
        return np.ones(len(left_indices), bool)

    assert set(
        merge_similar_rows(np.array([400, 100]), np.arange(500), is_similar)
    ) == {0, 400}
    assert len(compared) == 498


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"w{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_groups_match_brute_force_when_large_groups_are_split(spark):
    rng = random.Random(0)
    base = generate_text(rng, 150).split()
    shared_prefix = generate_text(rng, 70)
    chain = [generate_text(rng, 100).split()]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    numbers = [f"n{number}" for number in range(103)]
    word_lists = [
        *chain,
        *(apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(150)),
    ]
    word_lists += [
        numbers,
        numbers[:83],
        numbers[::-1],
        numbers[::-1][:82],
        ["a", "b"],
        ["A\nb"],
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 30)] * 100,
    ]
    texts += [shared_prefix + generate_text(rng, rng.randint(5, 40)) for _ in range(80)]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), (0, texts[5])]

    docs_df = documents(spark, [*rows, (None, "a b")])
    actual = near_duplicate_groups(
        docs_df, NearDuplicateConfig(width=4, block_bytes=200_000)
    ).collect()
    actual.remove((None, 1, None, True))
    assert sorted(actual) == brute_force_duplicate_groups(rows, 4)


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    actual = sorted(queries.near_duplicate_documents(spark, small_dir).collect())
    assert actual == brute_force_duplicate_groups(rows, 4) and not all(
        row.kept for row in actual
    )
