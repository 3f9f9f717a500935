"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

import random
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import queries, toxicity
from ledgerlens.llm.examples import sample_training_examples
from ledgerlens.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    text_statistics,
)
from ledgerlens.llm.subwords import GRAM_LENGTHS, Bags
from ledgerlens.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic insults and their misspellings.
INSULTS = ["zwixbrak", "quxnozzle"]
MISSPELT_INSULTS = ["zwixbrakk", "ZW1XBRAK!", "quxnozle", "kwuxnozzle"]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def corrupt_text(rng: random.Random, text: str) -> str:
    """Return a low-quality version of the text with repeated words or noisy separators."""
    words = text.split()
    return rng.choice(
        [
            " ".join(words[:3] * 40),
            "!! ".join(words).upper(),
            "### ".join(words),
            " | ".join(words),
        ]
    )


def insert_insults(rng: random.Random, text: str, insults: list[str]) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 60):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def predict_scores(spark, model, texts: list[str | None]) -> np.ndarray:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return np.array([score for _, score in sorted(scored_df.collect())])


def fit_on_dirty_data(spark, fit, examples: list[tuple[str | None, int | None]]):
    """Fit a model on data with flipped held-out labels, a duplicate row and a null ID."""
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [
        (doc_id, 1 - label if is_held_out(doc_id) and label is not None else label)
        for doc_id, (_, label) in enumerate(examples)
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "no id")])
    return fit(
        docs_df,
        spark.createDataFrame([*labels, (None, 1)], "doc_id long, mark int"),
        "mark",
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 4))
    features = FourierFeatures(np.zeros(4), np.ones(4), rng.normal(size=(4, 4000)) / 2)(
        points
    )
    squared_distances = np.square(points[:, None] - points).sum(axis=2)
    assert np.allclose(features @ features.T, np.exp(-squared_distances / 8), atol=0.05)


def test_isotonic_calibration_pools_adjacent_violators():
    scores, positives, counts = np.array(
        [[3, 0, 1, 2], [2, 0, 2, 1], [2, 2, 2, 2]], float
    )
    assert np.array(fit_isotonic_curve(scores, positives, counts)).tolist() == [
        [0, 1.5, 3],
        [0, 0.75, 1],
    ]


def test_text_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a a\nb\nb", "b c"]
    unbatched = [text_statistics(pa.array([text], pa.string()))[0] for text in texts]
    assert np.array_equal(text_statistics(pa.array(texts)), unbatched)


def test_bags_contain_all_character_ngrams():
    texts = ["Größe, größe a", None, "", "ab*cd ..."]

    def get_ngrams(word: str) -> list[str]:
        return [
            f" {word} "[i : i + n]
            for n in GRAM_LENGTHS
            for i in range(len(word) + 3 - n)
        ]

    expected = [2 * get_ngrams("größe") + get_ngrams("a"), [], [], get_ngrams("ab*cd")]
    bags = Bags.of(pa.array(texts))
    text_indices, _, counts = bags.entries(np.unique(bags.grams))
    assert bags.sizes().tolist() == list(map(len, expected))
    for index, ngrams in enumerate(expected):
        assert sorted(counts[text_indices == index]) == sorted(
            map(ngrams.count, set(ngrams))
        )


def test_training_sample_is_capped_and_excludes_held_out_documents(spark):
    labels_df = spark.range(100).selectExpr("id AS doc_id", "id % 2 AS mark")
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(100)])
    sampled_ids = [
        row.doc_id
        for row in sample_training_examples(docs_df, labels_df, "mark", 30).collect()
    ]
    assert len(sampled_ids) == 30 and not any(map(is_held_out, sampled_ids))


def test_quality_model_separates_unseen_clean_and_corrupted_text(spark):
    rng = random.Random(0)
    clean = [generate_text(rng, rng.randint(30, 400)) for _ in range(400)]
    corrupted = [
        corrupt_text(rng, generate_text(rng, rng.randint(30, 400))) for _ in range(150)
    ]
    examples = [(text, 1) for text in clean[50:]] + [
        (text, 0) for text in corrupted[50:]
    ]
    model = fit_on_dirty_data(
        spark,
        fit_quality_model,
        examples + list(zip(EDGE_CASE_TEXTS, [0, 0, None] * 3)),
    )
    junk_suffix_text = clean[0] + "### x" * 50_000
    scores = predict_scores(
        spark, model, [*clean[:50], *corrupted[:50], junk_suffix_text, *EDGE_CASE_TEXTS]
    )
    assert scores[:50].min() >= queries.MIN_QUALITY > scores[50:101].max()
    assert ((0 <= scores) & (scores <= 1)).all()
    assert scores[101] == scores[102] and scores[104] == scores[105]


def test_toxicity_model_generalizes_to_unseen_misspellings(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(400)]
    examples = [(text, 0) for text in texts[160:]] + list(
        zip(EDGE_CASE_TEXTS, [0, 0, None] * 3)
    )
    examples += [(insert_insults(rng, text, INSULTS), 1) for text in texts[100:160]]
    model = fit_on_dirty_data(spark, fit_toxicity_model, examples)
    misspelt = [insert_insults(rng, text, MISSPELT_INSULTS) for text in texts[50:100]]
    toxic_suffix_text = generate_text(rng, 20_000) + " zwixbrak" * 300
    scores = predict_scores(
        spark, model, [*texts[:50], *misspelt, toxic_suffix_text, *EDGE_CASE_TEXTS]
    )
    assert scores[:50].max() < 0.5 <= scores[50:101].min()
    assert ((0 <= scores[101:]) & (scores[101:] < 0.5)).all()


def test_vocabulary_includes_less_frequent_salient_ngrams(spark):
    # Synthetic insults: thousands of frequent ones and one that is less frequent.
    rng = random.Random(0)
    toxic_text = " ".join(
        "".join(rng.choices("бвгджзклмнпрстфх", k=9)) for _ in range(3000)
    )
    benign_text = " ".join(map(str, range(100_000, 103_000)))
    examples = [(f"{benign_text} {i}", 0) for i in range(200)]
    examples += [(f"{toxic_text} {i}", 1) for i in range(60)]
    examples += [(f"zwixbrak {i}", 1) for i in range(30)]
    model = fit_on_dirty_data(spark, fit_toxicity_model, examples)
    assert (
        np.isin(Bags.of(pa.array(["zwixbrak"])).grams, model.vocabulary.buckets).mean()
        > 0.9
    )
    benign_score, toxic_score = predict_scores(spark, model, ["100001", "zwixbrak"])
    assert benign_score < 0.5 <= toxic_score


def test_distributed_toxicity_training_matches_local_training(spark, monkeypatch):
    rng = random.Random(0)
    examples = [(generate_text(rng, 60), 0) for _ in range(120)]
    examples += [
        (insert_insults(rng, generate_text(rng, 60), INSULTS), 1) for _ in range(60)
    ]
    fit = partial(fit_toxicity_model, steps=4)
    local_model = fit_on_dirty_data(spark, fit, examples)
    monkeypatch.setattr(toxicity, "COLLECTED_ENTRIES", 0)
    monkeypatch.setattr(toxicity, "PARTITION_ENTRIES", 500)
    distributed_model = fit_on_dirty_data(spark, fit, examples)
    assert local_model.embeddings.any()
    for name in "embeddings", "output", "bias":
        assert np.allclose(getattr(distributed_model, name), getattr(local_model, name))


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_fit_handles_empty_and_single_class_training_data(spark, fit):
    labels_df = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "doc_id long, mark int")
    untrained_model = fit(documents(spark, []), labels_df, "mark")
    assert predict_scores(spark, untrained_model, ["some text", None]).tolist() == [
        0.5,
        0.5,
    ]
    assert predict_scores(spark, untrained_model, []).tolist() == []
    single_class_model = fit(
        documents(spark, [(1, "a b"), (2, None), (3, "")]), labels_df, "mark"
    )
    assert predict_scores(spark, single_class_model, ["some text", None]).min() > 0.9


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, medium_dir, query, label):
    scored_df = query(spark, medium_dir)
    assert scored_df.columns == ["doc_id", "held_out", "score", "predicted"]
    labels_df = queries.read(spark, medium_dir, "labels").select(
        "doc_id", F.col(label).alias("truth")
    )
    rows = scored_df.join(labels_df, "doc_id").collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert np.mean([row.predicted == row.truth for row in rows if row.held_out]) >= 0.96
