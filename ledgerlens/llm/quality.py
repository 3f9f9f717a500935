"""Document quality classification using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, "Random features for large-scale kernel machines", 2007)
approximate a Gaussian kernel, reducing the fit to a small linear system. Each partition computes
partial sums of the normal equations, and only the total is collected. Isotonic regression on
leave-one-out scores then calibrates ridge scores into probabilities, so every example is used for
both training and calibration without label leakage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import to_list_array, to_padded_matrix, run_ids, text_slices
from ledgerlens.llm.examples import sample_training_examples
from ledgerlens.llm.words import (
    Runs,
    concat_text_bytes,
    shingles,
    split_spans,
    split_words,
)
from ledgerlens.storage import checkpoint

MAX_EXAMPLES = 500_000
PARTITION_EXAMPLES = 16_384

# Character classes whose relative frequencies are used as text statistics.
CHARACTER_KINDS = (
    ascii_uppercase,
    digits,
    ".",
    ",;:",
    "!?",
    "#$%&*+<=>@^_~",
    "|\\/[]{}",
    "\n",
)
BYTE_TO_KIND = bytes(
    next(
        (
            kind_id
            for kind_id, chars in enumerate(CHARACTER_KINDS, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
SHORT_WORD, LONG_WORD = 3, 16
NUM_STATISTICS = len(CHARACTER_KINDS) + 10

# Clip standardised statistics to this bound so outliers resemble the extremes seen in training.
MAX_DEVIATIONS = 5

# Calibration bins per unit of ridge score, over the range [-1, 2].
CALIBRATION_STEPS = 256


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = concat_text_bytes(texts)
    words, lengths = split_words(data, offsets)
    lines, _ = split_spans(data, offsets, ord("\n"))

    kinds = np.frombuffer(data.translate(BYTE_TO_KIND), np.uint8)
    positions = np.flatnonzero(kinds != 0)
    row_starts = run_ids(np.diff(np.searchsorted(positions, offsets))) * len(
        CHARACTER_KINDS
    )
    char_counts = np.bincount(
        row_starts + kinds[positions] - 1, minlength=len(texts) * len(CHARACTER_KINDS)
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return Runs(values, words.counts).sums() / np.maximum(words.counts, 1)

    def compute_duplicate_ratio(runs: Runs) -> np.ndarray:
        return (runs.counts - runs.distinct().counts) / np.maximum(runs.counts, 1)

    doc_word_keys = words.values + run_ids(words.counts).view(np.uint64)
    mean_length = average_over_words(lengths.values)
    length_variance = np.maximum(
        average_over_words(lengths.values**2) - mean_length**2, 0
    )
    ratios = [
        char_counts.reshape(len(texts), -1) / np.diff(offsets)[:, None],
        average_over_words(lengths.values <= SHORT_WORD),
        average_over_words(lengths.values >= LONG_WORD),
        average_over_words(np.diff(doc_word_keys, prepend=np.uint64(0)) == 0),
        compute_duplicate_ratio(words),
        compute_duplicate_ratio(shingles(words, 2)),
        compute_duplicate_ratio(shingles(words, 5)),
        compute_duplicate_ratio(lines),
    ]
    size_stats = [words.counts, mean_length, length_variance]
    return np.column_stack([*map(np.sqrt, ratios), *map(np.log1p, size_stats)])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the classifier's inputs from each full text, in any space-delimited language.

    The statistics are the ratios of each character class; of short, long and consecutively repeated
    words; and of duplicate words, n-grams and lines; plus the word count and the mean and variance
    of word length.
    """
    chunks = [_compute_statistics(texts[rows]) for rows in text_slices(texts)]
    return np.concatenate([np.empty((0, NUM_STATISTICS)), *chunks])


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = ((statistics - self.centre) / self.spread).clip(
            -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a calibration curve, with the positive rate ``prior`` as the intercept."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is high quality, treating null as empty."""

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            raw_scores = np.full(len(texts), self.prior)
            for rows in text_slices(texts):
                raw_scores[rows] += (
                    self.features(_compute_statistics(texts[rows])) @ self.weights
                )
            return pa.array(np.interp(raw_scores, *self.curve).round(9))

        return score_udf(text)


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators (PAVA) and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts])[
        np.argsort(scores)
    ]:
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_sums, sizes = np.array(pools).T
    return score_sums / sizes, positive_sums / sizes


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X'X`` and ``X'y`` per partition, then sum them element-wise in Spark."""
    dim = features.width + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((dim, dim))
        for batch in batches:
            targets = batch["label"].to_numpy() - prior
            augmented = np.column_stack(
                [features(to_padded_matrix(batch["statistics"])), targets]
            )
            partial_gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(partial_gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": partial_gram.ravel()[flat_indices]}
        )

    sums = (
        examples.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    gram = np.zeros((dim, dim))
    gram.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    gram += np.triu(gram, 1).T
    return gram[:-1, :-1], gram[:-1, -1]


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the examples' leave-one-out scores."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(to_padded_matrix(batch["statistics"]))
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", x @ gram_inverse, x)
            scores = labels + (prior + x @ weights - labels) / (1 - leverage)
            bins = (scores.clip(-1, 2) * CALIBRATION_STEPS).round().astype(np.int32)
            yield pa.record_batch({"step": bins, "label": labels})

    histogram = (
        examples.mapInArrow(score_leave_one_out, "step int, label int")
        .groupBy("step")
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    bins, positives, counts = np.array(histogram, float).T
    return fit_isotonic_curve(bins / CALIBRATION_STEPS, positives, counts)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    frequencies: int = 192,
    bandwidth: float = 5.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels``, where 1 is the positive class.

    Args:
        max_examples: Maximum number of labelled IDs to train on; see ``sample_training_examples``.
        frequencies: Number of random frequencies, each producing two features. More frequencies
            improve the kernel approximation.
        bandwidth: Kernel bandwidth, in standard deviations of the statistics.

    Scores depend only on the text, so identical texts get identical scores. Duplicate rows count
    once per occurrence, and other columns are ignored. If all examples have the same label, that
    label is every text's score. With no examples, every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def compute_statistics_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(text_statistics(texts))

    examples = checkpoint(
        sample_training_examples(docs, labels, label, max_examples).select(
            compute_statistics_udf("text").alias("statistics"), "label"
        )
    )
    stat_columns = [F.col("statistics")[i] for i in range(NUM_STATISTICS)]
    count, prior, means, stddevs = examples.agg(
        F.count("*"),
        F.avg("label"),
        F.array([F.zeroifnull(F.avg(column)) for column in stat_columns]),
        F.array(
            [F.greatest(F.stddev_pop(column), F.lit(0.05)) for column in stat_columns]
        ),
    ).first()
    projection = np.random.default_rng(seed).normal(size=(NUM_STATISTICS, frequencies))
    features = FourierFeatures(
        np.array(means), np.array(stddevs), projection / bandwidth
    )
    if not count:
        return QualityModel(
            features, 0.5, np.zeros(features.width), (np.zeros(1), np.full(1, 0.5))
        )

    examples = examples.repartition(ceil(count / PARTITION_EXAMPLES))
    gram, moments = _normal_equations(examples, features, prior)
    gram_inverse = np.linalg.inv(gram + ridge * np.eye(features.width))
    weights = gram_inverse @ moments
    curve = _calibrate(examples, features, prior, weights, gram_inverse)
    return QualityModel(features, prior, weights, curve)
