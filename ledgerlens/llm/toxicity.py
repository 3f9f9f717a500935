"""A bag-of-subwords toxicity classifier.

Following Joulin et al., "Bag of tricks for efficient text classification" (2017), a text is
represented by the mean of its character n-gram embeddings, which are trained jointly with a linear
softmax layer. An unseen misspelling still shares most of its n-grams with the intended word.

An unweighted mean would dilute a few insults in a long text, so each n-gram is weighted by its
salience: the strength of the evidence that it is more common in toxic texts. Spark computes the
counts and reduces each example to its salient n-grams, each of which gets an embedding. Small
feature matrices are collected for training on the driver; larger ones stay distributed, and Spark
aggregates the gradient at each step.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import run_offsets, run_ids, text_slices
from ledgerlens.llm.examples import sample_training_examples
from ledgerlens.llm.subwords import BUCKETS, Bags
from ledgerlens.storage import checkpoint, checkpoint_and_count

MAX_EXAMPLES = 40_000

# Above COLLECTED_ENTRIES entries, training is distributed, at about PARTITION_ENTRIES per partition.
COLLECTED_ENTRIES = 4_000_000
PARTITION_ENTRIES = 2_000_000

# Gradients lie in [-1, 1]. Spark sums them in fixed point so the result is independent of order.
GRADIENT_UNIT = 2.0**-60

PARTITION_BYTES = 8 << 20
SLICE_BYTES = 2 << 20

# An n-gram is salient if its toxic rate exceeds the base rate by this many standard deviations.
DEVIATIONS = 4

# Every n-gram also contributes a zero vector with this weight, so that frequency still matters.
BACKGROUND = 0.003


@dataclass(frozen=True)
class Vocabulary:
    """Hash buckets of the n-grams that have an embedding, and their salience weights."""

    buckets: np.ndarray
    salience: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, n-gram indices and normalized weights, ordered by text."""
        bags = Bags.of(texts)
        text_idx, ngram_idx, counts = bags.entries(self.buckets)
        weights = counts * self.salience[ngram_idx]
        totals = (
            1 + BACKGROUND * bags.sizes() + np.bincount(text_idx, weights, len(texts))
        )
        return text_idx, ngram_idx, weights / totals[text_idx]


def _sparse_dense_matmul(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
    count: int,
) -> np.ndarray:
    """Multiply the sparse COO matrix ``(row_idx, col_idx, weights)`` by ``dense``."""
    return np.column_stack(
        [np.bincount(row_idx, weights * column[col_idx], count) for column in dense.T]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(
        self, text: np.ndarray, ngram_idx: np.ndarray, weights: np.ndarray, count: int
    ) -> np.ndarray:
        """Return (harmless, toxic) probabilities. Averaging commutes with the linear layer."""
        ngram_logits = self.embeddings @ self.output
        return _softmax(
            _sparse_dense_matmul(text, ngram_idx, weights, ngram_logits, count)
            + self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is toxic. Nulls are scored as empty text."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for rows in text_slices(texts, SLICE_BYTES):
                chunk = texts[rows]
                scores[rows] = self.probabilities(
                    *self.vocabulary.shares(chunk), len(chunk)
                )[:, 1]
            return pa.array(scores)

        return toxicity(text)


def _build_vocabulary(examples: DataFrame) -> tuple[Vocabulary, int]:
    """Return all salient n-grams and an upper bound on the number of feature matrix entries.

    Collects at most one row per hash bucket to the driver.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic = np.zeros(BUCKETS)
        total = np.zeros(BUCKETS)
        for batch in batches:
            for rows in text_slices(batch["text"], SLICE_BYTES):
                bags = Bags.of(batch["text"][rows])
                labels = batch["label"][rows].to_numpy()
                toxic += bags.frequencies(labels)
                total += bags.frequencies(np.ones(len(labels)))
        seen = np.flatnonzero(total)
        yield pa.record_batch(
            {"bucket": seen, "toxic": toxic[seen], "total": total[seen]}
        )

    counts = (
        examples.mapInArrow(count_ngrams, "bucket long, toxic double, total double")
        .groupBy("bucket")
        .agg(F.sum("toxic"), F.sum("total"))
        .toArrow()
    )
    buckets, toxic, total = (column.to_numpy() for column in counts.columns)
    base_rate = toxic.sum() / (total.sum() + 1)
    z_squared = DEVIATIONS**2
    # Use the lower bound of the Wilson score interval for each n-gram's toxic rate.
    margin = DEVIATIONS * np.sqrt(toxic * (1 - toxic / total) + z_squared / 4)
    excess = ((toxic + z_squared / 2 - margin) / (total + z_squared) - base_rate) / (
        1 - base_rate
    )
    ranked = np.lexsort([buckets, -excess])
    ranked = ranked[excess[ranked] > 0]
    return Vocabulary(buckets[ranked], excess[ranked] ** 2), int(total[ranked].sum())


def _build_ngram_bags(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each example's label, salient n-grams and a partitioning-independent ``key``."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], SLICE_BYTES):
                chunk = batch[rows]
                text_idx, ngram_idx, weights = vocabulary.shares(chunk["text"])
                offsets = run_offsets(
                    np.bincount(text_idx, minlength=len(chunk))
                ).astype(np.int32)
                ngrams = pa.ListArray.from_arrays(offsets, ngram_idx.astype(np.int32))
                weights = pa.ListArray.from_arrays(offsets, weights.astype(np.float32))
                columns = [chunk["key"], chunk["label"], ngrams, weights]
                yield pa.record_batch(columns, ["key", "label", "grams", "shares"])

    keyed = examples.withColumn("key", F.xxhash64("text", "label"))
    schema = "key long, label int, grams array<int>, shares array<float>"
    return keyed.mapInArrow(featurize, schema)


def _unpack_bags(bags: pa.Table) -> tuple[np.ndarray, ...]:
    """Return each entry's text index, n-gram index and weight, and each text's one-hot label."""
    ngrams = bags["grams"].combine_chunks()
    weights = bags["shares"].combine_chunks()
    text_idx = run_ids(np.diff(ngrams.offsets))
    ngram_idx = ngrams.flatten().to_numpy().astype(np.int64)
    return (
        text_idx,
        ngram_idx,
        weights.flatten().to_numpy(),
        np.eye(2)[bags["label"].to_numpy()],
    )


def _compute_gradients(
    bags: tuple[np.ndarray, ...], count: int, logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Compute the contribution of ``bags`` to the mean gradient over ``count`` examples.

    The result has one row per n-gram, followed by one row for the bias.
    """
    text_idx, ngram_idx, weights, targets = bags
    predicted = _softmax(
        _sparse_dense_matmul(text_idx, ngram_idx, weights, logits, len(targets)) + bias
    )
    errors = (predicted - targets) / count
    return np.vstack(
        [
            _sparse_dense_matmul(ngram_idx, text_idx, weights, errors, len(logits)),
            errors.sum(axis=0),
        ]
    )


def _aggregate_gradients(
    bags: DataFrame, count: int, logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Sum ``_compute_gradients`` over all partitions of ``bags``.

    Collects at most one row per n-gram, plus one for the bias, to the driver.
    """

    def sum_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(logits) + 1, 2), np.int64)
        for batch in batches:
            batch_gradients = _compute_gradients(
                _unpack_bags(pa.table(batch)), count, logits, bias
            )
            totals += np.rint(batch_gradients / GRADIENT_UNIT).astype(np.int64)
        nonzero = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero,
                "harmless": totals[nonzero, 0],
                "toxic": totals[nonzero, 1],
            }
        )

    sums = (
        bags.mapInArrow(sum_partition_gradients, "row long, harmless long, toxic long")
        .groupBy("row")
        .agg(F.sum("harmless"), F.sum("toxic"))
        .toArrow()
    )
    rows, *sums_by_label = (column.to_numpy() for column in sums.columns)
    gradients = np.zeros((len(logits) + 1, 2))
    gradients[rows] = np.column_stack(sums_by_label) * GRADIENT_UNIT
    return gradients


def _train(
    model: ToxicityModel, gradient_fn: Callable, steps: int, rate: float
) -> None:
    """Minimize cross-entropy with Adam, updating the embeddings and softmax layer in place."""
    parameters = model.embeddings, model.output, model.bias
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        logit_grads = gradient_fn(model.embeddings @ model.output, model.bias)
        gradients = (
            logit_grads[:-1] @ model.output.T,
            model.embeddings.T @ logit_grads[:-1],
            logit_grads[-1],
        )
        for param, gradient, (mean, mean_sq) in zip(parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= (
                rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-9)
            )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 8,
    steps: int = 80,
    rate: float = 0.15,
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier on ``docs`` (``doc_id``, ``text``) and ``labels``, where 1 is toxic.

    Trains on at most ``max_examples`` labelled IDs; see ``sample_training_examples``. Scores depend
    only on the text, so identical texts get the same score. Examples are deduplicated by text and
    label, and other columns are ignored. Texts with no salient n-grams, including empty ones, are
    scored by the learned bias alone. With no training examples, every text scores 0.5.
    """
    sampled = sample_training_examples(docs, labels, label, max_examples).select(
        "text", "label"
    )
    examples, total_bytes = checkpoint_and_count(
        sampled.distinct(), F.octet_length("text")
    )
    examples = examples.coalesce(max(1, ceil(total_bytes / PARTITION_BYTES)))
    vocabulary, num_entries = _build_vocabulary(examples)
    bags = _build_ngram_bags(examples, vocabulary)
    if num_entries <= COLLECTED_ENTRIES:
        collected = bags.toArrow().sort_by("key")
        label_counts = np.bincount(collected["label"].to_numpy(), minlength=2)
        gradient_fn = (
            partial(_compute_gradients, _unpack_bags(collected), len(collected))
            if len(collected)
            else None
        )
    else:
        partitioned = bags.repartition(ceil(num_entries / PARTITION_ENTRIES), "key")
        checkpointed = checkpoint(partitioned.sortWithinPartitions("key"))
        label_counts = np.array(
            checkpointed.selectExpr(
                "count_if(label = 0)", "count_if(label = 1)"
            ).first()
        )
        gradient_fn = partial(_aggregate_gradients, checkpointed, label_counts.sum())
    model = ToxicityModel(
        vocabulary,
        np.zeros((len(vocabulary.buckets), dimensions)),
        np.random.default_rng(seed).normal(size=(dimensions, 2)) / np.sqrt(dimensions),
        np.log1p(label_counts),
    )
    if gradient_fn:
        _train(model, gradient_fn, steps, rate)
    return model
