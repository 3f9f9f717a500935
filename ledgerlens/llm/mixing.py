"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. Independent Bernoulli sampling would miss the target because document sizes vary.
The cube method (Deville and Tillé, "Efficient balanced sampling", Biometrika 2004) instead moves
the inclusion probabilities to 0 or 1 in a random walk that preserves the expected word and document
counts (the flight phase), until only a few are left to round (the landing phase).

The flight phase runs on hash buckets of each source, so a source of any size is distributed across
the cluster. Documents left undecided are merged into fewer buckets for the next round.
"""

from collections.abc import Mapping, Sequence
from itertools import cycle
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WORD_PATTERN
from ledgerlens.operators.skew import group_for_python_udf, lookup
from ledgerlens.storage import checkpoint

Weights = Mapping[str | None, float]

BUCKET_DOCUMENTS = 2048

# The flight phase stops at this many undecided documents; landing tries every rounding of them.
LANDING_DOCUMENTS = 10

# Initial flight steps spent on the longest documents, while the others can still offset them.
LONGEST_FIRST_STEPS = 24

# Weights are configuration held on the driver, so ``cycle_weights`` rejects more sources than this.
MAX_SOURCES = 1_000_000

SETTLED = 1e-9


def cycle_weights(docs: DataFrame, pattern: Sequence[float]) -> dict[str | None, float]:
    """Assign weights by cycling ``pattern`` over the sources, in code point order, null last."""
    source_rows = docs.select("source").distinct().limit(MAX_SOURCES + 1).collect()
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    names = sorted(
        (row.source for row in source_rows), key=lambda name: (name is None, name)
    )
    return dict(zip(names, cycle(pattern)))


def source_targets(
    sizes: Mapping[str | None, int], weights: Weights, total: float, max_repeats: float
) -> dict[str | None, float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_repeats`` per source."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [name for name in sizes if weights[name] > 0]
    active_sources.sort(key=lambda name: (sizes[name] / weights[name], weights[name]))
    total_weight = sum(weights[name] for name in active_sources)
    for name in active_sources:
        targets[name] = total * weights[name] / total_weight
        if targets[name] > max_repeats * sizes[name]:
            targets[name] = float(max_repeats * sizes[name])
            total = total - targets[name]
            total_weight = total_weight - weights[name]
    return targets


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_walk_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Take a zero-mean step along or against each row's direction until a probability is 0 or 1."""
    with np.errstate(divide="ignore"):
        max_forward = (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(
            axis=1
        )
        max_backward = (np.where(direction > 0, probs, 1 - probs) / abs(direction)).min(
            axis=1
        )
    step = np.where(
        rng.random(len(max_forward)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + step[:, None] * direction
    return np.where(abs(updated - updated.round()) < SETTLED, updated.round(), updated)


def run_flight_phase(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but a few probabilities to 0 or 1, preserving expectations and ``probs @ totals``.

    ``totals`` has two columns, word count and row count; row counts must be positive.
    """
    probs = probs.copy()
    for _ in range(LONGEST_FIRST_STEPS):
        if len(undecided := _fractional_indices(probs)) <= LANDING_DOCUMENTS:
            break
        # Project the longest document's axis onto the null space of the two constraints.
        std = np.sqrt(probs[undecided] * (1 - probs[undecided]))
        constraints, _ = np.linalg.qr(totals[undecided] * std[:, None])
        longest_idx = totals[undecided, 0].argmax()
        direction = -constraints @ constraints[longest_idx]
        direction[longest_idx] += 1
        if direction[longest_idx] < SETTLED:
            break
        probs[undecided] = _random_walk_step(
            probs[None, undecided], (std * direction)[None], rng
        )[0]

    while len(undecided := _fractional_indices(probs)) > LANDING_DOCUMENTS:
        # Three documents under two constraints can move along the constraints' cross product.
        triples = rng.permutation(undecided)[len(undecided) % 3 :].reshape(-1, 3)
        word_counts = totals[triples, 0]
        row_counts = totals[triples, 1]
        direction = np.cross(word_counts, row_counts)
        is_parallel = ~direction.any(axis=1)
        direction[is_parallel] = np.cross(row_counts[is_parallel], [0, 0, 1])
        probs[triples] = _random_walk_step(probs[triples], direction, rng)
    return probs


def run_landing_phase(probs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, minimizing the error in words and, secondarily, rows."""
    undecided = _fractional_indices(probs)
    if not len(undecided):
        return probs
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = (
        (roundings - probs[undecided])
        @ totals[undecided]
        / np.maximum(totals[undecided].mean(axis=0), 1)
    )
    rounded = probs.copy()
    rounded[undecided] = roundings[
        np.argmin(abs(errors[:, 0]) + errors[:, 1] ** 2 / 10)
    ]
    return rounded


def _run_sampling_round(units: DataFrame, seed: int, round_idx: int) -> DataFrame:
    """Run the flight phase per bucket, plus the landing phase for sources with one bucket left."""

    def sample_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("luck", "ascending"), ("doc_id", "ascending")])
        rng = np.random.default_rng([round_idx, bucket["luck"][0].as_py() % 2**64])
        totals = np.column_stack([bucket["size"], bucket["rows"]]).astype(float)
        probs = run_flight_phase(bucket["chance"].to_numpy(), totals, rng)
        if bucket["buckets"][0].as_py() == 1:
            probs = run_landing_phase(probs, totals)
        return bucket.drop_columns("chance").append_column("chance", pa.array(probs))

    doc_hash = F.xxhash64(F.lit(seed), "source", "doc_id")
    bucketed = units.withColumns(
        {"luck": doc_hash, "bucket": F.pmod(doc_hash, "buckets")}
    )
    return group_for_python_udf(bucketed, ["source", "bucket"]).applyInArrow(
        sample_bucket, bucketed.schema
    )


def _with_sampling_rates(
    units: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: float,
    bucket_documents: int,
) -> DataFrame:
    """Add per-source targets and sampling rates. Collects and broadcasts one row per weight."""
    spark = units.sparkSession
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    names_table = pa.table({"name": pa.array(list(weights), pa.string())})
    listed_sources = spark.createDataFrame(names_table).withColumn(
        "listed", F.lit(True)
    )
    sources = (
        units.join(F.broadcast(listed_sources), join_condition, "left")
        .groupBy("listed", "name")
        .agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
        .collect()
    )
    target_words = budget * sum(source.size for source in sources)
    sources = [source for source in sources if source.listed]
    sizes = {source.name: source.size for source in sources}
    targets = source_targets(sizes, weights, target_words, max_repeats)
    bucket_counts = [ceil(source.documents / bucket_documents) for source in sources]
    source_stats = {
        "name": pa.array(list(sizes), pa.string()),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array(targets.values(), pa.float64()),
        "buckets": pa.array(bucket_counts, pa.int64()),
    }
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return (
        units.join(
            F.broadcast(spark.createDataFrame(pa.table(source_stats))), join_condition
        )
        .withColumns({"certain": F.floor(rate), "chance": rate - F.floor(rate)})
        .drop("name")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    bucket_documents: int = BUCKET_DOCUMENTS,
) -> DataFrame:
    """Compute the copy count for each document in ``docs`` (``doc_id``, ``text``, ``source``).

    Args:
        weights: Relative weight of each source; ``None`` is the key for the null source. Sources
            that are not listed are excluded from the result.
        budget: Size of the mix as a multiple of the total word count of ``docs``.
        max_repeats: Maximum number of copies of any document.

    Returns:
        ``doc_id``, ``size`` in words, its ``source_size`` and that source's ``target``, the words
        ``taken``, the number of ``copies`` and the ``source``. The result depends on the seed but
        not on how ``docs`` is partitioned. A null or empty text has size 0, and a source without
        words is not sampled. Rows with the same ``doc_id`` (including null) within a source count
        as one document of their combined size. Other columns are ignored, and empty input
        produces empty output.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    units = checkpoint(
        docs.select("doc_id", "source", word_count.alias("size"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    units = _with_sampling_rates(units, weights, budget, max_repeats, bucket_documents)
    is_decided = F.col("chance").isin(0.0, 1.0)
    merge_factor = max(2, bucket_documents // LANDING_DOCUMENTS)
    decided, round_idx = None, 0
    while decided is None or not units.isEmpty():
        sampled = checkpoint(_run_sampling_round(units, seed, round_idx))
        decided = (
            sampled.where(is_decided)
            if decided is None
            else decided.union(sampled.where(is_decided))
        )
        units = sampled.where(~is_decided).withColumn(
            "buckets", F.ceil(F.col("buckets") / merge_factor)
        )
        round_idx += 1

    copies = F.col("certain") + F.col("chance").cast("long")
    return decided.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, according to the copy counts from ``plan_mix``."""
    join_key = F.struct("doc_id", "source").alias("unit")
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    copy_counts = plan.where("copies > 0").select(join_key, "copies")
    return (
        lookup(
            keyed_docs,
            copy_counts,
            ["unit"],
            spread=["row"],
            sample_from=docs.select(join_key),
        )
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
