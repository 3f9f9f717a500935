"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", VLDB 2021).

An exponential value is sampled for each element and register. Each register keeps the minimum,
quantised to a power of ``BASE``. The sketch of a union is the element-wise maximum of the sketches,
and the fraction of matching registers approximates the Jaccard similarity of two sets.
"""

import numpy as np

from ledgerlens.llm.arrays import GOLDEN_GAMMA, run_ids, hash_uint64
from ledgerlens.llm.words import Runs

# The paper's parameters for two-byte registers, suitable for sets of up to 10^18 elements.
BASE, RATE, MAX_REGISTER = 1.001, 20, 65_535


def sketch_sets(sets: Runs, num_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes; an empty set gives all zeros.

    Each element's values are sampled in ascending order from a Poisson process whose points are
    assigned to random registers. Sampling stops once the element's value exceeds every register
    minimum, which in a large set usually takes a single point.
    """
    minima = np.full((len(sets.counts), num_registers), np.inf)
    elements = sets.values
    set_ids = run_ids(sets.counts)
    last_times = 0.0
    num_sampled = 0
    while len(elements):
        point_ids = np.arange(
            num_sampled, num_sampled + num_sampled // 2 + 1, dtype=np.uint64
        )
        bits = hash_uint64(elements + ((point_ids + 1) * GOLDEN_GAMMA)[:, None])
        uniform = ((bits >> 24).view(np.int64) + 0.5) / 2**40
        arrival_times = last_times - np.cumsum(np.log(uniform), axis=0)
        indices = set_ids * num_registers + (
            (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(minima.ravel(), indices.ravel(), arrival_times.ravel())
        active = np.flatnonzero(arrival_times[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_times = arrival_times[-1, active]
        num_sampled += len(point_ids)
    registers = 1 - np.log(minima / (num_registers * RATE)) / np.log(BASE)
    return registers.clip(0, MAX_REGISTER).astype(np.uint16)


def _log_likelihood(
    counts: np.ndarray, size_frac: np.ndarray, jaccard: np.ndarray
) -> np.ndarray:
    probs = np.stack(
        [
            size_frac - (1 - size_frac) * jaccard,
            1 - size_frac - size_frac * jaccard,
            jaccard,
        ]
    )
    return (counts * np.log(np.maximum(probs, 1e-12))).sum(axis=0)


def joint_estimate(
    left: np.ndarray, right: np.ndarray, size_frac: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum likelihood Jaccard estimate and log-likelihood ratio per sketch pair.

    ``size_frac`` is ``|A| / (|A| + |B|)`` for left set A and right set B. The likelihood is based
    on the counts of higher, lower and equal registers; with ``BASE`` this close to 1, its maximum
    has a closed form. The ratio compares that maximum with the best likelihood for a similarity of
    at least ``threshold``. For sets that meet the threshold, the log ratio exceeds x with
    probability below exp(-x).
    """
    higher = np.count_nonzero(left > right, axis=1)
    lower = np.count_nonzero(left < right, axis=1)
    equal = left.shape[1] - higher - lower
    left_term = size_frac**2 * (equal + lower)
    right_term = (1 - size_frac) ** 2 * (equal + higher)
    product = size_frac * (1 - size_frac)
    root = np.sqrt((left_term - right_term) ** 2 + 4 * higher * lower * product**2)
    estimate = (left_term + right_term - root) / (2 * left.shape[1] * product)
    counts = np.stack([higher, lower, equal])
    max_loglik = _log_likelihood(counts, size_frac, estimate)
    return estimate, max_loglik - _log_likelihood(
        counts, size_frac, np.maximum(estimate, threshold)
    )
