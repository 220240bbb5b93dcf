"""ProbMinHash signatures of weighted shingles, and the probability Jaccard index they estimate.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowgate.llm.arrays import GOLDEN_GAMMA, parent_indices, salt_hashes
from rowgate.llm.words import split_words

_LOW_HALF = np.uint64(2**32 - 1)
_HALF = np.uint64(32)
_PACKED_INFINITY = np.uint64(np.float32(np.inf).view(np.uint32)) << _HALF
_MAX_ARRIVALS_PER_BATCH = 64


class WeightedShingles(NamedTuple):
    """Each text's distinct shingles, their frequencies, and the distinct count per text."""

    shingles: np.ndarray
    weights: np.ndarray
    counts: np.ndarray


def weighted_shingles(texts: pa.Array, shingle_words: int) -> WeightedShingles:
    """Return the distinct shingles of each text, weighted by occurrence count."""
    shingles, counts = split_words(texts).shingles(shingle_words)
    text_idx = parent_indices(counts)
    keys = shingles + text_idx.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    weights = np.zeros(len(shingles), np.int32)
    weights[order[group_starts]] = np.diff(group_starts, append=len(shingles))
    distinct_mask = weights > 0
    distinct_counts = np.bincount(text_idx[distinct_mask], minlength=len(counts))
    return WeightedShingles(
        shingles[distinct_mask], weights[distinct_mask], distinct_counts
    )


def signatures(texts: WeightedShingles, num_registers: int) -> np.ndarray:
    """Return a ProbMinHash signature of `num_registers` values for each text.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random registers. A register stores the shingle that arrives first, so
    its collision probability for two texts is the probability Jaccard index of their weights. A
    shingle is dropped once its arrival time exceeds the maximum across its text's registers, which
    usually takes one or two arrivals.
    """
    shingles = texts.shingles
    weights = texts.weights
    text_idx = parent_indices(texts.counts)
    # Each register packs the arrival time in its high 32 bits and the shingle in its low 32 bits.
    registers = np.full((len(texts.counts), num_registers), _PACKED_INFINITY)
    elapsed, num_drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        batch_size = min(max(num_drawn // 2, 1), _MAX_ARRIVALS_PER_BATCH)
        draws = salt_hashes(
            shingles, np.arange(num_drawn, num_drawn + batch_size)[:, None]
        )
        intervals = np.log(((draws >> _HALF) + 0.5) / 2**32) / -weights
        times = elapsed + np.cumsum(intervals, axis=0)
        slot = ((draws & _LOW_HALF) * np.uint64(num_registers) >> _HALF).astype(
            np.int64
        )
        arrivals = _pack_high_bits(times) | shingles & _LOW_HALF
        np.minimum.at(
            registers.ravel(),
            (text_idx * num_registers + slot).ravel(),
            arrivals.ravel(),
        )
        active = np.flatnonzero(arrivals[-1] < registers.max(axis=1)[text_idx])
        shingles = shingles[active]
        weights = weights[active]
        text_idx = text_idx[active]
        elapsed = times[-1, active]
        num_drawn = num_drawn + batch_size
    return registers & _LOW_HALF


def band_keys(signature_rows: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each with its position."""
    num_rows, num_registers = signature_rows.shape
    salted = salt_hashes(signature_rows, np.arange(num_registers))
    return (
        salted.reshape(num_rows, num_bands, num_registers // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the sum over shared i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).

    After sorting by x / y, the maximum is the y term for j < i and the x term for j >= i, so
    cumulative sums suffice. With equal weights this reduces to the standard Jaccard index.
    """
    _, x_idx, y_idx = np.intersect1d(
        shingles, other_shingles, True, return_indices=True
    )
    order = np.argsort(weights[x_idx] / other_weights[y_idx])
    x = weights[x_idx[order]].astype(float)
    y = other_weights[y_idx[order]].astype(float)
    x_suffix_sum = weights.sum() - (np.cumsum(x) - x)
    y_prefix_sum = other_weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def _pack_high_bits(times: np.ndarray) -> np.ndarray:
    """Pack float32 times into the high 32 bits, which preserves the order of positive floats."""
    return times.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF
