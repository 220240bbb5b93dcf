"""Bitwise byte prediction with online logistic context mixing.

Each predictor counts the bits observed in a hashed context. A mixer sums the predictors' log odds
using weights selected by a gate, and an adaptive probability map (APM) refines the result. The
mixer and the APM are trained online. See Mahoney, "Adaptive Weighing of Context Models for Lossless
Data Compression" (2005).

A text is encoded as its words, each followed by a space, and then a newline. Contexts are limited
to the current word or, for a word's first byte, the suffix of the previous word. A text therefore
splits into units whose cost is independent of position, so each distinct unit in a corpus only
needs to be encoded once:

- an opening unit is the last bytes of a word (up to three), a space, and the byte it predicts;
- a word unit is a word and a space, and predicts every byte except the first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowgate.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    salt_hashes,
    mix64,
)
from rowgate.llm.words import Words, copy_spans

# Context length of each predictor, in bytes. One extra predictor uses the full unit prefix.
ORDERS = (1, 2, 3, 5)
PREDICTORS = len(ORDERS) + 1

_SPACE, _END = ord(" "), ord("\n")
_OPENING_BYTES = 3
_CONFIDENCE_LEVELS = 12
_GATES = 2 * 8 * _CONFIDENCE_LEVELS
_INPUTS = PREDICTORS + 1
_MAX_LOG_ODDS, _MAP_STEPS = 12.0, 25
_MAP_CELLS, _MAP_PRIOR = 256 * _MAP_STEPS, 50.0
_SMOOTHING = np.float32(0.05)
_LEARNING_RATE = 0.05
_BYTES_PER_STEP = 1024
_BIT_PLACES = np.arange(8)[:, None]


class Units(NamedTuple):
    """Unit `keys` for a batch of texts: all word units in order, followed by all opening units.

    Each text has one opening unit per word, plus one that predicts the end of the text.
    """

    words: Words
    keys: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Units":
        """Build units from `words`, keying word units by hash and opening units by packed bytes."""
        suffixes = np.zeros(len(words.starts), np.int64)
        for lag in range(_OPENING_BYTES, 0, -1):
            in_word = words.ends - lag >= words.starts
            suffixes = suffixes << 8 | np.where(
                in_word, words.data[words.ends - lag], _SPACE
            )
        prev_suffixes = np.insert(
            suffixes, words.bounds[:-1], int.from_bytes(b" " * _OPENING_BYTES)
        )
        first_bytes = np.insert(words.data[words.starts], words.bounds[1:], _END)
        opening_keys = (prev_suffixes << 8 | _SPACE) << 8 | first_bytes
        return cls(words, np.append(words.hashes.view(np.int64), opening_keys))

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the units at `indices`, which must be in ascending order."""
        is_word = indices < len(self.words.starts)
        width = _OPENING_BYTES + 2
        words = self.words.spelled(indices[is_word]).cast(pa.binary())
        packed = self.keys[indices[~is_word]].astype(">i8").view(np.uint8)
        ends = np.arange(8, len(packed) + 1, 8)
        openings = copy_spans(packed, ends - width, ends).cast(pa.binary())
        return pa.concat_arrays(
            [pc.binary_join_element_wise(words, b"", b" "), openings]
        )


class _BitBatch(NamedTuple):
    """A batch of target bytes as eight rows of bits, with each bit's hash slot per predictor."""

    unit: np.ndarray
    is_opening: np.ndarray
    values: np.ndarray
    partial_bytes: np.ndarray
    slots: np.ndarray


def _iter_bit_batches(units: pa.Array, table_bits: int) -> Iterator[_BitBatch]:
    """Yield the target bytes of `units` in batches of `_BYTES_PER_STEP`."""
    lengths = pc.binary_length(units).to_numpy()
    offsets = counts_to_offsets(lengths)
    data = np.frombuffer(pa.concat_arrays([units]).buffers()[2], np.uint8)[
        : offsets[-1]
    ]
    is_opening = data[offsets[1:] - 1] != _SPACE
    n_targets = np.where(is_opening, 1, lengths - 1)
    unit_idx = parent_indices(n_targets)
    positions = concat_ranges(offsets[1:] - n_targets, n_targets)

    pos_in_unit = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(salt_hashes(data + GOLDEN_GAMMA, pos_in_unit))
    )
    contexts = [prefix_sums[positions] - prefix_sums[offsets[unit_idx]]]
    history = np.zeros(len(positions), np.uint64)
    for lag in range(1, max(ORDERS) + 1):
        in_unit = pos_in_unit[positions] >= lag
        history = history << np.uint64(8) | np.where(
            in_unit, data[(positions - lag) * in_unit], _SPACE
        )
        if lag in ORDERS:
            contexts.insert(-1, history)
    context_hashes = (mix64(np.array(contexts)) >> np.uint64(64 - table_bits)).astype(
        np.int32
    )
    table_offsets = (np.arange(PREDICTORS, dtype=np.int32) << table_bits)[:, None, None]

    for start in range(0, len(positions), _BYTES_PER_STEP):
        batch = slice(start, start + _BYTES_PER_STEP)
        with_sentinel = data[positions[batch]].astype(np.int32) | 256
        partial_bytes = (with_sentinel >> 8 - _BIT_PLACES).astype(np.int32)
        slots = table_offsets | context_hashes[:, None, batch] ^ partial_bytes
        values = with_sentinel >> 7 - _BIT_PLACES & 1
        yield _BitBatch(
            unit_idx[batch], is_opening[unit_idx[batch]], values, partial_bytes, slots
        )


def count_bits(batches: Iterator[pa.RecordBatch], table_bits: int) -> np.ndarray:
    """Count the zero and one bits per hash slot across batches of `(unit, count)` rows."""
    bit_counts = np.zeros(2 * PREDICTORS << table_bits)
    for batch in batches:
        unit_counts = batch["count"].to_numpy().astype(float)
        for bits in _iter_bit_batches(batch["unit"], table_bits):
            occurrences = np.broadcast_to(unit_counts[bits.unit], bits.slots.shape)
            np.add.at(
                bit_counts, (2 * bits.slots + bits.values).ravel(), occurrences.ravel()
            )
    return bit_counts


@dataclass(frozen=True)
class ContextMixer:
    """Model state: bit counts per slot, mixer weights per gate, and APM ones and totals per cell."""

    counts: np.ndarray
    weights: np.ndarray
    map_counts: np.ndarray

    # Length of the state vector returned by `learn`.
    STATE = _GATES * (_INPUTS + 1) + 2 * _MAP_CELLS

    @classmethod
    def of(cls, counts: np.ndarray, state: np.ndarray | None = None) -> "ContextMixer":
        """Build an averaged mixer from `state`, the sum of state vectors returned by `learn`."""
        state = np.zeros(cls.STATE) if state is None else state
        gate_counts, weighted_sums, map_counts = np.split(
            state, [_GATES, _GATES * (_INPUTS + 1)]
        )
        weights = np.tile(
            np.append(np.full(PREDICTORS, 1 / PREDICTORS), 0)[:, None], _GATES
        )
        np.divide(
            weighted_sums.reshape(weights.shape),
            gate_counts,
            weights,
            where=gate_counts > 0,
        )
        counts = counts.astype(np.float32, copy=False).reshape(-1, 2)
        return cls(
            counts, weights.astype(np.float32), map_counts.reshape(2, _MAP_CELLS).copy()
        )

    def costs(self, units: pa.Array) -> np.ndarray:
        """Return the code length of each unit, in bits."""
        costs = np.zeros(len(units))
        for bits in _iter_bit_batches(units, self._table_bits):
            log_odds = self._mix(*self._inputs(bits))
            prob_one = (_sigmoid(log_odds) + self._refine(bits, log_odds)) / 2
            surprisal = -np.log2(
                np.where(bits.values, prob_one, 1 - prob_one), dtype=float
            )
            np.add.at(costs, bits.unit, surprisal.sum(axis=0))
        return costs

    def learn(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Train online on `(unit, count)` rows, updating the model after each mini-batch.

        Returns the final state vector, scaled so that states can be summed across tasks.
        """
        gate_counts = np.zeros(_GATES)
        sum_sq_grads = np.full(self.weights.shape, 1e-6)
        for batch in batches:
            unit_counts = batch["count"].to_numpy().astype(np.float32)
            for bits in _iter_bit_batches(batch["unit"], self._table_bits):
                inputs, gates = self._inputs(bits, counted=True)
                log_odds = self._mix(inputs, gates)
                occurrences = unit_counts[bits.unit]
                errors = (bits.values - _sigmoid(log_odds)) * occurrences
                grads = np.array([_sum_by(gates, x * errors, _GATES) for x in inputs])
                sum_sq_grads += grads**2
                self.weights[:] += _LEARNING_RATE * grads / np.sqrt(sum_sq_grads)
                gate_counts += _sum_by(
                    gates, np.broadcast_to(occurrences, gates.shape), _GATES
                )
                for cells, cell_weight in _interpolation_cells(bits, log_odds):
                    weighted_counts = cell_weight * occurrences
                    self.map_counts[0] += _sum_by(
                        cells, weighted_counts * bits.values, _MAP_CELLS
                    )
                    self.map_counts[1] += _sum_by(cells, weighted_counts, _MAP_CELLS)
        return np.concatenate(
            [gate_counts, self.weights * gate_counts, self.map_counts], axis=None
        )

    @property
    def _table_bits(self) -> int:
        return (len(self.counts) // PREDICTORS).bit_length() - 1

    def _inputs(
        self, bits: _BitBatch, counted: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mixer inputs (predictor log odds plus a bias term) and the gate for each bit.

        If `counted`, each bit is first subtracted from the counts (leave-one-out). Without this,
        the mixer would overfit to contexts seen only once. The gate is selected by the unit type,
        the bit position, and the observation count of the longest context.
        """
        slot_counts = self.counts.take(bits.slots, axis=0)
        zeros = slot_counts[..., 0]
        ones = slot_counts[..., 1]
        if counted:
            targets = bits.values.astype(np.float32)
            zeros = zeros - (1 - targets)
            ones = ones - targets
        inputs = np.ones((_INPUTS, *bits.values.shape), np.float32)
        np.log((ones + _SMOOTHING) / (zeros + _SMOOTHING), out=inputs[:-1])
        confidence = np.minimum(
            np.log1p(2 * (zeros[-1] + ones[-1])), _CONFIDENCE_LEVELS - 1
        )
        gates = (
            8 * bits.is_opening + _BIT_PLACES
        ) * _CONFIDENCE_LEVELS + confidence.astype(int)
        return inputs, gates

    def _mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        log_odds = (self.weights.take(gates, axis=1) * inputs).sum(axis=0)
        return np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def _refine(self, bits: _BitBatch, log_odds: np.ndarray) -> np.ndarray:
        """Return the APM's probability that each bit is 1, given its partial byte and log odds."""
        ones = _MAP_PRIOR * _sigmoid(log_odds)
        total = _MAP_PRIOR
        for cells, cell_weight in _interpolation_cells(bits, log_odds):
            ones = ones + cell_weight * self.map_counts[0].take(cells)
            total = total + cell_weight * self.map_counts[1].take(cells)
        return ones / total


def _interpolation_cells(
    bits: _BitBatch, log_odds: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Return the two adjacent APM cells for each bit, with their interpolation weights."""
    position = (log_odds + _MAX_LOG_ODDS) * ((_MAP_STEPS - 1) / (2 * _MAX_LOG_ODDS))
    lower = np.minimum(np.floor(position), _MAP_STEPS - 2)
    cells = bits.partial_bytes * _MAP_STEPS + lower.astype(int)
    upper_weight = position - lower
    return (cells, 1 - upper_weight), (cells + 1, upper_weight)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _sum_by(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups.ravel(), values.ravel(), n_groups)
