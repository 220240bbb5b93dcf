"""Deterministic weighted finite-state transducers that read and write one symbol at a time."""

from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """Transition tables of next state, output symbol and weight, by state and input symbol."""

    next_state: np.ndarray
    output: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls,
        transition: Callable[[Hashable, int], Arc],
        start: Hashable,
        num_symbols: int,
    ) -> "Transducer":
        """Build the transition tables for all states reachable from `start`, which is state 0."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            for symbol in range(num_symbols):
                target, output, weight = transition(state, symbol)
                if state_ids.setdefault(target, len(states)) == len(states):
                    states.append(target)
                arcs.append((state_ids[target], output, weight))
        return cls(
            *(np.reshape(table, (-1, num_symbols)) for table in zip(*arcs, strict=True))
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to `other` and multiplies weights."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            self_idx = states[0], symbol
            other_idx = states[1], self.output[self_idx]
            targets = self.next_state[self_idx], other.next_state[other_idx]
            return (
                targets,
                other.output[other_idx],
                self.weight[self_idx] * other.weight[other_idx],
            )

        return self.of(transition, (0, 0), self.output.shape[1])

    def run(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the sequences delimited by `bounds` in lockstep. Return arc outputs and weights."""
        states = np.zeros(len(symbols), np.int64)
        pos, end = bounds[:-1], bounds[1:]
        while (active := pos + 1 < end).any():
            pos, end = pos[active], end[active]
            states[pos + 1] = self.next_state[states[pos], symbols[pos]]
            pos = pos + 1
        return self.output[states, symbols], self.weight[states, symbols]
