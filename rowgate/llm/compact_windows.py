"""Compact windows: all the subsequences of a text that share a min-hash, as one interval.

In the Cartesian tree of a text's token hashes, a node is the minimum of its subtree's interval.
Every subsequence of that interval that contains the node has it as its min-hash. Only nodes whose
interval is wide enough matter, and a text of n tokens has about 2n / width of them. See Peng, Wang
and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization
Evaluation" (2023).
"""

from typing import NamedTuple

import numpy as np

from rowgate.llm.arrays import counts_to_offsets, concat_ranges


class Windows(NamedTuple):
    """Ranges of start positions, `first` to `last` inclusive, of subsequences with `min_hash`."""

    min_hash: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Windows:
    """Group subsequences of `width` tokens by min-hash, within the texts delimited by `offsets`.

    The trees for all texts are built together, one level at a time. An interval is split at all
    its minima at once, so repeated tokens do not make a tree deep.
    """
    left, right = offsets[:-1], offsets[1:]
    levels = [(left[:0], left[:0], left[:0])]
    while (is_wide_enough := right - left >= width).any():
        left = left[is_wide_enough]
        right = right[is_wide_enough]
        widths = right - left
        positions = concat_ranges(left, widths)
        interval_offsets = counts_to_offsets(widths)
        values = hashes[positions]
        min_values = np.repeat(
            np.minimum.reduceat(values, interval_offsets[:-1]), widths
        )
        min_indices = np.flatnonzero(values == min_values)
        nodes = positions[min_indices]
        interval_indices = np.searchsorted(interval_offsets, min_indices, "right") - 1
        first = np.maximum(left[interval_indices], nodes - width + 1)
        levels.append(
            (nodes, first, np.minimum(nodes, right[interval_indices] - width))
        )
        left = np.sort(np.append(left, nodes + 1))
        right = np.sort(np.append(nodes, right))

    nodes, first, last = (
        np.concatenate(arrays) for arrays in zip(*levels, strict=True)
    )
    sort_order = np.argsort(nodes)
    return _merge_adjacent_windows(
        Windows(hashes[nodes[sort_order]], first[sort_order], last[sort_order])
    )


def _merge_adjacent_windows(windows: Windows) -> Windows:
    """Merge adjacent or overlapping windows that share a min-hash."""
    min_hash, first, last = windows
    is_group_start = np.ones(len(first), bool)
    is_group_start[1:] = (min_hash[1:] != min_hash[:-1]) | (first[1:] > last[:-1] + 1)
    return Windows(
        min_hash[is_group_start],
        first[is_group_start],
        last[np.roll(is_group_start, -1)],
    )
