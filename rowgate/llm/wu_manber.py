"""Multi-pattern search over word sequences.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), on words instead of
characters. To vectorize the scan, the text is split into lanes whose cursors advance in lockstep.
"""

import numpy as np
import pyarrow.compute as pc

from rowgate.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    salt_hashes,
)
from rowgate.llm.words import Words, copy_spans, hash_spans

_BLOCK_WORDS = 3
_LANE_WORDS = 64
_SLOTS_PER_BLOCK = 4
_COMPARISON_BATCH_SIZE = 50_000


class PatternSet:
    """An index of patterns of `length` words, starting at the word indices `first` in `source`.

    Patterns are deduplicated. `pattern_of` maps each input pattern to its ID in search results.
    """

    def __init__(self, source: Words, first: np.ndarray, length: int) -> None:
        self.length = length
        self._block = min(_BLOCK_WORDS, length)
        self._data = source.data
        self._starts = source.starts
        self._ends = source.ends
        _, unique_idx, self.pattern_of = np.unique(
            source.hash_runs(first, length), True, True
        )
        self._first = first[unique_idx]

        max_shift = length - self._block + 1
        block_starts = np.unique(self._first[:, None] + np.arange(max_shift))
        num_slots = 1 << (_SLOTS_PER_BLOCK * len(block_starts)).bit_length()
        self._shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        block_slots = self._slots(self._hash_blocks(source, block_starts))
        for shift in reversed(range(max_shift)):
            slots = block_slots[
                np.searchsorted(block_starts, self._first + max_shift - 1 - shift)
            ]
            self._shifts[slots] = shift

        # Bucket patterns by suffix hash, and sort each bucket by prefix hash.
        keys = self._bucket_keys(source, self._first, slots)
        self._in_buckets = np.argsort(keys)
        self._keys = keys[self._in_buckets]

    def search(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern ID of every match within a single text."""
        starts, slots = self._possible_starts(text)
        in_same_text = text.text_of[starts] == text.text_of[starts + self.length - 1]
        starts = starts[in_same_text]
        keys = self._bucket_keys(text, starts, slots[in_same_text])
        lower_bounds = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - lower_bounds
        split_points = (
            np.flatnonzero(
                np.diff(counts_to_offsets(counts)[:-1] // _COMPARISON_BATCH_SIZE)
            )
            + 1
        )
        matches = []
        for batch in np.split(np.arange(len(starts)), split_points):
            positions = starts[batch][parent_indices(counts[batch])]
            pattern_ids = self._in_buckets[
                concat_ranges(lower_bounds[batch], counts[batch])
            ]
            matches.append(self._confirmed(text, positions, pattern_ids))
        return tuple(np.concatenate(arrays) for arrays in zip(*matches, strict=True))

    def _possible_starts(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Scan with the shift table. Return the starts and suffix slots of zero-shift windows."""
        num_positions = len(text.starts) - self.length + 1
        cursor = np.arange(0, num_positions, _LANE_WORDS)
        lane_end = np.minimum(cursor + _LANE_WORDS, num_positions)
        starts, slots = [cursor[:0]], [cursor[:0]]
        while len(cursor):
            slot = self._slots(
                self._hash_blocks(text, cursor + self.length - self._block)
            )
            shift = self._shifts[slot]
            starts.append(cursor[shift == 0])
            slots.append(slot[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            active = cursor < lane_end
            cursor = cursor[active]
            lane_end = lane_end[active]
        return np.concatenate(starts), np.concatenate(slots)

    def _confirmed(
        self, text: Words, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple:
        """Verify candidates by comparing bytes word by word, keeping only exact matches."""
        for offset in range(self.length):
            word_idx = self._first[pattern_ids] + offset
            expected = copy_spans(
                self._data, self._starts[word_idx], self._ends[word_idx]
            )
            is_match = pc.equal(text.spelled(positions + offset), expected).to_numpy(
                zero_copy_only=False
            )
            positions = positions[is_match]
            pattern_ids = pattern_ids[is_match]
        return positions, pattern_ids

    def _hash_blocks(self, words: Words, first: np.ndarray) -> np.ndarray:
        """Hash only the blocks that start at `first`, to avoid hashing skipped words."""
        offsets = np.arange(self._block)[:, None]
        word_idx = (first + offsets).ravel()
        hashes = hash_spans(words.data, words.starts[word_idx], words.ends[word_idx])
        return salt_hashes(hashes.reshape(self._block, len(first)), offsets).sum(axis=0)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self._shifts) - 1)).astype(np.int64)

    def _bucket_keys(
        self, words: Words, first: np.ndarray, suffix_slot: np.ndarray
    ) -> np.ndarray:
        prefix_hash = (self._hash_blocks(words, first) >> np.uint64(32)).astype(
            np.int64
        )
        return suffix_slot << 32 | prefix_hash
