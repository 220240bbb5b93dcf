"""Vectorized tokenization and hashing over the UTF-8 bytes of an Arrow batch of texts."""

import re
from dataclasses import dataclass
from functools import cached_property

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

# Character classes that define a word. Both include all non-ASCII characters.
NOT_SPACE = r"[^\x20\x09-\x0D]"
LOWER_CASE_OR_DIGIT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(9)], dtype=np.uint64
)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as spans of one buffer of newline-terminated texts.

    offsets: the start offset of each text in `data`, followed by the end offset of the last.
    starts, ends: the byte offsets of each word.
    bounds: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        return copy_spans(self.data, self.starts[selection], self.ends[selection])

    def hash_runs(self, start_idx: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the n-gram of `length` words at each start index, in constant time per n-gram."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_idx + length] - prefix_sums[start_idx])
            * inverse_powers[start_idx]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of `length` words within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of `length` words, and the shingle count per text.

        A text with at least one but fewer than `length` words yields a single shingle.
        """
        lengths = np.minimum(self.counts, length)
        counts = np.minimum(self.counts, self.counts - lengths + 1)
        return (
            self.hash_runs(
                concat_ranges(self.bounds[:-1], counts), np.repeat(lengths, counts)
            ),
            counts,
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(num_words, _GOLDEN_INVERSE))


def split_words(
    texts: pa.Array, char_class: str = NOT_SPACE, lower: bool = True
) -> Words:
    """Tokenize into runs of `char_class`, lowercasing ASCII first if `lower`. Null has no words."""
    join_args = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(b""), *join_args
    )
    offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
    raw = terminated.buffers()[2][: offsets[-1]].to_pybytes() + _PADDING
    raw = raw.lower() if lower else raw
    in_word = np.frombuffer(raw.translate(byte_class(char_class).tobytes()), bool)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    data = np.frombuffer(raw, np.uint8)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def byte_class(char_class: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the bytes that match a regex character class."""
    mask = np.zeros(256, bool)
    mask[list(b"".join(re.findall(char_class.encode(), bytes(range(256)))))] = True
    return mask


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of `data` in 8-byte chunks. Requires 8 bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        counts = (lengths[long_idx] - 1) >> 3
        chunk_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        chunks = uint64_view[np.repeat(starts[long_idx], counts) + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths[long_idx], counts) - chunk_offsets, 8)
        ]
        hashes[long_idx] += np.add.reduceat(
            salt_hashes(chunks, chunk_offsets), counts_to_offsets(counts)[:-1]
        )
    return salt_hashes(hashes, lengths)


def copy_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy spans of `data` into an Arrow binary array."""
    lengths = ends - starts
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths)),
        pa.py_buffer(data[concat_ranges(starts, lengths)]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
