"""Repeated-passage match criteria and task-local candidate verification."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rowgate.llm.arrays import counts_to_offsets, spans_to_mask, find_runs, salt_hashes
from rowgate.llm.compact_windows import compact_windows
from rowgate.llm.words import Words, split_words

WINDOW_COLUMNS = (
    "id long, digest long, min_hash long, begin int, last_begin int, end int"
)
FINDING_COLUMNS = (
    "id long, digest long, begin int, end int, source_id long, fingerprints array<long>, "
    "shingles array<long>, places array<int>"
)
SPANS = "array<struct<begin:int,end:int>>"
CANDIDATE_COLUMNS = (
    "id long, digest long, source_id long, source_digest long, begin int, end int, "
    f"source_spans {SPANS}"
)

_WINDOWS_PER_CHUNK = 256


@dataclass(frozen=True)
class PassageSearch:
    """Settings for detecting repeated passages.

    A passage is a duplicate if it has at least `min_words` words and meets the `similarity`
    threshold against an earlier passage. Text is split on whitespace, with A to Z lowercased.
    Similarity is the Jaccard index of the shingles in each window of `min_words` words. Two windows
    are compared if at least `min_hashes` of their `hashes` MinHash values match. The defaults give
    97% recall at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A passage must hold at least one shingle")
        if not (1 <= self.min_hashes <= self.hashes and 0 < self.similarity <= 1):
            raise ValueError(
                "min_hashes must lie in 1..hashes, and similarity in (0, 1]"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a window."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of shingles two windows must share to match."""
        return math.ceil(
            2 * self.width * self.similarity / (1 + self.similarity) - 1e-9
        )

    @property
    def slack(self) -> int:
        """The maximum number of unmatched shingles in a matching window."""
        return self.width - self.min_shared


class _ShingledText(NamedTuple):
    """A text's shingle hashes, window fingerprints and byte offsets, indexed by starting word."""

    shingles: np.ndarray
    fingerprints: np.ndarray
    places: np.ndarray


def windows_of(batch: pa.RecordBatch, search: PassageSearch) -> dict:
    """Return each text's compact windows for every hash function, with byte offsets."""
    words = split_words(batch["text"])
    shingles, counts = words.shingles(search.shingle_words)
    bounds = counts_to_offsets(counts)
    windows = [
        compact_windows(salt_hashes(shingles, salt), bounds, search.width)
        for salt in range(search.hashes)
    ]
    min_hash, first, last = (
        np.concatenate(part) for part in zip(*windows, strict=True)
    )
    # Keep rows from the same document adjacent so they compress well.
    order = np.argsort(first)
    min_hash = min_hash[order]
    first = first[order]
    last = last[order]
    text_idx = np.searchsorted(bounds, first, "right") - 1
    word_shift = words.bounds[text_idx] - bounds[text_idx]
    offset = words.offsets[text_idx]
    return {
        "id": batch["id"].take(text_idx),
        "digest": batch["digest"].take(text_idx),
        "min_hash": min_hash.view(np.int64),
        "begin": words.starts[first + word_shift] - offset,
        "last_begin": words.starts[last + word_shift] - offset,
        "end": words.ends[last + word_shift + search.min_words - 1] - offset,
    }


def verify(batch: pa.RecordBatch, search: PassageSearch) -> dict:
    """Verify each text's `candidates`, given as a `begin` to `end` byte range and an `excerpt`.

    A candidate with an excerpt produces the passages that match it, tagged with its `source_id`.
    A candidate without one produces the windows that have no exact match in any excerpt. These are
    emitted in chunks with their word offsets (`places`), once with `fingerprints` and once with
    `shingles`.
    """
    candidates = batch["candidates"].flatten()
    excerpts = _iter_shingled_texts(split_words(candidates.field("excerpt")), search)
    details = zip(
        *(candidates.field(n).to_pylist() for n in ("begin", "end", "source_id"))
    )
    counts = batch["candidates"].value_lengths().to_pylist()
    findings = []
    for row, text in enumerate(
        _iter_shingled_texts(split_words(batch["text"]), search)
    ):
        unverified, exact_match = np.zeros((2, len(text.fingerprints)), bool)
        for _ in range(counts[row]):
            excerpt, (begin, end, source_id) = next(excerpts), next(details)
            start, stop = np.searchsorted(text.places, [begin, end])
            windows = slice(start, stop - search.min_words + 1)
            if source_id is None:
                unverified[windows] = True
                continue
            exact_match[windows] |= _isin_sorted(
                text.fingerprints[windows], excerpt.fingerprints
            )
            shingles = text.shingles[start : stop - search.shingle_words + 1]
            for passage in resembling(shingles, excerpt.shingles, search):
                span = text.places[start + passage].tolist()
                findings.append((row, *span, source_id, None, None, None))
        for start, stop in _chunk_ranges(unverified & ~exact_match):
            fingerprints = text.fingerprints[start:stop]
            offsets = text.places[start : stop + search.min_words].astype(np.int32)
            findings.append(
                (row, offsets[0], offsets[-1], None, fingerprints, None, offsets)
            )
        for start, stop in sorted(
            set(_padded_chunk_ranges(unverified & ~exact_match, search))
        ):
            shingles = text.shingles[start : stop + search.width - 1]
            offsets = text.places[start : stop + search.min_words].astype(np.int32)
            findings.append(
                (row, offsets[0], offsets[-1], None, None, shingles, offsets)
            )

    names = ("begin", "end", "source_id", "fingerprints", "shingles", "places")
    rows, *values = zip(*findings, strict=True) if findings else [()] * (len(names) + 1)
    documents = batch.select(["id", "digest"]).take(pa.array(rows, pa.int64()))
    columns = dict(zip(names, values, strict=True))
    return {"id": documents["id"], "digest": documents["digest"], **columns}


def _iter_shingled_texts(
    words: Words, search: PassageSearch
) -> Iterator[_ShingledText]:
    for text_idx, count in enumerate(words.counts):
        word_idx, offset = (
            words.bounds[text_idx] + np.arange(count),
            words.offsets[text_idx],
        )
        shingles, fingerprints = (
            words.hash_runs(word_idx[: max(count - length + 1, 0)], length).view(
                np.int64
            )
            for length in (search.shingle_words, search.min_words)
        )
        word_offsets = (
            np.append(words.starts[word_idx], words.offsets[text_idx + 1] - 1) - offset
        )
        yield _ShingledText(shingles, fingerprints, word_offsets)


def _chunk_ranges(mask: np.ndarray) -> Iterator[tuple[int, int]]:
    for run_start, run_end in zip(*find_runs(mask), strict=True):
        for start in range(run_start, run_end, _WINDOWS_PER_CHUNK):
            yield start, min(start + _WINDOWS_PER_CHUNK, run_end)


def _padded_chunk_ranges(
    mask: np.ndarray, search: PassageSearch
) -> Iterator[tuple[int, int]]:
    """Yield chunk ranges covering the windows set in `mask`, padded to allow for trimming."""
    for start, stop in _chunk_ranges(mask):
        yield max(start - search.slack, 0), min(stop + search.slack, len(mask))


def select_blocking_shingles(
    frequencies: np.ndarray,
    cut_starts: np.ndarray,
    cut_ends: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Return a mask of rare shingles to use as blocking keys.

    Another text must contain at least one of them to cause more words to be removed.

    frequencies: occurrence count of each shingle, or zero if no earlier document contains it.

    A passage that covers remaining words has a first shared shingle, a last one, and at least one
    among any `slack` + 1 shingles of a window. Each condition gives a valid key set, and the set
    with the lowest total frequency is selected.
    """
    shared = frequencies > 0
    selected = np.zeros(len(frequencies), bool)
    uncut = ~spans_to_mask(
        len(frequencies) + search.shingle_words - 1, cut_starts, cut_ends
    )
    starts = _find_similar_windows(shared, search)
    for _, first, last in _find_matching_runs(shared, search):
        for begin, end in first + np.transpose(
            find_runs(uncut[first : last + search.shingle_words])
        ):
            overlaps = starts[(starts < end) & (starts + search.min_words > begin)]
            order = sliding_window_view(frequencies, search.width)[overlaps].argsort(
                kind="stable"
            )
            key_sets = (
                np.arange(first, min(end - 1, last - search.width + 1) + 1),
                np.arange(
                    max(begin - search.shingle_words, first + search.width - 2), last
                )
                + 1,
                np.unique(overlaps[:, None] + order[:, : search.slack + 1]),
            )
            selected[min(key_sets, key=lambda key_set: frequencies[key_set].sum())] = (
                True
            )
    return selected & shared


def select_blocking_shingle_pairs(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    cut_starts: np.ndarray,
    cut_ends: np.ndarray,
    search: PassageSearch,
) -> Iterator[tuple[int, int]]:
    """Yield pairs of shingle positions to use as composite blocking keys.

    Another text must contain both shingles of some pair to cause more words to be removed.

    This is slower than `select_blocking_shingles`, but selects a frequent shingle only if words can
    be removed without the rarer selected ones. A chunk that repeats a few common phrases has no
    rare shingle, so it is keyed on their combination. Otherwise a shingle is paired with itself.
    """
    _, positions, inverse, counts = np.unique_all(shingles)
    uncut_cumsum = counts_to_offsets(
        ~spans_to_mask(len(shingles) + search.shingle_words - 1, cut_starts, cut_ends)
    )

    def removes_more_words(shared: np.ndarray) -> bool:
        runs = _find_matching_runs(shared[inverse], search)
        return any(
            uncut_cumsum[last + search.shingle_words] > uncut_cumsum[first]
            for _, first, last in runs
        )

    available = frequencies[positions] > 0
    by_frequency_desc = np.lexsort((positions, -frequencies[positions]))[
        : available.sum()
    ]
    recurring = by_frequency_desc[counts[by_frequency_desc] > search.slack]
    for shingle_idx in reversed(
        _select_required(by_frequency_desc, available, removes_more_words)
    ):
        others = recurring[available[recurring] & (recurring != shingle_idx)]
        for paired_idx in _select_required(others, available, removes_more_words) or [
            shingle_idx
        ]:
            yield positions[shingle_idx], positions[paired_idx]
        # Texts with this shingle are now covered, regardless of their more frequent shingles.
        available[shingle_idx] = False


def _select_required(
    candidates: np.ndarray,
    available: np.ndarray,
    predicate: Callable[[np.ndarray], bool],
) -> list[int]:
    """Select `candidates` whose removal from the `available` mask makes `predicate` false.

    Later candidates are preferred. Returns an empty list if the predicate still holds with all
    candidates removed.
    """

    def holds_for_prefix(last: int) -> bool:
        remaining = available.copy()
        remaining[required] = remaining[candidates[last + 1 :]] = False
        return predicate(remaining)

    required, last, count = [], -1, len(candidates)
    if not count or holds_for_prefix(last):
        return required
    while holds_for_prefix(count):
        last += 1
        if not holds_for_prefix(last):
            last = bisect_left(range(count), True, last + 1, key=holds_for_prefix)
        required.append(candidates[last])
    return required


def resembling(
    shingles: np.ndarray, other: np.ndarray, search: PassageSearch
) -> Iterator[np.ndarray]:
    """Yield the [start, end) word range of each passage in `shingles` that is similar to `other`.

    Passages are trimmed to start and end on shared words, and must still meet the minimum length.
    """
    for span, first, last in _find_matching_runs(_isin_sorted(shingles, other), search):
        if len(_find_similar_windows(_isin_sorted(other, shingles[span]), search)):
            yield np.array([first, last + search.shingle_words])


def _find_matching_runs(
    shared: np.ndarray, search: PassageSearch
) -> Iterator[tuple[slice, int, int]]:
    """Yield each long enough run of matching windows, with its first and last shared shingle."""
    starts = _find_similar_windows(shared, search)
    if not len(starts):
        return
    for start, end in zip(
        *find_runs(spans_to_mask(len(shared), starts, starts + search.width)),
        strict=True,
    ):
        first, last = start + np.flatnonzero(shared[start:end])[[0, -1]]
        if last - first + 1 >= search.width:
            yield slice(start, end), first, last


def _find_similar_windows(shared: np.ndarray, search: PassageSearch) -> np.ndarray:
    cumsum = counts_to_offsets(shared)
    return np.flatnonzero(
        cumsum[search.width :] - cumsum[: -search.width] >= search.min_shared
    )


def _isin_sorted(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    others = np.sort(others)
    return others.take(np.searchsorted(others, values), mode="clip") == values
