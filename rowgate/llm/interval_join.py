"""Sweep-line interval join that finds where enough of a document's compact windows overlap.

The windows of one hash function are disjoint, so overlap depth equals the number of hash functions.
If two spans match in `min_hashes` windows and the earlier span is not the source of all of them,
then both spans contain a linked window, i.e. a window that is not its own source.
"""

import numpy as np
import pyarrow as pa

from rowgate.llm.arrays import to_list_array, to_struct_array, parent_indices

_POSITION_BITS = 32


def find_single_source_overlaps(documents: pa.RecordBatch, min_hashes: int) -> dict:
    """Return overlaps of at least `min_hashes` same-source `windows`, with their source spans."""
    windows = _flatten_windows(documents)
    windows = _take(windows, windows["elsewhere"])
    keys = ("source_digest", "source_id", "row")
    windows = _take(windows, np.lexsort([windows[key] for key in keys]))
    key_changes = [windows[key] != np.roll(windows[key], 1) for key in keys]
    windows = _filter_by_overlap_depth(
        windows, np.cumsum(np.any(key_changes, axis=0)), min_hashes
    )
    overlap_starts = np.flatnonzero(np.diff(windows["overlap"], prepend=-1))
    first_indices, ends = _merge_spans(
        windows["overlap"], windows["source_begin"], windows["source_end"]
    )
    spans = to_struct_array(begin=windows["source_begin"][first_indices], end=ends)
    _, counts = np.unique(windows["overlap"][first_indices], return_counts=True)
    return _take(windows, overlap_starts) | {
        "end": np.maximum.reduceat(windows["end"], overlap_starts),
        "source_spans": to_list_array(counts, spans),
    }


def find_any_source_overlaps(documents: pa.RecordBatch, min_hashes: int) -> dict:
    """Return merged spans of linked `windows` in deep enough overlaps, with null source columns."""
    windows = _flatten_windows(documents)
    windows = _filter_by_overlap_depth(windows, windows["row"], min_hashes)
    linked = _take(windows, windows["is_linked"])
    first_indices, ends = _merge_spans(
        linked["overlap"], linked["begin"], linked["end"]
    )
    null_source = dict.fromkeys(
        ("source_id", "source_digest", "source_spans"), pa.nulls(len(ends))
    )
    return _take(linked, first_indices) | {"end": ends} | null_source


def _flatten_windows(documents: pa.RecordBatch) -> dict[str, np.ndarray]:
    flat = documents["windows"].flatten()
    row_indices = parent_indices(documents["windows"].value_lengths().to_numpy())
    windows = {field.name: flat.field(field.name).to_numpy() for field in flat.type}
    windows |= {
        name: documents[name].to_numpy()[row_indices] for name in ("id", "digest")
    }
    mismatches = [
        windows[n] != windows[f"source_{n}"] for n in ("id", "digest", "begin", "end")
    ]
    is_cross_document = np.any(mismatches[:2], axis=0)
    is_linked = np.any(mismatches, axis=0)
    return windows | {
        "row": row_indices,
        "elsewhere": is_cross_document,
        "is_linked": is_linked,
    }


def _filter_by_overlap_depth(
    windows: dict, groups: np.ndarray, min_hashes: int
) -> dict:
    """Return the sorted windows whose `overlap` within their group reaches depth `min_hashes`."""
    starts, ends = (
        (groups << _POSITION_BITS) + windows[name] for name in ("begin", "last_begin")
    )
    order, is_first = _sweep(starts, ends)
    depth = np.arange(1, len(order) + 1) - np.searchsorted(np.sort(ends), starts[order])
    overlap_ids = np.cumsum(is_first) - 1
    meets_depth = (
        np.maximum.reduceat(depth, np.flatnonzero(is_first))[overlap_ids] >= min_hashes
    )
    return _take(windows, order[meets_depth]) | {"overlap": overlap_ids[meets_depth]}


def _merge_spans(
    groups: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per group. Return first-span indices and merged ends."""
    order, is_first = _sweep(
        (groups << _POSITION_BITS) + begins, (groups << _POSITION_BITS) + ends
    )
    return order[is_first], np.maximum.reduceat(ends[order], np.flatnonzero(is_first))


def _sweep(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort intervals by start and flag those that start after all previous ones have ended."""
    order = np.argsort(starts)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[order][1:] > np.maximum.accumulate(ends[order])[:-1]
    return order, is_first


def _take(windows: dict, indexer: np.ndarray) -> dict:
    return {name: values[indexer] for name, values in windows.items()}
