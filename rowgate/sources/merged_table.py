"""A merge-on-read Parquet table with exactly-once batch writes whose cost scales with the batch."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowgate.session import create_small_dataframe
from rowgate.sources import filesystem

_MARKER = "_batches.json"


class _Part(NamedTuple):
    """A folder covering parts `first_no` through `number`. `batches` holds its batch ID ranges."""

    folder: str
    number: int
    first_no: int
    batches: list[list[int]]


@dataclass
class MergedTable:
    """A table with the DDL schema `columns` that holds all merged rows, aggregated by `fold`.

    A merge appends the aggregated batch as a new part, and reads aggregate across parts. `fold`
    must therefore give the same result incrementally as in one pass, like sum or max. A part is
    committed only when its marker is written, so a failed merge is always safe to retry.

    When `max_parts` is exceeded, the newest parts are compacted into one. An older part is included
    only if the newer ones total at least half its size, keeping write amplification logarithmic.
    """

    spark: SparkSession
    folder: str
    columns: str
    fold: Callable[[DataFrame], DataFrame]
    max_parts: int = 16
    _made: set[str] = field(default_factory=set, init=False, repr=False)

    def last_batch(self) -> int | None:
        """Return the highest merged batch ID, or None if no batch has been merged."""
        return max(
            (last for part in self._parts() for _, last in part.batches), default=None
        )

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable until two compactions later."""
        return self._folded(self._parts())

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge `batch_df` unless `batch_id` was already merged. Batches may arrive in any order.

        Columns are matched by name and cast to the table's types.
        """
        parts = self._parts()
        if any(
            first <= batch_id <= last for part in parts for first, last in part.batches
        ):
            return
        part_no = parts[-1].number + 1 if parts else 0
        aggregated_df = self.fold(batch_df.to(self._rows([]).schema))
        parts.append(
            self._write(aggregated_df, part_no, part_no, [[batch_id, batch_id]])
        )
        if len(parts) > self.max_parts:
            self._compact(parts)

    def superseded(self) -> list[str]:
        """List the part folders superseded by compaction.

        This instance cleans up the ones it wrote. Those from earlier runs need a retention job.
        """
        active_folders = {part.folder for part in self._parts()}
        return sorted(set(self._folders().values()) - active_folders)

    def _compact(self, parts: Sequence[_Part]) -> None:
        for folder in self._made.intersection(self.superseded()):
            filesystem.remove_folder(self.spark, folder)
            self._made.remove(folder)
        sizes = [filesystem.size_bytes(self.spark, part.folder) for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        batch_ranges = _merge_adjacent_ranges(
            ids for part in parts[start:] for ids in part.batches
        )
        compacted_df = self._folded(parts[start:])
        self._write(
            compacted_df, parts[-1].number + 1, parts[start].first_no, batch_ranges
        )

    def _write(
        self, df: DataFrame, part_no: int, first_no: int, batch_ranges: list
    ) -> _Part:
        folder = filesystem.join(self.folder, f"part-{part_no}-{uuid.uuid4().hex}")
        df.to(self._rows([]).schema).write.parquet(folder)
        filesystem.write_marker(
            self.spark, folder, _MARKER, json.dumps([first_no, batch_ranges])
        )
        self._made.add(folder)
        return _Part(folder, part_no, first_no, batch_ranges)

    def _parts(self) -> list[_Part]:
        """Return the active parts, oldest first."""
        folders, parts = self._folders(), []
        part_no = max(folders, default=-1)
        while part_no >= 0:
            marker = filesystem.read_marker(
                self.spark, filesystem.join(folders[part_no], _MARKER)
            )
            parts.insert(0, _Part(folders[part_no], part_no, *json.loads(marker)))
            part_no = parts[0].first_no - 1
        return parts

    def _folders(self) -> dict[int, str]:
        markers = filesystem.expand_glob(
            self.spark, filesystem.join(self.folder, "part-*", _MARKER)
        )
        names = (marker.split("/")[-2] for marker in markers)
        return {
            int(name.split("-")[1]): filesystem.join(self.folder, name)
            for name in names
        }

    def _folded(self, parts: Sequence[_Part]) -> DataFrame:
        df = self._rows(parts)
        return self.fold(df).to(df.schema) if len(parts) > 1 else df

    def _rows(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.spark, [], self.columns)
        return self.spark.read.schema(self.columns).parquet(
            *(part.folder for part in parts)
        )


def _merge_adjacent_ranges(ranges: Iterable[list[int]]) -> list[list[int]]:
    """Merge adjacent inclusive ranges of batch IDs."""
    merged = []
    for first, last in sorted(ranges):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
