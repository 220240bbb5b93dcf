"""Read and write spec paths relative to a storage root."""

import posixpath
import threading
from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from fnmatch import fnmatchcase

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowgate.errors import OverlappingPaths, SpecError, UnwritablePath
from rowgate.functions.json_writing import decode_json_column, row_as_json
from rowgate.plans.spec import Source
from rowgate.session import cached, fits_cache
from rowgate.sources import filesystem
from rowgate.sources.brokers import Broker, FolderBroker, configured_broker
from rowgate.sources.inference import explode_members
from rowgate.sources.json_folders import read_json_lines
from rowgate.sources.line_folders import (
    LINE,
    listing,
    read_lines,
    require_lines,
    write_copies,
)
from rowgate.workspace import create_scratch_folder


def split_path(path: str) -> list[str]:
    """Split a spec path into segments. A trailing `/*` refers to the folder itself."""
    segments = posixpath.normpath(path.lstrip("/")).split("/")
    if segments[0] == "..":
        raise SpecError(f"The path '{path}' leaves the storage root")
    while segments and segments[-1] in (".", "*"):
        segments.pop()
    return segments


def may_overlap(source_path: str, sink_path: str) -> bool:
    """Return whether the sink may equal, contain or be inside a match of the source path or glob."""
    pairs = zip(split_path(source_path), split_path(sink_path), strict=False)
    return all(
        glob == name or "{" in glob or fnmatchcase(name, glob) for glob, name in pairs
    )


class Storage:
    """A root folder on any Hadoop file system, e.g. `hdfs://host:9000` or `s3a://bucket/lake`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Storage":
        """Create storage at `root`, defaulting to a new session-scoped scratch folder."""
        return cls(spark, root or create_scratch_folder(spark, "run"))

    def locate(self, path: str) -> str:
        """Resolve a spec path against the storage root."""
        return filesystem.join(self.root, *split_path(path))

    def refuse_overlap(self, source_path: str, sink_path: str) -> None:
        """Raise `OverlappingPaths` if writing to `sink_path` could overwrite `source_path`."""
        if may_overlap(source_path, sink_path):
            raise OverlappingPaths(
                f"Writing '{sink_path}' would destroy '{source_path}'"
            )

    def probe(self, source: Source) -> None:
        """Raise `UnreadableSource` if the source is missing or empty, without scanning it."""
        require_lines(self.spark, self.locate(source.path))

    def open(self, source: Source, reused: bool) -> AbstractContextManager[DataFrame]:
        """Open a source as typed columns if its options request them, otherwise as whole records.

        If `reused` is set, records are parsed once and cached until the context exits. A source too
        large for the executors' local disks is reparsed on each use instead.
        """
        spark = self.spark
        location = self.locate(source.path)
        if source.options.asks_for_columns:
            records_df = read_json_lines(spark, location, source.options)
        else:
            records_df = explode_members(read_lines(spark, location, LINE), LINE)
            if not source.options.expected_fields:
                require_lines(spark, location)
        if reused and fits_cache(spark, filesystem.size_bytes(spark, location)):
            return cached(records_df)
        return nullcontext(records_df)

    def write(self, df: DataFrame, paths: Sequence[str]) -> None:
        """Overwrite each of `paths` with `df` as JSON Lines."""
        self.write_encoded(df.select(row_as_json()), paths)

    def write_encoded(self, lines_df: DataFrame, paths: Sequence[str]) -> None:
        """Overwrite `paths` with `lines_df`. Raise `UnwritablePath` if one cannot be a folder."""
        try:
            write_copies(lines_df, [self.locate(path) for path in paths])
        except (Py4JJavaError, PySparkException):
            self._require_possible(paths)
            raise

    def read_back(self, path: str, schema: StructType | str) -> DataFrame:
        """Read the output of `write`, deserializing it the same way as topic messages."""
        df = self.spark.read.text(filesystem.escape_glob(self.locate(path)))
        return df.select(decode_json_column("value", schema).alias("record")).select(
            "record.*"
        )

    def broker(self) -> Broker:
        """Return the session's Kafka broker, falling back to a file-based one under this root."""
        return configured_broker(self.spark, FolderBroker(self.locate("broker")))

    def _require_possible(self, paths: Sequence[str]) -> None:
        # Failing to create the root is a storage error, so it is not reported as `UnwritablePath`.
        filesystem.create_folder(self.spark, self.root)
        for path in paths:
            try:
                filesystem.create_folder(self.spark, self.locate(path))
            except (OSError, Py4JJavaError, PySparkException) as error:
                raise UnwritablePath(f"No folder can be made at '{path}'") from error


class SharedInput(AbstractContextManager):
    """Landing data shared by concurrent jobs. Each folder is parsed only once."""

    def __init__(self, storage: Storage) -> None:
        self.storage = storage
        self._opened: dict[tuple, DataFrame] = {}
        self._locks = defaultdict(threading.Lock)
        self._cleanup = ExitStack()

    def records(self, source: Source) -> DataFrame:
        """Return the records of `source`, which stay cached until this context exits."""
        cache_key = (self.storage.locate(source.path), source.options)
        with self._locks[cache_key]:
            if cache_key not in self._opened:
                source_context = self.storage.open(source, reused=True)
                self._opened[cache_key] = self._cleanup.enter_context(source_context)
            return self._opened[cache_key]

    def __exit__(self, *exc_info) -> None:
        self._cleanup.close()


class Sandbox(Storage):
    """A job's private storage root, overlaid on read-only shared input."""

    def __init__(self, root: str, shared_input: SharedInput) -> None:
        super().__init__(shared_input.storage.spark, root)
        self._shared = shared_input
        self._written: list[str] = []

    def probe(self, source: Source) -> None:
        """Probe the shared source, or the private one if it is missing or the job overwrote it."""
        (super() if self._is_private(source) else self._shared.storage).probe(source)

    def open(self, source: Source, reused: bool) -> AbstractContextManager[DataFrame]:
        """Open the shared source, or the private one if it is missing or the job overwrote it."""
        if self._is_private(source):
            return super().open(source, reused)
        return nullcontext(self._shared.records(source))

    def write_encoded(self, lines_df: DataFrame, paths: Sequence[str]) -> None:
        """Write under the private root."""
        super().write_encoded(lines_df, paths)
        self._written.extend(paths)

    def _is_private(self, source: Source) -> bool:
        depth = len(split_path(source.path))
        candidate_paths = (
            path for path in self._written if len(split_path(path)) <= depth
        )
        if any(may_overlap(source.path, path) for path in candidate_paths):
            return True
        with listing(source.path):
            return not filesystem.exists(
                self.spark, self._shared.storage.locate(source.path)
            )
