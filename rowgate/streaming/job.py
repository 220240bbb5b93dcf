"""Base class for streaming jobs: checkpointing, keyed state and idempotent batch writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowgate.functions.json_writing import decode_json_column
from rowgate.operators.skew import deduplicate_within_batches
from rowgate.plans.storage import Storage
from rowgate.session import cached, default_settings
from rowgate.sources import filesystem
from rowgate.sources.line_folders import read_lines, write_lines
from rowgate.sources.merged_table import MergedTable

# RocksDB keeps state on executor disks rather than the heap, and each batch uploads a changelog.
# Row count tracking is disabled because it would cost a read before every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
WATERMARK = "_watermark"


@dataclass
class StreamingJob(ABC):
    """A streaming query whose checkpoint and output share one storage root.

    On restart, Spark replays the unfinished batch with the same batch ID. Every write is keyed by
    that ID, so the replay overwrites the earlier attempt without data loss or duplicates.

    Spark fixes the number of state partitions when the job first starts. It is the session's
    `spark.sql.shuffle.partitions`, or the number of cores if that is unset.

    horizon: watermark delay, such as "7 days". Older state may be evicted and older rows dropped.
        By default nothing is evicted or dropped, and state grows with the number of keys.
    progress_path: checkpoint location relative to the root. Must be unique to each job.
    """

    storage: Storage
    _: KW_ONLY
    horizon: str | None = None
    progress_path: str = "progress"

    # Whether each batch is fully computed and cached before `absorb`. Stateful operators require
    # this unless `absorb` always reads its batch exactly once.
    caches_batches: ClassVar[bool] = True

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `absorb`."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every `interval` or, if unset, `availableNow`."""
        spark = self.storage.spark
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        state_partitions = spark.sparkContext.defaultParallelism
        settings = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(state_partitions)
        }
        with default_settings(spark, settings):
            return writer.option("checkpointLocation", self._progress).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def once_per(self, stream: DataFrame, keys: list[str], time_col: str) -> DataFrame:
        """Deduplicate by `keys` across batches and restarts, keeping the first row per key."""
        batch_deduped_df = deduplicate_within_batches(stream, keys)
        if self.horizon is None:
            return batch_deduped_df.dropDuplicates(keys)
        return self.watermarked(
            batch_deduped_df, time_col
        ).dropDuplicatesWithinWatermark(keys)

    def watermarked(
        self, stream: DataFrame, time_col: str, watermark_col: str = WATERMARK
    ) -> DataFrame:
        """Add the UTC `time_col` as timestamp `watermark_col`, with watermark delay `horizon`."""
        timestamp = F.convert_timezone(
            F.lit("UTC"), F.current_timezone(), time_col
        ).cast("timestamp")
        return stream.withColumn(watermark_col, timestamp).withWatermark(
            watermark_col, self.horizon
        )

    def table(
        self, name: str, schema: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        """Open one of the job's tables."""
        return MergedTable(
            self.storage.spark, self.storage.locate(name), schema, merge_fn
        )

    def folder(self, name: str) -> str:
        """Return the path of one of the job's folders, creating it if needed."""
        filesystem.create_folder(self.storage.spark, self.storage.locate(name))
        return self.storage.locate(name)

    def add_to_folder(self, name: str, lines: DataFrame, batch_id: int) -> None:
        """Write a batch's partition of a JSON Lines folder."""
        write_lines(lines, self.storage.locate(batch_path(name, batch_id)))

    def read_folder(self, name: str, schema: str) -> DataFrame:
        """Read all batches in a JSON Lines folder using the DDL `schema`."""
        lines = read_lines(self.storage.spark, self.folder(name))
        return lines.select(decode_json_column("line", schema).alias("record")).select(
            "record.*"
        )

    def delivery_id(self, batch_id: int) -> str:
        """Return an ID for a batch's messages, stable across retries and unique across jobs."""
        return f"{uuid.uuid5(uuid.NAMESPACE_URL, self._progress).hex}-{batch_id}"

    @property
    def _progress(self) -> str:
        return self.storage.locate(self.progress_path)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.drop(WATERMARK)
        if not self.caches_batches:
            self.absorb(df, batch_id)
            return
        with cached(df):
            if df.count():
                self.absorb(df, batch_id)


def batch_path(path: str, batch_id: int) -> str:
    """Return a batch's partition folder under `path`."""
    return filesystem.join(path, f"batch={batch_id}")
