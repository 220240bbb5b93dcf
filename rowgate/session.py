"""Helpers for creating and configuring Spark sessions and submitting actions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# The JVM does not JIT-compile methods above this size, which a long list of conditions can exceed.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
DEFAULT_SETTINGS = CODEGEN_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # JSON filter pushdown can drop malformed lines that begin as valid JSON.
    "spark.sql.json.filterPushdown.enabled": "false",
    # Cached records are read only two or three times, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let streaming queries, which each run in their own session, share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8
CACHE_LIMIT_SETTING = "spark.rowgate.cacheBytesPerCore"
DEFAULT_CACHE_BYTES_PER_CORE = 2 * 1024**3
BATCH_BYTES_SETTING = "spark.rowgate.streamBatchBytes"
_BATCH_BYTES_PER_TASK = 128 * 1024**2


def build_session(
    app_name: str = "rowgate",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings. Jobs also accept a user-provided session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Return a session setting as an integer."""
    return int(spark.conf.get(key, str(default)))


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose micro-batches default to one wave of tasks in size."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes(spark))


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return int_setting(
        spark, BATCH_BYTES_SETTING, parallelism(spark) * _BATCH_BYTES_PER_TASK
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def fits_cache(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is expected to fit in executor memory and local disk."""
    bytes_per_core = int_setting(
        spark, CACHE_LIMIT_SETTING, DEFAULT_CACHE_BYTES_PER_CORE
    )
    return size_bytes <= bytes_per_core * spark.sparkContext.defaultParallelism


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` in memory or on disk within the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
