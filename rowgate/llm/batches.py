"""Helpers for running vectorized functions on size-bounded chunks inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays use tens of bytes per byte of text, plus a small per-row overhead.
CHUNK_BYTES = 1024 * 1024
_BYTES_PER_ROW = 512
_VECTOR_SLICES = 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * CHUNK_BYTES


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which maps texts and any additional arrays to one array."""
    _limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in _chunk_slices(columns[0])
        )
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for a filter on its result.
    return F.arrow_udf(apply_in_chunks, data_type).asNondeterministic()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of `df` to the columns returned by `func`. Requires a `text` column."""

    def apply_in_chunks(batch: pa.RecordBatch) -> Iterator[dict]:
        return (
            func(batch[chunk]) for chunk in _chunk_slices(batch["text"], chunk_bytes)
        )

    return map_batches(df, apply_in_chunks, schema_ddl)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Map each Arrow batch of `df` with `func`, which yields column dicts matching `schema_ddl`."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def sum_vectors(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the vectors of size `length` that `partition_func` returns for each partition of `df`.

    Each slice is summed on an executor, so only the fixed-size total is collected to the driver.
    """
    offsets = np.unique(np.linspace(0, length, _VECTOR_SLICES + 1).astype(np.int32))

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = pa.ListArray.from_arrays(offsets, partition_func(batches))
        yield from pa.table({"start": offsets[:-1], "numbers": slices}).to_batches(32)

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, vector_slice in zip(
                batch["start"].to_pylist(), batch["numbers"], strict=True
            ):
                totals[start] = totals.get(start, 0.0) + vector_slice.values.to_numpy()
        for start, total in totals.items():
            yield pa.record_batch({"start": np.int32([start]), "numbers": [total]})

    schema = "start int, numbers array<double>"
    slices = (
        df.mapInArrow(emit_slices, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
    )
    collected = slices.toArrow()
    vector = np.zeros(length)
    for start, vector_slice in zip(
        collected["start"].to_pylist(), collected["numbers"], strict=True
    ):
        vector[start : start + len(vector_slice)] = vector_slice.values.to_numpy()
    return vector


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since batches use off-heap memory."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of `texts` of roughly `chunk_bytes` each. A single text is never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // chunk_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    ]
