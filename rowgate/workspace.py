"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet, which truncates their lineage and lets them
survive executor loss. Statistics collected during the write let later steps plan by actual size.
"""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import wraps
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from rowgate.functions.fields import column_named
from rowgate.session import int_setting
from rowgate.sources import filesystem

BROADCAST_LIMIT_SETTING = "spark.rowgate.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_step_scratch_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_by_step"
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that all executors can access and that is deleted on application exit."""
    folder = filesystem.create_temporary_folder(
        spark, _shared_folder(spark), f"rowgate-{label}"
    )
    _step_scratch_folders.get([]).append((spark, folder))
    return folder


def tidy(step: Callable) -> Callable:
    """Decorate `step` to delete its scratch folders on return, except those its result reads.

    The result must be a DataFrame, a `Stored`, or a value that does not depend on any files.
    """

    @wraps(step)
    def wrapper(*args: object, **kwargs: object) -> object:
        created_folders = []
        token = _step_scratch_folders.set(created_folders)
        try:
            result = step(*args, **kwargs)
        finally:
            _step_scratch_folders.reset(token)
        df = result.frame if isinstance(result, Stored) else result
        input_files = df.inputFiles() if isinstance(df, DataFrame) else []
        referenced_folders = {
            name for file in input_files for name in file.split("/")[:-1]
        }
        for spark, folder in created_folders:
            if folder.rpartition("/")[2] in referenced_folders:
                _step_scratch_folders.get([]).append((spark, folder))
            else:
                filesystem.remove_folder(spark, folder)
        return result

    return wrapper


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@dataclass(frozen=True)
class Stored:
    """A materialized intermediate result and the statistics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, object] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured, uncompressed size is within the broadcast limit."""
        spark = self.frame.sparkSession
        limit = int_setting(spark, BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT)
        return self.size_bytes <= limit

    def viewed_as(self, frame: DataFrame) -> "Stored":
        """Reuse these statistics as upper bounds for `frame`, which must be no larger."""
        return replace(self, frame=frame)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to scratch space and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    path = filesystem.join(create_scratch_folder(spark, label), "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def store(frame: DataFrame, label: str, **metrics: Column) -> Stored:
    """Materialize `frame`, computing its size and the aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = {
        "rows": F.count("*"),
        "size_bytes": F.sum(_estimate_row_bytes(frame.schema)),
        **metrics,
    }
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    materialized_df = materialize(observed_df, label)
    # No metrics are reported when the optimizer determines that the result is empty.
    stats = dict.fromkeys(metric_exprs) | observation.get
    return Stored(
        frame=materialized_df,
        rows=stats.pop("rows") or 0,
        size_bytes=stats.pop("size_bytes") or 0,
        metrics=stats,
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate row size as eight bytes per column plus the size of each variable-length value."""
    total = F.lit(8 * (len(schema) + 1)).cast("long")
    for column in schema:
        value = column_named(column.name)
        if isinstance(column.dataType, ArrayType | MapType | StructType | VariantType):
            value = F.to_json(value)
        elif not isinstance(column.dataType, StringType | BinaryType):
            continue
        total += F.coalesce(F.octet_length(value), F.lit(0))
    return total
