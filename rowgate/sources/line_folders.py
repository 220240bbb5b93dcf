"""Losslessly read, write and copy folders of line-delimited text."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowgate.errors import OverlappingPaths, UnreadableSource
from rowgate.functions.fields import column_named
from rowgate.sources import filesystem

LINE = "__rowgate_line__"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Spark's placeholder for a null value in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, location: str, column: str = "line") -> DataFrame:
    """Recursively read all lines from a file, folder or glob.

    Each `key=value` partition key becomes a column, which is null for files without that key in
    their path. The column is a long if all its values are canonical integers, otherwise a string.
    """
    with listing(location):
        if not filesystem.exists(spark, location):
            raise UnreadableSource(f"{location} does not exist")
        lines_df = spark.read.text(location, recursiveFileLookup=True)
        root_pattern = rf"^(?:[^/]+/+){{{filesystem.depth(spark, location)}}}"
    folders = {
        re.sub(root_pattern, "", file.rpartition("/")[0] + "/")
        for file in lines_df.inputFiles()
    }
    partitions = {}
    for folder in sorted(folder for folder in folders if ":/" not in folder):
        for key, value in re.findall(r"([^/=]+)=([^/]*)/", folder):
            partitions.setdefault(key, []).append(value)
    partition_cols = (
        _partition_column(root_pattern, key, values)
        for key, values in partitions.items()
    )
    return lines_df.select(F.col("value").alias(column), *partition_cols)


def require_lines(spark: SparkSession, location: str) -> None:
    """Raise `UnreadableSource` if `location` has no lines. Stops reading at the first line."""
    with reading(location):
        if read_lines(spark, location).isEmpty():
            raise UnreadableSource(f"No lines in {location}")


@contextmanager
def listing(location: str) -> Iterator[None]:
    """Re-raise file listing errors, such as an invalid glob, as `UnreadableSource`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        raise UnreadableSource(
            f"{location} cannot be listed: {_summarize_error(error)}"
        ) from error


@contextmanager
def reading(location: str) -> Iterator[None]:
    """Re-raise file read errors as `UnreadableSource`. Other errors propagate unchanged."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise UnreadableSource(
            f"{location} cannot be read: {_summarize_error(error)}"
        ) from error


def write_lines(lines_df: DataFrame, location: str, mode: str = "overwrite") -> None:
    """Write the first column as text, partitioned by the other columns. Overwrites by default."""
    writer = lines_df.write.mode(mode).options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.partitionBy(*lines_df.columns[1:]).text(location)


def write_raw_lines(lines_df: DataFrame, location: str) -> None:
    """Write lines like `write_lines`, preserving any leading U+FEFF.

    Readers treat U+FEFF at the start of a file as a byte order mark (BOM) and strip it. Lines that
    start with it are therefore written in a second pass, to files prefixed with an extra BOM.
    """
    has_bom = column_named(lines_df.columns[0]).startswith(_BYTE_ORDER_MARK)
    observation = Observation()
    observed_df = lines_df.observe(observation, F.count_if(has_bom).alias("marked"))
    write_lines(observed_df.filter(~has_bom.eqNullSafe(True)), location)
    if observation.get.get("marked"):
        write_lines(
            _prepend_byte_order_marks(lines_df.filter(has_bom)), location, "append"
        )


def write_copies(lines_df: DataFrame, locations: Sequence[str]) -> None:
    """Overwrite each folder, in order, with a full copy of `lines_df`.

    The lines are computed once. Each later folder is copied from the previous one, so all copies
    match even if `lines_df` is nondeterministic, and no caching is needed.
    """
    spark, previous = lines_df.sparkSession, None
    for location in locations:
        if previous is None or filesystem.overlap(spark, previous, location):
            write_lines(lines_df, location)
        else:
            copy_lines(spark, previous, location)
        previous = location


def copy_lines(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the `target` folder with the unparsed lines of the `source` file or folder.

    `key=value` partitions are preserved, and unpartitioned files go to the null partition. Other
    subfolders are flattened. File names and order are not preserved.
    """
    if filesystem.overlap(spark, source, target):
        raise OverlappingPaths(f"Copying {source} to {target} would destroy the source")
    write_raw_lines(read_lines(spark, filesystem.escape_glob(source), LINE), target)


def _partition_column(root_pattern: str, key: str, raw_values: Sequence[str]) -> Column:
    pattern = rf"{root_pattern}(?:[^/]*/)*?\Q{key}\E=([^/]*)/"
    value = F.regexp_extract("_metadata.file_path", pattern, 1)
    if any("%" in raw for raw in raw_values):
        # Partition values are percent-encoded twice: once for the folder name, once for the URI.
        value = _url_decode(_url_decode(value))
    value = F.nullif(F.nullif(value, F.lit("")), F.lit(_NULL_PARTITION))
    is_integer = all(
        re.fullmatch(rf"0|-?[1-9]\d{{0,17}}|{_NULL_PARTITION}", raw)
        for raw in raw_values
    )
    return (value.cast("long") if is_integer else value).alias(unquote(unquote(key)))


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _prepend_byte_order_marks(lines_df: DataFrame) -> DataFrame:
    """Prepend a BOM to the first line that each task writes to each partition folder."""
    (line_col, *partition_cols), bom = lines_df.columns, _BYTE_ORDER_MARK

    def add_bom_to_first_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_values = None
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if partition_values != (
                    partition_values := [row[col] for col in partition_cols]
                ):
                    row[line_col] = bom + row[line_col]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    sorted_df = (
        lines_df.sortWithinPartitions(*map(column_named, partition_cols))
        if partition_cols
        else lines_df
    )
    return sorted_df.mapInArrow(add_bom_to_first_lines, lines_df.schema)


def _summarize_error(error: Exception) -> str:
    return str(getattr(error, "java_exception", error)).partition("\n")[0]
