"""Path and metadata helpers for any Hadoop file system. These never read or write records."""

import re
import uuid

from pyspark.sql import SparkSession

_GLOB_CHARACTER = r"[\\*?\[\]{}]"


def join(folder: str, *names: str) -> str:
    """Join `folder` and `names` into a single path."""
    return "/".join([folder.removesuffix("/"), *(name.strip("/") for name in names)])


def escape_glob(location: str) -> str:
    """Escape glob characters so Spark readers treat `location` as a literal path."""
    return re.sub(_GLOB_CHARACTER, r"\\\g<0>", location)


def overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether the two paths are the same folder or one contains the other."""
    first, second = (
        _qualify_path(spark, path).removesuffix("/") + "/" for path in (first, second)
    )
    return first.startswith(second) or second.startswith(first)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob `pattern`."""
    fs, path = _open(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob `pattern`."""
    fs, path = _open(spark, pattern)
    # Globbing fails on some literal names, such as those containing a colon.
    is_glob = re.search(_GLOB_CHARACTER, pattern)
    return bool(fs.globStatus(path)) if is_glob else fs.exists(path)


def depth(spark: SparkSession, location: str) -> int:
    """Return the number of slash-separated segments in the fully qualified URI of `location`."""
    return len(re.findall("[^/]+", _qualify_path(spark, location)))


def size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or folder. For a glob, measure its enclosing folder."""
    fs, path = _open(spark, re.sub(rf"/[^/]*{_GLOB_CHARACTER}.*", "/", location))
    return fs.getContentSummary(path).getLength()


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents."""
    fs, path = _open(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"Could not create {location}")


def remove_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder. Only for randomly named ones the caller created in this run."""
    fs, path = _open(spark, location)
    fs.delete(path, True)


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a randomly named folder that is deleted when the application exits."""
    location = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, path = _open(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Atomically create a small marker file by renaming a temporary file."""
    fs, temp_path = _open(spark, join(folder, f".draft-{uuid.uuid4().hex}"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _open(spark, join(folder, name))[1]):
        raise OSError(f"Could not create {name} in {folder}")


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the contents of a file created by `write_marker`."""
    fs, path = _open(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _qualify_path(spark: SparkSession, location: str) -> str:
    fs, path = _open(spark, location)
    return fs.makeQualified(path).toString()


def _open(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
