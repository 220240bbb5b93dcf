"""Resolve the field paths used by rules against sender-controlled schemas."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowgate.errors import FieldError

_PATH_PART = r"`(?:[^`]|``)*`|[^.`]+"
_PATH = re.compile(rf"(?:{_PATH_PART})(?:\.(?:{_PATH_PART}))*")


class Field(NamedTuple):
    """A column expression and its data type."""

    column: Column
    data_type: DataType


def column_named(name: str) -> Column:
    """Return the top-level column `name`, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def split_field_path(path: str) -> list[str]:
    """Split a dotted `path` into its keys. Backtick-quoted parts may contain dots."""
    if not _PATH.fullmatch(path):
        raise FieldError(f"'{path}' is not a field path")
    parts = re.findall(_PATH_PART, path)
    return [
        part[1:-1].replace("``", "`") if part.startswith("`") else part
        for part in parts
    ]


def match_key_ignore_case(name: str, keys: Iterable[str]) -> str | None:
    """Find `name` case-insensitively. Prefer an exact match, then the key closest to lowercase."""
    matches = [key for key in keys if key.lower() == name.lower()]
    return name if name in matches else max(matches, default=None)


def find_field(schema: StructType, path: str) -> Field:
    """Resolve a dotted `path`, ignoring case. Keys inside a VARIANT are case-sensitive."""
    column, data_type = None, schema
    for part in split_field_path(path):
        if isinstance(data_type, VariantType):
            column = column.try_cast("map<string,variant>")[part]
            continue
        is_array = isinstance(data_type, ArrayType)
        parent = data_type.elementType if is_array else data_type
        name = match_key_ignore_case(
            part, parent.names if isinstance(parent, StructType) else []
        )
        if name is None:
            raise FieldError(f"The input has no field '{path}'")
        if is_array:
            column = column.getField(name)
            data_type = ArrayType(parent[name].dataType)
        else:
            column, data_type = _member(column, parent, name)
    return Field(column, data_type)


def text_of(schema: StructType, key: str) -> Column:
    """Return top-level `key` (case-sensitive) as a string, with arrays and structs as JSON.

    A missing key yields null, because schema inference omits keys that appear in no record.
    """
    if key not in schema.names:
        return F.lit(None).cast("string")
    column, data_type = _member(None, schema, key)
    if isinstance(data_type, ArrayType | StructType):
        return F.to_json(column)
    return column if isinstance(data_type, StringType) else column.cast("string")


def _member(parent: Column | None, schema: StructType, name: str) -> Field:
    """Return the field `name` (case-sensitive) of `parent`, or of the row if `parent` is None."""
    data_type = schema[name].dataType
    if sum(field_name.lower() == name.lower() for field_name in schema.names) == 1:
        return Field(
            column_named(name) if parent is None else parent.getField(name), data_type
        )
    # Names that differ only in case are ambiguous to Spark, so select the field by position.
    indexed = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(schema)]
    )
    struct_col = F.struct("*") if parent is None else parent
    return Field(
        struct_col.cast(indexed).getField(f"_{schema.names.index(name)}"), data_type
    )
