"""Recover intact records from the start of a malformed JSON line."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_BETWEEN_RECORDS = re.compile(r"[ \t,\[\]]*")
_WHITE_SPACE = re.compile(r"[ \t\r\n]*")

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def salvage_records(line: Column | str) -> Column:
    """Return the `text` of each leading complete object in `line`, then at most one `partial` one.

    The partial record keeps only members followed by a comma, so truncated values are never used.
    """

    @F.arrow_udf("array<struct<text:string,partial:boolean>>")
    def salvage(lines: pa.Array) -> pa.Array:
        dtype = pa.struct({"text": pa.string(), "partial": pa.bool_()})
        return pa.array(
            [list(_iter_records(text)) for text in lines.to_pylist()], pa.list_(dtype)
        )

    return salvage(line)


def _iter_records(line: str) -> Iterator[tuple[str, bool]]:
    end = 0
    while line.startswith("{", start := _BETWEEN_RECORDS.match(line, end).end()):
        end = _find_value_end(line, start)
        if end is None:
            if last_comma := max(_commas_after_members(line, start), default=None):
                yield line[start:last_comma] + "}", True
            return
        yield line[start:end].rstrip(), False


def _commas_after_members(line: str, start: int) -> Iterator[int]:
    key_start = _WHITE_SPACE.match(line, start + 1).end()
    if line.startswith(",", key_start):
        yield key_start
    while line.startswith('"', key_start):
        colon = _find_value_end(line, key_start)
        comma = (
            colon and line.startswith(":", colon) and _find_value_end(line, colon + 1)
        )
        if not comma or not line.startswith(",", comma):
            return
        yield comma
        key_start = _WHITE_SPACE.match(line, comma + 1).end()


def _find_value_end(line: str, start: int) -> int | None:
    """Return the end offset of the strict JSON value at `start`, skipping whitespace around it."""
    # Keep integers as strings so any length parses. `parse_constant=int` rejects NaN and Infinity.
    decoder = json.JSONDecoder(parse_int=str, parse_constant=int)
    try:
        _, end = decoder.raw_decode(line, _WHITE_SPACE.match(line, start).end())
    except (ValueError, RecursionError):
        return None
    return _WHITE_SPACE.match(line, end).end()
