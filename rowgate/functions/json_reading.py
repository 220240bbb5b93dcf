"""Strict JSON parsing as column expressions, without a shuffle or a Python worker.

Spark stops parsing after the first JSON value, so it accepts `{"a": 1} junk` as a valid record. To
detect trailing content, a sentinel member is inserted before the last closing bracket. The parser
reaches the sentinel only if that bracket closes the first value.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Holds the raw text of a malformed line. The name matches Spark's built-in JSON reader.
CORRUPT_RECORD_COLUMN = "_corrupt_record"

SENTINEL_FIELD = "__rowgate_seal__"
PARSE_ERROR_FIELD = "__rowgate_fault__"
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": PARSE_ERROR_FIELD,
    "maxStringLen": str(2**31 - 1),
    "timeZone": "UTC",
}
# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_TOKEN = rf'(?:"{STRING_BODY}"|[^"\[\]{{}},]++)++|.'
_SCAN_STATE = "struct<depth:int,end:int,cuts:array<int>>"
_WHITE_SPACE = " \t\r\n"


# Building this expression takes hundreds of JVM calls, so it is cached per column name.
@cache
def record_texts(column: str) -> Column:
    """Split the JSON Lines line in `column` into an array of raw record strings.

    A blank line yields no records, and an array of objects yields one per element. Any other line
    is returned unchanged as a single record, which is malformed unless it parses as an object.
    """
    line = F.col(column)
    trimmed = _trim_whitespace(line)
    elements = F.when(
        trimmed.startswith("[") & trimmed.endswith("]"), _parse_object_array(trimmed)
    )
    return (
        F.when(line.startswith("{"), F.array(line))
        .when(trimmed == "", F.array())
        .otherwise(F.coalesce(elements, F.array(line)))
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct, or return null unless it is exactly one JSON object.

    The struct has the fields of `schema`, plus `SENTINEL_FIELD` and `PARSE_ERROR_FIELD`. Keys are
    case-sensitive. String fields accept any value, with non-strings as JSON text. In other fields,
    a type mismatch yields null and sets `PARSE_ERROR_FIELD`.
    """
    all_strings = all(isinstance(field.dataType, StringType) for field in schema)

    def null_if_malformed(parsed: Column) -> Column:
        error_free = F.when(
            parsed[SENTINEL_FIELD] & parsed[PARSE_ERROR_FIELD].isNull(), parsed
        )
        # The parser reports syntax and type errors identically, so reparse the few failing rows.
        return error_free if all_strings else error_free.when(is_object(text), parsed)

    return evaluate_once(_parse_with_sentinel(text, schema), null_if_malformed)


def is_object(text: Column) -> Column:
    """Return whether `text` is exactly one JSON object."""
    return _parse_with_sentinel(text, StructType())[SENTINEL_FIELD].isNotNull()


def is_well_formed(column: str) -> Column:
    """Return whether the line in `column` is blank, one JSON object or one array of objects."""
    return F.forall(record_texts(column), is_object)


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value of any type."""
    values = _parse_array(F.concat(F.lit("["), text, F.lit(f',"{SENTINEL_FIELD}"]')))
    return F.get(values, 1).eqNullSafe(SENTINEL_FIELD)


def append_members(text: Column, members: Column) -> Column:
    """Append `members`, which must end in `}`, to `text`. Null if `text` has no closing brace."""
    trimmed = F.when(text.endswith("}"), text).otherwise(_trim_whitespace(text))
    comma = F.when(text.contains('"'), ",").otherwise("")
    return F.when(
        trimmed.endswith("}"), F.concat(_drop_last_byte(trimmed), comma, members)
    )


def append_sentinel(text: Column) -> Column:
    """Append the sentinel member to the JSON object `text`."""
    return append_members(text, F.lit(f'"{SENTINEL_FIELD}":true}}'))


def split_top_level(text: Column) -> Column:
    """Split a well-formed object or array into the raw text of its members or elements."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        end = state["end"] + F.octet_length(token)
        delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        is_delimiter = (F.greatest(depth, depth + delta) == 1) & (
            (delta != 0) | (token == ",")
        )
        offsets = F.when(is_delimiter, F.array_append(state["cuts"], end)).otherwise(
            state["cuts"]
        )
        return F.struct(
            (depth + delta).alias("depth"), end.alias("end"), offsets.alias("cuts")
        )

    def extract_parts(state: Column) -> Column:
        offsets = state["cuts"]
        raw_bytes = text.cast("binary")
        return F.transform(
            F.slice(offsets, 2, F.size(offsets)),
            lambda end, i: F.substr(raw_bytes, offsets[i] + 1, end - offsets[i] - 1),
        )

    initial = F.struct(F.lit(0), F.lit(0), F.array()).cast(_SCAN_STATE)
    parts = F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0), initial, scan_token, extract_parts
    )
    return F.array_remove(
        F.transform(parts.cast("array<string>"), _trim_whitespace), ""
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, preventing Spark from re-evaluating `value` at every reference."""
    return F.transform(F.array(value), func)[0]


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    fields = [
        *schema,
        StructField(SENTINEL_FIELD, BooleanType()),
        StructField(PARSE_ERROR_FIELD, StringType()),
    ]
    return F.from_json(append_sentinel(text), StructType(fields), STRICT_OPTIONS)


def _parse_object_array(text: Column) -> Column:
    """Return the elements of bracketed `text`, or null unless it is a single array of objects."""
    objects = F.from_json(text, "array<struct<>>", STRICT_OPTIONS)
    comma = F.when(text.contains("{"), ",").otherwise("")
    values = _parse_array(
        F.concat(_drop_last_byte(text), comma, F.lit(f'"{SENTINEL_FIELD}"]'))
    )
    is_valid = F.forall(objects, F.isnotnull) & F.array_contains(values, SENTINEL_FIELD)
    return F.when(is_valid, split_top_level(text))


def _parse_array(text: Column) -> Column:
    return F.from_json(text, "array<string>", STRICT_OPTIONS)


def _trim_whitespace(text: Column) -> Column:
    return F.trim(text, F.lit(_WHITE_SPACE))


def _drop_last_byte(text: Column) -> Column:
    return F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast("string")
