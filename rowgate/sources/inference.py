"""Infer a JSON Lines schema from all records in one distributed pass.

The schema stays in Spark as a DataFrame of field paths and their JSON types (`kinds`). Jobs collect
only the paths they request, so very wide or deeply nested input cannot slow down or break them.
"""

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.json_members import (
    JsonType,
    infer_json_type,
    parse_members,
    tag,
    tag_strings,
    untag_key,
)
from rowgate.functions.json_reading import (
    SENTINEL_FIELD,
    evaluate_once,
    record_texts,
    append_sentinel,
)
from rowgate.operators.parsing import RECORD_TEXT

MEMBERS = "__rowgate_members__"

# A field gets the first type that is compatible with all its values, ignoring null and "".
TYPES = {
    "string": JsonType.STRING,
    "bigint": JsonType.LONG,
    "decimal": JsonType.LONG | JsonType.WIDE,
    "double": JsonType.LONG | JsonType.WIDE | JsonType.FRACTION,
    "boolean": JsonType.BOOLEAN,
    "struct": JsonType.OBJECT,
    "array": JsonType.ARRAY,
}
_UNTYPED = JsonType.NULL | JsonType.EMPTY
_FIELDS = "array<struct<path:array<string>,value:string>>"


def explode_members(lines_df: DataFrame, column: str) -> DataFrame:
    """Replace `column` with `RECORD_TEXT` and the parsed `MEMBERS` map, one row per record.

    For a malformed line, `MEMBERS` is null and `RECORD_TEXT` is the whole line.
    """
    return lines_df.select("*", _inline_records(column, with_tags=False)).drop(column)


def field_kinds(lines_df: DataFrame, column: str, *group_cols: str) -> DataFrame:
    """Return the `path` and `kinds` of every field outside arrays, grouped by `group_cols`."""
    fields_df = _explode_top_level_fields(lines_df, column, *group_cols).select(
        *group_cols, _flatten_field()
    )
    return _aggregate_kinds_by_path(fields_df, *group_cols)


def top_level_kinds(
    lines_df: DataFrame, column: str, keys: Sequence[str] | None = None
) -> dict[str, JsonType]:
    """Collect the JSON types of the top-level `keys` (exact match), or of all keys by default."""
    fields_df = _explode_top_level_fields(lines_df, column)
    if keys is not None:
        fields_df = fields_df.filter(F.col("path")[0].isin(list(keys)))
    return {
        path[0]: JsonType(kinds)
        for path, kinds in _aggregate_kinds_by_path(fields_df).collect()
    }


def kinds_for_paths(
    records_df: DataFrame, paths: Collection[Sequence[str]]
) -> dict[tuple, JsonType]:
    """Collect the JSON types of `paths` and their ancestors, matched case-insensitively.

    `records_df` is the output of `explode_members`. Top-level numbers and booleans are reported as
    strings, since no rule distinguishes them.
    """
    if not paths:
        return {}
    key = F.col("key")
    value = F.col("value")
    quote = F.lit('"')
    members_df = records_df.select(RECORD_TEXT, F.explode(MEMBERS))
    matched_df = members_df.filter(
        F.lower(key).isin([path[0].lower() for path in paths])
    )
    reparsed = parse_members(tag_strings(F.col(RECORD_TEXT)))[F.concat(quote, key)]
    looks_nested = value.startswith("{") | value.startswith("[")
    tagged = F.when(looks_nested, reparsed).otherwise(
        F.concat(quote, F.substring(value, 1, 1))
    )
    fields_df = matched_df.select(F.array(key).alias("path"), tagged.alias("value"))
    if any(len(path) > 1 for path in paths):
        prefixes = [
            ".".join(path[: end + 1]).lower()
            for path in paths
            for end in range(len(path))
        ]
        fields_df = fields_df.select(_flatten_field())
        fields_df = fields_df.filter(F.lower(F.array_join("path", ".")).isin(prefixes))
    return {
        tuple(path): JsonType(kinds)
        for path, kinds in _aggregate_kinds_by_path(fields_df).collect()
    }


def type_name(kinds: JsonType) -> str:
    """Resolve a field's JSON types to a type name, falling back to string if they conflict."""
    return next(
        (name for name, mask in TYPES.items() if kinds in mask | _UNTYPED), "string"
    )


def type_name_of(kinds: Column) -> Column:
    """Return the column expression equivalent of `type_name`."""
    type_masks = {name: int(mask | _UNTYPED) for name, mask in TYPES.items()}
    candidates = (
        F.when(kinds.bitwiseOR(mask) == mask, name) for name, mask in type_masks.items()
    )
    return F.coalesce(*candidates, F.lit("string"))


def _explode_top_level_fields(
    lines_df: DataFrame, column: str, *group_cols: str
) -> DataFrame:
    records_df = lines_df.select(*group_cols, _inline_records(column, with_tags=True))
    members_df = records_df.select(*group_cols, F.explode(MEMBERS)).filter(
        F.col("key") != tag(SENTINEL_FIELD)
    )
    return members_df.select(
        *group_cols, F.array(untag_key(F.col("key"))).alias("path"), "value"
    )


def _aggregate_kinds_by_path(fields_df: DataFrame, *group_cols: str) -> DataFrame:
    return fields_df.groupBy(*group_cols, "path").agg(_merge_kinds())


# Cache these expressions because building them takes hundreds of JVM calls.
@cache
def _inline_records(column: str, with_tags: bool) -> Column:
    def null_if_no_sentinel(members: Column) -> Column:
        return F.when(
            members[tag(SENTINEL_FIELD) if with_tags else SENTINEL_FIELD].isNotNull(),
            members,
        )

    def parse_record(text: Column) -> Column:
        members = parse_members(
            tag_strings(append_sentinel(text)) if with_tags else append_sentinel(text)
        )
        return F.struct(
            text.alias(RECORD_TEXT),
            evaluate_once(members, null_if_no_sentinel).alias(MEMBERS),
        )

    return F.inline(F.transform(record_texts(column), parse_record))


@cache
def _merge_kinds() -> Column:
    return F.bit_or(infer_json_type(F.col("value"))).alias("kinds")


@cache
def _flatten_field() -> Column:
    """Flatten a field and its nested objects, breadth-first, into `(path, value)` rows."""

    def get_child_fields(parent: Column) -> Column:
        def to_child_field(member: Column) -> Column:
            path = F.array_append(parent["path"], untag_key(member["key"]))
            return F.struct(path.alias("path"), member["value"].alias("value"))

        return F.transform(
            F.map_entries(parse_members(parent["value"])), to_child_field
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        objects = F.filter(
            F.element_at(levels, -1), lambda field: field["value"].startswith("{")
        )
        next_level = F.flatten(F.transform(objects, get_child_fields)).cast(_FIELDS)
        return F.when(
            F.size(objects) > 0, F.array_append(levels, next_level)
        ).otherwise(levels)

    root = F.array(F.struct("path", "value")).cast(_FIELDS)
    value = F.col("value")
    # The number of opening braces is an upper bound on the nesting depth.
    depth_range = F.sequence(F.lit(1), F.regexp_count(value, F.lit(r"\{")))
    levels = F.aggregate(
        depth_range, F.array(root).cast(f"array<{_FIELDS}>"), append_next_level
    )
    return F.inline(F.when(value.startswith("{"), F.flatten(levels)).otherwise(root))
