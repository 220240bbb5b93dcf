"""Inspect and modify JSON objects without a schema and without reserializing their values.

The cost of every operation scales with text length, regardless of the number of distinct keys in
a feed or their nesting depth.
"""

from collections.abc import Sequence
from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.functions.conditions import any_of
from rowgate.functions.json_reading import STRICT_OPTIONS, STRING_BODY, split_top_level

_STRING = f'"{STRING_BODY}"'
_NULL_MEMBER = rf"\s*+{_STRING}\s*+:\s*+null\s*+"
_NULL_MEMBERS = rf"(?<=\{{)(?:{_NULL_MEMBER},?)++|,{_NULL_MEMBER}|({_STRING})"


class JsonType(IntFlag):
    """The type of a JSON value. A field's type is the union of the types of all its values."""

    NULL = 1
    EMPTY = 2
    STRING = 4
    BOOLEAN = 8
    LONG = 16
    WIDE = 32
    FRACTION = 64
    ARRAY = 128
    OBJECT = 256


def tag_strings(text: Column) -> Column:
    """Prefix every string in `text`, including keys, with an escaped quote that survives parsing.

    Otherwise the string "5" and the number 5 would both be read as the text 5.
    """
    return F.regexp_replace(text, f'"({STRING_BODY}"?)', r'"\\"$1')


def parse_members(text: Column) -> Column:
    """Parse a JSON object into a string map, with non-string values as JSON text."""
    return F.from_json(text, "map<string,string>", STRICT_OPTIONS)


def tag(key: str) -> str:
    """Return `key` as it appears after parsing the output of `tag_strings`."""
    return f'"{key}'


def untag_key(key: Column) -> Column:
    """Strip the prefix added by `tag_strings` from a parsed key."""
    return F.substr(key, F.lit(2))


def get_value_at_path(text: Column, members: Column, path: Sequence[str]) -> Column:
    """Return the value at the case-sensitive `path`, or null if any parent is not an object."""
    if len(path) == 1:
        return members[path[0]]
    # Tagging prevents a string that contains JSON from being parsed as an object.
    value = F.when(members[path[0]].startswith("{"), tag_strings(text))
    for key in path:
        value = parse_members(value)[tag(key)]
    return F.regexp_replace(value, '^"', "")


def infer_json_type(value: Column) -> Column:
    """Return the `JsonType` of a tagged value. `WIDE` integers have up to 38 digits."""
    first_char = F.substring(value, 1, 1)
    cases = (
        (value.isNull(), JsonType.NULL),
        (value == '"', JsonType.EMPTY),
        (first_char == '"', JsonType.STRING),
        (first_char == "{", JsonType.OBJECT),
        (first_char == "[", JsonType.ARRAY),
        (first_char.isin("t", "f"), JsonType.BOOLEAN),
        (~value.rlike(r"^-?\d{1,38}$"), JsonType.FRACTION),
        (value.try_cast("long").isNull(), JsonType.WIDE),
    )
    return F.coalesce(
        *(F.when(cond, int(flag)) for cond, flag in cases), F.lit(int(JsonType.LONG))
    )


def drop_null_members(text: Column) -> Column:
    """Remove null-valued members at any depth from well-formed JSON `text`."""
    stripped = F.regexp_replace(text, _NULL_MEMBERS, "$1")
    return F.when(text.contains("null"), stripped).otherwise(text)


def drop_members(text: Column, members: Column, names: Sequence[str]) -> Column:
    """Remove the keys `names`, ignoring case, from object `text`, given its parsed `members`."""
    keys = F.map_keys(members)
    drop_keys = [name.lower() for name in names]
    retained = F.filter(
        split_top_level(text), lambda _, i: ~F.lower(keys[i]).isin(drop_keys)
    )
    rebuilt = F.concat(F.lit("{"), F.array_join(retained, ","), F.lit("}"))
    # Splitting an object is expensive, and this cheap pre-check skips it for nearly all rows.
    all_keys = F.lower(F.concat_ws('"', F.lit(""), keys, F.lit("")))
    may_match = any_of([all_keys.contains(f'"{name}"') for name in drop_keys])
    return F.when(may_match, rebuilt).otherwise(text)
