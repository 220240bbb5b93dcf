"""Schema inference and schema drift detection for raw feeds."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.json_reading import SENTINEL_FIELD, record_texts, append_sentinel
from rowgate.operators.parsing import allow_duplicate_keys
from rowgate.operators.skew import lookup
from rowgate.operators.stacking import union_with_label
from rowgate.sources.inference import field_kinds, type_name_of
from rowgate.workspace import materialize

_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def describe_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """List each feed's field paths and types. Only fields inferred as structs are expanded."""
    lines = union_with_label(
        "feed", {name: feed.select("line") for name, feed in feeds.items()}
    )
    fields = materialize(field_kinds(lines, "line", "feed"), "fields")
    path, depth = F.col("path"), F.col("depth")
    fields = fields.withColumn("field", F.xxhash64(path))
    non_structs = fields.filter(type_name_of(F.col("kinds")) != "struct")
    non_structs = non_structs.select("feed", F.col("field").alias("ancestor"))
    levels = fields.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(path) - 1))
    )
    ancestor = F.xxhash64(F.slice(path, 1, depth)).alias("ancestor")
    ancestors = levels.select("feed", "field", ancestor)
    excluded_fields = lookup(
        ancestors, non_structs, ["feed", "ancestor"], ["field"], "left_semi"
    )
    return (
        fields.join(excluded_fields, ["feed", "field"], "left_anti")
        .groupBy("feed", F.array_join(path, ".").alias("field_path"))
        .agg(type_name_of(F.bit_or("kinds")).alias("data_type"))
    )


def key_usage(
    lines: DataFrame, grace_period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Report when each sender first and last used each pair of top-level key and JSON type.

    A pair has `appeared` if it was first seen more than `grace_period` after the sender's first
    record, and `vanished` if it was last seen more than `grace_period` before the sender's last.
    """
    first_seen = F.col("first_seen")
    last_seen = F.col("last_seen")
    usage = materialize(
        _members(lines)
        .groupBy("sender", "field_name", _json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        ),
        "key-usage",
    )
    active_periods = usage.groupBy("sender").agg(
        F.min(first_seen).alias("start"), F.max(last_seen).alias("end")
    )
    field_usage = usage.filter(F.col("field_name") != SENTINEL_FIELD)
    return lookup(
        field_usage, active_periods, ["sender"], spread_by=["field_name"]
    ).select(
        *usage.columns,
        (first_seen - F.col("start") > F.lit(grace_period)).alias("appeared"),
        (F.col("end") - last_seen > F.lit(grace_period)).alias("vanished"),
    )


def _members(lines: DataFrame) -> DataFrame:
    """Explode records to one row per key, including the sentinel so that every record has a row."""
    allow_duplicate_keys(lines.sparkSession)
    parsed = F.transform(
        record_texts("line"), lambda text: F.try_parse_json(append_sentinel(text))
    )
    records = parsed.try_cast("array<map<string,variant>>")
    return (
        lines.select("sender", "landed_at", F.explode(records).alias("record"))
        .filter(F.map_contains_key("record", SENTINEL_FIELD))
        .select("sender", "landed_at", F.explode("record").alias("field_name", "value"))
    )


def _json_type(value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))
