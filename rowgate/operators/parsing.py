"""Parse JSON Lines and JSON messages into one row per record.

A blank line yields no records, an object yields one, and an array of objects yields one per
element. Any other line is malformed, even if it starts with valid JSON, and yields one record with
no fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.functions.json_reading import (
    PARSE_ERROR_FIELD,
    SENTINEL_FIELD,
    parse_object,
    record_texts,
)

RECORD = "__rowgate_record__"
RECORD_TEXT = "__rowgate_record_text__"


def explode_records(
    lines_df: DataFrame, column: str, schema: StructType | str
) -> DataFrame:
    """Return one row per record in `column`, with the input columns, `RECORD_TEXT` and `RECORD`.

    For a malformed line, `RECORD` is null and `RECORD_TEXT` is the whole line.
    """
    record_schema = _fields(lines_df.sparkSession, schema)

    def parse_record(text: Column) -> Column:
        return F.struct(
            text.alias(RECORD_TEXT), parse_object(text, record_schema).alias(RECORD)
        )

    return lines_df.select(
        "*", F.inline(F.transform(record_texts(column), parse_record))
    )


def with_object(
    messages_df: DataFrame, column: str, schema: StructType | str
) -> DataFrame:
    """Parse `column` into `RECORD`, which is null unless the value is exactly one JSON object."""
    record = parse_object(F.col(column), _fields(messages_df.sparkSession, schema))
    # The generator blocks predicate pushdown, so downstream filters never reparse a message.
    return messages_df.select("*", F.explode(F.array(record)).alias(RECORD))


def record_fields(records_df: DataFrame, *leading_cols: Column | str) -> DataFrame:
    """Select `leading_cols`, followed by the fields of `RECORD` as top-level columns."""
    return records_df.select(*leading_cols, f"{RECORD}.*").drop(
        SENTINEL_FIELD, PARSE_ERROR_FIELD
    )


def is_malformed() -> Column:
    """Return whether a row from `explode_records` represents a malformed line."""
    return F.col(RECORD).isNull()


def is_mistyped() -> Column:
    """Return whether a value in `RECORD` was discarded because of a type mismatch."""
    return F.col(RECORD)[PARSE_ERROR_FIELD].isNotNull()


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in the session's VARIANT values, which otherwise parse as null."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _fields(spark: SparkSession, schema: StructType | str) -> StructType:
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if "variant" in record_schema.simpleString():
        allow_duplicate_keys(spark)
    return record_schema
