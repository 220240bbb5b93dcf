"""Validation rules, topic name and record helpers shared by all person feed jobs."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.json_reading import CORRUPT_RECORD_COLUMN
from rowgate.functions.json_writing import extend_json_object, row_as_json
from rowgate.functions.rules import (
    FAILURES,
    FAILURES_TYPE,
    fails_any,
    not_empty,
    not_null,
)
from rowgate.operators.parsing import (
    RECORD_TEXT,
    explode_records,
    is_malformed,
    record_fields,
)

OFFICE_RULE = not_empty("office")
AGE_RULE = not_null("age")
INTAKE_RULES = (OFFICE_RULE, AGE_RULE)
PERSON_TOPIC = "person"
DELETE = "delete"
YOUNGEST, OLDEST = 16, 100

# Time of the month-end run. Queries use it as their run timestamp so results are reproducible.
FINAL_RUN_TIME = datetime(2025, 4, 1, tzinfo=UTC)
# Train/test cutoff: models and rule suggestions train on earlier events and are tested on the rest.
HISTORY_END = datetime(2025, 3, 22)

FAILURES_COLUMN = f"{FAILURES} {FAILURES_TYPE}"
# Producers send ages as numbers, strings and booleans, so validated fields are read as strings.
CORE_KEYS = ("name", "age", "office")
CORE_FIELDS = ", ".join(f"{key} string" for key in CORE_KEYS)


def is_rejected(records_df: DataFrame) -> Column:
    """Return the `rejected` flag, which is true if a record fails any intake rule."""
    return fails_any(records_df.schema, INTAKE_RULES).alias("rejected")


def distinct_events(events_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `event_id` and `columns`, deduplicated to one row per event.

    Redelivered events are exact duplicates, so only the selected columns need to be shuffled, and
    each task deduplicates locally first.
    """
    return events_df.select("event_id", *columns).distinct()


def changed_at() -> Column:
    """Return an event's effective timestamp: its event time, falling back to its ingestion time."""
    return F.coalesce("event_time", "received_at").alias("changed_at")


def is_delete() -> Column:
    """Return the `deleted` flag. Only an `op` of exactly "delete" removes a person."""
    return F.col("op").eqNullSafe(DELETE).alias("deleted")


def person_records(lines_df: DataFrame) -> DataFrame:
    """Parse raw lines into rows of `file_id`, `line_no`, `record` and the core fields.

    `record` is the raw JSON, so keys added by a producer pass through without a schema change.
    For a malformed line, it is an object containing the line under `_corrupt_record`.
    """
    text = F.col(RECORD_TEXT)
    record = F.when(
        is_malformed(), row_as_json(text.alias(CORRUPT_RECORD_COLUMN))
    ).otherwise(text)
    parsed_df = explode_records(lines_df, "line", CORE_FIELDS)
    return record_fields(parsed_df, "file_id", "line_no", record.alias("record"))


def encode_records(records_df: DataFrame) -> DataFrame:
    """Serialize `person_records` rows to a JSON `value` with source position and added columns."""
    extra_cols = [
        name for name in records_df.columns if name not in ("record", *CORE_KEYS)
    ]
    return records_df.select(extend_json_object("record", *extra_cols).alias("value"))
