"""Reconciliation of each person's latest record between the raw files and the collector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.conditions import values_where
from rowgate.functions.json_reading import record_texts
from rowgate.operators.parsing import record_fields, with_object
from rowgate.operators.validation import accepted
from rowgate.person_feed import CORE_FIELDS, CORE_KEYS, INTAKE_RULES


def reconcile_channels(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each person's latest accepted record in the two channels and assign a `status`.

    Fields are compared as strings with null-safe equality, so the number 41 equals "41".
    """
    line_cols = ["landed_at", "file_id", "line_no"]
    exploded = lines.select(
        *line_cols, F.posexplode(record_texts("line")).alias("element", "text")
    )
    parsed = with_object(exploded, "text", f"person_id bigint, {CORE_FIELDS}")
    file_records = _latest_per_person(
        record_fields(parsed, *line_cols, "element"), [*line_cols, "element"], "filed"
    )
    event_records = _latest_per_person(events, ["received_at", "event_id"], "collected")

    file_row = F.col("filed")
    event_row = F.col("collected")
    in_both = file_row.isNotNull() & event_row.isNotNull()
    differing_fields = values_where(
        (in_both & ~file_row[key].eqNullSafe(event_row[key]), F.lit(key))
        for key in CORE_KEYS
    )
    status = (
        F.when(event_row.isNull(), "files_only")
        .when(file_row.isNull(), "events_only")
        .when(F.size(differing_fields) > 0, "differ")
        .otherwise("agree")
    )
    return file_records.join(event_records, "person_id", "full").select(
        "person_id",
        "filed.file_id",
        "filed.line_no",
        "collected.event_id",
        status.alias("status"),
        differing_fields.alias("differing_fields"),
    )


def _latest_per_person(
    records: DataFrame, order_by: Sequence[str], alias: str
) -> DataFrame:
    """Return each person's latest accepted record as a struct column named `alias`.

    Partial aggregation reduces the records before the shuffle, so hot keys do not cause skew.
    """
    values = (F.col(key).cast("string").alias(key) for key in CORE_KEYS)
    valid_records = accepted(records, INTAKE_RULES).filter(
        F.col("person_id").isNotNull()
    )
    return valid_records.groupBy("person_id").agg(
        F.max(F.struct(*order_by, *values)).alias(alias)
    )
