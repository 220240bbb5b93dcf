"""Ingestion with a declared schema, quarantining nonconforming records before validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.rules import Rule, fails_any
from rowgate.operators.parsing import (
    explode_records,
    is_malformed,
    is_mistyped,
    record_fields,
)
from rowgate.operators.validation import annotate
from rowgate.plans.storage import Storage
from rowgate.session import run_concurrently
from rowgate.workspace import materialize


def classify_records(lines: DataFrame, schema: str, rules: Sequence[Rule]) -> DataFrame:
    """Return each record's location, fields and `outcome`, plus its raw `line` if parsing fails.

    The outcome is the first of "malformed", "mistyped", "rejected" and "accepted" that applies.
    """
    parse_error = F.when(is_malformed(), "malformed").when(is_mistyped(), "mistyped")
    records = record_fields(
        explode_records(lines, "line", schema),
        "file_id",
        "line_no",
        F.when(parse_error.isNotNull(), F.col("line")).alias("line"),
        parse_error.alias("outcome"),
    )
    validation_outcome = F.when(fails_any(records.schema, rules), "rejected").otherwise(
        "accepted"
    )
    return records.withColumn("outcome", F.coalesce("outcome", validation_outcome))


def run_declared_intake(
    lines: DataFrame, schema: str, rules: Sequence[Rule], storage: Storage
) -> DataFrame:
    """Write `accepted` (Parquet), `discards` and `quarantine`, and return all classified records.

    The lines are parsed once; the three writes read the much smaller materialized result.
    """
    records = materialize(classify_records(lines, schema, rules), "records")
    outcome = F.col("outcome")
    accepted = records.filter(outcome == "accepted").drop("line", "outcome")
    rejected = records.filter(outcome == "rejected").drop("line", "outcome")
    run_concurrently(
        storage.spark,
        lambda: accepted.write.mode("overwrite").parquet(storage.locate("accepted")),
        lambda: storage.write(annotate(rejected, rules), ["discards"]),
        lambda: storage.write(
            records.filter(F.col("line").isNotNull()), ["quarantine"]
        ),
    )
    return records
