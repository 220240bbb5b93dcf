"""Audit raw feeds for blank lines, malformed lines and records that fail validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.functions.json_reading import (
    is_json,
    is_well_formed,
    parse_object,
    record_texts,
)
from rowgate.functions.text import consists_of
from rowgate.operators.parsing import (
    RECORD,
    explode_records,
    is_malformed,
    record_fields,
)
from rowgate.person_feed import AGE_RULE, OFFICE_RULE, is_rejected

_CHECKED_FIELDS = "age string, office string"


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are neither a JSON object nor an array of objects.

    `cause` is "wrong_shape" for other valid JSON, and "not_json" otherwise.
    """
    cause = F.when(is_json(F.col("line")), "wrong_shape").otherwise("not_json")
    return lines.filter(~is_well_formed("line")).withColumn("cause", cause)


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines and records by parsing and validation outcome."""
    schema = StructType.fromDDL(_CHECKED_FIELDS)
    records = F.transform(record_texts("line"), lambda text: parse_object(text, schema))
    # One row per record; a line with no records yields one row with a null position.
    exploded = lines.select("*", F.posexplode_outer(records).alias("position", RECORD))
    rows = record_fields(exploded, "*")
    is_record = F.col("position").isNotNull()
    is_invalid = is_rejected(rows)
    filters = {
        "lines": ~is_record | (F.col("position") == 0),
        "blank_lines": ~is_record & consists_of("line", " \t"),
        "malformed_lines": is_record & is_malformed(),
        "records": is_record,
        "accepted": is_record & ~is_invalid,
        "rejected": is_record & is_invalid,
        "empty_office": is_record & OFFICE_RULE.fails(rows.schema),
        "null_age": is_record & AGE_RULE.fails(rows.schema),
    }
    return rows.groupBy("file_id").agg(
        *(F.count_if(c).alias(name) for name, c in filters.items())
    )


def estimate_reject_rate(
    lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each sender's rate of lines with a rejected record, parsing only a `fraction`.

    Lines are sampled by a hash of `file_id` and `line_no`, independently of the file layout.
    """
    is_sampled = _uniform_hash(F.lit(seed), "file_id", "line_no") < fraction
    totals = lines.groupBy("sender").agg(
        F.count("*").alias("lines"), F.count_if(is_sampled).alias("sampled_lines")
    )
    sample = record_fields(
        explode_records(lines.filter(is_sampled), "line", _CHECKED_FIELDS), "*"
    )
    reject_counts = (
        sample.filter(is_rejected(sample))
        .groupBy("sender")
        .agg(F.count_distinct("file_id", "line_no").alias("bad_lines"))
    )
    reject_rate = F.try_divide(F.coalesce("bad_lines", F.lit(0)), "sampled_lines")
    counts = totals.join(reject_counts, "sender", "left")
    return counts.select(*totals.columns, reject_rate.alias("estimated_bad_share"))


def _uniform_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5
