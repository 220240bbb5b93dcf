"""Ingestion jobs over the tables in `data_dir`.

Each job writes under `root` (default: a new workspace directory) and returns the written records.
Unless the session configures a Kafka cluster, a directory under `root` is used as the broker.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.conditions import any_of
from rowgate.functions.fields import find_field, text_of
from rowgate.functions.json_reading import CORRUPT_RECORD_COLUMN
from rowgate.functions.rules import FAILURES
from rowgate.jobs.intake.declared_schema import run_declared_intake
from rowgate.jobs.intake.gate import route_files_by_reject_rate
from rowgate.jobs.intake.incremental import IncrementalIntake
from rowgate.operators.stacking import union_with_label
from rowgate.person_feed import (
    FINAL_RUN_TIME,
    CORE_FIELDS,
    CORE_KEYS,
    FAILURES_COLUMN,
    INTAKE_RULES,
    PERSON_TOPIC,
)
from rowgate.plans.spec import read_bundled_spec, load_flows
from rowgate.plans.storage import Storage
from rowgate.session import create_small_dataframe
from rowgate.sources.brokers import read_published
from rowgate.sources.json_folders import ReadOptions, read_json_lines
from rowgate.sources.tables import read_table

PERSON_INPUT = "/data/input/events/person"
OFFICE_INPUT = "/data/input/events/office"
PERSON_DISCARDS = "/data/output/discards/person"
DISCARDS_STAGING = "/hand-off/discards/person"

# Declare nested types, or one sender writing a field as a string would make it a string for all.
_PERSON_SCAN = ReadOptions(
    keys=(*CORE_KEYS, "email", "ts"),
    types="address struct<city:string,zip:string>, tags array<string>",
)


def declared_schema_intake(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the person feed with an explicit schema, quarantine mismatches and validate the rest."""
    lines = read_table(spark, data_dir, "person_lines")
    storage = Storage.at(spark, root)
    schema = "name string, age int, office string"
    records = run_declared_intake(lines, schema, INTAKE_RULES, storage)
    return records.select("file_id", "line_no", "name", "age", "office", "outcome")


def file_quality_gate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine files with a reject rate above 25% and route the rest normally."""
    lines = read_table(spark, data_dir, "person_lines")
    storage = Storage.at(spark, root)
    routed = route_files_by_reject_rate(lines, storage, storage.broker())
    return routed.select("file_id", "line_no", "name", "age", "office", "destination")


def incremental_intake(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate files not yet processed by a run under `root` and return all stored records."""
    job = IncrementalIntake(Storage.at(spark, root))
    job.run(
        max(job.finished_runs(), default=0) + 1,
        read_table(spark, data_dir, "person_lines"),
    )
    return job.records().select(
        "file_id", "line_no", "run_no", "outcome", "name", "age", "office"
    )


def _malformed_line(*fields: str) -> Column:
    """Return the corrupt record column as `malformed_line` when all `fields` are null.

    The null check excludes well-formed records that have a key with the same name as that column.
    """
    has_fields = any_of([F.isnotnull(field) for field in fields])
    return F.when(~has_fields, F.col(CORRUPT_RECORD_COLUMN)).alias("malformed_line")
