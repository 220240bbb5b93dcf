"""Parquet tables of the person feed, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from rowgate.session import file_stream
from rowgate.sources import filesystem

_LINE_COLUMNS = "file_id bigint, line_no bigint, sender string, landed_at timestamp_ntz, line string"

# Explicit schemas avoid a Spark job to read Parquet footers each time a table is loaded.
TABLE_COLUMNS = {
    "person_lines": _LINE_COLUMNS,
    "office_lines": _LINE_COLUMNS,
    "file_manifests": (
        "file_id bigint, sender string, announced_at timestamp_ntz, declared_lines bigint"
    ),
    "person_events": (
        "event_id bigint, sender string, received_at timestamp_ntz, event_time timestamp_ntz, "
        "op string, retry_of bigint, person_id bigint, name string, age int, office string, "
        "email string, address struct<city:string,zip:string>, tags array<string>, fte double, "
        "active boolean, hired_on date, badge binary, manager_id bigint"
    ),
    "topic_messages": (
        "topic string, partition_no bigint, offset_no bigint, appended_at timestamp_ntz, "
        "value string"
    ),
    "corrections": (
        "correction_id bigint, event_id bigint, submitted_at timestamp_ntz, age int, office string"
    ),
    "offices": "office string, parent_office string, city string, closed_on date",
    "field_rules": "rule_set string, entry_no bigint, field string, validations array<string>",
    "flow_specs": "spec_id bigint, spec_name string, spec string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return spark.read.schema(TABLE_COLUMNS[name]).parquet(_table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of typed person events from `data_dir`."""
    return read_table(spark, data_dir, "person_events")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table `name` as files arrive, in micro-batches sized for one wave of tasks."""
    reader = file_stream(spark).schema(TABLE_COLUMNS[name])
    # The file stream source rejects a single file path but accepts a glob that matches one.
    return reader.parquet(_table_path(data_dir, "{" + name + "}"))


def _table_path(data_dir: str, name: str) -> str:
    return filesystem.join(str(data_dir), f"{name}.parquet")
