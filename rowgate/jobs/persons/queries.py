"""Person jobs over the tables in `data_dir`.

Jobs that persist a table write it under `root` (default: a new workspace directory).
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rowgate.functions.rules import not_null
from rowgate.functions.times import period_conditions
from rowgate.jobs.persons.accepted_table import backfill, rebuild
from rowgate.jobs.persons.channels import reconcile_channels
from rowgate.jobs.persons.current import CurrentPersons
from rowgate.jobs.persons.erasure import STORES, Archive
from rowgate.jobs.persons.history import build_office_history
from rowgate.jobs.persons.links import cluster_persons, trace_managers, trace_retries
from rowgate.person_feed import FINAL_RUN_TIME, INTAKE_RULES
from rowgate.plans.storage import Storage
from rowgate.sources.tables import read_events, read_table

BACKFILLED_WEEK = (date(2025, 3, 10), date(2025, 3, 16))
BATCH_LIMITS = (datetime(2025, 3, 10), datetime(2025, 3, 20))


def backfill_days(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write accepted events by day, then backfill one week, also rejecting null offices."""
    events = read_events(spark, data_dir)
    table_path = Storage.at(spark, root).locate("accepted")
    rebuild(events, INTAKE_RULES, table_path, FINAL_RUN_TIME)
    strict_rules = (*INTAKE_RULES, not_null("office"))
    backfill(
        events,
        strict_rules,
        table_path,
        *BACKFILLED_WEEK,
        FINAL_RUN_TIME + timedelta(hours=1)
    )
    schema = "event_id bigint, age int, office string, dt timestamp, day date"
    stored = spark.read.schema(schema).parquet(table_path)
    return stored.select("day", "event_id", "age", "office", "dt")


def upsert_current_persons(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert events into the current persons table in three batches split by `received_at`.

    A later run under the same `root` continues from the next batch number and picks up any new
    events. Merging the same events again is idempotent.
    """
    events = read_events(spark, data_dir)
    persons = CurrentPersons(Storage.at(spark, root))
    next_batch = (persons.table.last_batch() or 0) + 1
    for batch_no, in_batch in enumerate(
        period_conditions("received_at", BATCH_LIMITS), start=next_batch
    ):
        persons.absorb(batch_no, events.filter(in_batch))
    return persons.read()


def office_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each person's history of office assignments, with validity periods."""
    return build_office_history(read_events(spark, data_dir))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every event back to its first attempt and report whether any attempt was accepted."""
    return trace_retries(read_events(spark, data_dir))


def manager_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the persons who cannot be loaded because of their own or a manager's record."""
    return trace_managers(read_events(spark, data_dir))


def duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate person IDs that refer to the same individual."""
    return cluster_persons(read_events(spark, data_dir))


def reconcile_person_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw files with the collector's events to find mismatched or missing persons."""
    lines = read_table(spark, data_dir, "person_lines")
    return reconcile_channels(lines, read_events(spark, data_dir))


def erase_departed_persons(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive four tables, erase deleted persons from them, and return row counts for auditing."""
    archive = Archive(Storage.at(spark, root))
    archive.fill({name: read_table(spark, data_dir, name) for name in STORES})
    return archive.erase_leavers()
