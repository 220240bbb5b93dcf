"""Jobs that process rejected events from the tables in `data_dir`.

Jobs write their output under `root`, which defaults to a new workspace directory. Unless the
session configures a Kafka cluster, a file-based broker in that directory is used.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.rules import FAILURES, not_null
from rowgate.jobs.discards.corrections import summarize_backlog, replay
from rowgate.jobs.discards.mending import forward_fill_discards
from rowgate.jobs.discards.salvage import salvage_and_publish
from rowgate.jobs.discards.storing import revalidate, write_discards
from rowgate.jobs.discards.triage import estimate_frequent_values, sample_for_review
from rowgate.operators.stacking import union_with_label
from rowgate.person_feed import FINAL_RUN_TIME, FAILURES_COLUMN, INTAKE_RULES
from rowgate.plans.storage import Storage
from rowgate.sources.tables import read_events, read_table
from rowgate.workspace import materialize

BACKLOG_REPORT_TIME = datetime(2025, 3, 29)
RELAXED_RULES = (not_null("name"), not_null("age"))


def fan_out_folders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all rejected events, timestamped, to each of the review, audit and backup folders."""
    storage = Storage.at(spark, root)
    folders = ("review", "audit", "backup")
    write_discards(
        read_events(spark, data_dir), INTAKE_RULES, storage, folders, FINAL_RUN_TIME
    )
    fields = "event_id bigint, name string, age int, office string"
    schema = f"{fields}, {FAILURES_COLUMN}, dt timestamp"
    return union_with_label(
        "folder", {folder: storage.read_back(folder, schema) for folder in folders}
    )


def overwrite_discards(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run three rule sets in sequence and count the rejected records per folder after each run."""
    storage = Storage.at(spark, root)
    events = read_events(spark, data_dir)
    folders = ("daily", "weekly")
    runs = [
        ((not_null("email"),), folders),
        (INTAKE_RULES, ("daily",)),
        ((), ("weekly",)),
    ]
    aggs = (F.count("*").alias("records"), F.count_distinct("event_id").alias("events"))
    snapshots = []
    for run_no, (rules, paths) in enumerate(runs, start=1):
        write_discards(events, rules, storage, paths)
        counts = {
            name: storage.read_back(name, "event_id bigint").agg(*aggs)
            for name in folders
        }
        # Materialize now, because the next run overwrites the files being counted.
        snapshot = materialize(union_with_label("folder", counts), "inventory")
        snapshots.append(snapshot.select(F.lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.unionByName, snapshots)


def revalidate_discards(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the rejected events, then recover those that pass once the office rule is dropped."""
    storage = Storage.at(spark, root)
    events = read_events(spark, data_dir)
    outcomes = ("recovered", "still_rejected")
    write_discards(events, INTAKE_RULES, storage, ["discards"])
    revalidate(storage, "discards", events.schema, RELAXED_RULES, *outcomes)
    schema = f"event_id bigint, {FAILURES_COLUMN}"
    outputs = {outcome: storage.read_back(outcome, schema) for outcome in outcomes}
    return union_with_label("outcome", outputs).select("event_id", "outcome", FAILURES)


def replay_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply corrections to rejected events, revalidate them and publish those that pass."""
    storage = Storage.at(spark, root)
    corrections = read_table(spark, data_dir, "corrections")
    result = replay(
        read_events(spark, data_dir), corrections, storage, storage.broker()
    )
    outcomes = union_with_label(
        "outcome", {"recovered": result.accepted, "still_rejected": result.rejected}
    )
    return outcomes.select("event_id", "age", "office", "outcome", FAILURES)


def salvage_malformed_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recover intact records from truncated or concatenated lines, and publish the valid ones."""
    return salvage_and_publish(
        read_table(spark, data_dir, "person_lines"), Storage.at(spark, root).broker()
    )


def mend_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for rejected events using the person's last valid age or office."""
    return forward_fill_discards(
        read_events(spark, data_dir), read_table(spark, data_dir, "offices")
    )


def discard_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejection counts, median response time and backlog age per sender."""
    corrections = read_table(spark, data_dir, "corrections")
    return summarize_backlog(
        read_events(spark, data_dir), corrections, BACKLOG_REPORT_TIME
    )


def discard_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to ten rejected events per sender and reason for review."""
    return sample_for_review(read_events(spark, data_dir))


def approx_frequent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which senders, persons, emails and cities occur in at least 1% of rejections."""
    fields = ("sender", "person_id", "email", "address.city")
    return estimate_frequent_values(read_events(spark, data_dir), fields)
