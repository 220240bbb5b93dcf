"""Streaming jobs that read the tables in `data_dir` incrementally.

Each call processes the available files, stops, and returns the job's cumulative output. The
checkpoint and output are stored under `root`, so the next call with the same root resumes where
this one stopped. The default root is a new scratch folder. Unless the session configures a Kafka
cluster, a folder under the root acts as the broker.
"""

from pyspark.sql import DataFrame, SparkSession

from rowgate.functions.rules import FAILURES
from rowgate.operators.stacking import union_with_label
from rowgate.person_feed import CORE_FIELDS, FAILURES_COLUMN
from rowgate.plans.spec import read_bundled_spec, load_flows
from rowgate.plans.storage import Storage
from rowgate.sources.brokers import read_published
from rowgate.sources.tables import read_table, stream_table
from rowgate.streaming.activity import RejectBurstDetector, InactiveSenderDetector
from rowgate.streaming.counters import HourlyRejectRates, OfficeHeadcount
from rowgate.streaming.flows import FlowStream
from rowgate.streaming.matching import CorrectionMatcher
from rowgate.streaming.routing import (
    LineIntake,
    DeduplicatingPublisher,
    DeadLetterRouter,
)


def stream_person_intake(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate and route raw person lines as their files land."""
    storage = Storage.at(spark, root)
    job = LineIntake(storage, storage.broker())
    job.catch_up(stream_table(spark, data_dir, "person_lines"))
    return job.routed(f"file_id bigint, line_no bigint, {CORE_FIELDS}").select(
        "file_id", "line_no", "destination", "name", "age", "office", "dt", FAILURES
    )


def stream_spec_flow(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the job spec that validates office reports as a streaming job."""
    storage = Storage.at(spark, root)
    [flow] = load_flows(read_bundled_spec(__package__, "office_screening"))
    job = FlowStream(storage, flow, storage.broker())
    job.catch_up(stream_table(spark, data_dir, "office_lines").select("line"))
    schema = "office string, day string, desks bigint"
    outputs = {
        "topic": read_published(spark, job.broker, ["office"], schema).drop("topic"),
        "discards": job.read_folder("/discards/office", f"{schema}, {FAILURES_COLUMN}"),
    }
    return union_with_label("destination", outputs)


def stream_topic_source(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate messages from the person topic and route them to a clean or dead-letter topic."""
    storage = Storage.at(spark, root)
    job = DeadLetterRouter(storage, storage.broker())
    job.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return job.routed()


def stream_publish_once(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish or discard each event once, dropping duplicates regardless of their delay."""
    storage = Storage.at(spark, root)
    job = DeduplicatingPublisher(storage, storage.broker())
    job.catch_up(_events(spark, data_dir))
    routed_df = job.routed("event_id bigint, name string, age int, office string")
    return routed_df.select("event_id", "destination", "name", "age", "office")


def stream_hourly_reject_rates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain hourly counts of accepted and rejected events per sender, by event time."""
    job = HourlyRejectRates(Storage.at(spark, root))
    job.catch_up(_events(spark, data_dir))
    return job.rates()


def stream_office_headcount(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the headcount and mean age of each office."""
    job = OfficeHeadcount(Storage.at(spark, root))
    job.catch_up(_events(spark, data_dir))
    return job.headcounts(read_table(spark, data_dir, "offices"))


def stream_match_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match discards with corrections submitted within two days, keeping unmatched discards."""
    job = CorrectionMatcher(Storage.at(spark, root))
    job.catch_up(_events(spark, data_dir), stream_table(spark, data_dir, "corrections"))
    return job.matches()


def stream_reject_bursts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect bursts of repeated rejections for the same person."""
    job = RejectBurstDetector(Storage.at(spark, root))
    job.catch_up(_events(spark, data_dir))
    return job.bursts()


def stream_silent_senders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Open an alert when a sender is inactive for over six hours, and close it on new activity."""
    job = InactiveSenderDetector(Storage.at(spark, root))
    job.catch_up(_events(spark, data_dir))
    return job.silences()


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "person_events")
