"""Publishing and consuming jobs over the tables in `data_dir`.

Jobs write their output under `root`, which defaults to a new workspace directory. Unless the
session configures a Kafka cluster, a file-based broker in that directory is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.json_writing import row_as_json
from rowgate.jobs.delivery.auditing import audit_runs, reconcile, republish_missing
from rowgate.jobs.delivery.consuming import load_topics
from rowgate.jobs.delivery.publishing import (
    SizeLimitedBroker,
    publish_changes,
    publish_within_limit,
    route_events,
)
from rowgate.operators.enrichment import stamp
from rowgate.operators.stacking import union_with_label
from rowgate.operators.validation import accepted
from rowgate.person_feed import FINAL_RUN_TIME, INTAKE_RULES, PERSON_TOPIC
from rowgate.plans.storage import Storage
from rowgate.session import create_small_dataframe
from rowgate.sources.brokers import KafkaBroker, read_published
from rowgate.sources.line_folders import read_lines
from rowgate.sources.tables import read_events, read_table

KAFKA_DEFAULT_MESSAGE_LIMIT = 1024 * 1024
PERSON_TOPIC_MESSAGE_LIMIT = 16 * 1024
PERSON_TOPICS = (PERSON_TOPIC, "person_audit", "person_backup")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact JSON payload that consumers receive for each accepted event."""
    timestamped = stamp(
        accepted(read_events(spark, data_dir), INTAKE_RULES), FINAL_RUN_TIME
    )
    topic = F.lit(PERSON_TOPIC).alias("topic")
    return timestamped.select("event_id", topic, row_as_json().alias("value"))


def fan_out_topics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish every accepted event to the person topic and its audit and backup topics."""
    storage = Storage.at(spark, root)
    broker = storage.broker()
    route_events(
        read_events(spark, data_dir),
        storage,
        broker,
        PERSON_TOPICS,
        run_time=FINAL_RUN_TIME,
    )
    schema = "event_id bigint, name string, age int, office string, dt timestamp"
    return read_published(spark, broker, PERSON_TOPICS, schema)


def broker_delivery(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish accepted events to Kafka and return per-topic counts. Fail if any send is rejected.

    The cluster is configured by `spark.rowgate.kafkaServers`. If it is unset, the job does a dry
    run into a directory and `live` is false. In both modes, a message above Kafka's default size
    limit fails the job before it reaches the writer.
    """
    storage = Storage.at(spark, root)
    broker = storage.broker()
    limited_broker = SizeLimitedBroker(broker, KAFKA_DEFAULT_MESSAGE_LIMIT)
    report = route_events(
        read_events(spark, data_dir), storage, limited_broker, PERSON_TOPICS
    )
    is_live = isinstance(broker, KafkaBroker)
    counts = [
        (delivery.destination, delivery.records, is_live)
        for delivery in report.deliveries
    ]
    return create_small_dataframe(
        spark, counts, "topic string, messages bigint, live boolean"
    )


def publish_changes_only(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish an accepted event only if it differs from the person's previous one."""
    broker = Storage.at(spark, root).broker()
    published = publish_changes(read_events(spark, data_dir), broker)
    return published.select("event_id", "person_id", "changed_fields")


def oversized_message_guard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Dead-letter messages above the topic's size limit, so one large value cannot fail the run."""
    storage = Storage.at(spark, root)
    broker = storage.broker()
    overflow_path = storage.locate("oversized")
    events = accepted(read_events(spark, data_dir), INTAKE_RULES)
    summaries = events.select("event_id", "name", "age", "office", "email", "tags")
    publish_within_limit(
        summaries, broker, PERSON_TOPIC, PERSON_TOPIC_MESSAGE_LIMIT, overflow_path
    )
    delivered = {
        "topic": broker.read(spark, [PERSON_TOPIC]).select("value"),
        "oversized": read_lines(spark, overflow_path, "value"),
    }
    return union_with_label("destination", delivered).select(
        F.get_json_object("value", "$.event_id").cast("long").alias("event_id"),
        F.octet_length("value").cast("long").alias("size_bytes"),
        "destination",
    )


def consume_topic_once(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the topics into a typed table with one row per event, and quarantine the rest."""
    return load_topics(
        read_table(spark, data_dir, "topic_messages"), Storage.at(spark, root)
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are missing, duplicated or published in error on the person topic."""
    messages = read_table(spark, data_dir, "topic_messages")
    return reconcile(read_events(spark, data_dir), messages, PERSON_TOPIC)


def republish_missing_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the accepted events that are missing from the person topic, without a full rerun."""
    broker = Storage.at(spark, root).broker()
    messages = read_table(spark, data_dir, "topic_messages")
    republished = republish_missing(
        read_events(spark, data_dir), messages, broker, PERSON_TOPIC
    )
    return republished.select("event_id", "sender", "name", "age", "office")


def publish_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate runs and runs without validation rules, using only the topic messages."""
    return audit_runs(read_table(spark, data_dir, "topic_messages"))
