"""Publishing strategies for accepted events: full, changes only, or size-limited."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.conditions import values_where
from rowgate.operators.enrichment import AddedField, stamp
from rowgate.operators.ordering import KeyedOrder, previous
from rowgate.operators.validation import accepted
from rowgate.person_feed import INTAKE_RULES, PERSON_TOPIC
from rowgate.plans.runner import JobReport, run_job
from rowgate.plans.spec import JSON, KAFKA, AddFields, Flow, Sink, Validate
from rowgate.plans.storage import Storage
from rowgate.sources.brokers import Broker, publish_rows, to_messages
from rowgate.sources.line_folders import write_lines
from rowgate.workspace import materialize

WATCHED_FIELDS = ("op", "name", "age", "office")


@dataclass(frozen=True)
class SizeLimitedBroker:
    """A `broker` wrapper that fails on any published message larger than `max_message_bytes`."""

    broker: Broker
    max_message_bytes: int

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish every message or raise. The size check runs in the same pass as the write."""
        size_error = F.raise_error(f"A message exceeds {self.max_message_bytes} bytes")
        too_large = F.octet_length("value") > self.max_message_bytes
        checked_value = F.when(too_large, size_error).otherwise(F.col("value"))
        self.broker.publish(messages.withColumn("value", checked_value), delivery_id)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Return all messages in `topics`."""
        return self.broker.read(spark, topics)

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream `topics` from the earliest offset."""
        return self.broker.stream(spark, topics)


def route_events(
    events: DataFrame,
    storage: Storage,
    broker: Broker,
    topics: Sequence[str] = (PERSON_TOPIC,),
    discard_paths: Sequence[str] = (),
    run_time: datetime | None = None,
) -> JobReport:
    """Timestamp and publish accepted events, then overwrite `discard_paths` with rejected ones."""
    flow = Flow(
        "route-events",
        steps=(
            Validate("checked", "events", INTAKE_RULES),
            AddFields("stamped", "checked_ok", (AddedField("dt"),)),
        ),
        sinks=(
            Sink("stamped", KAFKA, tuple(topics)),
            Sink("checked_ko", JSON, tuple(discard_paths)),
        ),
    )
    datasets = {"events": events}
    return run_job(
        storage.spark, [flow], storage, broker, datasets=datasets, run_time=run_time
    )


def changes(
    events: DataFrame, watched_fields: Sequence[str] = WATCHED_FIELDS
) -> DataFrame:
    """Keep each person's first event and those that differ from the previously received one.

    `changed_fields` lists the `watched_fields` that differ. Events with a null `person_id` are all
    kept and bypass the window, where they would form one skewed partition.
    """
    has_person = F.col("person_id").isNotNull()
    order = KeyedOrder(
        events.filter(has_person), "person_id", ["received_at", "event_id"]
    )
    with_prev = order.annotate(
        events.filter(has_person).distinct(), before=previous(*watched_fields)
    )
    prev = F.col("before")
    is_first = prev.isNull()
    changed_fields = values_where(
        (~is_first & ~F.col(field).eqNullSafe(prev[field]), F.lit(field))
        for field in watched_fields
    )
    return (
        with_prev.unionByName(
            events.filter(~has_person).distinct(), allowMissingColumns=True
        )
        .withColumn("changed_fields", changed_fields)
        .filter(is_first | (F.size("changed_fields") > 0))
        .select(*events.columns, "changed_fields")
    )


def publish_changes(
    events: DataFrame,
    broker: Broker,
    topic: str = PERSON_TOPIC,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the `changes` among accepted events as full, timestamped rows, and return them."""
    changed_events = materialize(changes(accepted(events, INTAKE_RULES)), "changes")
    publish_rows(stamp(changed_events, run_time), broker, [topic])
    return changed_events


def publish_within_limit(
    df: DataFrame, broker: Broker, topic: str, max_bytes: int, overflow_folder: str
) -> None:
    """Publish messages of up to `max_bytes` and write larger ones untruncated to `overflow_folder`.

    `df` is evaluated twice and not cached, so it must be deterministic.
    """
    within_limit = F.octet_length("value") <= max_bytes
    messages = to_messages(df, [topic])
    write_lines(messages.filter(~within_limit).select("value"), overflow_folder)
    broker.publish(messages.filter(within_limit))
