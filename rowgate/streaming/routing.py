"""Streaming jobs that validate records and route each to exactly one destination.

Folder writes are exactly-once. Kafka writes are at-least-once: an interrupted batch is republished.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.json_writing import row_as_json
from rowgate.functions.rules import FAILURES, FAILURES_TYPE
from rowgate.operators.parsing import record_fields, with_object
from rowgate.operators.stacking import union_with_label
from rowgate.operators.validation import annotate, split
from rowgate.person_feed import (
    FAILURES_COLUMN,
    INTAKE_RULES,
    PERSON_TOPIC,
    encode_records,
    person_records,
)
from rowgate.sources.brokers import Broker, with_topics, read_published
from rowgate.streaming.job import StreamingJob

CLEAN_TOPIC = "person_clean"
DEAD_LETTER_TOPIC = "person_dead"


@dataclass
class _PersonRouter(StreamingJob):
    """Publishes accepted records with their batch timestamp and stores rejected records."""

    broker: Broker

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the batch's accepted records and write its rejected records to `discards`."""
        accepted_df, rejected_df = split(batch_df, INTAKE_RULES)
        messages = with_topics(self.encode(accepted_df), [PERSON_TOPIC])
        self.broker.publish(messages, self.delivery_id(batch_id))
        self.add_to_folder("discards", self.encode(rejected_df.drop("dt")), batch_id)

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize each row to JSON in a `value` column."""
        return df.select(row_as_json().alias("value"))

    def routed(self, schema: str) -> DataFrame:
        """Read all routed records using the DDL `schema`, with destination, time and failures."""
        published = read_published(
            self.storage.spark, self.broker, [PERSON_TOPIC], f"{schema}, dt timestamp"
        )
        discards = self.read_folder("discards", f"{schema}, {FAILURES_COLUMN}")
        return union_with_label(
            "destination", {"topic": published.drop("topic"), "discards": discards}
        )


class LineIntake(_PersonRouter):
    """Runs the person flow on raw lines as files land. It is stateless and never shuffles."""

    def prepare(self, lines: DataFrame) -> DataFrame:
        """Parse the fields to validate from each record, using their declared schema."""
        return person_records(lines).withColumn("dt", F.current_timestamp())

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize each original record with its source position and timestamp or failures."""
        return encode_records(df)


class DeduplicatingPublisher(_PersonRouter):
    """Runs the person flow on typed events, dropping duplicates regardless of their delay."""

    def prepare(self, events: DataFrame) -> DataFrame:
        """Keep the first delivery of each event, storing only its ID in state."""
        deduped_df = self.once_per(events, ["event_id"], "received_at")
        return deduped_df.withColumn("dt", F.current_timestamp())


@dataclass
class DeadLetterRouter(StreamingJob):
    """Forwards the messages of a topic, unchanged, to a clean or a dead-letter topic.

    The source partition, offset and validation failures go in headers to leave the value intact.
    """

    broker: Broker
    source_topic: str = PERSON_TOPIC

    caches_batches = False

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Deduplicate and validate messages, then set their target topic and headers."""
        source_df = messages.filter(F.col("topic") == self.source_topic)
        deduped_df = self.once_per(
            source_df, ["partition_no", "offset_no"], "appended_at"
        )
        parsed_df = with_object(deduped_df, "value", "age string, office string")
        records = record_fields(parsed_df, "partition_no", "offset_no", "value")
        validated_df = annotate(records, INTAKE_RULES)
        has_failures = F.size(FAILURES) > 0
        headers = {
            "partition_no": F.col("partition_no"),
            "offset_no": F.col("offset_no"),
            FAILURES: F.when(has_failures, F.to_json(FAILURES)),
        }
        return validated_df.select(
            F.when(has_failures, DEAD_LETTER_TOPIC)
            .otherwise(CLEAN_TOPIC)
            .alias("topic"),
            "value",
            F.array(*(_header(key, value) for key, value in headers.items())).alias(
                "headers"
            ),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish to both topics in one write."""
        self.broker.publish(batch_df, self.delivery_id(batch_id))

    def routed(self) -> DataFrame:
        """Read both output topics, with each message's source partition, offset and failures."""
        headers = F.map_from_entries("headers").cast("map<string,string>")
        return self.broker.read(
            self.storage.spark, [CLEAN_TOPIC, DEAD_LETTER_TOPIC]
        ).select(
            headers["partition_no"].cast("long").alias("partition_no"),
            headers["offset_no"].cast("long").alias("offset_no"),
            F.col("topic").alias("target_topic"),
            "value",
            F.from_json(headers[FAILURES], FAILURES_TYPE).alias(FAILURES),
        )


def _header(key: str, value: Column) -> Column:
    return F.struct(
        F.lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
    )
