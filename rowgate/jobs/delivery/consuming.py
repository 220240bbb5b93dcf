"""Consume topics. Delivery is at-least-once, so an event may appear in multiple messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.parsing import RECORD, record_fields, with_object
from rowgate.plans.storage import Storage
from rowgate.session import run_concurrently
from rowgate.workspace import materialize

_POSITION = ("partition_no", "offset_no")
_MESSAGE_FIELDS = "event_id bigint, name string, age int, office string, dt string"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return each message's position and fields, keeping the raw `value` if `event_id` is null."""
    invalid_value = F.when(F.col(RECORD)["event_id"].isNull(), F.col("value")).alias(
        "value"
    )
    parsed = with_object(messages, "value", _MESSAGE_FIELDS)
    return record_fields(parsed, "topic", *_POSITION, "appended_at", invalid_value)


def deduplicate_messages(decoded: DataFrame) -> DataFrame:
    """Keep the earliest message per topic and event, with the message count in `copies`."""
    message = F.struct("appended_at", *_POSITION, "name", "age", "office", "dt")
    return (
        decoded.distinct()
        .groupBy("topic", "event_id")
        .agg(F.min(message).alias("first"), F.count("*").alias("copies"))
        .select("topic", "event_id", "first.*", "copies")
        .drop("appended_at")
    )


def load_topics(messages: DataFrame, storage: Storage) -> DataFrame:
    """Write and return the `events` Parquet table, routing invalid messages to `quarantine`."""
    decoded = materialize(decode_messages(messages), "messages")
    is_valid = F.col("event_id").isNotNull()
    events = deduplicate_messages(decoded.filter(is_valid).drop("value"))
    invalid_messages = decoded.filter(~is_valid).select(
        "topic", *_POSITION, "appended_at", "value"
    )
    run_concurrently(
        storage.spark,
        lambda: events.write.mode("overwrite").parquet(storage.locate("events")),
        lambda: storage.write(invalid_messages.distinct(), ["quarantine"]),
    )
    return storage.spark.read.schema(events.schema).parquet(storage.locate("events"))
