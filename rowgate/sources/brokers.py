"""Publish rows as keyless JSON messages to Kafka or a file-based fallback."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rowgate.functions.json_writing import decode_json_column, row_as_json
from rowgate.session import batch_bytes, file_stream
from rowgate.sources import filesystem

log = logging.getLogger(__name__)

KAFKA_SERVERS_SETTING = "spark.rowgate.kafkaServers"
MESSAGE_COLUMNS = (
    "topic string, value string, headers array<struct<key:string,value:binary>>"
)
_TYPICAL_MESSAGE_BYTES = 512


class Broker(Protocol):
    """A message broker. Messages are rows of `topic`, `value` and optional `headers`."""

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        """Publish all messages or raise. A broker may use `delivery_id` to deduplicate retries."""

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages in `topics`."""

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream `topics` from the earliest message."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster accessed through Spark's `spark-sql-kafka-0-10` connector.

    Delivery is at least once: a task retry or a rerun resends its messages. `options` are
    passed to the connector, for example `kafka.security.protocol`.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    connector: ClassVar[str] = "kafka"

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        """Publish from the executors in parallel, requiring acks from all in-sync replicas."""
        options = {"kafka.acks": "all", **self._connection()}
        messages_df.write.format(self.connector).options(**options).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages in `topics`."""
        return self._load(spark.read, topics).select("topic", "value", "headers")

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream `topics` from the start in bounded batches, with partition and offset columns."""
        max_offsets = max(1, batch_bytes(spark) // _TYPICAL_MESSAGE_BYTES)
        return self._load(
            spark.readStream.option("maxOffsetsPerTrigger", max_offsets), topics
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str]
    ) -> DataFrame:
        subscription = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        kafka_df = (
            reader.format(self.connector)
            .options(**subscription | self._connection())
            .load()
        )
        return kafka_df.select(
            "topic",
            F.col("partition").cast("long").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            F.convert_timezone(None, F.lit("UTC"), "timestamp").alias("appended_at"),
            F.col("value").cast("string").alias("value"),
            "headers",
        )


@dataclass(frozen=True)
class FolderBroker:
    """Stores messages as Parquet under `folder`, for dry runs and environments without Kafka.

    Each delivery is written to its own subfolder, so a retry with the same `delivery_id`
    overwrites the previous attempt.
    """

    folder: str

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        """Write all messages or raise."""
        delivery_path = filesystem.join(
            self.folder, f"delivery-{delivery_id or uuid.uuid4().hex}"
        )
        messages_df.write.mode("overwrite").parquet(delivery_path)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages in `topics`."""
        filesystem.create_folder(spark, self.folder)
        return self._load(spark.read, topics)

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream `topics` from the earliest message. An overwritten delivery is read again."""
        filesystem.create_folder(spark, self.folder)
        return self._load(file_stream(spark), topics)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str]
    ) -> DataFrame:
        message_reader = reader.schema(MESSAGE_COLUMNS).option(
            "recursiveFileLookup", "true"
        )
        return message_reader.parquet(self.folder).filter(F.col("topic").isin(*topics))


def configured_broker(spark: SparkSession, fallback: FolderBroker) -> Broker:
    """Return the session's configured Kafka broker, or log a warning and return `fallback`."""
    if servers := spark.conf.get(KAFKA_SERVERS_SETTING, None):
        return KafkaBroker(servers)
    log.warning(
        "%s is not set: dry run into %s", KAFKA_SERVERS_SETTING, fallback.folder
    )
    return fallback


def with_topics(serialized_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return a `(topic, value)` row for each combination of `value` and topic."""
    topic_array = F.array(*map(F.lit, topics)).cast("array<string>")
    return serialized_df.select(F.explode(topic_array).alias("topic"), "value")


def to_messages(df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Serialize each row to JSON once and emit a `(topic, value)` row for each topic."""
    return with_topics(df.select(row_as_json().alias("value")), topics)


def publish_rows(
    df: DataFrame, broker: Broker, topics: Sequence[str], delivery_id: str | None = None
) -> None:
    """Publish every row to every topic in a single write."""
    broker.publish(to_messages(df, topics), delivery_id)


def read_published(
    spark: SparkSession, broker: Broker, topics: Sequence[str], ddl: str
) -> DataFrame:
    """Deserialize messages from `publish_rows` into `topic` and the columns defined in `ddl`."""
    record = decode_json_column("value", ddl).alias("record")
    return (
        broker.read(spark, topics).select("topic", record).select("topic", "record.*")
    )
